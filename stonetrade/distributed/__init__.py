"""Distributed building blocks that preserve parallelism under key skew."""
