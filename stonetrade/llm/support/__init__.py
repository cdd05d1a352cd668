"""Spark utilities shared by the corpus operators."""
