"""Scheduled jobs. Each takes its paths as arguments and is safe to rerun after an interruption."""
