"""Structured Streaming jobs that update tables incrementally.

Records can arrive more than a year late and must still be included, so no stream uses a watermark.
Low-cardinality aggregates are held in Spark's state store; tables that grow with the data are merged in storage.
"""
