"""Export-trade analytics for the natural-stone sector, on Apache Spark.

Landed responses are decoded into bronze batches (`sources`), cleaned and aggregated into
silver, gold and metric tables (`operators`, `jobs`), and served as named queries (`plans`).
"""

__version__ = "0.1.0"
