"""Named queries: functions that take `(spark, data_dir)` and compute one result from a directory of tables.

Queries that write their results also take an `output_dir`. If it is omitted, they write to the
session's scratch directory, which is retained until the application ends.

Queries over silver or gold also take a `lake_dir`, the `output_dir` of an earlier rebuild.
If it is given, they read the published tables instead of recomputing them from bronze.
"""
