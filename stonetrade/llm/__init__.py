"""Text corpus preparation for language model training.

Each module implements one DataFrame-to-DataFrame operator, and `queries` applies them to a
directory of tables. `support` contains the shared Spark utilities, and `kernels` the NumPy
code that runs inside tasks. Nothing outside this package imports it.

A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Text is
never truncated, so a task needs memory for roughly 20 times the size of the longest document.
Columns added by an operator overwrite input columns of the same name; all other columns are preserved.
"""
