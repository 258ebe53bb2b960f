"""Named queries: each takes ``(spark, data_dir)`` and applies the library to the tables in that directory.

Queries expressible in plain SQL have a reference implementation in an adjacent ``<NAME>_SQL`` constant,
written in DuckDB's dialect and not optimized for scale. The tests compare the two results.
"""
