"""DataFrame-to-DataFrame operators.

Any key may be heavily skewed, so no operator sorts a key's raw events in a single task. Rows are
first reduced by map-side partial aggregation, or split into blocks whose results are merged
afterwards. Joins on skewed keys rely on adaptive query execution (AQE) to split large partitions.
"""
