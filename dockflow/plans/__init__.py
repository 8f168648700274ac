"""Job definitions. Each job takes a Spark session and input tables, applies operators and returns the result.

``data`` is a directory containing ``NAME.parquet`` or ``NAME.csv`` for each table, or a mapping from table name to
path or DataFrame. Jobs that write files also take ``output``, which defaults to a new directory under
``spark.checkpoint.dir``. ``week`` and ``year`` select one ISO week; if omitted, all weeks are processed.

Unless documented otherwise, jobs count every row of ``trips``, including redelivered duplicates, and assign both
trip ends to the start week. To count each trip once, run the jobs on the deduplicated output of the delivery merge.

A ``.sql`` file next to a job contains the equivalent DuckDB query, and the tests compare their results.
"""
