"""Named queries: each runs one job or report over a data folder and returns its result.

A query is a function of ``(spark, data_dir)``. The data folder holds Parquet tables and is treated
as read-only; jobs write their output to a scratch folder. Most queries have a ``.sql`` file of the
same name alongside them, with an independent reference implementation for DuckDB.
"""
