"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the Parquet tables defined in ``tallyhouse.sources.tables``. Queries never write to it:
file-based and streaming jobs run in the scratch directory, on input files restored from the tables.

Each module's companion ``<module>_sql`` provides equivalent DuckDB SQL for the queries that SQL can express.
"""
