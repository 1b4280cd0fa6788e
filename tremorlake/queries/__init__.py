"""Entry points for all jobs and reports, each callable as ``query(spark, data_dir)`` on a folder of Parquet tables.

Queries that write tables use a new scratch location under the session's checkpoint directory. The ``*_SQL``
constant next to a query is the equivalent DuckDB SQL, used to verify its result independently.
"""
