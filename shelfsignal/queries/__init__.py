"""Built-in queries: functions that take a SparkSession and a directory of Parquet tables and return a DataFrame.

Queries write any output under the session's scratch directory; call the jobs in ``plans`` and ``streaming``
to choose the output path. The ``*_sql`` modules provide equivalent DuckDB SQL as an independent check.
"""
