"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables run their job in a new directory under ``spark.checkpoint.dir`` and return
its output. Each ``*_sql`` module reimplements the corresponding query module in DuckDB SQL, as an
independent reference for the tests.
"""
