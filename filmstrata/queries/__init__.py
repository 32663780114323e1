"""Query entry points that run against an export.

Each takes a SparkSession and the folder containing the exported tables, and returns a DataFrame.
Queries that write data use a new warehouse under `spark.checkpoint.dir` and never modify the export.
Each module has a matching `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
