"""Entry points for every job and report, each taking a Spark session and an input table folder.

Jobs that write output use a new folder under ``spark.checkpoint.dir`` and never modify their inputs.
Each ``*_sql`` module holds the DuckDB SQL equivalents of its sibling module's queries, and the tests
compare their results.
"""
