"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write their result also take ``output_dir``, and publish under ``<output_dir>/<job>``.
If it is omitted, they use a temporary directory in shared storage. Each job module's ``*_sql``
counterpart holds DuckDB reference queries, whose results the tests compare with the Spark output.
"""
