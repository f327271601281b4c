"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with equivalent DuckDB queries,
which the tests use as a reference.
"""
