"""Spark jobs. Each takes a SparkSession and the input data directory, and returns its result as a DataFrame.

Jobs that save tables, models or reports also take ``output_dir``. They never overwrite existing output, and
default to a new directory under ``spark.checkpoint.dir``.
"""
