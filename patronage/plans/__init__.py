"""Batch jobs. Each takes a Spark session and the directory of input tables and returns its main result.

Jobs that write files also accept ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``.
"""
