"""Whole jobs and named queries.

Every function named after a query takes ``(spark, base)``, where ``base`` is
the folder holding the input tables (``<base>/<table>.parquet``), and returns
a DataFrame. Jobs that persist tables write them under a fresh folder in the
session's ``spark.checkpoint.dir``.
"""
