"""Predefined queries. Each takes a SparkSession and a folder with the tables in ``schema.TABLES``.

Queries that write data use a new path under ``spark.checkpoint.dir`` and never modify the input
folder. The ``*_sql`` modules hold the DuckDB reference queries that the tests compare against.
"""
