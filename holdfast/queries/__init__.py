"""Predefined queries over a mobile operator's data folder. Each takes ``(spark, data_dir)``.

The folder holds Parquet tables that are looked up by name. Any files a query writes go to a new
folder under ``spark.checkpoint.dir``; use ``holdfast.plans`` and the operators to choose the output paths.
Each ``_sql`` module provides DuckDB reference queries for testing the corresponding module.
"""
