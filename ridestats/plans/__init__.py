"""Whole jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file
per table (``users.parquet``, ``reservations.parquet`` and so on).
"""
