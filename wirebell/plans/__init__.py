"""Whole jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per input table (``bars.parquet``, ``crawl.parquet`` ...).  Jobs that
maintain tables write them under the session's checkpoint root.
"""
