"""Readers for the job tables, always with a declared schema.

A folder of tables holds one Parquet dataset per table, named
``{table}.parquet``.  Readers only select and filter; Catalyst pushes the
filters and the column list into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_listings(spark: SparkSession, tables_dir: str, market: str | None = None) -> DataFrame:
    """Symbol directory; optionally the rows of one market only (exact match)."""
    df = read_table(spark, tables_dir, "listings")
    if market is not None:
        df = df.where(F.col("market") == F.lit(market))
    return df


def read_bars(spark: SparkSession, tables_dir: str,
              start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Raw bar deliveries, optionally bounded by literal trade dates.

    Literal bounds reach the Parquet scan as pushed filters; a range against
    another table would not, so callers that know their date span pass it here.
    """
    df = read_table(spark, tables_dir, "bars")
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("trade_date") <= F.lit(end))
    return df


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bar deliveries from CSV files with a header, every column as text.

    Type them with ``operators.bars.drop_bad_symbols``, which removes a symbol
    whose values do not parse instead of failing the whole load.
    """
    text_schema = ", ".join(f"{f.name} string" for f in schemas.BARS.fields)
    return spark.read.schema(text_schema).option("header", "true").csv(path)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(url, html)`` of every successful fetch in the crawl log."""
    crawl = read_crawl(spark, tables_dir)
    return crawl.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url", "html")


def read_ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Legacy JSON ledger files as ``ledger_dumps`` rows, one row per whole file.

    ``dump_id`` is derived from the file name, so rereading the same files gives
    the same ids; ``dumped_at`` is the file's modification time.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("path").alias("file_name"), F.col("modificationTime").alias("dumped_at"),
                     F.decode(F.col("content"), "UTF-8").alias("body")))
    return files.select(F.xxhash64("file_name").alias("dump_id"), "file_name", "dumped_at", "body")


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "runs")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


def read_crawl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger")


def read_ledger_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_dumps")


def read_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipts")
