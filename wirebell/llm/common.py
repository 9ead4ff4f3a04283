"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.session import checkpoint_root, scratch_path


def settle(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``settle``, as a compressed table in the same folder: for many narrow rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    """The column as a string, a null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
