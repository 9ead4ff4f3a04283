"""Idempotent table writers.

Parquet has no transactions, so every table the jobs maintain is append-only
and idempotent by key:

* ``append_new`` appends only rows whose key is not stored yet, so running a
  job twice leaves one row per key and never replaces an existing row.
* ``write_batch`` appends one micro-batch under its ``batch_id=`` partition.
  Every log is read back through an idempotent merge (newest by time, or by
  batch id), so the repeated rows of a batch replayed after a failure change
  nothing, and nothing is ever deleted.
* ``compact_batches`` stores a log's merged rows now and then and starts a new
  log beside them.  A reader needs the merged rows and the newest log only.
  Each log takes as many batches as all before it, so over a whole stream the
  merged rows written grow with the rows that arrived.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirebell.session import checkpoint_root


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append_new(df: DataFrame, path: str, key: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Rows that share a key inside ``df`` must be equal; the first is kept.
    Returns the rows that were appended.  They are checkpointed to the shared
    checkpoint folder before the write, so the result does not re-run the
    anti-join against the grown table.  A failed write raises.
    """
    spark = df.sparkSession
    schema = schema or df.schema
    checkpoint_root(spark)
    existing = read_or_empty(spark, path, schema).select(*key)
    new_rows = (df.dropDuplicates(key).join(existing, key, "left_anti")
                .select(*schema.fieldNames()).checkpoint(eager=True))
    new_rows.write.mode("append").parquet(path)
    return new_rows


#: Batches before the first compaction of a log; each later one waits until their number has doubled.
COMPACT_EVERY = 16
GENERATIONS = T.StructType([T.StructField("generation", T.LongType()), T.StructField("merged", T.StringType())])


def _generation(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The newest log's number and the folder with the merged rows of all logs before it."""
    newest = read_or_empty(spark, f"{path}/generations", GENERATIONS).agg(
        F.max(F.struct("generation", "merged")).alias("g")).first()["g"]
    return (newest["generation"], newest["merged"]) if newest else (0, None)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch under ``batch_id=<id>`` (a replay appends equal rows)."""
    generation, _ = _generation(df.sparkSession, path)
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
       .write.mode("append")
       .partitionBy("batch_id")
       .parquet(f"{path}/log-{generation}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The merged rows of a log table and all micro-batches stored since, with their ``batch_id``."""
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    generation, merged = _generation(spark, path)
    rows = read_or_empty(spark, f"{path}/log-{generation}", with_batch)
    return rows.unionByName(spark.read.schema(with_batch).parquet(f"{path}/{merged}")) if merged else rows


def compact_batches(merged: DataFrame, path: str, batch_id: int) -> None:
    """After 1, 2, 4, 8... times ``COMPACT_EVERY`` batches, store the log's merged rows and start a new log.

    ``merged`` has the columns of ``read_batches``.  The new log counts only
    once its entry in ``generations`` is written, so a stop in between leaves
    the old log in use.  A batch replayed afterwards lands in the new log,
    where merging its equal rows again changes nothing.
    """
    times, rest = divmod(batch_id + 1, COMPACT_EVERY)
    if rest or times & (times - 1):
        return
    spark = merged.sparkSession
    generation, _ = _generation(spark, path)
    folder = f"merged-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(f"{path}/{folder}")
    spark.createDataFrame([(generation + 1, folder)], GENERATIONS).coalesce(1).write.mode("append").parquet(
        f"{path}/generations")


def latest_rows(log: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the row of the latest batch that wrote it."""
    rest = [c for c in log.columns if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    return latest.select(*key, "_row.*")
