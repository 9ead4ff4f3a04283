"""Shared stream plumbing: sources over table files and run-to-completion triggers."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def source_glob(path: str) -> str:
    """A glob that lists one table path, whether it is a file or a folder.

    The file stream source needs a pattern or a folder; wrapping the last path
    element in braces is a one-way alternation that works for both.
    """
    path = path.rstrip("/")
    head, tail = posixpath.split(path)
    return f"{head}/{{{tail}}}"


#: Size of the new files that one micro-batch takes together; a larger file is a batch of its own.
BATCH_BYTES = 256 * 1024 * 1024


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = 1) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest file first.

    A micro-batch takes ``files_per_trigger`` files or, with ``None``, as many
    as ``BATCH_BYTES`` hold.  Every batch has costs of its own (jobs, state,
    tables read again), so a backlog of small files is best taken by size.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(source_glob(path)))


def stream_place() -> Column:
    """Where a row of ``read_stream`` stands: its file's time and path, then its place in the file.

    Spark deals the files of a micro-batch to tasks by size, so row ids made
    inside the batch would not follow the stream.
    """
    return F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")


def run_available(stream: DataFrame, batch_fn, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``batch_fn`` and stop."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
