"""Python functions over Arrow batches, with memory that does not grow with the tables.

Spark hands a worker up to 10,000 rows or 64 MB at a time.  Their Python
objects and results take many times that, so every batch is cut by the length
of its texts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wirebell.session import ship_package

#: Bytes of text handed to a per-batch function at a time; a longer text is passed alone.
BATCH_CHARS = 1_000_000


def small_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches by the length of a text or list column, which bounds a worker's memory."""
    for batch in batches:
        column = batch.column(text)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        sizes = length(column).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + (size or 0) > BATCH_CHARS:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)


def map_rows(df: DataFrame, text: str, make: Callable[[], Callable[[pa.RecordBatch], dict]],
             schema: str) -> DataFrame:
    """Apply a function from Arrow batches to columns; ``make`` builds it once per task.

    The function gets all columns of ``df`` and returns one list or array for
    each column of ``schema``.
    """
    ship_package(df.sparkSession)
    target = spark_arrow_schema(df.sparkSession, schema)

    def run(batches):
        apply = make()
        for batch in small_batches(batches, text):
            columns = apply(batch)
            yield pa.RecordBatch.from_arrays(
                [as_arrow(columns[field.name], field.type) for field in target], schema=target)

    return df.mapInArrow(run, schema)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def spark_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))
