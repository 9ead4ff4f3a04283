"""Counts of words and phrases, added up inside each task before they are shuffled."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wirebell.functions.arrow import as_arrow, small_batches, spark_arrow_schema
from wirebell.llm.hashing import BASE, U, Words, mix
from wirebell.session import ship_package

#: Different keys that a task holds at a time; beyond that it passes its sums on.
HELD = 500_000

#: 64-bit keys, the columns that belong to them, and the numbers to add up.
Counts = tuple[np.ndarray, dict, dict]


def name_hash(name: str) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little")


def joined(hashes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """One hash of two, in this order."""
    return mix(hashes * U(BASE) + other)


def texts_at(words: Words, places: np.ndarray) -> pa.Array:
    """The words at these places, with A-Z lower-cased."""
    if not len(places):
        return pa.array([], pa.string())
    # offsets of every word and of the gap behind it; words are the even entries
    offsets = np.stack([words.begin, words.end], axis=1).ravel().astype(np.int32)
    data = pa.py_buffer(words.data.tobytes().lower())
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), data).take(pa.array(places * 2))


def summed(counts: Counts) -> Counts:
    """One entry for each key."""
    keys, columns, numbers = counts
    if not len(keys):
        return counts
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    first = order[starts]
    return (keys[starts], {name: column.take(pa.array(first)) if isinstance(column, pa.Array) else column[first]
                           for name, column in columns.items()},
            {name: np.add.reduceat(number[order], starts) for name, number in numbers.items()})


def together(parts: list[Counts]) -> Counts:
    def stack(values):
        return pa.concat_arrays(values) if isinstance(values[0], pa.Array) else np.concatenate(values)

    return summed((np.concatenate([part[0] for part in parts]),
                   {name: stack([part[1][name] for part in parts]) for name in parts[0][1]},
                   {name: np.concatenate([part[2][name] for part in parts]) for name in parts[0][2]}))


def tally(df: DataFrame, text: str, make: Callable[[], Callable[[pa.RecordBatch], Counts]], schema: str,
          limit: int = HELD, shape: Callable[[Counts], dict] = lambda counts: counts[1] | counts[2]) -> DataFrame:
    """Rows of ``schema`` with the sums of each task; ``make`` builds the function that counts one batch
    and returns one entry for each key, and ``shape`` turns sums into the columns of the schema.

    A key can still come from several tasks, and more than once from a task with
    very many keys, so group the result once more.
    """
    ship_package(df.sparkSession)
    target = spark_arrow_schema(df.sparkSession, schema)

    def batch_of(counts: Counts) -> pa.RecordBatch:
        values = shape(counts)
        return pa.RecordBatch.from_arrays([as_arrow(values[field.name], field.type) for field in target], schema=target)

    def run(batches):
        count, held, size = make(), [], 0
        for batch in small_batches(batches, text):
            held.append(count(batch))
            size += len(held[-1][0])
            if size > limit:
                held = [together(held)]
                size = len(held[0][0])
                if size > limit // 2:
                    yield batch_of(held.pop())
                    size = 0
        if held:
            yield batch_of(together(held))

    return df.mapInArrow(run, schema)
