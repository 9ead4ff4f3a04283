"""Exact duplicates, with very frequent texts settled before the shuffle.

A text that is copied millions of times would send all its rows to one task.
The frequent digests are therefore found first, by the Misra-Gries method:
every partition keeps at most ``counters`` digests with counts, and lowers all
counts when it would need more.  Added up over all partitions, any digest that
makes up more than one row in ``counters + 1`` is among the ``counters``
largest sums.  Their true sizes and first rows are then counted exactly and
broadcast (at most ``counters`` rows), so that their copies are settled where
they are read.  Only the remaining rows are shuffled by digest, and no group of
them can be larger than one row in ``counters + 1``.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebell.llm.common import settle, text_or_empty

#: Digests that a partition counts, and that are broadcast, at most.
COUNTERS = 4096
SPACES = r"[\x20\x09-\x0D]+"


def lowered(counts: Counter, counters: int) -> Counter:
    """At most ``counters`` of the counts: all are lowered by the largest one that has to go."""
    if len(counts) <= counters:
        return counts
    cut = sorted(counts.values(), reverse=True)[counters]
    return Counter({digest: count - cut for digest, count in counts.items() if count > cut})


def frequent_candidates(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``, all with more than one row in ``counters + 1`` among them."""
    def summarise(batches):
        counts = Counter()
        for batch in batches:
            counts.update(batch.column(0).to_pylist())
            counts = lowered(counts, counters)
        yield pa.RecordBatch.from_pydict({"digest": pa.array(list(counts), pa.string()),
                                          "n": pa.array(list(counts.values()), pa.int64())})

    sums = digests.select("digest").mapInArrow(summarise, "digest string, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    return sums.orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are after every run of ASCII white space became
    one space; a null text is the empty text.  Returns ``id_col``, ``keep_id``
    (the id of the row that stays: the smallest), ``group_size``, ``kept`` and
    ``text_sha256`` of the text so normalised.

    Exactly one row of a group is ``kept``.  Rows without an id come last, and
    of rows with the same id any one stays.  ``keep_id`` is null only when no
    row of the group has an id.
    """
    # nulls last, then the smallest id; the row number tells rows of one id apart
    turn = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), "row")
    rows = settle(docs.select(
        F.col(id_col), F.sha2(F.regexp_replace(text_or_empty(text_col), SPACES, " "), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row"))).select("digest", turn.alias("turn"))

    candidates = F.broadcast(frequent_candidates(rows, counters))
    winners = settle(rows.join(candidates, "digest").groupBy("digest").agg(
        F.min("turn").alias("first"), F.count("*").alias("size")))
    # at most ``counters`` rows
    marked = rows.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rest = marked.where(F.col("size").isNull()).select(
        "digest", "turn", F.min("turn").over(group).alias("first"), F.count("*").over(group).alias("size"))
    settled = marked.where(F.col("size").isNotNull()).select("digest", "turn", "first", "size")
    return settled.union(rest).select(
        F.col("turn.id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("turn.row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))
