"""Remove passages that an earlier document already holds.

A window of ``size`` consecutive words is repeated when the same words also
start in a document with a smaller id; every word under a repeated window goes.
Windows are too many to shuffle, so each is represented by the smallest hash of
the word groups inside it, its anchor.  Neighbouring windows share an anchor,
and equal windows always have equal ones.  A stretch of windows under one
anchor is compared as a whole; only stretches that are new, but whose anchor
also occurs in other surroundings, are compared window by window.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import settle, text_or_empty
from wirebell.llm.hashing import UNSPACED, U, hash_words, mix, rolling

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words of a group that can be an anchor.
GROUP = 8


def stretches(hashes: np.ndarray, windows: np.ndarray, groups: np.ndarray, size: int):
    """First window, last window and anchor of every stretch of one text.

    ``windows`` and ``groups`` are the hashes of ``size`` and ``GROUP``
    consecutive words of that text.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, U)
    inside = np.lib.stride_tricks.sliding_window_view(groups, size - GROUP + 1)
    at = np.concatenate([inside[k:k + 50_000].argmin(1) for k in range(0, n, 50_000)]) + np.arange(n)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return first, np.append(first[1:], n) - 1, groups[at[first]]


def text_stretches(docs: DataFrame, size: int) -> DataFrame:
    """One row per stretch: id, first and last window, anchor, and a hash of all its words."""
    def make():
        def apply(batch):
            words = hash_words(batch.column("text"), UNSPACED, lower=False)
            columns = {name: [] for name in ("row", "first", "last", "anchor", "stretch")}
            windows, groups = rolling(words.hashes, size), rolling(words.hashes, GROUP)
            for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
                own = windows[a:max(a, b - size + 1)]
                first, last, anchor = stretches(words.hashes[a:b], own, groups[a:max(a, b - GROUP + 1)], size)
                columns["row"].append(np.full(len(first), row))
                columns["first"].append(first)
                columns["last"].append(last)
                columns["anchor"].append(anchor.view("i8"))
                # its first and last window overlap or touch, so together they hold all its words
                whole = mix(own[first] * U(3) + own[last] * U(5) + (last - first).astype(U)) if len(first) else anchor
                columns["stretch"].append(whole.view("i8"))
            joined = {name: np.concatenate(parts or [np.zeros(0, int)]) for name, parts in columns.items()}
            return {"id": batch.column("id").take(joined.pop("row")), **joined}

        return apply

    kind = docs.schema["id"].dataType.simpleString()
    return map_rows(docs, "text", make, f"id {kind}, first int, last int, anchor long, stretch long")


def stretch_windows(owned: DataFrame, size: int) -> DataFrame:
    """One row per window of the stretches in ``parts``: id, place and hash."""
    def make():
        def apply(batch):
            words = hash_words(batch.column("text"), UNSPACED, lower=False)
            windows = rolling(words.hashes, size)
            rows, places = [], []
            for row, parts in enumerate(batch.column("parts").to_pylist()):
                for part in parts:
                    places.append(np.arange(part["first"], part["last"] + 1))
                    rows.append(np.full(len(places[-1]), row))
            rows, places = (np.concatenate(x or [np.zeros(0, int)]) for x in (rows, places))
            return {"id": batch.column("id").take(rows), "place": places,
                    "window": windows[words.first[rows] + places].view("i8")}

        return apply

    kind = owned.schema["id"].dataType.simpleString()
    return map_rows(owned, "text", make, f"id {kind}, place int, window long")


def repeated_parts(docs: DataFrame, size: int) -> DataFrame:
    """Per id: ``parts``, the (first, last) windows that an earlier document holds too.

    Counts are reduced before each shuffle, so a passage that a third of all
    documents share puts no more on one task than any other.
    """
    # hashing the texts again for the join is cheaper than storing all stretches
    every = text_stretches(docs, size)
    # stored on its own, so that the join below has its own exchange, which Spark splits where an anchor is very common
    known = settle(every.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).filter("a < b").select("anchor"))
    found = settle(every.join(known, "anchor"))
    kinds = found.groupBy("anchor", "stretch").agg(F.min("id").alias("owner"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    judged = settle(found.join(kinds.join(several, "anchor").select("stretch", "owner", "kinds"), "stretch")
                    .filter((F.col("id") > F.col("owner")) | (F.col("kinds") > 1))
                    .select("id", "first", "last", (F.col("id") > F.col("owner")).alias("repeated")))
    part = F.struct("first", "last")
    unclear = judged.filter(~F.col("repeated")).groupBy("id").agg(F.collect_set(part).alias("parts"))
    windows = settle(stretch_windows(docs.join(unclear, "id"), size))
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last_id")).filter("owner < last_id")
    single = (windows.join(owners, "window").filter(F.col("id") > F.col("owner"))
              .select("id", F.col("place").alias("first"), F.col("place").alias("last")))
    return (judged.filter("repeated").select("id", "first", "last").unionByName(single)
            .groupBy("id").agg(F.collect_set(part).alias("parts")))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 50) -> DataFrame:
    """One row per input row: word count, words removed, and the kept words joined by one space.

    Words are runs of anything but ASCII white space.  Texts shorter than
    ``size`` words, empty and null texts lose nothing.  Rows with a null id are
    compared with nothing.  Rows that repeat an id count as one document.
    ``kept_sha256`` is the digest of the kept text in UTF-8.
    """
    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    parts = repeated_parts(source.filter("id is not null"), size)

    def make():
        def apply(batch):
            out = {"id": batch.column("id"), "n_words": [], "n_removed": [], "kept": [], "kept_sha256": []}
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("parts").to_pylist()):
                words = kept = WORD.findall(text)
                if gone:
                    edges = np.zeros(len(words) + 1, int)
                    np.add.at(edges, [part["first"] for part in gone], 1)
                    np.add.at(edges, [min(len(words), part["last"] + size) for part in gone], -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept"].append(" ".join(kept))
                out["kept_sha256"].append(hashlib.sha256(out["kept"][-1].encode("utf-8", "surrogatepass")).hexdigest())
            return out

        return apply

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_removed long, kept string, kept_sha256 string"
    return map_rows(source.join(parts, "id", "left"), "text", make, schema).withColumnRenamed("id", id_col)
