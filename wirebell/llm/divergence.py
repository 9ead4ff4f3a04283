"""How far the word frequencies of the sources of a language lie apart.

Each source is a column of smoothed frequencies over one vocabulary.  Most
terms are as frequent as many others there, above all those that a source
doesn't have.  So the vocabulary is put in an order that brings terms with equal
counts together, and each column is stored as runs of equal values.  Two columns
are compared run by run: where their run boundaries meet, the difference is
taken once and multiplied by the length of the stretch.

The order is cut into blocks, so no task holds a whole vocabulary.  The sums of
all blocks make up the distance of a pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebell.llm.common import settle, text_or_empty
from wirebell.llm.hashing import U, hash_words
from wirebell.llm.tally import joined, name_hash, summed, tally, texts_at
from wirebell.session import ship_package

#: Bytes of terms: letters and everything beyond ASCII.
LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Terms of a block, at most.
BLOCK = 10_000
#: Shares are counted in billionths; SMOOTH is added to every count.
WHOLE, SMOOTH = 1_000_000_000, 5


def term_counter():
    """Function that counts each (lang, source, term) of a batch: occurrences and documents."""
    def count(batch):
        words = hash_words(batch.column("text"), LETTERS)
        text = np.repeat(np.arange(len(batch)), words.count())
        # once per text first: that gives the number of documents
        _, columns, numbers = summed((joined(words.hashes, text.astype(U)), {"at": np.arange(len(text))},
                                      {"n": np.ones(len(text), np.int64)}))
        at = columns["at"]
        pairs = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
        codes = {pair: name_hash(f"{len(pair[0])} {pair[0]}{pair[1]}") for pair in set(pairs)}
        groups = np.array([codes[pair] for pair in pairs], U)[text[at]]
        keys, columns, numbers = summed((joined(words.hashes[at], groups), {"at": at},
                                         {"n": numbers["n"], "docs": np.ones(len(at), np.int64)}))
        at = columns["at"]
        rows = pa.array(text[at])
        return keys, {"lang": batch.column("lang").take(rows), "source": batch.column("source").take(rows),
                      "term": texts_at(words, at)}, numbers

    return count


def term_counts(texts: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of each term, by lang and source."""
    schema = "lang string, source string, term string, n long, docs long"
    return tally(texts, "text", term_counter, schema).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count, total, terms):
    """Smoothed share of a count in billionths, from 1; exact, as decimals hold all digits."""
    return F.expr(f"1 + cast(cast({count} + {SMOOTH} AS decimal(24,0)) * {WHOLE} div "
                  f"cast({total} + {SMOOTH} * {terms} AS decimal(24,0)) AS long)")


def run_columns(terms: DataFrame) -> DataFrame:
    """Blocks of the ordered vocabulary: per source that has any of the terms, its runs of equal shares.

    ``terms`` has ``lang`` and ``shares``, an array of (source, base, share) for the sources that have
    the term, in the order of the vocabulary within each partition.  Returns ``lang``,
    ``block``, ``size``, ``source`` and ``runs`` of (end, share).
    """
    ship_package(terms.sparkSession)
    schema = "lang string, block string, size long, source string, runs array<struct<end: int, share: long>>"

    def runs(batches):
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            edges = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1), len(langs)]
            for start, end in zip(edges, edges[1:]):
                for low in range(start, end, BLOCK):
                    number += 1
                    size = min(BLOCK, end - low)
                    yield columns_of(batch.column("shares").slice(low, size), langs[low], f"{part}-{number}", size)

    def columns_of(shares, lang, block, size):
        row = np.repeat(np.arange(size), shares.value_lengths().to_numpy())
        entries = shares.flatten()
        names = entries.field("source").dictionary_encode()
        code, base, share = names.indices.to_numpy(), entries.field("base").to_numpy(), entries.field("share").to_numpy()
        out = []
        for k, name in enumerate(names.dictionary.to_pylist()):
            own = code == k
            column = np.full(size, base[own][0])
            column[row[own]] = share[own]
            ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, size)
            out.append({"lang": lang, "block": block, "size": size, "source": name,
                        "runs": [{"end": int(end), "share": int(column[end - 1])} for end in ends]})
        return pa.RecordBatch.from_pylist(out, schema=pa.schema([
            ("lang", pa.string()), ("block", pa.string()), ("size", pa.int64()), ("source", pa.string()),
            ("runs", pa.list_(pa.struct([("end", pa.int32()), ("share", pa.int64())])))]))

    return terms.mapInArrow(runs, schema)


def run_distance(ends: np.ndarray, shares: np.ndarray, other_ends: np.ndarray, other_shares: np.ndarray) -> int:
    """Sum of the differences of two columns, from their runs alone."""
    cuts = np.union1d(ends, other_ends)
    differ = np.abs(shares[np.searchsorted(ends, cuts)] - other_shares[np.searchsorted(other_ends, cuts)])
    return int((differ * np.diff(cuts, prepend=0)).sum())


def block_distances(columns: DataFrame) -> DataFrame:
    """``value`` of every two sources (source < other) in every block."""
    ship_package(columns.sparkSession)

    def distances(table):
        names = table.column("source").to_pylist()
        order = sorted(range(len(names)), key=names.__getitem__)
        runs = [(np.array([run["end"] for run in row]), np.array([run["share"] for run in row]))
                for row in table.column("runs").to_pylist()]
        found = [(names[i], names[j], run_distance(*runs[i], *runs[j]))
                 for at, i in enumerate(order) for j in order[at + 1:]]
        lang = table.column("lang")[0].as_py()
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()),
                         "source": pa.array([row[0] for row in found], pa.string()),
                         "other": pa.array([row[1] for row in found], pa.string()),
                         "value": pa.array([row[2] for row in found], pa.int64())})

    return columns.groupBy("lang", "block").applyInArrow(distances, "lang string, source string, other string, value long")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, best: int = 50) -> DataFrame:
    """Distances between the sources of each lang, and the terms that mark each source.

    A lang's vocabulary are the terms (letters, A-Z as a-z) in at least
    ``least_docs`` of its documents.  A term's share in a source, or in the whole
    lang, is its smoothed frequency in billionths.  Rows of part ``pair`` give for
    each other source the differences of all shares, added up.  Rows of part
    ``term`` give the ``best`` terms that the source has and whose share there is
    furthest above that in the lang.  ``rank`` counts from 1 per lang, source and
    part; ties go to the item that sorts first.

    Null langs, sources and texts are empty ones.  A source without any terms
    takes part with all counts 0; a lang without a vocabulary has distances of 0.
    """
    texts = docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"),
                        text_or_empty(text_col).alias("text"))
    counts = settle(term_counts(texts))
    kept = settle(counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs"))
                  .where(F.col("docs") >= least_docs).drop("docs"))
    own = counts.drop("docs").join(kept, ["lang", "term"])

    # one row per source, with its size and that of the vocabulary
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = own.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = settle(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .na.fill(0, ["total", "terms", "lang_total"]))
    base = F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(zero)
    groups = groups.withColumn("base", base)

    shares = settle(own.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "base", share("n", "total", "terms").alias("share"),
        share("all", "lang_total", "terms").alias("lang_share"), "all"))
    entry = F.struct("source", "base", "share")
    # terms of few sources, and then those of the same sources with equal shares, come to stand side by side;
    # ranges go by the first two sources only, as samples of the range keys are sent to Spark's driver
    ordered = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(entry)).alias("shares")).withColumn(
        "spread", F.size("shares")).repartitionByRange(
        "lang", "spread", F.get("shares", F.lit(0)), F.get("shares", F.lit(1))).sortWithinPartitions(
        "lang", "spread", "shares").select("lang", "shares")
    columns = settle(run_columns(ordered))

    # a source without any term of a block has one run there
    blocks = columns.select("lang", "block", "size").distinct()
    whole = blocks.join(groups.select("lang", "source", "base"), "lang").join(
        columns.select("lang", "block", "source", "runs"), ["lang", "block", "source"], "left").select(
        "lang", "block", "source", F.coalesce("runs", F.array(F.struct(
            F.col("size").cast("int").alias("end"), F.col("base").alias("share")))).alias("runs"))
    distances = block_distances(whole).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = distances.union(distances.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    # every two sources of a lang are part of the result, also where there is no vocabulary
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "other"), "lang").where("source <> other").join(
        both, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", zero).alias("value"))
    marks = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - F.col("lang_share")).alias("value"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", ranked).union(marks.withColumn("rank", ranked).where(F.col("rank") <= best)))
