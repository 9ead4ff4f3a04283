"""Phrases whose words belong together, by dynamic itemset counting.

The texts are dealt into shards, which are scanned one after the other, round
and round.  A longer phrase isn't left for a later pass: it becomes active as
soon as both phrases that it consists of (all words but the last, and all but
the first) have reached the least count, and is then counted in every shard
once, through one full cycle from where it began.  So single words, pairs and
triples are counted in the same scans, and phrases with a rare part never are.

Scans carry each phrase as a hash.  Tasks learn what has reached the least count
from a table of fixed size, which holds the scan after which any phrase of a
hash slot got there.  Where others share the slot, a phrase may be counted
without need, but always through a whole cycle: its start depends only on the
table, and an entry never changes once it is set.  A last scan reads the words
of the phrases that were frequent: an eighth of the texts names most of them, and
the rest is searched for the others only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirebell.llm.common import stored, text_or_empty
from wirebell.llm.hashing import U, hash_words
from wirebell.llm.tally import Counts, joined, name_hash, summed, tally, texts_at

#: Hash slots of the table, a power of two; more phrases than that make scans slower, not wrong.
SLOTS = 1 << 24
NEVER = 255
#: Different phrases that a task holds at a time.
HELD = 1_500_000
#: Leading bits of a hash that name its part; phrases are shuffled by part.
PART_BITS = 11
IN_PARTS = "part int, size tinyint, start tinyint, n long, phrases array<long>"

BREAKS = b".,;:!?\n\x0b\x0c\r"
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
IN_WORD = ~np.isin(np.arange(256), list(BREAKS + b" \t"))


class Phrases:
    """The words of a batch (lang, text), and the hashes of all phrases of one to three of them.

    ``keys[size]`` has the phrase that begins at each word, and ``whole[size]`` whether it lies in one piece.
    Equal words of two langs have different hashes.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.words = hash_words(batch.column("text"), IN_WORD)
        self.langs = batch.column("lang")
        self.text = np.repeat(np.arange(len(batch)), self.words.count())
        names = self.langs.to_pylist()
        codes = {name: name_hash(name) for name in set(names)}
        self.codes = np.array([codes[name] for name in names], U)
        word = joined(self.words.hashes, self.codes[self.text])
        pair = joined(word[:-1], word[1:])
        self.keys = {1: word, 2: pair, 3: joined(pair[:-1], word[2:])}
        piece = np.cumsum(IS_BREAK[self.words.data])[self.words.begin] + self.text
        self.whole = {size: piece[size - 1:] == piece[:len(self.keys[size])] for size in self.keys}


def count_active(scan: int, shards: int, reached: np.ndarray):
    """Function that counts the phrases of a batch that are active in this scan, and (as size 0) the words of each lang."""
    def count(batch):
        phrases = Phrases(batch)
        keys, starts = [], []
        if scan < shards:
            keys = [phrases.codes[phrases.text], phrases.keys[1]]
            starts = [np.zeros(len(part), np.int8) for part in keys]
        sizes = [0, 1][:len(keys)]
        for size in (2, 3):
            parts = reached[phrases.keys[size - 1] & U(len(reached) - 1)]
            start = np.maximum(parts[:-1], parts[1:]).astype(np.int16) + 1
            active = phrases.whole[size] & (start <= scan) & (scan < start + shards)
            keys.append(phrases.keys[size][active])
            starts.append(start[active].astype(np.int8))
            sizes.append(size)
        size = np.repeat(np.array(sizes, np.int8), [len(part) for part in keys])
        keys = np.concatenate(keys)
        return summed((keys, {"size": size, "start": np.concatenate(starts)}, {"n": np.ones(len(keys), np.int64)}))

    return count


def in_parts(counts: Counts) -> dict:
    """Columns of ``IN_PARTS``: the phrases of a part that share size, start and count are one array.

    Nearly all phrases are rare, so most rows of their own would only repeat these numbers.
    """
    keys, columns, numbers = counts
    part = (keys >> U(64 - PART_BITS)).astype(np.int64)
    kind = (part << 9 | columns["size"].astype(np.int64) << 7 | columns["start"]) << 40 | numbers["n"]
    order = np.argsort(kind, kind="stable")
    kind = kind[order]
    begin = np.flatnonzero(np.concatenate([[True], kind[1:] != kind[:-1]])) if len(kind) else np.array([], np.int64)
    first = order[begin]
    phrases = pa.ListArray.from_arrays(pa.array(np.append(begin, len(kind)), pa.int32()), pa.array(keys[order].view(np.int64)))
    return {"part": part[first], "size": columns["size"][first], "start": columns["start"][first],
            "n": numbers["n"][first], "phrases": phrases}


def name_frequent(reached: np.ndarray):
    """Function that gives the words of the frequent phrases of a batch, and the hashes of their parts."""
    def name(batch):
        phrases = Phrases(batch)
        keys, columns = [], {name: [] for name in ("l1", "r1", "l2", "r2", "at", "size")}
        for size in (2, 3):
            own = phrases.keys[size]
            at = np.flatnonzero(phrases.whole[size] & (reached[own & U(len(reached) - 1)] != NEVER))
            keys.append(own[at])
            # cut after the first word, and after the second
            cuts = {"l1": (1, at), "r1": (size - 1, at + 1), "l2": (size - 1, at), "r2": (1, at + size - 1)}
            for side, (part, places) in cuts.items():
                columns[side].append(phrases.keys[part][places].view(np.int64))
            columns["at"].append(at)
            columns["size"].append(np.full(len(at), size, np.int8))
        keys = np.concatenate(keys)
        keys, columns, _ = summed((keys, {"phrase": keys.view(np.int64)} | {
            side: np.concatenate(parts) for side, parts in columns.items()}, {}))
        at = columns.pop("at")
        last = np.minimum(at + 2, max(len(phrases.text) - 1, 0))
        third = pc.if_else(pa.array(columns["size"] == 3), texts_at(phrases.words, last), pa.scalar(None, pa.string()))
        columns["words"] = pc.binary_join_element_wise(
            texts_at(phrases.words, at), texts_at(phrases.words, at + 1), third, " ", null_handling="skip")
        columns["lang"] = phrases.langs.take(pa.array(phrases.text[at]))
        columns["lang_code"] = phrases.codes[phrases.text[at]].view(np.int64)
        return keys, columns, {}

    return name


def mark_reached(table: np.ndarray, phrases: DataFrame, scan: int) -> bool:
    """Enter the slots of these phrases; whether any was new.

    The slots come as bits, so at most an eighth of the table reaches the driver.
    """
    bits = phrases.select(F.col("phrase").bitwiseAND(len(table) - 1).cast("int").alias("slot")).groupBy(
        F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).toPandas()
    cells = np.zeros(len(table) // 64, np.int64)
    cells[bits["cell"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    new = (np.unpackbits(cells.view(np.uint8), bitorder="little") == 1) & (table == NEVER)
    table[new] = scan
    return bool(new.any())


def frequent_phrases(docs: DataFrame, least: int, shards: int, slots: int = SLOTS) -> tuple[DataFrame, np.ndarray]:
    """``phrase``, ``size`` and ``n`` of all with at least ``least`` places, of langs as size 0, and the table of their slots."""
    reached = np.full(slots, NEVER, np.uint8)
    single = lambda df: df.select("part", F.explode("phrases").alias("phrase"), "size", "start", "n")
    scan, last, known = 0, 0, None
    while scan < shards or scan <= last + shards:
        shard = docs.where(F.col("deal") % shards == scan % shards).select("lang", "text")
        counter = lambda scan=scan: count_active(scan, shards, reached)
        found = tally(shard, "text", counter, IN_PARTS, HELD, in_parts)
        # tasks have added up their own counts, so all go straight to where they belong
        found = single((known.union(found) if known is not None else found).repartition("part"))
        found = found.groupBy("part", "phrase", "size", "start").agg(F.sum("n").alias("n"))
        # what was counted through its cycle and stayed rare is forgotten
        found = found.where((F.col("n") >= least) | (F.col("size") == 0) | (F.col("start") + shards - 1 > scan))
        known = stored(found.groupBy("part", "size", "start", "n").agg(F.collect_list("phrase").alias("phrases")), "phrases")
        last = scan if mark_reached(reached, single(known.where(F.col("n") >= least).where("size IN (1, 2)")), scan) else last
        scan += 1
    found = single(known.where((F.col("n") >= least) | (F.col("size") == 0))).select("phrase", "size", "n")
    mark_reached(reached, found.where("size = 3"), scan)
    return found, reached


def named_phrases(docs: DataFrame, wanted: DataFrame, reached: np.ndarray, shards: int) -> DataFrame:
    """``wanted`` phrases with their lang and words, and the hashes of their parts."""
    schema = "phrase long, size tinyint, lang string, lang_code long, words string, l1 long, r1 long, l2 long, r2 long"

    def names(part, table, phrases):
        found = tally(docs.where(part).select("lang", "text"), "text", lambda: name_frequent(table), schema, HELD // 3)
        # the join deals the names by phrase, so leaving out repeated ones needs no second shuffle
        return stored(found.join(phrases, "phrase").distinct(), "phrases")

    first = names(F.col("deal") < shards, reached, wanted)
    others = wanted.join(first, "phrase", "left_anti")
    left = np.full(len(reached), NEVER, np.uint8)
    mark_reached(left, others, 0)
    return first.union(names(F.col("deal") >= shards, left, others))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of the weakest cut; ``counts`` has the places of all parts."""
    side = lambda name: counts.select(F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cut = lambda k: F.struct(F.lit(k).alias("k"), F.col(f"l{k}").alias("l_part"), F.col(f"r{k}").alias("r_part"))
    cuts = F.when(F.col("size") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))
    # div is exact on decimals, which hold 38 digits
    score = F.expr("cast(cast(n AS decimal(16,0)) * cast(n AS decimal(16,0)) * 1000000 div "
                   "(cast(l AS decimal(18,0)) * cast(r AS decimal(18,0))) AS long)")
    weakest = (phrases.select("phrase", "n", F.inline(cuts)).join(side("l"), "l_part").join(side("r"), "r_part")
               .groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    return phrases.join(weakest, "phrase").select(*phrases.columns, "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame, share: int) -> DataFrame:
    """Leave out pairs that stand inside one triple in at least ``share`` percent of their places."""
    longer = phrases.where("size = 3").select(F.explode(F.array("l2", "r1")).alias("phrase"), F.col("n").alias("longer"))
    most = longer.groupBy("phrase").agg(F.max("longer").alias("longer"))
    whole = F.coalesce(F.col("longer") * 100 < F.col("n") * share, F.lit(True))
    return phrases.join(most, "phrase", "left").where(whole).drop("longer")


def collocations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                 least: int = 10, best: int = 2000, share: int = 50, shards: int = 2,
                 slots: int = SLOTS) -> DataFrame:
    """The ``best`` phrases of two or three words of every lang.

    A-Z count as a-z.  Phrases don't reach across the marks ``.,;:!?`` and line
    ends; words are what spaces and tabs part.  ``a`` is the number of places of
    a phrase with at least ``least`` of them, ``l`` and ``r`` those of the two
    parts at its weakest cut, ``score`` is a * a / (l * r) in millionths, rounded
    down, and ``n`` the number of words of the lang.  Ties go to the larger ``a``,
    then to the phrase that sorts first.

    A null lang is ``und``; null and empty texts hold no words; repeated rows
    count as often as they stand there.  ``id_col`` only deals rows into shards.
    """
    dealt = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(8 * shards)).cast("int").alias("deal"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        text_or_empty(text_col).alias("text"))
    counts, reached = frequent_phrases(dealt, least, shards, slots)
    phrases = named_phrases(dealt, counts.where("size > 1").select("phrase", "n"), reached, shards)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = counts.where("size = 0").select(F.col("phrase").alias("lang_code"), F.col("n").alias("total"))
    return (without_fragments(scored(phrases, counts), share)
            .select("lang", "lang_code", F.col("words").alias("phrase"), F.col("n").alias("a"), "l", "r", "score")
            .withColumn("rank", rank).where(F.col("rank") <= best).join(totals, "lang_code").select(
                "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                F.col("total").alias("n"), "score"))
