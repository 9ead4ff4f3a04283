"""Join texts whose word n-grams overlap: Jaccard similarity above a threshold.

Every text gets a MinHash signature, cut into the paths of several trees (an
LSH forest).  Texts are candidates when their paths agree from the root down to
some depth, which is shortened from the full path until the target recall is
met.  Each candidate pair is then verified on its whole n-grams.  The texts of
large branches are dealt into blocks, and whole blocks are compared at once: so
all pairs are seen, but no row is made for each of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows, spark_arrow_schema
from wirebell.llm.common import settle, text_or_empty
from wirebell.llm.graph import components
from wirebell.llm.hashing import BASE, INVERSE, U, Words, hash_words, mix, powers, rolling
from wirebell.session import ship_package

TREES, DEPTH = 16, 8
#: Texts of a branch that are paired one by one; those of larger branches are compared in blocks.
BRANCH = 32
#: n-grams in a block, about, and those that one table of a comparison holds at a time.
BLOCK_GRAMS, GRAM_COLUMNS = 150_000, 4_096


def matching_depth(threshold: float, recall: float) -> int:
    """The longest prefix at which a pair of just this similarity still meets in some tree often enough."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** TREES < recall:
        depth -= 1
    return depth


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, text after text, and where each text's begin.

    A text with fewer than ``size`` words has one n-gram of all its words.
    """
    n = words.count()
    many = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], many)
    full = rolling(np.concatenate([words.hashes, np.zeros(size, U)]), size)
    values = full[at]
    for row in np.flatnonzero((n > 0) & (n < size)):
        own = words.hashes[words.first[row]:words.first[row + 1]]
        values[bounds[row]] = rolling(own, len(own))[0] ^ U(len(own))
    return values, bounds


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash of each text's whole word sequence; texts without words get 0."""
    size = 1 << max(16, int(len(words.hashes)).bit_length())
    sums = np.concatenate([np.zeros(1, U), np.cumsum(words.hashes * powers(BASE, size)[:len(words.hashes)], dtype=U)])
    total = (sums[words.first[1:]] - sums[words.first[:-1]]) * powers(INVERSE, size)[np.minimum(words.first[:-1], size - 1)]
    return np.where(words.count() > 0, mix(total + words.count().astype(U)), U(0))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: hash of the word sequence (null without words) and the MinHash values of all tree paths."""
    def make():
        factors = mix(np.arange(1, TREES * DEPTH + 1, dtype=U)) | U(1)

        def apply(batch):
            words = hash_words(batch.column("text"))
            values, bounds = shingles(words, size)
            filled = np.flatnonzero(np.diff(bounds))
            mins = np.zeros((len(bounds) - 1, len(factors)), "i4")
            for k, factor in enumerate(factors if len(filled) else ()):
                low = np.minimum.reduceat(values * factor, bounds[filled])
                mins[filled, k] = (low >> U(32)).astype("u4").view("i4")
            return {"id": batch.column("id"), "paths": list(mins),
                    "sequence": [int(h) if n else None for h, n in zip(sequence_hashes(words).view("i8"), words.count())]}

        return apply

    kind = docs.schema["id"].dataType.simpleString()
    return map_rows(docs, "text", make, f"id {kind}, sequence long, paths array<int>")


def branches(texts: DataFrame, depth: int) -> DataFrame:
    """(id, branch, n) for every branch that holds ``n`` > 1 texts, from (id, paths)."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    keyed = texts.select("id", "paths", tree).select(
        "id", F.xxhash64("tree", F.slice("paths", F.col("tree") * DEPTH + 1, depth)).alias("branch"))
    return keyed.join(keyed.groupBy("branch").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "branch")


def candidates(small: DataFrame) -> DataFrame:
    """All pairs (a, b) of ids that share one of these branches."""
    held = small.groupBy("branch").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    later = F.transform("ids", lambda a, k: F.transform(
        F.slice("ids", k + 2, F.size("ids")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    return held.select(F.explode(F.flatten(later)).alias("pair")).select("pair.*").distinct()


def gram_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, grams): the n-gram hashes of the texts with these ids, in order and without repeats."""
    def make():
        def apply(batch):
            values, bounds = shingles(hash_words(batch.column("text")), size)
            return {"id": batch.column("id"),
                    "grams": [np.unique(values[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]}

        return apply

    kind = docs.schema["id"].dataType.simpleString()
    return map_rows(docs.join(ids, "id", "left_semi"), "text", make, f"id {kind}, grams binary").dropDuplicates(["id"])


def blocks_of(large: DataFrame, grams: DataFrame) -> DataFrame:
    """(id, block): each text's block, of about BLOCK_GRAMS n-grams, within the largest branch that holds it."""
    homes = (large.groupBy("id").agg(F.max_by("branch", F.struct("n", "branch")).alias("home"))
             .join(grams.select("id", (F.length("grams") / 8).alias("size")), "id"))
    parts = homes.groupBy("home").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).alias("parts"))
    return homes.join(parts, "home").select("id", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block"))


def shared_grams(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text on the left has in common with each on the right."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])) for sets in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)))
    for start in range(0, len(common), GRAM_COLUMNS):
        part, held = common[start:start + GRAM_COLUMNS], []
        for (values, owner), sets in zip(sides, (left, right)):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            table = np.zeros((len(sets), len(part)), "f4")
            table[owner[hit], at[hit]] = 1
            held.append(table)
        total += held[0] @ held[1].T
    return total


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """For each text of a symmetric table of links, the first text that it is connected to."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        reached = np.array([start] if first[start] < 0 else [], int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def compared_blocks(pairs: DataFrame, blocks: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """Compare every text of one block with every text of the other, for all pairs (left, right) of blocks.

    One row per pair of blocks and text with links there: (id, near, links), the
    number of its links and a text that they connect it to.  So the rows grow
    with the texts of a block, not with the pairs of texts.
    """
    ship_package(pairs.sparkSession)
    kind = grams.schema["id"].dataType.simpleString()
    schema = f"id {kind}, near {kind}, links long"
    target = spark_arrow_schema(pairs.sparkSession, schema)

    def compare(table):
        sides = [[(text["id"], np.frombuffer(text["grams"], U)) for text in texts] for texts in table.column("texts").to_pylist()]
        ids = [name for side in sides for name, _ in side]
        left, right = ([grams for _, grams in side] for side in (sides[0], sides[-1]))
        both = shared_grams(left, right)
        near = both / (np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right]) - both) >= threshold
        if len(sides) == 1:
            linked = near & ~np.eye(len(ids), dtype=bool)
        else:
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[:len(left), len(left):], linked[len(left):, :len(left)] = near, near.T
        links, first = linked.sum(axis=1), linked_groups(linked)
        found = np.flatnonzero(links)
        return pa.table([pa.array([ids[k] for k in found], target.field("id").type),
                         pa.array([ids[first[k]] for k in found], target.field("near").type),
                         pa.array(links[found], pa.int64())], schema=target)

    held = blocks.join(grams, "id").groupBy("block").agg(F.collect_list(F.struct("id", "grams")).alias("texts"))
    sides = pairs.select("left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    return sides.join(held, "block").groupBy("left", "right").applyInArrow(compare, schema)


def verified(pairs: DataFrame, grams: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose n-gram sets have at least this Jaccard similarity, and that similarity."""
    def compare():
        def apply(batch):
            scores = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                both = np.concatenate([np.frombuffer(left, U), np.frombuffer(right, U)])
                union = len(np.unique(both))
                scores.append((len(both) - union) / union)
            return {"a": batch.column("a"), "b": batch.column("b"), "similarity": scores}

        return apply

    kind = grams.schema["id"].dataType.simpleString()
    both = (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
            .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b"))
    return map_rows(both, "left", compare, f"a {kind}, b {kind}, similarity double").filter(F.col("similarity") >= threshold)


def all_links(texts: DataFrame, docs: DataFrame, size: int, threshold: float, depth: int) -> DataFrame:
    """(id, near, links): rows whose ``links`` add up to each text's number of similar texts.

    ``near`` is a text of the same class; together these connect each class.
    """
    shared = settle(branches(texts, depth))
    large = shared.filter(F.col("n") > BRANCH)
    pairs = settle(candidates(shared.filter(F.col("n") <= BRANCH)))
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")).distinct()
    grams = settle(gram_sets(docs, ends, size))
    blocks = settle(blocks_of(large, grams))
    met = large.join(blocks, "id").select("branch", "block").distinct()
    block_pairs = settle(met.withColumnRenamed("block", "left").join(met.withColumnRenamed("block", "right"), "branch")
                         .filter(F.col("left") <= F.col("right")).select("left", "right").distinct())
    # pairs of texts whose blocks are compared as a whole would count twice
    place = lambda end: blocks.select(F.col("id").alias(end), F.col("block").alias(f"block_{end}"))
    alone = (pairs.join(place("a"), "a", "left").join(place("b"), "b", "left")
             .withColumn("left", F.when(F.col("block_a").isNotNull() & F.col("block_b").isNotNull(), F.least("block_a", "block_b")))
             .withColumn("right", F.greatest("block_a", "block_b"))
             .join(block_pairs, ["left", "right"], "left_anti").select("a", "b"))
    links = settle(verified(alone, grams, threshold))
    return settle(compared_blocks(block_pairs, blocks, grams, threshold)
                  .union(links.select("a", "b", F.lit(1).cast("long")))
                  .union(links.select("b", "a", F.lit(1).cast("long"))))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                  threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per input row: ``class_id``, the smallest id of its class, and ``n_links``.

    Texts are linked when the Jaccard similarity of their ``size``-word
    n-grams is at least ``threshold``; classes are what links connect.  Words
    are lower-case runs of letters and digits.  Texts with the same words are
    one text in the join and always share a class.  ``n_links`` counts the
    other copies of a text and all texts similar to it, each of these once
    however many copies it has.  Texts without words are alone in their class.
    """
    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    signed = settle(signatures(source, size))
    texts = settle(signed.filter("sequence is not null").groupBy("sequence")
                   .agg(F.min_by("paths", "id").alias("paths"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("id")))
    links = all_links(texts.select("id", "paths"), source, size, threshold, matching_depth(threshold, recall))
    degree = links.groupBy("id").agg(F.sum("links").alias("links"))
    ways = links.filter("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b"))
    classes = (texts.select("id", "sequence", "copies").join(components(ways), "id", "left").join(degree, "id", "left")
               .select("sequence", F.coalesce("root", "id").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (signed.select("id", "sequence").join(classes, "sequence", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
