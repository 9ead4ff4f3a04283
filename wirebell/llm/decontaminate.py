"""Find benchmark items in training texts, also where single words were changed.

Spaced seeds are masks over consecutive words that ignore some places, so a
changed word at an ignored place does no harm.  The hashes of all masks at all
places of the benchmark are joined with those of the training texts.  A hit
tells where a text may hold an item; all words of the item are then compared
with the text's words there.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.llm.common import text_or_empty

#: 1 compares the word at that place, 0 ignores it.  Any item of 3 or more words, of which at most a fifth
#: are changed, has three equal words in a row, or is one of 5 words with the middle one changed.
MASKS = ("111", "11011")
#: Seeds of the benchmark that one join sends to every executor, at most.
BLOCK_SEEDS = 400_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; anything beyond ASCII counts as a letter."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def seeds(texts: DataFrame, carried: list[str]) -> DataFrame:
    """Every mask's hash at every place: ``carried`` columns, mask, place, seed.

    Shifted copies of the word array stand side by side, so that each place
    becomes one row with all the words under the masks.
    """
    span = max(map(len, MASKS))
    shifted = F.arrays_zip(*(F.slice("words", k + 1, F.greatest(F.size("words") - k, F.lit(0))).alias(f"w{k}")
                             for k in range(span)))
    rows = texts.select(*carried, F.posexplode(shifted).alias("place", "at"))
    hashes = []
    for number, mask in enumerate(MASKS):
        used = [F.col(f"at.w{k}") for k, bit in enumerate(mask) if bit == "1"]
        hashes.append(F.when(used[-1].isNotNull(), F.xxhash64(F.lit(number), *used)))
    return (rows.select(*carried, "place", F.posexplode(F.array(*hashes)).alias("mask", "seed"))
            .filter("seed is not null"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least_words: int = 12,
                      least_share: float = 0.8) -> DataFrame:
    """One row per document, item and place where the document holds (most of) the item.

    An overlap counts from ``least_words`` equal words at equal distances, or
    from ``least_share`` of the item's words.  Places are found by three equal
    words in a row, or by two on either side of a changed one.  Items of one or
    two words aren't searched; null and empty texts match nothing.  Repeated
    rows give the same overlaps once.  The benchmark is joined in blocks of
    bounded size, each sent to every executor.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), words_of(text_or_empty(item_text_col)).alias("words"))
             .withColumn("item_key", F.xxhash64("item", "words")))
    total = items.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total * len(MASKS) // BLOCK_SEEDS) or 1
    text = text_or_empty(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), words_of(text).alias("words"))
    found = None
    for block in range(blocks):
        # every item is in one block as a whole
        part = items.filter(F.pmod("item_key", F.lit(blocks)) == block)
        wanted = seeds(part, ["item_key"]).withColumnRenamed("place", "item_place").distinct()
        hits = seeds(texts, ["id", "text_key"]).join(F.broadcast(wanted), ["mask", "seed"])
        found = hits if found is None else found.unionByName(hits)
    places = (found.select(F.col("id").alias("found_id"), F.col("text_key").alias("found_key"), "item_key",
                           (F.col("place") - F.col("item_place")).alias("first_word")).distinct()
              .join(items.select("item_key", "item", F.col("words").alias("item_words")).dropDuplicates(["item_key"]), "item_key"))
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    equal = F.filter("item_words", lambda word, k: F.get("words", F.col("first_word") + k) == word)
    overlaps = (texts.join(places, same).select("id", "item", "first_word", F.size(equal).alias("n_equal"),
                                                F.size("item_words").alias("n_item"))
                .withColumn("share", F.col("n_equal") / F.col("n_item")))
    return (overlaps.filter((F.col("n_equal") >= least_words) | (F.col("share") >= least_share))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "first_word", "n_equal", "share").distinct())
