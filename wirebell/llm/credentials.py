"""Find credentials in texts and tell live-looking ones from copied examples.

Three fixed patterns find candidates anywhere.  Each candidate's value is then
counted over the whole corpus: a value that many owners publish, or that stands
in many repositories, is an example from documentation; others look live.  Long mixed
tokens are too common to report by pattern alone, so they count as secrets
only where that ownership test singles them out.  Everything is DataFrame
expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.llm.common import settle, text_or_empty

#: kind, pattern, the group that holds the value, and the shortest value that counts; in order of report.
KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}", 0, 32),
]
#: Texts without any of these can't match; a plain search is far cheaper than the pattern.
NEEDED = {"assign": ("=", ":"), "access": ("AKIA",)}
#: Kinds reported wherever the pattern matches; the others need the ownership test.
CERTAIN = ("assign", "access", "hex")
SPAN = "struct<start:int,rank:int,kind:string,end:int,value:bigint>"


def matches(text: Column, rank: int) -> Column:
    """Array of spans of one kind, in code points, leftmost and not overlapping.

    ``split`` gives what stands between the matches, so adding up the lengths
    of gaps and matches gives each match's position in one pass.
    """
    kind, pattern, group, least = KINDS[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pieces = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"),
                          found.alias("hit"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["hit"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(piece["value"]).alias("value"))
        keep = F.length(piece["value"]) >= least
        if kind == "opaque":
            for needed in ("[a-z]", "[A-Z]", "[0-9]"):
                keep &= piece["value"].rlike(needed)
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pieces, start, step, lambda state: state["spans"])
    possible = reduce(Column.__or__, (text.contains(mark) for mark in NEEDED.get(kind, ("",))))
    return F.when(possible & text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def ownership(spans: DataFrame) -> DataFrame:
    """Per value: how many owners publish it, in how many repositories.

    Repeats are removed per (value, owner, repository) first and counted per
    owner next, so a value that a third of all rows share is reduced before
    each shuffle.
    """
    return (spans.groupBy("value", "owner", "repo").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repos"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repos")))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id",
                owner_col: str = "source", example_owners: int = 3, example_repos: int = 10) -> DataFrame:
    """One row per input row: its secrets, and which of them look live.

    ``base`` holds the spans of the certain kinds, ``secrets`` these and the
    opaque tokens of a single owner that aren't examples; both are ordered by
    start, then kind.  A value is an example from ``example_owners`` owners on,
    or from ``example_repos`` repositories on, even if one owner holds them all.
    ``n_example`` counts these, ``n_live`` the others.  A null or empty text has none.  Null owners or
    repositories count as one unnamed owner or repository.  Repeated rows give
    repeated results.
    """
    text = text_or_empty(text_col)
    found = settle(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
        F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"),
        F.array_sort(F.concat(*(matches(text, rank) for rank in range(len(KINDS))))).alias("spans")))
    each = found.select("id", "text_hash", "repo", "owner", F.explode("spans").alias("span")).select(
        "*", F.col("span.value").alias("value"))
    judged = (each.join(ownership(each), "value")
              .groupBy(F.col("id").alias("judged_id"), F.col("text_hash").alias("judged_hash"))
              .agg(F.array_sort(F.collect_set(F.struct("span.*", "owners", "repos"))).alias("judged")))
    same = F.col("id").eqNullSafe(F.col("judged_id")) & (F.col("text_hash") == F.col("judged_hash"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:bigint,owners:bigint,repos:bigint>>")
    sure = lambda s: s["kind"].isin(*CERTAIN)
    example = lambda s: (s["owners"] >= example_owners) | (s["repos"] >= example_repos)
    result = (found.join(judged, same, "left").withColumn("judged", F.coalesce("judged", none))
              .withColumn("secrets", F.filter("judged", lambda s: sure(s) | ((s["owners"] == 1) & ~example(s)))))
    return result.select(
        F.col("id").alias(id_col), F.filter("judged", sure).alias("base"), "secrets",
        F.size(F.filter("secrets", lambda s: ~example(s))).alias("n_live"),
        F.size(F.filter("secrets", example)).alias("n_example"))


def secret_digest(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind and the spans in writing, one row per row of ``secret_scan``."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(id_col, *(count(kind) for kind in CERTAIN),
                          F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                          written(F.col("secrets")).alias("spans"), "n_live", "n_example")
