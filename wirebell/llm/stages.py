"""Steps of the corpus pipeline: each takes (spark, docs, tables_dir) and returns what it keeps.

All but the last return the columns of ``docs`` unchanged.  Documents with a
null or empty text pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.llm.bpe import round_trip_digest
from wirebell.llm.common import settle
from wirebell.llm.credentials import secret_scan
from wirebell.llm.decontaminate import benchmark_overlap
from wirebell.llm.queries import read, tokenizer_path, toxicity_model
from wirebell.llm.similar import similar_texts
from wirebell.llm.toxicity import score_toxicity


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``dropped``."""
    return docs.join(settle(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    return without(docs, score_toxicity(docs, toxicity_model(spark, tables_dir)).filter("score >= 0.5"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every class of similar texts."""
    return without(docs, similar_texts(docs).filter("doc_id <> class_id"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without(docs, benchmark_overlap(docs, read(spark, tables_dir, "benchmark")))


def without_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with credentials that look live; widely copied examples may stay."""
    return without(docs, secret_scan(docs).filter("n_live > 0"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of the text they decode to."""
    return round_trip_digest(docs, tokenizer_path())
