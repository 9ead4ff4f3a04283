"""The text operators applied to the stored tables: one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebell.llm import (bpe, collocations, credentials, decontaminate, divergence, exact, extraction, licenses,
                          neighbours, passages, similar, toxicity, urls)

#: Tokenizer definition used by the encoding jobs, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Labelled texts that the toxicity model is fitted on, at most.
TRAINING_ROWS = 6_000
#: Site rules: host and path beginning, and the verdict.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and damaged notices of every document."""
    return licenses.license_scan(read(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with live-looking ones told from copied examples."""
    return credentials.secret_digest(credentials.secret_scan(read(spark, tables_dir, "documents")))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip_digest(read(spark, tables_dir, "documents"), tokenizer_path())


def held_out(doc_id: str) -> Column:
    """Documents whose labels the toxicity model never sees: one in five, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Fit on at most TRAINING_ROWS labelled documents that aren't held out, chosen by a hash of the id."""
    chosen = (read(spark, tables_dir, "labels").filter(~held_out("doc_id") & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS))
    # at most TRAINING_ROWS narrow rows, so sending them to every executor is bounded
    labelled = read(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return toxicity.fit_toxicity(labelled)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of held-out ones."""
    scored = toxicity.score_toxicity(read(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return urls.judge_urls(read(spark, tables_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 words that earlier documents hold."""
    return passages.without_repeats(read(spark, tables_dir, "documents")).drop("kept")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return decontaminate.benchmark_overlap(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts that every document belongs to."""
    return similar.similar_texts(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return neighbours.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extraction.extract_text(read(spark, tables_dir, "pages"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact.exact_duplicates(read(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words in every language whose words belong together most."""
    return collocations.collocations(read(spark, tables_dir, "documents"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word frequencies of the sources of each language lie apart, and by which terms."""
    return divergence.source_divergence(read(spark, tables_dir, "documents"))
