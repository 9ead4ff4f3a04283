"""Clean a corpus of documents for language-model training.

``STAGES`` run in order.  Each gets the documents that its predecessor kept,
decides over all of them, and returns the documents it keeps with their
columns unchanged; the last returns a digest of each document's tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirebell.llm import stages
from wirebell.session import scratch_path

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.without_near_copies),
    ("decontamination", stages.without_benchmark_text),
    ("secrets", stages.without_live_secrets),
    ("encoding", stages.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored in the shared scratch folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
