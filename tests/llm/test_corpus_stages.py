"""The corpus pipeline on small tables; texts and credentials are made up for the test."""

import random

import pytest

import corpus_pipeline


def text(seed, count=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(count))


DOCS = "doc_id long, text string, source string, lang string, id string, words array<string>"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    item = text(1, 40)
    texts = {k: text(k) + (" you blarg" if k % 4 == 0 else "") for k in range(100, 300)}
    texts |= {1: text(5), 2: text(5), 3: text(5) + " more", 4: f"{text(6)} {item}", 5: "AKIA" + "Q7" * 8, 6: None, 7: ""}
    rows = [(k, t, f"s{k}", None, "x", None) for k, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(100, 300)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_only_what_it_is_for(spark, tables):
    kept = {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()}
    assert kept == {k for k in range(100, 300) if k % 4} | {1, 6, 7}


def test_stages_pass_on_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        assert result.count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns, name
