"""A worker scans few pages at a time, however many Spark hands it."""

import pyarrow as pa
import pytest

from wirebell.functions.arrow import BATCH_CHARS
from wirebell.operators import pages


@pytest.fixture()
def scans(spark, monkeypatch):
    """Run an extraction's worker function here on one large batch of made-up pages; returns its result batches."""
    def run(extract):
        crawl = spark.createDataFrame([("u", "")], "url string, html string")
        taken = []
        original = type(crawl).mapInArrow
        monkeypatch.setattr(type(crawl), "mapInArrow", lambda df, f, schema, *rest: taken.append(f) or original(df, f, schema, *rest))
        extract(crawl)
        html = "<a href='/x'>link</a><article><strong>block</strong>" + "text " * 400
        batch = pa.RecordBatch.from_pydict({"page_id": [str(n) for n in range(2000)], "html": [html] * 2000})
        return list(taken[0](iter([batch]))), BATCH_CHARS // len(html)
    return run


def test_anchors_are_extracted_from_few_pages_at_a_time(scans):
    results, most = scans(pages.extract_anchors)
    assert max(r.num_rows for r in results) <= most
    assert [i for r in results for i in r["page_id"].to_pylist()] == [str(n) for n in range(2000)]


def test_articles_are_extracted_from_few_pages_at_a_time(scans):
    results, most = scans(pages.article_facts)
    assert max(r.num_rows for r in results) <= most
    assert sum(r.num_rows for r in results) == 2000
    assert results[0]["blocks"][0].as_py() == [{"pos": 0, "text": "block", "inner_html": "block"}]
