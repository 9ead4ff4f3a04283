"""Exact duplicates against a plain grouping; texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from wirebell.llm import exact

SCHEMA = "doc_id long, text string, digest string, row int, size string"


def table(spark, pairs):
    """Rows of (id, text) with extra columns whose names clash with the operator's own."""
    return spark.createDataFrame([(i, text, "x", 1, "y") for i, text in pairs], SCHEMA)


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("counters", [3, exact.COUNTERS])
def test_groups_equal_a_plain_grouping(spark, counters):
    rng = random.Random(1)
    texts = ["a hot text"] * 150 + ["a  hot\ttext"] * 50 + [None, "", " ", "\n ", "a hot text", "long " * 30_000]
    texts += [rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(150)]
    rng.shuffle(texts)
    pairs = list(enumerate(texts, start=-100))
    groups = defaultdict(list)
    for i, text in pairs:
        groups[normalised(text)].append(i)
    got = {r.doc_id: r for r in exact.exact_duplicates(table(spark, pairs).repartition(5), counters=counters).collect()}
    assert len(got) == len(pairs)
    for i, text in pairs:
        ids = groups[normalised(text)]
        digest = hashlib.sha256(normalised(text).encode()).hexdigest()
        assert tuple(got[i]) == (i, min(ids), len(ids), i == min(ids), digest)


def test_rows_with_equal_or_no_ids_leave_exactly_one(spark):
    pairs = [(5, "x"), (5, "x"), (None, "x"), (None, "y"), (None, "y"), (7, "z")]
    got = exact.exact_duplicates(table(spark, pairs)).collect()
    kept = Counter((r.keep_id, r.doc_id, r.group_size) for r in got if r.kept)
    assert kept == Counter([(5, 5, 3), (None, None, 2), (7, 7, 1)]) and len(got) == 6
    assert exact.exact_duplicates(table(spark, [])).count() == 0


def test_every_frequent_value_is_among_the_candidates(spark):
    rng = random.Random(2)
    values = [f"h{k}" for k in range(4) for _ in range(300)] + [f"r{rng.randrange(2000)}" for _ in range(1500)]
    rng.shuffle(values)
    found = exact.frequent_candidates(spark.createDataFrame([(v,) for v in values], "digest string").repartition(7), 12)
    found = {r.digest for r in found.collect()}
    assert {"h0", "h1", "h2", "h3"} <= found and len(found) <= 12


def test_lowering_keeps_what_stands_out():
    assert exact.lowered(Counter(a=5, b=3, c=2, d=1), 2) == Counter(a=3, b=1)
    assert exact.lowered(Counter(a=5, b=3), 2) == Counter(a=5, b=3)
