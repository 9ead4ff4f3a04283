"""Source distances against a plain count over the whole vocabulary; texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from wirebell.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n int, block string"


def table(spark, rows):
    return spark.createDataFrame([(k, *row, "x", 1, "y") for k, row in enumerate(rows)], SCHEMA)


def plain(rows, least, best):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(own):
            total = sum(own[term] for term in kept)
            return {term: 1 + 10**9 * (own[term] + 5) // (total + 5 * len(kept)) for term in kept}

        whole = shares(sum((counts[lang, source] for source in sources), Counter()))
        by = {source: shares(counts[lang, source]) for source in sources}
        for source in sources:
            pairs = [(-sum(abs(by[source][t] - by[other][t]) for t in kept), other.encode()) for other in sources - {source}]
            terms = [(whole[t] - by[source][t], t.encode()) for t in kept
                     if counts[lang, source][t] and by[source][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_distances_and_terms_equal_a_plain_count(spark):
    rng = random.Random(3)
    vocabulary = ["Haus", "haus", "Ö", "ö", "深圳", "a", "The"] + [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)]
    rows = []
    for _ in range(400):
        source = rng.choice(["hot", "hot", "hot", "s1", "s2", "", None, "s3"])
        top = 30 if source == "s1" else 207
        words = [vocabulary[min(int(rng.paretovariate(0.6)), top) - 1] for _ in range(rng.randrange(40))]
        rows.append((rng.choice([" ", "1", "_-"]).join(words), rng.choice(["en", "en", "en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("x y", "fr", "b"), ("12 !", None, None), ("far " * 50_000, "en", "s2")]
    got = divergence.source_divergence(table(spark, rows).repartition(4), least_docs=12, best=9)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 12, 9)


def test_runs_give_the_distance_of_whole_columns():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 3, 40), rng.integers(0, 2, 40)
        runs = []
        for column in (a, b):
            ends = np.append(np.flatnonzero(column[1:] != column[:-1]) + 1, 40)
            runs += [ends, column[ends - 1]]
        assert divergence.run_distance(*runs) == np.abs(a - b).sum()


def test_no_documents(spark):
    assert divergence.source_divergence(table(spark, [])).count() == 0
