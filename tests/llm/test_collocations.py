"""Phrase mining against a plain count of all phrases; texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from wirebell.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n int, word string, a string"


def table(spark, rows):
    return spark.createDataFrame([(k, text, lang, 1, "x", "y") for k, (text, lang) in enumerate(rows)], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows, least, best):
    """The same result by counting every phrase of one to three words."""
    out = []
    for lang in {lang or "und" for _, lang in rows}:
        f = Counter()
        for text, own in rows:
            if (own or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least:
                if len(phrase) == 2 and any(100 * b >= 50 * a for other, b in f.items() if b >= least and len(other) == 3
                                            and phrase in (other[:2], other[1:])):
                    continue
                cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], start=1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def texts(seed, count):
    rng = random.Random(seed)
    vocabulary = ["Zürich", "new", "york", "City", "the", "of", "a", "b", " x", "深圳", "é", "Ö", "ö"]
    rows = []
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(40)):
            words += ["new", "York", "city"] if rng.random() < 0.1 else [rng.choice(vocabulary[:rng.randrange(1, 14)])]
        glue = [" ", "\t", ", ", "\n", "  ", " ", " ", " "]
        rows.append(("".join(word + rng.choice(glue) for word in words), rng.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), (".;:", "fr"), ("one two " * 5, "it"), ("far away " * 9_000, "es")]


@pytest.mark.parametrize("shards, best", [(2, 2000), (3, 7)])
def test_phrases_equal_a_plain_count(spark, shards, best):
    rows = texts(shards, 120)
    got = collocations.collocations(table(spark, rows).repartition(3), shards=shards, best=best)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 10, best)


def test_full_slots_change_nothing(spark):
    """With 64 slots nearly every phrase is counted, each through one whole cycle."""
    rows = texts(9, 80)
    assert sorted(map(tuple, collocations.collocations(table(spark, rows), slots=64).collect())) == plain(rows, 10, 2000)


def test_rare_phrases_take_little_room(spark, monkeypatch):
    """Counts are stored as arrays of phrases, and a rare phrase only until it was counted everywhere."""
    tables, keep = [], collocations.stored
    monkeypatch.setattr(collocations, "stored", lambda df, name: tables.append(keep(df, name)) or tables[-1])
    rng = random.Random(5)
    rows = [(" ".join(f"w{rng.randrange(40)}" for _ in range(50)), "en") for _ in range(80)]
    docs = table(spark, rows).selectExpr("cast(doc_id AS int) AS deal", "lang", "text")
    found, _ = collocations.frequent_phrases(docs, 10, 2, 1 << 16)
    half, last = tables[1], tables[-1]
    assert half.selectExpr("sum(size(phrases))").first()[0] > 1000
    assert half.selectExpr("max(size(phrases))").first()[0] > 1
    assert last.where("n < 10 AND size > 0").count() == 0
    pairs = Counter(pair for text, _ in rows for pair in zip(text.split(), text.split()[1:]))
    assert found.where("size = 2").count() == sum(n >= 10 for n in pairs.values())


def test_scores_of_huge_counts_are_exact(spark):
    big = 3_000_000_000_017
    counts = spark.createDataFrame([(1, big), (2, big + 5), (3, big - 9)], "phrase long, n long")
    pair = spark.createDataFrame([(3, 2, big - 9, 1, 2, 1, 2)], "phrase long, size int, n long, l1 long, r1 long, l2 long, r2 long")
    assert collocations.scored(pair, counts).first().score == 1_000_000 * (big - 9) ** 2 // (big * (big + 5))


def test_no_texts(spark):
    assert collocations.collocations(table(spark, [])).count() == 0
    assert collocations.collocations(table(spark, [("a b", "en")])).count() == 0
