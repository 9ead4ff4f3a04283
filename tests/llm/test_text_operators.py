"""Text operators against plain versions of themselves; texts, credentials and pages are made up for the tests."""

import hashlib
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirebell.llm import bpe, credentials, decontaminate, extraction, licenses, neighbours, passages, similar, toxicity, urls

DOCS = "doc_id long, text string, source string, id string, words int"


def docs(spark, texts):
    """Rows with clashing extra columns; every text's place is its id."""
    return spark.createDataFrame([(k, text, f"s{k}", "x", 0) for k, text in enumerate(texts)], DOCS)


def rows(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def words(count, seed):
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(count)]


def test_licence_phrases_and_damaged_notices(spark):
    got = rows(licenses.license_scan(docs(spark, [
        "The MIT License. See mit-license too", "Licenced undr the Apache Licence, Version 2.0", None, "", "permit license"])))
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (7, 2, 1, 4, "mit")
    assert (got[1].n_base, got[1].labels) == (0, "apache") and got[1].notices[0].errors > 0
    assert [(got[k].n_base, got[k].labels, got[k].first_word) for k in (2, 3, 4)] == [(0, "", None)] * 3


def test_benchmark_items_are_found_with_changed_words(spark):
    item = words(30, 1)
    changed = item[:9] + ["other"] + item[10:]
    texts = [" ".join(words(50, 2) + item), " ".join(changed), " ".join(words(90, 3)), None, ""]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = decontaminate.benchmark_overlap(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_equal) for r in got) == [(0, 7, 50, 30), (1, 7, 0, 29)]
    assert decontaminate.benchmark_overlap(docs(spark, texts), bench.limit(0)).count() == 0


def test_short_benchmark_items_are_found_wherever_words_are_changed(spark):
    item, texts = words(15, 20), []
    for changed in itertools.combinations(range(15), 3):
        texts.append(" ".join(["before", *("other" if k in changed else word for k, word in enumerate(item)), "after"]))
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = decontaminate.benchmark_overlap(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.first_word, r.n_equal) for r in got) == [(k, 1, 12) for k in range(len(texts))]


def test_main_text_of_pages(spark):
    html = ("<body><nav><a href=/>Home</a></nav><div class=ad>Buy this now</div><article><h1>A &amp; B</h1><p>One\n two<p>Yes."
            "<div class='comments'><p>Nice story, thanks</p></div></article><footer>(c)</footer></body>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = rows(extraction.extract_text(pages), "page_id")
    assert (got[1].text, got[1].n_chars) == ("A & B\nOne two\nYes.", 18)
    assert [(got[k].text, got[k].n_chars) for k in (2, 3)] == [("", 0)] * 2


def test_repeated_passages_like_brute_force(spark):
    common, rng = words(70, 4), random.Random(5)
    texts = [None, "", " ".join(common), " ".join(common), "same " * 130, "same " * 90]
    for k in range(40):
        a = rng.randrange(40)
        texts.append(" ".join(words(rng.randrange(30), k) + common[a:a + rng.randrange(20, 70)] + words(20, k + 99)))
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i:i + 50]) for i in range(len(own) - 49)]
        gone = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        kept = " ".join(word for i, word in enumerate(own) if i not in gone)
        expected[k] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = rows(passages.without_repeats(docs(spark, texts)))
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in got.items()} == expected


def test_secrets_and_their_owners(spark):
    live, copied = "AKIA" + "Q7" * 8, "AKIA" + "Z9" * 8
    texts = [f"é token = 'abcdef1' {live}", *[f"key {copied}"] * 4, None, "", "password=token:secretvalue"]
    scanned = credentials.secret_scan(docs(spark, texts)).cache()
    got = rows(credentials.secret_digest(scanned))
    assert got[0].spans == "assign:2:18,access:20:40" and (got[0].n_live, got[0].n_example) == (2, 0)
    assert got[0].base_sha256 == hashlib.sha256(got[0].spans.encode()).hexdigest()
    assert (got[1].n_access, got[1].n_live, got[1].n_example) == (1, 0, 1)
    # the first match is too short to count and hides what follows it
    assert [got[k].spans for k in (5, 6, 7)] == ["", "", ""]


def test_values_in_many_repositories_of_one_owner_are_examples(spark):
    """The credentials are made up for the test."""
    copied, live, opaque = "AKIA" + "Z9" * 8, "AKIA" + "Q7" * 8, "Zq7_" * 9
    texts = [*[f"key {copied} {opaque}"] * 40, *[f"key {live} {opaque[1:]}"] * 2]
    one_owner = docs(spark, texts).withColumn("source", F.lit("hot"))
    got = rows(credentials.secret_digest(credentials.secret_scan(one_owner)))
    assert {(got[k].spans, got[k].n_live, got[k].n_example) for k in range(40)} == {("access:4:24", 0, 1)}
    assert {(got[k].spans, got[k].n_live, got[k].n_example) for k in (40, 41)} == {("access:4:24,opaque:25:60", 2, 0)}


def test_encoding_equals_one_call_of_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(6)
    parts = ["'s", "'", "ve", "the", "ing", "!", "<|endoftext|>", "é", "字", "é", "7", "_"]
    long = ["".join(rng.choice(parts) for _ in range(rng.randrange(300, 1500))) for _ in range(12)]
    texts = [None, "", "Plain TEXT,\tit's here ", "a" * 5000, *long]
    got = rows(bpe.encode_texts(docs(spark, texts), path))
    assert [got[k].ids for k in range(len(texts))] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    digest = rows(bpe.round_trip_digest(docs(spark, texts), path))
    for k, row in rows(bpe.decode_ids(bpe.encode_texts(docs(spark, texts), path), path)).items():
        assert digest[k].decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_token_digests_equal_the_tokenizer(spark):
    """Also while the memory for words is full all the time."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [" ".join(words(60, k)) + " it's Ünï 深圳 <|endoftext|>" for k in range(30)] + [None, "", " ", "x" * 3000]
    encoder = bpe.Encoder(bpe.read_definition(path))
    got = rows(bpe.round_trip_digest(docs(spark, texts), path))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(got[k]) == (k, len(ids), hashlib.sha256(data).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        encoder.ids.update((f"unused {k} {j}", b"") for j in range(bpe.REMEMBERED))
        own, back = encoder.round_trip([text or ""])[0]
        assert (own.tolist(), back) == (ids, decoded)


def test_similar_texts_like_brute_force(spark):
    rng, texts = random.Random(7), [None, "", "...", "two words", "Two, words!"]
    for group in range(12):
        base = words(120, 1000 + group)
        for _ in range(6):
            copy = base[:]
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    grams = []
    for text in texts:
        own = re.findall(r"[a-z0-9]+", (text or "").lower())
        grams.append({tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = rows(similar.similar_texts(docs(spark, texts)))
    assert [got[k].class_id for k in range(len(texts))] == root


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(8)
    texts = [" ".join(words(60, k) + (["you", rng.choice(["blarg", "blargs"])] if k % 4 == 0 else [])) for k in range(200)]
    labelled = docs(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.fit_toxicity(labelled.filter("doc_id < 120"))
    new = rows(toxicity.score_toxicity(docs(spark, texts + [None, ""]), model))
    assert all((new[k].score >= 0.5) == (k % 4 == 0) for k in range(120, 200))
    assert new[200].score == new[201].score < 0.5
    scorer = toxicity.ClauseScorer(model.weights)
    assert scorer.total("you are a blarg") > scorer.total("blarg") > scorer.total("he said blarg")


def test_url_rules_and_words(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    given = ["http://a.Example.com/en/1?x", "https://www.example.com/en/", "http://example.com", "http://freecasinobets.org/win",
             "http://citylibrary.org/news", None, "no url"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id int, url string")
    got = rows(urls.judge_urls(pages, rules), "page_id")
    assert [got[k].rule for k in range(7)] == ["example.com/en/", "www.example.com/en/", None, None, None, None, None]
    assert [got[k].verdict for k in range(7)] == ["block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert got[3].words == ["free", "casino", "bets", "win"] and (got[5].host, got[6].path) == ("", "")


def test_names_are_split_at_words_of_the_pages(spark):
    """The page texts are made up for the test."""
    html = "<p class=wide>The purple lantern and the casino stood near a quiet harbour</p>"
    given = [(k, f"http://site{k}.org/", html) for k in range(20)]
    given += [(k, "http://purplelanterncasino.org/", "<p>purplelanterncasino</p>") for k in range(20, 40)]
    got = rows(urls.judge_urls(spark.createDataFrame(given, "page_id int, url string, html string"), []), "page_id")
    assert got[20].words == ["purple", "lantern", "casino"]


@pytest.mark.parametrize("count", [3, 600])
def test_nearest_vectors_like_brute_force(spark, count):
    rng = random.Random(9)
    vectors = {k: [rng.gauss(0, 1) for _ in range(16)] for k in range(count)}
    odd = [(count, None), (count + 1, [0.0] * 16), (count + 2, [math.nan] * 16), (count + 3, [None] * 16), (count + 4, [1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    hits = total = 0
    for query in range(0, count, 100):
        best = sorted((math.dist(vectors[query], v), k) for k, v in vectors.items() if k != query)[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, len(best) + 1))
        assert all(abs(score - math.dist(vectors[query], vectors[k])) < 1e-12 for _, k, score in own)
        hits, total = hits + len({k for _, k in best} & {k for _, k, _ in own}), total + len(best)
    assert hits >= 0.9 * total


def test_many_copies_of_one_text_share_its_class(spark):
    """Each copy is near the original but not near most other copies."""
    rng, original = random.Random(10), words(300, 11)
    texts = []
    for _ in range(400):
        copy = original[:]
        for _ in range(6):
            copy[rng.randrange(300)] = "new" + str(rng.randrange(1000))
        texts.append(" ".join(copy))
    texts[217] = " ".join(original)
    assert {r.class_id for r in similar.similar_texts(docs(spark, texts)).collect()} == {0}


def test_copies_without_their_original_like_brute_force(spark):
    """More copies than a branch pairs one by one, in several blocks; most are near only some of the others."""
    rng, original, texts = random.Random(12), words(300, 13), []
    for _ in range(700):
        copy = original[:]
        for place in rng.sample(range(300), 4):
            copy[place] = "new" + str(rng.randrange(10**6))
        texts.append(" ".join(copy))
    grams = [{hash(tuple(own[i:i + 5])) for i in range(len(own) - 4)} for own in map(str.split, texts)]
    near = {k: [] for k in range(len(texts))}
    for a in near:
        for b in range(a):
            both = len(grams[a] & grams[b])
            if both / (len(grams[a]) + len(grams[b]) - both) >= 0.8:
                near[a].append(b)
                near[b].append(a)
    root = {}
    for start in near:
        todo = [start] if start not in root else []
        while todo:
            if (k := todo.pop()) not in root:
                root[k] = start
                todo += near[k]
    assert sum(map(len, near.values())) > 10_000
    got = rows(similar.similar_texts(docs(spark, texts)))
    assert {k: (r.class_id, r.n_links) for k, r in got.items()} == {k: (root[k], len(near[k])) for k in near}


NO_ROWS = {
    "licences": lambda d: licenses.license_scan(d),
    "passages": lambda d: passages.without_repeats(d),
    "secrets": lambda d: credentials.secret_digest(credentials.secret_scan(d)),
    "similar": lambda d: similar.similar_texts(d),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d.withColumn("toxic", F.lit(1)))),
    "pages": lambda d: extraction.extract_text(d.selectExpr("doc_id page_id", "text url", "text html")),
    "urls": lambda d: urls.judge_urls(d.selectExpr("doc_id page_id", "text url"), [("com/", "allow")]),
    "vectors": lambda d: neighbours.nearest_vectors(
        d.selectExpr("doc_id vec_id", "cast(null as array<double>) embedding"), F.lit(True)),
}


@pytest.mark.parametrize("name", NO_ROWS)
def test_empty_tables_give_empty_results(spark, name):
    assert NO_ROWS[name](docs(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("name", ["licences", "passages", "secrets", "similar", "toxicity", "pages", "urls"])
def test_repeated_rows_and_null_ids_keep_their_rows(spark, name):
    twice = docs(spark, ["one two", None, ""])
    unnamed = twice.withColumn("doc_id", F.lit(None).cast("long"))
    assert NO_ROWS[name](twice.union(twice).union(unnamed)).count() == 9
