"""Find licence notices in texts, also when they were retyped or damaged.

Exact phrases are counted by their words.  Longer notices are found with up to
``errors`` inserted, dropped or changed characters: a notice cut into
``errors + 1`` pieces keeps at least one piece intact, so every intact piece
is a seed, and only around seeds does the ``regex`` library verify the whole
notice with its bounded-error matching.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import accumulate

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import text_or_empty

#: Phrases whose words must stand consecutively, and the licence each names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Short notices, as lower-case words, that are also found with errors.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution": "cc",
    "all rights reserved": "reserved",
}

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = ("id {id_type}, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double, "
          "notices array<struct<label:string,first_word:long,last_word:long,errors:int>>")


def allowed_errors(notice: str) -> int:
    """One error for every 12 characters, four at most."""
    return min(4, len(notice) // 12)


def seeds_of(notice: str, errors: int) -> list[tuple[int, str]]:
    """The notice cut into ``errors + 1`` pieces of even length, each with its offset."""
    bounds = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(bounds, bounds[1:])]


def find_all(text: str, piece: str):
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


class NoticeScanner:
    """Scans one text at a time for exact phrases and damaged notices."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str]):
        self.phrases = dict(phrases)
        self.notices = []
        for notice, label in notices.items():
            errors = allowed_errors(notice)
            pattern = regex.compile(f"(?b)(?<![^ ])(?:{regex.escape(notice)}){{e<={errors}}}(?![^ ])")
            self.notices.append((label, len(notice), errors, seeds_of(notice, errors), pattern))

    def damaged(self, joined: str) -> list[tuple[str, int, int, int]]:
        """(label, start, end, errors) of every verified notice in the joined words."""
        found = set()
        for label, length, errors, seeds, pattern in self.notices:
            done = -1
            starts = sorted({max(0, at - offset - errors - 1)
                             for offset, piece in seeds for at in find_all(joined, piece)})
            for start in starts:
                if start < done:
                    continue
                hit = pattern.search(joined, start, min(len(joined), start + length + 3 * errors + 2))
                if hit:
                    found.add((label, hit.start(), hit.end(), sum(hit.fuzzy_counts)))
                    done = hit.end()
        return sorted(found, key=lambda x: x[1:])

    def scan(self, text: str) -> tuple:
        # bytes.lower() changes A-Z only
        words = WORD.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        joined = " ".join(words)
        places, base = [], set()
        for phrase, label in self.phrases.items():
            for at in find_all(f" {joined} ", f" {phrase} "):
                places.append(at)
                base.add(label)
        hits = self.damaged(joined)
        marks = sorted({*places, *(x for _, start, end, _ in hits for x in (start, end))})
        counts = accumulate(joined.count(" ", a, b) for a, b in zip([0, *marks], marks))
        word_at = dict(zip(marks, counts))
        spans = [{"label": label, "first_word": word_at[start], "last_word": word_at[end], "errors": wrong}
                 for label, start, end, wrong in hits]
        surest = max([1.0 if base else 0.0, *(1 - 0.1 * s["errors"] for s in spans)])
        firsts = [word_at[at] for at in places]
        return (len(words), len(places), min(firsts, default=None), max(firsts, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | {s["label"] for s in spans})), surest, spans)


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per input row: word count, exact phrase places, labels, score and notice spans.

    A null or empty text has no words, no labels and a score of 0.  Repeated
    rows give repeated results.  Positions count words from 0.  The score is 1
    for an exact phrase or notice and falls by 0.1 with each error.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def make():
        scanner = NoticeScanner(phrases, notices)

        def apply(batch):
            rows = [scanner.scan(text) for text in batch.column("text").to_pylist()]
            return {"id": batch.column("id"), **{name: [row[k] for row in rows] for k, name in enumerate(names)}}

        return apply

    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = SCHEMA.format(id_type=docs.schema[id_col].dataType.simpleString())
    return map_rows(source, "text", make, schema).withColumnRenamed("id", id_col)
