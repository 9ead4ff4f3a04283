"""Encode texts to token ids, and back, exactly as one call of the tokenizer would.

Tokens never reach across white space, so a text is encoded word by word and a
repeated word is looked up.  A long stretch without white space is encoded as
a tree: its halves are encoded on their own, then a window around each join is
encoded again and grown until both sides agree with it.  Byte-pair encodings
are right as a whole when every two neighbouring tokens are, so the spliced
result equals that of the whole stretch.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import text_or_empty

STRETCH = re.compile(r"[^ \t\n\r]+")
#: Characters of the leaves of the tree, and of the first window on each side of a join.
LEAF, REACH = 512, 32
#: Words in each half of a task's memory.
REMEMBERED = 200_000

Tokens = list[tuple[int, int, int]]


def encoded(tokenizer: Tokenizer, text: str, start: int, end: int) -> Tokens:
    """(id, start, end) of the tokens of ``text[start:end]``, in positions of ``text``."""
    got = tokenizer.encode(text[start:end], add_special_tokens=False)
    return [(i, a + start, b + start) for i, (a, b) in zip(got.ids, got.offsets)]


def may_begin(text: str, at: int) -> bool:
    """Whether a window may begin here: not next to an apostrophe, which splits words by what follows."""
    return at == 0 or "'" not in text[at - 1:at + 1]


def join(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens, cut: int, end: int) -> Tokens:
    """Tokens of a stretch from those of its two parts, which meet at ``cut``."""
    start = left[0][1] if left else cut
    reach = REACH
    while cut - reach > start or cut + reach < end:
        first = next((k for k in range(len(left) - 1, 0, -1)
                      if left[k][1] <= cut - reach and left[k - 1][2] <= left[k][1] and may_begin(text, left[k][1])), 0)
        window = encoded(tokenizer, text, left[first][1] if first else start, min(end, cut + reach))
        if first == 0 or (window and window[0] == left[first]):
            places = {token: k for k, token in enumerate(right) if token[1] < cut + reach}
            for k, token in enumerate(window[:-1]):
                at = places.get(token)
                if at and token[1] >= cut and right[at:at + 2] == window[k:k + 2]:
                    return left[:first] + window[:k] + right[at:]
        reach *= 2
    return encoded(tokenizer, text, start, end)


def encode_tree(tokenizer: Tokenizer, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of a stretch of text without white space, by halves that are joined upward."""
    bounds = [*range(0, len(text), leaf), len(text)]
    leaves = tokenizer.encode_batch([text[a:b] for a, b in zip(bounds, bounds[1:])], add_special_tokens=False)
    parts = [([(i, s + a, e + a) for i, (s, e) in zip(got.ids, got.offsets)], a, b)
             for got, a, b in zip(leaves, bounds, bounds[1:])]
    while len(parts) > 1:
        pairs = [(join(tokenizer, text, left, right, cut, end), start, end)
                 for (left, start, cut), (right, _, end) in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(pairs) * 2:]
    return [token[0] for token in parts[0][0]] if parts else []


@lru_cache(maxsize=4)
def tokenizer_of(definition: str) -> Tokenizer:
    # every core has a task of its own, so threads inside a task would only wait for each other
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes and decodes whole texts; remembers the ids of words seen before, and what they decode to.

    When ``ids`` and ``texts`` are full they become ``older``, and what was there
    is forgotten.  A word that is used again moves back, so frequent words stay.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizer_of(definition)
        # dicts of plain values, which the garbage collector needn't visit
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}
        self.older = self.ids, self.texts

    def learn(self, words: set[str]) -> None:
        new = words.difference(self.ids)
        if len(self.ids) + len(new) > REMEMBERED:
            self.older, self.ids, self.texts, new = (self.ids, self.texts), {}, {}, words
        again = new.intersection(self.older[0])
        for known, older in zip((self.ids, self.texts), self.older):
            known.update(zip(again, map(older.__getitem__, again)))
        new = new - again
        short = [word for word in new if len(word) <= LEAF]
        long = [word for word in new if len(word) > LEAF]
        rows = [got.ids for got in self.tokenizer.encode_batch_fast(short, add_special_tokens=False)]
        rows += [encode_tree(self.tokenizer, word) for word in long]
        self.ids.update(zip(short + long, [array("I", row).tobytes() for row in rows]))
        self.texts.update(zip(short + long, self.tokenizer.decode_batch(rows, skip_special_tokens=False)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [ids for ids, _ in self.round_trip(texts)]

    def round_trip(self, texts: list[str]) -> list[tuple[np.ndarray, str]]:
        """The ids of each text and the text that they decode to."""
        words = [STRETCH.findall(text) for text in texts]
        self.learn(set().union(*words))
        rows = []
        for row in words:
            ids = np.frombuffer(b"".join(map(self.ids.__getitem__, row)), "<u4")
            # without a decoder, tokens are joined by spaces, so words can be too; those without tokens are empty
            text = (" ".join(filter(None, map(self.texts.__getitem__, row))) if self.tokenizer.decoder is None
                    else self.tokenizer.decode(ids.tolist(), skip_special_tokens=False))
            rows.append((ids, text))
        return rows


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> Encoder:
    """One encoder per worker process: later tasks profit from the words it knows."""
    return Encoder(definition)


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` of every row's whole text, in row order; a null or empty text has no ids.

    ``tokenizer_path`` is a tokenizer definition (JSON) that the calling
    process can read; tasks get its contents.  Its tokens must not reach across
    white space.
    """
    definition = read_definition(tokenizer_path)

    def make():
        encoder = encoder_of(definition)
        return lambda batch: {"id": batch.column("id"), "ids": [
            ids.astype("i4") for ids in encoder.encode(batch.column("text").to_pylist())]}

    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(source, "text", make, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded_docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id") -> DataFrame:
    """The text that each row's ``ids`` stand for, special tokens included; null ids give the empty text."""
    definition = read_definition(tokenizer_path)

    def make():
        tokenizer = tokenizer_of(definition)
        return lambda batch: {"id": batch.column("id"), "text": tokenizer.decode_batch(
            [ids or [] for ids in batch.column("ids").to_pylist()], skip_special_tokens=False)}

    source = encoded_docs.select(F.col(id_col).alias("id"), "ids")
    kind = encoded_docs.schema[id_col].dataType.simpleString()
    return map_rows(source, "ids", make, f"id {kind}, text string").withColumnRenamed("id", id_col)


def round_trip_digest(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per row: the number of tokens and the SHA-256 of its ids and of the text they decode to.

    Encodes and decodes in one pass, so no ids are moved.  Ids are hashed as
    little-endian unsigned 32-bit integers, the decoded text as UTF-8.
    """
    definition = read_definition(tokenizer_path)

    def make():
        encoder = encoder_of(definition)

        def apply(batch):
            rows = encoder.round_trip(batch.column("text").to_pylist())
            return {"id": batch.column("id"), "n_tokens": [len(ids) for ids, _ in rows],
                    "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids, _ in rows],
                    "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for _, text in rows]}

        return apply

    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_rows(source, "text", make, schema).withColumnRenamed("id", id_col)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
