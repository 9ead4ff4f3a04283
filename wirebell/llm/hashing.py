"""Hashes of the words of many texts at once, in numpy.

A word's hash is a polynomial in its bytes with arbitrary coefficients, taken
modulo 2**64.  Running sums give all words of a batch in a few passes, with no
Python work per word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)

#: Bytes of words: lower-case letters, digits and everything beyond ASCII; or all but ASCII white space.
PLAIN = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
UNSPACED = np.array([b not in (32, 9, 10, 11, 12, 13) for b in range(256)])


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    values = np.full(size, base, U)
    values[:1] = 1
    return np.multiply.accumulate(values)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> U(30))) * U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> U(27))) * U(0x94D049BB133111EB)
    return values ^ (values >> U(31))


#: An arbitrary number for each byte.
CODES = mix(np.arange(1, 257, dtype=U) * U(BASE))


@dataclass
class Words:
    """Words of a batch of texts: hash, first byte and end byte of each, and each text's first word."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)


def hash_words(texts: pa.Array, kept: np.ndarray = PLAIN, lower: bool = True) -> Words:
    """Split the texts (no nulls) into runs of ``kept`` bytes and hash each run."""
    joined = [text.encode("utf-8", "surrogatepass") for text in texts.to_pylist()]
    starts = np.cumsum([0, *(len(text) + 1 for text in joined)])
    raw = b" ".join(joined) + b" "
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    inside = kept[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    size = 1 << max(16, int(len(data)).bit_length())
    sums = np.concatenate([np.zeros(1, U), np.cumsum(CODES[data] * powers(BASE, size)[:len(data)], dtype=U)])
    hashes = mix((sums[end] - sums[begin]) * powers(INVERSE, size)[begin])
    return Words(hashes, begin, end, np.searchsorted(begin, starts), np.frombuffer(raw, np.uint8))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; the last ``size - 1`` places have none."""
    if len(hashes) < size:
        return np.zeros(0, U)
    total = np.zeros(len(hashes) - size + 1, U)
    for k in range(size):
        total = total * U(BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(total)
