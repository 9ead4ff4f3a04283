"""String expressions with JavaScript-compatible semantics.

Quiz extraction follows web-page string conventions: trimming removes every
Unicode space separator plus BOM and line terminators, lengths count UTF-16
code units, and white space in patterns means the same wide set.
Spark's ``trim`` only removes ASCII spaces and Java's ``\\s`` misses NBSP, so
the set is spelled out here once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space: tab, line feed, vertical tab, form feed, carriage
# return, every Unicode space separator (Zs), line and paragraph separators, BOM.
WS = r"[\t\n\x{0B}\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

# Quiz wording.  The keyword a search-result link must contain, the two exact
# answer markers, and the words that disqualify a quiz title.
QUIZ_KEYWORD = "토스 행운퀴즈 정답"
ANSWER_MARKERS = ("정답 -", "정답:")
TITLE_STOP_WORDS = ("정답", "토스", "■", "bnt뉴스")


def strip(col: Column) -> Column:
    """Remove leading and trailing JavaScript white space."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return F.length(col) + F.regexp_count(col, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def contains_any(col: Column, needles) -> Column:
    cond = F.lit(False)
    for needle in needles:
        cond = cond | col.contains(needle)
    return cond


def has_marker(col: Column, markers=ANSWER_MARKERS) -> Column:
    """True when the text holds one of the exact answer markers."""
    return contains_any(col, markers)


def remove_first_marker(col: Column) -> Column:
    """Drop the first ``정답``, white space, one ``-`` or ``:``, white space."""
    return F.regexp_replace(col, rf"(?s)^(.*?)정답{WS}*[-:]{WS}*", "$1")
