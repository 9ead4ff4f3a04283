"""Judge URLs by rules, and by the words in their names where no rule fits.

Host names run words together ("freecasinobets").  A unigram model splits them
at the most probable word borders (Viterbi), and multinomial naive Bayes scores
the words of host and path.  Word frequencies come from the pages themselves,
the weights for judging from labelled names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import settle, text_or_empty

#: Labelled names for training, words separated by spaces: unwanted sites, then wanted ones.
BLOCKED = """casino win; free casino; online casino bonus; poker king; slots jackpot; free bets; best bets; sports betting;
cheap pills; buy pills online; pharmacy discount; cheap meds; viagra; diet pills; ads track; ad server; track click;
ads network; banner ads; pop ads; spam farm; link farm; seo spam; click farm; get rich; easy money; fast loans;
payday loans; crypto double; free prizes; win prizes; lottery winner; replica watches; cheap watches; adult cams;
hot singles; xxx videos; porn tube; warez download; free cracks; keygen; miracle cure; weight loss trick"""
ALLOWED = """news; daily news; blog; my blog; city library; state university; open source; science journal; recipes;
home cooking; garden tips; travel notes; photo album; music school; history museum; weather report; health center;
public health; local times; free library; money advice; sports news; watch repair; video lectures; download center;
track and field; farm life; family farm; books; docs; wiki; forum; help; shop; store; school; town council; research;
mobile; english; article; page; index; about; contact; win the cup; best practice; online course; cheap eats"""

LETTERS = re.compile(r"[^\W\d_]+")
MAX_WORD = 24
#: Words whose frequency the model knows, at most: the most frequent ones.
VOCABULARY = 50_000
#: A run of letters in a name is a word if so many sites use it; else it may be several words run together.
WORD_SITES = 3


class UrlModel:
    """Word costs for splitting names, and word weights for judging them; small and picklable."""

    def __init__(self, blocked: Sequence[str], allowed: Sequence[str], counts: Mapping[str, int] | None = None):
        labelled = [Counter(w for name in names for w in LETTERS.findall(name.lower())) for names in (blocked, allowed)]
        words = labelled[0] | labelled[1]
        # half of the probability goes to the labelled names, so that their words are known in any corpus
        known = [(c, sum(c.values())) for c in (words, counts or {}) if c]
        self.costs = {word: -math.log(sum(c.get(word, 0) / total for c, total in known) / len(known))
                      for c, _ in known for word in c}
        self.unknown = max(self.costs.values()) + 2
        sizes = [sum(names.values()) + len(words) for names in labelled]
        self.weights = {word: math.log((labelled[0][word] + 1) / sizes[0]) - math.log((labelled[1][word] + 1) / sizes[1])
                        for word in words}
        #: Names of unwanted sites are the rarer kind.
        self.prior = -1.0

    def split(self, name: str) -> list[str]:
        """The most probable words of a run of letters; letters outside known words stay together."""
        best: list[tuple[float, int, bool]] = [(0.0, 0, False)]
        for end in range(1, len(name) + 1):
            # an unknown word costs more with each letter, so that short words aren't cut out of it
            cost, _, inside = best[end - 1]
            options = [(cost + 1.5 + (0 if inside else self.unknown), end - 1, True)]
            for start in range(max(0, end - MAX_WORD), end):
                if name[start:end] in self.costs:
                    options.append((best[start][0] + self.costs[name[start:end]], start, False))
            best.append(min(options))
        pieces, end = [], len(name)
        while end:
            _, start, loose = best[end]
            while loose and start and best[start][2]:
                start = best[start][1]
            pieces.append(name[start:end])
            end = start
        return pieces[::-1]

    def score(self, host: str, path: str) -> tuple[list[str], float]:
        """The words found, and the log odds that the site is unwanted."""
        words = [word for name in LETTERS.findall(f"{host.rpartition('.')[0]} {path}".lower()) for word in self.split(name)]
        return words, self.prior + sum(self.weights.get(word, 0.0) for word in words)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def word_counts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> dict[str, int]:
    """How often the most frequent words stand in the hosts, paths and texts of the pages.

    A site's own name is not counted in its texts, since it may be several
    words run together.  Pages without the column ``html_col`` have no texts.
    """
    url = F.col(url_col).cast("string")
    html = text_or_empty(html_col) if html_col in pages.columns else F.lit("")
    words = lambda text: F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")
    parts = pages.select(url_host(url).alias("host"), url_path(url).alias("path"), html.alias("html"))
    site = F.regexp_replace("host", r"^(www|m|blog)\.", "").alias("site")
    names = (parts.select(site, words(F.concat_ws(" ", F.regexp_replace("host", r"\.[^.]*$", ""), "path")))
             .groupBy("word", "site").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sites"))
             .filter(F.col("sites") >= WORD_SITES).select("word", "n"))
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&#?\w+;", " ")
    texts = (parts.select("host", words(shown)).filter(~F.col("host").contains(F.col("word")))
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    counted = settle(names.union(texts).filter(F.length("word").between(1, MAX_WORD))
                     .groupBy("word").agg(F.sum("n").alias("n")))
    # the least frequency that leaves no more than VOCABULARY words to collect
    held, least = 0, None
    for n, many in sorted(counted.groupBy("n").count().collect(), reverse=True):
        held += many
        if held > VOCABULARY:
            break
        least = n
    return {row["word"]: row["n"] for row in counted.filter(F.col("n") >= F.lit(least)).collect()}


def rule_verdict(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.

    A rule is a host and a path beginning.  It fits the host and its subdomains.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               model: UrlModel | None = None) -> DataFrame:
    """One row per input row: host, path, the rule that decided, the verdict and the words found.

    The longest rule that fits decides; otherwise the words do.  A null URL or
    one without ``://`` has an empty host and path, fits no rule and is allowed.
    Repeated rows give repeated results.  Without a ``model``, one is made from
    the words of these pages and the labelled names.
    """
    model = model or UrlModel(BLOCKED.split(";"), ALLOWED.split(";"), word_counts(pages, url_col))

    def make():
        judge = lru_cache(maxsize=50_000)(model.score)

        def apply(batch):
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            found = [judge(host, path) for host, path in zip(hosts, paths)]
            ruled = batch.column("ruled").to_pylist()
            return {**{name: batch.column(name) for name in ("id", "host", "path")},
                    "rule": [r and r["rule"] for r in ruled],
                    "verdict": [r["verdict"] if r else "block" if odds > 0 else "allow"
                                for r, (_, odds) in zip(ruled, found)],
                    "words": [words for words, _ in found], "log_odds": [odds for _, odds in found]}

        return apply

    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    source = parts.withColumn("ruled", rule_verdict(F.col("host"), F.col("path"), rules))
    kind = pages.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, host string, path string, rule string, verdict string, words array<string>, log_odds double"
    return map_rows(source, "path", make, schema).withColumnRenamed("id", id_col)
