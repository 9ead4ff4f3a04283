"""Score texts for toxicity by a weighted grammar of clauses.

Words are first rewritten as symbols: insult, threat, target, negation, reported
speech, or other.  Finite-state patterns over these symbols then match clauses,
so that "you are an idiot" counts more than a quoted or negated insult.  The
insults and their weights are learned from labelled texts, also as word
beginnings, which covers inflected forms; the other classes are closed lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import text_or_empty

#: Closed word classes of the grammar and their symbols.
CLASSES = {
    "T": "kill hurt destroy shoot stab burn attack beat strangle",
    "Y": "you your yours yourself u ur he she they them his her their tu vous du ihr usted ustedes",
    "N": "not never no isn't aren't wasn't don't didn't nicht kein ne pas jamais nunca",
    "R": "said says wrote quoted called reported claims claimed according dit sagte dijo",
    "|": ". ! ? ;",
}
#: Clause patterns over symbols, most specific first, and the factor each puts on the weights of its insults.
#: "I" is an insult, "." any other word, "|" the end of a clause.
GRAMMAR = [
    ("reported", r"R[.YN]{0,4}I+", 0.5),
    ("negated", r"N[.Y]{0,2}I+", 0.5),
    ("threat", r"T[.]{0,3}Y|Y[.]{0,3}T[.]{0,3}Y", 1.0),
    ("aimed", r"Y[.Y]{0,4}I+|I+[.]{0,2}Y", 1.5),
    ("bare", r"I+", 1.0),
]
#: Weight of a threat that holds no insult.
THREAT = 1.0
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;]")
STEMS = range(4, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words and of word beginnings (ending in ``*``), and the logistic line on the clause score."""

    weights: dict[str, float]
    slope: float
    offset: float


def terms(word: str):
    """The word itself and its beginnings, longest first."""
    yield word
    for size in reversed(STEMS):
        if size <= len(word):
            yield word[:size] + "*"


class Symbols(dict):
    """Word to symbol; works out a word when it first occurs and forgets all when it has grown too large."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights
        self.fixed = {word: symbol for symbol, words in CLASSES.items() for word in words.split()}

    def weight(self, word: str) -> float:
        return max((self.weights[t] for t in terms(word) if t in self.weights), default=0.0)

    def __missing__(self, word: str) -> str:
        if len(self) > 300_000:
            self.clear()
        symbol = self[word] = self.fixed.get(word) or ("I" if self.weight(word) > 0 else ".")
        return symbol


class ClauseScorer:
    """Runs the grammar over texts."""

    def __init__(self, weights: dict[str, float]):
        self.symbols = Symbols(weights)
        self.pattern = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern, _ in GRAMMAR))
        self.factors = {name: factor for name, _, factor in GRAMMAR}

    def clauses(self, text: str) -> list[tuple[str, float]]:
        """(pattern, weight) of every matched clause."""
        tokens = TOKEN.findall(text.lower())
        tape = "".join(map(self.symbols.__getitem__, tokens))
        if "I" not in tape and "T" not in tape:
            return []
        found = []
        for match in self.pattern.finditer(tape):
            insults = [tokens[k] for k in range(*match.span()) if tape[k] == "I"]
            weight = sum(map(self.symbols.weight, insults)) or THREAT
            found.append((match.lastgroup, weight * self.factors[match.lastgroup]))
        return found

    def total(self, text: str) -> float:
        return sum(weight for _, weight in self.clauses(text))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 least_toxic: int = 3, least_evidence: float = 9.0,
                 max_terms: int = 5000) -> ToxicityModel:
    """Learn insults from labelled texts; rows with a null label are left out.

    A term is an insult when at least ``least_toxic`` toxic texts hold it and it
    is ten times as frequent there as in the others, by more than chance explains
    (``least_evidence``, a log-likelihood ratio).  At most ``max_terms``
    terms, the surest, reach the driver.  Without toxic rows every text scores
    near 0.
    """
    rows = (labelled.filter(F.col(label_col).isNotNull())
            .select(text_or_empty(text_col).alias("text"), (F.col(label_col) == 1).cast("int").alias("toxic")))

    def count():
        def apply(batch):
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(TOKEN.findall(text.lower()))
                (toxic if label else clean).update({term for word in words for term in terms(word)})
            names = list(toxic | clean)
            return {"term": names, "toxic": [toxic[t] for t in names], "clean": [clean[t] for t in names]}

        return apply

    sizes = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    both = F.col("toxic") + F.col("clean")
    # log-likelihood ratio of the counts against chance
    evidence = (F.col("toxic") * F.log(F.col("toxic") / both / rate)
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - rate))).otherwise(0.0))
    odds = F.log((F.col("toxic") + 0.1) / F.lit(n_toxic + 1.0)) - F.log((F.col("clean") + 0.1) / F.lit(n_clean + 1.0))
    found = (map_rows(rows, "text", count, "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .filter(F.col("toxic") >= least_toxic).withColumn("odds", odds).withColumn("evidence", evidence)
             .filter((F.col("odds") >= math.log(10)) & (F.col("evidence") >= least_evidence))
             .orderBy(F.desc("evidence"), "term").limit(max_terms).collect())
    weights = {row["term"]: row["odds"] / math.log(1000) for row in found}

    def score():
        scorer = ClauseScorer(weights)
        return lambda batch: {"toxic": batch.column("toxic"),
                              "total": [round(scorer.total(t) * 4) / 4 for t in batch.column("text").to_pylist()]}

    table = (map_rows(rows, "text", score, "toxic int, total double")
             .groupBy(F.least("total", F.lit(50.0)).alias("total")).agg(
                 F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect())
    slope, offset = logistic_line([(r["total"], r["toxic"], r["n"]) for r in table])
    return ToxicityModel(weights, slope, offset)


def logistic_line(points: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Slope and offset that best explain (x, positives, rows), with a weak pull towards a slope of 3."""
    if not points:
        return 3.0, -3.0
    x, hits, n = (np.array(column, float) for column in zip(*points))
    x = np.log1p(x)
    line, prior = np.array([3.0, -3.0]), np.array([3.0, -3.0])
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        pull = 0.5 * np.eye(2)
        gradient = design.T @ (hits - n * chance) - pull @ (line - prior)
        step = np.linalg.solve(design.T @ (design * (n * chance * (1 - chance))[:, None]) + pull, gradient)
        line = line + np.clip(step, -2, 2)
    return float(line[0]), float(line[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` (0 to 1) and ``clauses`` (how many matched) of every row's whole text.

    A null or empty text matches nothing and gets the score of a clean text.
    """
    def make():
        scorer = ClauseScorer(model.weights)

        def apply(batch):
            found = [scorer.clauses(text) for text in batch.column("text").to_pylist()]
            totals = np.log1p([sum(weight for _, weight in clauses) for clauses in found])
            return {"id": batch.column("id"), "clauses": [len(clauses) for clauses in found],
                    "score": 1 / (1 + np.exp(-np.clip(model.slope * totals + model.offset, -30, 30)))}

        return apply

    source = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(source, "text", make, f"id {kind}, clauses int, score double").withColumnRenamed("id", id_col)
