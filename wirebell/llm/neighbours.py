"""Approximate nearest neighbours by multiprobe hashing.

Each of several tables hashes a vector by a few random projections, cut into
cells of one width (p-stable hashing for Euclidean distance).  A query looks
not only into its own cell but also into neighbouring ones, in the order in
which they are likely to hold near vectors: by how far the query lies from the
borders that have to be crossed.  Candidates of all tables are ranked by their
exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirebell.functions.arrow import map_rows
from wirebell.llm.common import settle

#: Queries sent to every task at a time.
BLOCK = 2_000


@dataclass(frozen=True)
class HashIndex:
    """Random projections of all tables, shifts and the width of a cell."""

    directions: np.ndarray  # tables x projections x dimensions
    shifts: np.ndarray
    width: float

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position of every vector on every projection, in cells: vectors x tables x projections."""
        return (np.einsum("nd,tpd->ntp", vectors, self.directions) / self.width) + self.shifts

    def cells(self, cells: np.ndarray) -> np.ndarray:
        """One number for each combination of cells."""
        return (cells.astype("i8") * (1_000_003 ** np.arange(cells.shape[-1], dtype="i8"))).sum(-1)

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The cells to look into, best first: queries x tables x count."""
        steps = np.array(list(product((0, -1, 1), repeat=self.shifts.shape[1])))
        found = np.empty((len(queries), len(self.shifts), min(count, len(steps))), "i8")
        # one query at a time: all steps of all queries wouldn't fit into memory
        for row, places in enumerate(self.places(queries)):
            inside = places - np.floor(places)
            # squared distance to the border crossed by each step
            cost = np.stack([np.zeros_like(inside), (1 - inside) ** 2, inside ** 2], -1)
            total = sum(cost[:, p][:, steps[:, p]] for p in range(steps.shape[1]))
            best = np.argsort(total, axis=-1, kind="stable")[:, :count]
            found[row] = self.cells(np.floor(places)[:, None, :] + steps[best])
        return found


def fit_index(vectors: DataFrame, tables: int, projections: int, sample: int) -> HashIndex:
    """Choose the width of a cell by the spread of at most ``sample`` vectors."""
    rows = np.array([row[0] for row in vectors.select("vector").limit(sample).collect()])
    random = np.random.default_rng(7)
    directions = random.standard_normal((tables, projections, rows.shape[1]))
    spread = np.einsum("nd,tpd->ntp", rows, directions).std()
    return HashIndex(directions, random.random((tables, projections)), 2 * float(spread) or 1.0)


def nearest(found: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The k best of the rows in ``found``, by distance and then id."""
    if len(found) > k:
        found = found[distances[found] <= np.partition(distances[found], k - 1)[k - 1]]
    return found[np.lexsort((ids[found], distances[found]))][:k]


def search(vectors: DataFrame, queries: np.ndarray, query_ids: np.ndarray, k: int,
           index: HashIndex | None, probes: int) -> DataFrame:
    """Per task, the k nearest candidates of every query; without an index every vector is one."""
    wanted = index.probes(queries, probes) if index else None

    def make():
        def apply(batch):
            ids = batch.column("vec_id").to_numpy()
            rows = np.stack(batch.column("vector").to_pylist()).astype(float) if len(ids) else np.zeros((0, queries.shape[1]))
            cells = index.cells(np.floor(index.places(rows))) if index else None
            out = []
            for number, (query, own) in enumerate(zip(queries, query_ids)):
                hit = np.ones(len(ids), bool)
                if index:
                    hit = np.zeros(len(ids), bool)
                    for table in range(cells.shape[1]):
                        hit |= np.isin(cells[:, table], wanted[number, table])
                hit &= ids != own
                at = np.flatnonzero(hit)
                distances = np.full(len(ids), np.inf)
                distances[at] = np.sqrt(((rows[at] - query) ** 2).sum(1))
                out += [(int(own), int(ids[row]), float(distances[row])) for row in nearest(at, distances, ids, k)]
            return dict(zip(("query_id", "vec_id", "score"), map(list, zip(*out)) if out else ([], [], [])))

        return apply

    return map_rows(vectors, "vector", make, "query_id long, vec_id long, score double")


def nearest_vectors(table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 10, tables: int = 24, projections: int = 8, probes: int = 16,
                    sample: int = 1_000) -> DataFrame:
    """Per query its ``k`` nearest other vectors: query_id, rank from 1, vec_id, score (Euclidean distance).

    Vectors that are null, all zero, hold a null or a non-finite number, or
    differ in length from most take no part.  Equal distances rank by the
    smaller id.  Queries that find fewer than ``k`` candidates are searched
    again among all vectors.  Queries are handled in blocks of bounded size.
    """
    vector = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col(id_col).isNotNull() & vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    clean = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("asked")).filter(
        F.coalesce(usable, F.lit(False)))
    common = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return table.sparkSession.createDataFrame([], schema)
    clean = clean.filter(F.size("vector") == common["size"])
    index = fit_index(clean, tables, projections, sample)
    asked = clean.filter("asked").select("vec_id", "vector")
    blocks = -(-asked.count() // BLOCK)
    result = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).collect()
        if not rows:
            continue
        ids, queries = np.array([row["vec_id"] for row in rows]), np.array([row["vector"] for row in rows])
        found = settle(ranked(search(clean, queries, ids, k, index, probes), k))
        full = {row["query_id"] for row in found.filter(F.col("rank") == k).select("query_id").collect()}
        few = np.array([own not in full for own in ids])
        if few.any():
            again = ranked(search(clean, queries[few], ids[few], k, None, probes), k)
            found = found.filter(~F.col("query_id").isin(ids[few].tolist())).unionByName(again)
        result = found if result is None else result.unionByName(found)
    return result if result is not None else table.sparkSession.createDataFrame([], schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query over all tasks, numbered from 1."""
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))
