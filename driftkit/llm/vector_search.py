"""Nearest vectors by Euclidean distance, from a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to every task; each vector then
goes to one leaf.  A query walks the tree best bin first: a priority queue holds
the branches seen so far by their distance, and leaves come out nearest first.
How many vectors a query must pass is calibrated on sampled queries against an
exhaustive search of the whole table: more and more leaves are visited until the
wanted recall is reached.

Leaves and the queries that visit them are cut into blocks, so a leaf holding a
third of all vectors is searched by many tasks.  Distances are computed in
double precision from the original components.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, empty or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact distances in double precision, a few queries at a time."""
    out = np.empty((len(queries), len(vectors)))
    for i, q in enumerate(queries):
        difference = vectors - q
        out[i] = np.sqrt(np.einsum("ij,ij->i", difference, difference))
    return out


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest other vectors of each query, ties to smaller ids."""
    rows = []
    for query_id, distance in zip(query_ids, _distances(queries, vectors), strict=True):
        distance[ids == query_id] = np.inf
        edge = np.partition(distance, k - 1)[k - 1] if len(ids) > k else np.inf
        near = np.flatnonzero((distance <= edge) & np.isfinite(distance))
        near = near[np.lexsort((ids[near], distance[near]))[:k]]
        rows.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": distance[near]}))
    return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


@dataclass(frozen=True)
class Tree:
    """Centres of every branch; a node's children are consecutive, and a node without any is a leaf."""

    centres: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those in nearer branches first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            below = np.arange(self.first_child[node], self.first_child[node] + self.children[node])
            for distance, child in zip(((self.centres[below] - query) ** 2).sum(axis=1), below, strict=True):
                heapq.heappush(queue, (float(distance), int(child)))

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, down the nearest branches."""
        node = np.zeros(len(vectors), np.int64)
        while (open_ := self.children[node] > 0).any():
            for parent in np.unique(node[open_]):
                rows = np.flatnonzero(node == parent)
                first = self.first_child[parent]
                centres = self.centres[first : first + self.children[parent]]
                far = (centres**2).sum(axis=1) - 2 * vectors[rows] @ centres.T
                node[rows] = first + far.argmin(axis=1)
        return node


def fit_tree(sample: np.ndarray, branches: int = 8, leaf_size: int = 64, seed: int = 5) -> Tree:
    """Split the sample by k-means again and again until a branch has at most ``leaf_size`` vectors or one value."""
    rng = np.random.default_rng(seed)
    centres, first_child, children = [sample.mean(axis=0) if len(sample) else np.zeros(1)], [0], [0]
    waiting = [(0, sample)]
    while waiting:
        node, rows = waiting.pop()
        distinct = np.unique(rows, axis=0) if len(rows) > leaf_size else rows[:1]
        if len(distinct) < 2:
            continue
        found = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(10):
            nearest = ((found**2).sum(axis=1) - 2 * rows @ found.T).argmin(axis=1)
            found = np.array([rows[nearest == b].mean(axis=0) for b in np.unique(nearest)])
        nearest = ((found**2).sum(axis=1) - 2 * rows @ found.T).argmin(axis=1)
        parts = [rows[nearest == b] for b in range(len(found))]
        if max(map(len, parts)) == len(rows):
            continue
        first_child[node], children[node] = len(centres), len(found)
        for centre, part in zip(found, parts, strict=True):
            waiting.append((len(centres), part))
            centres.append(centre)
            first_child.append(0)
            children.append(0)
    return Tree(np.array(centres), np.array(first_child), np.array(children))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float64) if len(vectors) else np.zeros((0, 1))


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of what several blocks found for each query."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_all(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Exhaustive search for a bounded number of queries, which go to every task."""
    ids, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _nearest(ids, wanted, batch["vec_id"].to_numpy(), _matrix(batch["vector"]), k)

    return _merged(vectors.mapInPandas(search, FOUND), k)


def _calibrate(tree: Tree, held: np.ndarray, queries: np.ndarray, true_leaves: list[np.ndarray], recall: float) -> float:
    """The share of all vectors that queries must pass for the wanted share of true neighbours to be among them."""
    needed = []
    for query, leaves in zip(queries, true_leaves, strict=True):
        passed, seen = {}, 0.0
        for leaf in tree.leaves(query):
            seen += held[leaf]
            passed[leaf] = seen
        needed += [passed[leaf] for leaf in leaves]
    return float(np.quantile(needed, recall, method="higher")) / max(held.sum(), 1) if needed else 1.0


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    max_sample: int = 20_000,
    max_trials: int = 200,
    seed: int = 5,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other rows of every row of ``vectors`` where ``is_query``.

    ``vectors`` has columns vec_id and embedding, all of one length.  Vectors
    that are null, zero or hold null or non-finite components take no part.
    The tree is fitted on at most ``max_sample`` vectors and the leaf visits
    calibrated on at most ``max_trials`` queries; every vector is indexed and
    every query answered.  A vec_id that repeats is never its own neighbour.
    """
    good = (
        vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
        .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
        .checkpoint()
    )
    some = lambda rows, n, salt: rows.orderBy(F.xxhash64("vec_id", F.lit(seed + salt)), "vec_id").limit(n)
    sample = _matrix(some(good, max_sample, 0).select("vector").toPandas()["vector"])
    tree = fit_tree(sample, seed=seed)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf(_matrix(batch["vector"])))

    indexed = good.mapInPandas(place, "vec_id long, vector array<double>, asks boolean, leaf long").checkpoint()
    held = np.zeros(len(tree.centres))
    for leaf, count in indexed.groupBy("leaf").count().collect():
        held[leaf] = count

    trials = some(good.filter("asks"), max_trials, 1).select("vec_id", "vector").toPandas().drop_duplicates("vec_id")
    if not len(trials):
        return good.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    true = _search_all(good, trials, k).join(indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    by_query = true.groupby("query_id")["leaf"].apply(np.array).to_dict()
    true_leaves = [by_query.get(q, np.zeros(0, int)) for q in trials["vec_id"]]
    share = _calibrate(tree, held, _matrix(trials["vector"]), true_leaves, recall)
    least = max(share * held.sum(), min(k + 1, held.sum()))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                seen = 0.0
                for leaf in tree.leaves(np.asarray(vector)):
                    if held[leaf]:
                        rows.append((leaf, query_id, vector))
                    seen += held[leaf]
                    if seen >= least:
                        break
            yield pd.DataFrame(rows, columns=["leaf", "query_id", "query"])

    visits = good.filter("asks").select("vec_id", "vector").mapInPandas(visit, "leaf long, query_id long, query array<double>").checkpoint()
    sizes = [
        (leaf, int(np.ceil(held[leaf] / VECTORS_PER_BLOCK)), int(np.ceil(count / QUERIES_PER_BLOCK)))
        for leaf, count in visits.groupBy("leaf").count().collect()
    ]
    blocks = F.broadcast(good.sparkSession.createDataFrame(sizes, "leaf long, blocks int, query_blocks int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = (
        visits.join(blocks, "leaf")
        .withColumn("query_block", F.pmod(F.xxhash64("query_id", "query"), F.col("query_blocks")).cast("int"))
        .select("leaf", "query_block", "query_id", "query", every("blocks").alias("block"))
    )
    stored = (
        indexed.join(blocks, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")).cast("int"))
        .select("leaf", "block", "vec_id", "vector", every("query_blocks").alias("query_block"))
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest(left["query_id"].to_numpy(), _matrix(left["query"]), right["vec_id"].to_numpy(), _matrix(right["vector"]), k)

    place_in = ["leaf", "block", "query_block"]
    found = asked.groupBy(*place_in).cogroup(stored.groupBy(*place_in)).applyInPandas(search, FOUND)
    return _merged(found.distinct(), k).select("query_id", "rank", "vec_id", "score")
