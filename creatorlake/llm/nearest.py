"""Nearest vectors by cosine, from vantage-point trees over shards of the vectors.

Each task builds trees over runs of the rows that it reads, so that indexing needs no shuffle.
A tree splits its vectors by their distance from a vantage point. By the triangle inequality, a
search may skip the side of a split whose distance from the query exceeds that of the k-th
nearest found so far. ``relax`` multiplies that distance: at 1 the search is exact, above 1 it
skips more and may miss neighbours.

Distances are those of unit vectors, whose order is the order of cosines. Equal vectors share
one place in a tree. Vectors that are null, zero, or hold a null or non-finite component are
left out, as queries and as candidates, and so are rows without an id. Vectors are compared with
those of their own length. Ties go to the smaller id.
Repeated rows count once; queries that share an id are answered together, as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlake.sources.tables import table_path
from creatorlake.warehouse import Warehouse

LEAF = 128
# Cosines that differ by less may come from equal vectors; they are compared exactly.
CLOSE = 1e-9


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared."""
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
    ).where(fine & F.exists("vector", lambda x: x != 0))


def _matrices(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``id`` and ``vector`` of the rows, for each length of vectors."""
    lengths = pc.list_value_length(rows["vector"])
    kinds = pc.unique(lengths).to_pylist()
    for length in kinds:
        some = (rows if len(kinds) == 1 else rows.filter(pc.equal(lengths, length))).combine_chunks()
        vectors = some["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield some["id"].to_numpy(), vectors.reshape(-1, length)


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of rows with rows, each summed in the same order wherever it stands."""
    return (queries * vectors).sum(axis=1) / (np.sqrt((queries**2).sum(axis=1)) * np.sqrt((vectors**2).sum(axis=1)))


class Tree:
    """A vantage-point tree; ``ids`` are the ids of each distinct vector, smallest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)])
        once = new | np.concatenate([[True], ids[1:] != ids[:-1]])
        ids, vectors, new = ids[once], vectors[once], new[once]
        at = np.flatnonzero(new)
        place = np.arange(len(ids)) - np.repeat(at, np.diff(np.append(at, len(ids))))
        # No query has use for more copies of a vector than it wants neighbours, and itself.
        self.ids = np.full((len(at), copies), -1)
        self.known = np.zeros((len(at), copies), bool)
        few = place < copies
        owner = np.cumsum(new) - 1
        self.ids[owner[few], place[few]] = ids[few]
        self.known[owner[few], place[few]] = True
        self.vectors = vectors[at]
        self.units = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        self.root = self._split(np.arange(len(at)), np.random.default_rng(0))

    def _split(self, rows: np.ndarray, rng):
        if len(rows) <= LEAF:
            return rows
        centre = self.units[rng.choice(rows)]
        far = _distance(self.units[rows] @ centre)
        radius = np.median(far)
        near = far < radius
        if not near.any():
            return rows
        return centre, radius, self._split(rows[near], rng), self._split(rows[~near], rng)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class Search:
    """The ``k`` best rows found so far for each query, over any number of trees."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, relax: float):
        self.ids, self.vectors, self.k, self.relax = ids, vectors, k, relax
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.score = np.full((len(ids), k), -np.inf)

    def add(self, tree: Tree) -> None:
        everyone = np.arange(len(self.ids))
        self._visit(tree, tree.root, everyone, first=True)
        self._visit(tree, tree.root, everyone, first=False)

    def _visit(self, tree: Tree, node, queries: np.ndarray, first: bool) -> None:
        """First, each query goes to the nearest leaf only; then to all that it can't skip."""
        if not len(queries):
            return
        if isinstance(node, np.ndarray):
            self._compare(tree, node, queries)
            return
        centre, radius, inner, outer = node
        gap = _distance(self.units[queries] @ centre) - radius
        if first:
            self._visit(tree, inner, queries[gap < 0], first)
            self._visit(tree, outer, queries[gap >= 0], first)
            return
        for side, away in ((inner, 1), (outer, -1)):
            gap = _distance(self.units[queries] @ centre) - radius
            reach = _distance(np.maximum(self.score[queries, -1], -1)) + 1e-6
            self._visit(tree, side, queries[away * gap * self.relax <= reach], first)

    def _compare(self, tree: Tree, rows: np.ndarray, queries: np.ndarray) -> None:
        rough = self.units[queries] @ tree.units[rows].T
        q, r = np.nonzero(rough >= self.score[queries, -1:] - CLOSE)
        if not len(q):
            return
        # Of many, only those within reach of the leaf's own k + 1 best (one may be the query).
        if len(rows) > self.k + 1:
            best = np.partition(rough, -self.k - 1, axis=1)[:, -self.k - 1]
            fine = rough[q, r] >= best[q] - CLOSE
            q, r = q[fine], r[fine]
        q, r = queries[q], rows[r]
        score = cosines(self.vectors[q], tree.vectors[r])
        fine = tree.known[r] & (tree.ids[r] != self.ids[q][:, None])
        width = fine.sum(axis=1)
        touched = np.unique(q)
        old = np.isfinite(self.score[touched])
        query = np.concatenate([np.repeat(q, width), np.repeat(touched, old.sum(axis=1))])
        found = np.concatenate([tree.ids[r][fine], self.found[touched][old]])
        score = np.concatenate([np.repeat(score, width), self.score[touched][old]])
        # A leaf may be visited twice: the same id and score count once.
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1]) | (score[1:] != score[:-1])
        query, found, score = query[new], found[new], score[new]
        start = np.searchsorted(query, query)
        place = np.arange(len(query)) - start
        top = place < self.k
        self.found[query[top], place[top]] = found[top]
        self.score[query[top], place[top]] = score[top]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0,
    shard_rows: int = 16_384, block_rows: int = 20_000,
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` nearest ``vectors`` of each query but its own id.

    Both tables have ``id`` and ``vector``. Queries are sent to the trees in blocks of about
    ``block_rows``, so that what a task holds doesn't grow with their number. The trees are
    stored once and serve all blocks.
    """
    tables = Warehouse.for_run(vectors.sparkSession, "nearest")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), shard_rows):
                held.append(batch.slice(at, shard_rows))
                size += len(held[-1])
                if size >= shard_rows:
                    yield from shard(held)
                    held, size = [], 0
        if size:
            yield from shard(held)

    def shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(pa.Table.from_batches(held)):
            yield pa.record_batch({
                "ids": pa.array([ids.tobytes()], pa.binary()), "vectors": pa.array([matrix.tobytes()], pa.binary())
            })

    shards = tables.write(vectors.mapInArrow(build, "ids binary, vectors binary"), "scratch", "shards")
    queries = tables.write(queries, "scratch", "queries")
    blocks = max(1, -(-queries.count() // block_rows))
    found = None
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if not len(part):
            continue
        shared = vectors.sparkSession.sparkContext.broadcast(list(_matrices(part)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            states = {wanted.shape[1]: Search(ids, wanted, k, relax) for ids, wanted in shared.value}
            for batch in batches:
                for own, vector in zip(batch.column(0), batch.column(1)):
                    own = np.frombuffer(own.as_py(), np.int64)
                    vector = np.frombuffer(vector.as_py(), float).reshape(len(own), -1)
                    if vector.shape[1] in states:
                        states[vector.shape[1]].add(Tree(own, vector, k + 1))
            for state in states.values():
                row, place = np.nonzero(np.isfinite(state.score))
                yield pa.record_batch({
                    "query_id": state.ids[row], "id": state.found[row, place], "score": state.score[row, place]
                })

        some = shards.mapInArrow(search, "query_id long, id long, score double")
        found = some if found is None else found.unionAll(some)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched exactly."""
    vectors = usable(spark.read.parquet(table_path(sf_dir, "embeddings")), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
