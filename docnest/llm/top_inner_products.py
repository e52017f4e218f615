"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into blocks. Each block's index keeps, for every dimension, postings grouped
into segments of one quantised impact: the size of the component, in steps. Segments are
worked off from the highest impact down, adding to the scores of several queries at once
("score at a time"). How far each vector still is from what has been added for it is known
when the index is built; that distance times the query's length bounds the error of its
score. A query is done when that bound proves that few vectors can be among its best. Only
these possible members are rescored exactly, so stopping early never changes a result.

Blocks of queries meet blocks of vectors in a grid of bounded cells, so neither side is ever
held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docnest.llm.text import read_table
from docnest.operators.materialize import materialize

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
# Impacts are quantised to this many steps between 0 and a block's largest component.
STEPS = 32
# Queries scored together.
TOGETHER = 64
# A query's search stops at this many possible members, or at this share of the block if that is
# more: rescoring them costs less than the postings that are left.
FEW = 64
FEW_SHARE = 1 / 16


class ImpactIndex:
    """Posting segments of one block of integer vectors, highest impact first."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors.astype(float))
        size /= max(1.0, size.max(initial=0) / (STEPS - 0.5))  # from here on in steps
        level = size.astype(np.int64)
        self.segments: list[list[tuple[int, float, np.ndarray]]] = [[] for _ in range(STEPS)]
        for dimension in range(vectors.shape[1]):
            signed = np.where(vectors[:, dimension] < 0, -1, 1) * (level[:, dimension] + 1)
            order = np.argsort(signed, kind="stable")
            values, starts = np.unique(signed[order], return_index=True)
            for value, rows in zip(values.tolist(), np.split(order, starts[1:])):
                impact = abs(value) - 0.5
                self.segments[abs(value) - 1].append((dimension, impact if value > 0 else -impact, rows))
        # The distance of each vector from its postings down to each level, and what rounding may add.
        gained = size ** 2 - (size - level - 0.5) ** 2
        place = np.arange(len(vectors))[:, None] * STEPS + level
        by_level = np.bincount(place.ravel(), gained.ravel(), len(vectors) * STEPS).reshape(-1, STEPS)
        squared = (size ** 2).sum(axis=1)[:, None]
        apart = np.sqrt(np.maximum(squared - by_level[:, ::-1].cumsum(axis=1)[:, ::-1], 0))
        rounding = (vectors.shape[1] + 2) * np.finfo(np.float32).eps
        self.apart = np.ascontiguousarray((apart + rounding * (np.sqrt(squared) + apart)).T, np.float32)

    def possible(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, int]]:
        """(query, vectors that may be among its ``k`` best, lowest level read), as queries are done."""
        queries = queries.astype(float)
        queries = (queries / np.maximum(1, np.sqrt((queries ** 2).sum(axis=1, keepdims=True)))).astype(np.float32)
        open_queries, scores = np.arange(len(queries)), np.zeros((len(self.vectors), len(queries)), np.float32)
        k, few = min(k, len(self.vectors)), max(FEW, FEW_SHARE * len(self.vectors))
        for level in range(STEPS - 1, -1, -1):
            for dimension, impact, rows in self.segments[level]:
                scores[rows] += queries[:, dimension] * np.float32(impact)
            if level > STEPS // 8:
                continue
            missing = self.apart[level][:, None]
            least = np.partition(scores - missing, len(scores) - k, axis=0)[len(scores) - k]
            members = scores + missing >= least
            done = (members.sum(axis=0) <= few) | (level == 0)
            for i in np.flatnonzero(done):
                yield int(open_queries[i]), np.flatnonzero(members[:, i]), level
            if done.all():
                return
            if done.any():
                open_queries, queries, scores = open_queries[~done], queries[~done], scores[:, ~done]

    def best(self, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query, rows, exact scores) of every vector that may be among the query's ``k`` best."""
        for at in range(0, len(queries), TOGETHER):
            for i, rows, _ in self.possible(queries[at:at + TOGETHER], k):
                yield at + i, rows, inner_products(self.vectors[rows], queries[at + i])


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact products of ``vectors`` with ``query``; those outside 64 bits become the nearest 64-bit number."""
    if np.abs(vectors.astype(float)).max(initial=0) * np.abs(query.astype(float)).sum() < 2.0 ** 62:
        return vectors @ query
    limits = np.iinfo(np.int64)
    exact = vectors.astype(object) @ query.astype(object)
    return np.array([min(max(score, limits.min), limits.max) for score in exact], np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components, shorter ones followed by zeros."""
    values = column.combine_chunks()
    matrix = np.zeros((len(values), width), np.int64)
    matrix[np.arange(width) < values.value_lengths().to_numpy()[:, None]] = values.flatten().to_numpy()
    return matrix


def _search(k: int):
    """One cell of the grid: the ``k`` best vectors of a block for each query of a block."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        if vectors.num_rows and queries.num_rows:
            ids, query_ids = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (vectors, queries))
            index = ImpactIndex(_matrix(vectors.column("vector"), width))
            # One more than asked for, as a query may find itself.
            for i, rows, scores in index.best(_matrix(queries.column("vector"), width), k + 1):
                other = ids[rows] != query_ids[i]
                rows, scores = ids[rows[other]], scores[other]
                first = np.lexsort((rows, ~scores))[:k]  # ~x falls as x rises, without overflow
                found.append((np.full(len(first), query_ids[i]), rows[first], scores[first]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have columns id (long) and vector (array<long>). Of two vectors of unequal
    length, the shorter one counts as zero where it ends. Returns query_id, rank from 1, id and
    score; equal scores go to the smaller id, and scores beyond the range of a long are given as
    its largest or smallest number. A vector is never returned for the query with its own id. Rows without an id or vector take no
    part; where an id repeats, its smallest vector in array order stands for it.
    """
    clean = [t.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"))
             for t in (vectors, queries)]
    blocks, query_blocks = (t.count() // rows + 1 for t, rows in zip(clean, (BLOCK_ROWS, QUERY_ROWS)))

    def placed(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .groupBy("block", "query_block"))

    cells = (placed(clean[0], "block", blocks, "query_block", query_blocks)
             .cogroup(placed(clean[1], "query_block", query_blocks, "block", blocks))
             .applyInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector) with every component x as floor(scale * x), x taken as a double.

    Vectors that are NULL, or hold a NULL or non-finite component, are left out. Components
    beyond the range of a long become its largest or smallest number.
    """
    parts = F.col(vector_col).cast("array<double>")
    sound = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return (rows.where(F.coalesce(sound, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")))


def nearest_embeddings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all ``embeddings``."""
    vectors = materialize(scaled_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    return (top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)
            .withColumnRenamed("id", "vec_id"))
