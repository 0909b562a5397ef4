"""Exact top-k search by inner product in three phases that share one cutoff per query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, new_location, ship_package
from .totals import running_total

SCALE = 1024
#: Queries broadcast at a time; more are answered in further passes.
QUERY_BLOCK = 8192
ROW_BLOCK = 2048
RESULT = "query_id long, rank int, vec_id long, score long"


def whole_vectors(column: pa.Array, size: int, scale: int = SCALE) -> tuple[np.ndarray, np.ndarray]:
    """(floor(scale * x) of each vector's components as integers, which rows have a vector).

    Null vectors and those with null or non-finite components have none. Vectors shorter than
    ``size`` are taken as ending in zeros.
    """
    lengths = np.where(column.is_valid(), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), 0).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    good = column.is_valid().to_numpy(zero_copy_only=False).copy()
    good[row[~np.isfinite(values)]] = False
    out = np.zeros((len(column), size), np.int64)
    keep = good[row]
    out[row[keep], place[keep]] = np.floor(scale * values[keep]).astype(np.int64)
    return out, good


class Scorer:
    """Scores rows against a block of queries: quickly within a known error, exactly on demand."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.quick = np.ascontiguousarray(self.vectors.T, np.float32)
        self.norms = np.linalg.norm(self.vectors.astype(np.float64), axis=1)

    def bounds(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(quick scores, their largest error) of each query (down) for each row (across);
        a query's own row scores minus infinity."""
        near = (rows.astype(np.float32) @ self.quick).T.astype(np.float64)
        at = np.searchsorted(self.ids, ids)
        own = (at < len(self.ids)) & (self.ids[np.minimum(at, len(self.ids) - 1)] == ids)
        near[at[own], np.flatnonzero(own)] = -np.inf
        return near, np.outer(self.norms, np.linalg.norm(rows.astype(np.float64), axis=1)) * (rows.shape[1] + 2) * 2.0 ** -23

    def exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[query], rows)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: (query_id, rank, vec_id, score).

    The score is the inner product of the vectors' components as integers, floor(1024 * x);
    ties go to the smaller key; a query's own key is no match for it. Fewer rows than k give
    them all. Vectors that are null or hold null or non-finite components take no part; of
    rows that repeat a query's key the smallest vector asks; null keys take no part; other
    columns are not read.

    Queries are answered in blocks of bounded size, each against all rows in three phases.
    First each task lists its best lower bounds, and the k-th best of all lists is a cutoff
    that the true k-th score cannot miss. With the cutoffs broadcast, each task then collects
    the rows that may reach them, and resolves these scores exactly in integers.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = queries.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    asked = materialize(asked.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("all", F.lit(0)), "queries")
    asked = materialize(running_total(asked, ["all"], ["id"], name="place"), "queries")
    blocks = -(-asked.count() // QUERY_BLOCK)
    target = new_location(spark, "matches")
    spark.createDataFrame([], RESULT).write.parquet(target)
    for block in range(blocks):
        part = asked.where((F.col("place") >= block * QUERY_BLOCK) & (F.col("place") < (block + 1) * QUERY_BLOCK))
        table = part.select("id", "vector").toArrow().combine_chunks()
        found, good = whole_vectors(_one(table.column("vector")), max(size, 1))
        scorer = Scorer(_one(table.column("id")).to_numpy()[good], found[good])
        if len(scorer.ids):
            _answers(rows, scorer, k, max(size, 1)).write.mode("append").parquet(target)
    return spark.read.schema(RESULT).parquet(target)


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _answers(rows: DataFrame, scorer: Scorer, k: int, size: int) -> DataFrame:
    """The three phases for one block of queries."""
    sc = rows.sparkSession.sparkContext
    shared = sc.broadcast(scorer)
    count = len(scorer.ids)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BLOCK):
                some = batch.slice(start, ROW_BLOCK)
                found, good = whole_vectors(some.column(1), size)
                if good.any():
                    yield some.column(0).to_numpy()[good], found[good]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((count, k), -np.inf)
        for ids, found in blocks(batches):
            near, error = shared.value.bounds(ids, found)
            best = -np.partition(-np.concatenate([best, near - error], 1), k - 1, axis=1)[:, :k]
        query, at = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, at])], ["query", "bound"])

    first = Window.partitionBy("query").orderBy(F.desc("bound"))
    best = (rows.mapInArrow(lists, "query long, bound double").withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
            .groupBy("query").agg(F.count("*").alias("n"), F.min("bound").alias("bound")).where(F.col("n") == k))
    cutoff = np.full(count, -np.inf)
    for query, _, bound in best.collect():
        cutoff[query] = bound
    cutoffs = sc.broadcast(cutoff)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for ids, found in blocks(batches):
            near, error = shared.value.bounds(ids, found)
            query, row = np.nonzero((near + error >= cutoffs.value[:, None]) & (near > -np.inf))
            new = [query, ids[row], shared.value.exact(query, found[row])]
            held = [np.concatenate(x) for x in zip(held, new)]
            order = np.lexsort((held[1], -held[2], held[0]))
            held = [x[order] for x in held]
            start = np.searchsorted(held[0], held[0])
            held = [x[np.arange(len(start)) - start < k] for x in held]  # no task can have more than k of the best k
        yield pa.RecordBatch.from_arrays([pa.array(shared.value.ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(entries, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
