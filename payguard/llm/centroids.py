"""Exact clustering of vectors around centroids, over dictionaries of short pieces of the vectors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .search import whole_vectors

SIZE, SCALE = 64, 64
CLUSTERS, ROUNDS = 16, 3
#: Components in a piece: few enough that vectors share most of their pieces.
PIECE = 2
#: Larger components would not fit the integer arithmetic of distances.
LARGEST = 1 << 27
_GROUPS = "vectors binary, codes binary, pieces binary, sizes binary"


class Encoded:
    """A group of vectors cut into pieces, each piece a code into a dictionary of its distinct values."""

    def __init__(self, codes: np.ndarray, pieces: list[np.ndarray]):
        self.codes, self.pieces = codes, pieces

    @classmethod
    def of(cls, vectors: np.ndarray) -> Encoded:
        coded = [np.unique(vectors[:, i:i + PIECE], axis=0, return_inverse=True) for i in range(0, vectors.shape[1], PIECE)]
        return cls(np.stack([c.reshape(-1) for _, c in coded]).astype(np.int32), [p for p, _ in coded])

    def packed(self) -> tuple[bytes, bytes, bytes]:
        return self.codes.tobytes(), np.concatenate(self.pieces).tobytes(), np.array([len(p) for p in self.pieces], np.int32).tobytes()

    @classmethod
    def read(cls, codes: bytes, pieces: bytes, sizes: bytes) -> Encoded:
        sizes = np.frombuffer(sizes, np.int32)
        return cls(np.frombuffer(codes, np.int32).reshape(len(sizes), -1), np.split(np.frombuffer(pieces, np.int64).reshape(-1, PIECE), np.cumsum(sizes)[:-1]))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of each vector's nearest centroid, the smaller number on ties.

        The distance of each distinct piece to each centroid is computed once and added up by code.
        """
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for i, (codes, pieces) in enumerate(zip(self.codes, self.pieces)):
            away = pieces[:, None, :] - centroids[None, :, i * PIECE:(i + 1) * PIECE]
            total += (away * away).sum(2)[codes]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sum of the vectors of each cluster, from how often each piece occurs there."""
        out = []
        for codes, pieces in zip(self.codes, self.pieces):
            often = np.bincount(cluster * len(pieces) + codes, minlength=clusters * len(pieces)).reshape(clusters, len(pieces))
            out.append(often @ pieces)
        return np.concatenate(out, 1)


def encoded_vectors(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """Groups of vectors, written once: keys as a packed Arrow array, codes and dictionaries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, good = whole_vectors(batch.column(1), size, scale)
            good &= (batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == size)
            if not good.any():
                continue
            if found[good].max() >= LARGEST or found[good].min() <= -LARGEST:
                raise ValueError(f"a vector component is {LARGEST / scale:g} or more in size")
            keys = pa.record_batch([batch.column(0).filter(pa.array(good))], ["key"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, keys.schema) as writer:
                writer.write_batch(keys)
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.binary()) for b in (sink.getvalue().to_pybytes(), *Encoded.of(found[good]).packed())],
                                             ["vectors", "codes", "pieces", "sizes"])

    return materialize(vectors.select(F.col(key), F.col(vector)).where(F.size(vector) == size).mapInArrow(run, _GROUPS), "encoded-vectors")


def first_centroids(vectors: DataFrame, key: str, vector: str, size: int, scale: int, clusters: int) -> np.ndarray:
    """The vectors whose keys have the smallest hashes, at most ``clusters``."""
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & ~F.abs(x).isin(float("inf")))
    order = F.sha2(F.concat(F.lit("1:"), F.col(key).cast("string")), 256)
    rows = (vectors.where((F.size(vector) == size) & finite & F.col(key).isNotNull())
            .select(order.alias("place"), whole.alias("vector")).orderBy("place", "vector").limit(clusters).collect())
    return np.array([r["vector"] for r in rows], np.int64).reshape(-1, size)


def _centroid_sums(groups: DataFrame, centroids: np.ndarray) -> list:
    """(cluster, n, sums) of every cluster that has vectors: at most one row for each centroid."""
    shared = groups.sparkSession.sparkContext.broadcast(centroids)
    clusters, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(clusters, np.int64), np.zeros((clusters, size), np.int64)
        for batch in batches:
            for packed in zip(*[c.to_pylist() for c in batch.columns]):
                group = Encoded.read(*packed)
                cluster, _ = group.nearest(shared.value)
                n += np.bincount(cluster, minlength=clusters)
                sums += group.sums(cluster, clusters)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters)), pa.array(n), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = groups.select("codes", "pieces", "sizes").mapInArrow(run, "cluster long, n long, sums array<long>")
    each = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    return parts.where("n > 0").groupBy("cluster").agg(F.sum("n").alias("n"), *each).collect()


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = SIZE, scale: int = SCALE,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every whole vector.

    Vectors of exactly ``size`` finite components count, each component x as the integer
    floor(scale * x); others give no row. Centroids start as the vectors whose keys hash lowest.
    Each round assigns every vector to its nearest centroid and moves each centroid that has
    vectors to the floor of their mean. Distances are squared and exact; ties go to the smaller
    number. With fewer vectors than ``clusters`` there are fewer centroids; rows that repeat a key
    each get their row; a row without key is assigned but never a first centroid; other columns
    are not read; an empty table gives an empty result.

    The vectors are read once and kept as codes into dictionaries of distinct pieces, so a round
    computes few distances and moves only one row of sums for each task and centroid.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    groups = encoded_vectors(vectors, key, vector, size, scale)
    centroids = first_centroids(vectors, key, vector, size, scale, clusters)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = centroids.copy()
        for row in _centroid_sums(groups, centroids):
            centroids[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(size)]
    shared = spark.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, *packed in zip(*[c.to_pylist() for c in batch.columns]):
                cluster, distance = Encoded.read(*packed).nearest(shared.value)
                keys = pa.ipc.open_stream(keys).read_all().combine_chunks().column(0).chunk(0)
                yield pa.RecordBatch.from_arrays([keys, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = materialize(groups.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"), "clusters")
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    totals = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    facts = spark.createDataFrame([(i, totals.get(i, 0), sum(totals.values()), name) for i, name in names],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
