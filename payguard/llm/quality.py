"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .columns import unused
from .labelled import sampled_texts

#: At most so many labelled texts are fitted and broadcast.
SAMPLE = 8000
NEIGHBOURS = 25
DIMENSIONS = 32
#: Texts compared with all labelled vectors at once.
BLOCK = 256
#: A text is kept from this score on.
THRESHOLD = 0.3
#: Terms for how a text is written, and as many for the letters of its words.
STYLE = 1024
TERMS = 2 * STYLE
#: Term products are summed in bands of so many terms.
BAND = 128

# Kinds of bytes: lower-case and other letters, capitals, digits, blanks, line ends, and each ASCII punctuation mark by itself.
_KINDS = np.zeros(256, np.int64)
_KINDS[65:91], _KINDS[48:58], _KINDS[[9, 11, 12, 32]], _KINDS[[10, 13]] = 1, 2, 3, 4
for _i, _c in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"):
    _KINDS[_c] = 5 + _i


def _hashed(codes: np.ndarray, size: int) -> np.ndarray:
    return np.bincount((codes * 2654435761 % (1 << 32) >> 8) % size, minlength=STYLE) / len(codes)


def terms(text: str | None) -> np.ndarray:
    """Root shares of a text's terms, as whole numbers up to 4096.

    The first half tells how it is written, in any language: runs of three kinds of bytes,
    and how its words repeat. The second half tells its words: runs of three letters, in lower case.
    """
    line = (text or "").encode("utf-8", "replace")
    kinds = _KINDS[np.frombuffer(b" " + line + b"  ", np.uint8)]
    letters = np.frombuffer(b" " + line.lower() + b"  ", np.uint8).astype(np.int64)
    style = _hashed(kinds[:-2] * 1600 + kinds[1:-1] * 40 + kinds[2:], STYLE - 8)
    if words := line.split():
        n = len(words)
        style[-1] = sum(a == b for a, b in zip(words, words[1:])) / n
        style[-2] = sum(a == b for a, b in zip(words, words[2:])) / n
        style[-3] = 1 - len(set(words)) / n
        style[-4 - min(n.bit_length() // 3, 4)] = 0.05
    wording = _hashed(letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:], STYLE)
    return np.rint(4096 * np.sqrt(np.concatenate([style, wording]))).astype(np.float32)


def strongest_axes(matrix: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """The ``count`` eigenvectors of a symmetric matrix with the largest eigenvalues, strongest first.

    They are sought among what the matrix makes of a few random directions again and again, because a
    full decomposition needs several times the matrix's memory."""
    basis = np.zeros((len(matrix), 0))
    block = np.random.default_rng(0).standard_normal((len(matrix), 2 * count))
    for _ in range(min(steps, len(matrix) // (2 * count))):
        for _ in range(2):  # what rounding leaves of earlier directions goes in the second turn
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        basis = np.hstack([basis, block])
        block = matrix @ block
    return basis @ np.linalg.eigh(basis.T @ (matrix @ basis))[1][:, ::-1][:, :count]


@dataclass
class Neighbours:
    """Labelled vectors in latent-semantic space, and how a text gets there."""

    weights: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def space(cls, n: int, present: np.ndarray, total: np.ndarray, products: np.ndarray) -> Neighbours:
        """Weigh terms by rarity and keep the strongest axes of ``n`` texts, given in how many of them each
        term is, its sum, and the sums of products of two terms, which are overwritten. It holds no labelled vectors yet."""
        weights = np.log((1 + n) / (1 + present)) + 1
        centre = weights * total / max(n, 1)
        for term, row in enumerate(products):
            row *= weights * weights[term]
            row -= n * centre[term] * centre
        axes = strongest_axes(products, DIMENSIONS)
        return cls(weights.astype(np.float32), centre.astype(np.float32), np.ascontiguousarray(axes, np.float32),
                   np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.float32))

    def place(self, found: np.ndarray) -> np.ndarray:
        """Unit vectors of texts given by their terms."""
        at = (found * self.weights - self.centre) @ self.axes
        return at / np.maximum(np.linalg.norm(at, axis=1, keepdims=True), 1e-9)

    def vote(self, found: np.ndarray) -> np.ndarray:
        """The mean label of each text's nearest labelled texts, weighted by how similar they are."""
        if not len(self.labels):
            return np.ones(len(found))
        near = self.place(found) @ self.vectors.T
        best = np.argpartition(-near, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(near, best, 1), 1e-6).astype(np.float64) ** 4
        return np.clip((weight * self.labels[best]).sum(1) / weight.sum(1), 0, 1)


def _products(stored: DataFrame) -> Neighbours:
    """The latent space of a table of terms. Tasks sum the products of terms, band by band, so one matrix
    reaches the driver however many texts there are. Sums of whole numbers are exact in any order."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((TERMS + 2, TERMS))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                found = np.stack([np.frombuffer(x.as_py(), np.uint16) for x in batch.column(0).slice(start, BLOCK)]).astype(np.float64)
                sums[:TERMS] += found.T @ found
                sums[TERMS:] += (found > 0).sum(0), found.sum(0)
        for band in range(0, TERMS + 2, BAND):
            yield pa.RecordBatch.from_arrays([pa.array([band], pa.int32()), pa.array([sums[band:band + BAND].tobytes()], pa.binary())], ["band", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(x.as_py()) for x in parts.column("sums"))
        return pa.table({"band": parts.column("band")[:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    kind = "band int, sums binary"
    sums = np.zeros((TERMS + 2, TERMS))
    bands = stored.select("terms").coalesce(8).mapInArrow(part, kind).groupBy("band").applyInArrow(add, kind)
    for r in bands.collect():
        sums[r.band:r.band + BAND] = np.frombuffer(r.sums).reshape(-1, TERMS)
    return Neighbours.space(stored.count(), sums[TERMS], sums[TERMS + 1], sums[:TERMS])


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", size: int = SAMPLE) -> Neighbours:
    """Learn from ``labels`` (key, label 0 or 1) of at most ``size`` documents.

    Rows without key or label are left out. Without any labelled text every text scores 1.
    """
    ship_package(docs.sparkSession)
    known = labels.where(F.col(key).isNotNull() & F.col("label").isNotNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms(t.as_py()).astype(np.uint16).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["terms", "label"])

    rows = sampled_texts(docs, known.withColumn("label", F.col("label").cast("int")), size, key, text)
    stored = materialize(rows.mapInArrow(run, "terms binary, label int"), "quality-terms")
    if stored.isEmpty():
        return Neighbours.space(0, np.zeros(TERMS), np.zeros(TERMS), np.zeros((TERMS, TERMS)))
    model = _products(stored)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.place(np.frombuffer(x.as_py(), np.uint16).astype(np.float32)[None]).tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["vector", "label"])

    placed = sorted((bytes(r[0]), r[1]) for r in stored.mapInArrow(place, "vector binary, label int").collect())
    model.vectors = np.frombuffer(b"".join(v for v, _ in placed), np.float32).reshape(-1, DIMENSIONS)
    model.labels = np.array([label for _, label in placed], np.float32)
    return model


def score_quality(docs: DataFrame, model: Neighbours, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``name``: from 0 to 1, the higher the likelier the text is good.

    Whole texts are read; null and empty texts are scored like any text, as one without
    terms of its own. A column of that name is replaced; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                some = batch.slice(start, BLOCK)
                scores = shared.value.vote(np.stack([terms(t.as_py()) for t in some.column(at)]))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(scores, pa.float64())], [*some.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def drop_poor(docs: DataFrame, model: Neighbours, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores under ``threshold``; all columns stay as they are."""
    score = unused(docs, "quality_score")
    return score_quality(docs, model, text, score).where(F.col(score) >= threshold).drop(score)
