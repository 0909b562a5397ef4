"""Packs documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .totals import running_total
from .word_ids import word_ids

SEQUENCE = 4096
#: Pricing rounds of the linear program.
ROUNDS = 24


def best_fill(prices: np.ndarray) -> np.ndarray:
    """For each capacity the last length of its most valuable fill, 0 for none (unbounded knapsack).

    ``prices[n]`` is the value of a piece of length n, minus infinity where there is none.
    """
    size = len(prices)
    value, last = np.zeros(size), np.zeros(size, np.int64)
    for room in range(1, size):
        worth = value[room - 1::-1][:room] + prices[1:room + 1]
        best = int(worth.argmax())
        if worth[best] > value[room - 1]:
            value[room], last[room] = worth[best], best + 1
        else:
            value[room], last[room] = value[room - 1], last[room - 1] and -1
    return last


def _pattern(length: int, last: list[int], size: int) -> tuple[int, ...]:
    """A sequence that holds ``length`` and the best fill of the rest, longest first."""
    out, room = [length], size - length
    while room > 0 and last[room]:
        if last[room] < 0:
            room -= 1
            continue
        out.append(last[room])
        room -= last[room]
    return tuple(sorted(out, reverse=True))


def sequence_patterns(counts: np.ndarray, size: int = SEQUENCE, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times) of sequences that hold ``counts[n]`` pieces of each length n exactly.

    The linear program over all ways to fill a sequence asks for the fewest sequences that
    cover the histogram. Multiplicative weights solve it: each round serves an equal share of
    the demand with the fills that a knapsack finds best at the present prices, then lowers the
    price of lengths it served too often. The mean of the rounds, or the share of it that
    ends in fewest sequences, is rounded down to whole sequences; pieces left over go longest
    first, each with the longest that still fit. Work
    and result depend on the number of lengths, not of pieces.
    """
    present = np.flatnonzero(counts)
    served, weights = np.zeros(size + 1), np.ones(size + 1)
    uses: dict[tuple[int, ...], float] = {}
    for turn in range(1, rounds + 1) if present.size else ():
        prices = np.full(size + 1, -np.inf)
        prices[present] = present / size * weights[present]
        last = best_fill(prices).tolist()
        for length in present[::-1].tolist():
            short = counts[length] * turn / rounds - served[length]
            if short <= 0:
                continue
            pattern = _pattern(length, last, size)
            times = short / pattern.count(length)
            uses[pattern] = uses.get(pattern, 0.0) + times
            for n in pattern:
                served[n] += times
        over = served[present] / (counts[present] * turn / rounds) - 1
        weights[present] *= np.exp(-0.1 * np.clip(over, -1, 1))
    tried = [_rounded(uses, counts, size, share) for share in (1, 0.8, 0)]
    return min(tried, key=lambda out: sum(times for _, times in out))


def _rounded(uses: dict[tuple[int, ...], float], counts: np.ndarray, size: int, share: float) -> list[tuple[tuple[int, ...], int]]:
    """Whole sequences of a share of the fractional solution, full ones first, then the rest longest first."""
    out, left = [], counts.astype(np.int64)
    for pattern, times in sorted(uses.items(), key=lambda x: (sum(x[0]) < size, -x[1], x[0])):
        whole = min([int(times * share), *(int(left[n]) // pattern.count(n) for n in set(pattern))])
        if whole > 0:
            out.append((pattern, whole))
            for n in pattern:
                left[n] -= whole
    return out + _longest_first(left, size)


def _longest_first(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for the pieces in ``left``: the longest piece, then again and again the longest that fits."""
    out = []
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        pattern, room, i = {}, size, len(lengths) - 1
        while i >= 0:
            n = lengths[i]
            if take := min(room // n, int(left[n])):
                pattern[n], room = take, room - take * n
            i = min(i, int(np.searchsorted(lengths, room, "right"))) - 1
        times = min(int(left[n]) // take for n, take in pattern.items())
        out.append((tuple(n for n, take in pattern.items() for _ in range(take)), times))
        for n, take in pattern.items():
            left[n] -= take * times
        lengths = [n for n in lengths if left[n]]
    return out


def slots(patterns: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: the ones from ``first`` on (by length and rank)
    fill consecutive sequences from ``sequence`` on, at ``offset`` in each."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for n in pattern:
            rows.append(((n << 44) + used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return {"first": table[:, 0].copy(), "sequence": table[:, 1].copy(), "offset": table[:, 2].copy()}


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``size`` without gaps.

    ``pieces`` has an int column ``length`` from 1 to ``size`` and is read three times, so it
    should be a written table. Columns of the two names are replaced, others stay as they are.
    Only the histogram of lengths, at most ``size`` rows, reaches the driver, and only the
    slots of its patterns, bounded likewise, are broadcast. An empty table stays empty.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row[0]] = row[1]
    plan = spark.sparkContext.broadcast(slots(sequence_patterns(counts, size)))
    ranked = running_total(pieces.drop("sequence_id", "offset"), ["length"], order, name="_rank")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("_rank")
            key = (batch.column("length").to_numpy().astype(np.int64) << 44) + batch.column(at).to_numpy()
            slot = np.searchsorted(plan.value["first"], key, "right") - 1
            arrays = [c for i, c in enumerate(batch.columns) if i != at]
            names = [n for i, n in enumerate(batch.schema.names) if i != at]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array(plan.value["sequence"][slot] + key - plan.value["first"][slot]), pa.array(plan.value["offset"][slot])],
                [*names, "sequence_id", "offset"])

    schema = ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return ranked.mapInArrow(run, schema)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32 and, on demand, ids) of whole texts' token ids.

    Ids come from the tokenizer file ``tokenizer`` and close with the end id; a document of
    more than ``size`` ids is cut into pieces of that size, the last maybe shorter. Null
    counts as the empty text, which is the end id alone. ids are packed in 32 bits each.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(content.value)
        for batch in batches:
            rows, starts, parts = [], [], []
            held = 0
            for i, ids in enumerate(encoder.texts(batch.column(1))):
                for start in range(0, len(ids), size):
                    part = ids[start:start + size].tobytes()
                    rows.append(i)
                    starts.append(start)
                    parts.append((len(part) // 4, zlib.crc32(part), part if with_ids else None))
                    held += len(part) * with_ids
                if held > 32 << 20:
                    yield made(batch, rows, starts, parts)
                    rows, starts, parts, held = [], [], [], 0
            yield made(batch, rows, starts, parts)

    def made(batch: pa.RecordBatch, rows: list, starts: list, parts: list) -> pa.RecordBatch:
        arrays = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([s // size for s in starts], pa.int32()), pa.array(starts, pa.int64()),
                  pa.array([p[0] for p in parts], pa.int64()), pa.array([p[1] for p in parts], pa.int64())]
        return pa.RecordBatch.from_arrays(arrays + [pa.array([p[2] for p in parts], pa.binary())] * with_ids, names)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents (see ``token_pieces``) with their sequence_id and offset (see ``pack``).

    Repeated rows and null keys are packed like any other; other columns are not read.
    """
    pieces = materialize(token_pieces(docs, tokenizer, key, text, size, with_ids), "pieces")
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], size)
