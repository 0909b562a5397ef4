"""SimHash near-duplicates: 64-bit fingerprints linked within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import materialize, ship_package
from .columns import unused
from .exact_copies import text_digest

BITS = 64
SEED = 42
SHINGLE = 4
MAX_DISTANCE = 4
#: Runs of candidates up to this length are compared pair by pair, all at once.
SHORT_RUN = 12


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text: words between ASCII white space, A-Z lower-cased, ``shingle``
    consecutive words at a time, repeats counted. A shorter text is one shingle; a text
    without words (or null) has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        codes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        starts = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(line)]
        digest = xxhash.xxh64_intdigest
        codes = [digest(line[s:e], SEED) for s, e in zip(starts, ends[shingle - 1:])]
    codes = np.array(codes, "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(codes), 65536):
        part = codes[i:i + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(codes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(key, code) for every row: ``code`` holds the 64 fingerprint bits as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["key", "code"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(run, f"key {kind}, code long")


class Ring:
    """The fingerprint cut into segments that form a ring.

    If two codes differ in at most ``most`` bits, then from some segment on every chain of
    L consecutive segments differs in at most L * most / segments bits. With one segment
    more than ``most``, the first segment of such a chain is equal, and the first two
    together differ in one bit at most.
    """

    def __init__(self, most: int):
        self.most, self.n = most, most + 1
        self.edges = [BITS * i // self.n for i in range(self.n + 1)]

    def turned(self, codes: np.ndarray, start: int) -> np.ndarray:
        """Codes rotated so that segment ``start`` has the highest bits."""
        by = self.edges[start]
        return codes if not by else (codes << np.uint64(by)) | (codes >> np.uint64(BITS - by))

    def reach(self, start: int, length: int) -> int:
        """How many bits a chain of ``length`` segments from ``start`` on covers."""
        widths = np.diff(self.edges)
        return int(sum(widths[(start + i) % self.n] for i in range(length)))

    def linked(self, difference: np.ndarray, start: int) -> np.ndarray:
        """Which turned differences keep every chain's budget, the whole ring's last."""
        keep = np.ones(difference.shape, bool)
        for length in range(1, self.n + 1):
            budget = self.most if length == self.n else length * self.most // self.n
            keep &= np.bitwise_count(difference >> np.uint64(BITS - self.reach(start, length))) <= budget
        return keep

    def tree(self, codes: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that connect many turned codes as all their links would, at most one per code."""
        left = np.unique(codes)
        while left.size:
            front, left = left[:1], left[1:]
            while front.size and left.size:
                near = self.linked(front[:64, None] ^ left[None, :], start)
                hit = near.any(0)
                yield front[near.argmax(0)[hit]], left[hit]
                front, left = np.concatenate([front[64:], left[hit]]), left[~hit]

    def links(self, codes: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links among turned codes whose chain from ``start`` on keeps its budgets."""
        first, second = self.reach(start, 1), self.reach(start, 2)
        head = codes >> np.uint64(BITS - second)
        keys, rows = [head], [np.arange(len(codes))]
        for bit in range(second - first):  # of two heads that differ in one bit, the one that has it meets the other here
            has = np.flatnonzero(head >> np.uint64(bit) & np.uint64(1))
            keys.append(head[has] ^ np.uint64(1 << bit))
            rows.append(has)
        key, row = np.concatenate(keys), np.concatenate(rows)
        order = np.argsort(key, kind="stable")
        key, row = key[order], row[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        long = sizes > SHORT_RUN
        for s, n in zip(starts[long].tolist(), sizes[long].tolist()):
            yield from self.tree(codes[row[s:s + n]], start)
        few = row[np.repeat(~long, sizes)]
        run = np.repeat(np.arange(len(sizes))[~long], sizes[~long])
        for apart in range(1, SHORT_RUN):
            pair = np.flatnonzero(run[apart:] == run[:-apart])
            if not pair.size:
                break
            a, b = codes[few[pair]], codes[few[pair + apart]]
            keep = (a != b) & self.linked(a ^ b, start)
            yield a[keep], b[keep]


def code_links(codes: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct codes that connect all codes at most ``most`` bits apart.

    ``codes`` has one distinct long column ``code``. Each code goes once per ring segment to
    the task that holds its value of that segment, so tasks compare only codes with an equal
    segment. Among many alike codes only a spanning tree of their links is returned.
    """
    ring = Ring(most)
    ship_package(codes.sparkSession)
    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        starts = table.column("start").to_numpy()
        codes = table.column("code").to_numpy().view(np.uint64)
        for start in range(ring.n):
            turned = ring.turned(codes[starts == start], start)
            back = BITS - ring.edges[start]
            for a, b in ring.links(turned, start) if turned.size else ():
                if back != BITS:
                    a, b = ((x << np.uint64(back)) | (x >> np.uint64(BITS - back)) for x in (a, b))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    segments = F.array(*[
        F.struct(F.lit(i).alias("start"),
                 F.shiftrightunsigned(F.shiftleft("code", ring.edges[i]), BITS - ring.edges[i + 1] + ring.edges[i]).alias("segment"))
        for i in range(ring.n)])
    return (codes.select("code", F.explode(segments).alias("s")).select("s.start", "s.segment", "code")
            .repartition(parts, "start", "segment").mapInArrow(run, "a long, b long").distinct())


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                     most: int = MAX_DISTANCE) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts whose fingerprints differ in at most ``most`` bits are linked, and component_id is
    the smallest key that such links reach. Equal fingerprints (of exact copies, or of texts
    without words, which have fingerprint 0) count once in the search. Repeated rows each
    get their row; a null key is never the smallest unless its group has no other; other
    columns are not read; an empty table gives an empty result.
    """
    rows = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    codes = rows.groupBy("code").agg(F.min("key").alias("least"))
    roots = component_roots(code_links(codes.select("code"), most))
    named = codes.join(roots, codes.code == roots.node, "left").select("code", "least", F.coalesce("root", "code").alias("root"))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = named.join(lowest, "root").select("code", "component_id")
    return rows.join(groups, "code").select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                     most: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-copy group: one that has the group's smallest key.

    A row is known by its key and its text, so texts of different groups that share a key, or
    have none, all stay. Rows with a null key stay only where their group has no other. All columns
    stay as they are.
    """
    row, kept = unused(docs, "row_key"), unused(docs, "kept_row")
    marked = docs.withColumn(row, F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), text_digest(text).alias("text")))
    groups = near_copy_groups(marked, row, text, shingle, most)
    keep = groups.where("doc_id = component_id").select(F.col("doc_id").alias(kept))
    return marked.join(keep, F.col(row).eqNullSafe(F.col(kept)), "left_semi").dropDuplicates([row]).drop(row)
