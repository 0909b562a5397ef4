"""MinHash near-duplicates: texts that share most of their shingles, found by a forest of sorted signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_roots
from ..session import materialize, ship_package

SHINGLE = 3
#: Texts are linked from this share of common shingles on, in percent.
SHARE = 85
#: Sorted orders, and how many least hashes a text's place in an order is made of.
TREES, DEPTH = 12, 6
#: One bit of each least hash makes a sketch. Sets that share 85 % differ in 38 bits on average, and with a probability of less than 1e-6 in more than ``APART``.
SKETCH, APART = 512, 72
#: How far a text looks along an order, in texts with which it shares the first hash.
NEIGHBOURS = 512

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(20).integers(0, 1 << 63, (2, SKETCH), np.int64).astype(np.uint64)
_FACTORS, _SHIFTS = _HASHES[0] * np.uint64(2) + np.uint64(1), _HASHES[1]


class _WordCodes(dict):
    """64-bit codes of words, each computed once while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code


_word_codes = _WordCodes()


def shingle_set(text: str | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit codes of the distinct runs of ``width`` words. Words stand between ASCII
    white space with A-Z lower-cased; a shorter text is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(_word_codes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs += each[i:i + len(runs)]
        runs *= _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def least_hashes(codes: np.ndarray) -> np.ndarray:
    """The least value that each hash function takes on a set."""
    out = np.empty(SKETCH, np.uint64)
    step = max(1, (1 << 16) // max(len(codes), 1))
    for start in range(0, SKETCH, step):
        values = np.multiply.outer(_FACTORS[start:start + step], codes)
        values += _SHIFTS[start:start + step, None]
        out[start:start + step] = values.min(1)
    return out


def marks(codes: np.ndarray) -> bytes:
    """A set's sketch, then its place in each order."""
    least = least_hashes(codes)
    sketch = np.packbits((least >> np.uint64(20) & np.uint64(1)).astype(np.uint8))
    places = (least[:TREES * DEPTH] * _MIX) >> np.uint64(32)
    return sketch.tobytes() + places.astype(">u4").tobytes()


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH // 64)


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)


class Groups:
    """Which of a run of rows are connected by the links found so far."""

    def __init__(self, roots: np.ndarray):
        self.roots = roots

    def join(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """Places of the links (a, b) that connect rows not yet connected."""
        new = []
        for i in np.flatnonzero(self.roots[a] != self.roots[b]).tolist():
            x, y = self.find(int(a[i])), self.find(int(b[i]))
            if x != y:
                self.roots[max(x, y)] = min(x, y)
                new.append(i)
        while new and (self.roots[self.roots] != self.roots).any():
            self.roots = self.roots[self.roots]
        return new

    def find(self, x: int) -> int:
        while self.roots[x] != x:
            x = int(self.roots[x])
        return x

    def last(self, n: int) -> np.ndarray:
        """Roots of the last ``n`` rows, counted among these rows."""
        _, first, which = np.unique(self.roots[len(self.roots) - n:], return_index=True, return_inverse=True)
        return first[which]


def likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all rows with close sketches among neighbours in sorted orders.

    Rows (tree, place, node, sketch) come sorted. The neighbours of a row are those that share
    the longest beginnings with it: where few sets share a first hash, all of these, and where
    many do, the nearest ones, which share more.
    """
    heads, nodes, sketches, roots = np.zeros(0, np.int64), np.zeros(0, object), np.zeros((0, SKETCH // 64), np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        first = np.frombuffer(b"".join(p[:4] for p in batch.column(1).to_pylist()), ">u4").astype(np.int64)
        held = len(heads)
        heads = np.concatenate([heads, batch.column(0).to_numpy().astype(np.int64) << 32 | first])
        nodes = np.concatenate([nodes, np.array(batch.column(2).to_pylist(), object)])
        sketches = np.concatenate([sketches, _sketches(batch.column(3))])
        groups, links = Groups(np.concatenate([roots, np.arange(held, len(heads))])), []
        for apart in range(1, min(NEIGHBOURS, len(heads) - 1) + 1):
            left = np.flatnonzero(heads[apart:] == heads[:-apart])
            left = left[left >= held - apart]
            if not left.size:
                break
            left = left[groups.roots[left] != groups.roots[left + apart]]
            left = left[_bits_apart(sketches[left], sketches[left + apart]) <= APART]
            new = left[groups.join(left, left + apart)]
            links += zip(nodes[new], nodes[new + apart])
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.binary()), pa.array([b for _, b in links], pa.binary())], ["a", "b"])
        keep = min(NEIGHBOURS, len(heads))
        roots = groups.last(keep)
        heads, nodes, sketches = heads[-keep:], nodes[-keep:], sketches[-keep:]


def sure_links(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Links that connect rows whose full sets share enough, among neighbours in sorted orders.

    Rows (cluster, tree, node, sketch, codes) come sorted; only rows of one cluster and tree are
    compared, and only until they are connected.
    """
    now, after = None, 1 - NEIGHBOURS
    for batch in batches:
        links = []
        for cluster, tree, node, sketch, packed in zip(*[c.to_pylist() for c in batch.columns]):
            if (cluster, tree) != now:
                now, held, nodes = (cluster, tree), [], []
                sketches, groups, last = np.zeros((0, SKETCH // 64), np.uint64), np.zeros(0, np.int64), 0
            codes, sketch, last = np.frombuffer(packed, np.uint64), np.frombuffer(sketch, np.uint64)[None, :], last + 1
            distance = _bits_apart(sketches, sketch)
            for i in np.argsort(distance, kind="stable")[:int((distance <= APART).sum())].tolist():
                if groups[i] != last and share_enough(held[i], codes, share):
                    links.append((nodes[i], node))
                    groups[groups == groups[i]] = last
            held, nodes = [*held[after:], codes], [*nodes[after:], node]
            sketches, groups = np.concatenate([sketches[after:], sketch]), np.append(groups[after:], last)
        yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.binary()), pa.array([b for _, b in links], pa.binary())], ["a", "b"])


def share_enough(a: np.ndarray, b: np.ndarray, share: int) -> bool:
    """Whether two sorted sets have at least ``share`` percent of their union in common."""
    if 100 * min(len(a), len(b)) < share * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= share * (len(a) + len(b) - common)


def set_marks(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE) -> DataFrame:
    """(key, code, n, node, marks) for every row: the text's 64-bit code, the size of its shingle
    set, the set's 128-bit digest, and its marks. Node and marks are null for an empty set."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([marks(s) if len(s) else None for s in sets], pa.binary())], ["key", "code", "n", "node", "marks"])

    kind = docs.schema[key].dataType.simpleString()
    body = F.col(text).cast("string")
    return docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("code"), body.alias("text")).mapInArrow(
        run, f"key {kind}, code long, n long, node binary, marks binary")


def _orders(marks: str = "marks"):
    """The place of a set in every sorted order."""
    start, size = SKETCH // 8 + 1, 4 * DEPTH
    return F.array(*[F.struct(F.lit(t).alias("tree"), F.substring(marks, start + size * t, size).alias("place")) for t in range(TREES)])


def likely_clusters(sets: DataFrame) -> DataFrame:
    """(node, root, size) for every set whose sketch is close to another's: sets that may be
    linked, directly or through others, have the same root."""
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = sets.select("node", F.substring("marks", 1, SKETCH // 8).alias("sketch"), F.explode(_orders()).alias("at"))
    links = (forest.select("at.tree", "at.place", "node", "sketch").repartitionByRange(parts, "tree", "place", "node")
             .sortWithinPartitions("tree", "place", "node").mapInArrow(likely_links, "a binary, b binary"))
    found = component_roots(links)
    members = materialize(found.union(found.select("root", "root").distinct()), "likely-clusters")
    return members.join(members.groupBy("root").agg(F.count("*").alias("size")), "root").select("node", "root", "size")


def set_links(docs: DataFrame, sets: DataFrame, key: str, text: str, width: int, share: int) -> DataFrame:
    """Confirmed links (a, b) that connect all sets which share enough.

    Only sets with a likely partner get their texts back. A small cluster is compared as a whole
    in one task. A larger one is sorted in every order, dealt over the tasks in ranges, and
    each set meets its neighbours in each order.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = likely_clusters(sets).join(sets, "node").select(
        "node", "root", (F.col("size") > NEIGHBOURS).alias("large"), "marks", F.col("one.key").alias("_key"), F.col("one.code").alias("_code"))
    body = F.col(text).cast("string")
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("code"), body.alias("text"))
    texts = (texts.join(chosen, F.col("key").eqNullSafe(F.col("_key")) & (F.col("code") == F.col("_code")))
             .select("root", "node", "large", "marks", "text").dropDuplicates(["node"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column(4)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], codes], ["root", "node", "large", "marks", "codes"])

    full = materialize(texts.mapInArrow(run, "root binary, node binary, large boolean, marks binary, codes binary"), "full-sets")
    nothing = F.lit(b"")
    whole = F.array(F.struct(F.lit(0).alias("tree"), nothing.alias("place")))
    rows = full.withColumn("at", F.explode(F.when(F.col("large"), _orders()).otherwise(whole))).select(
        "root", "at.tree", "node", F.substring("marks", 1, SKETCH // 8).alias("sketch"), "codes", "at.place",
        F.when(F.col("large"), F.col("node")).otherwise(nothing).alias("cut"))
    ranges = rows.repartitionByRange(parts, "root", "tree", "place", "cut").sortWithinPartitions("root", "tree", "place", "node")
    return ranges.select("root", "tree", "node", "sketch", "codes").mapInArrow(lambda b: sure_links(b, share), "a binary, b binary")


def overlap_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE, share: int = SHARE) -> DataFrame:
    """One row (doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked if the distinct shingles they have in common are at least ``share``
    percent of those that either has. component_id is the smallest key that links reach; kept
    tells whether the row has it. A text without words (or null) has no shingles and no links.
    Repeated rows each get their row; a null key is named by its group only if that has no
    other; other columns are not read; an empty table gives an empty result.

    Equal sets count once. Of each other set, a sketch and its places in several orders, sorted
    by least hashes, travel; neighbours there are candidates, and the full sets decide. A link
    is missed with a probability of about 1e-6; in clusters of more than ``NEIGHBOURS`` likely
    partners it is higher for a pair that is linked through no third text.
    """
    rows = materialize(set_marks(docs, key, text, width), "shingle-sets")
    sets = materialize(rows.where("node is not null").groupBy("node").agg(
        F.first("marks").alias("marks"), F.min(F.struct("key", "code")).alias("one"), F.min("key").alias("least")), "distinct-sets")
    roots = component_roots(set_links(docs, sets, key, text, width, share))
    named = sets.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = named.join(lowest, "root").select("node", "component_id")
    alone = rows.where("node is null").select("key", "n", F.col("key").alias("component_id"))
    return (rows.where("node is not null").join(groups, "node").select("key", "n", "component_id").union(alone)
            .select(F.col("key").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))
