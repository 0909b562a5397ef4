"""Removes passages that an earlier document already has, by hashes of every word window."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .columns import unused

WINDOW = 13
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Texts are dealt into blocks of about so many bytes at most.
BLOCK_BYTES = 1 << 26
#: Gathered windows are sorted in slices, told apart by so many bits.
SLICE_BITS = 3
_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every ``width`` consecutive words: 64 bits, and 24 more as a check.

    Both are sums over 64-bit word hashes, which are mixed anew for the second. Together they
    tell different windows apart in corpora of many trillions of words.
    """
    words = np.array([*map(xxhash.xxh64_intdigest, (text or "").encode("utf-8", "replace").split())], np.uint64)
    count = max(len(words) - width + 1, 0)
    mixed = (words ^ words >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    main, check = np.zeros(count, np.uint64), np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        main = main * _BASE + words[i:i + count]
        check = check * _BASE + mixed[i:i + count]
    return main, (check >> np.uint64(40)).astype(np.uint32)


def window_order(main: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal windows side by side, earlier ones first, and where in it a new window starts."""
    order = np.argsort(main, kind="stable")
    same = np.diff(main[order]) == 0
    if (np.diff(check[order])[same] != 0).any():  # two windows share the first hash, which is rare
        order = np.lexsort((check, main))
        same = np.diff(main[order]) == 0
    return order, np.concatenate([np.ones(min(len(order), 1), bool), ~same | (np.diff(check[order]) != 0)])


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, so that a shuffle's compression finds those that are alike."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class Windows:
    """All windows of a block of documents, and for each distinct one the first document that has it.

    A block has millions of windows, so arrays that are no longer needed go at once."""

    def __init__(self, keys: pa.ChunkedArray, texts: pa.ChunkedArray, width: int, buckets: int):
        known = keys.is_valid().to_numpy()
        self.keys = keys.fill_null(0).to_numpy()
        self.order = [i for i in np.argsort(self.keys, kind="stable").tolist() if known[i]]
        each = [window_hashes(texts[i].as_py(), width) for i in self.order]
        self.sizes = np.array([len(x) for x, _ in each], np.int64)
        main = np.concatenate([*(x for x, _ in each), np.zeros(0, np.uint64)])
        check = np.concatenate([*(x for _, x in each), np.zeros(0, np.uint32)])
        del each
        order, new = window_order(main, check)
        which = np.empty(len(order), np.int32)
        which[order] = np.cumsum(new, dtype=np.int32) - 1
        first = order[new]
        del order, new
        main, check = main[first], check[first]
        owner = np.repeat(self.keys[self.order], self.sizes)[first]
        del first
        bucket = (main % np.uint64(buckets)).astype(np.int32)
        by_bucket = np.lexsort((main, owner, bucket))  # so that answers can come back as bare bits
        place = np.empty(len(by_bucket), np.int32)
        place[by_bucket] = np.arange(len(by_bucket), dtype=np.int32)
        self.place = place[which]
        del place, which
        self.windows = main[by_bucket]
        del main
        self.checks, self.owner, self.bucket = check[by_bucket], owner[by_bucket], bucket[by_bucket]

    def parts(self):
        """(bucket, windows, their checks, distinct owners, windows of each owner) for each bucket that has windows."""
        cuts = np.flatnonzero(np.diff(self.bucket)) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(self.bucket)]):
            if start < stop:
                turns = np.flatnonzero(np.concatenate([[True], np.diff(self.owner[start:stop]) != 0]))
                yield (int(self.bucket[start]), self.windows[start:stop], self.checks[start:stop], self.owner[start:stop][turns],
                       np.diff(np.append(turns, stop - start)).astype(np.int32))

    def removed(self, earlier: np.ndarray):
        """(row, marks) for each document: which windows a document with a smaller key has;
        ``earlier`` tells it of the distinct windows' owners, in sorted order."""
        ends = np.cumsum(self.sizes)
        for row, start, end in zip(self.order, (ends - self.sizes).tolist(), ends.tolist()):
            at = self.place[start:end]
            yield row, earlier[at] | (self.owner[at] < self.keys[row])


def joined(chunks: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all chunks (see ``to_planes``) in one array, without a second copy of them."""
    sizes = [len(x.as_buffer()) // np.dtype(kind).itemsize for x in chunks]
    out, start = np.empty(sum(sizes), kind), 0
    for x, size in zip(chunks, sizes):
        out[start:start + size] = from_planes(x.as_buffer(), kind)
        start += size
    return out


def had_earlier(windows: np.ndarray, checks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each entry, whether an equal window has a smaller owner. Slices of the hashes are sorted in turn, to save memory."""
    earlier = np.empty(len(windows), bool)
    slices = (windows >> np.uint64(64 - SLICE_BITS)).astype(np.uint8)
    for i in range(1 << SLICE_BITS):
        at = np.flatnonzero(slices == i)
        at = at[np.argsort(owners[at], kind="stable")]
        order, new = window_order(windows[at], checks[at])
        at = at[order]
        owner = owners[at]
        earlier[at] = owner[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] < owner
    return earlier


def without(text: str, gone: np.ndarray, width: int) -> tuple[str, int]:
    """The text without the words of marked windows, and how many words those are. What
    stays keeps its white space; a gap leaves one space."""
    edge = np.zeros(len(gone) + width, np.int64)
    edge[:len(gone)] += gone
    edge[width:] -= gone
    covered = np.cumsum(edge)[:-1] > 0
    line = text.encode("utf-8", "replace")
    spans = [m.span() for m in _WORD.finditer(line)]
    turns = np.flatnonzero(np.diff(np.concatenate([[True], covered, [True]]).astype(np.int8)))
    runs = [line[spans[a][0]:spans[b - 1][1]] for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]
    return b" ".join(runs).decode("utf-8", "replace"), int(covered.sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW,
                   counts: tuple[str, str] = ("n_words", "n_removed")) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and how many words it had and lost.

    A word goes if it lies in a window of ``width`` consecutive words that also occurs in a
    document with a smaller integer key; overlapping windows merge, so whole passages go.
    Windows are judged on the texts as given. A document without such words keeps its text as
    it is, null included. Rows that repeat a key do not cut each other; rows with a null key
    are neither cut nor compared. The two numbers replace columns named as in ``counts``, others stay.
    An empty table stays empty.

    Documents are dealt out in blocks. A block sends each of its distinct windows once, with
    the smallest key that has it, to the task that gathers this part of all hashes, and gets
    back one bit for each: whether another block has it under a smaller key. So a passage that
    a third of all documents share is one entry for each block, and no text moves twice.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    blocks = max(2 * parts, size // BLOCK_BYTES)
    buckets = blocks // 2
    docs = docs.drop(*counts).withColumn(text, F.col(text).cast("string"))
    at = unused(docs, "block")
    # a key that repeats, or rows without one, spread over the blocks by their texts
    dealt = docs.withColumn(at, F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int")).repartition(parts, at)

    def send(table: pa.Table) -> pa.Table:
        found = Windows(table.column(key).cast(pa.int64()), table.column(text), width, buckets)
        rows = [(b, *map(to_planes, arrays)) for b, *arrays in found.parts()]
        block = table.column(at)[0].as_py()
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "_block": pa.array([block] * len(rows), pa.int32()),
                         **{name: pa.array([r[i] for r in rows], pa.binary()) for i, name in enumerate(("windows", "checks", "owners", "counts"), 1)}})

    def answer(table: pa.Table) -> pa.Table:
        windows, checks = joined(table.column("windows"), np.uint64), joined(table.column("checks"), np.uint32)
        owners = np.repeat(joined(table.column("owners"), np.int64), joined(table.column("counts"), np.int32))
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in table.column("windows")])
        bits = [np.packbits(x).tobytes() for x in np.split(had_earlier(windows, checks, owners), ends[:-1])]
        return pa.table({"_block": table.column("_block"), "bucket": table.column("bucket"), "earlier": pa.array(bits, pa.binary())})

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table.column(text)
        found = Windows(table.column(key).cast(pa.int64()), texts, width, buckets)
        told = {b: np.frombuffer(x, np.uint8) for b, x in zip(answers.column("bucket").to_pylist(), answers.column("earlier").to_pylist())}
        earlier = [np.unpackbits(told[b], count=len(w)).astype(bool) for b, w, *_ in found.parts()]
        kept, removed = {}, np.zeros(len(texts), np.int64)
        for row, gone in found.removed(np.concatenate([*earlier, np.zeros(0, bool)])):
            if gone.any():
                kept[row], removed[row] = without(texts[row].as_py(), gone, width)
        n_words = [len((t.as_py() or "").encode("utf-8", "replace").split()) for t in texts]
        if kept:
            texts = pa.array([kept.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string())
        table = table.set_column(table.schema.get_field_index(text), text, texts).drop_columns([at])
        return table.append_column(counts[0], pa.array(n_words, pa.int64())).append_column(counts[1], pa.array(removed))

    sent = dealt.groupBy(at).applyInArrow(send, "bucket int, _block int, windows binary, checks binary, owners binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(answer, "_block int, bucket int, earlier binary")
    schema = docs.withColumns({name: F.lit(0).cast("long") for name in counts}).schema
    return dealt.groupBy(at).cogroup(answers.groupBy("_block")).applyInArrow(cut, schema)
