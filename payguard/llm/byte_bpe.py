"""Byte-level BPE from a file of ranks: whole pieces by a perfect hash, the rest by a heap."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .distinct import joined_ids, slices_of
from .perfect_hash import PerfectHash

#: White space as the rank files' split pattern means it.
SPACE = "\t-\r \x85\xa0  -     　"
#: How a text is cut into pieces that are encoded separately.
SPLIT = regex.compile(rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+""")
#: Distinct words a worker remembers before it starts afresh; bounds its memory, not the result.
REMEMBERED = 500_000
_MARK = "\x00"


class ByteBpe:
    """Encodes as the ranks say: of all adjacent parts, those whose union ranks lowest merge first."""

    def __init__(self, content: bytes):
        pairs = [line.split() for line in content.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.index = PerfectHash.build(np.array([xxhash.xxh64_intdigest(t) for t in tokens], np.uint64))
        self.at: list[tuple[bytes, int]] = [(b"", 0)] * len(tokens)
        for token in tokens:
            self.at[self.index.place(xxhash.xxh64_intdigest(token))] = (token, self.ranks[token])
        by_id = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_id[rank] = token
        self.sizes = np.array([len(t) for t in by_id], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(by_id), np.uint8)
        self.known: dict[str, bytes] = {}

    def piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        place = self.index.place(xxhash.xxh64_intdigest(piece))
        if place >= 0 and self.at[place][0] == piece:
            return [self.at[place][1]]
        return self.merged(piece)

    def merged(self, piece: bytes) -> list[int]:
        """Ids by merging: parts are linked by where they end, and a heap yields the next merge."""
        ranks, n = self.ranks, len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, middle, stop = heapq.heappop(heap)
            if end[i] != middle or end[middle] != stop:
                continue  # one of the two has merged meanwhile
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < n and (rank := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, stop, end[stop]))
            if i and (rank := ranks.get(piece[before[i]:stop])) is not None:
                heapq.heappush(heap, (rank, before[i], i, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:end[i]]])
            i = end[i]
        return out

    def word(self, word: str) -> bytes:
        """Packed ids of a stretch of text that begins and ends between pieces."""
        ids = self.known.get(word)
        if ids is None:
            pieces = SPLIT.findall(word)
            if len(pieces) > 1:
                return b"".join([self.known.get(p) or self._remembered(p) for p in pieces])
            ids = self._remembered(word) if pieces else b""
        return ids

    def _remembered(self, piece: str) -> bytes:
        ids = array("I", self.piece(piece.encode("utf-8", "replace"))).tobytes()
        if len(self.known) >= REMEMBERED:
            self.known = {}
        self.known[piece] = ids
        return ids

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn; null counts as empty."""
        for some in slices_of(texts):
            if pc.any(pc.match_substring(some, _MARK)).as_py():
                words = pa.array([SPLIT.findall(t) for t in some.to_pylist()], pa.large_list(pa.large_string()))
            else:  # a piece never spans the last white space before a word
                words = pc.split_pattern(pc.replace_substring_regex(some, f"([{SPACE}][^{SPACE}])", _MARK + r"\1"), _MARK)
            ids, ends = joined_ids(words, self.word)
            start = 0
            for end in ends.tolist():
                yield ids[start:end]
                start = end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


_loaded: dict[int, ByteBpe] = {}


def byte_bpe(content: bytes) -> ByteBpe:
    """This worker's encoder for a rank file's content, kept from task to task."""
    if hash(content) not in _loaded:
        _loaded[hash(content)] = ByteBpe(content)
    return _loaded[hash(content)]


def encode_documents(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row: the packed little-endian 32-bit ids of the whole
    text by the rank file ``ranks``, and the bytes they decode to.

    Null and empty texts have no ids. Rows are handled by themselves, so repeated rows, null
    keys and further columns change nothing; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks, "rb") as f:
        content = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(content.value)
        for batch in batches:
            start = 0
            for some in slices_of(batch.column(1)):
                ids = list(bpe.texts(some))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(some)), pa.array([i.tobytes() for i in ids], pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.binary())], ["doc_id", "ids", "decoded"])
                start += len(some)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
