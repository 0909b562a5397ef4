"""Token ids in plain binary files, with an index that finds a document by its key."""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, new_location, ship_package
from .perfect_hash import PerfectHash, mixed
from .word_ids import word_ids

MANIFEST = "shard int, data_file string, index_file string, n_docs long, n_ids long"
_FINGERPRINT = 97


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


class Shard:
    """A data file of ids, one document after another, and its index.

    The data file holds nothing but ids, in 16 bits each where the vocabulary allows, else in
    32, little-endian. The index holds each document's key and end, and a minimal perfect
    hash from keys to documents with a 32-bit fingerprint of each key, so that a lookup reads
    one place and tells a missing key. Documents without a key are found by position only;
    documents that repeat a key lie side by side.
    """

    def __init__(self, data: np.ndarray, index: dict[str, np.ndarray]):
        self.data, self.keys, self.null, self.ends = data, index["keys"], index["null"], index["ends"]
        self.hash = PerfectHash(index["bits"], index["sizes"])
        self.prints, self.first = index["prints"], index["first"]

    @classmethod
    def open(cls, data: str, index: str) -> Shard:
        store, path = _storage(index)
        with store.open_input_stream(path) as f:
            held = dict(np.load(io.BytesIO(f.read())))
        store, path = _storage(data)
        with store.open_input_stream(path) as f:
            return cls(np.frombuffer(f.read(), held["width"].item().decode()), held)

    @staticmethod
    def index(keys: np.ndarray, null: np.ndarray, ends: np.ndarray, width: str) -> bytes:
        """The index file's content."""
        known, first = np.unique(keys[~null], return_index=True)
        first = np.flatnonzero(~null)[first]
        hashed = PerfectHash.build(known.view(np.uint64))
        places = hashed.places(known.view(np.uint64))
        prints, rows = np.zeros(len(known), np.uint32), np.zeros(len(known), np.int64)
        prints[places] = mixed(known.view(np.uint64), _FINGERPRINT).astype(np.uint32)
        rows[places] = first
        out = io.BytesIO()
        np.savez(out, keys=keys, null=null, ends=ends, bits=hashed.bits, sizes=hashed.sizes, prints=prints, first=rows,
                 width=np.array(width.encode()))
        return out.getvalue()

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, -1 where the shard has none."""
        codes = np.asarray(keys, np.int64).view(np.uint64)
        if not len(self.first):
            return np.full(len(codes), -1, np.int64)
        places = self.hash.places(codes)
        found = (places >= 0) & (self.prints[places] == mixed(codes, _FINGERPRINT).astype(np.uint32))
        found &= self.keys[self.first[places]] == codes.view(np.int64)
        return np.where(found, self.first[places], -1)

    def ids(self, row: int) -> np.ndarray:
        """The ids of the document at a position, as unsigned 32-bit integers."""
        return self.data[self.ends[row - 1] if row else 0:self.ends[row]].astype("<u4")

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key."""
        row = int(self.rows(np.array([key]))[0])
        return None if row < 0 else self.ids(row)


def write_token_files(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                      folder: str | None = None) -> DataFrame:
    """Encode whole texts with the tokenizer file ``tokenizer``, close each with the end id, and
    write the ids in ascending order of the integer key; return the manifest of the files.

    The manifest has a row per shard (shard, data_file, index_file, n_docs, n_ids); shards follow each
    other in key order, null keys first. Null counts as the empty text, rows that repeat a key
    are all written, other columns are not read, and an empty table gives no files. Files go
    to ``folder``, by default a new one under the shared storage root; each task attempt
    writes files of its own and only those the manifest names count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_location(spark, "token-files")
    with open(tokenizer, "rb") as f:
        content = f.read()
    width = "<u2" if len(json.loads(content)["model"]["vocab"]) < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = word_ids(shared.value), TaskContext.get().partitionId()
        name = f"{folder}/{shard:06d}-{uuid.uuid4().hex[:12]}"
        keys, null, sizes, out = [], [], [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store, path = _storage(f"{name}.bin")
                store.create_dir(os.path.dirname(path), recursive=True)
                out = store.open_output_stream(path)
            null.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
            keys.append(batch.column(0).fill_null(0).to_numpy())
            for ids in encoder.texts(batch.column(1)):
                out.write(ids.astype(width).tobytes())
                sizes.append(len(ids))
        if out is None:
            return
        out.close()
        ends = np.cumsum(np.array(sizes, np.int64))
        store, path = _storage(f"{name}.idx")
        with store.open_output_stream(path) as f:
            f.write(Shard.index(np.concatenate(keys), np.concatenate(null), ends, width))
        yield pa.RecordBatch.from_pylist([{"shard": shard, "data_file": f"{name}.bin", "index_file": f"{name}.idx", "n_docs": len(sizes),
                                           "n_ids": int(ends[-1])}], pa.schema([("shard", pa.int32()), ("data_file", pa.string()),
                                                                                ("index_file", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return materialize(rows.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files of a manifest.

    start counts the ids of all documents before it; the CRC is taken over the ids as
    little-endian 32-bit integers. Documents with a key are looked up by it.
    """
    ship_package(manifest.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard.open(row["data_file"], row["index_file"])
                at = np.arange(len(shard.keys))
                first = shard.rows(shard.keys)
                same = np.concatenate([[False], (shard.keys[1:] == shard.keys[:-1]) & (shard.null[1:] == shard.null[:-1])])
                at = np.where(shard.null | same, at, first)
                starts = np.concatenate([[0], shard.ends])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=shard.null), pa.array(starts[at] + row["start"]), pa.array(starts[at + 1] - starts[at]),
                     pa.array([zlib.crc32(shard.ids(i)) for i in at.tolist()], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
