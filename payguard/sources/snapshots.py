"""Write-once tables: a snapshot is published by atomically creating a pointer file.

The data goes to a fresh folder first; the pointer names it and is created with
"fail if it exists", so concurrent or repeated runs agree on one snapshot and a crashed
run never leaves a half-written table behind the pointer. Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists, storage_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    fs, hpath = _fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(hpath) or []]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text`` unless it exists; True when this call created it."""
    fs, hpath = _fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Exception:
        return False
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def snapshot_key(*parts: str) -> str:
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def snapshot_folder(spark: SparkSession, name: str, key: str) -> str:
    return f"{storage_root(spark)}/snapshots/{name}/{key}"


def write_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Return the snapshot published in ``folder``, building and publishing it if absent."""
    pointer = f"{folder}/CURRENT"
    if not path_exists(spark, pointer):
        data = f"{folder}/v-{uuid.uuid4().hex}"
        build().write.parquet(data)
        create_text(spark, pointer, data)
    return spark.read.parquet(read_text(spark, pointer).strip())


def replace(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Publish a new version of a replaceable table (e.g. the drift reference)."""
    data = f"{folder}/v-{uuid.uuid4().hex}"
    df.write.parquet(data)
    create_text(spark, f"{folder}/LATEST-{time.time_ns():020d}-{uuid.uuid4().hex}", data)
    return spark.read.parquet(data)


def latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The version of a replaceable table published last, None before the first."""
    versions = found_paths(spark, f"{folder}/LATEST-*")
    return spark.read.parquet(read_text(spark, max(versions)).strip()) if versions else None


def publish_once(spark: SparkSession, folder: str, build: Callable[[str], None]) -> str:
    """Like ``write_once`` for anything written into a folder (a model, several tables):
    ``build(path)`` writes into a fresh folder, which is then published; returns the path."""
    pointer = f"{folder}/CURRENT"
    if not path_exists(spark, pointer):
        data = f"{folder}/v-{uuid.uuid4().hex}"
        build(data)
        create_text(spark, pointer, data)
    return read_text(spark, pointer).strip()
