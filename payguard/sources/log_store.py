"""Logs that the service writes itself: small deltas that are merged when read and compacted later.

A log ``<folder>/<name>.log`` holds one folder for each write under ``deltas`` and, after a
compaction, larger files under ``base`` that replace the deltas before it. What counts is named
by a state file that appears at once, so readers see either the deltas or the files made of
them. A write that is repeated after a failure overwrites its own delta, and one that has been
compacted already is ignored: nothing is lost or counted twice.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import TABLE_SCHEMAS
from ..session import path_exists
from .snapshots import create_text, found_paths, read_text


def log_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.log"


def append(rows: DataFrame, folder: str, name: str, writer: str, number: int, schema: T.StructType | None = None) -> None:
    """Add ``rows`` as write ``number`` of ``writer``, whose numbers only grow."""
    schema = schema or TABLE_SCHEMAS[name]
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    rows.select(*columns).write.mode("overwrite").parquet(f"{log_path(folder, name)}/deltas/{writer}-{number:020d}")


def _state(spark: SparkSession, log: str) -> dict:
    states = found_paths(spark, f"{log}/STATE-*")
    return json.loads(read_text(spark, max(states))) if states else {"base": None, "done": {}}


def open_deltas(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Complete deltas that no compaction has taken in, by path."""
    log = log_path(folder, name)
    return [path for path, _, _ in _open(spark, log, _state(spark, log))]


def _open(spark: SparkSession, log: str, state: dict) -> list[tuple[str, str, int]]:
    out = []
    for mark in found_paths(spark, f"{log}/deltas/*/_SUCCESS"):
        path = mark.rsplit("/", 1)[0]
        writer, number = path.rsplit("/", 1)[1].rsplit("-", 1)
        if int(number) > state["done"].get(writer, -1):
            out.append((path, writer, int(number)))
    return sorted(out)


def has_log(spark: SparkSession, folder: str, name: str) -> bool:
    return path_exists(spark, log_path(folder, name))


def _read(spark: SparkSession, schema: T.StructType, state: dict, deltas: list[tuple[str, str, int]]) -> DataFrame:
    paths = [path for path, _, _ in deltas] + ([state["base"]] if state["base"] else [])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows of a log."""
    log = log_path(folder, name)
    state = _state(spark, log)
    return _read(spark, schema or TABLE_SCHEMAS[name], state, _open(spark, log, state))


def compact(spark: SparkSession, folder: str, name: str, merge=lambda rows: rows, schema: T.StructType | None = None,
            order: str | None = None) -> None:
    """Replace base and deltas by one set of files holding ``merge(rows)``.

    Files hold consecutive times, or values of ``order``, so that views of the newest rows can skip most of them. Replaced
    files stay until an administrator removes them, since readers may still use them.
    """
    log, schema = log_path(folder, name), schema or TABLE_SCHEMAS[name]
    state = _state(spark, log)
    deltas = _open(spark, log, state)
    at = order or next(f.name for f in schema.fields if f.dataType == T.TimestampType())
    base = f"{log}/base/{uuid.uuid4().hex}"
    merge(_read(spark, schema, state, deltas)).select(schema.names).repartitionByRange(at).sortWithinPartitions(at).write.parquet(base)
    done = dict(state["done"])
    for _, writer, number in deltas:
        done[writer] = max(number, done.get(writer, -1))
    create_text(spark, f"{log}/STATE-{time.time_ns():020d}-{uuid.uuid4().hex}", json.dumps({"base": base, "done": done}))
