"""Typed reads of the project tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLE_SCHEMAS
from ..session import path_exists
from .log_store import has_log, read_log


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, base: str, name: str) -> tuple[str, str]:
    """Where a table's files lie and what they are called: all files of the folder
    ``<base>/<name>.parquet`` if there is one, else the files ``<base>/<name>*.parquet``."""
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*"
    return base, f"{name}*.parquet"


def _has_parts(spark: SparkSession, base: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}*.parquet")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table with its declared schema (or, unless ``declared``, the columns its files have).

    The table is ``<base>/<name>.parquet`` (a file or a folder of part files) or, as
    delivered files accumulate, the files ``<base>/<name>*.parquet``, or a log that the service
    writes there itself. Fails clearly when none exists.
    """
    schema = TABLE_SCHEMAS.get(name) if declared else None
    if schema is not None and has_log(spark, base, name):
        return read_log(spark, base, name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    path = table_path(base, name)
    if path_exists(spark, path):
        return reader.parquet(path)
    if _has_parts(spark, base, name):
        return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base)
    raise FileNotFoundError(f"no input table found at {path}")
