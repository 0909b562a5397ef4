"""Shared fixtures: one local Spark session, the test tables, and SQL checks in DuckDB."""

from __future__ import annotations

import decimal
import math
import os
import re
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame

from payguard.session import build_session

PROJECT_TABLES = ["transfers", "inbound_records", "prediction_log", "label_feedback", "drift_log", "job_events",
                  "tracking_lines", "api_requests"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="payguard-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8, conf={
        "spark.checkpoint.dir": os.path.join(scratch, "storage"),
        "spark.driver.memory": "6g",
        "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_equal(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Compare two lists of tuples as multisets, numbers within tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re)
            else:
                assert va == ve, (ra, re)


def check_against_sql(spark, query, sql: str, scale: str = "sf0.01", rel=1e-9, abs_tol=1e-9):
    base = data_dir(scale)
    df = query(spark, base)
    actual = [tuple(r) for r in df.collect()]
    con = duck(base)
    expected = con.execute(sql).fetchall()
    rows_equal(actual, expected, rel, abs_tol)
    return actual


def shuffled_columns(df: DataFrame) -> set[str]:
    """Names of all columns that any shuffle of the plan sends."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    inputs = re.findall(r"^\(\d+\) Exchange\nInput(?: \[\d+\])?: \[(.*)\]$", plan, re.M)
    assert inputs
    return {re.sub(r"#\d+L?$", "", c) for columns in inputs for c in columns.split(", ")}
