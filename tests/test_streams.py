"""Streaming jobs: several micro-batches, restarts, and equality with their batch twins."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from payguard.plans import monitoring
from payguard.streaming import labels, windows

from .conftest import data_dir, rows_equal


def split_table(name: str, parts: int, order: str) -> str:
    """A folder holding table ``name`` of the odd-rows set cut into ``parts`` files in ``order``."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


def test_label_stream_equals_merge_and_survives_restart(spark):
    folder = split_table("label_feedback", 3, "received_at")
    pq.write_table(pq.read_table(os.path.join(data_dir("odd"), "prediction_log.parquet")),
                   os.path.join(folder, "prediction_log.parquet"))
    first = [tuple(r) for r in labels.label_feedback_stream(spark, folder).collect()]
    want = [tuple(r) for r in monitoring.log_labels_merged(spark, folder).collect()]
    rows_equal(first, want)
    second = [tuple(r) for r in labels.label_feedback_stream(spark, folder).collect()]
    rows_equal(second, want)
    unknown = labels.set_aside_feedback(spark, folder).count()
    assert unknown == monitoring.unknown_label_feedback(spark, folder).count()


@pytest.mark.parametrize("query,table,aggregate,finish,time_col", [
    (windows.request_rate_windows, "api_requests", windows.request_rate, windows.finish_request_rate, "ts"),
    (windows.latency_p95_windows, "api_requests", windows.latency_buckets, windows.finish_latency, "ts"),
    (windows.prediction_windows, "prediction_log", windows.prediction_window_stats, windows.finish_predictions,
     "created_at"),
])
def test_windows_equal_batch_twin(spark, query, table, aggregate, finish, time_col):
    folder = split_table(table, 1, time_col)
    got = [tuple(r) for r in query(spark, folder).collect()]
    rows = spark.read.parquet(os.path.join(folder, f"{table}-000.parquet"))
    want = [tuple(r) for r in finish(aggregate(rows)).collect()]
    rows_equal(got, want)


def test_latency_quantile_rule(spark):
    # made-up latencies: 20 requests in one window, one above the last finite bound
    start = dt.datetime(2026, 3, 23, 0, 0, 30)
    rows = [(i, start + dt.timedelta(seconds=i), "GET", "/p", 200, v)
            for i, v in enumerate([0.004] * 10 + [0.02] * 8 + [0.3, 12.0])]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, method string, path string, status int, "
                                     "latency_seconds double")
    out = windows.finish_latency(windows.latency_buckets(df)).where(
        F.col("window_start") == F.lit("2026-03-23 00:00:00").cast("timestamp")).first()
    # rank 19: buckets <=0.005: 10, <=0.01: 10, <=0.025: 18, <=0.05 ... <=0.25: 18, <=0.5: 19
    assert out.n_requests == 20 and abs(out.p95_seconds - (0.25 + 0.25 * (19 - 18) / 1)) < 1e-12


def test_live_scoring_exactly_once_across_restart(spark):
    folder = split_table("inbound_records", 3, "record_id")
    pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), "transfers.parquet")),
                   os.path.join(folder, "transfers.parquet"))
    from payguard.plans.inbound import validate_inbound_records
    from payguard.streaming.scoring import live_scoring_stream

    first = live_scoring_stream(spark, folder).collect()
    again = live_scoring_stream(spark, folder).collect()
    valid = {r.record_id for r in validate_inbound_records(spark, folder).collect() if r.valid}
    ids = [r.record_id for r in first]
    assert len(ids) == len(set(ids)) and set(ids) == valid
    assert sorted((r.record_id, r.probability) for r in again) == sorted((r.record_id, r.probability) for r in first)
    assert all(0.0 <= r.probability <= 1.0 and r.drift_flag == 0 and r.anomaly_flag == r.predicted_class for r in first)
    assert all(r.actual_label in (None, 0, 1) for r in first)
