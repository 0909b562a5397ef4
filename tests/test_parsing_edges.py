"""Time text, JSON objects and numeric strings at the edges, in any session; exact split counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payguard.functions.time import parse_feed_time
from payguard.operators import logs, sampling
from payguard.plans import monitoring
from payguard.sources.inbound import normalize_records, validate_records

from .conftest import data_dir


def test_time_text_has_bounded_digits(spark):
    texts = ["2026/3/4 9:05", "2026/003/04 9:05", "2026/3/4 009:05", "+12026/3/4 9:05", "2026/3/4 9:05 ", "2026/02/30 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_micros(parse_feed_time(F.col("t"))).alias("us"))
    assert [r.us for r in df.collect()] == [int(dt.datetime(2026, 3, 4, 9, 5, tzinfo=dt.timezone.utc).timestamp() * 1e6)] + [None] * 5


def test_repeated_json_keys_and_numeric_strings(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # made-up request bodies
    amounts = ['"1d"', '"NaN"', '"Infinity"', '" 2.5e1 "', '"-.5"', "7"]
    bodies = ['{"a": 1, "a": 2}'] + ['{"Amount Paid": %s}' % a for a in amounts]
    df = spark.createDataFrame(list(enumerate(bodies)), "record_id long, body string")
    assert all(r.valid for r in validate_records(df).collect())
    paid = {r.record_id: r.amount_paid for r in normalize_records(df).collect()}
    assert [paid[i] for i in range(1, 7)] == [0.0, 0.0, 0.0, 25.0, -0.5, 7.0]


def test_test_part_is_within_one_of_each_label_share(spark):
    df = spark.range(9994 + 97).select(F.col("id").alias("tx_id"), (F.col("id") < 97).cast("int").alias("is_laundering"))
    out = sampling.stratified_split(df).where("split = 'test'").groupBy("is_laundering").count().collect()
    counts = {r[0]: r[1] for r in out}
    assert sum(counts.values()) == 2019 and abs(counts[0] - 0.2 * 9994) < 1 and abs(counts[1] - 0.2 * 97) < 1


@pytest.mark.parametrize("cap", [1, 57, 500, 5000])
def test_first_lines_count_copies(spark, cap):
    rows = [(i // 2 if i % 7 == 0 else i, "x") for i in range(1000)]
    out = sampling.first_lines(spark.createDataFrame(rows, "tx_id long, v string"), cap).collect()
    assert sorted(r.tx_id for r in out) == sorted(r[0] for r in rows)[:cap]


def test_labels_are_looked_up_for_the_newest_predictions_only(spark):
    base = data_dir("odd")
    log, feedback = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("prediction_log", "label_feedback"))
    want = logs.newest(logs.merge_labels(log, feedback), 40, "created_at", "prediction_id")
    got = logs.newest_merged(log, feedback, 40)
    cols = ["prediction_id", "actual_label", "labelled_at"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_latest_experiment_runs_are_ordered(spark):
    rows = monitoring.latest_experiment_runs(spark, data_dir("sf0.01")).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and 0 < len(rows) <= 50
    times = [r.updated_at for r in rows if r.updated_at]
    assert times == sorted(times, reverse=True)
