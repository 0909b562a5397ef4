"""The service's shared logs: what is scored and labelled shows in the views, also after a stop and a compaction."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payguard.operators.logs import merge_labels
from payguard.plans import monitoring
from payguard.schema import LABEL_FEEDBACK_SCHEMA, PREDICTION_LOG_SCHEMA
from payguard.sources import log_store
from payguard.sources.tables import read_table
from payguard.streaming import labels, service
from payguard.streaming.scoring import request_prediction

from .conftest import data_dir
from .test_streams import split_table

DAY = dt.datetime(2026, 4, 1)


def predictions(spark, ids):
    return spark.createDataFrame([(i, DAY + dt.timedelta(minutes=i), "{}", 0.5, 1, 1, 0, None) for i in ids], PREDICTION_LOG_SCHEMA)


def feedback(spark, rows):
    return spark.createDataFrame([(i, p, label, DAY + dt.timedelta(hours=h)) for i, p, label, h in rows], LABEL_FEEDBACK_SCHEMA)


def merged(spark, folder):
    rows = merge_labels(read_table(spark, folder, "prediction_log"), read_table(spark, folder, "label_feedback"))
    return {r.prediction_id: r.actual_label for r in rows.collect()}


def test_repeated_and_compacted_writes_count_once(spark, tmp_path):
    folder = str(tmp_path)
    for number, ids in enumerate([range(5), range(5, 9), range(5, 9)]):
        log_store.append(predictions(spark, ids), folder, "prediction_log", "w", min(number, 1))
    log_store.append(feedback(spark, [(1, 2, 1, 5), (2, 2, 0, 3), (3, 4, 0, 1)]), folder, "label_feedback", "w", 0)
    want = {i: {2: 1, 4: 0}.get(i) for i in range(9)}
    assert merged(spark, folder) == want
    labels.store_labels(spark, folder)
    assert merged(spark, folder) == want and not log_store.open_deltas(spark, folder, "prediction_log")
    stored = {r.prediction_id: r.actual_label for r in read_table(spark, folder, "prediction_log").collect()}
    assert stored == want
    # a replayed write changes nothing, an older label that comes late loses, a newer one wins
    log_store.append(predictions(spark, range(5, 9)), folder, "prediction_log", "w", 1)
    log_store.append(feedback(spark, [(4, 2, 0, 4), (5, 4, 1, 2)]), folder, "label_feedback", "w", 1)
    assert merged(spark, folder) == want | {4: 1}
    labels.store_labels(spark, folder)
    assert merged(spark, folder) == want | {4: 1}


def test_unfinished_write_is_not_read(spark, tmp_path):
    log_store.append(predictions(spark, range(3)), str(tmp_path), "prediction_log", "w", 0)
    log_store.append(predictions(spark, range(3, 6)), str(tmp_path), "prediction_log", "w", 1)
    [mark] = [p for p in (tmp_path / "prediction_log.log" / "deltas").glob("w-*1/_SUCCESS")]
    mark.rename(mark.with_name("_STOPPED"))
    assert read_table(spark, str(tmp_path), "prediction_log").count() == 3


def test_request_scored_and_labelled_later_shows_in_the_views(spark, tmp_path):
    base, log, late = split_table("inbound_records", 3, "record_id"), str(tmp_path / "log"), tmp_path / "late"
    for name in ("transfers", "prediction_log", "label_feedback"):
        pq.write_table(pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet")), os.path.join(base, f"{name}.parquet"))
    valid = [r.record_id for r in read_table(spark, base, "inbound_records").where("body like '{%}'").orderBy("record_id").limit(5).collect()]
    feedback(spark, [(i, -1 - record, 1, 9999) for i, record in enumerate(valid)]).write.parquet(str(late / "label_feedback.parquet"))

    out = service.run_cycle(spark, base, log, [base, str(late)], max_files=1).collect()
    requests = {r.source_id: r for r in out if r.origin == "request"}
    assert [requests[i].actual_label for i in valid] == [1] * 5
    assert all(r.actual_label is None for i, r in requests.items() if i not in valid)
    want = {r.prediction_id: r.actual_label for r in monitoring.log_labels_merged(spark, base).collect()}
    assert {r.source_id: r.actual_label for r in out if r.origin == "log"} == want

    newest = monitoring.latest_predictions(spark, log).select("prediction_id").collect()
    assert any(r.prediction_id < 0 for r in newest)
    assert monitoring.job_status_fold(spark, log).first()["status"] == "completed"
    assert monitoring.experiment_runs(spark, log).first()["metrics"]["f2"] is not None
    assert monitoring.latest_drift_runs(spark, log).count() == 1
    rows = monitoring.drift_log_expanded(spark, log).first()
    assert rows["source"] == "recent_predictions" and rows["rows_current"] == min(1000, len(out))

    again = service.run_cycle(spark, base, log, [base, str(late)], max_files=1).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, out), key=str)
    assert monitoring.latest_drift_runs(spark, log).count() == 2 and monitoring.job_status_fold(spark, log).count() == 1


@pytest.mark.parametrize("record", [0, 7])
def test_request_ids_turn_back(spark, record):
    row = spark.range(1).select(request_prediction(F.lit(record)).alias("p")).select("p", request_prediction(F.col("p")).alias("r")).first()
    assert row.p < 0 and row.r == record
