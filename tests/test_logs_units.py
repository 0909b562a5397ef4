"""Log folds on hand-built events: job status with repeated deliveries, and run files."""

import datetime as dt

from payguard.operators.logs import fold_job_events, merge_labels
from payguard.schema import JOB_EVENTS_SCHEMA, LABEL_FEEDBACK_SCHEMA, PREDICTION_LOG_SCHEMA, TRACKING_LINES_SCHEMA
from payguard.sources.tracking import baseline_metrics, best_runs, experiment_runs, latest_runs

T0 = dt.datetime(2026, 3, 1, 10, 0)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_job_fold_keeps_values_and_ignores_redelivery(spark):
    # made-up job events; event 5 re-delivers event 1 under a new id, job 2 fails then is retried
    events = [
        (1, 1, t(0), "queued", None, None, None, None),
        (2, 1, t(1), "running", None, None, None, None),
        (3, 1, t(9), "completed", t(9), "run-a", None, '{"f2": 0.5, "recall": 0.6}'),
        (5, 1, t(0), "queued", None, None, None, None),
        (6, 2, t(20), "queued", None, None, None, None),
        (7, 2, t(21), "failed", t(22), None, "boom", None),
        (8, 2, t(30), "running", None, None, None, None),
    ]
    rows = {r.job_id: r for r in fold_job_events(spark.createDataFrame(events, JOB_EVENTS_SCHEMA)).collect()}
    assert rows[1].status == "completed" and rows[1].created_at == t(0)
    assert rows[1].run_ref == "run-a" and rows[1].finished_at == t(9)
    assert rows[2].status == "running" and rows[2].finished_at == t(22) and rows[2].error is None


def test_merge_labels_latest_valid_and_idempotent(spark):
    preds = spark.createDataFrame([(1, t(0), "{}", 0.9, 1, 1, 0, None), (2, t(1), "{}", 0.1, 0, 0, 0, 0)],
                                  PREDICTION_LOG_SCHEMA)
    # made-up feedback: a correction, an invalid label, and a label for an unknown prediction
    fb = [(10, 1, 0, t(5)), (11, 1, 1, t(7)), (12, 1, 2, t(9)), (13, 9, 1, t(3)), (14, 2, None, t(4))]
    feedback = spark.createDataFrame(fb, LABEL_FEEDBACK_SCHEMA)
    once = {r.prediction_id: (r.actual_label, r.labelled_at) for r in merge_labels(preds, feedback).collect()}
    twice = {r.prediction_id: (r.actual_label, r.labelled_at)
             for r in merge_labels(preds, feedback.unionByName(feedback)).collect()}
    assert once == twice == {1: (1, t(7)), 2: (0, None)}


def test_run_files_parse(spark):
    # made-up experiment-run file lines
    lines = [
        (1, "1", "r1", "metrics/f2", 2, "1700000000100 0.5 1"), (2, "1", "r1", "metrics/f2", 1, "1700000000000 0.4 0"),
        (3, "1", "r1", "metrics/pr_auc", 1, "0.7"), (4, "1", "r1", "metrics/empty", 1, ""),
        (5, "1", "r1", "params/depth", 1, "  6 \n"), (6, "1", "r1", "tags/run_name", 1, " first "),
        (7, "1", "r2", "metrics/oof_f2", 1, "1700000000500 0.8 0"), (8, "1", "r2", "metrics/pr_auc", 1, "0.7"),
        (9, "0", "r3", "metrics/f2", 1, "1 0.9 0"), (10, "1", "models", "metrics/f2", 1, "1 0.9 0"),
    ]
    df = spark.createDataFrame(lines, TRACKING_LINES_SCHEMA)
    runs = {r.run_id: r for r in experiment_runs(df).collect()}
    assert set(runs) == {"r1", "r2"}
    assert runs["r1"].metrics == {"f2": 0.5, "pr_auc": 0.7} and runs["r1"].params == {"depth": "6"}
    assert runs["r1"].run_name == "first" and runs["r2"].run_name is None and runs["r2"].params == {}
    base = {r.run_id: r for r in baseline_metrics(experiment_runs(df)).collect()}
    assert base["r2"].f2 == 0.8 and base["r1"].f2 == 0.5 and base["r1"].f1 is None and base["r1"].has_baseline
    best = best_runs(experiment_runs(df)).collect()
    assert [(b.experiment_id, b.run_id) for b in best] == [("1", "r1")]
    assert [r.run_id for r in latest_runs(experiment_runs(df), df, 1).collect()] == ["r2"]


def test_gate_rule():
    from payguard.operators.logs import gate_accepts

    assert gate_accepts(0.1, 0.1, None, None)
    assert gate_accepts(0.0, 0.0, 0.0, 0.0)
    assert gate_accepts(0.5, 0.46, 0.5, 0.5) and not gate_accepts(0.5, 0.44, 0.5, 0.5)
    assert not gate_accepts(0.49, 0.9, 0.5, 0.5)
    assert not gate_accepts(0.5, 0.005, 0.5, 0.001)
