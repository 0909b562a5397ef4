"""Delivered batches scored by the model in force, and logged requests scored again."""

from pyspark.sql import functions as F

from payguard.plans import drift, models, monitoring
from payguard.sources.feed import payments
from payguard.sources.snapshots import latest, snapshot_folder, snapshot_key

from .conftest import data_dir


def test_the_promoted_model_scores_requests_and_batches(spark):
    base = data_dir("sf0.001")
    out = models.rescore_logged_requests(spark, base).persist()  # trains and promotes the first model
    log = spark.read.parquet(f"{base}/prediction_log.parquet")
    assert out.count() == log.count() == out.select("prediction_id").distinct().count()
    assert out.select("threshold").distinct().count() == 1
    assert out.where((F.col("probability") >= F.col("threshold")).cast("int") != F.col("predicted_class")).count() == 0
    path = models.promoted_model_path(spark, base)
    assert path

    labelled = payments(spark, base).where("is_laundering IS NOT NULL")
    row = models.batch_concept_drift(spark, base, labelled.limit(22), path).first()
    assert row.labelled_rows == 22 and row.status in ("ok", "drift") and 0 <= row.f1 <= 1
    few = models.batch_concept_drift(spark, base, labelled.limit(5), path).first()
    assert (few.status, few.labelled_rows, few.f1, few.threshold) == ("not_enough_labels", 5, None, 0.05)

    _, decisions, source, f1 = drift.drift_inputs(spark, base, current=labelled.limit(22))
    assert source == "request_batch" and decisions.count() == 22 and f1 is not None

    alerts, scores = models.alert_reasons(spark, base).collect(), models.batch_score_transfers(spark, base)
    flagged = {r.tx_id: r.probability for r in scores.where("prediction = 1").collect()}
    assert {r.tx_id: r.probability for r in alerts} == flagged and len(alerts) == len(flagged) > 0
    for r in alerts:
        assert len(r.contributions) == 29 and abs(r.base_value + sum(r.contributions.values()) - r.raw_score) < 1e-6
        assert r.main_feature == min(r.contributions, key=lambda name: (-r.contributions[name], name))


def test_labels_and_unknown_feedback_are_stored(spark):
    base = data_dir("sf0.001")
    rows = monitoring.log_labels_merged(spark, base)
    key = snapshot_key(base)
    stored = latest(spark, snapshot_folder(spark, "labelled_log", key))
    assert stored.select(*rows.columns).exceptAll(rows).isEmpty() and stored.count() == rows.count()
    unknown = latest(spark, snapshot_folder(spark, "unknown_feedback", key))
    assert unknown.count() == monitoring.unknown_label_feedback(spark, base).count()
