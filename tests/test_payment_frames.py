"""A few payments run through live features, encoding and the drift document."""

import datetime as dt

from pyspark.sql import functions as F

from payguard.operators.model_features import LIVE_FEATURES, Preprocessor, live_features
from payguard.plans.drift import drift_document
from payguard.schema import DRIFT_ENGINEERED, PAYMENTS_SCHEMA

# made-up payments: a quiet afternoon transfer within one bank, and a night transfer across currencies
ROW1 = (11, "day.csv", dt.datetime(2026, 3, 4, 14, 5), "031", "P4", "031", "Q8", 62.5, "Shekel", 62.5, "Shekel", "Cheque", 0)
ROW2 = (12, "day.csv", dt.datetime(2026, 3, 7, 2, 50), "058", "P4", "077", "R1", 940.0, "Yuan", 131.0, "UK Pound", "Credit Card", 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, PAYMENTS_SCHEMA)


def test_all_live_features_and_single_row_matches_batch(spark):
    base = frame(spark, [ROW1, ROW2])
    pre = Preprocessor.fit(base)
    batch = {r.tx_id: r for r in live_features(base, pre).select("tx_id", *LIVE_FEATURES).collect()}
    assert len(LIVE_FEATURES) == 29 and all(len(r) == 30 for r in batch.values())
    single = live_features(frame(spark, [ROW2]), pre).select("tx_id", *LIVE_FEATURES).first()
    assert single == batch[12]
    assert batch[11].is_night == 0 and batch[12].is_night == 1 and batch[12].currency_mismatch == 1


def test_unseen_categories_get_code_zero(spark):
    pre = Preprocessor.fit(frame(spark, [ROW1, ROW2]))
    unseen = ROW1[:3] + ("999",) + ROW1[4:11] + ("Crypto Swap", 0)
    out = live_features(frame(spark, [ROW1, unseen]), pre).orderBy(F.col("payment_format")).collect()
    codes = {r.payment_format: (r.payment_format_enc, r.from_bank_enc) for r in out}
    assert codes["Crypto Swap"] == (0.0, 0.0)
    assert codes["Cheque"][0] > 0 and codes["Cheque"][1] > 0


def labelled(spark, rows):
    return spark.createDataFrame(rows, "y int, prediction int, score double")


def wires_then_cash(spark, cash):
    """A reference week of wires and a current one that also has ``cash`` payments."""
    wires = [(i, "w.csv", dt.datetime(2026, 3, 2 + i % 5, 9 + i % 8), f"{i % 3}", f"A{i % 9}", f"{i % 4}", f"B{i % 7}", 50.0 + i, "Yen",
              50.0 + i, "Yen", "Wire", i % 10 // 9) for i in range(60)]
    current = wires[:60 - cash] + [(*w[:11], "Cash", w[12]) for w in wires[60 - cash:]]
    return frame(spark, wires), frame(spark, current)


def test_drift_report_names_the_feature_that_moved(spark):
    reference, current = wires_then_cash(spark, 45)
    doc = drift_document(reference, current, labelled(spark, [(1, 1, 0.8), (0, 0, 0.3), (0, 1, 0.7)] * 9), "week", baseline_f1=0.7).first()
    psi = {m.feature: m.psi for m in doc.data_drift.metrics}
    assert set(DRIFT_ENGINEERED) < set(psi) and len(psi) == 20
    assert (doc.status, doc.data_drift.status, doc.data_drift.top_feature) == ("drift", "drift", "payment_format")
    assert all(value == 0 for feature, value in psi.items() if feature != "payment_format")
    assert doc.target_drift.status == "ok" and doc.target_drift.score == 0
    assert abs(doc.concept_drift.f1 - 2 / 3) < 1e-12 and doc.concept_drift.status == "ok"


def test_drift_report_waits_for_rows_and_labels(spark):
    reference, current = wires_then_cash(spark, 0)
    short = drift_document(reference, current.limit(29), labelled(spark, [(1, 1, 0.8)] * 25), "week").first()
    assert (short.status, short.data_drift.score, short.concept_drift.status) == ("not_enough_data", 0.0, "not_enough_labels")
    unlabelled = current.withColumn("is_laundering", F.when(F.col("tx_id") < 20, F.col("is_laundering")))
    doc = drift_document(reference, unlabelled, labelled(spark, [(0, 0, 0.1)] * 20), "week").first()
    assert (doc.status, doc.target_drift.status, doc.concept_drift.status) == ("ok", "not_enough_labels", "not_enough_labels")
