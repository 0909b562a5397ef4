"""Live scoring of scoring requests as they arrive, appended to a prediction log.

Every micro-batch is validated (rejects go to a quarantine table with their reason),
normalised into payment rows, featurised with the stored preprocessor and scored with the
stored model. A batch replayed after a restart overwrites its own rows: each record is
logged exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_feed_time
from ..operators.models import decide
from ..plans.models import load_risk_model, score_live
from ..sources.inbound import normalize_records, validate_records
from ..sources.log_store import append, read_log
from .runner import read_stream, run_available, stream_folder


def request_prediction(record_id: Column) -> Column:
    """The prediction id of a scored request. Requests and predictions logged before both count
    from 0 up, so those of requests count from -1 down; the same turns an id back."""
    return -1 - record_id


def score_records(records: DataFrame, model, pre, threshold: float, labels: bool = True) -> DataFrame:
    """Valid request rows to prediction-log rows (payload kept as received, extras included).

    Without ``labels``, a label that a request carries is not logged."""
    rows = normalize_records(records, "body", keep=("record_id", "received_at", "body"))
    scored = score_live(model, pre, rows.withColumn("ts", parse_feed_time(F.col("ts_text"))))
    decision = decide(F.col("probability_1"), F.lit(threshold))
    return scored.select(
        request_prediction(F.col("record_id")).alias("prediction_id"), F.col("received_at").alias("created_at"),
        F.col("body").alias("payload_json"), F.col("probability_1").alias("probability"), decision.alias("predicted_class"),
        decision.alias("anomaly_flag"), F.lit(0).alias("drift_flag"),
        (F.col("is_laundering") if labels else F.lit(None)).alias("actual_label"))


def log_requests(spark: SparkSession, base: str, log: str, labels: bool = True, max_files: int | None = None) -> None:
    """Score all available requests with the feed's model and append them to the prediction log in ``log``."""
    model, threshold, pre, _ = load_risk_model(spark, base)
    t = 0.5 if threshold is None else float(threshold)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.where(~F.col("valid")).select("record_id", "received_at", "body", "reason").write.mode(
                "overwrite").parquet(f"{log}/quarantine/batch={batch_id}")
            append(score_records(batch.where(F.col("valid")), model, pre, t, labels), log, "prediction_log", "requests", batch_id)
        finally:
            batch.unpersist()

    run_available(validate_records(read_stream(spark, base, "inbound_records", max_files)), f"{log}/requests", foreach_batch=score_batch)


def live_scoring_stream(spark: SparkSession, base: str) -> DataFrame:
    """Score all available requests with the feed's stored model; return what the prediction log holds of them."""
    log = stream_folder(spark, "live_scoring", f"{base}/inbound_records")
    log_requests(spark, base, log)
    return read_log(spark, log, "prediction_log").select(
        request_prediction(F.col("prediction_id")).alias("record_id"), "payload_json", "probability", "predicted_class",
        "anomaly_flag", "drift_flag", "actual_label")
