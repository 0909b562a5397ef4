"""Drift checks on a timer over the growing prediction log.

The prediction log is read as a stream only to trigger: each micro-batch means the log
has grown, and the batch function runs one full drift check over the stored log and
appends one drift-run record, numbered by the batch (a replayed batch rewrites the same
record). A processing-time trigger gives the periodic schedule; the job below drains what
is available and stops, as a scheduler-launched run does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.drift import drift_report_document, drift_run_record
from ..sources.log_store import append, read_log
from .runner import read_stream, run_available, stream_folder


def scheduled_drift_check(spark: SparkSession, base: str, baseline_f1: float | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Drift checks triggered by growth of the prediction log; returns the drift log they wrote."""
    folder = stream_folder(spark, "scheduled_drift", f"{base}/prediction_log")

    def check(batch: DataFrame, batch_id: int) -> None:
        report = drift_report_document(spark, base, baseline_f1)
        append(drift_run_record(report, batch_id), folder, "drift_log", "timer", batch_id)

    run_available(read_stream(spark, base, "prediction_log", max_files), folder, foreach_batch=check)
    return read_log(spark, folder, "drift_log")
