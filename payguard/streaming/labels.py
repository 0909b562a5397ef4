"""Late labels arriving as a stream, applied to the stored prediction log.

Each micro-batch is split against the logged prediction ids: valid 0/1 labels go to the log's
label deltas, feedback for unknown predictions is set aside in its own table. Reading the log
merges the latest label of each prediction in, and a compaction stores the labels in the
prediction rows themselves. The latest label is a maximum over received_at and feedback_id,
so neither the order of batches nor a restart nor a label sent again changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.logs import merge_labels
from ..schema import LABEL_FEEDBACK_SCHEMA
from ..sources.log_store import append, compact, has_log, open_deltas, read_log
from ..sources.snapshots import snapshot_key
from ..sources.tables import read_table
from .runner import read_stream, run_available, stream_folder

UNKNOWN = "unknown_feedback"
#: So many label deltas are read as they are before they are merged into the log.
OPEN_DELTAS = 32


def start_log(spark: SparkSession, base: str, log: str) -> None:
    """Begin the log in ``log`` with the predictions logged in ``base`` so far."""
    if not (has_log(spark, log, "label_feedback") and has_log(spark, log, "prediction_log")):
        append(read_table(spark, base, "prediction_log"), log, "prediction_log", "start", 0)
        append(spark.createDataFrame([], LABEL_FEEDBACK_SCHEMA), log, "label_feedback", "start", 0)


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """The label event that counts for each prediction."""
    return feedback.groupBy("prediction_id").agg(
        F.max_by(F.struct("feedback_id", "label", "received_at"), F.struct("received_at", "feedback_id")).alias("last")).select("prediction_id", "last.*")


def store_labels(spark: SparkSession, log: str) -> None:
    """Write the labels received so far into the stored predictions. The label events that count
    stay, so that an older label which arrives later still loses against them."""
    feedback = read_log(spark, log, "label_feedback")
    compact(spark, log, "prediction_log", lambda rows: merge_labels(rows, feedback))
    compact(spark, log, "label_feedback", latest_feedback)


def apply_feedback(spark: SparkSession, source: str, log: str, max_files: int | None = None) -> None:
    """Apply all available feedback of the table ``label_feedback`` in ``source`` to the log in ``log``."""
    writer = f"labels-{snapshot_key(source.rstrip('/'))}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        known = read_log(spark, log, "prediction_log").select("prediction_id", F.lit(True).alias("known"))
        marked = batch.join(known, "prediction_id", "left").persist()
        try:
            append(marked.where(F.col("known").isNull()), log, UNKNOWN, writer, batch_id, LABEL_FEEDBACK_SCHEMA)
            append(marked.where(F.col("known") & F.col("label").isin(0, 1)), log, "label_feedback", writer, batch_id)
        finally:
            marked.unpersist()
        if len(open_deltas(spark, log, "label_feedback")) > OPEN_DELTAS:
            store_labels(spark, log)

    run_available(read_stream(spark, source, "label_feedback", max_files), f"{log}/{writer}", foreach_batch=apply)


def label_feedback_stream(spark: SparkSession, base: str) -> DataFrame:
    """Apply all available feedback to the prediction log, store the merged log and return it."""
    log = stream_folder(spark, "label_feedback", base)
    start_log(spark, base, log)
    apply_feedback(spark, base, log)
    store_labels(spark, log)
    merged = merge_labels(read_log(spark, log, "prediction_log"), read_log(spark, log, "label_feedback"))
    return merged.select("prediction_id", "created_at", "probability", "predicted_class", "actual_label", "labelled_at")


def set_aside_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Feedback the stream received for predictions not in the log."""
    return read_log(spark, stream_folder(spark, "label_feedback", base), UNKNOWN, LABEL_FEEDBACK_SCHEMA)
