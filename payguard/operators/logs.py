"""Service logs: predictions with late labels, drift runs, retraining job events.

Folds use grouped ``max_by`` (combined map-side, so one busy prediction or job never
gathers its raw events in one task) and recent-N views use ordered ``limit``, which Spark
plans as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .frames import one_row_join

MIN_LABELS = 21
MIN_ROWS = 30
RECENT_LIMIT = 1000
DRIFT_THRESHOLDS = {"data_drift": 0.2, "target_drift": 0.02, "concept_drift": 0.05}


def valid_feedback(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback with a 0/1 label for a prediction that exists in the log."""
    ids = predictions.select("prediction_id")
    return feedback.where(F.col("label").isin(0, 1)).join(ids, "prediction_id", "left_semi")


def unknown_feedback(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback naming a prediction that is not in the log (set aside, never applied)."""
    return feedback.join(predictions.select("prediction_id"), "prediction_id", "left_anti")


def latest_labels(feedback: DataFrame) -> DataFrame:
    """Per prediction, the label with the latest received_at (ties: larger feedback_id)."""
    return (feedback.groupBy("prediction_id")
            .agg(F.max_by(F.struct(F.col("label").alias("label"), F.col("received_at").alias("at")),
                          F.struct("received_at", "feedback_id")).alias("fb"))
            .select("prediction_id", F.col("fb.label").alias("fb_label"), F.col("fb.at").alias("labelled_at")))


def merge_labels(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each prediction with its latest valid late label, else its insert-time label.

    Applying the same feedback again gives the same result: the fold only picks a maximum.
    """
    latest = latest_labels(valid_feedback(predictions, feedback))
    out = predictions.join(latest, "prediction_id", "left")
    return out.withColumn("actual_label",
                          F.when(F.col("fb_label").isNotNull(), F.col("fb_label")).otherwise(F.col("actual_label"))
                          .cast("int")).drop("fb_label")


def newest(df: DataFrame, n: int, time_col: str, id_col: str) -> DataFrame:
    """The ``n`` rows with the latest ``time_col`` (ties: larger ``id_col``), newest first."""
    return df.orderBy(F.col(time_col).desc(), F.col(id_col).desc()).limit(n)


def with_position(df: DataFrame, time_col: str, id_col: str, newest_first: bool = True) -> DataFrame:
    """Number a small, already limited frame 1, 2, ... by time (newest or oldest first)."""
    order = ([F.col(time_col).desc(), F.col(id_col).desc()] if newest_first
             else [F.col(time_col).asc(), F.col(id_col).asc()])
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def newest_merged(predictions: DataFrame, feedback: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` predictions with merged labels; only their feedback is looked up."""
    return merge_labels(newest(predictions, n, "created_at", "prediction_id"), feedback)


def recent_payloads(predictions: DataFrame, feedback: DataFrame, n: int = RECENT_LIMIT) -> DataFrame:
    """The latest ``n`` predictions as drift input, label = merged label."""
    return newest_merged(predictions, feedback, n).withColumnRenamed("actual_label", "label")


def labelling_summary(recent: DataFrame, required: int = MIN_LABELS) -> DataFrame:
    agg = recent.agg(F.count(F.lit(1)).alias("total"), F.count("label").alias("labelled"))
    return agg.select(
        F.col("total").cast("long"), F.col("labelled").cast("long"),
        (F.col("total") - F.col("labelled")).cast("long").alias("unlabelled"),
        F.lit(required).alias("required"),
        F.greatest(F.lit(required) - F.col("labelled"), F.lit(0)).cast("long").alias("remaining"),
        (F.col("labelled") >= required).alias("ready"))


def drift_gate(recent: DataFrame, min_rows: int = MIN_ROWS, min_labels: int = MIN_LABELS) -> DataFrame:
    agg = recent.agg(F.count(F.lit(1)).cast("long").alias("current_rows"),
                     F.count("label").cast("long").alias("labelled_rows"))
    data_ready = F.col("current_rows") >= min_rows
    return agg.select(
        "current_rows", "labelled_rows",
        F.when(data_ready, "ready").otherwise("not_enough_data").alias("data_status"),
        F.when(data_ready & (F.col("labelled_rows") >= min_labels), "ready")
        .otherwise("not_enough_labels").alias("label_status"))


def prediction_summary(predictions: DataFrame) -> DataFrame:
    agg = predictions.agg(
        F.count(F.lit(1)).cast("long").alias("n_predictions"),
        F.count(F.when(F.col("predicted_class") == 0, 1)).cast("long").alias("n_class_0"),
        F.count(F.when(F.col("predicted_class") == 1, 1)).cast("long").alias("n_class_1"),
        F.count(F.when(F.col("anomaly_flag") == 1, 1)).alias("_anom"),
        F.avg("probability").alias("mean_probability"))
    rate = F.when(F.col("n_predictions") > 0, F.col("_anom") / F.col("n_predictions")).otherwise(F.lit(0.0))
    return agg.select("n_predictions", "n_class_0", "n_class_1", rate.alias("anomaly_rate"), "mean_probability")


# ---- drift runs -------------------------------------------------------------------------

def details(col: str = "details_json") -> Column:
    """The nested drift details as a variant; null for null or invalid JSON."""
    return F.try_parse_json(F.col(col))


def detail(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def expand_drift_log(log: DataFrame) -> DataFrame:
    v = details()
    return log.select(
        "run_id",
        detail(v, "$.source", "string").alias("source"),
        detail(v, "$.rows.reference", "bigint").alias("rows_reference"),
        detail(v, "$.rows.current", "bigint").alias("rows_current"),
        detail(v, "$.data_drift.status", "string").alias("data_status"),
        detail(v, "$.data_drift.score", "double").alias("data_score"),
        detail(v, "$.target_drift.status", "string").alias("target_status"),
        detail(v, "$.target_drift.score", "double").alias("target_score"),
        detail(v, "$.concept_drift.status", "string").alias("concept_status"),
        detail(v, "$.concept_drift.score", "double").alias("concept_score"))


def drift_history(log: DataFrame, n: int = 20) -> DataFrame:
    v = details()
    recent = newest(log, n, "created_at", "run_id")
    return with_position(recent, "created_at", "run_id", newest_first=False).select(
        "position", "run_id", "created_at",
        detail(v, "$.data_drift.score", "double").alias("psi"),
        detail(v, "$.target_drift.score", "double").alias("target"),
        detail(v, "$.concept_drift.score", "double").alias("concept"))


def latest_drift_scores(log: DataFrame) -> DataFrame:
    """Three rows (data, target, concept) of the latest run; 0 and default thresholds when missing."""
    last = log.agg(F.max_by("details_json", F.struct("created_at", "run_id")).alias("details_json"))
    v = details()
    names = [("Data Drift", "data_drift"), ("Target Drift", "target_drift"), ("Concept Drift", "concept_drift")]
    rows = [F.struct(F.lit(label).alias("name"),
                     F.coalesce(detail(v, f"$.{key}.score", "double"), F.lit(0.0)).alias("score"),
                     F.coalesce(detail(v, f"$.{key}.threshold", "double"), F.lit(DRIFT_THRESHOLDS[key])).alias("threshold"))
            for label, key in names]
    return last.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def find_drift_run(log: DataFrame, run_id: int, window: int = 200) -> DataFrame:
    return (newest(log, window, "created_at", "run_id").where(F.col("run_id") == F.lit(run_id))
            .select("run_id", "created_at", "status", "score", "report_html"))


def drift_status(score: Column, threshold: Column) -> Column:
    """Displayed data-drift status of a run: drift when the score reaches the threshold."""
    s = F.when(~F.isnan(score), score)
    return F.when(s.isNotNull() & (s >= F.coalesce(threshold, F.lit(0.2))), "drift").otherwise("ok")


STATUS_CODES = {"ok": 1, "drift": 2}
JOB_CODES = {"queued": 1, "running": 2, "completed": 3, "failed": 4}


def code_of(status: Column, codes: dict[str, int]) -> Column:
    expr = F.lit(0)
    for name, code in reversed(list(codes.items())):
        expr = F.when(status == name, code).otherwise(expr)
    return F.coalesce(expr, F.lit(0)).cast("int")


# ---- retraining jobs --------------------------------------------------------------------

JOB_CONTENT = ["job_id", "event_time", "status", "finished_at", "run_ref", "error", "metrics_json"]


def fold_job_events(events: DataFrame) -> DataFrame:
    """Current state per job from its status events, ordered by event_id.

    An event delivered twice (same content, new event_id) counts once, at its first id.
    finished_at, run_ref and metrics_json keep the last non-null value; error is the last
    event's error even when null.
    """
    once = events.groupBy(*JOB_CONTENT).agg(F.min("event_id").alias("event_id"))

    def last_set(c: str) -> Column:
        present = F.col(c).isNotNull()
        return F.max_by(F.when(present, F.col(c)), F.when(present, F.col("event_id")))

    return once.groupBy("job_id").agg(
        F.min_by("event_time", "event_id").alias("created_at"),
        F.max_by("status", "event_id").alias("status"),
        last_set("finished_at").alias("finished_at"),
        last_set("run_ref").alias("run_ref"),
        F.max_by("error", "event_id").alias("error"),
        last_set("metrics_json").alias("metrics_json"))


def gate_accepts(f2: float, recall: float, baseline_f2: float | None, baseline_recall: float | None) -> bool:
    """The quality gate for one candidate: no baseline, an all-zero baseline, or F2 and
    recall holding up against it (recall at least 90 % of the baseline's, and 0.01)."""
    if baseline_f2 is None and baseline_recall is None:
        return True
    bf2, brec = float(baseline_f2 or 0.0), float(baseline_recall or 0.0)
    if bf2 == 0 and brec == 0:
        return True
    return f2 >= bf2 and recall >= max(0.9 * brec, 0.01)


def quality_gate(candidate_f2: Column, candidate_recall: Column,
                 baseline_f2: float | None, baseline_recall: float | None) -> Column:
    """Accept with no baseline, an all-zero baseline, or F2 and recall holding up against it."""
    if baseline_f2 is None and baseline_recall is None:
        return F.lit(True)
    bf2, brec = float(baseline_f2 or 0.0), float(baseline_recall or 0.0)
    if bf2 == 0 and brec == 0:
        return F.lit(True)
    return (candidate_f2 >= F.lit(bf2)) & (candidate_recall >= F.lit(max(0.9 * brec, 0.01)))


def job_gate(folded: DataFrame, baseline_f2: float | None = None, baseline_recall: float | None = None) -> DataFrame:
    m = F.try_parse_json(F.col("metrics_json"))
    jobs = folded.where(F.col("status") == "completed").select(
        "job_id", F.coalesce(F.try_variant_get(m, "$.f2", "double"), F.lit(0.0)).alias("f2"),
        F.coalesce(F.try_variant_get(m, "$.recall", "double"), F.lit(0.0)).alias("recall"))
    return jobs.withColumn("accepted", quality_gate(F.col("f2"), F.col("recall"), baseline_f2, baseline_recall))


def _number(v: Column, path: str) -> Column:
    """The JSON number at ``path``; 0 if it is absent or something else."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.try_variant_get(v, path, "double")).otherwise(F.lit(0.0))


def model_promotions(events: DataFrame) -> DataFrame:
    """Each finished retraining job gated against the model in force at its time.

    Every decision depends on the one before, so one task streams through the finished jobs
    (a few numbers each) in the order they finished and remembers only the model in force.
    """
    ship_package(events.sparkSession)
    m = F.try_parse_json(F.col("metrics_json"))
    finished = events.where(F.col("status") == "completed").groupBy("job_id").agg(F.min("event_id").alias("at"))
    jobs = (fold_job_events(events).where(F.col("status") == "completed")
            .select("job_id", _number(m, "$.f2").alias("f2"), _number(m, "$.recall").alias("recall"))
            .join(finished, "job_id"))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, job, f2, recall = 0, None, None, None
        for batch in batches:
            rows = []
            for new in batch.itertuples(index=False):
                position += 1
                promoted = gate_accepts(new.f2, new.recall, f2, recall)
                row = (position, new.job_id, new.f2, new.recall, f2, recall, promoted)
                if promoted:
                    job, f2, recall = new.job_id, new.f2, new.recall
                rows.append((*row, job))
            yield pd.DataFrame(rows, columns=["position", "job_id", "f2", "recall", "baseline_f2", "baseline_recall",
                                              "promoted", "current_job_id"])

    return jobs.repartition(1).sortWithinPartitions("at").mapInPandas(
        replay, "position int, job_id long, f2 double, recall double, baseline_f2 double, baseline_recall double, "
                "promoted boolean, current_job_id long")


def dashboard_counters(predictions: DataFrame, drift_log: DataFrame, folded_jobs: DataFrame) -> DataFrame:
    p = predictions.agg(F.count(F.lit(1)).cast("long").alias("total_predictions"),
                        F.count(F.when(F.col("anomaly_flag") == 1, 1)).cast("long").alias("anomalies"))
    d = drift_log.agg(F.count(F.lit(1)).alias("_runs"),
                      F.max_by(F.struct("score", "threshold"), F.struct("created_at", "run_id")).alias("_last"))
    status = F.when(F.col("_runs") == 0, "unknown").otherwise(
        drift_status(F.col("_last.score"), F.col("_last.threshold")))
    d = d.select(status.alias("drift_status")).withColumn("drift_code", code_of(F.col("drift_status"), STATUS_CODES))
    j = folded_jobs.agg(F.max_by("status", F.struct("created_at", "job_id")).alias("job_status"))
    j = j.withColumn("job_code", code_of(F.col("job_status"), JOB_CODES))
    return one_row_join(one_row_join(p, d), j)
