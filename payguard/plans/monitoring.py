"""Jobs over the service logs: labels, recent predictions, drift runs, jobs, runs, requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators import evaluation, logs
from ..operators.frames import one_row_join
from ..sources.snapshots import replace, snapshot_folder, snapshot_key
from ..sources.tables import read_table
from ..sources.tracking import baseline_metrics, best_runs, experiment_runs as runs_of, latest_runs


def _merged(spark: SparkSession, base: str) -> DataFrame:
    return logs.merge_labels(*_logs(spark, base))


def _logs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "prediction_log"), read_table(spark, base, "label_feedback")


def latest_experiment_runs(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The experiment runs updated last, newest first, with their metrics and parameters."""
    lines = read_table(spark, base, "tracking_lines")
    order = Window.orderBy(F.col("updated_at").desc_nulls_last(), "experiment_id", "run_id")  # over at most ``limit`` rows
    return latest_runs(runs_of(lines), lines, limit).select(
        F.row_number().over(order).alias("position"), "experiment_id", "run_id", "run_name", "updated_at", "metrics", "params")


def log_labels_merged(spark: SparkSession, base: str) -> DataFrame:
    """Store the prediction log with each prediction's latest valid late label, and return it.

    The feedback that names no logged prediction is stored beside it. Both are published as new
    versions once they are fully written, so a run that stops changes nothing and can be repeated.
    """
    predictions, feedback = _logs(spark, base)
    key = snapshot_key(base.rstrip("/"))
    replace(spark, snapshot_folder(spark, "unknown_feedback", key), logs.unknown_feedback(predictions, feedback))
    stored = replace(spark, snapshot_folder(spark, "labelled_log", key), logs.merge_labels(predictions, feedback))
    return stored.select("prediction_id", "created_at", "probability", "predicted_class",
                                       "actual_label", "labelled_at")


def recent_drift_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The latest 1,000 logged predictions with their merged labels, as drift input."""
    return logs.recent_payloads(*_logs(spark, base)).select("prediction_id", "payload_json", "label")


def drift_run_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether a drift check on recent predictions has enough rows and labels to run."""
    return logs.drift_gate(logs.recent_payloads(*_logs(spark, base)))


def labelling_status(spark: SparkSession, base: str) -> DataFrame:
    """How many of the recent predictions carry labels, and whether label checks can run."""
    return logs.labelling_summary(logs.recent_payloads(*_logs(spark, base)))


def latest_predictions(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most recent predictions with merged labels, newest first."""
    top = logs.newest_merged(*_logs(spark, base), 100)
    return logs.with_position(top, "created_at", "prediction_id").select(
        "position", "prediction_id", "created_at", "probability", "predicted_class", "actual_label")


def latest_drift_runs(spark: SparkSession, base: str) -> DataFrame:
    """The 50 most recent drift-check runs, newest first."""
    top = logs.newest(read_table(spark, base, "drift_log"), 50, "created_at", "run_id")
    return logs.with_position(top, "created_at", "run_id").select(
        "position", "run_id", "created_at", "status", "score", "threshold")


def drift_history_chart(spark: SparkSession, base: str) -> DataFrame:
    """The last 20 drift runs, oldest first, with their three drift scores."""
    return logs.drift_history(read_table(spark, base, "drift_log"))


def latest_drift_scores(spark: SparkSession, base: str) -> DataFrame:
    """The latest drift run's three scores against their thresholds."""
    return logs.latest_drift_scores(read_table(spark, base, "drift_log"))


def find_drift_run(spark: SparkSession, base: str, run_id: int | None = None) -> DataFrame:
    """Look one run up among the 200 most recent; without ``run_id``, the newest run."""
    log = read_table(spark, base, "drift_log")
    if run_id is None:
        newest = logs.newest(log, 1, "created_at", "run_id").select("run_id").first()
        run_id = newest["run_id"] if newest else -1
    return logs.find_drift_run(log, run_id)


def drift_log_expanded(spark: SparkSession, base: str) -> DataFrame:
    """Each drift run's nested details as typed columns."""
    return logs.expand_drift_log(read_table(spark, base, "drift_log"))


def job_status_fold(spark: SparkSession, base: str) -> DataFrame:
    """Current state of each retraining job from its status events."""
    return logs.fold_job_events(read_table(spark, base, "job_events"))


def quality_gate(spark: SparkSession, base: str, baseline_f2: float | None = None,
                 baseline_recall: float | None = None) -> DataFrame:
    """Acceptance of each completed retraining job's model against a baseline (none by default)."""
    return logs.job_gate(logs.fold_job_events(read_table(spark, base, "job_events")), baseline_f2, baseline_recall)


def model_promotions(spark: SparkSession, base: str) -> DataFrame:
    """Which retrained model served when: each finished job gated against the model then in force."""
    return logs.model_promotions(read_table(spark, base, "job_events"))


def dashboard_counters(spark: SparkSession, base: str) -> DataFrame:
    """Headline monitoring counters: predictions, anomalies, latest drift and job status."""
    return logs.dashboard_counters(read_table(spark, base, "prediction_log"), read_table(spark, base, "drift_log"),
                                   logs.fold_job_events(read_table(spark, base, "job_events")))


def experiment_runs(spark: SparkSession, base: str) -> DataFrame:
    """One row per tracked run with its metrics, parameters and name."""
    return runs_of(read_table(spark, base, "tracking_lines"))


def baseline_metric_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each tracked run's baseline quality, out-of-fold metrics first."""
    return baseline_metrics(runs_of(read_table(spark, base, "tracking_lines")))


def best_run_pick(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment, the run with the best average precision."""
    return best_runs(runs_of(read_table(spark, base, "tracking_lines")))


def prediction_summary(spark: SparkSession, base: str) -> DataFrame:
    """Overall prediction totals per class, anomaly rate and mean probability."""
    return logs.prediction_summary(read_table(spark, base, "prediction_log"))


def status_code_totals(spark: SparkSession, base: str) -> DataFrame:
    """Requests per method, path and status with their share and mean latency."""
    req = read_table(spark, base, "api_requests")
    groups = req.groupBy("method", "path", "status").agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg("latency_seconds").alias("mean_latency"))
    total = req.agg(F.count(F.lit(1)).alias("_all"))
    return one_row_join(groups, total).select(
        "method", "path", "status", "n_requests", (F.col("n_requests") / F.col("_all")).alias("share"),
        "mean_latency")


def approx_latency_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day and path: exact count and p50/p95/p99 from Spark's quantile sketch, whose
    rank error is at most 1/``accuracy`` of the group size."""
    req = read_table(spark, base, "api_requests")
    q = F.percentile_approx("latency_seconds", [0.5, 0.95, 0.99], accuracy)
    out = req.groupBy(utc_day(F.col("ts")).alias("day"), "path").agg(F.count(F.lit(1)).alias("n_requests"),
                                                                      q.alias("q"))
    return out.select("day", "path", "n_requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


# ---- quality of logged decisions --------------------------------------------------------

def labelled_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Merged log rows with a final label: y, prediction, score."""
    m = _merged(spark, base).where(F.col("actual_label").isNotNull())
    return m.select(F.col("actual_label").alias("y"), F.col("predicted_class").alias("prediction"),
                    F.col("probability").alias("score"))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and F2 of logged decisions against final labels."""
    return evaluation.confusion(labelled_decisions(spark, base))


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC-AUC of logged probabilities against final labels, ties counted half."""
    return evaluation.roc_auc(labelled_decisions(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    """Step-wise average precision of logged probabilities against final labels."""
    return evaluation.average_precision(labelled_decisions(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro, weighted, balanced accuracy."""
    return evaluation.classification_report(labelled_decisions(spark, base))


def threshold_sweep_f2(spark: SparkSession, base: str) -> DataFrame:
    """Best F2 threshold of logged probabilities over the 400-point retraining grid."""
    return evaluation.best_f2_threshold(labelled_decisions(spark, base))


def threshold_sweep_f1_200(spark: SparkSession, base: str) -> DataFrame:
    """Best F1 threshold of logged probabilities over the 200-point out-of-fold grid."""
    return evaluation.best_f1_threshold(labelled_decisions(spark, base), evaluation.linspace(0.01, 0.99, 200))


def threshold_sweep_f1_97(spark: SparkSession, base: str) -> DataFrame:
    """Best F1 threshold of logged probabilities over 0.02 to 0.98."""
    return evaluation.best_f1_threshold(labelled_decisions(spark, base), evaluation.linspace(0.02, 0.98, 97),
                                        start=-1.0, skip_zero=False)


def concept_drift(spark: SparkSession, base: str, baseline_f1: float | None = None,
                  min_labels: int = logs.MIN_LABELS, threshold: float = 0.05) -> DataFrame:
    """F1 of logged decisions on recent labelled predictions against a baseline F1.

    ``baseline_f1`` is the promoted model's out-of-fold F1 (else F1); without one the
    current F1 is the baseline, so the drop is 0.
    """
    recent = logs.recent_payloads(*_logs(spark, base))
    rows = recent.where(F.col("label").isNotNull()).select(
        F.col("label").alias("y"), F.col("predicted_class").alias("prediction"), F.col("probability").alias("score"))
    out = evaluation.concept_drift(rows, baseline_f1, min_labels, threshold)
    return out.withColumn("threshold", F.when(F.col("labelled_rows") >= min_labels, F.col("threshold"))).drop("labelled_rows")


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

_MERGED = """WITH v AS (
  SELECT * FROM label_feedback WHERE label IN (0, 1) AND prediction_id IN (SELECT prediction_id FROM prediction_log)),
l AS (SELECT prediction_id, label, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY prediction_id ORDER BY received_at DESC, feedback_id DESC) AS rn FROM v)
  WHERE rn = 1),
m AS (SELECT p.prediction_id, p.created_at, p.payload_json, p.probability, p.predicted_class, p.anomaly_flag,
             CASE WHEN l.label IS NOT NULL THEN l.label ELSE p.actual_label END AS actual_label,
             l.received_at AS labelled_at
      FROM prediction_log p LEFT JOIN l USING (prediction_id)),
recent AS (SELECT prediction_id, payload_json, predicted_class, probability, actual_label AS label FROM m
           ORDER BY created_at DESC, prediction_id DESC LIMIT 1000),
e AS (SELECT actual_label AS y, predicted_class AS prediction, probability AS score FROM m
      WHERE actual_label IS NOT NULL)"""

LOG_LABELS_MERGED_SQL = f"""{_MERGED}
SELECT prediction_id, created_at, probability, predicted_class, actual_label, labelled_at FROM m"""

RECENT_DRIFT_PAYLOADS_SQL = f"{_MERGED} SELECT prediction_id, payload_json, label FROM recent"

DRIFT_RUN_GATE_SQL = f"""{_MERGED}
SELECT count(*) AS current_rows, count(label) AS labelled_rows,
       CASE WHEN count(*) >= 30 THEN 'ready' ELSE 'not_enough_data' END AS data_status,
       CASE WHEN count(*) >= 30 AND count(label) >= 21 THEN 'ready' ELSE 'not_enough_labels' END AS label_status
FROM recent"""

LABELLING_STATUS_SQL = f"""{_MERGED}
SELECT count(*) AS total, count(label) AS labelled, count(*) - count(label) AS unlabelled, 21 AS required,
       greatest(21 - count(label), 0) AS remaining, count(label) >= 21 AS ready FROM recent"""

LATEST_PREDICTIONS_SQL = f"""{_MERGED}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, prediction_id DESC) AS INTEGER) AS position,
         prediction_id, created_at, probability, predicted_class, actual_label FROM m)
WHERE position <= 100"""

LATEST_DRIFT_RUNS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id DESC) AS INTEGER) AS position,
         run_id, created_at, status, score, threshold FROM drift_log)
WHERE position <= 50"""


def _json_double(path: str) -> str:
    return (f"CASE WHEN json_valid(details_json) THEN TRY_CAST(json_extract_string(details_json, '{path}') "
            f"AS DOUBLE) END")


def _json_text(path: str) -> str:
    return f"CASE WHEN json_valid(details_json) THEN json_extract_string(details_json, '{path}') END"


DRIFT_HISTORY_CHART_SQL = f"""
WITH top AS (SELECT * FROM drift_log ORDER BY created_at DESC, run_id DESC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY created_at, run_id) AS INTEGER) AS position, run_id, created_at,
       {_json_double('$.data_drift.score')} AS psi, {_json_double('$.target_drift.score')} AS target,
       {_json_double('$.concept_drift.score')} AS concept
FROM top"""

LATEST_DRIFT_SCORES_SQL = f"""
WITH last AS (SELECT (SELECT details_json FROM drift_log ORDER BY created_at DESC, run_id DESC LIMIT 1)
                     AS details_json)
SELECT 'Data Drift' AS name, coalesce({_json_double('$.data_drift.score')}, 0.0) AS score,
       coalesce({_json_double('$.data_drift.threshold')}, 0.2) AS threshold FROM last
UNION ALL SELECT 'Target Drift', coalesce({_json_double('$.target_drift.score')}, 0.0),
       coalesce({_json_double('$.target_drift.threshold')}, 0.02) FROM last
UNION ALL SELECT 'Concept Drift', coalesce({_json_double('$.concept_drift.score')}, 0.0),
       coalesce({_json_double('$.concept_drift.threshold')}, 0.05) FROM last"""

FIND_DRIFT_RUN_SQL = """
WITH top AS (SELECT * FROM drift_log ORDER BY created_at DESC, run_id DESC LIMIT 200)
SELECT run_id, created_at, status, score, report_html FROM top
WHERE run_id = (SELECT run_id FROM drift_log ORDER BY created_at DESC, run_id DESC LIMIT 1)"""

DRIFT_LOG_EXPANDED_SQL = f"""
SELECT run_id, {_json_text('$.source')} AS source,
       TRY_CAST({_json_text('$.rows.reference')} AS BIGINT) AS rows_reference,
       TRY_CAST({_json_text('$.rows.current')} AS BIGINT) AS rows_current,
       {_json_text('$.data_drift.status')} AS data_status, {_json_double('$.data_drift.score')} AS data_score,
       {_json_text('$.target_drift.status')} AS target_status, {_json_double('$.target_drift.score')} AS target_score,
       {_json_text('$.concept_drift.status')} AS concept_status,
       {_json_double('$.concept_drift.score')} AS concept_score
FROM drift_log"""

_FOLD = """WITH once AS (
  SELECT job_id, event_time, status, finished_at, run_ref, error, metrics_json, min(event_id) AS event_id
  FROM job_events GROUP BY ALL),
fold AS (
  SELECT job_id, first(event_time ORDER BY event_id) AS created_at, first(status ORDER BY event_id DESC) AS status,
         first(finished_at ORDER BY event_id DESC) FILTER (WHERE finished_at IS NOT NULL) AS finished_at,
         first(run_ref ORDER BY event_id DESC) FILTER (WHERE run_ref IS NOT NULL) AS run_ref,
         first(error ORDER BY event_id DESC) AS error,
         first(metrics_json ORDER BY event_id DESC) FILTER (WHERE metrics_json IS NOT NULL) AS metrics_json
  FROM once GROUP BY job_id)"""

JOB_STATUS_FOLD_SQL = f"{_FOLD} SELECT * FROM fold"

QUALITY_GATE_SQL = f"""{_FOLD}
SELECT job_id, coalesce(TRY_CAST(json_extract_string(metrics_json, '$.f2') AS DOUBLE), 0.0) AS f2,
       coalesce(TRY_CAST(json_extract_string(metrics_json, '$.recall') AS DOUBLE), 0.0) AS recall,
       TRUE AS accepted
FROM fold WHERE status = 'completed'"""

DASHBOARD_COUNTERS_SQL = f"""{_FOLD},
d AS (SELECT (SELECT count(*) FROM drift_log) AS runs,
             (SELECT CASE WHEN score IS NOT NULL AND NOT isnan(score) AND score >= coalesce(threshold, 0.2)
                          THEN 'drift' ELSE 'ok' END
              FROM drift_log ORDER BY created_at DESC, run_id DESC LIMIT 1) AS last_status),
j AS (SELECT (SELECT status FROM fold ORDER BY created_at DESC, job_id DESC LIMIT 1) AS job_status)
SELECT (SELECT count(*) FROM prediction_log) AS total_predictions,
       (SELECT count(*) FROM prediction_log WHERE anomaly_flag = 1) AS anomalies,
       CASE WHEN runs = 0 THEN 'unknown' ELSE last_status END AS drift_status,
       CAST(CASE WHEN runs = 0 THEN 0 WHEN last_status = 'ok' THEN 1 WHEN last_status = 'drift' THEN 2 ELSE 0 END
            AS INTEGER) AS drift_code,
       job_status,
       CAST(CASE job_status WHEN 'queued' THEN 1 WHEN 'running' THEN 2 WHEN 'completed' THEN 3 WHEN 'failed' THEN 4
            ELSE 0 END AS INTEGER) AS job_code
FROM d, j"""

PREDICTION_SUMMARY_SQL = """
SELECT count(*) AS n_predictions, count(*) FILTER (WHERE predicted_class = 0) AS n_class_0,
       count(*) FILTER (WHERE predicted_class = 1) AS n_class_1,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE anomaly_flag = 1) / count(*) ELSE 0.0 END AS anomaly_rate,
       avg(probability) AS mean_probability
FROM prediction_log"""

STATUS_CODE_TOTALS_SQL = """
SELECT method, path, status, count(*) AS n_requests, count(*) / (SELECT count(*) FROM api_requests) AS share,
       avg(latency_seconds) AS mean_latency
FROM api_requests GROUP BY method, path, status"""

_COUNTS = """c AS (SELECT count(*) FILTER (WHERE prediction = 1 AND y = 1) AS tp,
             count(*) FILTER (WHERE prediction = 1 AND y = 0) AS fp,
             count(*) FILTER (WHERE prediction = 0 AND y = 1) AS fn,
             count(*) FILTER (WHERE prediction = 0 AND y = 0) AS tn FROM e),
pr AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)"""

CLASSIFICATION_METRICS_SQL = f"""{_MERGED}, {_COUNTS}
SELECT tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2
FROM pr"""

ROC_AUC_SQL = f"""{_MERGED},
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM e GROUP BY score),
w AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM g),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM e)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 OR n_neg = 0 THEN 0.0
       ELSE (SELECT sum(pos * (below + 0.5 * neg)) FROM w) / (n_pos * n_neg) END AS roc_auc
FROM t"""

AVERAGE_PRECISION_SQL = f"""{_MERGED},
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM e GROUP BY score),
w AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp FROM g)
SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * tp / (tp + fp)) / sum(pos) END AS average_precision FROM w"""

CLASSIFICATION_REPORT_SQL = f"""{_MERGED}, {_COUNTS},
k AS (SELECT *, tp + fp + fn + tn AS n, tp + fn AS s1, tn + fp AS s0,
             CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM pr),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
             CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM k)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', precision, recall, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + precision) / 2, (r0 + recall) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + precision * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + recall * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
UNION ALL SELECT 'balanced accuracy', NULL, NULL, (r0 + recall) / 2, n FROM f"""


def _grid_sql(lo: float, hi: float, n: int) -> str:
    """Thresholds spaced as numpy's linspace builds them: i * step + lo, the last exactly hi."""
    return (f"grid AS (SELECT i, CASE WHEN i = {n - 1} THEN CAST({hi!r} AS DOUBLE) ELSE "
            f"CAST(i AS DOUBLE) * ((CAST({hi!r} AS DOUBLE) - CAST({lo!r} AS DOUBLE)) / {n - 1}) "
            f"+ CAST({lo!r} AS DOUBLE) END AS t FROM range({n}) r(i))")


def _sweep_sql(lo: float, hi: float, n: int) -> str:
    return f"""{_MERGED}, {_grid_sql(lo, hi, n)},
s AS (SELECT t, count(*) FILTER (WHERE e.score >= t AND y = 1) AS tp, count(*) FILTER (WHERE e.score >= t AND y = 0)
             AS fp, count(*) FILTER (WHERE y = 1) AS npos
      FROM grid LEFT JOIN e ON TRUE GROUP BY t),
m2 AS (SELECT t, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN npos = 0 THEN 0.0 ELSE tp / npos END AS recall FROM s)"""


THRESHOLD_SWEEP_F2_SQL = f"""{_sweep_sql(0.001, 0.999, 400)},
f AS (SELECT t, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
             CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall)
             END AS f2
      FROM m2 WHERE NOT (precision < 0.001 AND recall < 1)),
b AS (SELECT * FROM f ORDER BY f2 DESC, recall DESC, precision DESC, t ASC LIMIT 1)
SELECT CASE WHEN ok THEN t ELSE 0.5 END AS threshold, CASE WHEN ok THEN precision ELSE 0.0 END AS precision,
       CASE WHEN ok THEN recall ELSE 0.0 END AS recall, CASE WHEN ok THEN f1 ELSE 0.0 END AS f1,
       CASE WHEN ok THEN f2 ELSE 0.0 END AS f2
FROM (SELECT 1) one LEFT JOIN (SELECT *, (f2 > 0 OR recall > 0 OR precision > 0) AS ok FROM b) ON TRUE"""

THRESHOLD_SWEEP_F1_200_SQL = f"""{_sweep_sql(0.01, 0.99, 200)},
f AS (SELECT t, 2 * precision * recall / (precision + recall) AS f1 FROM m2 WHERE precision + recall != 0),
b AS (SELECT * FROM f ORDER BY f1 DESC, t ASC LIMIT 1)
SELECT CASE WHEN f1 > 0 THEN t ELSE 0.5 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM (SELECT 1) one LEFT JOIN b ON TRUE"""

THRESHOLD_SWEEP_F1_97_SQL = f"""{_sweep_sql(0.02, 0.98, 97)},
f AS (SELECT t, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
             AS f1 FROM m2),
b AS (SELECT * FROM f ORDER BY f1 DESC, t ASC LIMIT 1)
SELECT t AS threshold, f1 FROM b"""

CONCEPT_DRIFT_SQL = f"""{_MERGED},
e2 AS (SELECT label AS y, predicted_class AS prediction, probability AS score FROM recent WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE prediction = 1 AND y = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND y = 0)
             AS fp, count(*) FILTER (WHERE prediction = 0 AND y = 1) AS fn, count(*) AS n,
             count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg FROM e2),
pr AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c),
g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM e2 GROUP BY score),
w AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS below FROM g),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
             AS f1,
             CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL
                  ELSE (SELECT sum(pos * (below + 0.5 * neg)) FROM w) / (n_pos * n_neg) END AS auc FROM pr)
SELECT CASE WHEN n < 21 THEN 'not_enough_labels' ELSE 'ok' END AS status,
       CASE WHEN n >= 21 THEN precision END AS precision, CASE WHEN n >= 21 THEN recall END AS recall,
       CASE WHEN n >= 21 THEN f1 END AS f1, CASE WHEN n >= 21 THEN auc END AS roc_auc,
       CASE WHEN n >= 21 THEN f1 END AS baseline_f1, CASE WHEN n >= 21 THEN CAST(0 AS DOUBLE) END AS score,
       CASE WHEN n >= 21 THEN CAST(0.05 AS DOUBLE) END AS threshold
FROM f"""


def unknown_label_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Late labels naming predictions that are not in the log: reported, never applied."""
    feedback = read_table(spark, base, "label_feedback")
    return logs.unknown_feedback(read_table(spark, base, "prediction_log"), feedback).select(*feedback.columns)


UNKNOWN_LABEL_FEEDBACK_SQL = """
SELECT * FROM label_feedback WHERE prediction_id NOT IN (SELECT prediction_id FROM prediction_log)"""


def label_delay(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of prediction: predictions that received a valid late label, and the
    median and 95th-percentile minutes from prediction to its first valid label (sketched
    quantiles, rank error at most 1/``accuracy``)."""
    predictions = read_table(spark, base, "prediction_log")
    valid = logs.valid_feedback(predictions, read_table(spark, base, "label_feedback"))
    first = valid.groupBy("prediction_id").agg(F.min("received_at").alias("first_label_at"))
    rows = predictions.join(first, "prediction_id").select(
        utc_day(F.col("created_at")).alias("day"),
        ((F.unix_micros("first_label_at") - F.unix_micros("created_at")) / F.lit(60_000_000.0)).alias("minutes"))
    q = F.percentile_approx("minutes", [0.5, 0.95], accuracy)
    out = rows.groupBy("day").agg(F.count(F.lit(1)).alias("n_labelled"), q.alias("q"))
    return out.select("day", "n_labelled", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p95_minutes"))

MODEL_PROMOTIONS_SQL = f"""
WITH RECURSIVE folded AS ({JOB_STATUS_FOLD_SQL}),
done AS (SELECT job_id, min(event_id) AS done_id FROM job_events WHERE status = 'completed' GROUP BY job_id),
c AS (SELECT CAST(row_number() OVER (ORDER BY done_id) AS INTEGER) AS position, job_id,
        CASE WHEN json_type(metrics_json, '$.f2') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(metrics_json ->> '$.f2' AS DOUBLE) ELSE 0 END AS f2,
        CASE WHEN json_type(metrics_json, '$.recall') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
             THEN CAST(metrics_json ->> '$.recall' AS DOUBLE) ELSE 0 END AS recall
      FROM folded JOIN done USING (job_id) WHERE status = 'completed'),
r AS (
  SELECT position, job_id, f2, recall, CAST(NULL AS DOUBLE) AS baseline_f2, CAST(NULL AS DOUBLE) AS baseline_recall,
         TRUE AS promoted, job_id AS current_job_id, f2 AS now_f2, recall AS now_recall FROM c WHERE position = 1
  UNION ALL
  SELECT position, job_id, f2, recall, now_f2, now_recall, ok, CASE WHEN ok THEN job_id ELSE current_job_id END,
         CASE WHEN ok THEN f2 ELSE now_f2 END, CASE WHEN ok THEN recall ELSE now_recall END
  FROM (SELECT c.*, r.current_job_id, r.now_f2, r.now_recall,
               (r.now_f2 = 0 AND r.now_recall = 0)
               OR (c.f2 >= r.now_f2 AND c.recall >= greatest(0.9 * r.now_recall, 0.01)) AS ok
        FROM r JOIN c ON c.position = r.position + 1))
SELECT position, job_id, f2, recall, baseline_f2, baseline_recall, promoted, current_job_id FROM r"""
