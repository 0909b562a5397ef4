"""Drift jobs: the high-rate delivery file is the reference, the low-rate file the current set."""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import utc_day
from ..operators import drift, logs
from ..operators.features import with_row_features
from ..operators.frames import one_row_join
from ..operators.sampling import first_lines
from ..session import new_location
from ..schema import DRIFT_CATEGORICAL, DRIFT_ENGINEERED, DRIFT_NUMERIC, HI_RATE_FILE, LO_RATE_FILE
from ..sources.feed import PAYMENTS_SQL, payments
from ..sources.log_store import append, read_log
from ..sources.tables import read_table
from . import models
from .sampling import drift_reference, reference_snapshot


def file_sides(spark: SparkSession, base: str) -> DataFrame:
    """Payments with ``side`` 0 for the high-rate file and 1 for the low-rate file."""
    p = payments(spark, base).where(F.col("source_file").isin(HI_RATE_FILE, LO_RATE_FILE))
    return p.withColumn("side", F.when(F.col("source_file") == HI_RATE_FILE, 0).otherwise(1))


def numeric_psi(spark: SparkSession, base: str) -> DataFrame:
    """PSI of paid and received amounts, low-rate file against the high-rate file's deciles."""
    long_df = drift.long_numeric(file_sides(spark, base), DRIFT_NUMERIC)
    return drift.numeric_psi_from_long(long_df, DRIFT_NUMERIC).select("feature", "psi")


def categorical_psi(spark: SparkSession, base: str) -> DataFrame:
    """PSI of the five categorical columns between the two delivery files (null read as 'UNK')."""
    long_df = drift.long_categorical(file_sides(spark, base), DRIFT_CATEGORICAL)
    return drift.categorical_psi_from_long(long_df, DRIFT_CATEGORICAL).select("feature", "psi")


def ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    """Two-sample KS distance of paid and received amounts between the two delivery files."""
    long_df = drift.long_numeric(file_sides(spark, base), DRIFT_NUMERIC)
    return drift.ks_from_long(long_df, DRIFT_NUMERIC).select("feature", "ks")


def _feature_table(spark: SparkSession, base: str) -> DataFrame:
    return drift.drift_feature_table(with_row_features(file_sides(spark, base)))


def drift_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """Per-feature drift table (PSI for twenty features, KS for numeric ones, PSI band)."""
    return _feature_table(spark, base).select("feature", "kind", "psi", "ks", "band")


def data_drift_score(spark: SparkSession, base: str) -> DataFrame:
    """Largest feature PSI and its feature, with the drift verdict at 0.2."""
    return drift.data_drift_score(_feature_table(spark, base))


def target_drift(spark: SparkSession, base: str) -> DataFrame:
    """Label-rate change between the delivery files, checked with at least 21 current labels."""
    return drift.target_drift(file_sides(spark, base))


def drift_metrics_ranked(spark: SparkSession, base: str) -> DataFrame:
    """Drift features ranked by PSI, highest first (ties by feature name)."""
    table = _feature_table(spark, base)
    # twenty rows: ranked in one task
    w = Window.orderBy(F.round("psi", drift.PSI_DECIMALS).desc(), F.col("feature").asc())
    return table.select(F.row_number().over(w).alias("position"), "feature", "kind", "psi", "ks")


# ---- drift against the reference snapshot -----------------------------------------------

def daily_psi_backfill(spark: SparkSession, base: str) -> DataFrame:
    """PSI of each payment day's amounts against the reference snapshot."""
    ref = drift.long_numeric(reference_snapshot(spark, base).withColumn("side", F.lit(0)), DRIFT_NUMERIC)
    cur = payments(spark, base).where(F.col("ts").isNotNull()).withColumn("side", F.lit(1))
    cur = cur.withColumn("day", utc_day(F.col("ts")))
    cols = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in DRIFT_NUMERIC]
    cur_long = (cur.select("day", F.explode(F.array(*cols)).alias("kv")).select("day", "kv.feature", "kv.value")
                .where(F.col("value").isNotNull() & ~F.isnan("value")))
    out = drift.psi_by_group(ref, cur_long, "day", DRIFT_NUMERIC)
    return out.select("day", "feature", "psi", (F.col("psi") >= drift.PSI_HIGH).alias("drift"))


def approx_psi_edges(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Reference decile edges from Spark's quantile sketch: each edge is a data value whose
    rank is within 1/``accuracy`` of n of the exact decile rank, in bounded memory."""
    sides = file_sides(spark, base).where(F.col("side") == 0)
    long_df = drift.long_numeric(sides, DRIFT_NUMERIC)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    edges = long_df.groupBy("feature").agg(F.percentile_approx("value", qs, accuracy).alias("edges"))
    return edges.select("feature", F.posexplode("edges").alias("i", "edge")).select(
        "feature", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "edge")


def first_file_lines(spark: SparkSession, base: str, source_file: str, rows: int = 50_000) -> DataFrame:
    return first_lines(payments(spark, base).where(F.col("source_file") == source_file), rows)


def compare_to_reference(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Both frames as one with ``side`` and all per-row drift features."""
    cols = ["ts", "from_bank", "from_account", "to_bank", "to_account", "amount_received", "receiving_currency",
            "amount_paid", "payment_currency", "payment_format", "is_laundering"]
    both = (reference.select(*cols).withColumn("side", F.lit(0))
            .unionByName(current.select(*cols).withColumn("side", F.lit(1))))
    return with_row_features(both)


def dataset_mode_drift(spark: SparkSession, base: str, rows: int = 50_000) -> DataFrame:
    """Reference snapshot against the first lines of the low-rate delivery file, per feature
    and overall (feature '__all__'); with no current rows only the summary row remains."""
    reference = reference_snapshot(spark, base)
    current = first_file_lines(spark, base, LO_RATE_FILE, rows)
    table = drift.drift_feature_table(compare_to_reference(reference, current))
    n_current = current.agg(F.count(F.lit(1)).alias("n"))
    top = one_row_join(table.agg(F.coalesce(F.max("psi"), F.lit(0.0)).alias("psi")), n_current)
    status = (F.when(F.col("n") < 1, "not_enough_data")
              .when(F.col("psi") >= drift.PSI_HIGH, "drift").otherwise("ok"))
    summary = top.select(F.lit("__all__").alias("feature"), F.lit("summary").alias("kind"),
                         F.when(F.col("n") < 1, F.lit(0.0)).otherwise(F.col("psi")).alias("psi"),
                         F.lit(None).cast("double").alias("ks"), status.alias("status"))
    per_feature = one_row_join(table, n_current).where(F.col("n") >= 1).select(
        "feature", "kind", "psi", "ks", F.lit(None).cast("string").alias("status"))
    return per_feature.unionByName(summary)


# ---- full drift check -------------------------------------------------------------------

def payload_payments(df: DataFrame, json_col: str = "payload_json", keep: tuple[str, ...] = ()) -> DataFrame:
    """Logged request payloads as payment rows (feed time form; other text gives null)."""
    from ..functions.time import parse_feed_time
    from ..sources.inbound import normalize_records

    rows = normalize_records(df, json_col, keep)
    return rows.withColumn("ts", parse_feed_time(F.col("ts_text"))).drop("ts_text")


def drift_document(reference: DataFrame, current: DataFrame, labelled: DataFrame, source: str,
                   baseline_f1: float | None = None, min_rows: int = 30, min_labels: int = 21) -> DataFrame:
    """One-row nested drift report: data drift (max PSI over the feature table), target
    drift (label rate change) and concept drift (F1 drop of logged decisions), combined.

    ``labelled`` holds the current rows' final labels ``y`` with ``prediction`` and ``score``.
    With fewer than ``min_rows`` current rows the check reports ``not_enough_data``.
    """
    from ..operators import evaluation

    sides = compare_to_reference(reference, current)
    # the feature table (one row per drift feature, twenty rows) feeds several parts of the
    # report: compute it once and keep the small result
    table = drift.drift_feature_table(sides)
    table = table.sparkSession.createDataFrame(table.collect(), table.schema)
    metrics = table.agg(F.sort_array(F.collect_list(F.struct(
        "feature_pos", "feature", "kind", "psi", "ks", "band"))).alias("m")).select(
        F.transform("m", lambda x: x.dropFields("feature_pos")).alias("metrics"))
    score = drift.data_drift_score(table)
    sizes = sides.agg(F.count(F.when(F.col("side") == 0, 1)).alias("rows_reference"),
                      F.count(F.when(F.col("side") == 1, 1)).alias("rows_current"))
    target = drift.target_drift(sides, min_labels=min_labels)
    c = evaluation.confusion(labelled)
    auc = evaluation.roc_auc(labelled, one_class=None).select("roc_auc")
    concept = one_row_join(c, auc)
    n_lab = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    base_f1 = F.lit(baseline_f1).cast("double") if baseline_f1 is not None else F.col("f1")
    drop = F.greatest(F.lit(0.0), base_f1 - F.col("f1"))
    concept = concept.select(F.struct(
        F.when(n_lab < min_labels, "not_enough_labels").when(drop >= 0.05, "drift").otherwise("ok").alias("status"),
        *[F.when(n_lab >= min_labels, F.col(k)).alias(k) for k in ("precision", "recall", "f1", "roc_auc")],
        F.when(n_lab >= min_labels, base_f1).alias("baseline_f1"),
        F.when(n_lab >= min_labels, drop).alias("score"), F.lit(0.05).alias("threshold")).alias("concept_drift"))
    doc = one_row_join(one_row_join(one_row_join(one_row_join(sizes, score), metrics), target.select(
        F.struct("status", "score", "threshold", "reference_rate", "current_rate", "labelled_rows")
        .alias("target_drift"))), concept)
    enough = F.col("rows_current") >= min_rows
    data = F.struct(F.when(enough, F.col("status")).otherwise("not_enough_data").alias("status"),
                    F.when(enough, F.col("score")).otherwise(F.lit(0.0)).alias("score"),
                    F.col("threshold"), F.when(enough, F.col("top_feature")).alias("top_feature"),
                    F.when(enough, F.col("metrics")).alias("metrics"))
    target_s = F.when(enough, F.col("target_drift")).otherwise(F.struct(
        F.lit("not_enough_labels").alias("status"), *[F.lit(None).cast(t).alias(n) for n, t in (
            ("score", "double"), ("threshold", "double"), ("reference_rate", "double"), ("current_rate", "double"),
            ("labelled_rows", "bigint"))]))
    concept_s = F.when(enough, F.col("concept_drift")).otherwise(F.struct(
        F.lit("not_enough_labels").alias("status"), *[F.lit(None).cast("double").alias(n) for n in (
            "precision", "recall", "f1", "roc_auc", "baseline_f1", "score", "threshold")]))
    doc = doc.select(data.alias("data_drift"), target_s.alias("target_drift"), concept_s.alias("concept_drift"),
                     F.struct("rows_reference", "rows_current").alias("rows"))
    any_drift = ((F.col("data_drift.status") == "drift") | (F.col("target_drift.status") == "drift")
                 | (F.col("concept_drift.status") == "drift"))
    status = F.when(F.col("data_drift.status") == "not_enough_data", "not_enough_data").when(
        any_drift, "drift").otherwise("ok")
    return doc.select(status.alias("status"), F.lit(source).alias("source"),
                      F.struct(F.col("rows.rows_reference").alias("reference"),
                               F.col("rows.rows_current").alias("current")).alias("rows"),
                      "data_drift", "target_drift", "concept_drift")


def _model_decisions(spark: SparkSession, base: str, current: DataFrame, min_labels: int = 21) -> tuple[DataFrame, float | None]:
    """Decisions of the model in force on the labelled rows of a batch, and its saved F1; with
    too few labels for a verdict no model is asked."""
    if current.where(F.col("is_laundering").isNotNull()).limit(min_labels).count() < min_labels:
        return spark.createDataFrame([], "y int, prediction int, score double"), None
    return models.labelled_decisions(spark, current, models.promoted_model_path(spark, base) or models.risk_model_path(spark, base))


def drift_inputs(spark: SparkSession, base: str, limit: int = 1000, min_rows: int = 30,
                 fallback_rows: int = 50_000, current: DataFrame | None = None,
                 current_path: str | None = None, log: str | None = None) -> tuple[DataFrame, DataFrame, str, float | None]:
    """Current rows for a check, their labelled decisions, their source and the model's saved F1.

    An explicit batch of payments or a payments table path when given (an empty batch counts
    as absent), else the latest predictions logged in the folder ``log`` (by default ``base``) when
    there are at least ``min_rows`` of them, else the first lines of the last delivery file. Logged predictions keep their
    logged decisions; other rows are scored by the model in force."""
    if current is not None and not current.isEmpty():
        source = "request_batch"
    elif current_path is not None:
        current, source = spark.read.parquet(current_path), "path"
    else:
        recent = logs.recent_payloads(read_table(spark, log or base, "prediction_log"), read_table(spark, log or base, "label_feedback"), limit)
        if recent.count() >= min_rows:
            current = payload_payments(recent, keep=("prediction_id", "label", "predicted_class", "probability"))
            current = current.withColumn("is_laundering", F.coalesce(F.col("label"), F.col("is_laundering")))
            labelled = current.where(F.col("label").isNotNull()).select(
                F.col("label").alias("y"), F.col("predicted_class").alias("prediction"), F.col("probability").alias("score"))
            return current.drop("label", "predicted_class", "probability", "prediction_id"), labelled, "recent_predictions", None
        current, source = first_file_lines(spark, base, LO_RATE_FILE, fallback_rows), "dataset"
    labelled, f1 = _model_decisions(spark, base, current)
    return current, labelled, source, f1


def drift_report_document(spark: SparkSession, base: str, baseline_f1: float | None = None,
                          current: DataFrame | None = None, current_path: str | None = None,
                          log: str | None = None) -> DataFrame:
    """The nested report of one drift check, also written as a JSON document."""
    current, labelled, source, saved_f1 = drift_inputs(spark, base, current=current, current_path=current_path, log=log)
    baseline_f1 = saved_f1 if baseline_f1 is None else baseline_f1
    current = current.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        doc = drift_document(drift_reference(spark, base), current, labelled, source, baseline_f1)
        path = new_location(spark, "drift_reports")
        doc.coalesce(1).write.json(path)
    finally:
        current.unpersist()
        labelled.unpersist()
    return spark.read.schema(doc.schema).json(path)


def drift_check(spark: SparkSession, base: str, baseline_f1: float | None = None,
                current: DataFrame | None = None, current_path: str | None = None, log: str | None = None) -> DataFrame:
    """Run one drift check, write its report and append its row to the service's drift log.

    With ``log``, the folder of the service's logs, the predictions logged there are checked."""
    report = drift_report_document(spark, base, baseline_f1, current, current_path, log)
    return append_drift_run(spark, report, log or models.service_folder(spark, base))


def drift_run_record(report: DataFrame, run_id: int) -> DataFrame:
    """The drift-run log row of a report: status, data-drift score and threshold, details."""
    return report.select(
        F.lit(run_id).cast("long").alias("run_id"), F.current_timestamp().alias("created_at"),
        F.lit("combined").alias("drift_type"), "status", F.col("data_drift.score").alias("score"),
        F.col("data_drift.threshold").alias("threshold"),
        F.lit(f"reports/drift/drift_{run_id}.json").alias("report_json"),
        F.lit(f"reports/drift/drift_{run_id}.html").alias("report_html"),
        F.to_json(F.struct(*[F.col(c) for c in report.columns])).alias("details_json"))


def append_drift_run(spark: SparkSession, report: DataFrame, log: str) -> DataFrame:
    """Append the drift-run record of a report to the drift log in the folder ``log`` and return that record."""
    run_id = int(time.time() * 1_000_000)
    append(drift_run_record(report, run_id), log, "drift_log", "checks", run_id)
    return read_log(spark, log, "drift_log").where(F.col("run_id") == F.lit(run_id))


# ---- reference SQL (DuckDB, tables registered as views under their names) ---------------

_ROW_FEATURES = """
  CAST(coalesce(hour(ts), 0) AS DOUBLE) AS hour, CAST(coalesce(isodow(ts) - 1, 0) AS DOUBLE) AS day_of_week,
  CAST(coalesce(day(ts), 1) AS DOUBLE) AS day_of_month,
  CAST(coalesce(isodow(ts) - 1, 0) >= 5 AS DOUBLE) AS is_weekend,
  CAST(coalesce(hour(ts), 0) < 6 OR coalesce(hour(ts), 0) >= 22 AS DOUBLE) AS is_night,
  CASE WHEN amount_paid > 0 THEN amount_received / (amount_paid + 1e-9) ELSE CAST(1 AS DOUBLE) END AS amount_ratio,
  amount_received - amount_paid AS amount_diff,
  ln(1 + greatest(amount_paid, 0.0)) AS log_amount_paid, ln(1 + greatest(amount_received, 0.0)) AS log_amount_recv,
  CAST(amount_paid % 1000 = 0 AS DOUBLE) AS is_round_amount,
  CAST(coalesce(CAST(receiving_currency != payment_currency AS INTEGER), 1) AS DOUBLE) AS currency_mismatch,
  CAST(coalesce(CAST(from_bank = to_bank AS INTEGER), 0) AS DOUBLE) AS same_bank,
  CAST(coalesce(CAST(from_account = to_account AS INTEGER), 0) AS DOUBLE) AS self_transfer"""

_SIDES = f"""WITH n AS ({PAYMENTS_SQL}),
sides AS (SELECT *, CASE WHEN source_file = 'trans_hi.csv' THEN 0 ELSE 1 END AS side, {_ROW_FEATURES}
          FROM n WHERE source_file IN ('trans_hi.csv', 'trans_li.csv'))"""


def _long_numeric_sql(features) -> str:
    return "num AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, side FROM sides "
        f"WHERE {f} IS NOT NULL AND NOT isnan({f})" for f in features) + ")"


def _long_categorical_sql(features) -> str:
    return "cat AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, coalesce({f}, 'UNK') AS value, side FROM sides" for f in features) + ")"


_NUMERIC_PSI_BODY = """
ref AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS idx,
               count(*) OVER (PARTITION BY feature) AS n FROM num WHERE side = 0),
qs AS (SELECT CAST(i AS DOUBLE) * CAST(0.1 AS DOUBLE) AS q FROM range(1, 10) r(i)),
pos AS (SELECT DISTINCT feature, n, q, (n * q + (1 + q * -1)) - 1 AS v FROM ref, qs),
ends AS (SELECT feature, q, v, CASE WHEN v >= n - 1 THEN n - 1 ELSE CAST(floor(v) AS BIGINT) END AS lo,
                CASE WHEN v >= n - 1 THEN n - 1 ELSE least(CAST(floor(v) AS BIGINT) + 1, n - 1) END AS hi,
                v - floor(v) AS t FROM pos),
edge AS (SELECT ends.feature, ends.q, a.value AS a, b.value AS b, t FROM ends
         JOIN ref a ON a.feature = ends.feature AND a.idx = ends.lo
         JOIN ref b ON b.feature = ends.feature AND b.idx = ends.hi),
edges AS (SELECT DISTINCT feature, CASE WHEN t >= 0.5 THEN b - (b - a) * (1 - t) ELSE a + (b - a) * t END AS e
          FROM edge),
binned AS (SELECT num.feature, num.side, (SELECT count(*) FROM edges WHERE edges.feature = num.feature
                                          AND edges.e <= num.value) AS bin FROM num),
sizes AS (SELECT feature, count(*) FILTER (WHERE side = 0) AS n_e, count(*) FILTER (WHERE side = 1) AS n_a
          FROM num GROUP BY feature),
per_bin AS (SELECT feature, bin, count(*) FILTER (WHERE side = 0) AS e, count(*) FILTER (WHERE side = 1) AS a
            FROM binned GROUP BY feature, bin),
terms AS (SELECT p.feature, greatest(e / n_e, 1e-6) AS es, greatest(a / n_a, 1e-6) AS as_
          FROM per_bin p JOIN sizes s USING (feature) WHERE n_e >= 2 AND n_a >= 2),
psi AS (SELECT feature, sum((as_ - es) * ln(as_ / es)) AS psi FROM terms GROUP BY feature)"""

_KS_BODY = """
kc AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS e, count(*) FILTER (WHERE side = 1) AS a
       FROM num GROUP BY feature, value),
kcum AS (SELECT feature, value, sum(e) OVER (PARTITION BY feature ORDER BY value) AS ce,
                sum(a) OVER (PARTITION BY feature ORDER BY value) AS ca,
                sum(e) OVER (PARTITION BY feature) AS ne, sum(a) OVER (PARTITION BY feature) AS na FROM kc),
ks AS (SELECT feature, max(abs(ce / ne - ca / na)) AS ks FROM kcum WHERE ne > 0 AND na > 0 GROUP BY feature)"""

_CAT_BODY = """
cc AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS e, count(*) FILTER (WHERE side = 1) AS a
       FROM cat GROUP BY feature, value),
ct AS (SELECT feature, sum(e) AS ne, sum(a) AS na FROM cc GROUP BY feature),
cpsi AS (SELECT feature, sum((greatest(coalesce(a / nullif(na, 0), 0), 1e-6) - greatest(coalesce(e / nullif(ne, 0), 0),
                1e-6)) * ln(greatest(coalesce(a / nullif(na, 0), 0), 1e-6) / greatest(coalesce(e / nullif(ne, 0), 0),
                1e-6))) AS psi
         FROM cc JOIN ct USING (feature) GROUP BY feature)"""


def _features_values(features) -> str:
    return "feats AS (SELECT * FROM (VALUES " + ", ".join(f"('{f}', {i})" for i, f in enumerate(features)) + \
        ") v(feature, feature_pos))"


NUMERIC_PSI_SQL = f"""{_SIDES}, {_long_numeric_sql(DRIFT_NUMERIC)}, {_NUMERIC_PSI_BODY}, {_features_values(DRIFT_NUMERIC)}
SELECT feature, coalesce(psi, 0.0) AS psi FROM feats LEFT JOIN psi USING (feature)"""

KS_STATISTIC_SQL = f"""{_SIDES}, {_long_numeric_sql(DRIFT_NUMERIC)}, {_KS_BODY}, {_features_values(DRIFT_NUMERIC)}
SELECT feature, coalesce(ks, 0.0) AS ks FROM feats LEFT JOIN ks USING (feature)"""

CATEGORICAL_PSI_SQL = f"""{_SIDES}, {_long_categorical_sql(DRIFT_CATEGORICAL)}, {_CAT_BODY},
{_features_values(DRIFT_CATEGORICAL)}
SELECT feature, coalesce(psi, 0.0) AS psi FROM feats LEFT JOIN cpsi USING (feature)"""

_ALL_FEATURES = list(DRIFT_NUMERIC) + list(DRIFT_CATEGORICAL) + list(DRIFT_ENGINEERED)
_TABLE = f"""{_SIDES}, {_long_numeric_sql(list(DRIFT_NUMERIC) + list(DRIFT_ENGINEERED))}, {_NUMERIC_PSI_BODY},
{_KS_BODY}, {_long_categorical_sql(DRIFT_CATEGORICAL)}, {_CAT_BODY}, {_features_values(_ALL_FEATURES)},
tbl AS (
  SELECT feats.feature, feature_pos,
         CASE WHEN feature_pos < 2 THEN 'numeric' WHEN feature_pos < 7 THEN 'categorical' ELSE 'model_feature' END
           AS kind,
         CASE WHEN feature_pos BETWEEN 2 AND 6 THEN coalesce(cpsi.psi, 0.0) ELSE coalesce(psi.psi, 0.0) END AS psi,
         CASE WHEN feature_pos BETWEEN 2 AND 6 THEN NULL ELSE coalesce(ks.ks, 0.0) END AS ks
  FROM feats LEFT JOIN psi USING (feature) LEFT JOIN ks USING (feature) LEFT JOIN cpsi USING (feature))"""

DRIFT_FEATURE_TABLE_SQL = f"""{_TABLE}
SELECT feature, kind, psi, ks,
       CASE WHEN psi >= 0.2 THEN 'high' WHEN psi >= 0.1 THEN 'moderate' ELSE 'none' END AS band FROM tbl"""

DATA_DRIFT_SCORE_SQL = f"""{_TABLE},
top AS (SELECT * FROM tbl ORDER BY round(psi, 12) DESC, feature_pos ASC LIMIT 1)
SELECT coalesce(psi, 0.0) AS score, CAST(0.2 AS DOUBLE) AS threshold,
       CASE WHEN coalesce(psi, 0.0) >= 0.2 THEN 'drift' ELSE 'ok' END AS status, feature AS top_feature
FROM (SELECT 1) one LEFT JOIN top ON TRUE"""

DRIFT_METRICS_RANKED_SQL = f"""{_TABLE}
SELECT CAST(row_number() OVER (ORDER BY round(psi, 12) DESC, feature ASC) AS INTEGER) AS position, feature, kind,
       psi, ks
FROM tbl"""

TARGET_DRIFT_SQL = f"""{_SIDES},
r AS (SELECT count(is_laundering) FILTER (WHERE side = 1) AS labelled_rows,
             avg(CAST(is_laundering AS DOUBLE)) FILTER (WHERE side = 0) AS reference_rate,
             avg(CAST(is_laundering AS DOUBLE)) FILTER (WHERE side = 1) AS current_rate FROM sides)
SELECT CASE WHEN labelled_rows < 21 THEN 'not_enough_labels'
            WHEN abs(current_rate - reference_rate) >= 0.02 THEN 'drift' ELSE 'ok' END AS status,
       CASE WHEN labelled_rows >= 21 THEN abs(current_rate - reference_rate) END AS score,
       CASE WHEN labelled_rows >= 21 THEN reference_rate END AS reference_rate,
       CASE WHEN labelled_rows >= 21 THEN current_rate END AS current_rate,
       CAST(0.02 AS DOUBLE) AS threshold, labelled_rows
FROM r"""
