"""Model jobs: feature tables, retraining with a quality gate, candidate models,
out-of-fold training, batch scoring, importances and artifacts."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import parse_any_time, parse_feed_time
from ..operators import evaluation, logs, models, sampling
from ..operators.contributions import TreePaths, largest_contribution, mean_contributions, with_contributions
from ..operators.cumulative import running_totals
from ..operators.encode import encode_with_label_codes, label_codes
from ..operators.model_features import (FOLD_FEATURES, LIVE_FEATURES, OFFLINE_NUMERIC,
                                        Preprocessor, fold_features, history_features, live_features,
                                        offline_features)
from ..operators.permutation import in_intervals, with_donors
from ..schema import CATEGORICAL_COLUMNS, HI_RATE_FILE, LO_RATE_FILE
from ..session import materialize, new_location, path_exists, storage_root
from ..sources.feed import normalize_payments, payments, read_transfers
from ..sources.inbound import normalize_records, validate_records
from ..sources.log_store import append
from ..sources.snapshots import publish_once, snapshot_folder, snapshot_key
from ..sources.tables import read_table
from ..sources.tracking import baseline_metrics, experiment_runs
from .sampling import build_training_dataset, refresh_reference


# ---- feature tables ---------------------------------------------------------------------

def live_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 29 live features of every payment, statistics and dictionary fitted on the feed."""
    p = payments(spark, base)
    return live_features(p, Preprocessor.fit(p)).select("tx_id", *LIVE_FEATURES, "is_laundering")


def history_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 27-column model input of every payment with its account history."""
    return history_features(payments(spark, base))


def offline_payments(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows with amounts as delivered and time read in either the feed or ISO form."""
    return normalize_payments(read_transfers(spark, base), clean_amounts=False, time_parser=parse_any_time)


def offline_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 17-column offline training table with the label as its own column."""
    return offline_features(offline_payments(spark, base))


def fold_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The 29-column out-of-fold training table of every payment."""
    return fold_features(payments(spark, base)).select("tx_id", *FOLD_FEATURES, "is_laundering")


# ---- the risk model ---------------------------------------------------------------------

MODEL_KIND = "gbt"


def fit_live_model(train: DataFrame, kind: str = MODEL_KIND, seed: int = 42, **params):
    """Fit the live preprocessor and a weighted classifier on labelled payments."""
    pre = Preprocessor.fit(train)
    feats = live_features(train, pre).withColumn("label", F.col("is_laundering"))
    return models.fit(feats, LIVE_FEATURES, kind, seed=seed, **params), pre


def score_live(model, pre: Preprocessor, df: DataFrame) -> DataFrame:
    return models.score(model, live_features(df, pre), LIVE_FEATURES)


def _decisions(scored: DataFrame) -> DataFrame:
    return scored.select(F.col("is_laundering").alias("y"), F.col("probability_1").alias("score"))


def fit_risk_model(spark: SparkSession, rows: DataFrame, path: str, seed: int = 42, max_rows: int = 300_000) -> None:
    """Train on an imbalanced sample of ``rows`` and save the model with its F2 threshold and preprocessor."""
    sample = materialize(sampling.imbalanced_sample(rows, max_rows=max_rows, seed=seed), "risk_sample")
    split = materialize(sampling.stratified_split(sample, 0.2, seed), "risk_split")
    model, pre = fit_live_model(split.where(F.col("split") == "train"), seed=seed)
    scored = score_live(model, pre, split.where(F.col("split") == "test"))
    best = evaluation.best_f2_threshold(_decisions(scored)).first().asDict()
    models.save_artifact(spark, model, path, LIVE_FEATURES, MODEL_KIND, best["threshold"], best)
    pre.save(f"{path}/preprocessor")


def risk_model_path(spark: SparkSession, base: str, seed: int = 42, max_rows: int = 300_000,
                    source_file: str | None = None) -> str:
    """The risk model of the feed, or of one delivery, trained once on the imbalanced sample and
    stored with its F2 threshold and preprocessor; later calls reuse the stored artifact."""
    folder = snapshot_folder(spark, "risk_model", snapshot_key(
        base.rstrip("/"), str(seed), str(max_rows), *([source_file] if source_file else [])))
    rows = payments(spark, base)
    if source_file:
        rows = rows.where(F.col("source_file") == source_file)
    return publish_once(spark, folder, lambda path: fit_risk_model(spark, rows, path, seed, max_rows))


def promotions_folder(spark: SparkSession, base: str) -> str:
    """Where the promotions of the models retrained on a feed are recorded."""
    return f"{storage_root(spark)}/models/promotions-{snapshot_key(base.rstrip('/'))}"


def promoted_model_path(spark: SparkSession, base: str) -> str | None:
    """The model promoted last for the feed, if any was."""
    folder = promotions_folder(spark, base)
    if not path_exists(spark, folder):
        return None
    last = spark.read.parquet(folder).orderBy(F.desc("job_id")).first()
    return last["model_path"] if last else None


def load_risk_model(spark: SparkSession, base: str):
    """The promoted model, else the one trained first: model, threshold, preprocessor, details."""
    path = promoted_model_path(spark, base) or risk_model_path(spark, base)
    model, threshold, meta = models.load_artifact(spark, path)
    return model, threshold, Preprocessor.load(spark, f"{path}/preprocessor"), meta


def labelled_decisions(spark: SparkSession, rows: DataFrame, path: str) -> tuple[DataFrame, float | None]:
    """The stored model's decisions on the labelled payments of ``rows``, and the F1 saved with it."""
    model, threshold, meta = models.load_artifact(spark, path)
    pre = Preprocessor.load(spark, f"{path}/preprocessor")
    scored = score_live(model, pre, rows.where(F.col("is_laundering").isNotNull()))
    decision = models.decide(F.col("probability_1"), F.lit(0.5 if threshold is None else float(threshold)))
    return (scored.select(F.col("is_laundering").alias("y"), decision.alias("prediction"), F.col("probability_1").alias("score")),
            meta["metrics"].get("f1"))


def batch_concept_drift(spark: SparkSession, base: str, batch: DataFrame | None = None, path: str | None = None) -> DataFrame:
    """Whether a model still finds laundering in a delivered batch: its F1 there against its saved F1.

    By default the low-rate delivery is checked with a model fitted on the high-rate one."""
    batch = payments(spark, base).where(F.col("source_file") == LO_RATE_FILE) if batch is None else batch
    decisions, f1 = labelled_decisions(spark, batch, path or risk_model_path(spark, base, source_file=HI_RATE_FILE))
    return evaluation.concept_drift(materialize(decisions, "decisions"), f1)


def rescore_logged_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every logged request scored again with the promoted model, and whether its decision changes.

    Without a promoted model one is trained first. The rescored table is written; the log stays."""
    if promoted_model_path(spark, base) is None:
        retrain_job(spark, base)
    model, threshold, pre, _ = load_risk_model(spark, base)
    t = F.lit(0.5 if threshold is None else float(threshold))
    log = validate_records(read_table(spark, base, "prediction_log"), "payload_json").select(
        "prediction_id", "payload_json", "valid", F.col("probability").alias("logged_probability"),
        F.col("predicted_class").alias("logged_class"))
    rows = normalize_records(log, "payload_json", keep=("prediction_id", "valid", "logged_probability", "logged_class"))
    scored = score_live(model, pre, rows.withColumn("ts", parse_feed_time(F.col("ts_text"))))
    out = scored.withColumn("probability", F.when(F.col("valid"), F.col("probability_1"))).withColumn(
        "predicted_class", models.decide(F.col("probability"), t)).select(
        "prediction_id", "logged_probability", "logged_class", "probability", t.alias("threshold"), "predicted_class",
        (F.col("predicted_class") != F.col("logged_class")).alias("changed"))
    path = new_location(spark, "rescored")
    out.write.parquet(path)
    return spark.read.parquet(path)


def batch_score_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Score every payment with the stored model and its threshold (0.5 when none is saved);
    the scored table is written and returned."""
    model, threshold, pre, _ = load_risk_model(spark, base)
    t = 0.5 if threshold is None else float(threshold)
    scored = score_live(model, pre, payments(spark, base))
    out = scored.select("tx_id", F.col("probability_1").alias("probability"),
                        models.decide(F.col("probability_1"), F.lit(t)).alias("prediction"),
                        F.lit(t).alias("threshold"), "is_laundering")
    path = new_location(spark, "scored")
    out.write.parquet(path)
    return spark.read.parquet(path)


def model_artifact(spark: SparkSession, base: str) -> DataFrame:
    """Save the risk model with and without a threshold, load both back, and report what a
    scoring job receives: the saved threshold, or none (and the 0.5 it then uses)."""
    model, threshold, _, meta = load_risk_model(spark, base)
    rows = []
    for name, thr in (("with_threshold", threshold), ("without_threshold", None)):
        path = new_location(spark, "artifacts")
        models.save_artifact(spark, model, path, LIVE_FEATURES, meta.get("kind") or MODEL_KIND, thr, meta["metrics"])
        _, loaded, loaded_meta = models.load_artifact(spark, path)
        rows.append((name, path, loaded_meta["kind"], thr, loaded, 0.5 if loaded is None else loaded,
                     len(loaded_meta["features"]), json.dumps(loaded_meta["metrics"], sort_keys=True)))
    return spark.createDataFrame(rows, "artifact string, path string, model_kind string, saved_threshold double, "
                                       "loaded_threshold double, scoring_threshold double, n_features int, "
                                       "metrics_json string")


# ---- retraining -------------------------------------------------------------------------

def service_folder(spark: SparkSession, base: str) -> str:
    """Where the service of a feed keeps its own logs; the log views take it as their folder."""
    return f"{storage_root(spark)}/service/{snapshot_key(base.rstrip('/'))}"


def _record_job_event(spark: SparkSession, log: str, job_id: int, status: str, **values) -> None:
    row = [(int(time.time() * 1_000_000), job_id, status, values.get("finished"), values.get("run_ref"),
            values.get("error"), values.get("metrics_json"))]
    df = spark.createDataFrame(row, "event_id long, job_id long, status string, finished boolean, run_ref string, "
                                    "error string, metrics_json string")
    df = df.select("event_id", "job_id", F.current_timestamp().alias("event_time"), "status",
                   F.when(F.col("finished"), F.current_timestamp()).alias("finished_at"), "run_ref", "error",
                   "metrics_json")
    append(df, log, "job_events", "retraining", row[0][0])


def _log_run(spark: SparkSession, log: str, run_id: str, metrics: dict, params: dict, run_name: str) -> None:
    """Append the run's metrics and parameters as experiment-run file lines."""
    epoch = int(time.time() * 1000)
    lines = [("1", run_id, f"metrics/{k}", 1, f"{epoch} {float(v)} 0") for k, v in metrics.items() if v is not None]
    lines += [("1", run_id, f"params/{k}", 1, str(v)) for k, v in params.items()]
    lines.append(("1", run_id, "tags/run_name", 1, run_name))
    first = time.time_ns() // 1000
    df = spark.createDataFrame([(first + i, *line) for i, line in enumerate(lines)],
                               "line_id long, experiment_id string, run_id string, file_path string, line_no int, line string")
    append(df, log, "tracking_lines", "retraining", first)


def baseline_for(spark: SparkSession, base: str, run_id: str | None) -> dict | None:
    """Baseline quality of the run ``run_id`` (out-of-fold metrics first), by default of the
    model promoted last; None when there is none."""
    if run_id is None:
        path = promoted_model_path(spark, base)
        metrics = models.load_artifact(spark, path)[2]["metrics"] if path else None
        return {"f2": metrics["f2"], "recall": metrics["recall"]} if metrics else None
    row = (baseline_metrics(experiment_runs(read_table(spark, base, "tracking_lines")))
           .where(F.col("run_id") == run_id).first())
    if row is None or not row["has_baseline"]:
        return None
    return {"f2": row["f2"], "recall": row["recall"]}


def retrain_job(spark: SparkSession, base: str, max_rows: int = 300_000, min_positives: int = 500,
                seed: int = 42, promoted_run_id: str | None = None, log: str | None = None) -> DataFrame:
    """Retrain on the imbalanced sample, choose the F2 threshold on the test split, gate
    against the promoted run's baseline, save the model, promote it and refresh the
    drift reference when accepted; job status events and the run's metrics go to the
    service's logs in the folder ``log``."""
    log = log or service_folder(spark, base)
    job_id = int(time.time() * 1_000_000)
    _record_job_event(spark, log, job_id, "queued")
    _record_job_event(spark, log, job_id, "running")
    out_schema = ("status string, threshold double, precision double, recall double, f1 double, f2 double, "
                  "roc_auc double, pr_auc double, train_rows bigint, train_positives bigint, accepted boolean")
    try:
        row = _retrained(spark, base, log, job_id, max_rows, min_positives, seed, promoted_run_id)
    except Exception as err:
        _record_job_event(spark, log, job_id, "failed", finished=True, error=str(err)[:2000])
        if not isinstance(err, ValueError):
            raise
        row = ("failed",) + (None,) * 10
    return spark.createDataFrame([row], out_schema)


def _retrained(spark: SparkSession, base: str, log: str, job_id: int, max_rows: int, min_positives: int, seed: int,
               promoted_run_id: str | None) -> tuple:
    """Train, gate, save and maybe promote one model; the job's result row."""
    sample = materialize(sampling.imbalanced_sample(payments(spark, base), max_rows, min_positives, seed), "retrain_sample")
    split = materialize(sampling.stratified_split(sample, 0.2, seed), "retrain_split")
    train = split.where(F.col("split") == "train")
    model, pre = fit_live_model(train, seed=seed)
    scored = score_live(model, pre, split.where(F.col("split") == "test")).persist()
    try:
        e = _decisions(scored)
        best = evaluation.best_f2_threshold(e).first().asDict()
        auc = evaluation.roc_auc(e).first()["roc_auc"]
        ap = evaluation.average_precision(e).first()["average_precision"]
        counts = train.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_laundering") == 1, 1)).alias("p")).first()
    finally:
        scored.unpersist()
    baseline = baseline_for(spark, base, promoted_run_id)
    accepted = logs.gate_accepts(best["f2"], best["recall"], None if baseline is None else baseline["f2"],
                                 None if baseline is None else baseline["recall"])
    run_id = uuid.uuid4().hex
    metrics = dict(best, roc_auc=auc, pr_auc=ap, accepted=accepted, train_rows=counts["n"])
    path = f"{storage_root(spark)}/models/{run_id}"
    models.save_artifact(spark, model, path, LIVE_FEATURES, MODEL_KIND, best["threshold"], metrics)
    pre.save(f"{path}/preprocessor")
    _log_run(spark, log, run_id, {k: metrics[k] for k in ("f2", "recall", "precision", "f1", "threshold", "roc_auc",
                                                     "pr_auc")},
             {"model_kind": MODEL_KIND, "max_rows": max_rows, "min_positives": min_positives, "seed": seed},
             f"retrain-{job_id}")
    if accepted:
        spark.createDataFrame([(job_id, run_id, path)], "job_id long, run_id string, model_path string") \
            .withColumn("promoted_at", F.current_timestamp()) \
            .write.mode("append").parquet(promotions_folder(spark, base))
        refresh_reference(spark, base, sample, seed=seed)
    _record_job_event(spark, log, job_id, "completed", finished=True, run_ref=run_id,
                      metrics_json=json.dumps({k: metrics[k] for k in ("f2", "recall", "precision", "threshold",
                                                                          "accepted", "train_rows")}))
    return ("completed", best["threshold"], best["precision"], best["recall"], best["f1"], best["f2"], auc, ap,
            int(counts["n"]), int(counts["p"]), accepted)


# ---- candidate models -------------------------------------------------------------------

CANDIDATE_FEATURES = OFFLINE_NUMERIC + [f"{c}_code" for c in CATEGORICAL_COLUMNS]


def _candidate_inputs(spark: SparkSession, base: str, seed: int):
    ds = build_training_dataset(spark, base, seed=seed)
    feats = offline_features(ds).withColumnRenamed("label", "is_laundering").where(F.col("is_laundering").isNotNull())
    split = materialize(sampling.stratified_split(feats, 0.2, seed), "candidate_split")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    inner = materialize(sampling.stratified_split(train, 0.15, seed + 1), "candidate_split")
    fit_part = inner.where(F.col("split") == "train").drop("split")
    held = inner.where(F.col("split") == "test").drop("split")
    codes = materialize(label_codes(fit_part), "candidate_codes")
    enc = [encode_with_label_codes(d, codes).withColumn("label", F.col("is_laundering")) for d in (fit_part, held, test)]
    return enc


def train_candidate_models(spark: SparkSession, base: str, kinds: tuple[str, ...] = tuple(models.MODEL_KINDS),
                           seed: int = 42) -> DataFrame:
    """Fit each model kind on the training part, pick its F1 threshold on a held part, and
    measure it on the test part; the best average precision (first kind on ties) is saved."""
    fit_part, held, test = [d.persist() for d in _candidate_inputs(spark, base, seed)]
    grid = evaluation.linspace(0.02, 0.98, 97)
    rows, fitted = [], {}
    try:
        for kind in kinds:
            model = models.fit(fit_part, CANDIDATE_FEATURES, kind, seed=seed)
            held_scored = models.score(model, held, CANDIDATE_FEATURES).select(
                F.col("is_laundering").alias("y"), F.col("probability_1").alias("score"))
            threshold = evaluation.best_f1_threshold(held_scored, grid, start=-1.0, skip_zero=False).first()["threshold"]
            scored = models.score(model, test, CANDIDATE_FEATURES).select(
                F.col("is_laundering").alias("y"), F.col("probability_1").alias("score"),
                models.decide(F.col("probability_1"), F.lit(threshold)).alias("prediction")).persist()
            c = evaluation.confusion(scored).first()
            auc = evaluation.roc_auc(scored).first()["roc_auc"]
            ap = evaluation.average_precision(scored).first()["average_precision"]
            rep = evaluation.classification_report(scored).where(F.col("row_label") == "balanced accuracy").first()
            scored.unpersist()
            rows.append((kind, float(threshold), c["precision"], c["recall"], c["f1"], auc,
                         0.0 if ap is None else ap, rep["f1"]))
            fitted[kind] = (model, threshold)
    finally:
        for d in (fit_part, held, test):
            d.unpersist()
    best_i = max(range(len(rows)), key=lambda i: (rows[i][6], -i))
    out = spark.createDataFrame(
        [r + (i == best_i,) for i, r in enumerate(rows)],
        "model_kind string, threshold double, precision double, recall double, f1 double, roc_auc double, "
        "average_precision double, balanced_accuracy double, best boolean")
    best_kind = rows[best_i][0]
    path = new_location(spark, "candidate_models")
    models.save_artifact(spark, fitted[best_kind][0], f"{path}/best", CANDIDATE_FEATURES, best_kind,
                         fitted[best_kind][1], dict(zip(out.columns[1:8], rows[best_i][1:8])))
    out.write.parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


# ---- out-of-fold training ---------------------------------------------------------------

OOF_PARAMS = {"max_iter": 20, "max_depth": 5}


def _oof_features(labelled: DataFrame, *keep: str) -> DataFrame:
    """A written table of the features and the label, and the columns ``keep``."""
    return materialize(fold_features(labelled).select(*keep, *FOLD_FEATURES, F.col("is_laundering").alias("label")), "oof_features")


def _fit_oof(rows: DataFrame, seed: int):
    return models.fit(rows, FOLD_FEATURES, "gbt", seed=seed, written=True, **OOF_PARAMS)


def oof_training(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Score every labelled row with a model that never saw its fold, choose the F1 threshold
    on all out-of-fold scores, fit the final model on all rows and save it with the
    threshold and the mean fold importances."""
    labelled = payments(spark, base).where(F.col("is_laundering").isNotNull())
    folds = materialize(sampling.stratified_folds(labelled, k, seed), "oof_folds")
    data = _oof_features(folds, "tx_id", "fold", "is_laundering")
    parts, imps = [], []
    for f in range(k):
        model = _fit_oof(data.where(F.col("fold") != f), seed)
        imps.append(models.importances(model, FOLD_FEATURES))
        scored = models.score(model, data.where(F.col("fold") == f), FOLD_FEATURES)
        parts.append(scored.select("tx_id", "fold", "is_laundering", F.col("probability_1").alias("oof_probability")))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    path = new_location(spark, "oof")
    oof.write.parquet(f"{path}/scores")
    oof = spark.read.parquet(f"{path}/scores")
    grid = evaluation.linspace(0.01, 0.99, 200)
    threshold = evaluation.best_f1_threshold(
        oof.select(F.col("is_laundering").alias("y"), F.col("oof_probability").alias("score")), grid).first()[
        "threshold"]
    final = _fit_oof(data, seed)
    mean_imp = {c: sum(i[c] for i in imps) / len(imps) for c in FOLD_FEATURES}
    models.save_artifact(spark, final, f"{path}/final_model", FOLD_FEATURES, "gbt", threshold,
                         extra={"mean_importance": mean_imp})
    (spark.createDataFrame(sorted(mean_imp.items(), key=lambda kv: (-kv[1], kv[0])),
                           "feature string, importance double")
     .coalesce(1).write.option("header", True).csv(f"{path}/feature_importance"))
    return oof.select("tx_id", F.col("fold").cast("int"), "oof_probability",
                      models.decide(F.col("oof_probability"), F.lit(threshold)).alias("oof_prediction"),
                      F.lit(float(threshold)).alias("threshold"))


def oof_final_model_path(spark: SparkSession, base: str, seed: int = 42) -> str:
    """The feed's final out-of-fold model, fitted once on all labelled rows and reused."""
    folder = snapshot_folder(spark, "oof_final_model", snapshot_key(base.rstrip("/"), str(seed)))

    def build(path: str) -> None:
        data = _oof_features(payments(spark, base).where(F.col("is_laundering").isNotNull()))
        models.save_artifact(spark, _fit_oof(data, seed), path, FOLD_FEATURES, "gbt", None)

    return publish_once(spark, folder, build)


# ---- importances ------------------------------------------------------------------------

def _scenario_scores(model, scenarios: DataFrame) -> DataFrame:
    """Score rows whose feature vector is given as an array column ``x`` (classifier stage only)."""
    clf = model.stages[-1]
    vec = scenarios.withColumn("features", array_to_vector("x"))
    out = clf.transform(vec)
    return out.withColumn("p", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability",
                                                                        "prediction")


def _shift_ranks(seed: int, n: int, count: int) -> list[int]:
    """For each of ``count`` features, how many ranks away the row lies that lends its value."""
    return [1 + (seed * 1_000_003 + j * 7_919) % (n - 1) if n > 1 else 0 for j in range(count)]


def permutation_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Average-precision drop when one feature's values are permuted among the labelled payments.

    Evaluation rows are ranked by a seeded hash; feature j of the row at rank r takes the
    value of the row at rank (r + s_j) mod n for a seeded shift s_j. Trees only ask between
    which of their cuts a value lies, so rows travel as the numbers of these intervals, and
    only rows that a permutation moves to another interval are scored again. Each feature's
    average precision is an exact running total over its own scores.
    """
    path = promoted_model_path(spark, base) or risk_model_path(spark, base)
    model, pre = models.load_artifact(spark, path)[0], Preprocessor.load(spark, f"{path}/preprocessor")
    cuts = TreePaths.load(spark, path).cuts(len(LIVE_FEATURES))
    labelled = payments(spark, base).where(F.col("is_laundering").isNotNull())
    feats = in_intervals(models.prepare(live_features(labelled, pre), LIVE_FEATURES), LIVE_FEATURES, cuts)
    ranked = sampling.ranked_by_hash(feats.select("tx_id", "is_laundering", "x", F.lit(1).alias("_all")), "_all", seed).select(
        (F.col("_rank") - 1).alias("r"), F.col("is_laundering").alias("y"), "x")
    n = ranked.count()
    rows = with_donors(ranked, n, _shift_ranks(seed, n, len(LIVE_FEATURES)), cuts)

    # one scenario per row and feature whose interval changes, and one with the row as it is, whose
    # score holds for all other features too
    last = len(LIVE_FEATURES)
    features = F.sequence(F.lit(0), F.lit(last - 1))
    changed = F.filter(features, lambda j: F.get("x", j) != F.get("donor", j))
    scen = rows.withColumn("changed", changed).withColumn("j", F.explode(F.concat("changed", F.array(F.lit(last))))).select(
        F.when(F.col("j") < last, F.array("j")).otherwise(F.array_except(F.sequence(F.lit(0), F.lit(last)), "changed")).alias("scored"), "y",
        F.concat(F.slice("x", F.lit(1), F.col("j")), F.slice("donor", F.col("j") + 1, F.lit(1)),
                 F.slice("x", F.col("j") + 2, F.lit(last))).alias("x"))
    counts = _scenario_scores(model, scen).select(F.explode("scored").alias("j"), "y", F.col("p").alias("value")).groupBy("j", "value").agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("pos"), F.count(F.when(F.col("y") == 0, 1)).alias("neg"))
    cum = running_totals(materialize(counts, "permuted_scores"), ["j"], "value", ["pos", "neg"], descending=True, keep=F.col("pos") > 0)
    ap = {r["j"]: r["ap"] for r in cum.groupBy("j").agg(
        (F.sum(F.col("pos") * F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))) / F.sum("pos")).alias("ap")).collect()}
    imp = spark.createDataFrame([(f, ap.get(last, 0.0) - ap.get(j, 0.0)) for j, f in enumerate(LIVE_FEATURES)],
                                "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w))


def feature_importance_top10(spark: SparkSession, base: str, sample_rows: int = 1000, seed: int = 42) -> DataFrame:
    """Ten most important features of the final out-of-fold model: mean absolute contribution to
    the raw score over a random sample of labelled payments, ranked with ties by name."""
    path = oof_final_model_path(spark, base, seed)
    rows = payments(spark, base)
    sample = materialize(sampling.smallest_by_hash(rows.where(F.col("is_laundering").isNotNull()), sample_rows, seed), "importance_sample")
    feats = models.prepare(materialize(fold_features(rows, sample).select(*FOLD_FEATURES), "importance_features"), FOLD_FEATURES)
    found = mean_contributions(with_contributions(feats, FOLD_FEATURES, TreePaths.load(spark, path)))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())  # one row for each feature
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)


def alert_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Every payment that the model in force flags, with each feature's contribution to its score.

    The features ranked by mean absolute contribution are written beside the alerts."""
    path = promoted_model_path(spark, base) or risk_model_path(spark, base)
    model, threshold, _ = models.load_artifact(spark, path)
    pre, paths = Preprocessor.load(spark, f"{path}/preprocessor"), TreePaths.load(spark, path)
    scored = score_live(model, pre, payments(spark, base))
    flagged = models.prepare(scored.where(F.col("probability_1") >= F.lit(0.5 if threshold is None else float(threshold))).dropDuplicates(["tx_id"]), LIVE_FEATURES)
    folder = new_location(spark, "alert_reasons")
    with_contributions(flagged, LIVE_FEATURES, paths).select(
        "tx_id", F.col("probability_1").alias("probability"), "raw_score", F.lit(paths.base_value).alias("base_value"), "contributions",
        largest_contribution(F.col("contributions"), LIVE_FEATURES).alias("main_feature")).write.parquet(f"{folder}/alerts")
    alerts = spark.read.parquet(f"{folder}/alerts")
    mean_contributions(alerts).orderBy(F.desc("importance"), "feature").coalesce(1).write.parquet(f"{folder}/features")
    return alerts
