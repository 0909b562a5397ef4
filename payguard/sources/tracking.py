"""Experiment-run files stored one text line per row: runs with metrics, params and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPED_EXPERIMENTS = ["0"]
SKIPPED_RUNS = ["models"]


def _strip(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def experiment_runs(lines: DataFrame) -> DataFrame:
    """One row per (experiment_id, run_id) with metrics map, params map and run name.

    A file's text is its lines joined by newlines in line order. A metric is the
    second-to-last white-space token of its file (the only token when there is one);
    files without tokens are left out. Params and the run name are the trimmed text.
    The default experiment and the model folders are skipped.
    """
    kept = lines.where(~F.col("experiment_id").isin(*SKIPPED_EXPERIMENTS) & ~F.col("run_id").isin(*SKIPPED_RUNS))
    files = kept.groupBy("experiment_id", "run_id", "file_path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"))
    kind = F.substring_index("file_path", "/", 1)
    name = F.expr("substring(file_path, instr(file_path, '/') + 1)")
    tokens = F.filter(F.split(F.col("text"), r"\s+"), lambda t: t != "")
    n_tok = F.size(tokens)
    metric_value = F.when(n_tok >= 2, F.try_element_at(tokens, F.lit(-2))).otherwise(F.try_element_at(tokens, F.lit(1))).try_cast("double")
    files = files.select("experiment_id", "run_id", kind.alias("kind"), name.alias("name"), "text",
                         n_tok.alias("n_tok"), metric_value.alias("metric_value"))
    metrics = F.map_from_entries(F.collect_list(
        F.when((F.col("kind") == "metrics") & (F.col("n_tok") >= 1), F.struct("name", "metric_value"))))
    params = F.map_from_entries(F.collect_list(
        F.when(F.col("kind") == "params", F.struct("name", _strip(F.col("text"))))))
    run_name = F.max(F.when((F.col("kind") == "tags") & (F.col("name") == "run_name"), _strip(F.col("text"))))
    out = files.groupBy("experiment_id", "run_id").agg(metrics.alias("metrics"), params.alias("params"),
                                                         run_name.alias("run_name"))
    return out.select("experiment_id", "run_id",
                      F.col("metrics").cast("map<string,double>").alias("metrics"),
                      F.col("params").cast("map<string,string>").alias("params"), "run_name")


def latest_runs(runs: DataFrame, lines: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` runs with the latest metric times over all experiments, with ``updated_at``.

    A metric line has a time if it holds three tokens, the first in whole milliseconds.
    """
    epoch = F.regexp_extract("line", r"^\s*(\d+)\s+\S+\s+\S+\s*$", 1).try_cast("long")
    last = (lines.where(F.col("file_path").startswith("metrics/"))
            .groupBy("experiment_id", "run_id").agg(F.timestamp_millis(F.max(epoch)).alias("updated_at")))
    return runs.join(last, ["experiment_id", "run_id"], "left").orderBy(
        F.col("updated_at").desc_nulls_last(), "experiment_id", "run_id").limit(limit)


def _metric(m: str):
    return F.try_element_at(F.col("metrics"), F.lit(m))


def baseline_metrics(runs: DataFrame) -> DataFrame:
    """Per run: out-of-fold metric first, then the plain one; 0 (or null for F1) when neither."""
    has = F.lit(False)
    for m in ("oof_f2", "f2", "oof_recall", "recall"):
        has = has | F.map_contains_key("metrics", m)
    return runs.select(
        "experiment_id", "run_id",
        F.coalesce(_metric("oof_f2"), _metric("f2"), F.lit(0.0)).alias("f2"),
        F.coalesce(_metric("oof_recall"), _metric("recall"), F.lit(0.0)).alias("recall"),
        F.coalesce(_metric("oof_roc_auc"), _metric("roc_auc"), F.lit(0.0)).alias("roc_auc"),
        F.coalesce(_metric("oof_f1"), _metric("f1")).alias("f1"),
        has.alias("has_baseline"))


def best_runs(runs: DataFrame, metric: str = "pr_auc") -> DataFrame:
    """Per experiment, the run with the largest ``metric`` (ties: smallest run_id)."""
    scored = (runs.select("experiment_id", "run_id", _metric(metric).alias(metric))
              .where(F.col(metric).isNotNull()))
    top = scored.groupBy("experiment_id").agg(F.max(metric).alias("_top"))
    best = scored.join(top, "experiment_id").where(F.col(metric) == F.col("_top"))
    return best.groupBy("experiment_id").agg(F.min("run_id").alias("run_id"), F.first(metric).alias(metric))
