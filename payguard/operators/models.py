"""Classifier training, scoring and model artifacts with Spark ML.

Models are ``PipelineModel``s (vector assembly + classifier) trained with per-row class
weights, so the rare laundering class counts as much as the common one. Artifacts are the
saved pipeline plus a one-row metadata table (kind, threshold, metrics, features), so a
scoring job gets the model and its threshold together, or no threshold at all.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists

MODEL_KINDS = ["gbt", "random_forest", "logistic_regression"]


def balanced_weight(label: str = "label", n_pos: int = 1, n_neg: int = 1) -> Column:
    """Per-row weight n / (2 * n_class): both classes weigh the same in total."""
    n = n_pos + n_neg
    w_pos = n / (2.0 * n_pos) if n_pos else 1.0
    w_neg = n / (2.0 * n_neg) if n_neg else 1.0
    return F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg))


def classifier(kind: str, label: str = "label", weight: str = "weight", seed: int = 42, **params):
    if kind == "gbt":
        return GBTClassifier(labelCol=label, weightCol=weight, featuresCol="features", seed=seed,
                             maxIter=params.get("max_iter", 30), maxDepth=params.get("max_depth", 5),
                             stepSize=params.get("step_size", 0.1), maxBins=params.get("max_bins", 64))
    if kind == "random_forest":
        return RandomForestClassifier(labelCol=label, weightCol=weight, featuresCol="features", seed=seed,
                                      numTrees=params.get("num_trees", 50), maxDepth=params.get("max_depth", 8),
                                      maxBins=params.get("max_bins", 64))
    if kind == "logistic_regression":
        return LogisticRegression(labelCol=label, weightCol=weight, featuresCol="scaled",
                                  maxIter=params.get("max_iter", 100), regParam=params.get("reg_param", 0.01))
    raise ValueError(f"unknown model kind {kind!r}")


def fit(df: DataFrame, features: Sequence[str], kind: str = "gbt", label: str = "label", seed: int = 42,
        written: bool = False, **params) -> PipelineModel:
    """Fit a class-weighted classifier on numeric ``features``; nulls are read as 0.

    Several passes read the training rows, so they are kept, unless ``df`` is a ``written`` table and the
    model consists of trees: these keep binned rows of their own, which need the memory."""
    data = prepare(df, features, label).select(*features, label)
    if not written or kind == "logistic_regression":
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r[label]: r["n"] for r in data.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
        data_w = data.withColumn("weight", balanced_weight(label, counts.get(1.0, 0), counts.get(0.0, 0)))
        stages = [VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")]
        if kind == "logistic_regression":
            stages.append(StandardScaler(inputCol="features", outputCol="scaled"))
        stages.append(classifier(kind, label, "weight", seed, **params))
        return Pipeline(stages=stages).fit(data_w)
    finally:
        data.unpersist()


def prepare(df: DataFrame, features: Sequence[str], label: str | None = None) -> DataFrame:
    """Features as non-null doubles (null, NaN and infinities read as 0) and an integer label."""
    # one comparison finds them all: nothing is smaller than infinity but a number; NaN ranks above it
    cols = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).otherwise(0.0) for c in features}
    if label is not None and label in df.columns:
        cols[label] = F.col(label).cast("double")
    return df.withColumns(cols)


def score(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Adds ``probability_1``: the model's probability of the laundering class, clipped to [0, 1],
    and ``raw_score``: its output before the conversion to a probability."""
    # One short expression for all features: Spark's generated code stays small enough to be compiled.
    numbers = F.transform(F.array(*[F.col(c).cast("double") for c in features]), lambda x: F.when(F.abs(x) < float("inf"), x).otherwise(0.0))
    out = df.withColumn("features", array_to_vector(numbers))
    for stage in model.stages[1:]:  # the first one gathers the features of training rows
        out = stage.transform(out)
    p = vector_to_array(F.col("probability"))[1]
    drop = [c for c in ("features", "scaled", "rawPrediction", "probability", "prediction") if c in out.columns]
    return out.withColumns({"probability_1": F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)),
                            "raw_score": vector_to_array(F.col("rawPrediction"))[1]}).drop(*drop)


def decide(probability: Column, threshold: Column) -> Column:
    """Class 1 when the probability reaches the threshold."""
    return (probability >= threshold).cast("int")


def importances(model: PipelineModel, features: Sequence[str]) -> dict[str, float]:
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        v = last.featureImportances.toArray()
        return {f: float(v[i]) for i, f in enumerate(features)}
    if hasattr(last, "coefficients"):
        v = last.coefficients.toArray()
        return {f: float(abs(v[i])) for i, f in enumerate(features)}
    return {f: 0.0 for f in features}


# ---- artifacts --------------------------------------------------------------------------

def save_artifact(spark: SparkSession, model: PipelineModel, path: str, features: Sequence[str], kind: str,
                  threshold: float | None, metrics: dict | None = None, extra: dict | None = None) -> None:
    """Save the pipeline and its metadata (threshold may be None: scoring then uses 0.5)."""
    model.write().overwrite().save(f"{path}/model")
    meta = [(kind, threshold, json.dumps(metrics or {}), json.dumps(list(features)), json.dumps(extra or {}))]
    (spark.createDataFrame(meta, "kind string, threshold double, metrics_json string, features_json string, "
                                 "extra_json string").coalesce(1).write.mode("overwrite").parquet(f"{path}/meta"))


def load_artifact(spark: SparkSession, path: str) -> tuple[PipelineModel, float | None, dict]:
    """(model, threshold or None, metadata)."""
    model = PipelineModel.load(f"{path}/model")
    meta = {"kind": None, "metrics": {}, "features": [], "extra": {}}
    threshold = None
    if path_exists(spark, f"{path}/meta"):
        row = spark.read.parquet(f"{path}/meta").first()
        if row is not None:
            threshold = row["threshold"]
            meta = {"kind": row["kind"], "metrics": json.loads(row["metrics_json"] or "{}"),
                    "features": json.loads(row["features_json"] or "[]"), "extra": json.loads(row["extra_json"] or "{}")}
    return model, threshold, meta
