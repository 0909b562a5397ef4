"""A delivery of CSV files from its arrival to scored payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models
from ..operators.drift import drift_feature_table
from ..operators.model_features import LIVE_FEATURES, Preprocessor, live_features
from ..schema import PAYMENT_COLUMNS
from ..session import materialize, new_location
from ..sources.feed import load_feed
from .drift import compare_to_reference
from .models import fit_risk_model


def score_delivery(spark: SparkSession, previous: Sequence[str], new: Sequence[str]) -> tuple[DataFrame, str]:
    """Score the payments of the ``new`` CSV files with a model trained on the ``previous`` ones.

    Returns the scored payments, one row for each record, and the folder where they lie as
    ``scored``, beside the model with its threshold (``model``) and the drift table of both
    deliveries (``drift``). A record's own label has no influence on its score.
    """
    folder = new_location(spark, "scored_delivery")
    before, now = (materialize(load_feed(spark, paths), "delivery") for paths in (previous, new))
    fit_risk_model(spark, before, f"{folder}/model")
    model, threshold, _ = models.load_artifact(spark, f"{folder}/model")
    features = live_features(now, Preprocessor.load(spark, f"{folder}/model/preprocessor"))
    limit = F.lit(0.5 if threshold is None else float(threshold))
    models.score(model, features, LIVE_FEATURES).select(
        *[c for c in PAYMENT_COLUMNS if c != "tx_id"], F.col("probability_1").alias("probability"), limit.alias("threshold"),
        models.decide(F.col("probability_1"), limit).alias("predicted_class")).write.parquet(f"{folder}/scored")
    drift_feature_table(compare_to_reference(before, now)).select("feature", "kind", "psi", "ks", "band").write.parquet(f"{folder}/drift")
    return spark.read.parquet(f"{folder}/scored"), folder
