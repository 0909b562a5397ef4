"""Model jobs: artifacts round trip, weighted training quality, and failure without positives."""

import math

import pytest

from pyspark.sql import functions as F

from payguard.operators import evaluation, model_features, models, sampling
from payguard.operators.model_features import FOLD_FEATURES, LIVE_FEATURES, Preprocessor, fold_features, live_features
from payguard.plans import models as model_jobs
from payguard.session import materialize
from payguard.sources.feed import payments

from .conftest import data_dir, shuffled_columns


def test_live_model_ranks_above_chance_and_artifact_round_trip(spark, tmp_path):
    p = payments(spark, data_dir("sf0.001"))
    split = sampling.stratified_split(p.where(F.col("is_laundering").isNotNull()), 0.3, seed=4)
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model, pre = model_jobs.fit_live_model(train, max_iter=10, max_depth=4)
    scored = model_jobs.score_live(model, pre, test).select(
        F.col("is_laundering").alias("y"), F.col("probability_1").alias("score"))
    probs = [r.score for r in scored.collect()]
    assert all(0.0 <= v <= 1.0 for v in probs)
    assert evaluation.roc_auc(scored).first()["roc_auc"] > 0.5
    path = str(tmp_path / "artifact")
    models.save_artifact(spark, model, path, LIVE_FEATURES, "gbt", 0.37, {"f2": 0.5})
    loaded, threshold, meta = models.load_artifact(spark, path)
    assert threshold == 0.37 and meta["kind"] == "gbt" and meta["features"] == LIVE_FEATURES
    again = models.score(loaded, live_features(test, pre), LIVE_FEATURES).select("probability_1").collect()
    assert [r.probability_1 for r in again] == probs
    bare = str(tmp_path / "bare")
    models.save_artifact(spark, model, bare, LIVE_FEATURES, "gbt", None)
    assert models.load_artifact(spark, bare)[1] is None


def test_preprocessor_round_trip(spark, tmp_path):
    p = payments(spark, data_dir("sf0.001"))
    pre = Preprocessor.fit(p)
    pre.save(str(tmp_path / "pre"))
    back = Preprocessor.load(spark, str(tmp_path / "pre"))
    a = live_features(p, pre).select("tx_id", *LIVE_FEATURES).orderBy("tx_id").collect()
    b = live_features(p, back).select("tx_id", *LIVE_FEATURES).orderBy("tx_id").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12) for u, v in zip(x[1:], y[1:]))


def test_class_weights_balance(spark):
    rows = [(1, 1)] * 3 + [(2, 0)] * 9 + [(3, None)]
    df = spark.createDataFrame(rows, "tx_id long, is_laundering int")
    r = sampling.class_weights(df).first()
    assert (r.n_pos, r.n_neg) == (3, 9)
    assert r.scale_pos_weight == 3.0 and r.weight_pos == 2.0 and math.isclose(r.weight_neg, 12 / 18)


def test_feature_tables_do_not_shuffle_categories(spark):
    p = payments(spark, data_dir("sf0.001"))
    texts = {"from_bank", "to_bank", "payment_currency", "receiving_currency", "payment_format"}
    assert not texts & shuffled_columns(fold_features(p).select("tx_id", *FOLD_FEATURES))
    assert not texts & shuffled_columns(live_features(p, Preprocessor.fit(p)).select("tx_id", *LIVE_FEATURES).join(p.select("tx_id").distinct(), "tx_id"))


def test_defaults_come_from_the_stored_statistics(spark, monkeypatch):
    p = payments(spark, data_dir("sf0.001"))
    plain, calls = model_features.accounts.account_stat_defaults, []
    monkeypatch.setattr(model_features.accounts, "account_stat_defaults", lambda s, r: calls.append((s, r)) or plain(s, r))
    Preprocessor.fit(p)
    assert all(df.inputFiles()[0].count("preprocessor") for df in calls[0])


def test_trees_read_written_rows_without_a_copy_in_memory(spark, tmp_path, monkeypatch):
    spark.range(200).selectExpr("id % 7 AS a", "CAST(id % 7 > 3 AS int) AS label").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    kept = models.score(models.fit(rows, ["a"], max_iter=2), rows, ["a"]).select("a", "probability_1").distinct().collect()
    monkeypatch.setattr(type(rows), "persist", lambda *_: pytest.fail("the rows were kept in memory"))
    read = models.score(models.fit(rows, ["a"], max_iter=2, written=True), rows, ["a"]).select("a", "probability_1").distinct().collect()
    assert sorted(kept) == sorted(read)


def test_scoring_needs_no_code_that_is_too_long_to_be_compiled(spark):
    # the Java machine never compiles methods of over 8,000 bytes, and then every row takes several times as long
    names = [f"f{i}" for i in range(60)]
    rows = spark.range(200).select((F.col("id") % 2).cast("double").alias("label"), *[(F.col("id") * (i + 1) % 17).cast("double").alias(c) for i, c in enumerate(names)])
    model = models.fit(rows, names, "gbt", max_iter=1, max_depth=2)
    rows = materialize(rows, "scored_rows")
    code = models.score(model, rows, names).select("probability_1")._jdf.queryExecution().debug().codegenToSeq()
    assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 8000
