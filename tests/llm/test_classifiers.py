"""Quality and language labels on held-out sample documents and on odd texts."""

import itertools
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from payguard.llm.languages import SWITCH, Languages, fit_languages, label_languages
from payguard.llm.labelled import remainder
from payguard.llm.quality import DIMENSIONS, TERMS, Neighbours, drop_poor, fit_quality, score_quality, strongest_axes
from tests.conftest import data_dir

ODD = [(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (None, "Привет", "x"), (5, "\x00\n", "x"), (5, "\x00\n", "x")]


def documents(spark, name="documents"):
    return spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")


def test_quality_of_held_out_documents(spark):
    docs, labels = documents(spark), documents(spark, "labels").withColumnRenamed("quality", "label")
    model = fit_quality(docs, labels.where(remainder("doc_id", 5) != 0))
    scored = score_quality(docs.withColumn("quality_score", F.lit("old")), model).join(labels.where(remainder("doc_id", 5) == 0), "doc_id")
    rows = scored.select("quality_score", "label").collect()
    assert np.mean([(s >= 0.3) == (label == 1) for s, label in rows]) > 0.95
    odd = spark.createDataFrame(ODD, "doc_id long, text string, label string")
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd.limit(0), model).count() == 0
    assert drop_poor(docs, model).columns == docs.columns
    nothing = fit_quality(docs, labels.limit(0))
    assert drop_poor(odd, nothing).count() == len(ODD)


def test_language_of_held_out_documents(spark):
    docs = documents(spark)
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    model = fit_languages(docs, labels.where(remainder("doc_id", 4) != 2))
    rows = label_languages(docs, model).join(labels.where(remainder("doc_id", 4) == 2), "doc_id").collect()
    assert np.mean([r.lang_pred == r.label for r in rows]) > 0.97
    odd = {r.doc_id: r for r in label_languages(spark.createDataFrame(ODD, "doc_id long, text string, spans string"), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 5)] == ["und"] * 4 and odd[None].lang_pred != "und"
    assert label_languages(docs.limit(0), model).count() == 0
    one = {r.label: r.text for r in docs.join(labels, "doc_id").where("length(text) > 400").collect()}
    mixed = spark.createDataFrame([(1, one["en"][:400] + "\n" + one["de"][:300])], "doc_id long, text string")
    spans = label_languages(mixed, model).first().spans
    assert [s.lang for s in spans] == ["en", "de"] and abs(spans[1].start - 401) < 20


def test_path_is_the_best_of_all():
    model, rng = Languages(["a", "b", "c"], np.zeros((0, 3)), np.zeros((3, 0))), np.random.default_rng(0)
    for _ in range(30):
        sizes = rng.integers(0, 6, 4)
        scores = rng.normal(0, SWITCH, (sizes.sum(), 3))
        path, at = model.path(scores.copy(), sizes), 0
        value = lambda p, s: sum(x[i] for x, i in zip(s, p)) - SWITCH * sum(a != b for a, b in zip(p, p[1:]))
        for n in sizes.tolist():
            own = scores[at:at + n]
            assert np.isclose(value(path[at:at + n].tolist(), own), max(value(p, own) for p in itertools.product(range(3), repeat=n)))
            at += n


def test_strongest_axes_need_little_memory():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((500, 300)) * 0.97 ** np.arange(300)
    exact = np.linalg.eigh(rows.T @ rows)[1][:, ::-1][:, :4]
    assert np.abs((strongest_axes(rows.T @ rows, 4) * exact).sum(0)) == pytest.approx(np.ones(4), abs=1e-6)
    products = np.eye(TERMS)
    tracemalloc.start()
    try:
        model = Neighbours.space(10, np.ones(TERMS), np.ones(TERMS), products)
        assert tracemalloc.get_traced_memory()[1] < 2 * products.nbytes
    finally:
        tracemalloc.stop()
    assert model.axes.shape == (TERMS, DIMENSIONS)
