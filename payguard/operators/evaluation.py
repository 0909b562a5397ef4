"""Classification quality of scored rows: confusion counts, ROC-AUC, average precision,
per-class report and threshold sweeps.

Inputs are frames with an integer label ``y`` (0/1), a decision ``prediction`` and a
``score``. Rank-based measures group rows by distinct score and use exact distributed
running totals; threshold sweeps bucket each row once by its grid position and take a
reverse running sum over at most one row per grid point, instead of one pass per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cumulative import running_totals
from .frames import one_row_join


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    den = F.lit(b2) * p + r
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(1.0 + b2) * p * r / den)


def confusion(df: DataFrame, y: str = "y", prediction: str = "prediction") -> DataFrame:
    yy, pp = F.col(y), F.col(prediction)
    agg = df.agg(F.count(F.when((pp == 1) & (yy == 1), 1)).cast("long").alias("tp"),
                 F.count(F.when((pp == 1) & (yy == 0), 1)).cast("long").alias("fp"),
                 F.count(F.when((pp == 0) & (yy == 1), 1)).cast("long").alias("fn"),
                 F.count(F.when((pp == 0) & (yy == 0), 1)).cast("long").alias("tn"))
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select("tp", "fp", "fn", "tn", p.alias("precision"), r.alias("recall")).withColumns({
        "f1": f_beta(F.col("precision"), F.col("recall"), 1.0),
        "f2": f_beta(F.col("precision"), F.col("recall"), 2.0)})


def _score_counts(df: DataFrame, y: str, score: str) -> DataFrame:
    return (df.groupBy(F.col(score).cast("double").alias("value"))
            .agg(F.count(F.when(F.col(y) == 1, 1)).cast("long").alias("pos"),
                 F.count(F.when(F.col(y) == 0, 1)).cast("long").alias("neg")))


def roc_auc(df: DataFrame, y: str = "y", score: str = "score", one_class: float | None = 0.0) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half.

    Computed as sum over distinct scores of pos * (negatives below + neg / 2) / (P * N),
    without forming pairs. With one class absent the value is ``one_class``.
    """
    counts = _score_counts(df, y, score)
    cum = running_totals(counts, [], "value", ["neg"])
    out = cum.agg(F.sum(F.col("pos") * (F.col("neg_cum") - F.col("neg") + F.col("neg") * F.lit(0.5))).alias("s"),
                  *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"n_{c}") for c in ("pos", "neg")])
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(one_class)).otherwise(
        F.col("s") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return out.select("n_pos", "n_neg", auc.cast("double").alias("roc_auc"))


def average_precision(df: DataFrame, y: str = "y", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve over distinct scores, highest first;
    null without positives."""
    counts = _score_counts(df, y, score)
    cum = running_totals(counts, [], "value", ["pos", "neg"], descending=True)
    precision = F.col("pos_cum") / (F.col("pos_cum") + F.col("neg_cum"))
    out = cum.agg(F.sum(F.col("pos") * precision).alias("s"), F.coalesce(F.sum("pos"), F.lit(0)).alias("n_pos"))
    return out.select(F.when(F.col("n_pos") > 0, F.col("s") / F.col("n_pos")).alias("average_precision"))


def classification_report(df: DataFrame, y: str = "y", prediction: str = "prediction") -> DataFrame:
    c = confusion(df, y, prediction)
    tp, fp, fn, tn = (F.col(n) for n in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1, f1_0 = f_beta(p1, r1, 1.0), f_beta(p0, r0, 1.0)
    s1, s0 = tp + fn, tn + fp

    def w(a: Column, b: Column) -> Column:
        return F.when(n == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / n)

    rows = [
        ("0", p0, r0, f1_0, s0),
        ("1", p1, r1, f1_1, s1),
        ("accuracy", F.lit(None), F.lit(None), safe_ratio(tp + tn, n), n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
        ("balanced accuracy", F.lit(None), F.lit(None), (r0 + r1) / 2, n),
    ]
    structs = [F.struct(F.lit(label).alias("row_label"), a.cast("double").alias("precision"),
                        b.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))
               for label, a, b, f, s in rows]
    return c.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def linspace(lo: float, hi: float, n: int) -> list[float]:
    """Evenly spaced grid, as numpy builds it (the decision thresholds are these exact values)."""
    return [float(x) for x in np.linspace(lo, hi, n)]


def grid_position(score: Column, grid: Sequence[float]) -> Column:
    """Number of grid thresholds <= score, found in O(1) per row from the even spacing and
    corrected against the exact grid values."""
    g = [float(x) for x in grid]
    arr = F.array(*[F.lit(x) for x in g])
    step = (g[-1] - g[0]) / (len(g) - 1) if len(g) > 1 else 1.0
    guess = F.floor((score - F.lit(g[0])) / F.lit(step)).cast("int") + 1
    k = F.least(F.greatest(guess, F.lit(0)), F.lit(len(g)))
    # element_at is 1-based: the k-th threshold is element k
    k = F.when((k > 0) & (F.element_at(arr, F.greatest(k, F.lit(1))) > score), k - 1).otherwise(k)
    k = F.when((k < len(g)) & (F.element_at(arr, F.least(k + 1, F.lit(len(g)))) <= score), k + 1).otherwise(k)
    return F.when(score.isNull(), F.lit(0)).otherwise(k)


def sweep_counts(df: DataFrame, grid: Sequence[float], y: str = "y", score: str = "score") -> DataFrame:
    """Per grid threshold t (ascending, index j): tp, fp, fn with "predict 1 when score >= t"."""
    spark = df.sparkSession
    g = len(grid)
    per_pos = (df.select(grid_position(F.col(score).cast("double"), grid).alias("k"), F.col(y).alias("y"))
               .groupBy("k").agg(F.count(F.when(F.col("y") == 1, 1)).alias("pos"),
                                 F.count(F.when(F.col("y") == 0, 1)).alias("neg")))
    thresholds = spark.createDataFrame([(j, float(t)) for j, t in enumerate(grid)], "j int, threshold double")
    # at most len(grid) + 1 rows on each side: one small task
    joined = thresholds.join(per_pos.withColumn("j", F.col("k") - 1), "j", "full").fillna(0, ["pos", "neg"])
    after = Window.orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_pos.agg(F.sum("pos").alias("n_pos"))
    out = joined.select("j", "threshold", F.sum("pos").over(after).alias("tp"), F.sum("neg").over(after).alias("fp"))
    out = out.where(F.col("j").between(0, g - 1))
    out = one_row_join(out, totals)
    out = out.withColumn("fn", F.coalesce(F.col("n_pos"), F.lit(0)) - F.col("tp"))
    p = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return out.select("j", "threshold", "tp", "fp", "fn", p.alias("precision"), r.alias("recall"))


def best_f2_threshold(df: DataFrame, y: str = "y", score: str = "score",
                      grid: Sequence[float] | None = None, min_precision: float = 0.001) -> DataFrame:
    """Threshold maximising (F2, recall, precision) over the grid, lowest threshold on ties;
    points with precision < min_precision and recall < 1 are skipped; 0.5 and zeros when no
    point beats all-zero metrics."""
    grid = grid or linspace(0.001, 0.999, 400)
    s = sweep_counts(df, grid, y, score)
    p, r = F.col("precision"), F.col("recall")
    s = s.withColumns({"f1": f_beta(p, r, 1.0),
                       "f2": (F.lit(5.0) * p * r) / (F.lit(4.0) * p + r)})
    s = s.withColumn("f2", F.when((F.lit(4.0) * p + r) == 0, F.lit(0.0)).otherwise(F.col("f2")))
    s = s.where(~((p < min_precision) & (r < 1.0)))
    best = s.agg(F.max_by(F.struct("threshold", "precision", "recall", "f1", "f2"),
                          F.struct("f2", "recall", "precision", -F.col("threshold"))).alias("b"))
    better = F.col("b").isNotNull() & ((F.col("b.f2") > 0) | (F.col("b.recall") > 0) | (F.col("b.precision") > 0))
    return best.select(*[F.when(better, F.col(f"b.{c}")).otherwise(F.lit(0.5 if c == "threshold" else 0.0)).alias(c)
                         for c in ("threshold", "precision", "recall", "f1", "f2")])


def best_f1_threshold(df: DataFrame, grid: Sequence[float], y: str = "y", score: str = "score",
                      start: float = 0.0, skip_zero: bool = True, default: float = 0.5) -> DataFrame:
    """Threshold with the highest F1 (lowest threshold on ties), replacing a starting best
    (``default``, ``start``) only when strictly greater. With ``skip_zero`` points where
    precision + recall = 0 are skipped."""
    s = sweep_counts(df, grid, y, score)
    p, r = F.col("precision"), F.col("recall")
    s = s.withColumn("f1", F.when((p + r) == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r)))
    if skip_zero:
        s = s.where((p + r) != 0)
    best = s.agg(F.max_by(F.struct("threshold", "f1"), F.struct("f1", -F.col("threshold"))).alias("b"))
    better = F.col("b").isNotNull() & (F.col("b.f1") > F.lit(start))
    return best.select(F.when(better, F.col("b.threshold")).otherwise(F.lit(default)).alias("threshold"),
                       F.when(better, F.col("b.f1")).otherwise(F.lit(max(start, 0.0))).alias("f1"))


def concept_drift(decisions: DataFrame, baseline_f1: float | None = None, min_labels: int = 21,
                  threshold: float = 0.05) -> DataFrame:
    """One row: quality of ``decisions`` (y, prediction, score) and how far F1 fell below the baseline.

    Without a baseline the present F1 is it. With fewer than ``min_labels`` rows only the
    status, their number and the threshold are filled."""
    out = one_row_join(confusion(decisions), roc_auc(decisions, one_class=None))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    enough = n >= min_labels
    base = F.lit(baseline_f1).cast("double") if baseline_f1 is not None else F.col("f1")
    score = F.greatest(F.lit(0.0), base - F.col("f1"))
    return out.select(
        F.when(~enough, "not_enough_labels").when(score >= threshold, "drift").otherwise("ok").alias("status"),
        n.cast("long").alias("labelled_rows"),
        *[F.when(enough, F.col(c)).alias(c) for c in ("precision", "recall", "f1", "roc_auc")],
        F.when(enough, base).alias("baseline_f1"), F.when(enough, score).alias("score"), F.lit(threshold).alias("threshold"))
