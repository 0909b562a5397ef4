"""Drift measures between a reference and a current set of payments.

Both sides arrive as one DataFrame with a ``side`` column (0 = reference, 1 = current), so
every measure is one grouped job over a long (feature, value) table instead of one pass
per feature. Quantile edges, cumulative distributions and their maxima are computed with
exact distributed running totals (``cumulative.running_totals``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import amount_feature_columns
from ..schema import DRIFT_CATEGORICAL, DRIFT_ENGINEERED, DRIFT_NUMERIC, UNKNOWN
from ..session import materialize
from .cumulative import running_totals

# Decile probabilities, as numpy's linspace(0, 1, 11)[1:-1] produces them (i * 0.1).
DECILES = [i * 0.1 for i in range(1, 10)]
SHARE_FLOOR = 1e-6
PSI_HIGH = 0.2
PSI_MODERATE = 0.1
# PSI values that differ by less than this many decimals rank as ties.
PSI_DECIMALS = 12

# Engineered features with few distinct values: all of them are counted in one grouping.
FEW_VALUED = ["hour", "day_of_week", "day_of_month", "is_weekend", "is_night", "is_round_amount",
              "currency_mismatch", "same_bank", "self_transfer"]
# Engineered features that follow from one amount, so its counts give theirs.
FROM_AMOUNT = {"amount_paid": "log_amount_paid", "amount_received": "log_amount_recv"}


def long_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(side, feature, value) rows for numeric features; null and NaN values are dropped."""
    cols = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
    out = df.select("side", F.explode(F.array(*cols)).alias("kv")).select("side", "kv.feature", "kv.value")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def long_categorical(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(side, feature, value) rows for categorical features; null reads as 'UNK'."""
    cols = [F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(UNKNOWN)).alias("value"))
            for f in features]
    return df.select("side", F.explode(F.array(*cols)).alias("kv")).select("side", "kv.feature", "kv.value")


def _counts_by_side() -> list[Column]:
    """The reference count ``e`` and the current count ``a`` of a group."""
    return [F.count(F.when(F.col("side") == 0, 1)).alias("e"), F.count(F.when(F.col("side") == 1, 1)).alias("a")]


def side_counts(long_df: DataFrame) -> DataFrame:
    """One row per (feature, value) with the counts ``e`` and ``a``."""
    return long_df.groupBy("feature", "value").agg(*_counts_by_side())


def _as_long(features: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                               for f in features])).alias("kv")


def feature_counts(sides: DataFrame, features: Sequence[str]) -> DataFrame:
    """``side_counts`` of many numeric features, with few long rows per payment.

    Hours, days and flags are counted together, as their combinations are few; log amounts
    are taken from the counted amounts. Only the other features give a row per payment.
    """
    few = [f for f in features if f in FEW_VALUED]
    derived = {a: f for a, f in FROM_AMOUNT.items() if a in features and f in features}
    wide = [f for f in features if f not in few and f not in derived.values()]
    parts = []
    if few:
        parts.append(sides.groupBy(*few).agg(*_counts_by_side()).select("e", "a", _as_long(few)).select("e", "a", "kv.*"))
    if wide:
        counts = side_counts(sides.select("side", _as_long(wide)).select("side", "kv.*"))
        value = F.col("value")
        logs = amount_feature_columns(received=value, paid=value)
        derived_rows = [F.when(F.col("feature") == amount, F.struct(F.lit(feature).alias("feature"), logs[feature].alias("value")))
                        for amount, feature in derived.items()]
        rows = F.explode(F.array_compact(F.array(F.struct("feature", "value"), *derived_rows)))
        parts.append(counts.select("e", "a", rows.alias("kv")).select("e", "a", "kv.*"))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    return (counts.where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("feature", "value").agg(F.sum("e").alias("e"), F.sum("a").alias("a")))


def cumulative_counts(counts: DataFrame) -> DataFrame:
    """``side_counts`` with their running totals ``e_cum`` and ``a_cum``: quantiles, PSI
    and KS all come from this table."""
    return running_totals(counts, ["feature"], "value", ["e", "a"], few_parts=True)


def _feature_frame(df: DataFrame, features: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, feature_pos int")


def _sum_over_bins(term: Column, n_bins: int) -> Column:
    """Aggregate expression: the terms of a group's bins added from the first to the last, so
    that equal shifts give equal sums."""
    return sum((F.coalesce(F.max(F.when(F.col("bin") == i, term)), F.lit(0.0)) for i in range(n_bins)), F.lit(0.0))


def _lerp(a: Column, b: Column, t: Column) -> Column:
    """numpy's linear interpolation, including its switch of form at t >= 0.5."""
    diff = b - a
    return F.when(t >= 0.5, b - diff * (F.lit(1.0) - t)).otherwise(a + diff * t)


def exact_quantile_edges(ranked: DataFrame, probs: Sequence[float] = DECILES, sizes: DataFrame | None = None) -> DataFrame:
    """Linear-interpolated quantiles of the reference side of ``ranked``: (feature, value, e)
    with the running total ``e_cum``. ``sizes`` holds the reference's rows ``n_e`` of each
    feature, if they are counted already.

    Returns (feature, q, edge). The virtual index follows numpy's ``linear`` method,
    n*q + (1 - q) - 1, and the values around it are found by rank (values with e = 0 never
    match).
    """
    if sizes is None:
        sizes = ranked.groupBy("feature").agg(F.sum("e").alias("n_e"))
    sizes = sizes.where(F.col("n_e") > 0).select("feature", F.col("n_e").alias("n"))
    q = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("q")
    targets = sizes.select("feature", "n", q)
    virtual = (F.col("n").cast("double") * F.col("q") + (F.lit(1.0) + F.col("q") * F.lit(-1.0))) - F.lit(1.0)
    targets = targets.withColumn("virtual", virtual)
    last = F.col("n") - 1
    above = F.col("virtual") >= last.cast("double")
    lo = F.when(above, last).otherwise(F.floor("virtual").cast("long"))
    targets = (targets.withColumn("lo", lo)
               .withColumn("hi", F.when(above, last).otherwise(F.least(lo + 1, last)))
               .withColumn("t", F.col("virtual") - F.floor("virtual").cast("double")))
    picks = targets.select("feature", "q", "t", F.explode(F.array(
        F.struct(F.lit(0).alias("end"), F.col("lo").alias("idx")),
        F.struct(F.lit(1).alias("end"), F.col("hi").alias("idx")))).alias("p")).select(
        "feature", "q", "t", "p.end", "p.idx")
    # targets: features x deciles x 2 rows, a fixed small bound
    hit = ranked.join(F.broadcast(picks), "feature").where(
        (F.col("e_cum") - F.col("e") <= F.col("idx")) & (F.col("idx") < F.col("e_cum")))
    ends = hit.groupBy("feature", "q", "t").agg(
        F.max(F.when(F.col("end") == 0, F.col("value"))).alias("a"),
        F.max(F.when(F.col("end") == 1, F.col("value"))).alias("b"))
    return ends.select("feature", "q", _lerp(F.col("a"), F.col("b"), F.col("t")).alias("edge"))


def _side_sizes(counts: DataFrame) -> DataFrame:
    """The rows ``n_e`` and ``n_a`` of each feature's sides."""
    return counts.groupBy("feature").agg(F.sum("e").alias("n_e"), F.sum("a").alias("n_a"))


def _gap() -> Column:
    """How far apart the two cumulative distributions are at a value; null when a side is empty."""
    return F.when((F.col("n_e") > 0) & (F.col("n_a") > 0), F.abs(F.col("e_cum") / F.col("n_e") - F.col("a_cum") / F.col("n_a")))


def binned_counts(counts: DataFrame, probs: Sequence[float] = DECILES) -> DataFrame:
    """``cumulative_counts`` with one row per feature and ``bin`` between the reference's quantiles.

    ``e`` and ``a`` are the counts of the bin, ``e_cum`` and ``a_cum`` the running totals at its
    value with the largest gap, so PSI and KS both follow from these few rows.
    """
    sizes = materialize(_side_sizes(counts), "drift_sizes")
    edges = (exact_quantile_edges(counts, probs, sizes).groupBy("feature")
             .agg(F.array_sort(F.array_distinct(F.collect_list("edge"))).alias("edges")))
    # one row of at most nine edges per feature
    binned = counts.join(F.broadcast(sizes.join(edges, "feature", "left")), "feature")
    passed = [F.coalesce((F.get("edges", F.lit(i)) <= F.col("value")).cast("int"), F.lit(0)) for i in range(len(probs))]
    return materialize(binned.groupBy("feature", sum(passed, F.lit(0)).alias("bin")).agg(
        F.sum("e").alias("e"), F.sum("a").alias("a"),
        *[F.max_by(c, _gap()).alias(c) for c in ("e_cum", "a_cum")]), "drift_bins")


def numeric_psi_from_long(long_df: DataFrame, features: Sequence[str], probs: Sequence[float] = DECILES) -> DataFrame:
    """PSI per numeric feature: reference decile edges, value equal to an edge goes right,
    shares floored at 1e-6 without renormalising; fewer than 2 values on a side gives 0."""
    return numeric_psi_from_counts(binned_counts(cumulative_counts(side_counts(long_df)), probs), features, probs)


def numeric_psi_from_counts(counts: DataFrame, features: Sequence[str],
                            probs: Sequence[float] = DECILES) -> DataFrame:
    """``numeric_psi_from_long`` from ``binned_counts``."""
    per_bin = counts.join(F.broadcast(_side_sizes(counts)), "feature")
    e_share = F.greatest(F.col("e") / F.col("n_e"), F.lit(SHARE_FLOOR))
    a_share = F.greatest(F.col("a") / F.col("n_a"), F.lit(SHARE_FLOOR))
    per_bin = per_bin.where((F.col("n_e") >= 2) & (F.col("n_a") >= 2)).withColumn(
        "term", (a_share - e_share) * F.log(a_share / e_share))
    psi = per_bin.groupBy("feature").agg(_sum_over_bins(F.col("term"), len(probs) + 1).alias("psi"))
    feats = _feature_frame(counts, features)
    return (feats.join(psi, "feature", "left")
            .select("feature", "feature_pos", F.coalesce("psi", F.lit(0.0)).alias("psi")))


def ks_from_long(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Two-sample KS distance per feature: the largest gap between the right-continuous
    empirical CDFs over every value present on either side; 0 when a side is empty."""
    return ks_from_counts(cumulative_counts(side_counts(long_df)), features)


def ks_from_counts(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """``ks_from_long`` from ``cumulative_counts`` or ``binned_counts``."""
    ks = counts.join(F.broadcast(_side_sizes(counts)), "feature").groupBy("feature").agg(F.max(_gap()).alias("ks"))
    feats = _feature_frame(counts, features)
    return feats.join(ks, "feature", "left").select("feature", "feature_pos", F.coalesce("ks", F.lit(0.0)).alias("ks"))


def categorical_psi_from_long(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """PSI per categorical feature over the union of categories; shares over all rows of a side."""
    counts = materialize(side_counts(long_df), "drift_counts")
    sizes = counts.groupBy("feature").agg(F.sum("e").alias("n_e"), F.sum("a").alias("n_a"))
    counts = counts.join(F.broadcast(sizes), "feature")
    e_share = F.greatest(F.coalesce(F.try_divide(F.col("e"), F.col("n_e")), F.lit(0.0)), F.lit(SHARE_FLOOR))
    a_share = F.greatest(F.coalesce(F.try_divide(F.col("a"), F.col("n_a")), F.lit(0.0)), F.lit(SHARE_FLOOR))
    psi = counts.groupBy("feature").agg(F.sum((a_share - e_share) * F.log(a_share / e_share)).alias("psi"))
    feats = _feature_frame(long_df, features)
    return feats.join(psi, "feature", "left").select("feature", "feature_pos",
                                                     F.coalesce("psi", F.lit(0.0)).alias("psi"))


def psi_band(psi: Column) -> Column:
    return (F.when(psi >= PSI_HIGH, F.lit("high"))
            .when(psi >= PSI_MODERATE, F.lit("moderate")).otherwise(F.lit("none")))


def drift_feature_table(sides: DataFrame, numeric: Sequence[str] = DRIFT_NUMERIC,
                        categorical: Sequence[str] = DRIFT_CATEGORICAL,
                        engineered: Sequence[str] = DRIFT_ENGINEERED) -> DataFrame:
    """Per-feature drift table (feature, kind, psi, ks, band, feature_pos) for a frame that
    already holds the raw and engineered feature columns and a ``side`` column."""
    numeric_like = list(numeric) + list(engineered)
    counts = binned_counts(cumulative_counts(feature_counts(sides, numeric_like)))
    psi = numeric_psi_from_counts(counts, numeric_like)
    ks = ks_from_counts(counts, numeric_like).drop("feature_pos")
    num = psi.join(ks, "feature")
    kinds = F.when(F.col("feature").isin(*numeric), F.lit("numeric")).otherwise(F.lit("model_feature"))
    num = num.select("feature", kinds.alias("kind"), "psi", "ks",
                     (F.col("feature_pos") + F.when(F.col("feature").isin(*numeric), 0)
                      .otherwise(len(categorical))).alias("feature_pos"))
    cat = categorical_psi_from_long(long_categorical(sides, categorical), categorical)
    cat = cat.select("feature", F.lit("categorical").alias("kind"), "psi", F.lit(None).cast("double").alias("ks"),
                     (F.col("feature_pos") + len(numeric)).alias("feature_pos"))
    out = num.unionByName(cat)
    return out.select("feature", "kind", "psi", "ks", psi_band(F.col("psi")).alias("band"), "feature_pos")


def data_drift_score(table: DataFrame, threshold: float = PSI_HIGH) -> DataFrame:
    """Largest PSI and its feature (earliest listed on ties); drift when it reaches the threshold."""
    best = table.agg(F.max_by(F.struct("psi", "feature"),
                              F.struct(F.round("psi", PSI_DECIMALS), -F.col("feature_pos"))).alias("b"))
    score = F.coalesce(F.col("b.psi"), F.lit(0.0))
    return best.select(score.alias("score"), F.lit(threshold).alias("threshold"),
                       F.when(score >= threshold, "drift").otherwise("ok").alias("status"),
                       F.col("b.feature").alias("top_feature"))


def target_drift(sides: DataFrame, label: str = "is_laundering", min_labels: int = 21,
                 threshold: float = 0.02) -> DataFrame:
    """Change in label rate between reference and current rows, checked with enough labels."""
    y = F.col(label)
    agg = sides.agg(
        F.count(F.when((F.col("side") == 1) & y.isNotNull(), 1)).alias("labelled_rows"),
        F.avg(F.when(F.col("side") == 0, y.cast("double"))).alias("reference_rate"),
        F.avg(F.when(F.col("side") == 1, y.cast("double"))).alias("current_rate"))
    enough = F.col("labelled_rows") >= min_labels
    score = F.abs(F.col("current_rate") - F.col("reference_rate"))
    return agg.select(
        F.when(~enough, "not_enough_labels").when(score >= threshold, "drift").otherwise("ok").alias("status"),
        F.when(enough, score).alias("score"),
        F.when(enough, F.col("reference_rate")).alias("reference_rate"),
        F.when(enough, F.col("current_rate")).alias("current_rate"),
        F.lit(threshold).alias("threshold"),
        F.col("labelled_rows").cast("long").alias("labelled_rows"))


def psi_by_group(reference_long: DataFrame, current_long: DataFrame, group: str,
                 features: Sequence[str], probs: Sequence[float] = DECILES) -> DataFrame:
    """Numeric PSI of each ``group`` value of the current rows against one reference.

    Reference edges and bin shares are computed once; current rows are binned with the
    broadcast edges. The (group, feature, bin) grid is small: groups x features x 10.
    """
    ref_counts = reference_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("e"))
    ranked = running_totals(ref_counts, ["feature"], "value", ["e"])
    edges = (exact_quantile_edges(ranked, probs).groupBy("feature")
             .agg(F.array_sort(F.array_distinct(F.collect_list("edge"))).alias("edges")))

    def binned(df: DataFrame) -> DataFrame:
        # at most nine edges per feature
        b = df.join(F.broadcast(edges), "feature", "left")
        return b.withColumn("bin", F.size(F.filter(F.coalesce("edges", F.array().cast("array<double>")),
                                                   lambda x: x <= F.col("value"))))

    ref_bins = binned(ref_counts).groupBy("feature", "bin").agg(F.sum("e").alias("e"))
    ref_n = ref_bins.groupBy("feature").agg(F.sum("e").alias("n_e"))
    cur_bins = binned(current_long).groupBy(group, "feature", "bin").agg(F.count(F.lit(1)).alias("a"))
    cur_n = cur_bins.groupBy(group, "feature").agg(F.sum("a").alias("n_a"))
    groups = current_long.select(group).distinct()
    # every (group, feature, reference bin) plus bins seen only on the current side
    frame = groups.select(group, F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    ref_side = frame.join(F.broadcast(ref_bins), "feature")
    cells = ref_side.join(cur_bins, [group, "feature", "bin"], "full").fillna(0, ["e", "a"])
    cells = cells.join(F.broadcast(ref_n), "feature", "left").join(cur_n, [group, "feature"], "left")
    e_share = F.greatest(F.col("e") / F.col("n_e"), F.lit(SHARE_FLOOR))
    a_share = F.greatest(F.col("a") / F.col("n_a"), F.lit(SHARE_FLOOR))
    ok = (F.coalesce(F.col("n_e"), F.lit(0)) >= 2) & (F.coalesce(F.col("n_a"), F.lit(0)) >= 2)
    terms = cells.withColumn("term", F.when(ok, (a_share - e_share) * F.log(a_share / e_share)).otherwise(F.lit(0.0)))
    psi = terms.groupBy(group, "feature").agg(_sum_over_bins(F.col("term"), len(probs) + 1).alias("psi"))
    return frame.join(psi, [group, "feature"], "left").select(group, "feature", F.coalesce("psi", F.lit(0.0)).alias("psi"))
