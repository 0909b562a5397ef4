"""Seeded sampling, splits and folds with exact per-class counts.

Random choices are "the items with the smallest seeded 64-bit xxhash", which repeats for
the same seed and needs no driver-side state. Splits and folds give every item (a row;
copies of a line are separate items) a hash of (seed, tx_id, copy index) and exact
per-class ranks over the hash order. Fixed-size samples
hash (seed, tx_id), pre-filter by a quantile of the hashes and take an ordered limit bounded by
the sample size; copies of a line are identical, so ties among them cannot change the
chosen multiset.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cumulative import exact_ranks

# Quantile bounds are off by at most one part in this many of the rows.
QUANTILE_ACCURACY = 100_000


def with_copy_index(df: DataFrame, key: str = "tx_id") -> DataFrame:
    """``copy_idx``: 0, 1, ... among rows sharing ``key`` (identical copies of one line)."""
    return df.withColumn("copy_idx", F.row_number().over(Window.partitionBy(key).orderBy(F.lit(1))) - 1)


def item_hash(seed: int, key: str = "tx_id") -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key), F.col("copy_idx"))


def allocate(counts: dict, total: int) -> dict:
    """Split ``total`` over strata in proportion to ``counts`` (largest remainder, ties by
    stratum order), so each stratum is within one of its exact share and the sum is exact."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    return rounded_shares({k: Fraction(total * c, n) for k, c in counts.items()}, total)


def rounded_shares(shares: dict, total: int) -> dict:
    """Whole numbers that add up to ``total``, each within one of its exact share."""
    alloc = {k: math.floor(s) for k, s in shares.items()}
    rest = total - sum(alloc.values())
    order = sorted(shares, key=lambda k: (-(shares[k] - alloc[k]), str(k)))
    for k in order[:rest]:
        alloc[k] += 1
    return alloc


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def ranked_by_hash(df: DataFrame, label: str, seed: int, key: str = "tx_id") -> DataFrame:
    """Adds ``_rank``: 1, 2, ... within each ``label`` value in the order of
    (hash, line id, copy index), which is unique per item, so ranks are exact.

    Labels are few (0, 1, null), so they are the bounded parts of the ranking.
    """
    items = with_copy_index(df, key).withColumn("_h", item_hash(seed, key))
    items = items.withColumn("_part", F.coalesce(F.col(label).cast("string"), F.lit("null")))
    return exact_ranks(items, ["_part"], ["_h", key, "copy_idx"])


def stratified_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42,
                     label: str = "is_laundering") -> DataFrame:
    """``split`` = 'test' for the first items of each label in hash order, 'train' otherwise;
    ceil(fraction * n) test items in total, each label within one of its share."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    total = math.ceil(Fraction(str(test_fraction)) * n)
    alloc = rounded_shares({k: Fraction(str(test_fraction)) * c for k, c in counts.items()}, total)
    ranked = ranked_by_hash(df, label, seed)
    quota = F.lit(0)
    for value, k in alloc.items():
        cond = F.col(label).isNull() if value is None else (F.col(label) == F.lit(value))
        quota = F.when(cond, F.lit(k)).otherwise(quota)
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")).drop(
        "_rank", "_h", "_part")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "is_laundering") -> DataFrame:
    """``fold`` 0..k-1 dealt round-robin in hash order within each label, so fold sizes of
    every label differ by at most one."""
    ranked = ranked_by_hash(df, label, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_h", "_part")


def smallest_by_hash(df: DataFrame, m: int, seed: int, key: str = "tx_id", n_items: int | None = None) -> DataFrame:
    """The ``m`` items with the smallest hashes of (seed, line id), ties by line id (all
    items when fewer). Copies of a line are identical rows, so which copies fill a tie
    does not change the chosen multiset.

    ``n_items`` is the number of rows, where known. A quantile of the hashes, raised by its
    largest error, bounds the items in question; the ordered limit runs over these only.
    """
    items = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    n_items = df.count() if n_items is None else n_items
    if m <= 0:
        return items.limit(0).drop("_h")
    if m >= n_items:
        return items.drop("_h")
    share = min(1.0, m / n_items + 2 / QUANTILE_ACCURACY)
    bound = items.select(F.percentile_approx("_h", F.lit(share), F.lit(QUANTILE_ACCURACY))).first()[0]
    return items.where(F.col("_h") <= F.lit(bound)).orderBy("_h", key).limit(m).drop("_h")


def stratified_sample(df: DataFrame, n: int, seed: int = 42, label: str = "is_laundering",
                      min_per_class: int = 2) -> DataFrame:
    """Exactly ``n`` items (all when fewer) with every label value (0, 1 and null are strata)
    within one of its share; a plain hash sample when a stratum has fewer than two items."""
    counts = class_counts(df, label)
    total = sum(counts.values())
    if total <= n:
        return df
    if min(counts.values()) < min_per_class:
        return smallest_by_hash(df, n, seed, n_items=total)
    alloc = allocate(counts, n)
    parts = []
    for value, k in alloc.items():
        cond = F.col(label).isNull() if value is None else (F.col(label) == F.lit(value))
        parts.append(smallest_by_hash(df.where(cond), k, seed, n_items=counts[value]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def imbalanced_sample(df: DataFrame, max_rows: int = 300_000, min_positives: int = 500, seed: int = 42,
                      label: str = "is_laundering") -> DataFrame:
    """Every positive row plus ``m`` negatives chosen by hash, where
    m = min(negatives, max(max_rows - positives, 0), max(max_rows - min_positives, min_positives)).
    Rows with a null label are never taken. Fails when there is no positive row."""
    counts = class_counts(df.where(F.col(label).isin(0, 1)), label)
    n_pos, n_neg = counts.get(1, 0), counts.get(0, 0)
    if n_pos == 0:
        raise ValueError("no positive rows: the retraining sample needs at least one laundering row")
    budget = max(max_rows - min_positives, min_positives)
    m = min(n_neg, max(max_rows - n_pos, 0), budget)
    positives = df.where(F.col(label) == 1)
    negatives = smallest_by_hash(df.where(F.col(label) == 0), m, seed, n_items=n_neg)
    return positives.unionByName(negatives)


def class_weights(df: DataFrame, label: str = "is_laundering") -> DataFrame:
    agg = df.where(F.col(label).isNotNull()).agg(
        F.count(F.when(F.col(label) == 1, 1)).cast("long").alias("n_pos"),
        F.count(F.when(F.col(label) == 0, 1)).cast("long").alias("n_neg"))
    n = (F.col("n_pos") + F.col("n_neg")).cast("double")
    return agg.select(
        "n_pos", "n_neg",
        F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")).alias("scale_pos_weight"),
        F.when(F.col("n_pos") > 0, n / (2 * F.col("n_pos"))).alias("weight_pos"),
        F.when(F.col("n_neg") > 0, n / (2 * F.col("n_neg"))).alias("weight_neg"))


def first_lines(df: DataFrame, cap: int, key: str = "tx_id") -> DataFrame:
    """Rows of the ``cap`` first lines in ``key`` order, each delivered copy counting as a line.

    A quantile of the line ids alone, raised by its largest error, bounds the lines in
    question, and this bound filters the scan. What it leaves is ranked by (line, copy index)
    with exact distributed ranks; at the boundary only as many copies as fit are kept.
    """
    n = df.count()
    if n > cap:
        share = min(1.0, cap / n + 2 / QUANTILE_ACCURACY)
        bound = df.select(F.percentile_approx(key, F.lit(share), F.lit(QUANTILE_ACCURACY))).first()[0]
        df = df.where(F.col(key) <= F.lit(bound))
    ranked = exact_ranks(with_copy_index(df, key), [], [key, "copy_idx"])
    return ranked.where(F.col("_rank") <= cap).drop("_rank", "copy_idx")

