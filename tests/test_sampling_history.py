"""Sampling guarantees and segmented account history on the odd-rows tables."""

import collections
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payguard.operators import sampling
from payguard.sources.feed import payments

from .conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return payments(spark, data_dir("odd"))


def label_counts(rows):
    return collections.Counter(r.is_laundering for r in rows)


def test_stratified_split_counts(spark, odd):
    labelled = odd.where(F.col("is_laundering").isNotNull())
    rows = sampling.stratified_split(labelled, 0.2, seed=5).collect()
    total = collections.Counter(r.is_laundering for r in rows)
    test = collections.Counter(r.is_laundering for r in rows if r.split == "test")
    assert sum(test.values()) == math.ceil(0.2 * len(rows))
    for label, n in total.items():
        assert abs(test[label] - 0.2 * n) <= 1
    again = sampling.stratified_split(labelled, 0.2, seed=5)
    assert sorted((r.tx_id, r.split) for r in again.collect()) == sorted((r.tx_id, r.split) for r in rows)


def test_stratified_folds_sizes(odd):
    labelled = odd.where(F.col("is_laundering").isNotNull())
    rows = sampling.stratified_folds(labelled, 5, seed=9).collect()
    for label in (0, 1):
        sizes = collections.Counter(r.fold for r in rows if r.is_laundering == label)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_imbalanced_sample_budget(spark, odd):
    n_pos = odd.where(F.col("is_laundering") == 1).count()
    n_neg = odd.where(F.col("is_laundering") == 0).count()
    out = sampling.imbalanced_sample(odd, max_rows=1000, min_positives=50, seed=3).collect()
    c = label_counts(out)
    assert c[1] == n_pos and None not in c
    assert c[0] == min(n_neg, max(1000 - n_pos, 0), max(1000 - 50, 50))
    assert sorted(r.tx_id for r in sampling.imbalanced_sample(odd, 1000, 50, 3).collect()) == sorted(
        r.tx_id for r in out)
    with pytest.raises(ValueError):
        sampling.imbalanced_sample(odd.where(F.col("is_laundering") == 0), 1000, 50, 3)


def test_stratified_sample_cap_counts(odd):
    total = label_counts(odd.collect())
    n_all = sum(total.values())
    out = sampling.stratified_sample(odd, 700, seed=11).collect()
    c = label_counts(out)
    assert sum(c.values()) == 700
    for label, n in total.items():
        assert abs(c[label] - n / n_all * 700) <= 1


def test_first_lines_counts_copies(spark):
    # made-up lines: line 2 is delivered three times
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "b"), (3, "c")], "tx_id long, v string")
    got = sorted(r.tx_id for r in sampling.first_lines(df, 3).collect())
    assert got == [1, 2, 2]
    assert sorted(r.tx_id for r in sampling.first_lines(df, 10).collect()) == [1, 2, 2, 2, 3]


def replay(pdf, key, other, amount):
    out, state = [], {}
    for row in pdf.itertuples(index=False):
        k = getattr(row, key) if getattr(row, key) is not None else "UNK"
        c = getattr(row, other) if getattr(row, other) is not None else "UNK"
        st = state.setdefault(k, {"x": [], "c": set(), "t": None, "seen": False})
        n = len(st["x"])
        gap = 0.0
        if st["seen"] and st["t"] is not None and not pd.isna(row.ts) and not pd.isna(st["t"]):
            gap = max((row.ts - st["t"]).total_seconds() / 60.0, 0.0)
        out.append((row.tx_id, n, float(np.mean(st["x"])) if n else 0.0, float(np.std(st["x"])) if n else 0.0,
                    len(st["c"]), gap))
        st["x"].append(getattr(row, amount))
        st["c"].add(c)
        st["t"], st["seen"] = row.ts, True
    return sorted(out)


def test_exact_ranks_ranges_match_single_window(spark):
    from payguard.operators.cumulative import exact_ranks

    # made-up keys with many repeated first keys, ranked within two parts
    rows = [(i % 2, (i * 7919) % 50, i) for i in range(2000)]
    df = spark.createDataFrame(rows, "p int, a long, b long")
    one = {(r.p, r.b): r._rank for r in exact_ranks(df, ["p"], ["a", "b"], ranges=1).collect()}
    many = {(r.p, r.b): r._rank for r in exact_ranks(df, ["p"], ["a", "b"], ranges=6).collect()}
    flat = {r.b: r._rank for r in exact_ranks(df, [], ["a", "b"], ranges=5).collect()}
    assert one == many
    assert sorted(one.values()) == sorted(list(range(1, 1001)) * 2)
    assert sorted(flat.values()) == list(range(1, 2001))
    assert [b for b, _ in sorted(flat.items(), key=lambda kv: kv[1])][:3] == [
        b for _, _, b in sorted((a, b, b) for _, a, b in rows)][:3]
