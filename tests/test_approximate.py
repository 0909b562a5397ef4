"""Approximate queries against exact computations and their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from payguard.plans import accounts, drift, feed, monitoring

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_estimates(spark, scale):
    base = data_dir(scale)
    exact = {r.column_name: r for r in feed.column_profile(spark, base).collect()}
    approx = {r.column_name: r for r in feed.column_profile_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for c, r in exact.items():
        assert approx[c].n_missing == r.n_missing and approx[c].data_type == r.data_type
        assert abs(approx[c].n_distinct_est - r.n_distinct) <= 0.05 * r.n_distinct


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unique_counterparties_estimates(spark, scale):
    base = data_dir(scale)
    exact = {r.from_account: r for r in accounts.sender_stats(spark, base).collect()}
    est = {r.from_account: r for r in accounts.approx_unique_counterparties(spark, base).collect()}
    assert set(exact) == set(est)
    close = 0
    for k, r in exact.items():
        assert est[k].tx_count == r.sender_tx_count
        if r.sender_unique_recv < 100:
            assert est[k].unique_receivers_est == r.sender_unique_recv
        close += abs(est[k].unique_receivers_est - r.sender_unique_recv) <= 0.05 * r.sender_unique_recv
    assert close >= 0.95 * len(exact)


def rank_ok(values, edge, q, tol=0.01):
    v = np.sort(np.asarray(values, float))
    n = len(v)
    rank = np.searchsorted(v, edge, side="right")
    return edge in set(v) and abs(rank - q * n) <= tol * n


def test_psi_edges_rank_error(spark):
    base = data_dir("sf0.01")
    t = pd.read_parquet(f"{base}/transfers.parquet")
    ref = t[t.source_file == "trans_hi.csv"]
    rows = drift.approx_psi_edges(spark, base).collect()
    assert len(rows) == 18
    for feature in ("amount_paid", "amount_received"):
        vals = ref[feature].fillna(0.0).to_numpy()
        edges = sorted((r.q, r.edge) for r in rows if r.feature == feature)
        assert [e for _, e in edges] == sorted(e for _, e in edges)
        for q, e in edges:
            assert rank_ok(vals, e, q)


def test_latency_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    req = pd.read_parquet(f"{base}/api_requests.parquet")
    req["day"] = req.ts.dt.tz_convert("UTC").dt.date
    groups = {k: g.latency_seconds.to_numpy() for k, g in req.groupby(["day", "path"])}
    for r in monitoring.approx_latency_quantiles(spark, base).collect():
        vals = groups[(r.day, r.path)]
        assert r.n_requests == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(vals, v, q) or abs(np.searchsorted(np.sort(vals), v, side="right") - q * len(vals)) <= 1


def test_label_delay_against_pandas(spark):
    base = data_dir("sf0.01")
    p = pd.read_parquet(f"{base}/prediction_log.parquet")
    f = pd.read_parquet(f"{base}/label_feedback.parquet")
    f = f[f.label.isin([0, 1]) & f.prediction_id.isin(p.prediction_id)]
    first = f.groupby("prediction_id").received_at.min().rename("first").reset_index()
    m = p.merge(first, on="prediction_id")
    m["day"] = m.created_at.dt.tz_convert("UTC").dt.date
    m["minutes"] = (m["first"] - m.created_at).dt.total_seconds() / 60.0
    groups = {d: g.minutes.to_numpy() for d, g in m.groupby("day")}
    rows = monitoring.label_delay(spark, base).collect()
    assert {r.day for r in rows} == set(groups)
    for r in rows:
        vals = groups[r.day]
        assert r.n_labelled == len(vals)
        for q, v in ((0.5, r.p50_minutes), (0.95, r.p95_minutes)):
            rank = np.searchsorted(np.sort(vals), v, side="right")
            assert np.isclose(vals, v).any() and abs(rank - q * len(vals)) <= max(1, 0.01 * len(vals))
