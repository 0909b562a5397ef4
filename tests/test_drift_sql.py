"""Drift measures between the delivery files against reference SQL."""

import pytest

from payguard.plans import drift as d

from .conftest import check_against_sql

CASES = [
    (d.numeric_psi, d.NUMERIC_PSI_SQL),
    (d.ks_statistic, d.KS_STATISTIC_SQL),
    (d.categorical_psi, d.CATEGORICAL_PSI_SQL),
    (d.drift_feature_table, d.DRIFT_FEATURE_TABLE_SQL),
    (d.data_drift_score, d.DATA_DRIFT_SCORE_SQL),
    (d.drift_metrics_ranked, d.DRIFT_METRICS_RANKED_SQL),
    (d.target_drift, d.TARGET_DRIFT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    check_against_sql(spark, query, sql, scale, rel=1e-9, abs_tol=1e-12)
