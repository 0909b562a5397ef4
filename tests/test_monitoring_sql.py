"""Log folding, recent views, drift-run views and decision quality against reference SQL."""

import pytest

from payguard.plans import monitoring as m

from .conftest import check_against_sql

CASES = [
    (m.log_labels_merged, m.LOG_LABELS_MERGED_SQL),
    (m.recent_drift_payloads, m.RECENT_DRIFT_PAYLOADS_SQL),
    (m.drift_run_gate, m.DRIFT_RUN_GATE_SQL),
    (m.labelling_status, m.LABELLING_STATUS_SQL),
    (m.latest_predictions, m.LATEST_PREDICTIONS_SQL),
    (m.latest_drift_runs, m.LATEST_DRIFT_RUNS_SQL),
    (m.drift_history_chart, m.DRIFT_HISTORY_CHART_SQL),
    (m.latest_drift_scores, m.LATEST_DRIFT_SCORES_SQL),
    (m.find_drift_run, m.FIND_DRIFT_RUN_SQL),
    (m.drift_log_expanded, m.DRIFT_LOG_EXPANDED_SQL),
    (m.job_status_fold, m.JOB_STATUS_FOLD_SQL),
    (m.quality_gate, m.QUALITY_GATE_SQL),
    (m.dashboard_counters, m.DASHBOARD_COUNTERS_SQL),
    (m.prediction_summary, m.PREDICTION_SUMMARY_SQL),
    (m.status_code_totals, m.STATUS_CODE_TOTALS_SQL),
    (m.classification_metrics, m.CLASSIFICATION_METRICS_SQL),
    (m.roc_auc, m.ROC_AUC_SQL),
    (m.average_precision, m.AVERAGE_PRECISION_SQL),
    (m.classification_report, m.CLASSIFICATION_REPORT_SQL),
    (m.threshold_sweep_f2, m.THRESHOLD_SWEEP_F2_SQL),
    (m.threshold_sweep_f1_200, m.THRESHOLD_SWEEP_F1_200_SQL),
    (m.threshold_sweep_f1_97, m.THRESHOLD_SWEEP_F1_97_SQL),
    (m.concept_drift, m.CONCEPT_DRIFT_SQL),
    (m.unknown_label_feedback, m.UNKNOWN_LABEL_FEEDBACK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, scale):
    check_against_sql(spark, query, sql, scale, rel=1e-9, abs_tol=1e-9)
