import pytest

from loanlens.plans import decisions as d
from tests.sql_check import assert_same

CASES = [
    (d.roc_auc, d.ROC_AUC_SQL),
    (d.average_precision, d.AVERAGE_PRECISION_SQL),
    (d.roc_curve, d.ROC_CURVE_SQL),
    (d.calibration_table, d.CALIBRATION_TABLE_SQL),
    (d.bayes_threshold, d.BAYES_THRESHOLD_SQL),
    (d.cost_sweep, d.COST_SWEEP_SQL),
    (d.cost_optimal_threshold, d.COST_OPTIMAL_THRESHOLD_SQL),
    (d.threshold_metrics, d.THRESHOLD_METRICS_SQL),
    (d.youden_threshold, d.YOUDEN_THRESHOLD_SQL),
    (d.f1_threshold, d.F1_THRESHOLD_SQL),
    (d.recall_target_threshold, d.RECALL_TARGET_THRESHOLD_SQL),
    (d.compare_thresholds, d.COMPARE_THRESHOLDS_SQL),
    (d.decide_applications, d.DECIDE_APPLICATIONS_SQL),
    (d.boundary_cases, d.BOUNDARY_CASES_SQL),
    (d.shap_importance, d.SHAP_IMPORTANCE_SQL),
    (d.noise_feature_check, d.NOISE_FEATURE_CHECK_SQL),
    (d.field_contributions, d.FIELD_CONTRIBUTIONS_SQL),
    (d.top_reasons, d.TOP_REASONS_SQL),
    (d.force_decomposition, d.FORCE_DECOMPOSITION_SQL),
    (d.explain_logged_decisions, d.EXPLAIN_LOGGED_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, tol=1e-7)
