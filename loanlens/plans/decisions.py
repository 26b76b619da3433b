"""Jobs over logged model scores: ranking quality, calibration, cutoff choice,
decisions and their explanations.

The scored set is the latest score per loan of one model version, joined to
the loan's known outcome. SQL constants restate each result for DuckDB.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import calibrate, explain, metrics, scores, thresholds
from loanlens.plans.portfolio import ML_FEATURES_CTE, features_of
from loanlens.schema import ML_FEATURE_COLUMNS
from loanlens.session import checkpoint_root
from loanlens.sources.tables import Tables

LATEST_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, model_version ORDER BY scored_at DESC) AS rn
    FROM score_log) WHERE rn = 1
)"""

SCORED_CTE = "WITH " + LATEST_SQL + """,
scored_all AS (
  SELECT s.loan_id, s.model_version, s.score, l.loan_status::INT AS label, l.loan_amnt::DOUBLE AS loan_amnt,
         l.loan_int_rate::DOUBLE AS loan_int_rate, l.loan_term_months::INT AS loan_term_months
  FROM latest s JOIN loans l ON s.loan_id = l.loan_id WHERE l.loan_status IS NOT NULL
), scored AS (SELECT * FROM scored_all WHERE model_version = 'application_2026_09'),
costed AS (
  SELECT *, loan_amnt * coalesce(loan_int_rate, (SELECT quantile_cont(loan_int_rate, 0.5) FROM scored))
            / 100 * loan_term_months / 12 AS c_fp
  FROM scored
), grid AS (SELECT (2 + i)::DOUBLE / 200 AS t FROM range(197) r(i))
"""

ROC_AUC_SQL = SCORED_CTE + """
, r AS (
  SELECT model_version, label,
         rank() OVER (PARTITION BY model_version ORDER BY score)
         + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2.0 AS ar
  FROM scored_all)
SELECT model_version, count(*)::BIGINT AS n, sum(label)::BIGINT AS n_pos,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    ((sum(CASE WHEN label = 1 THEN ar END) - sum(label) * (sum(label) + 1) / 2.0)
     / (sum(label) * sum(1 - label)))::DOUBLE END AS roc_auc
FROM r GROUP BY model_version"""

_CLASS_COUNTS = """
, c AS (SELECT model_version, score, sum(label) AS pos, sum(1 - label) AS neg FROM scored_all GROUP BY 1, 2),
  cc AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
  FROM c WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING))
"""

AVERAGE_PRECISION_SQL = SCORED_CTE + _CLASS_COUNTS + """
SELECT model_version, (CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END)::DOUBLE AS average_precision
FROM cc GROUP BY model_version"""

ROC_CURVE_SQL = SCORED_CTE + _CLASS_COUNTS + """
SELECT model_version, score AS threshold, fp::BIGINT AS fp, tp::BIGINT AS tp,
       (fp / N)::DOUBLE AS fpr, (tp / P)::DOUBLE AS tpr
FROM cc"""

CALIBRATION_TABLE_SQL = SCORED_CTE + """
, e AS (SELECT list_sort(list_distinct(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
        AS edges FROM scored),
  b AS (SELECT s.score, s.label, e.edges,
               len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS bin
        FROM scored s, e)
SELECT bin::INT AS bin, edges[bin + 1] AS lower, edges[bin + 2] AS upper, count(*)::BIGINT AS n,
       avg(score) AS mean_predicted, avg(label::DOUBLE) AS actual_default_rate
FROM b GROUP BY bin, edges"""

BAYES_THRESHOLD_SQL = SCORED_CTE + """
SELECT avg(c_fp) AS mean_c_fp, avg(loan_amnt) AS mean_c_fn,
       avg(c_fp) / (avg(c_fp) + avg(loan_amnt)) AS threshold
FROM costed"""

_SWEEP = """
, rec AS (SELECT unnest([0.0, 0.2, 0.4]::DOUBLE[]) AS recovery),
  sweep AS (
  SELECT recovery, t AS threshold,
    sum(CASE WHEN label = 1 AND score < t THEN loan_amnt * (1 - recovery) ELSE 0 END) AS cost_fn,
    sum(CASE WHEN label = 0 AND score >= t THEN c_fp ELSE 0 END) AS cost_fp,
    count(*) AS n
  FROM costed, grid, rec GROUP BY recovery, t)
"""

COST_SWEEP_SQL = SCORED_CTE + _SWEEP + """
SELECT recovery, threshold, cost_fn, cost_fp, cost_fn + cost_fp AS total, (cost_fn + cost_fp) / n AS avg_cost
FROM sweep"""

_BEST = _SWEEP + """
, best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY recovery ORDER BY cost_fn + cost_fp, threshold) AS rn FROM sweep)
  WHERE rn = 1)
"""

COST_OPTIMAL_THRESHOLD_SQL = SCORED_CTE + _BEST + """
SELECT recovery, threshold, (cost_fn + cost_fp) / n AS avg_cost,
       (SELECT round(threshold, 2) FROM best WHERE recovery = 0) AS recommended
FROM best"""


def _metrics_sql(t: str) -> str:
    return f"""
  SELECT sum(CASE WHEN score >= {t} AND label = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN score >= {t} AND label = 0 THEN 1 ELSE 0 END) AS fp,
         sum(label) AS P, count(*) AS n, sum(CASE WHEN score < {t} THEN 1 ELSE 0 END) AS appr,
         sum(CASE WHEN label = 1 AND score < {t} THEN loan_amnt
                  WHEN label = 0 AND score >= {t} THEN c_fp ELSE 0 END) AS cost
  FROM costed"""


def _metrics_select(t: str, src: str) -> str:
    return f"""
SELECT round({t}, 3)::DOUBLE AS threshold, round(appr / n, 3) AS approval_rate, round(prec, 3) AS precision,
       round(rec, 3) AS recall,
       round(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END, 3) AS f1,
       round_even(cost / n, 0)::BIGINT AS avg_cost_per_applicant
FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,
                CASE WHEN P > 0 THEN tp / P ELSE 0 END AS rec FROM {src})"""


THRESHOLD_METRICS_SQL = SCORED_CTE + ", m AS (" + _metrics_sql("0.5") + ")" + _metrics_select("0.5", "m")

_YOUDEN = """
, yc AS (SELECT score, sum(label) AS pos, sum(1 - label) AS neg FROM scored GROUP BY score),
  ycc AS (SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS P, sum(neg) OVER () AS N
          FROM yc WINDOW w AS (ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
  youden AS (SELECT score AS threshold, tp / P AS tpr, fp / N AS fpr, tp / P - fp / N AS j
             FROM ycc ORDER BY tp * N - fp * P DESC, score DESC LIMIT 1)
"""

YOUDEN_THRESHOLD_SQL = SCORED_CTE + _YOUDEN + "SELECT * FROM youden"

_GRID_COUNTS = """
, gm AS (
  SELECT t, sum(CASE WHEN score >= t AND label = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN score >= t AND label = 0 THEN 1 ELSE 0 END) AS fp, sum(label) AS P
  FROM scored, grid GROUP BY t),
  f1s AS (SELECT t, CASE WHEN tp + fp + P > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0 END AS f1,
                 CASE WHEN P > 0 THEN tp / P ELSE 0 END AS recall FROM gm),
  f1best AS (SELECT t AS threshold, f1 FROM f1s ORDER BY f1 DESC, t LIMIT 1),
  recbest AS (SELECT t AS threshold, recall FROM f1s
              WHERE t = coalesce((SELECT max(t) FROM f1s WHERE recall >= 0.9), (SELECT min(t) FROM f1s)))
"""

F1_THRESHOLD_SQL = SCORED_CTE + _GRID_COUNTS + "SELECT * FROM f1best"
RECALL_TARGET_THRESHOLD_SQL = SCORED_CTE + _GRID_COUNTS + "SELECT * FROM recbest"

COMPARE_THRESHOLDS_SQL = SCORED_CTE + _BEST + _YOUDEN + _GRID_COUNTS + """
, policies AS (
  SELECT 'naive_0.5' AS policy, 0.5::DOUBLE AS pt
  UNION ALL SELECT 'youden_j', threshold FROM youden
  UNION ALL SELECT 'f1_max', threshold FROM f1best
  UNION ALL SELECT 'recall_target_90pct', threshold FROM recbest
  UNION ALL SELECT 'cost_minimizing', round(threshold, 2) FROM best WHERE recovery = 0),
  pm AS (
  SELECT policy, pt, sum(CASE WHEN score >= pt AND label = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN score >= pt AND label = 0 THEN 1 ELSE 0 END) AS fp,
         sum(label) AS P, count(*) AS n, sum(CASE WHEN score < pt THEN 1 ELSE 0 END) AS appr,
         sum(CASE WHEN label = 1 AND score < pt THEN loan_amnt
                  WHEN label = 0 AND score >= pt THEN c_fp ELSE 0 END) AS cost
  FROM costed, policies GROUP BY policy, pt)
SELECT policy, threshold, approval_rate, precision, recall, f1, avg_cost_per_applicant FROM (
""" + _metrics_select("pt", "pm").replace("SELECT round(pt, 3)", "SELECT policy, round(pt, 3)", 1) + ")"

DECIDE_APPLICATIONS_SQL = "WITH " + LATEST_SQL + """
SELECT loan_id, model_version, score,
       CASE WHEN score >= 0.53 THEN 'REJECT' WHEN score < 0.53 THEN 'APPROVE' END AS decision
FROM latest"""

BOUNDARY_CASES_SQL = SCORED_CTE + """
SELECT loan_id, score, label, abs(score - 0.53) AS distance FROM scored ORDER BY distance, loan_id LIMIT 10"""

_SLOT_IMPORTANCE = ", " + LATEST_SQL + """,
  e AS (SELECT model_version, unnest(range(len(contributions))) AS slot, unnest(contributions) AS c FROM latest),
  imp AS (SELECT e.model_version, e.slot, avg(abs(c)) AS mean_abs, m.feature
          FROM e JOIN model_slots m ON m.model_version = e.model_version AND m.slot = e.slot
          GROUP BY e.model_version, e.slot, m.feature)
"""

SHAP_IMPORTANCE_SQL = "WITH dummy AS (SELECT 1)" + _SLOT_IMPORTANCE + """
SELECT model_version, feature, mean_abs, rk::INT AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY mean_abs DESC, slot) AS rk FROM imp)
WHERE rk <= 5"""

NOISE_FEATURE_CHECK_SQL = "WITH dummy AS (SELECT 1)" + _SLOT_IMPORTANCE + """
SELECT model_version, feature, mean_abs, rank::DOUBLE AS rank, n_features::INT AS n_features FROM (
  SELECT *, rank() OVER (PARTITION BY model_version ORDER BY mean_abs DESC)
            + (count(*) OVER (PARTITION BY model_version, mean_abs) - 1) / 2.0 AS rank,
         count(*) OVER (PARTITION BY model_version) AS n_features
  FROM imp)
WHERE feature IN ('past_delinquencies', 'open_accounts', 'credit_utilization_ratio')"""

_VALUE_CASE = "CASE fc.field " + " ".join(
    f"WHEN '{c}' THEN f.{c}::VARCHAR" for c in ML_FEATURE_COLUMNS if c != "loan_id"
) + " END"

_FIELD_CONTRIB = ML_FEATURES_CTE + ", " + LATEST_SQL + """,
  e AS (SELECT loan_id, model_version, unnest(range(len(contributions))) AS slot, unnest(contributions) AS c
        FROM latest),
  fc AS (SELECT e.loan_id, e.model_version, m.field, min(m.slot) AS first_slot, sum(c) AS contribution
         FROM e JOIN model_slots m ON m.model_version = e.model_version AND m.slot = e.slot
         GROUP BY e.loan_id, e.model_version, m.field),
  fcv AS (SELECT fc.*, """ + _VALUE_CASE + """ AS value
          FROM fc LEFT JOIN ml_features f ON f.loan_id = fc.loan_id),
  reasons AS (
    SELECT loan_id, model_version,
      list(struct_pack(field := field, value := value, contribution := round(contribution, 4),
                       effect := CASE WHEN contribution > 0 THEN 'increases risk' ELSE 'decreases risk' END)
           ORDER BY abs(contribution) DESC, first_slot)[1:3] AS reasons
    FROM fcv GROUP BY loan_id, model_version)
"""

FIELD_CONTRIBUTIONS_SQL = _FIELD_CONTRIB + "SELECT loan_id, model_version, field, value, contribution FROM fcv"

TOP_REASONS_SQL = _FIELD_CONTRIB + "SELECT * FROM reasons"

FORCE_DECOMPOSITION_SQL = "WITH " + LATEST_SQL + """
, p AS (SELECT loan_id, model_version, base_value, score,
               coalesce(list_sum(list_filter(contributions, lambda x: x > 0)), 0) AS up,
               coalesce(list_sum(list_filter(contributions, lambda x: x < 0)), 0) AS down FROM latest)
SELECT loan_id, model_version, base_value, up, down, base_value + up + down AS margin,
       1 / (1 + exp(-(base_value + up + down))) AS margin_score, score FROM p"""

EXPLAIN_LOGGED_DECISIONS_SQL = _FIELD_CONTRIB + """
SELECT l.loan_id, l.model_version, l.score,
       CASE WHEN l.score >= 0.53 THEN 'REJECT' WHEN l.score < 0.53 THEN 'APPROVE' END AS decision, r.reasons
FROM latest l LEFT JOIN reasons r ON r.loan_id = l.loan_id AND r.model_version = l.model_version"""


def scored(spark: SparkSession, folder: str, model_version: str | None = scores.DEFAULT_MODEL) -> DataFrame:
    t = Tables(spark, folder)
    return scores.scored_set(t.score_log, t.loans, model_version)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(scored(spark, folder, None), by=["model_version"])


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(scored(spark, folder, None), by=["model_version"])


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, folder, None), by=["model_version"])


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.calibration_table(scored(spark, folder))


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """What default probability each logged score of each deployed model stands for, by actual outcomes."""
    return calibrate.calibrate_scores(scored(spark, folder, None))


def approx_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.approx_score_deciles(scored(spark, folder))


def bayes_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.bayes_threshold(scored(spark, folder))


def cost_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.cost_sweep(scored(spark, folder))


def cost_optimal_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.cost_optimal_threshold(thresholds.cost_sweep(scored(spark, folder)))


def threshold_metrics(spark: SparkSession, folder: str, cutoff: float = 0.5) -> DataFrame:
    return thresholds.threshold_metrics(scored(spark, folder), cutoff)


def youden_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.youden_threshold(scored(spark, folder))


def f1_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.f1_threshold(scored(spark, folder))


def recall_target_threshold(spark: SparkSession, folder: str, target: float = 0.90) -> DataFrame:
    return thresholds.recall_target_threshold(scored(spark, folder), target)


def compare_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return thresholds.compare_thresholds(scored(spark, folder))


def decide_applications(spark: SparkSession, folder: str, cutoff: float = scores.DEFAULT_CUTOFF) -> DataFrame:
    return scores.decide_applications(Tables(spark, folder).score_log, cutoff)


def boundary_cases(spark: SparkSession, folder: str, cutoff: float = scores.DEFAULT_CUTOFF, k: int = 10) -> DataFrame:
    return scores.boundary_cases(scored(spark, folder), cutoff, k)


def shap_importance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return explain.shap_importance(t.score_log, t.model_slots)


def noise_feature_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return explain.noise_feature_check(t.score_log, t.model_slots)


def field_contributions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return explain.field_contributions(t.score_log, t.model_slots, features_of(t))


def top_reasons(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    t = Tables(spark, folder)
    return explain.top_reasons(t.score_log, t.model_slots, features_of(t), n)


def force_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return explain.force_decomposition(Tables(spark, folder).score_log)


def explain_logged_decisions(spark: SparkSession, folder: str, cutoff: float = scores.DEFAULT_CUTOFF,
                             out_dir: str | None = None) -> DataFrame:
    """Write the review table (decision and top three reasons per logged score) and return it."""
    t = Tables(spark, folder)
    review = explain.explain_logged_decisions(t.score_log, t.model_slots, features_of(t), cutoff)
    if out_dir is None:
        out_dir = f"{checkpoint_root(spark)}/decision_review/{uuid.uuid4().hex}"
    review.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)
