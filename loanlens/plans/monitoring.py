"""Monitoring jobs: is the ingest complete, have the inputs drifted, are people treated alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import audits, scores
from loanlens.plans.decisions import LATEST_SQL
from loanlens.plans.portfolio import ML_FEATURES_CTE, features_of
from loanlens.schema import APPLICATION_CATEGORICALS, APPLICATION_NUMERICS, ML_FEATURE_ROLES
from loanlens.sources.tables import Tables

PROTECTED = [c for c, (role, _) in ML_FEATURE_ROLES.items() if role == "protected"]

RECONCILE_DAILY_INGEST_SQL = """
WITH a AS (
  SELECT DISTINCT *, substr(sha256(client_id || '-' || strftime(application_date, '%Y-%m-%d')), 1, 32) AS ref FROM applications
), w AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY ref ORDER BY seq DESC) = 1
), r AS (
  SELECT w.ref, w.application_date AS day, count(l.loan_id) AS held, bool_or(l.loan_id IS NOT NULL AND (
      l.client_id IS DISTINCT FROM w.client_id OR l.loan_intent IS DISTINCT FROM w.loan_intent
      OR l.loan_grade IS DISTINCT FROM w.loan_grade OR l.loan_term_months IS DISTINCT FROM w.loan_term_months
      OR l.loan_amnt IS DISTINCT FROM round(w.loan_amnt::DECIMAL(28,10), 2)
      OR l.loan_int_rate IS DISTINCT FROM round(w.loan_int_rate::DECIMAL(28,10), 2)
      OR l.loan_percent_income IS DISTINCT FROM round(w.loan_percent_income::DECIMAL(28,10), 4)
      OR l.other_debt IS DISTINCT FROM round(w.other_debt::DECIMAL(28,10), 2)
      OR l.debt_to_income_ratio IS DISTINCT FROM round(w.debt_to_income_ratio::DECIMAL(28,10), 4))) AS stale
  FROM w LEFT JOIN loans l ON l.application_ref = w.ref GROUP BY 1, 2
), d AS (
  SELECT application_date AS day, count(DISTINCT seq) AS n_applications, count(DISTINCT ref) AS n_refs, 0 AS n_missing, 0 AS n_stale, 0 AS n_unfed
  FROM a GROUP BY 1
  UNION ALL SELECT day, 0, 0, count(*) FILTER (held = 0), count(*) FILTER (stale), 0 FROM r GROUP BY 1
  UNION ALL SELECT loan_date, 0, 0, 0, 0, count(*) FROM loans
  WHERE data_source = 'synthetic_daily' AND application_ref NOT IN (SELECT ref FROM w) GROUP BY 1
)
SELECT day, sum(n_applications)::BIGINT AS n_applications, sum(n_refs)::BIGINT AS n_refs, sum(n_missing)::BIGINT AS n_missing,
       sum(n_stale)::BIGINT AS n_stale, sum(n_unfed)::BIGINT AS n_unfed
FROM d GROUP BY day"""

_FIELDS = [(c, "numeric") for c in APPLICATION_NUMERICS] + [(c, "categorical") for c in APPLICATION_CATEGORICALS]


def _long_sql(table: str, is_new: int) -> str:
    value = {"numeric": "CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v, NULL::VARCHAR AS t", "categorical": "NULL::DOUBLE AS v, {c} AS t"}
    return " UNION ALL ".join(f"SELECT '{c}' AS field, '{kind}' AS kind, {is_new} AS is_new, {value[kind].format(c=c)} FROM {table}" for c, kind in _FIELDS)


INPUT_DRIFT_REPORT_SQL = ML_FEATURES_CTE + f"""
, forms AS (SELECT DISTINCT * FROM application_forms),
rows AS ({_long_sql("ml_features", 0)} UNION ALL {_long_sql("forms", 1)}),
cuts AS (SELECT field, list_distinct(quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS cuts, min(v) AS low, max(v) AS high
         FROM rows WHERE is_new = 0 AND kind = 'numeric' GROUP BY field),
binned AS (
  SELECT r.*, CASE WHEN kind = 'categorical' THEN t WHEN v IS NOT NULL THEN len(list_filter(cuts, lambda c: c < v))::VARCHAR END AS bin,
         v IS NOT NULL AND coalesce(NOT v BETWEEN low AND high, true) AS outside
  FROM rows r LEFT JOIN cuts USING (field)),
bins AS (
  SELECT field, kind, bin, count(*) FILTER (is_new = 0) AS o, count(*) FILTER (is_new = 1) AS n, count(*) FILTER (outside AND is_new = 1) AS far
  FROM binned GROUP BY ALL),
shares AS (
  SELECT *, sum(o) OVER w AS all_o, sum(n) OVER w AS all_n, greatest(coalesce(o / sum(o) OVER w, 0), 0.0001) AS p, greatest(coalesce(n / sum(n) OVER w, 0), 0.0001) AS q
  FROM bins WINDOW w AS (PARTITION BY field))
SELECT field, kind, sum((q - p) * ln(q / p)) AS psi,
       coalesce(sum(CASE WHEN bin IS NULL THEN o ELSE 0 END) / max(all_o), 0)::DOUBLE AS old_null_share,
       coalesce(sum(CASE WHEN bin IS NULL THEN n ELSE 0 END) / max(all_n), 0)::DOUBLE AS new_null_share,
       coalesce(sum(CASE WHEN kind = 'categorical' AND bin IS NOT NULL AND o = 0 THEN n ELSE far END) / max(all_n), 0)::DOUBLE AS unseen_share
FROM shares GROUP BY field, kind"""

PROTECTED_GROUP_AUDIT_SQL = ML_FEATURES_CTE + ", " + LATEST_SQL + """,
decided AS (SELECT s.model_version, s.score >= 0.53 AS rejected, f.* FROM latest s JOIN ml_features f ON s.loan_id = f.loan_id),
long AS (
  SELECT model_version, 'gender' AS attribute, gender AS segment, rejected, loan_status FROM decided
  UNION ALL SELECT model_version, 'marital_status', marital_status, rejected, loan_status FROM decided),
rates AS (
  SELECT model_version, attribute, segment, count(*)::BIGINT AS n, avg((NOT rejected)::INT)::DOUBLE AS approval_rate,
         avg(rejected::INT) FILTER (loan_status = 0) AS wrongly_rejected, avg((NOT rejected)::INT) FILTER (loan_status = 1) AS wrongly_approved
  FROM long GROUP BY 1, 2, 3)
SELECT *, approval_rate / nullif(max(approval_rate) FILTER (segment IS NOT NULL) OVER (PARTITION BY model_version, attribute), 0) AS impact_ratio
FROM rates"""


def reconcile_daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """What each day's ingest missed, left outdated or holds without an application."""
    t = Tables(spark, folder)
    return audits.reconcile_ingest(t.applications, t.loans)


def input_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far application forms have moved from the loans that the application model learned from."""
    t = Tables(spark, folder)
    return audits.input_drift(features_of(t), t.application_forms.distinct(), APPLICATION_NUMERICS, APPLICATION_CATEGORICALS)


def protected_group_audit(spark: SparkSession, folder: str, cutoff: float = scores.DEFAULT_CUTOFF) -> DataFrame:
    """Approval and error rates by the attributes that no model may use."""
    t = Tables(spark, folder)
    return audits.group_audit(scores.decide_applications(t.score_log, cutoff), features_of(t), PROTECTED)
