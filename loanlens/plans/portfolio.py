"""Portfolio jobs over a folder of lending tables: the modelling view, the
dashboard's window columns and its segment reports.

Each job takes (spark, folder) and returns a lazy DataFrame. The SQL
constants state the same results in plain SQL over the tables; tests run them
in DuckDB as an independent check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import reports, views
from loanlens.session import checkpoint_root
from loanlens.sources.tables import Tables

# The modelling view in SQL: historical loans (one per ref, smallest loan_id),
# the latest customer row, the greatest bureau row (NULLs lowest), the city's country.
ML_FEATURES_CTE = """
WITH hist AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY application_ref ORDER BY loan_id) AS rn
    FROM loans WHERE data_source = 'historical') WHERE rn = 1
), cust AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY created_at DESC) AS rn
    FROM customers) WHERE rn = 1
), bur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY cred_hist_length DESC NULLS LAST,
      past_delinquencies DESC NULLS LAST, open_accounts DESC NULLS LAST,
      credit_utilization_ratio DESC NULLS LAST, default_on_file DESC NULLS LAST) AS rn
    FROM credit_bureau) WHERE rn = 1
), ml_features AS (
  SELECT l.loan_id, l.client_id, l.loan_intent, l.loan_grade, l.loan_amnt, l.loan_int_rate,
         l.loan_percent_income, l.debt_to_income_ratio, l.loan_status, c.age, c.income,
         c.home_ownership, c.emp_length, b.default_on_file, b.cred_hist_length,
         b.credit_utilization_ratio, b.past_delinquencies, ci.country, l.loan_term_months,
         l.other_debt, c.gender, c.marital_status, c.education_level, c.employment_type, b.open_accounts
  FROM hist l JOIN cust c ON l.client_id = c.client_id
  JOIN bur b ON l.client_id = b.client_id
  LEFT JOIN cities ci ON c.city_id = ci.city_id
)
"""

ML_FEATURES_SQL = ML_FEATURES_CTE + "SELECT * FROM ml_features"

GRADE_SUMMARY_SQL = ML_FEATURES_CTE + """
SELECT loan_grade, avg(loan_status)::DOUBLE AS default_rate, count(*)::BIGINT AS n_loans,
       sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed
FROM ml_features GROUP BY loan_grade"""

COUNTRY_SUMMARY_SQL = ML_FEATURES_CTE + """
SELECT country, avg(loan_status)::DOUBLE AS default_rate, count(*)::BIGINT AS n_loans,
       sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed
FROM ml_features GROUP BY country"""

MONTHLY_DISBURSEMENT_SQL = """
SELECT date_trunc('month', loan_date)::DATE AS month, data_source,
       sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed, count(*)::BIGINT AS n_loans,
       min(loan_date) AS first_day, max(loan_date) AS last_day
FROM loans GROUP BY 1, 2"""

VINTAGE_DEFAULT_RATES_SQL = ML_FEATURES_CTE + """
, per AS (
  SELECT date_trunc('month', loan_date)::DATE AS month, loan_grade, count(*)::BIGINT AS n_loans,
         count(loan_status)::BIGINT AS n_labelled, coalesce(sum(loan_status), 0)::BIGINT AS n_defaults,
         sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed
  FROM hist GROUP BY 1, 2
)
SELECT month, loan_grade, n_loans, n_labelled, n_defaults,
       CASE WHEN n_labelled > 0 THEN n_defaults / n_labelled END::DOUBLE AS default_rate, total_disbursed,
       CASE WHEN sum(n_labelled) OVER w > 0 THEN sum(n_defaults) OVER w / sum(n_labelled) OVER w END::DOUBLE
         AS cum_default_rate
FROM per
WINDOW w AS (PARTITION BY loan_grade ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CITY_ROWS_CTE = ML_FEATURES_CTE + """
, city_rows AS (
  SELECT ci.city, ci.country, ci.latitude::DOUBLE AS latitude, ci.longitude::DOUBLE AS longitude,
         l.loan_status, l.loan_amnt
  FROM hist l JOIN cust c ON l.client_id = c.client_id JOIN cities ci ON c.city_id = ci.city_id
)
"""

CITY_SUMMARY_SQL = CITY_ROWS_CTE + """
SELECT city, country, latitude, longitude, avg(loan_status)::DOUBLE AS default_rate,
       count(*)::BIGINT AS n_loans, sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed
FROM city_rows GROUP BY city, country, latitude, longitude"""

PORTFOLIO_KPIS_SQL = ML_FEATURES_CTE + """
, g AS (SELECT loan_grade, avg(loan_status) AS r, count(*) AS n, sum(loan_amnt) AS amt
        FROM ml_features GROUP BY loan_grade)
SELECT sum(n)::BIGINT AS n_historical, sum(amt)::DECIMAL(24,2) AS total_disbursed,
       (sum(r * n) / sum(n))::DOUBLE AS default_rate,
       (SELECT count(*) FROM loans WHERE data_source = 'synthetic_daily')::BIGINT AS n_daily
FROM g"""

PARTIAL_MONTHS_SQL = """
WITH m AS (
  SELECT date_trunc('month', loan_date)::DATE AS month, min(loan_date) AS first_day, max(loan_date) AS last_day
  FROM loans WHERE data_source = 'historical' GROUP BY 1)
SELECT month, first_day, last_day,
  (month = (SELECT min(month) FROM m) OR month = (SELECT max(month) FROM m))
  AND NOT (day(first_day) = 1 AND last_day = last_day(last_day)) AS is_partial
FROM m"""

SEGMENT_RATE_SPREAD_SQL = CITY_ROWS_CTE + """
, c AS (SELECT country, avg(loan_status) AS r FROM ml_features GROUP BY country),
  t AS (SELECT city, country, latitude, longitude, avg(loan_status) AS r FROM city_rows GROUP BY ALL)
SELECT 'country' AS segment, min(r)::DOUBLE AS min_rate, max(r)::DOUBLE AS max_rate,
       ((max(r) - min(r)) * 100)::DOUBLE AS spread_pp FROM c
UNION ALL
SELECT 'city', min(r)::DOUBLE, max(r)::DOUBLE, ((max(r) - min(r)) * 100)::DOUBLE FROM t"""

PORTFOLIO_DASHBOARD_SQL = CITY_ROWS_CTE + """
SELECT 'grade' AS report, loan_grade AS segment, count(*)::BIGINT AS n_loans,
       sum(loan_amnt)::DECIMAL(24,2) AS total_disbursed, avg(loan_status)::DOUBLE AS default_rate
FROM ml_features GROUP BY loan_grade
UNION ALL
SELECT 'country', country, count(*), sum(loan_amnt)::DECIMAL(24,2), avg(loan_status)::DOUBLE
FROM ml_features GROUP BY country
UNION ALL
SELECT 'city', city, count(*), sum(loan_amnt)::DECIMAL(24,2), avg(loan_status)::DOUBLE
FROM city_rows GROUP BY city"""

AVG_LOAN_AMNT_BY_AGE_BUCKET_SQL = ML_FEATURES_CTE + """
SELECT loan_id, avg(loan_amnt::DOUBLE) OVER (PARTITION BY age // 10) AS avg_loan_amnt_by_age_bucket
FROM ml_features"""

DEFAULT_RATE_BY_GRADE_SQL = ML_FEATURES_CTE + """
SELECT loan_id, avg(loan_status::DOUBLE) OVER (PARTITION BY loan_grade) AS default_rate_by_grade
FROM ml_features"""

UTIL_RANK_IN_COUNTRY_SQL = ML_FEATURES_CTE + """
SELECT loan_id, (rank() OVER (PARTITION BY country ORDER BY credit_utilization_ratio DESC NULLS FIRST))::BIGINT
       AS util_rank_in_country
FROM ml_features"""

DASHBOARD_AGGREGATES_SQL = ML_FEATURES_CTE + """
SELECT *, avg(loan_amnt::DOUBLE) OVER (PARTITION BY age // 10) AS avg_loan_amnt_by_age_bucket,
       avg(loan_status::DOUBLE) OVER (PARTITION BY loan_grade) AS default_rate_by_grade,
       (rank() OVER (PARTITION BY country ORDER BY credit_utilization_ratio DESC NULLS FIRST))::BIGINT
       AS util_rank_in_country
FROM ml_features"""


def features_of(tables: Tables, columns: list[str] | None = None) -> DataFrame:
    """The modelling view, narrowed to ``columns`` when a job reads only some."""
    return views.ml_features(tables.loans, tables.customers, tables.credit_bureau, tables.cities, columns)


def pending_features(tables: Tables) -> DataFrame:
    """Daily loans that await an outcome, with the values that a model reads."""
    return views.pending_loans(tables.loans, tables.customers, tables.credit_bureau, tables.cities)


SUMMARY_COLUMNS = ["loan_grade", "country", "loan_status", "loan_amnt"]


def ml_features(spark: SparkSession, folder: str) -> DataFrame:
    return features_of(Tables(spark, folder))


def grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grade_summary(features_of(Tables(spark, folder), ["loan_grade", "loan_status", "loan_amnt"]))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_summary(features_of(Tables(spark, folder), ["country", "loan_status", "loan_amnt"]))


def monthly_disbursement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_disbursement(Tables(spark, folder).loans)


def _city_rows(t: Tables) -> DataFrame:
    return reports.historical_city_rows(t.loans, t.customers, t.cities)


def vintage_default_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Default rates of the historical book by origination month and grade, with running rates."""
    return reports.vintage_default_rates(views.historical_book(Tables(spark, folder).loans))


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_summary(_city_rows(Tables(spark, folder)))


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.portfolio_kpis(reports.grade_summary(features_of(t, SUMMARY_COLUMNS)),
                                  reports.monthly_disbursement(t.loans))


def partial_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partial_months(reports.monthly_disbursement(Tables(spark, folder).loans))


def segment_rate_spread(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.segment_rate_spread(reports.country_summary(features_of(t, SUMMARY_COLUMNS)),
                                       reports.city_summary(_city_rows(t)))


def avg_loan_amnt_by_age_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return views.avg_loan_amnt_by_age_bucket(features_of(Tables(spark, folder), ["loan_id", "age", "loan_amnt"]))


def default_rate_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    return views.default_rate_by_grade(features_of(Tables(spark, folder), ["loan_id", "loan_grade", "loan_status"]))


def util_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["loan_id", "country", "credit_utilization_ratio"]
    return views.util_rank_in_country(features_of(Tables(spark, folder), cols))


def dashboard_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return views.dashboard_aggregates(ml_features(spark, folder))


def write_dashboard(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Write the grade, country, city and monthly reports, the KPI row and the
    month flags as Parquet tables under ``out_dir``; returns their paths."""
    t = Tables(spark, folder)
    features = features_of(t, SUMMARY_COLUMNS)
    monthly = reports.monthly_disbursement(t.loans)
    grades = reports.grade_summary(features)
    city_rows = _city_rows(t)
    outputs = {
        "grade_summary": grades,
        "country_summary": reports.country_summary(features),
        "city_summary": reports.city_summary(city_rows),
        "monthly_disbursement": monthly,
        "portfolio_kpis": reports.portfolio_kpis(grades, monthly),
        "partial_months": reports.partial_months(monthly),
        "segments": reports.portfolio_dashboard(features, city_rows),
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.coalesce(1).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def portfolio_dashboard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard table, then return the stacked segment report.

    Without ``out_dir`` the tables go to a fresh folder below the session's
    shared checkpoint folder.
    """
    if out_dir is None:
        out_dir = f"{checkpoint_root(spark)}/portfolio_dashboard/{uuid.uuid4().hex}"
    paths = write_dashboard(spark, folder, out_dir)
    return spark.read.parquet(paths["segments"])
