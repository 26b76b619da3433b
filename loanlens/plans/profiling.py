"""Profiling and leakage-scan jobs over the flat extract and the modelling view,
and the synthetic-application sampler. SQL constants restate each exact
result for DuckDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import clean, profile, sampling
from loanlens.plans.load import IMPUTE_MEDIAN_SQL, READ_LOAN_BOOK_SQL
from loanlens.plans.portfolio import ML_FEATURES_CTE, features_of
from loanlens.schema import CATEGORICAL_COLUMNS, LOAN_BOOK
from loanlens.sources.tables import Tables, read_loan_book, read_table

_CATS = CATEGORICAL_COLUMNS
_NUMS = profile.VARIANCE_NUMERICS

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS dtype, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ")::BIGINT AS n_null FROM loan_book"
    for f in LOAN_BOOK.fields
)

MISSING_RATE_BY_GROUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{v}' AS value_column, '{g}' AS group_column, {g}::VARCHAR AS \"group\", "
    f"round_even(100 * avg(CASE WHEN {v} IS NULL OR isnan({v}) THEN 1.0 ELSE 0.0 END), 2) AS pct_missing "
    f"FROM loan_book WHERE {g} IS NOT NULL GROUP BY {g}"
    for v, g in (("loan_int_rate", "loan_grade"), ("person_emp_length", "employment_type"))
)

VALUE_FREQUENCIES_SQL = ML_FEATURES_CTE + """
, long AS (UNPIVOT (SELECT loan_status::VARCHAR AS loan_status, """ + ", ".join(_CATS) + """ FROM ml_features)
           ON loan_status, """ + ", ".join(_CATS) + """ INTO NAME "column" VALUE value),
  c AS (SELECT "column", value, count(*) AS n FROM long GROUP BY 1, 2)
SELECT "column", value, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY "column") AS share FROM c"""

_CATEGORY_PCT = ML_FEATURES_CTE + """
, long AS (UNPIVOT (SELECT loan_status, """ + ", ".join(_CATS) + """ FROM ml_features WHERE loan_status IS NOT NULL)
           ON """ + ", ".join(_CATS) + """ INTO NAME "column" VALUE value),
  pct AS (SELECT "column", value, count(*)::BIGINT AS n, 100 * avg(loan_status::DOUBLE) AS default_pct
          FROM long GROUP BY 1, 2)
"""

DEFAULT_RATE_BY_CATEGORY_SQL = _CATEGORY_PCT + """
SELECT "column", value, n, round(default_pct, 2) AS default_pct FROM pct"""

SEPARATION_SCAN_SQL = _CATEGORY_PCT + """
SELECT "column", count(*)::BIGINT AS n_groups, round(min(default_pct), 2) AS min_default_pct,
       round(max(default_pct), 2) AS max_default_pct, round(max(default_pct) - min(default_pct), 2) AS spread
FROM pct GROUP BY "column" """

_VARIANCE = ML_FEATURES_CTE + """
, d AS (SELECT """ + ", ".join(_CATS) + ", " + ", ".join(f"{n}::DOUBLE AS {n}" for n in _NUMS) + """ FROM ml_features),
  long AS (UNPIVOT d ON """ + ", ".join(_CATS) + """ INTO NAME categorical VALUE cat),
  g AS (SELECT categorical, cat, """ + ", ".join(f"var_samp({n}) AS {n}" for n in _NUMS) + """
        FROM long GROUP BY 1, 2),
  w AS (SELECT categorical, """ + ", ".join(f"avg({n}) AS {n}" for n in _NUMS) + """ FROM g GROUP BY 1),
  wl AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (within FOR numeric IN (""" + ", ".join(_NUMS) + """))),
  o AS (SELECT """ + ", ".join(f"var_samp({n}) AS {n}" for n in _NUMS) + """ FROM d),
  ol AS (SELECT * FROM o UNPIVOT INCLUDE NULLS (overall FOR numeric IN (""" + ", ".join(_NUMS) + """))),
  vr AS (SELECT categorical, wl.numeric,
                CASE WHEN within IS NULL OR overall IS NULL OR overall = 0 THEN 'NaN'::DOUBLE
                     ELSE round(within / overall, 4) END AS ratio
         FROM wl JOIN ol ON wl.numeric = ol.numeric)
"""

VARIANCE_RATIO_SCAN_SQL = _VARIANCE + "SELECT categorical, numeric, ratio FROM vr"

_AUC = ML_FEATURES_CTE + """
, long AS (UNPIVOT (SELECT loan_status, """ + ", ".join(f"{n}::DOUBLE AS {n}" for n in _NUMS) + """
                    FROM ml_features WHERE loan_status IS NOT NULL)
           ON """ + ", ".join(_NUMS) + """ INTO NAME "column" VALUE value),
  r AS (SELECT "column", loan_status AS label,
               rank() OVER (PARTITION BY "column" ORDER BY value)
               + (count(*) OVER (PARTITION BY "column", value) - 1) / 2.0 AS ar, value FROM long),
  a AS (SELECT "column",
               (sum(CASE WHEN label = 1 THEN ar END) - sum(label) * (sum(label) + 1) / 2.0)
               / (sum(label) * sum(1 - label)) AS auc
        FROM r GROUP BY "column"
        HAVING count(DISTINCT value) >= 2 AND sum(label) > 0 AND sum(1 - label) > 0),
  sfa AS (SELECT "column", round(auc, 4) AS auc, round(abs(auc - 0.5), 4) AS separation_strength FROM a)
"""

SINGLE_FEATURE_AUC_SQL = _AUC + "SELECT * FROM sfa"

BOX_STATS_BY_GROUP_SQL = ML_FEATURES_CTE + """
, d AS (SELECT loan_grade, loan_int_rate::DOUBLE AS v FROM ml_features
        WHERE loan_int_rate IS NOT NULL AND loan_grade IS NOT NULL),
  q AS (SELECT loan_grade, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM d GROUP BY loan_grade)
SELECT d.loan_grade, count(*)::BIGINT AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM d JOIN q USING (loan_grade) GROUP BY d.loan_grade"""

RANGE_AUDIT_SQL = ML_FEATURES_CTE + """
SELECT count(*) FILTER (WHERE age > 100)::BIGINT AS n_age_over_100, min(age) AS min_age, max(age) AS max_age,
       count(*) FILTER (WHERE emp_length > age - 14)::BIGINT AS n_emp_violations
FROM ml_features"""

IMPUTATION_HISTOGRAMS_SQL = f"""
WITH raw AS ({READ_LOAN_BOOK_SQL}), imp AS ({IMPUTE_MEDIAN_SQL}),
  s AS (SELECT 'raw' AS stage, * FROM (UNPIVOT (SELECT loan_int_rate, person_emp_length FROM raw)
                                       ON loan_int_rate, person_emp_length INTO NAME "column" VALUE value)
        UNION ALL
        SELECT 'imputed', * FROM (UNPIVOT (SELECT loan_int_rate, person_emp_length FROM imp)
                                  ON loan_int_rate, person_emp_length INTO NAME "column" VALUE value)),
  lo AS (SELECT "column", floor(min(value)) AS lo FROM s GROUP BY 1),
  b AS (SELECT s."column", stage, lo + floor(value - lo) AS bin_start FROM s JOIN lo USING ("column")),
  c AS (SELECT "column", stage, bin_start::DOUBLE AS bin_start, count(*) AS n FROM b GROUP BY 1, 2, 3)
SELECT "column", stage, bin_start, n::BIGINT AS n, n / sum(n) OVER (PARTITION BY "column", stage) AS density FROM c"""

_PROFILE_COLS = profile.PROFILE_COLUMNS

NUMERIC_PROFILE_SQL = """
WITH h AS (SELECT loan_grade, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _PROFILE_COLS) + """
           FROM loans WHERE data_source = 'historical'),
  long AS (UNPIVOT h ON """ + ", ".join(_PROFILE_COLS) + """ INTO NAME "column" VALUE value)
SELECT "column", 'all' AS grp, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS std
FROM long GROUP BY "column"
UNION ALL
SELECT "column", loan_grade, count(*)::BIGINT, avg(value), stddev_samp(value)
FROM long WHERE loan_grade IS NOT NULL GROUP BY "column", loan_grade"""

_FLAT_NUMS = sorted(
    f.name for f in LOAN_BOOK.fields
    if f.dataType.simpleString() in ("int", "double") and f.name not in ("loan_status", "source_row")
)
_PAIRS = [(a, b) for i, a in enumerate(_FLAT_NUMS) for b in _FLAT_NUMS[i + 1:]]

REDUNDANT_COLUMN_SCAN_SQL = f"WITH f AS ({READ_LOAN_BOOK_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, count(*)::BIGINT AS n, "
    f"CASE WHEN count(*) >= 2 AND var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS corr, "
    f"avg(abs({a} - {b})) AS mean_abs_diff FROM f WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a, b in _PAIRS
)

_CLIENT_DEPS = [f.name for f in LOAN_BOOK.fields if f.name not in ("client_ID", "source_file", "source_row")]

KEY_DEPENDENCY_AUDIT_SQL = f"""
WITH f AS ({READ_LOAN_BOOK_SQL}),
  c AS (SELECT client_ID, count(*) AS v FROM (SELECT DISTINCT client_ID, {', '.join(_CLIENT_DEPS)} FROM f)
        GROUP BY client_ID),
  t AS (SELECT country, state, city, count(*) AS v
        FROM (SELECT DISTINCT country, state, city, city_latitude, city_longitude FROM f) GROUP BY ALL)
SELECT 'client_ID' AS key, '{','.join(_CLIENT_DEPS)}' AS dependents, (SELECT count(*) FROM f)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_keys, count(*) FILTER (WHERE v > 1)::BIGINT AS n_conflicting_keys FROM c
UNION ALL
SELECT 'country,state,city', 'city_latitude,city_longitude', (SELECT count(*) FROM f), count(*),
       count(*) FILTER (WHERE v > 1) FROM t"""

_DOMAIN_NUMS = ["loan_amnt", "loan_int_rate", "loan_percent_income", "debt_to_income_ratio", "loan_status", "age",
                "income", "emp_length", "cred_hist_length", "credit_utilization_ratio", "past_delinquencies",
                "loan_term_months", "other_debt", "open_accounts"]
_DOMAIN_STRS = ["loan_intent", "loan_grade", "home_ownership", "default_on_file", "country", "gender",
                "marital_status", "education_level", "employment_type"]

FEATURE_DOMAINS_SQL = ML_FEATURES_CTE + """
, nl AS (UNPIVOT (SELECT """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in _DOMAIN_NUMS) + """ FROM ml_features)
         ON """ + ", ".join(_DOMAIN_NUMS) + """ INTO NAME "column" VALUE value),
  sl AS (UNPIVOT (SELECT """ + ", ".join(_DOMAIN_STRS) + """ FROM ml_features)
         ON """ + ", ".join(_DOMAIN_STRS) + """ INTO NAME "column" VALUE value)
SELECT "column", 'numeric' AS kind, min(value) AS min, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.99) AS p99, quantile_cont(value, 0.999) AS p999, max(value) AS max,
       NULL::VARCHAR[] AS "values"
FROM nl GROUP BY "column"
UNION ALL
SELECT "column", 'categorical', NULL, NULL, NULL, NULL, NULL, list_sort(list(DISTINCT value))
FROM sl GROUP BY "column" """

TAIL_AUDIT_SQL = f"""
WITH f AS ({READ_LOAN_BOOK_SQL}), c AS (SELECT quantile_cont(person_income, 0.99) AS cut FROM f)
SELECT CASE WHEN person_income >= cut THEN 'top_1pct' ELSE 'rest' END AS segment, any_value(cut) AS cut,
       count(*)::BIGINT AS n, avg(loan_status::DOUBLE) AS default_rate,
       max(abs(loan_amnt / person_income - loan_percent_income)) AS max_gap
FROM f, c GROUP BY 1"""

BLOCK_DEFAULT_RATES_SQL = ML_FEATURES_CTE + """
, r AS (SELECT loan_status, row_number() OVER (ORDER BY loan_id) - 1 AS pos, count(*) OVER () AS n FROM ml_features)
SELECT floor(pos * 5 / n)::INT AS block, count(*)::BIGINT AS n, avg(loan_status::DOUBLE) AS default_rate
FROM r GROUP BY 1"""

LEAKAGE_REPORT_SQL = _VARIANCE.replace(ML_FEATURES_CTE, ML_FEATURES_CTE + _CATEGORY_PCT.replace(ML_FEATURES_CTE, "").replace("long", "plong") + _AUC.replace(ML_FEATURES_CTE, "").replace("long", "along"), 1) + """
, sep AS (SELECT "column", round(max(default_pct) - min(default_pct), 2) AS spread_pp FROM pct GROUP BY 1),
  sides AS (SELECT categorical AS "column", numeric AS partner, ratio FROM vr WHERE NOT isnan(ratio)
            UNION ALL SELECT numeric, categorical, ratio FROM vr WHERE NOT isnan(ratio)),
  best AS (SELECT "column", min(ratio) AS min_variance_ratio,
                  arg_min(partner, (ratio, partner)) AS partner FROM sides GROUP BY 1),
  cands AS (SELECT unnest([""" + ", ".join(f"'{c}'" for c in _CATS) + """]) AS "column", 'categorical' AS kind
            UNION ALL SELECT unnest([""" + ", ".join(f"'{c}'" for c in _NUMS) + """]), 'numeric')
SELECT cands."column", kind, CASE WHEN kind = 'categorical' THEN sep.spread_pp END AS spread_pp,
       CASE WHEN kind = 'numeric' THEN sfa.auc END AS auc,
       CASE WHEN kind = 'numeric' THEN sfa.separation_strength END AS separation_strength,
       best.min_variance_ratio, best.partner
FROM cands LEFT JOIN sep USING ("column") LEFT JOIN sfa USING ("column") LEFT JOIN best USING ("column")"""


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(read_table(spark, folder, "loan_book"))


def missing_rate_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_rate_by_group(read_table(spark, folder, "loan_book"))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_frequencies(features_of(Tables(spark, folder)))


def default_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return profile.default_rate_by_category(features_of(Tables(spark, folder)))


def separation_scan(spark: SparkSession, folder: str) -> DataFrame:
    return profile.separation_scan(features_of(Tables(spark, folder)))


def variance_ratio_scan(spark: SparkSession, folder: str) -> DataFrame:
    return profile.variance_ratio_scan(features_of(Tables(spark, folder)))


def single_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    return profile.single_feature_auc(features_of(Tables(spark, folder)))


def box_stats_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats_by_group(features_of(Tables(spark, folder)))


def range_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.range_audit(features_of(Tables(spark, folder)))


def imputation_histograms(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_loan_book(spark, folder)
    return profile.imputation_histograms(raw, clean.impute_median(clean.clean_outliers(raw)))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    from loanlens.operators.ingest import historical_loans

    return profile.numeric_profile(historical_loans(Tables(spark, folder).loans))


def redundant_column_scan(spark: SparkSession, folder: str) -> DataFrame:
    return profile.redundant_column_scan(read_loan_book(spark, folder))


def key_dependency_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.key_dependency_audit(read_loan_book(spark, folder))


def feature_domains(spark: SparkSession, folder: str) -> DataFrame:
    return profile.feature_domains(features_of(Tables(spark, folder)))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_feature_quantiles(features_of(Tables(spark, folder)))


def tail_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profile.tail_audit(read_loan_book(spark, folder))


def block_default_rates(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return profile.block_default_rates(features_of(Tables(spark, folder)), k)


def leakage_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.leakage_report(features_of(Tables(spark, folder)))


def sample_from_profile(spark: SparkSession, folder: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic applications; n defaults to the number of historical loans."""
    loans = Tables(spark, folder).loans
    if n is None:
        n = loans.where("data_source = 'historical'").count()
    return sampling.sample_from_profile(loans, n, seed)
