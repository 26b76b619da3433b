"""Jobs that read, clean, check and normalise the flat extract, validate the
normalised tables and forms, and ingest daily applications.

Jobs that write (the historical load, the table copy and the upsert) publish
into a new folder and refuse an existing one; by default the folder is a fresh
one below the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlens.operators import clean, ingest, normalize, validate
from loanlens.plans.publish import publish_tables
from loanlens.schema import LOAN_BOOK
from loanlens.session import checkpoint_root
from loanlens.sources.tables import Tables, read_loan_book as _read_loan_book, read_table

FEED_START = dt.date(2026, 10, 1)

_DOUBLES = [f.name for f in LOAN_BOOK.fields if f.dataType.simpleString() == "double"]

READ_LOAN_BOOK_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES
) + ") FROM loan_book"

CLEAN_OUTLIERS_SQL = f"""
WITH b AS ({READ_LOAN_BOOK_SQL})
SELECT * REPLACE (
  CASE WHEN person_age > 100 THEN NULL ELSE person_age END AS person_age,
  CASE WHEN person_age > 100 OR person_emp_length > person_age - 14 THEN NULL ELSE person_emp_length END
    AS person_emp_length)
FROM b"""

IMPUTE_MEDIAN_SQL = f"""
WITH c AS ({CLEAN_OUTLIERS_SQL})
SELECT * REPLACE (
  coalesce(person_age, (SELECT quantile_cont(person_age, 0.5) FROM c)) AS person_age,
  coalesce(person_emp_length, (SELECT quantile_cont(person_emp_length, 0.5) FROM c)) AS person_emp_length,
  coalesce(loan_int_rate, (SELECT quantile_cont(loan_int_rate, 0.5) FROM c)) AS loan_int_rate)
FROM c"""

DROP_REDUNDANT_SQL = "SELECT * EXCLUDE (loan_to_income_ratio) FROM loan_book"

DEDUPE_CITIES_SQL = """
SELECT country, state, city,
       first(city_latitude ORDER BY source_file, source_row) AS latitude,
       first(city_longitude ORDER BY source_file, source_row) AS longitude
FROM loan_book GROUP BY country, state, city"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH d AS ({DEDUPE_CITIES_SQL}),
  new AS (SELECT * FROM d ANTI JOIN cities USING (country, state, city))
SELECT city_id, country, state, city, latitude, longitude FROM cities
UNION ALL
SELECT ((SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY country, state, city))::BIGINT,
       country, state, city, round(latitude, 6)::DECIMAL(9,6), round(longitude, 6)::DECIMAL(9,6)
FROM new"""

RESOLVE_CITY_ID_SQL = """
SELECT b.client_ID, c.city_id FROM loan_book b
LEFT JOIN cities c ON b.country = c.country AND b.state = c.state AND b.city = c.city"""

# Table rules stated in SQL: (table, rule, predicate true on a failing row).
_RULES_SQL = [
    *[("cities", f"{c}_not_null", f"{c} IS NULL") for c in ["city_id", "country", "state", "city", "latitude", "longitude"]],
    *[("customers", f"{c}_not_null", f"{c} IS NULL") for c in ["client_id", "age", "income", "home_ownership", "created_at"]],
    *[("credit_bureau", f"{c}_not_null", f"{c} IS NULL") for c in ["client_id", "default_on_file", "cred_hist_length"]],
    *[("loans", f"{c}_not_null", f"{c} IS NULL")
      for c in ["loan_id", "application_ref", "client_id", "loan_amnt", "loan_date", "data_source", "created_at"]],
    ("customers", "age_check", "NOT coalesce(age BETWEEN 18 AND 100, true)"),
    ("customers", "income_check", "NOT coalesce(income >= 0, true)"),
    ("customers", "home_ownership_check", "NOT coalesce(home_ownership IN ('RENT','OWN','MORTGAGE','OTHER'), true)"),
    ("customers", "emp_length_check", "NOT coalesce(emp_length >= 0 AND emp_length <= age - 14, true)"),
    ("credit_bureau", "default_on_file_check", "NOT coalesce(default_on_file IN ('Y','N'), true)"),
    ("credit_bureau", "cred_hist_length_check", "NOT coalesce(cred_hist_length >= 0, true)"),
    ("credit_bureau", "open_accounts_check", "NOT coalesce(open_accounts >= 0, true)"),
    ("credit_bureau", "past_delinquencies_check", "NOT coalesce(past_delinquencies >= 0, true)"),
    ("credit_bureau", "credit_utilization_ratio_check", "NOT coalesce(credit_utilization_ratio BETWEEN 0 AND 1, true)"),
    ("loans", "loan_grade_check", "NOT coalesce(loan_grade IN ('A','B','C','D','E','F','G'), true)"),
    ("loans", "loan_amnt_check", "NOT coalesce(loan_amnt > 0, true)"),
    ("loans", "loan_term_months_check", "NOT coalesce(loan_term_months IN (12,24,36,60), true)"),
    ("loans", "loan_status_check", "NOT coalesce(loan_status IN (0,1), true)"),
    ("loans", "data_source_check", "NOT coalesce(data_source IN ('historical','synthetic_daily'), true)"),
    *[("cities", f"{c}_width", f"length({c}) > 50") for c in ["country", "state", "city"]],
    *[("customers", f"{c}_width", f"length({c}) > {w}") for c, w in
      [("client_id", 20), ("home_ownership", 20), ("marital_status", 20), ("education_level", 20),
       ("employment_type", 20), ("gender", 10)]],
    ("credit_bureau", "client_id_width", "length(client_id) > 20"),
    ("credit_bureau", "default_on_file_width", "length(default_on_file) > 1"),
    *[("loans", f"{c}_width", f"length({c}) > {w}") for c, w in
      [("client_id", 20), ("loan_grade", 1), ("application_ref", 64), ("loan_intent", 30), ("data_source", 16)]],
]

CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{r}' AS rule, count(*) FILTER (WHERE {p})::BIGINT AS n_failed FROM {t}"
    for t, r, p in _RULES_SQL
)

_KEYS_SQL = [("cities", ["city_id"]), ("cities", ["country", "state", "city"]), ("customers", ["client_id"]),
             ("credit_bureau", ["client_id"]), ("loans", ["loan_id"]), ("loans", ["application_ref"])]

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{','.join(k)}' AS key, concat_ws('|', {', '.join(f'{c}::VARCHAR' for c in k)}) AS key_value,"
    f" count(*)::BIGINT AS n FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)}"
    f" GROUP BY {', '.join(k)} HAVING count(*) > 1"
    for t, k in _KEYS_SQL
)

_FK_SQL = [("customers", "city_id", "cities", "city_id"), ("credit_bureau", "client_id", "customers", "client_id"),
           ("loans", "client_id", "customers", "client_id")]

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"table\", '{col}' AS \"column\", {col}::VARCHAR AS value, count(*)::BIGINT AS n FROM {c}"
    f" WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pcol in _FK_SQL
)

LOAD_QUALITY_REPORT_SQL = "SELECT * FROM (" + CONSTRAINT_VIOLATIONS_SQL + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}', '{'pk' if i == 0 else 'unique'}', coalesce(sum(n), 0)::BIGINT FROM ("
    f"SELECT count(*) AS n FROM {t} WHERE {' AND '.join(f'{c} IS NOT NULL' for c in k)}"
    f" GROUP BY {', '.join(k)} HAVING count(*) > 1)"
    for i, (t, k) in [(0, _KEYS_SQL[0]), (1, _KEYS_SQL[1]), (0, _KEYS_SQL[2]), (0, _KEYS_SQL[3]), (0, _KEYS_SQL[4]),
                      (1, _KEYS_SQL[5])]
) + "\nUNION ALL\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}', 'fk_{col}', count(*)::BIGINT FROM {c}"
    f" WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    for c, col, p, pcol in _FK_SQL
) + ") WHERE n_failed > 0"

_FORM_CHECKS_SQL = [
    ("loan_intent", "loan_intent IN ('DEBTCONSOLIDATION','EDUCATION','HOMEIMPROVEMENT','MEDICAL','PERSONAL','VENTURE')"),
    ("home_ownership", "home_ownership IN ('MORTGAGE','OTHER','OWN','RENT')"),
    ("default_on_file", "default_on_file IN ('N','Y')"),
    ("country", "country IN ('Canada','UK','USA')"),
    ("education_level", "education_level IN ('Bachelor','High School','Master','PhD')"),
    ("employment_type", "employment_type IN ('Full-time','Part-time','Self-employed','Unemployed')"),
    ("loan_term_months", "loan_term_months IN (12,24,36,60)"),
    ("loan_amnt", "loan_amnt BETWEEN 500 AND 40000"),
    ("loan_percent_income", "loan_percent_income BETWEEN 0 AND 1"),
    ("debt_to_income_ratio", "debt_to_income_ratio BETWEEN 0 AND 1.2"),
    ("income", "income BETWEEN 0 AND 10000000"),
    ("emp_length", "emp_length BETWEEN 0 AND 60"),
    ("credit_utilization_ratio", "credit_utilization_ratio BETWEEN 0 AND 1"),
    ("other_debt", "other_debt BETWEEN 0 AND 2000000"),
    ("age", "age BETWEEN 18 AND 100"),
    ("cred_hist_length", "cred_hist_length BETWEEN 0 AND 30"),
    ("past_delinquencies", "past_delinquencies BETWEEN 0 AND 20"),
    ("open_accounts", "open_accounts BETWEEN 0 AND 20"),
]

VALIDATE_APPLICATIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM application_forms),
  e AS (SELECT form_id, list_sort(list_filter([""" + ", ".join(
    f"CASE WHEN NOT coalesce({p}, false) THEN '{n}' END" for n, p in _FORM_CHECKS_SQL
) + """, CASE WHEN emp_length > age - 14 THEN 'emp_length_vs_age' END], lambda x: x IS NOT NULL)) AS errors FROM f)
SELECT form_id, len(errors) = 0 AS valid, errors FROM e"""

APPLICATION_REF_SQL = """
SELECT DISTINCT client_id, application_date,
       substr(sha256(client_id || '-' || strftime(application_date, '%Y-%m-%d')), 1, 32) AS application_ref
FROM applications"""

STAMP_PENDING_SQL = """
SELECT * REPLACE (received_at::TIMESTAMP AS received_at), substr(sha256(client_id || '-' || strftime(application_date, '%Y-%m-%d')), 1, 32) AS application_ref,
       application_date AS loan_date, 'synthetic_daily' AS data_source, NULL::SMALLINT AS loan_status
FROM applications"""

HISTORICAL_LOANS_SQL = """
SELECT client_id, loan_intent, loan_grade, loan_amnt, loan_int_rate, loan_term_months, loan_percent_income,
       other_debt, debt_to_income_ratio
FROM loans WHERE data_source = 'historical'"""

LOAD_TABLES_SQL = """
WITH q AS (""" + LOAD_QUALITY_REPORT_SQL + """),
  c AS (SELECT 'cities' AS t, count(*) AS n FROM cities UNION ALL SELECT 'customers', count(*) FROM customers
        UNION ALL SELECT 'credit_bureau', count(*) FROM credit_bureau UNION ALL SELECT 'loans', count(*) FROM loans)
SELECT c.t AS "table", c.n::BIGINT AS n_rows, (SELECT count(*) = 0 FROM q) AS written,
       coalesce((SELECT list_sort(list(rule)) FROM q WHERE q."table" = c.t), []::VARCHAR[]) AS failed_rules
FROM c"""


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def read_loan_book(spark: SparkSession, folder: str) -> DataFrame:
    return _read_loan_book(spark, folder)


def clean_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_outliers(_read_loan_book(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    return clean.impute_median(clean_outliers(spark, folder))


def check_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return clean.check_invariants(impute_median(spark, folder))


def backfill_loan_dates(spark: SparkSession, folder: str, months_back: int = 24,
                        as_of: dt.date = clean.DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    return clean.backfill_loan_dates(impute_median(spark, folder), months_back, as_of, seed)


def drop_redundant(spark: SparkSession, folder: str) -> DataFrame:
    return clean.drop_redundant(read_table(spark, folder, "loan_book"))


def dedupe_cities(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.dedupe_cities(_read_loan_book(spark, folder))


def split_tables(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.split_tables(backfill_loan_dates(spark, folder))["loans"]


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.conform_loans(split_tables(spark, folder))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.assign_city_ids(t.cities, normalize.dedupe_cities(t.loan_book))


def resolve_city_id(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.resolve_city_id(t.loan_book, t.cities)


def _normalised(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {"cities": t.cities, "customers": t.customers, "credit_bureau": t.credit_bureau, "loans": t.loans}


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validate.constraint_violations(_normalised(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.duplicate_keys(_normalised(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return validate.orphan_keys(_normalised(spark, folder))


def load_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return validate.load_quality_report(_normalised(spark, folder))


def validate_applications(spark: SparkSession, folder: str) -> DataFrame:
    return validate.validate_applications(Tables(spark, folder).application_forms)


def application_ref(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.application_refs(Tables(spark, folder).applications)


def stamp_pending(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.stamp_pending(Tables(spark, folder).applications)


def historical_loans(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.historical_loans(Tables(spark, folder).loans)


def upsert_loans(spark: SparkSession, folder: str, day: dt.date = FEED_START, out_dir: str | None = None) -> DataFrame:
    """Write loans with one application_date's applications upserted to a new folder and return it."""
    t = Tables(spark, folder)
    merged = ingest.upsert_day(t.loans, t.applications, day)
    path = _out(spark, "loans_upserted", out_dir)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def load_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check every rule of the four tables and copy them to a new folder only if all pass."""
    return publish_tables(_normalised(spark, folder), _out(spark, "tables_copy", out_dir))


def historical_load(spark: SparkSession, folder: str, as_of: dt.date = clean.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Load the flat extract into four new tables and return the written loans table."""
    from loanlens.plans.historical import run_historical_load

    path = _out(spark, "historical_load", out_dir)
    paths = run_historical_load(_read_loan_book(spark, folder), path, as_of=as_of)
    return spark.read.parquet(paths["loans"])

