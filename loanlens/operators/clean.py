"""Cleaning of the flat loan extract: outliers, imputation, invariants, dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.ordering import attach_row, exact_median_row

IMPUTED_COLUMNS = ("person_age", "person_emp_length", "loan_int_rate")
REDUNDANT_COLUMN = "loan_to_income_ratio"
DEFAULT_AS_OF = dt.date(2026, 10, 1)


class InvariantError(ValueError):
    """Raised when cleaned rows still break a rule the load relies on."""


def clean_outliers(df: DataFrame) -> DataFrame:
    """Null ages above 100, and employment lengths when the original age is above
    100 or the length exceeds the original age minus 14. Both rules read the
    input age; nothing is clamped or dropped."""
    age = F.col("person_age")
    emp = F.col("person_emp_length")
    return df.withColumns({
        "person_age": F.when(age > 100, F.lit(None).cast("double")).otherwise(age),
        "person_emp_length": F.when((age > 100) | (emp > age - 14), F.lit(None).cast("double")).otherwise(emp),
    })


def impute_median(df: DataFrame, cols=IMPUTED_COLUMNS) -> DataFrame:
    """Fill NULLs with each column's exact interpolated median over the whole input.

    The medians come from per-value counts and a distributed prefix sum, so no
    task ever holds a whole column.
    """
    med = exact_median_row(df, list(cols)).select(*[F.col(c).alias(f"__med_{c}") for c in cols])
    d = attach_row(df, med)
    return d.withColumns({c: F.coalesce(F.col(c), F.col(f"__med_{c}")) for c in cols}).drop(
        *[f"__med_{c}" for c in cols]
    )


def check_invariants(df: DataFrame) -> DataFrame:
    """Fail on a missing age (with the count), then on an employment length above
    age minus 14 (with the count and five example rows); otherwise return the input."""
    bad_len = F.col("person_emp_length") > F.col("person_age") - 14
    counts = df.agg(
        F.count_if(F.col("person_age").isNull()).alias("null_age"),
        F.count_if(bad_len).alias("bad_length"),
    ).first()
    if counts["null_age"]:
        raise InvariantError(f"{counts['null_age']} rows have a NULL person_age after imputation")
    if counts["bad_length"]:
        examples = [r.asDict() for r in df.where(bad_len).limit(5).collect()]
        raise InvariantError(
            f"{counts['bad_length']} rows have person_emp_length > person_age - 14; examples: {examples}"
        )
    return df


def backfill_loan_dates(df: DataFrame, months_back: int = 24, as_of: dt.date = DEFAULT_AS_OF,
                        seed: int = 42) -> DataFrame:
    """Add loan_date, uniform over the months_back x 30 days before as_of,
    data_source 'historical' and a distinct application_ref.

    Both derive from a hash of the seed, the row's workbook position and its
    copy number among identical rows, so they repeat on every run and no two
    rows share a ref.
    """
    days = months_back * 30
    copy_no = F.row_number().over(Window.partitionBy("source_file", "source_row", "client_ID").orderBy(F.lit(1)))
    d = df.withColumn("__copy", copy_no)
    identity = F.concat_ws("|", F.lit(str(seed)), F.col("source_file"), F.col("source_row").cast("string"),
                           F.col("client_ID"), F.col("__copy").cast("string"))
    offset = F.pmod(F.xxhash64(identity), F.lit(days)).cast("int")
    start = F.date_sub(F.lit(as_of), days)
    return d.withColumns({
        "loan_date": F.date_add(start, offset),
        "data_source": F.lit("historical"),
        "application_ref": F.sha2(identity, 256),
    }).drop("__copy")


def drop_redundant(df: DataFrame) -> DataFrame:
    """Drop loan_to_income_ratio (a near-copy of loan_percent_income) if present."""
    return df.drop(REDUNDANT_COLUMN) if REDUNDANT_COLUMN in df.columns else df
