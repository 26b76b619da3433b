"""The modelling view and the dashboard's window columns.

``ml_features`` joins historical loans to the current customer profile, the
client's bureau record and the city's country. The three dashboard columns
are computed as grouped aggregates joined back to the rows instead of
windows over a whole grade or country: a window partitioned by one of three
countries runs as three tasks however large the table, while an aggregate is
combined map-side and its few result rows are measured and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.joins import broadcast_if_small, join_null_safe, small_side
from loanlens.functions.ordering import running_totals
from loanlens.schema import ML_FEATURE_COLUMNS

LOAN_VIEW_COLUMNS = [
    "loan_id", "client_id", "loan_intent", "loan_grade", "loan_amnt", "loan_int_rate",
    "loan_percent_income", "debt_to_income_ratio", "loan_status", "loan_term_months", "other_debt",
]
CUSTOMER_VIEW_COLUMNS = [
    "age", "income", "home_ownership", "emp_length", "gender", "marital_status", "education_level",
    "employment_type",
]
BUREAU_VIEW_COLUMNS = [
    "default_on_file", "cred_hist_length", "credit_utilization_ratio", "past_delinquencies", "open_accounts",
]


def latest_by(df: DataFrame, key: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (NULL lowest).

    A ``max_by`` aggregate rather than a ranked window: it is combined
    map-side, so a key with a huge number of versions never lands whole in one task.
    """
    cols = [c for c in (cols or df.columns) if c not in key]
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("__row")
    )
    return picked.select(*key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def first_by(df: DataFrame, key: list[str], order: list[str], cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    cols = [c for c in (cols or df.columns) if c not in key]
    picked = df.groupBy(*key).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("__row"))
    return picked.select(*key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def historical_book(loans: DataFrame) -> DataFrame:
    """Historical loans, one per application_ref (the smallest loan_id wins a reload)."""
    hist = loans.where(F.col("data_source") == "historical")
    return first_by(hist, ["application_ref"], ["loan_id"])


def current_customers(customers: DataFrame) -> DataFrame:
    """Each client's latest profile by created_at."""
    return latest_by(customers, ["client_id"], ["created_at"])


def ml_features(loans: DataFrame, customers: DataFrame, bureau: DataFrame, cities: DataFrame,
                columns: list[str] | None = None) -> DataFrame:
    """The 25-column modelling table of historical loans.

    Loans without a customer or bureau row are dropped; a missing or unknown
    city gives a NULL country. ``columns`` narrows the view to what a job
    reads: columns are chosen before the de-duplicating aggregates, whose
    row structs Catalyst cannot prune afterwards, so only those columns are
    read from storage.
    """
    out = [c for c in ML_FEATURE_COLUMNS if columns is None or c in columns]
    loan_cols = ["loan_id", "client_id"] + [c for c in LOAN_VIEW_COLUMNS[2:] if c in out]
    hist = loans.where(F.col("data_source") == "historical").select("application_ref", *loan_cols)
    book = first_by(hist, ["application_ref"], ["loan_id"]).select(*loan_cols)
    return join_profiles(book, customers, bureau, cities, out, "inner").select(*out)


def pending_loans(loans: DataFrame, customers: DataFrame, bureau: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily loans without an outcome, with the same client values as the modelling table, NULL where a client has none."""
    pending = loans.where((F.col("data_source") == "synthetic_daily") & F.col("loan_status").isNull())
    pending = pending.select("application_ref", *LOAN_VIEW_COLUMNS)
    return join_profiles(pending, customers, bureau, cities, ML_FEATURE_COLUMNS, "left").select("application_ref", *ML_FEATURE_COLUMNS)


def join_profiles(book: DataFrame, customers: DataFrame, bureau: DataFrame, cities: DataFrame, out: list[str], how: str) -> DataFrame:
    """Loans with those ``out`` columns that come from their client's current profile, bureau record and city."""
    cust_cols = [c for c in CUSTOMER_VIEW_COLUMNS if c in out] + ["city_id"]
    bur_cols = [c for c in BUREAU_VIEW_COLUMNS if c in out]
    cust = latest_by(customers.select("client_id", "created_at", *dict.fromkeys(cust_cols)),
                     ["client_id"], ["created_at"]).select("client_id", *dict.fromkeys(cust_cols))
    order = ["cred_hist_length", "past_delinquencies", "open_accounts", "credit_utilization_ratio", "default_on_file"]
    bur = latest_by(bureau.select("client_id", *order), ["client_id"], order).select("client_id", *bur_cols)
    joined = book.join(cust, "client_id", how).join(bur, "client_id", how)
    if "country" in out:
        city = broadcast_if_small(cities.select("city_id", "country"))
        joined = joined.join(city, "city_id", "left")
    return joined


def with_age_bucket_mean(features: DataFrame) -> DataFrame:
    """Add the mean loan amount of the row's decade of age (NULL ages together)."""
    f = features.withColumn("__age_bucket", F.expr("age div 10"))
    means = f.groupBy("__age_bucket").agg(
        F.avg(F.col("loan_amnt").cast("double")).alias("avg_loan_amnt_by_age_bucket")
    )
    return join_null_safe(f, small_side(means), ["__age_bucket"], "inner").drop("__age_bucket")


def with_grade_default_rate(features: DataFrame) -> DataFrame:
    """Add the mean label of the row's grade. Holds the target: never a model input."""
    rates = features.groupBy("loan_grade").agg(
        F.avg(F.col("loan_status").cast("double")).alias("default_rate_by_grade")
    )
    return join_null_safe(features, small_side(rates), ["loan_grade"], "inner")


def with_util_rank(features: DataFrame) -> DataFrame:
    """Add the rank by utilisation, highest first and NULL first, within the country.

    Rank = 1 + rows of the country strictly before it. Rows are first counted
    per (country, utilisation) value, so the ranking runs over distinct values
    (at most 10,001 per country at four decimals) with a distributed prefix
    sum and is joined back.
    """
    counts = features.groupBy("country", "credit_utilization_ratio").agg(F.count(F.lit(1)).alias("n"))
    nulls = counts.where(F.col("credit_utilization_ratio").isNull()).select("country", F.col("n").alias("n_null"))
    valued = counts.where(F.col("credit_utilization_ratio").isNotNull())
    ranked = running_totals(valued, "credit_utilization_ratio", ["n"], by=["country"], descending=True)
    ranked = join_null_safe(ranked, nulls, ["country"], "left").select(
        "country", "credit_utilization_ratio",
        (1 + F.coalesce(F.col("n_null"), F.lit(0)) + F.col("cum_n") - F.col("n")).cast("bigint").alias("util_rank_in_country"),
    )
    null_ranks = nulls.select(
        "country",
        F.lit(None).cast("decimal(5,4)").alias("credit_utilization_ratio"),
        F.lit(1).cast("bigint").alias("util_rank_in_country"),
    )
    ranks = small_side(ranked.unionByName(null_ranks))
    return join_null_safe(features, ranks, ["country", "credit_utilization_ratio"], "inner")


def avg_loan_amnt_by_age_bucket(features: DataFrame) -> DataFrame:
    """loan_id and the mean loan amount of its decade of age."""
    return with_age_bucket_mean(features.select("loan_id", "age", "loan_amnt")).select(
        "loan_id", "avg_loan_amnt_by_age_bucket"
    )


def default_rate_by_grade(features: DataFrame) -> DataFrame:
    """loan_id and the default rate of its grade."""
    return with_grade_default_rate(features.select("loan_id", "loan_grade", "loan_status")).select(
        "loan_id", "default_rate_by_grade"
    )


def util_rank_in_country(features: DataFrame) -> DataFrame:
    """loan_id and its utilisation rank within its country."""
    return with_util_rank(features.select("loan_id", "country", "credit_utilization_ratio")).select(
        "loan_id", "util_rank_in_country"
    )


def dashboard_aggregates(features: DataFrame) -> DataFrame:
    """The modelling table plus the three dashboard columns, attached in one chain.

    The table feeds four branches (three aggregates and the rows they are
    joined back to), so it is materialised once instead of rebuilt per branch.
    """
    from loanlens.session import cut_lineage

    out = with_util_rank(with_grade_default_rate(with_age_bucket_mean(cut_lineage(features))))
    return out.select(*ML_FEATURE_COLUMNS, "avg_loan_amnt_by_age_bucket", "default_rate_by_grade", "util_rank_in_country")
