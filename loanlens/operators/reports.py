"""Portfolio reports: segment summaries, monthly volume and headline figures.

All are grouped aggregations with map-side partial aggregation; money is
summed as decimals so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.joins import broadcast_if_small
from loanlens.operators.views import current_customers, historical_book


def _measures():
    return [
        F.avg(F.col("loan_status").cast("double")).alias("default_rate"),
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("loan_amnt").cast("decimal(24,2)").alias("total_disbursed"),
    ]


def grade_summary(features: DataFrame) -> DataFrame:
    """Default rate, loan count and amount disbursed per grade (NULL grade its own row)."""
    return features.groupBy("loan_grade").agg(*_measures()).orderBy("loan_grade")


def country_summary(features: DataFrame) -> DataFrame:
    """Default rate, loan count and amount disbursed per borrower country."""
    return features.groupBy("country").agg(*_measures()).orderBy("country")


def monthly_disbursement(loans: DataFrame) -> DataFrame:
    """Amount, count and first/last loan date per calendar month and data source, over every stored loan."""
    return (
        loans.groupBy(F.trunc("loan_date", "month").alias("month"), "data_source")
        .agg(
            F.sum("loan_amnt").cast("decimal(24,2)").alias("total_disbursed"),
            F.count(F.lit(1)).alias("n_loans"),
            F.min("loan_date").alias("first_day"),
            F.max("loan_date").alias("last_day"),
        )
        .orderBy("month", "data_source")
    )


def vintage_default_rates(book: DataFrame) -> DataFrame:
    """Per origination month and grade: loans, labelled loans, defaults, their
    rate and the amount lent, plus the grade's running default rate over every
    month up to this one (a vintage curve).

    The loans are first reduced to one row per (month, grade), so the running
    totals run over a calendar's worth of rows per grade, never over loans.
    """
    per = book.groupBy(F.trunc("loan_date", "month").alias("month"), "loan_grade").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count("loan_status").alias("n_labelled"),
        F.coalesce(F.sum(F.col("loan_status").cast("bigint")), F.lit(0)).cast("bigint").alias("n_defaults"),
        F.sum("loan_amnt").cast("decimal(24,2)").alias("total_disbursed"),
    )
    upto = Window.partitionBy("loan_grade").orderBy(F.asc_nulls_first("month")).rowsBetween(
        Window.unboundedPreceding, 0)
    cum_def, cum_lab = F.sum("n_defaults").over(upto), F.sum("n_labelled").over(upto)
    return per.select(
        "month", "loan_grade", "n_loans", "n_labelled", "n_defaults",
        F.when(F.col("n_labelled") > 0, F.col("n_defaults") / F.col("n_labelled")).alias("default_rate"),
        "total_disbursed",
        F.when(cum_lab > 0, cum_def / cum_lab).alias("cum_default_rate"),
    ).orderBy("loan_grade", "month")


def historical_city_rows(loans: DataFrame, customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Historical loans with their borrower's city; loans whose client or city is unknown are dropped."""
    book = historical_book(loans).select("client_id", "loan_status", "loan_amnt")
    cust = current_customers(customers).select("client_id", "city_id")
    city = broadcast_if_small(cities.select("city_id", "city", "country", "latitude", "longitude"))
    return book.join(cust, "client_id").join(city, "city_id")


def city_summary(city_rows: DataFrame) -> DataFrame:
    """Loan count, default rate and amount per city of historical borrowers.

    Grouped by city, country and coordinates (state is not part of the key).
    """
    return (
        city_rows.groupBy(
            "city", "country",
            F.col("latitude").cast("double").alias("latitude"),
            F.col("longitude").cast("double").alias("longitude"),
        )
        .agg(
            F.avg(F.col("loan_status").cast("double")).alias("default_rate"),
            F.count(F.lit(1)).alias("n_loans"),
            F.sum("loan_amnt").cast("decimal(24,2)").alias("total_disbursed"),
        )
        .orderBy(F.desc("n_loans"), "city", "country")
    )


def portfolio_kpis(grades: DataFrame, monthly: DataFrame) -> DataFrame:
    """Headline figures: historical loans, amount, count-weighted default rate, daily rows."""
    g = grades.agg(
        F.sum("n_loans").cast("bigint").alias("n_historical"),
        F.sum("total_disbursed").cast("decimal(24,2)").alias("total_disbursed"),
        F.try_divide(F.sum(F.col("default_rate") * F.col("n_loans")), F.sum("n_loans")).alias("default_rate"),
    )
    m = monthly.agg(
        F.coalesce(F.sum(F.when(F.col("data_source") == "synthetic_daily", F.col("n_loans"))), F.lit(0))
        .cast("bigint").alias("n_daily")
    )
    return g.join(F.broadcast(m))


def partial_months(monthly: DataFrame) -> DataFrame:
    """Flag the first and last historical month unless it runs from the 1st to month end."""
    hist = monthly.where(F.col("data_source") == "historical").select("month", "first_day", "last_day")
    bounds = hist.agg(F.min("month").alias("__lo"), F.max("month").alias("__hi"))
    edge = (F.col("month") == F.col("__lo")) | (F.col("month") == F.col("__hi"))
    full = (F.dayofmonth("first_day") == 1) & (F.col("last_day") == F.last_day("last_day"))
    return (
        hist.join(F.broadcast(bounds))
        .select("month", "first_day", "last_day", (edge & ~full).alias("is_partial"))
        .orderBy("month")
    )


def segment_rate_spread(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Lowest, highest and spread (in percentage points) of default rates by country and by city."""
    def spread(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("segment"),
            F.min("default_rate").alias("min_rate"),
            F.max("default_rate").alias("max_rate"),
            ((F.max("default_rate") - F.min("default_rate")) * 100).alias("spread_pp"),
        )
    return spread(countries, "country").unionByName(spread(cities, "city"))


def portfolio_dashboard(features: DataFrame, city_rows: DataFrame) -> DataFrame:
    """The grade, country and city segment reports stacked into one table."""
    cols = ["report", "segment", "n_loans", "total_disbursed", "default_rate"]
    grades = grade_summary(features).select(F.lit("grade").alias("report"), F.col("loan_grade").alias("segment"), *cols[2:])
    countries = country_summary(features).select(F.lit("country").alias("report"), F.col("country").alias("segment"), *cols[2:])
    city = city_rows.groupBy("city").agg(*_measures()).select(F.lit("city").alias("report"), F.col("city").alias("segment"), *cols[2:])
    return grades.unionByName(countries).unionByName(city)
