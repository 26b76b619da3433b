"""Normalisation of the flat extract into cities, customers, credit_bureau and loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.joins import broadcast_if_small
from loanlens.functions.ordering import attach_row, ordered_positions
from loanlens.schema import LOANS

CITY_KEY = ["country", "state", "city"]

LOANS_FRAME_COLUMNS = [
    "client_id", "loan_intent", "loan_grade", "loan_amnt", "loan_int_rate", "loan_term_months", "loan_status",
    "loan_percent_income", "other_debt", "debt_to_income_ratio", "loan_date", "data_source", "application_ref",
]
CUSTOMER_FRAME = {
    "client_id": "client_ID", "age": "person_age", "income": "person_income",
    "home_ownership": "person_home_ownership", "emp_length": "person_emp_length", "gender": "gender",
    "marital_status": "marital_status", "education_level": "education_level",
    "employment_type": "employment_type", "country": "country", "state": "state", "city": "city",
}
BUREAU_FRAME = {
    "client_id": "client_ID", "default_on_file": "cb_person_default_on_file",
    "cred_hist_length": "cb_person_cred_hist_length", "open_accounts": "open_accounts",
    "credit_utilization_ratio": "credit_utilization_ratio", "past_delinquencies": "past_delinquencies",
}
CUSTOMER_TYPES = {
    "age": "smallint", "income": "decimal(14,2)", "emp_length": "decimal(5,2)",
}
BUREAU_TYPES = {
    "cred_hist_length": "smallint", "open_accounts": "smallint", "credit_utilization_ratio": "decimal(5,4)",
    "past_delinquencies": "smallint",
}


def dedupe_cities(flat: DataFrame) -> DataFrame:
    """One row per exact (country, state, city) with the coordinates of its first
    row by (source_file, source_row). An aggregate, so copies do not matter."""
    first = flat.groupBy(*CITY_KEY).agg(
        F.min_by(F.struct(F.col("city_latitude").alias("latitude"), F.col("city_longitude").alias("longitude")),
                 F.struct("source_file", "source_row")).alias("c")
    )
    return first.select(*CITY_KEY, F.col("c.latitude").cast("double").alias("latitude"),
                        F.col("c.longitude").cast("double").alias("longitude"))


def split_tables(dated: DataFrame) -> dict[str, DataFrame]:
    """Rename and project dated flat rows into the four table frames. Only cities are deduplicated."""
    loans = dated.select(F.col("client_ID").alias("client_id"), *LOANS_FRAME_COLUMNS[1:])
    customers = dated.select(*[F.col(src).alias(dst) for dst, src in CUSTOMER_FRAME.items()])
    bureau = dated.select(*[F.col(src).alias(dst) for dst, src in BUREAU_FRAME.items()])
    return {"loans": loans, "customers": customers, "credit_bureau": bureau, "cities": dedupe_cities(dated)}


def _conform(col: str, dtype: str) -> F.Column:
    """Round half away from zero to the target scale, then cast; NULL if it does not fit."""
    scale = int(dtype.split(",")[1].rstrip(")")) if dtype.startswith("decimal") else 0
    return F.round(F.col(col).cast("double"), scale).try_cast(dtype)


def conform_loans(loans_frame: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Cast the loans frame to the loans table's types and fill defaults.

    A value its type cannot hold becomes NULL and its column is listed in
    ``failed`` (sorted). A NULL data_source becomes 'historical'; created_at is
    the load time.
    """
    types = {f.name: f.dataType.simpleString() for f in LOANS.fields}
    targets = [c for c in LOANS_FRAME_COLUMNS if types[c] in ("smallint",) or types[c].startswith("decimal")]
    created = F.lit(load_time).cast("timestamp_ntz") if load_time else F.current_timestamp().cast("timestamp_ntz")
    d = loans_frame.withColumns({f"__conf_{c}": _conform(c, types[c]) for c in targets})
    failed = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & F.col(f"__conf_{c}").isNull(), F.lit(c)) for c in sorted(targets)
    ]))
    d = d.withColumn("failed", failed).withColumns({c: F.col(f"__conf_{c}") for c in targets})
    d = d.withColumns({
        "data_source": F.coalesce(F.col("data_source"), F.lit("historical")),
        "created_at": created,
    })
    order = [c for c in [f.name for f in LOANS.fields] if c != "loan_id"]
    return d.select(*order, "failed")


def assign_city_ids(existing: DataFrame, derived: DataFrame) -> DataFrame:
    """Existing cities keep id and coordinates; new ones get the current maximum id
    plus their rank among new cities by (country, state, city)."""
    existing = existing.select("city_id", *CITY_KEY, "latitude", "longitude")
    new = derived.join(existing.select(*CITY_KEY), CITY_KEY, "left_anti")
    top = existing.agg(F.coalesce(F.max("city_id"), F.lit(0)).alias("__max"))
    ranked = attach_row(ordered_positions(new, CITY_KEY), top)
    added = ranked.select(
        (F.col("__max") + F.col("position") + 1).cast("bigint").alias("city_id"), *CITY_KEY,
        F.round("latitude", 6).cast("decimal(9,6)").alias("latitude"),
        F.round("longitude", 6).cast("decimal(9,6)").alias("longitude"),
    )
    return existing.unionByName(added)


def resolve_city_id(flat: DataFrame, cities: DataFrame) -> DataFrame:
    """client_ID and the id of the city with exactly equal country, state and city (NULL if none)."""
    dim = broadcast_if_small(cities.select("city_id", *CITY_KEY))
    return flat.join(dim, CITY_KEY, "left").select("client_ID", "city_id")
