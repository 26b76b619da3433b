"""The historical load: flat extract -> cities, customers, credit_bureau, loans.

Steps: drop identical copies, clean outliers, impute medians, check
invariants, date the loans, split, type, check every table rule per row,
quarantine failing rows and conflicting clients with their reasons, key the
tables, and publish the four tables together behind a completion marker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.joins import broadcast_if_small
from loanlens.functions.ordering import ordered_positions
from loanlens.operators import clean, normalize, validate
from loanlens.plans.publish import refuse_existing, write_tables
from loanlens.session import cut_lineage

SOURCE_COLUMNS = ("source_file", "source_row")


def first_position(flat: DataFrame) -> DataFrame:
    """Identical rows once: rows equal in every column but their workbook position
    collapse to the first position (by source_file, then source_row)."""
    content = [c for c in flat.columns if c not in SOURCE_COLUMNS]
    first = flat.groupBy(*content).agg(F.min(F.struct(*SOURCE_COLUMNS)).alias("__pos"))
    return first.select(*[F.col(f"__pos.{c}").alias(c) if c in SOURCE_COLUMNS else F.col(c) for c in flat.columns])


def conflicting_clients(rows: DataFrame) -> DataFrame:
    """Clients with several rows, where rows that differ only in their workbook position are already one."""
    return rows.groupBy("client_ID").agg(F.count(F.lit(1)).alias("n_versions")).where("n_versions > 1").select("client_ID")


def _typed_row(dated: DataFrame, load_time: dt.datetime) -> DataFrame:
    """The dated flat row plus the typed columns each table would store, prefixed per table."""
    created = F.lit(load_time).cast("timestamp_ntz")
    cust = normalize.CUSTOMER_FRAME
    bur = normalize.BUREAU_FRAME
    loans = {c: ("client_ID" if c == "client_id" else c) for c in normalize.LOANS_FRAME_COLUMNS}
    cols = {}
    for dst, src in cust.items():
        t = normalize.CUSTOMER_TYPES.get(dst)
        cols[f"c__{dst}"] = normalize._conform(src, t) if t else F.col(src)
    cols["c__created_at"] = created
    for dst, src in bur.items():
        t = normalize.BUREAU_TYPES.get(dst)
        cols[f"b__{dst}"] = normalize._conform(src, t) if t else F.col(src)
    loan_types = {f.name: f.dataType.simpleString() for f in normalize.LOANS.fields}
    for dst, src in loans.items():
        t = loan_types[dst]
        cols[f"l__{dst}"] = normalize._conform(src, t) if (t == "smallint" or t.startswith("decimal")) else F.col(src)
    cols["l__created_at"] = created
    cols["l__loan_id"] = F.lit(0).cast("bigint")
    return dated.withColumns(cols)


def _violations(d: DataFrame) -> F.Column:
    checks = []
    for prefix, table in (("c__", "customers"), ("b__", "credit_bureau"), ("l__", "loans")):
        for name, ok in validate.table_rules(table, lambda c, p=prefix: F.col(f"{p}{c}")).items():
            checks.append(F.when(~ok, F.lit(f"{table}.{name}")))
    for name, ok in validate.table_rules("cities", lambda c: F.col(c) if c in ("country", "state", "city")
                                         else F.lit(0)).items():
        checks.append(F.when(~ok, F.lit(f"cities.{name}")))
    typed_source = {
        **{f"c__{k}": v for k, v in normalize.CUSTOMER_FRAME.items() if k in normalize.CUSTOMER_TYPES},
        **{f"b__{k}": v for k, v in normalize.BUREAU_FRAME.items() if k in normalize.BUREAU_TYPES},
    }
    for typed, src in typed_source.items():
        checks.append(F.when(F.col(src).isNotNull() & F.col(typed).isNull(), F.lit(f"{typed[3:]}_type")))
    return F.array_sort(F.array_compact(F.array(*checks)))


def run_historical_load(flat: DataFrame, folder: str, as_of: dt.date = clean.DEFAULT_AS_OF,
                        months_back: int = 24, seed: int = 42, load_time: dt.datetime | None = None) -> dict[str, str]:
    """Run the load and publish the four tables (and the quarantine) under ``folder``."""
    spark = flat.sparkSession
    refuse_existing(spark, folder)
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)

    rows = cut_lineage(first_position(flat))
    imputed = clean.check_invariants(clean.impute_median(clean.clean_outliers(rows)))
    dated = clean.backfill_loan_dates(imputed, months_back, as_of, seed)

    conflicts = conflicting_clients(rows).withColumn("__conflict", F.lit(True))
    d = _typed_row(dated, load_time).join(conflicts, "client_ID", "left")
    reasons = F.when(F.col("__conflict"), F.array_union(F.array(F.lit("client_ID_conflict")), _violations(d))) \
        .otherwise(_violations(d))
    d = d.withColumn("__reasons", reasons)
    d = cut_lineage(d)

    quarantine = d.where(F.size("__reasons") > 0).select(*flat.columns, F.col("__reasons").alias("failed_rules"))
    ok = d.where(F.size("__reasons") == 0)

    cities = normalize.dedupe_cities(ok)
    cities = ordered_positions(cities, normalize.CITY_KEY).select(
        (F.col("position") + 1).cast("bigint").alias("city_id"), *normalize.CITY_KEY,
        F.round("latitude", 6).cast("decimal(9,6)").alias("latitude"),
        F.round("longitude", 6).cast("decimal(9,6)").alias("longitude"),
    )
    cust_cols = [c for c in normalize.CUSTOMER_FRAME if c not in normalize.CITY_KEY]
    customers = ok.select(*[F.col(f"c__{c}").alias(c) for c in cust_cols], *normalize.CITY_KEY,
                          F.col("c__created_at").alias("created_at")).dropDuplicates(["client_id"])
    customers = customers.join(broadcast_if_small(cities.select("city_id", *normalize.CITY_KEY)),
                               normalize.CITY_KEY, "left")
    customers = customers.select("client_id", "age", "income", "home_ownership", "emp_length", "gender",
                                 "marital_status", "education_level", "employment_type", "city_id", "created_at")
    bureau = ok.select(*[F.col(f"b__{c}").alias(c) for c in normalize.BUREAU_FRAME]).dropDuplicates(["client_id"])
    loan_cols = [f.name for f in normalize.LOANS.fields]
    loans = ok.select(*[F.col(f"l__{c}").alias(c) for c in loan_cols if c != "loan_id"])
    loans = ordered_positions(loans, ["application_ref"]).withColumn(
        "loan_id", (F.col("position") + 1).cast("bigint")).select(*loan_cols)

    tables = {"cities": cities, "customers": customers, "credit_bureau": bureau, "loans": loans, "quarantine": quarantine}
    return write_tables(tables, folder)
