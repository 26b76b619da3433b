"""Synthetic loan applications drawn from the historical profile.

Randomness comes from hashing (seed, stream, row number), so a draw depends
only on the seed and the row number, not on partitioning or task order, and
any n is generated in parallel from ``spark.range(n)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.ordering import attach_row, row_positions
from loanlens.operators.profile import PROFILE_COLUMNS

_SCALE = float(2 ** 52)
ROUNDING = {"loan_amnt": 2, "loan_int_rate": 2, "other_debt": 2, "loan_percent_income": 4, "debt_to_income_ratio": 4}
FLOORS = {"loan_amnt": 1.0}
CATEGORY_COLUMNS = ("loan_intent", "loan_grade", "loan_term_months")


def uniform(seed: int, stream: str, i: Column) -> Column:
    """A uniform draw in (0, 1) from the hash of (seed, stream, i)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), i)
    return (F.pmod(h, F.lit(2 ** 52)).cast("double") + 0.5) / _SCALE


def normal(seed: int, stream: str, i: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two hash uniforms."""
    u1, u2 = uniform(seed, stream + ":1", i), uniform(seed, stream + ":2", i)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def category_table(hist: DataFrame, col: str) -> DataFrame:
    """One row: the column's non-NULL values with their cumulative share intervals."""
    counts = hist.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per distinct category value: a small table by nature.
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("v", F.sum("n").over(w).alias("cum"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("tot"))
    return cum.agg(F.array_sort(F.collect_list(F.struct((F.col("cum") / F.col("tot")).alias("hi"), "v"))).alias(f"__cat_{col}"))


def pick(table_col: str, u: Column) -> Column:
    """The first value whose cumulative share exceeds u."""
    return F.element_at(F.filter(F.col(table_col), lambda e: e["hi"] > u), 1)["v"]


def sample_from_profile(loans: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n synthetic applications: clients drawn with replacement (weighted by their
    historical loan count), normal numerics from the historical mean and sample
    deviation (floored, rounded half to even), categories by historical share."""
    hist = loans.where(F.col("data_source") == "historical")
    spark = loans.sparkSession
    indexed = row_positions(hist.select("loan_id", "client_id"), "loan_id").select("position", "client_id")
    size = hist.agg(F.count(F.lit(1)).alias("__H"))
    stats = hist.agg(*[
        F.struct(F.avg(F.col(c).cast("double")).alias("m"), F.stddev_samp(F.col(c).cast("double")).alias("s")).alias(f"__st_{c}")
        for c in PROFILE_COLUMNS
    ])
    cats = None
    for c in CATEGORY_COLUMNS:
        t = category_table(hist, c)
        cats = t if cats is None else cats.join(F.broadcast(t))
    base = attach_row(attach_row(attach_row(spark.range(n), size), stats), cats)
    i = F.col("id")
    cols = {"__pos": F.floor(uniform(seed, "client", i) * F.col("__H")).cast("bigint")}
    for c in PROFILE_COLUMNS:
        draw = F.col(f"__st_{c}.m") + F.coalesce(F.col(f"__st_{c}.s"), F.lit(0.0)) * normal(seed, c, i)
        cols[c] = F.bround(F.greatest(draw, F.lit(FLOORS.get(c, 0.0))), ROUNDING[c])
    for c in CATEGORY_COLUMNS:
        cols[c] = pick(f"__cat_{c}", uniform(seed, c, i))
    drawn = base.withColumns(cols)
    out = drawn.join(indexed, drawn["__pos"] == indexed["position"])
    return out.select(
        "client_id", *PROFILE_COLUMNS, "loan_intent", "loan_grade",
        F.col("loan_term_months").cast("int").alias("loan_term_months"),
    )
