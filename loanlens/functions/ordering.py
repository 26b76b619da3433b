"""Distributed prefix sums and exact quantiles.

Ranks, ROC curves, exact medians and positional blocks all need "how many
rows come before this one". A window ordered over a whole group puts the group
in one task, which fails when a group holds a large share of the data. Here
the rows are first dealt into ranges of the group and the order column, totals
per range give each range its starting offset, and the running total inside a
range is a window over that range only. Every step is a partitioned
aggregation or a window over one range, and a larger cluster gets more ranges.

Callers pre-aggregate to one row per distinct order value where values repeat,
so a single hot value is one row, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.joins import join_null_safe, small_side


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row frame (a global aggregate) to every row.

    The right side is one row by construction, so broadcasting it is bounded.
    """
    return df.join(F.broadcast(one_row))


def _ranges(df: DataFrame, *order, n_parts: int | None = None) -> DataFrame:
    """``df`` dealt into ranges of ``order``, written once so that each row keeps its range number ``__part``."""
    from loanlens.session import cut_lineage

    n_parts = n_parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n_parts, *order).withColumn("__part", F.spark_partition_id()))


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``by`` group whose
    order value is at or before this row's (ties included).

    ``order_col`` may have any orderable type and is compared in it. The rows
    are dealt into as many ranges as the session has shuffle partitions, each
    holding a like share of all groups' rows.
    """
    by = list(by)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    d = _ranges(df, *by, order)
    totals = d.groupBy(*by, "__part").agg(*[F.sum(c).alias(f"__rt_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*(by or [F.lit(0)])).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "__part", *[F.coalesce(F.sum(f"__rt_t_{c}").over(before), F.lit(0)).alias(f"__rt_o_{c}") for c in sum_cols]
    )
    d = join_null_safe(d, small_side(offsets), [*by, "__part"], "inner")
    upto = Window.partitionBy(*by, "__part").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"{prefix}{c}": F.col(f"__rt_o_{c}") + F.sum(c).over(upto) for c in sum_cols})
    return d.drop("__part", *[f"__rt_o_{c}" for c in sum_cols])


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, non-NULL value) with its count ``n``."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("n"))


def exact_percentiles(
    df: DataFrame, value_col: str, probs: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolated percentiles, exactly as a sorted array would give.

    For n non-NULL values v(0) <= ... <= v(n-1) and h = p * (n - 1), the
    result is v(floor h) + (h - floor h) * (v(ceil h) - v(floor h)).
    Returns columns ``by..., p, value`` (double); groups without values are absent.
    """
    by = list(by)
    vc = value_counts(df, value_col, by).withColumn("__v", F.col(value_col).cast("double"))
    vc = running_totals(vc, "__v", ["n"], by)
    totals = vc.groupBy(*by).agg(F.sum("n").alias("__N"))
    vc = join_null_safe(vc, small_side(totals), by, "inner") if by else attach_row(vc, totals)
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    x = vc.select(*by, "__v", "n", "cum_n", "__N", F.explode(probs_arr).alias("p"))
    h = F.col("p") * (F.col("__N") - 1)
    start, end = F.col("cum_n") - F.col("n"), F.col("cum_n") - 1
    x = x.withColumns({"__h": h, "__lo": F.floor(h), "__hi": F.ceil(h)})
    agg = x.groupBy(*by, "p").agg(
        F.first("__h").alias("__h"),
        F.max(F.when((F.col("__lo") >= start) & (F.col("__lo") <= end), F.col("__v"))).alias("__vlo"),
        F.max(F.when((F.col("__hi") >= start) & (F.col("__hi") <= end), F.col("__v"))).alias("__vhi"),
    )
    frac = F.col("__h") - F.floor(F.col("__h"))
    return agg.select(*by, "p", (F.col("__vlo") + frac * (F.col("__vhi") - F.col("__vlo"))).alias("value"))


def exact_median_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding each column's exact interpolated median over its non-NULL
    values (NULL for a column without values). One pass over an unpivot."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in cols])).alias("kv")
    ).select("kv.column", "kv.v")
    med = exact_percentiles(long, "v", [0.5], by=["column"])
    return med.agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(c) for c in cols])


def row_positions(df: DataFrame, order_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: 0-based rank of each row by ``order_col`` within ``by``.

    ``order_col`` must be unique within a group (a key such as ``loan_id``).
    """
    d = df.withColumn("__one", F.lit(1))
    d = running_totals(d, order_col, ["__one"], by)
    return d.withColumn("position", F.col("cum___one") - 1).drop("__one", "cum___one")


def ordered_positions(df: DataFrame, order_cols: Sequence[str], n_parts: int | None = None) -> DataFrame:
    """Add ``position``: 0-based rank of each row by ``order_cols`` (any orderable
    types, unique per row), computed without a single-task sort.

    Rows are range-partitioned on the order, the partitioned frame is
    checkpointed to shared storage so partition numbers stay fixed, row counts
    per partition give offsets, and a window inside each partition numbers the rows.
    """
    ranged = _ranges(df, *order_cols, n_parts=n_parts)
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(*order_cols)) - 1
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn("position", F.col("__off") + within)
        .drop("__part", "__off")
    )
