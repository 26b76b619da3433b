"""Checks of running jobs: ingest completeness, input drift and equal treatment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.joins import join_null_safe, small_side
from loanlens.functions.ordering import running_totals, value_counts
from loanlens.operators.ingest import SAMPLING_COLUMNS, stamp_pending, winners

#: Bins of a number: ranges between tenths of the old values.
BINS = 10
#: A bin's share counts as at least this much, so that an empty one has a logarithm.
LEAST_SHARE = 0.0001


def reconcile_ingest(applications: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare the application feed with the daily loans, day by day.

    Per day: distinct applications and references fed; references that no loan
    holds; references held by a loan that differs from the latest application
    in a supplied value, two NULLs being equal; and daily loans that were never
    fed, under their own date.
    """
    fed = stamp_pending(applications.dropDuplicates(["seq"]))
    per_day = fed.groupBy(F.col("loan_date").alias("day")).agg(
        F.count("*").alias("n_applications"), F.count_distinct("application_ref").alias("n_refs")
    )
    latest = winners(fed).select("application_ref", F.col("loan_date").alias("fed_day"), F.struct(*SAMPLING_COLUMNS).alias("fed"))
    held = loans.select("application_ref", "loan_date", "data_source", F.struct(*SAMPLING_COLUMNS).alias("held"))
    both = latest.join(held, "application_ref", "full_outer")
    differs = ~F.col("fed").eqNullSafe(F.col("held"))
    is_fed, is_held = F.col("fed").isNotNull(), F.col("held").isNotNull()
    refs = both.where(~is_fed | ~is_held | differs).groupBy("application_ref", F.coalesce("fed_day", "loan_date").alias("day")).agg(
        F.max((is_fed & ~is_held).cast("int")).alias("missing"),
        F.max((is_fed & is_held & differs).cast("int")).alias("stale"),
        F.count_if(~is_fed & (F.col("data_source") == "synthetic_daily")).alias("unfed"),
    )
    faults = refs.groupBy("day").agg(F.sum("missing").alias("n_missing"), F.sum("stale").alias("n_stale"), F.sum("unfed").alias("n_unfed"))
    counts = ["n_applications", "n_refs", "n_missing", "n_stale", "n_unfed"]
    days = per_day.unionByName(faults, allowMissingColumns=True).groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return days.where("n_applications > 0 or n_unfed > 0")


def decile_cuts(rows: DataFrame, numeric: Sequence[str]) -> dict[str, dict]:
    """Per column its bounds and its distinct cut points, each the smallest value with a tenth more of the values at or below it."""
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), value(c).alias("value")) for c in numeric])
    counted = running_totals(value_counts(rows.select(F.explode(pairs).alias("p")).select("p.*"), "value", ["field"]), "value", ["n"], ["field"])
    whole = small_side(counted.groupBy("field").agg(F.sum("n").alias("whole")))
    cut = lambda k: F.min(F.when(F.col("cum_n") * BINS >= F.col("whole") * k, F.col("value")))
    table = counted.join(whole, "field").groupBy("field").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.array_distinct(F.array(*[cut(k) for k in range(1, BINS)])).alias("cuts")
    )
    return {r["field"]: r.asDict() for r in table.collect()}  # one row for each column


def count_below(cuts: Column, value: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: cut < value))


def input_drift(old: DataFrame, new: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Population stability index of every field of ``new`` against ``old``, and shares of missing and unseen values.

    Numbers are binned between the tenths of the old values, texts by value; a
    missing value is a bin of its own, and NaN counts as missing. A number is
    unseen outside the old bounds, a text if no old row has it.
    """
    cuts = decile_cuts(old, numeric)

    def binned(rows: DataFrame, is_new: bool) -> DataFrame:
        cells = []
        for c in numeric:
            known = cuts.get(c, {"low": None, "high": None, "cuts": []})
            value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
            place = count_below(F.lit(known["cuts"]).cast("array<double>"), value).cast("string")
            low, high = (F.lit(known[k]).cast("double") for k in ("low", "high"))
            outside = value.isNotNull() & ~F.coalesce(value.between(low, high), F.lit(False))
            cells.append(F.struct(F.lit(c).alias("field"), F.lit("numeric").alias("kind"), F.when(value.isNotNull(), place).alias("bin"), outside.alias("outside")))
        for c in categorical:
            cells.append(F.struct(F.lit(c).alias("field"), F.lit("categorical").alias("kind"), F.col(c).cast("string").alias("bin"), F.lit(False).alias("outside")))
        counted = rows.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell.field", "cell.kind", "cell.bin")
        n, none = F.count("*"), F.lit(0).cast("bigint")
        return counted.agg((none if is_new else n).alias("old"), (n if is_new else none).alias("new"), (F.count_if("cell.outside") if is_new else none).alias("outside"))

    sums = [F.sum(c).alias(c) for c in ("old", "new", "outside")]
    bins = binned(old, False).unionByName(binned(new, True)).groupBy("field", "kind", "bin").agg(*sums)
    whole = small_side(bins.groupBy("field").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new")))
    p, q = (F.greatest(F.coalesce(F.try_divide(c, f"all_{c}"), F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("old", "new"))
    missing = lambda c: F.coalesce(F.try_divide(F.sum(F.when(F.col("bin").isNull(), F.col(c)).otherwise(0)), F.max(f"all_{c}")), F.lit(0.0))
    unseen = F.when((F.col("kind") == "categorical") & F.col("bin").isNotNull() & (F.col("old") == 0), F.col("new")).otherwise(F.col("outside"))
    return bins.join(whole, "field").groupBy("field", "kind").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"),
        missing("old").alias("old_null_share"),
        missing("new").alias("new_null_share"),
        F.coalesce(F.try_divide(F.sum(unseen), F.max("all_new")), F.lit(0.0)).alias("unseen_share"),
    )


def group_audit(decisions: DataFrame, features: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Approval and error rates of each segment of some attributes, by model.

    ``impact_ratio`` compares a segment's approval rate with that of the
    best-treated named segment. NULL is a segment of its own. An error rate is NULL
    where no loan with that outcome exists.
    """
    known = features.select("loan_id", "loan_status", F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("segment")) for a in attributes]).alias("groups"))
    joined = decisions.join(known, "loan_id").select("model_version", "decision", "loan_status", F.explode("groups").alias("g"))
    share = lambda decision, among: F.avg(F.when(among, (F.col("decision") == decision).cast("int")))
    by = joined.groupBy("model_version", "g.attribute", "g.segment").agg(
        F.count("*").alias("n"),
        share("APPROVE", F.lit(True)).alias("approval_rate"),
        share("REJECT", F.col("loan_status") == 0).alias("wrongly_rejected"),
        share("APPROVE", F.col("loan_status") == 1).alias("wrongly_approved"),
    )
    named: Column = F.when(F.col("segment").isNotNull(), F.col("approval_rate"))
    best = small_side(by.groupBy("model_version", "attribute").agg(F.max(named).alias("best")))
    ratio = F.when(F.col("best") > 0, F.col("approval_rate") / F.col("best"))
    return join_null_safe(by, best, ["model_version", "attribute"]).select(
        "model_version", "attribute", "segment", "n", "approval_rate", ratio.alias("impact_ratio"), "wrongly_rejected", "wrongly_approved"
    )
