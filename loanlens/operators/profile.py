"""Profiling and target-leakage scans.

Scans over many columns unpivot once (one row per (row, column)) and run one
aggregation, instead of one pass per column or per column pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.functions.joins import small_side
from loanlens.functions.nulls import is_missing
from loanlens.functions.ordering import attach_row, exact_percentiles, row_positions
from loanlens.operators import metrics
from loanlens.schema import CATEGORICAL_COLUMNS

NAN = float("nan")

# Numeric modelling columns scanned for variance ratios (all but ids, label and categoricals).
VARIANCE_NUMERICS = [
    "loan_amnt", "loan_int_rate", "loan_percent_income", "debt_to_income_ratio", "age", "income", "emp_length",
    "cred_hist_length", "credit_utilization_ratio", "past_delinquencies", "loan_term_months", "other_debt",
    "open_accounts",
]


def melt(df: DataFrame, cols: Sequence[str], value_type: str, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows, values cast to ``value_type``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("kv")).select(*keep, "kv.column", "kv.value")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, row count and missing count (NULL, or NaN for doubles)."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in df.schema.fields],
    )
    rows = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f.name).cast("bigint").alias("n_null"))
        for f in df.schema.fields
    ])
    return wide.select(F.col("__n").cast("bigint").alias("n_rows"), F.explode(rows).alias("r")).select(
        "r.column", "r.dtype", "n_rows", "r.n_null"
    )


def missing_rate_by_group(df: DataFrame, pairs=(("loan_int_rate", "loan_grade"),
                                                  ("person_emp_length", "employment_type"))) -> DataFrame:
    """Percent missing (NULL or NaN) of a value column per exact group value, 2 decimals half to even."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = None
    for value, group in pairs:
        part = (
            df.where(F.col(group).isNotNull())
            .groupBy(F.col(group).cast("string").alias("group"))
            .agg((F.count_if(is_missing(value, types[value])).cast("decimal(18,0)") * 100 / F.count("*").cast("decimal(18,0)")).alias("__m"))
            .select(F.lit(value).alias("value_column"), F.lit(group).alias("group_column"), "group",
                    F.bround("__m", 2).cast("double").alias("pct_missing"))
        )
        out = part if out is None else out.unionByName(part)
    return out


FREQUENCY_COLUMNS = ["loan_status", *CATEGORICAL_COLUMNS]


def value_frequencies(features: DataFrame, cols: Sequence[str] = FREQUENCY_COLUMNS) -> DataFrame:
    """Count and share of each non-NULL value per column (the label as text)."""
    long = melt(features, cols, "string").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column").agg(F.sum("n").alias("__total"))
    return counts.join(totals, "column").select(
        "column", "value", F.col("n").cast("bigint"), (F.col("n") / F.col("__total")).alias("share")
    )


def default_pct_by_category(features: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Unrounded default rate in percent and labelled-row count per (column, non-NULL value)."""
    labelled = features.where(F.col("loan_status").isNotNull())
    long = melt(labelled, cols, "string", keep=["loan_status"]).where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        (F.avg(F.col("loan_status").cast("double")) * 100).alias("default_pct"),
    )


def default_rate_by_category(features: DataFrame) -> DataFrame:
    d = default_pct_by_category(features)
    return d.select("column", "value", "n", F.round("default_pct", 2).alias("default_pct"))


def separation_scan(features: DataFrame) -> DataFrame:
    """Per categorical column: groups, lowest and highest default percent and their spread."""
    d = default_pct_by_category(features)
    agg = d.groupBy("column").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_groups"),
        F.min("default_pct").alias("__lo"), F.max("default_pct").alias("__hi"),
    )
    return agg.select(
        "column", "n_groups", F.round("__lo", 2).alias("min_default_pct"), F.round("__hi", 2).alias("max_default_pct"),
        F.round(F.col("__hi") - F.col("__lo"), 2).alias("spread"),
    )


def variance_ratio_scan(features: DataFrame, categoricals: Sequence[str] = CATEGORICAL_COLUMNS,
                        numerics: Sequence[str] = VARIANCE_NUMERICS) -> DataFrame:
    """For every (categorical, numeric) pair: the unweighted mean of within-category
    sample variances divided by the overall sample variance, 4 decimals; NaN when undefined."""
    d = features.select(*categoricals, *[F.col(c).cast("double").alias(c) for c in numerics])
    overall = d.agg(*[F.var_samp(c).alias(c) for c in numerics])
    overall_long = melt(overall, numerics, "double").withColumnRenamed("value", "__overall") \
        .withColumnRenamed("column", "numeric")
    long = melt(d, categoricals, "string", keep=list(numerics)).where(F.col("value").isNotNull())
    per_group = long.groupBy("column", "value").agg(*[F.var_samp(c).alias(c) for c in numerics])
    per_cat = per_group.groupBy("column").agg(*[F.avg(c).alias(c) for c in numerics])
    per_cat_long = melt(per_cat.withColumnRenamed("column", "categorical"), numerics, "double",
                        keep=["categorical"]).withColumnRenamed("column", "numeric").withColumnRenamed("value", "__within")
    j = per_cat_long.join(F.broadcast(overall_long), "numeric")
    ratio = F.when(
        F.col("__within").isNull() | F.col("__overall").isNull() | (F.col("__overall") == 0), F.lit(NAN)
    ).otherwise(F.round(F.col("__within") / F.col("__overall"), 4))
    return j.select("categorical", "numeric", ratio.alias("ratio"))


AUC_NUMERICS = VARIANCE_NUMERICS


def single_feature_auc(features: DataFrame, numerics: Sequence[str] = AUC_NUMERICS) -> DataFrame:
    """ROC-AUC of each raw numeric against the label (NULL values left out), and |AUC - 0.5|."""
    labelled = features.where(F.col("loan_status").isNotNull())
    long = melt(labelled, numerics, "double", keep=["loan_status"]).where(F.col("value").isNotNull())
    auc = metrics.auc_and_scores(long, score="value", label="loan_status", by=["column"])
    out = auc.where((F.col("n_scores") >= 2) & F.col("roc_auc").isNotNull())
    return out.select(
        "column", F.round("roc_auc", 4).alias("auc"), F.round(F.abs(F.col("roc_auc") - 0.5), 4).alias("separation_strength")
    )


def box_stats_by_group(features: DataFrame, value: str = "loan_int_rate", group: str = "loan_grade") -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and outlier counts per group."""
    d = features.where(F.col(value).isNotNull() & F.col(group).isNotNull()).select(
        F.col(group), F.col(value).cast("double").alias("__v")
    )
    q = exact_percentiles(d, "__v", [0.25, 0.5, 0.75], by=[group]).groupBy(group).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    j = d.join(small_side(q), group)
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    return j.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(F.col("__v") >= lo_fence, F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= hi_fence, F.col("__v"))).alias("upper_whisker"),
        F.count_if((F.col("__v") < lo_fence) | (F.col("__v") > hi_fence)).cast("bigint").alias("n_outliers"),
    )


def range_audit(features: DataFrame) -> DataFrame:
    """Ages above 100, the age range and employment-length violations in the modelling table."""
    return features.agg(
        F.count_if(F.col("age") > 100).cast("bigint").alias("n_age_over_100"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
        F.count_if(F.col("emp_length") > F.col("age") - 14).cast("bigint").alias("n_emp_violations"),
    )


def imputation_histograms(raw: DataFrame, imputed: DataFrame,
                          cols: Sequence[str] = ("loan_int_rate", "person_emp_length")) -> DataFrame:
    """Unit-width density histograms of each column before (non-missing) and after imputation."""
    stages = melt(raw, cols, "double").withColumn("stage", F.lit("raw")).unionByName(
        melt(imputed, cols, "double").withColumn("stage", F.lit("imputed"))
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    lo = stages.groupBy("column").agg(F.floor(F.min("value")).cast("double").alias("__lo"))
    binned = stages.join(F.broadcast(lo), "column").withColumn(
        "bin_start", F.col("__lo") + F.floor(F.col("value") - F.col("__lo")).cast("double")
    )
    counts = binned.groupBy("column", "stage", "bin_start").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column", "stage").agg(F.sum("n").alias("__total"))
    return counts.join(totals, ["column", "stage"]).select(
        "column", "stage", "bin_start", F.col("n").cast("bigint"), (F.col("n") / F.col("__total") / 1.0).alias("density")
    )


PROFILE_COLUMNS = ["loan_amnt", "loan_int_rate", "loan_percent_income", "other_debt", "debt_to_income_ratio"]


def numeric_profile(hist: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Count, mean and sample deviation per column, over all rows and per non-NULL grade."""
    long = melt(hist, cols, "double", keep=["loan_grade"]).where(F.col("value").isNotNull())
    g = long.rollup("column", "loan_grade").agg(
        F.grouping("loan_grade").alias("__all"), F.grouping("column").alias("__none"),
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
    )
    g = g.where((F.col("__none") == 0) & ((F.col("__all") == 1) | F.col("loan_grade").isNotNull()))
    return g.select("column", F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col("loan_grade")).alias("grp"),
                    "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"))


def _pair_moments(cols: list[str]):
    """Per Arrow batch: for every column pair, sums over rows where both are present
    (moments of values centred by the column means, absolute differences of raw values)."""
    import numpy as np
    import pandas as pd

    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    ia = np.array([p[0] for p in pairs])
    ib = np.array([p[1] for p in pairs])

    def run(batches):
        for pdf in batches:
            raw = pdf[cols].to_numpy(dtype=float)
            mean = pdf[[f"__m_{c}" for c in cols]].to_numpy(dtype=float)[:1]
            m = ~np.isnan(raw)
            x0 = np.where(m, raw - mean, 0.0)
            r0 = np.where(m, raw, 0.0)
            both = (m[:, ia] & m[:, ib]).astype(float)
            a, b = x0[:, ia] * both, x0[:, ib] * both
            low, high = np.where(both > 0, [raw[:, ia], raw[:, ib]], np.inf), np.where(both > 0, [raw[:, ia], raw[:, ib]], -np.inf)
            (amin, bmin), (amax, bmax) = low.min(1, initial=np.inf), high.max(1, initial=-np.inf)
            yield pd.DataFrame({
                "a": [cols[i] for i in ia], "b": [cols[j] for j in ib],
                "n": both.sum(0), "sa": a.sum(0), "sb": b.sum(0), "saa": (a * a).sum(0),
                "sbb": (b * b).sum(0), "sab": (a * b).sum(0),
                "sabs": (np.abs(r0[:, ia] - r0[:, ib]) * both).sum(0),
                "amin": amin, "amax": amax, "bmin": bmin, "bmax": bmax,
            })
    return run


def redundant_column_scan(flat: DataFrame) -> DataFrame:
    """Correlation and mean absolute difference of every pair of numeric columns,
    each over the rows where both are present.

    Each Arrow batch contributes its pairwise sums (values centred by the
    column means first, for numerical accuracy); a grouped sum combines them.
    """
    from loanlens.session import ship_package

    numeric = sorted(
        f.name for f in flat.schema.fields
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.ShortType))
        and f.name not in ("loan_status", "source_row")
    )
    ship_package(flat.sparkSession)
    d = flat.select(*[F.col(c).cast("double").alias(c) for c in numeric])
    means = d.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"__m_{c}") for c in numeric])
    centred = attach_row(d, means)
    schema = "a string, b string, n double, sa double, sb double, saa double, sbb double, sab double, sabs double, " \
             "amin double, amax double, bmin double, bmax double"
    parts = centred.mapInPandas(_pair_moments(numeric), schema)
    t = parts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab", "sabs")],
                                    *[F.min(c).alias(c) for c in ("amin", "bmin")], *[F.max(c).alias(c) for c in ("amax", "bmax")])
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    # Sums of a constant column can leave a tiny variance: only its range tells that it is constant.
    varied = (F.col("amin") < F.col("amax")) & (F.col("bmin") < F.col("bmax"))
    corr = F.when(varied & (va > 0) & (vb > 0), cov / F.sqrt(va * vb))
    return t.select("a", "b", n.cast("bigint").alias("n"), corr.alias("corr"),
                    F.try_divide(F.col("sabs"), n).alias("mean_abs_diff"))


def key_dependency_audit(flat: DataFrame) -> DataFrame:
    """Whether natural keys fix their other columns: per key, rows, keys and conflicting keys."""
    n_rows = flat.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))

    def audit(key: list[str], deps: list[str]) -> DataFrame:
        versions = flat.select(*key, *deps).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("__v"))
        stats = versions.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
            F.count_if(F.col("__v") > 1).cast("bigint").alias("n_conflicting_keys"),
        )
        return attach_row(stats, n_rows).select(
            F.lit(",".join(key)).alias("key"), F.lit(",".join(deps)).alias("dependents"),
            "n_rows", "n_keys", "n_conflicting_keys",
        )

    client_deps = [c for c in flat.columns if c not in ("client_ID", "source_file", "source_row")]
    return audit(["client_ID"], client_deps).unionByName(
        audit(["country", "state", "city"], ["city_latitude", "city_longitude"])
    )


def feature_domains(features: DataFrame) -> DataFrame:
    """Bounds and tail percentiles of numeric columns, sorted value lists of string columns."""
    cols = [f for f in features.schema.fields if f.name not in ("loan_id", "client_id")]
    numeric = [f.name for f in cols if not isinstance(f.dataType, T.StringType)]
    strings = [f.name for f in cols if isinstance(f.dataType, T.StringType)]
    long = melt(features, numeric, "double").where(F.col("value").isNotNull())
    bounds = long.groupBy("column").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    pct = exact_percentiles(long, "value", [0.5, 0.99, 0.999], by=["column"]).groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.99, F.col("value"))).alias("p99"),
        F.max(F.when(F.col("p") == 0.999, F.col("value"))).alias("p999"),
    )
    names = features.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
    num = names.join(bounds, "column", "left").join(pct, "column", "left").select(
        "column", F.lit("numeric").alias("kind"), "min", "p50", "p99", "p999", "max",
        F.lit(None).cast("array<string>").alias("values"),
    )
    svals = melt(features, strings, "string").where(F.col("value").isNotNull()).distinct()
    sagg = svals.groupBy("column").agg(F.array_sort(F.collect_list("value")).alias("values"))
    snames = features.sparkSession.createDataFrame([(c,) for c in strings], "column string")
    cat = snames.join(sagg, "column", "left").select(
        "column", F.lit("categorical").alias("kind"),
        *[F.lit(None).cast("double").alias(c) for c in ("min", "p50", "p99", "p999", "max")],
        F.coalesce(F.col("values"), F.array().cast("array<string>")).alias("values"),
    )
    return num.unionByName(cat)


def approx_feature_quantiles(features: DataFrame, probs=(0.01, 0.5, 0.99, 0.999), rank_error: float = 0.0001) -> DataFrame:
    """One-pass sketch quantiles of every numeric modelling column (rank error <= rank_error x n)."""
    numeric = [f.name for f in features.schema.fields
               if f.name not in ("loan_id", "client_id") and not isinstance(f.dataType, T.StringType)]
    long = melt(features, numeric, "double").where(F.col("value").isNotNull())
    acc = int(round(1.0 / rank_error))
    q = long.groupBy("column").agg(F.percentile_approx("value", list(probs), acc).alias("__q"))
    names = features.sparkSession.createDataFrame([(c,) for c in numeric], "column string")
    j = names.join(q, "column", "left")
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         F.coalesce(F.col("__q"), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("value"))
    return j.select("column", F.explode(pairs).alias("pv")).select("column", F.col("pv.p").alias("p"),
                                                                  F.col("pv.value").alias("value"))


def tail_audit(flat: DataFrame) -> DataFrame:
    """Top 1% of incomes against the rest: rows, default rate and worst ratio gap."""
    cut = exact_percentiles(flat, "person_income", [0.99]).groupBy().agg(F.max("value").alias("cut"))
    d = attach_row(flat, cut)
    seg = F.when(F.col("person_income") >= F.col("cut"), "top_1pct").otherwise("rest")
    gap = F.abs(F.try_divide(F.col("loan_amnt"), F.col("person_income")) - F.col("loan_percent_income"))
    return d.groupBy(seg.alias("segment")).agg(
        F.first("cut").alias("cut"), F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.col("loan_status").cast("double")).alias("default_rate"), F.max(gap).alias("max_gap"),
    )


def block_default_rates(features: DataFrame, k: int = 5) -> DataFrame:
    """Default rate of k contiguous blocks of rows in loan_id order."""
    pos = row_positions(features.select("loan_id", "loan_status"), "loan_id")
    total = features.agg(F.count(F.lit(1)).alias("__N"))
    d = attach_row(pos, total).withColumn("block", F.floor(F.col("position") * k / F.col("__N")).cast("int"))
    return d.groupBy("block").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col("loan_status").cast("double")).alias("default_rate")
    )


def leakage_report(features: DataFrame) -> DataFrame:
    """Per candidate column: default-rate spread, single-feature AUC and the lowest
    variance ratio with its partner column."""
    from loanlens.session import cut_lineage

    # Three scans read the same rows: build them once.
    features = cut_lineage(features)
    cands = [f for f in features.schema.fields if f.name not in ("loan_id", "client_id", "loan_status")]
    kinds = features.sparkSession.createDataFrame(
        [(f.name, "categorical" if isinstance(f.dataType, T.StringType) else "numeric") for f in cands],
        "column string, kind string",
    )
    sep = separation_scan(features).select("column", F.col("spread").alias("spread_pp"))
    auc = single_feature_auc(features)
    vr = variance_ratio_scan(features).where(~F.isnan("ratio"))
    sides = vr.select(F.col("categorical").alias("column"), F.col("numeric").alias("partner"), "ratio").unionByName(
        vr.select(F.col("numeric").alias("column"), F.col("categorical").alias("partner"), "ratio")
    )
    best = sides.groupBy("column").agg(
        F.min_by(F.struct("ratio", "partner"), F.struct("ratio", "partner")).alias("b")
    ).select("column", F.col("b.ratio").alias("min_variance_ratio"), F.col("b.partner").alias("partner"))
    return (
        kinds.join(sep, "column", "left").join(auc, "column", "left").join(best, "column", "left")
        .select("column", "kind",
                F.when(F.col("kind") == "categorical", F.col("spread_pp")).alias("spread_pp"),
                F.when(F.col("kind") == "numeric", F.col("auc")).alias("auc"),
                F.when(F.col("kind") == "numeric", F.col("separation_strength")).alias("separation_strength"),
                "min_variance_ratio", "partner")
    )
