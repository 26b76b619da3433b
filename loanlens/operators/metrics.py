"""Ranking metrics of scores against outcomes.

Everything is computed from per-distinct-score class counts: rows are first
counted per (group, score, label) with map-side aggregation, then a
distributed prefix sum over the distinct scores gives the cumulative counts
that ROC-AUC, average precision and the ROC curve need. No step sorts the
raw rows or pulls them into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.joins import join_null_safe, small_side
from loanlens.functions.ordering import attach_row, running_totals


def class_counts(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, distinct non-NULL score): ``pos`` and ``neg`` label counts."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
        )
    )


def cumulative_from_top(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``tp`` and ``fp``: positives and negatives scoring at or above each score."""
    d = running_totals(counts, "score", ["pos", "neg"], by=by, descending=True)
    return d.withColumnsRenamed({"cum_pos": "tp", "cum_neg": "fp"})


def _with_totals(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the positives ``P`` and negatives ``N`` of the row's group."""
    tot = cum.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return join_null_safe(cum, small_side(tot), by, "inner") if by else attach_row(cum, tot)


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``n``, ``n_pos`` and ROC-AUC per group: the share of (positive, negative)
    pairs where the positive scores higher, ties counting half. NULL if a class is absent."""
    return auc_and_scores(df, score, label, by).drop("n_scores")


def auc_and_scores(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` with ``n_scores``, the number of distinct scores."""
    by = list(by)
    counts = class_counts(df, score, label, by)
    cum = running_totals(counts, "score", ["neg"], by=by)  # negatives at or below
    out = cum.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.count("*").alias("n_scores"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") / 2.0)).alias("__wins"),
    )
    return out.select(
        *by,
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.col("P").cast("bigint").alias("n_pos"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__wins") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        "n_scores",
    )


def average_precision(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """Average precision: the sum over distinct scores s, descending, of
    (R(s) - R(previous)) * P(s), flagging score >= s. Not interpolated."""
    by = list(by)
    counts = class_counts(df, score, label, by)
    cum = cumulative_from_top(counts, by)
    d = _with_totals(cum, by)
    step = (F.col("pos") / F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return d.groupBy(*by).agg(
        F.when(F.first("P") > 0, F.sum(F.when(F.col("P") > 0, step))).alias("average_precision")
    )


def roc_curve(df: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """fp, tp, fpr and tpr at each distinct score as the threshold (flag score >= threshold)."""
    by = list(by)
    counts = class_counts(df, score, label, by)
    cum = cumulative_from_top(counts, by)
    d = _with_totals(cum, by)
    return d.select(
        *by,
        F.col("score").alias("threshold"),
        F.col("fp").cast("bigint").alias("fp"),
        F.col("tp").cast("bigint").alias("tp"),
        F.try_divide(F.col("fp"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp"), F.col("P").cast("double")).alias("tpr"),
    )
