"""Logged model scores: the labelled scored set, decisions and review lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.views import latest_by

DEFAULT_MODEL = "application_2026_09"
DEFAULT_CUTOFF = 0.53


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Per (loan_id, model_version), the row with the latest scored_at (a re-score replaces the first)."""
    return latest_by(score_log, ["loan_id", "model_version"], ["scored_at"])


def scored_set(score_log: DataFrame, loans: DataFrame, model_version: str | None = DEFAULT_MODEL) -> DataFrame:
    """Latest scores joined to their loan's outcome, amount, rate and term.

    ``model_version=None`` keeps every model. Loans without a label are left out.
    """
    logged = score_log if model_version is None else score_log.where(F.col("model_version") == model_version)
    latest = latest_scores(logged.select("loan_id", "model_version", "scored_at", "score"))
    outcome = loans.where(F.col("loan_status").isNotNull()).select(
        "loan_id",
        F.col("loan_status").cast("int").alias("label"),
        F.col("loan_amnt").cast("double").alias("loan_amnt"),
        F.col("loan_int_rate").cast("double").alias("loan_int_rate"),
        F.col("loan_term_months").cast("int").alias("loan_term_months"),
    )
    return latest.join(outcome, "loan_id").select(
        "loan_id", "model_version", "score", "label", "loan_amnt", "loan_int_rate", "loan_term_months"
    )


def decide(score: F.Column, cutoff: float) -> F.Column:
    """'REJECT' at or above the cutoff, 'APPROVE' below, NULL without a score."""
    return F.when(score >= F.lit(cutoff), "REJECT").when(score < F.lit(cutoff), "APPROVE")


def decide_applications(score_log: DataFrame, cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Approve or reject every latest logged score at the cutoff."""
    latest = latest_scores(score_log.select("loan_id", "model_version", "scored_at", "score"))
    return latest.select("loan_id", "model_version", "score", decide(F.col("score"), cutoff).alias("decision"))


def boundary_cases(scored: DataFrame, cutoff: float = DEFAULT_CUTOFF, k: int = 10) -> DataFrame:
    """The k scored loans closest to the cutoff (ties by smaller loan_id).

    A top-k: each partition keeps its own k best before one small merge.
    """
    d = scored.select(
        "loan_id", "score", "label", F.abs(F.col("score") - F.lit(cutoff)).alias("distance")
    )
    return d.orderBy("distance", "loan_id").limit(k)
