"""Default probabilities from scores, by isotonic regression on actual outcomes.

A boosted or class-weighted model ranks loans well, but its scores are not
probabilities. The calibrated value is the non-decreasing function of the score
with the least squared error to the outcomes. Loans are counted per distinct
score first; MLlib pools the counts within ranges of scores and then pools what
is left of each range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.session import cut_lineage


def outcome_rates(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``n`` and ``default_rate`` of each distinct score; rows without a score or label are left out."""
    usable = scored.where(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull())
    return usable.groupBy(*(by or []), "score").agg(F.count("*").alias("n"), F.avg("label").alias("default_rate"))


def fit_calibration(rates: DataFrame) -> IsotonicRegressionModel:
    """Learn the probability at each score from ``outcome_rates``."""
    return IsotonicRegression(featuresCol="score", labelCol="default_rate", weightCol="n", predictionCol="probability").fit(rates)


def calibrate_scores(scored: DataFrame) -> DataFrame:
    """The calibrated probability at every score of every ``model_version``, each learned on its own."""
    rates = cut_lineage(outcome_rates(scored, ["model_version"]))
    # One row for each deployed model.
    versions = [r[0] for r in rates.select("model_version").distinct().collect()]
    own = [rates.where(F.col("model_version").eqNullSafe(F.lit(v))) for v in versions]
    parts = [fit_calibration(r).transform(r) for r in own] or [rates.withColumn("probability", F.col("default_rate"))]
    return reduce(DataFrame.unionByName, parts).select("model_version", "score", "n", "default_rate", "probability")


def forecast_losses(scored: DataFrame, unscored: DataFrame, calibration: IsotonicRegressionModel) -> DataFrame:
    """Expected defaults and losses per ``loan_grade`` (NULL is one) of loans with a ``score``; others are only counted."""
    likely = calibration.transform(scored).select("loan_grade", "loan_amnt", "probability")
    nothing = unscored.select("loan_grade", F.lit(None).cast(scored.schema["loan_amnt"].dataType).alias("loan_amnt"), F.lit(None).cast("double").alias("probability"))
    return likely.unionByName(nothing).groupBy("loan_grade").agg(
        F.count("*").alias("n_loans"),
        F.count("probability").alias("n_scored"),
        F.coalesce(F.sum("loan_amnt"), F.lit(0)).cast("decimal(24,2)").alias("amount"),
        F.coalesce(F.sum("probability"), F.lit(0.0)).alias("expected_defaults"),
        F.coalesce(F.sum(F.col("probability") * F.col("loan_amnt").cast("double")), F.lit(0.0)).alias("expected_loss"),
    )
