"""Calibration and approval cutoffs chosen by measured cost.

The cutoff grid is t = (2 + i) / 200 for i = 0..196 (0.01 to 0.99); a loan is
rejected when its score is at or above t. Rather than one pass per grid
point, every row is assigned once to the highest grid index it reaches, sums
are taken per index, and suffix sums over the 197 indexes price every cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.ordering import attach_row, exact_percentiles
from loanlens.operators import metrics

GRID_SIZE = 197
RECOVERY_RATES = (0.0, 0.2, 0.4)


def grid_value(i: F.Column) -> F.Column:
    return (F.lit(2.0) + i) / F.lit(200.0)


def top_grid_index(score: F.Column) -> F.Column:
    """Largest i with (2 + i) / 200 <= score, clamped to -1..196 (-1: never rejected).

    Estimated from floor(200 * score) and corrected against the exact grid
    values, so a score equal to a grid point counts as reaching it.
    """
    k = F.floor(score * 200).cast("int") - 2
    k = F.when(grid_value(k + 1) <= score, k + 1).otherwise(k)
    k = F.when(grid_value(k) > score, k - 1).otherwise(k)
    return F.greatest(F.lit(-1), F.least(F.lit(GRID_SIZE - 1), k))


def with_costs(scored: DataFrame) -> DataFrame:
    """Add c_fp = amount x rate / 100 x term / 12 (a missing rate counts as the
    set's exact median rate) for a rejected good loan."""
    med = exact_percentiles(scored, "loan_int_rate", [0.5]).select(F.col("value").alias("__median_rate"))
    med = med.groupBy().agg(F.max("__median_rate").alias("__median_rate"))
    d = attach_row(scored, med)
    rate = F.coalesce(F.col("loan_int_rate"), F.col("__median_rate"))
    return d.withColumn(
        "c_fp", F.col("loan_amnt") * rate / 100.0 * F.col("loan_term_months") / 12.0
    ).drop("__median_rate")


def bayes_threshold(scored: DataFrame) -> DataFrame:
    """The closed-form cutoff mean costs would give for calibrated scores (a diagnostic)."""
    d = with_costs(scored)
    agg = d.agg(F.avg("c_fp").alias("mean_c_fp"), F.avg("loan_amnt").alias("mean_c_fn"))
    return agg.select("mean_c_fp", "mean_c_fn", (F.col("mean_c_fp") / (F.col("mean_c_fp") + F.col("mean_c_fn"))).alias("threshold"))


def costed(scored: DataFrame) -> DataFrame:
    """The scored set with its error costs, written once to shared storage when
    several cutoff policies read it."""
    from loanlens.session import cut_lineage

    return cut_lineage(with_costs(scored))


def grid_table(scored: DataFrame) -> DataFrame:
    """Per grid cutoff: rows, positives and negatives flagged, and the money
    at stake, from one aggregation per grid index and suffix sums over 197 rows."""
    d = scored if "c_fp" in scored.columns else with_costs(scored)
    d = d.withColumn("__g", top_grid_index(F.col("score")))
    per = d.groupBy("__g").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("neg"),
        F.sum(F.when(F.col("label") == 1, F.col("loan_amnt")).otherwise(0.0)).alias("amt_pos"),
        F.sum(F.when(F.col("label") == 1, 0.0).otherwise(F.col("c_fp"))).alias("cfp_neg"),
    )
    totals = d.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("P"),
        F.sum(F.when(F.col("label") == 1, F.col("loan_amnt")).otherwise(0.0)).alias("amt_P"),
    )
    grid = scored.sparkSession.range(GRID_SIZE).select(F.col("id").cast("int").alias("__g"))
    g = grid.join(F.broadcast(per), "__g", "left").na.fill(0, ["pos", "neg", "amt_pos", "cfp_neg"])
    suffix = Window.orderBy(F.desc("__g")).rowsBetween(Window.unboundedPreceding, 0)
    g = g.select(
        F.col("__g").alias("i"),
        grid_value(F.col("__g")).alias("threshold"),
        F.sum("pos").over(suffix).alias("tp"),
        F.sum("neg").over(suffix).alias("fp"),
        F.sum("amt_pos").over(suffix).alias("amt_tp"),
        F.sum("cfp_neg").over(suffix).alias("cost_fp"),
    )
    return attach_row(g, totals)


def cost_sweep(scored: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Cost of approved defaulters and rejected good loans at every grid cutoff, per recovery rate."""
    g = grid if grid is not None else grid_table(scored)
    rec = F.explode(F.array(*[F.lit(r) for r in RECOVERY_RATES])).alias("recovery")
    d = g.select("*", rec)
    cost_fn = (F.col("amt_P") - F.col("amt_tp")) * (1 - F.col("recovery"))
    return d.select(
        "recovery", "threshold", cost_fn.alias("cost_fn"), F.col("cost_fp"),
        (cost_fn + F.col("cost_fp")).alias("total"),
        ((cost_fn + F.col("cost_fp")) / F.col("n_rows")).alias("avg_cost"),
    )


def cost_optimal_threshold(sweep: DataFrame) -> DataFrame:
    """Cheapest grid cutoff per recovery rate (lowest on ties); the zero-recovery one, rounded, is recommended."""
    best = sweep.groupBy("recovery").agg(
        F.min_by(F.struct("threshold", "avg_cost"), F.struct("total", "threshold")).alias("b")
    ).select("recovery", "b.threshold", "b.avg_cost")
    rec = best.where(F.col("recovery") == 0).select(F.round("threshold", 2).alias("recommended"))
    return attach_row(best, rec).orderBy("recovery")


def threshold_metrics_at(scored: DataFrame, cutoff: F.Column) -> list[F.Column]:
    """Aggregates evaluating one cutoff column (rounded as reported)."""
    rej = F.col("score") >= cutoff
    pos = F.col("label") == 1
    tp = F.sum(F.when(rej & pos, 1).otherwise(0))
    fp = F.sum(F.when(rej & ~pos, 1).otherwise(0))
    P = F.sum(F.when(pos, 1).otherwise(0))
    n = F.count(F.lit(1))
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, P), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    cost = F.sum(
        F.when(pos & ~rej, F.col("loan_amnt")).when(~pos & rej, F.col("c_fp")).otherwise(0.0)
    ) / n
    return [
        F.round(F.sum(F.when(~rej, 1).otherwise(0)) / n, 3).alias("approval_rate"),
        F.round(precision, 3).alias("precision"),
        F.round(recall, 3).alias("recall"),
        F.round(f1, 3).alias("f1"),
        F.bround(cost, 0).cast("bigint").alias("avg_cost_per_applicant"),
    ]


def threshold_metrics(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """Approval rate, precision, recall, F1 and cost per applicant at one cutoff."""
    d = scored if "c_fp" in scored.columns else with_costs(scored)
    return d.agg(F.round(F.lit(float(cutoff)), 3).alias("threshold"), *threshold_metrics_at(d, F.lit(float(cutoff))))


def youden_threshold(scored: DataFrame) -> DataFrame:
    """The observed score maximising TPR - FPR (compared exactly as tp*N - fp*P), highest on ties."""
    curve = metrics.roc_curve(scored)
    tot = scored.agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("P"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("N"),
    )
    d = attach_row(curve, tot).withColumn("__j", F.col("tp") * F.col("N") - F.col("fp") * F.col("P"))
    best = d.agg(F.max_by(F.struct("threshold", "tpr", "fpr"), F.struct("__j", "threshold")).alias("b"))
    return best.select("b.threshold", "b.tpr", "b.fpr", (F.col("b.tpr") - F.col("b.fpr")).alias("j"))


def _grid_f1(g: DataFrame) -> DataFrame:
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P")), F.lit(0.0))
    return g.withColumn("f1", f1)


def f1_threshold(scored: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """The grid cutoff with the best F1, lowest on ties."""
    g = _grid_f1(grid if grid is not None else grid_table(scored))
    return g.agg(F.max_by(F.struct("threshold", "f1"), F.struct("f1", -F.col("threshold"))).alias("b")).select(
        "b.threshold", "b.f1"
    )


def recall_target_threshold(scored: DataFrame, target: float = 0.90, grid: DataFrame | None = None) -> DataFrame:
    """The highest grid cutoff whose recall is at least the target, else the first grid point."""
    g = (grid if grid is not None else grid_table(scored)).withColumn("recall", F.coalesce(F.try_divide(F.col("tp"), F.col("P").cast("double")), F.lit(0.0)))
    ok = F.col("recall") >= F.lit(target)
    best = g.agg(
        F.max_by(F.struct("threshold", "recall"), F.when(ok, F.col("threshold"))).alias("hit"),
        F.min_by(F.struct("threshold", "recall"), F.col("threshold")).alias("first"),
    )
    pick = F.when(F.col("hit").isNotNull(), F.col("hit")).otherwise(F.col("first"))
    return best.select(pick.alias("b")).select("b.threshold", "b.recall")


def compare_thresholds(scored: DataFrame) -> DataFrame:
    """Metrics of five cutoff policies on the same rows, in one pass over them.

    The costed rows and the 197-point grid are computed once and shared by
    every policy."""
    from loanlens.session import cut_lineage

    rows = costed(scored)
    grid = cut_lineage(grid_table(rows))
    policies = {
        "naive_0.5": F.lit(0.5),
        "youden_j": youden_threshold(rows).select("threshold"),
        "f1_max": f1_threshold(rows, grid).select("threshold"),
        "recall_target_90pct": recall_target_threshold(rows, grid=grid).select("threshold"),
        "cost_minimizing": cost_optimal_threshold(cost_sweep(rows, grid)).where(F.col("recovery") == 0).select(
            F.col("recommended").alias("threshold")
        ),
    }
    cut = None
    for i, (name, p) in enumerate(policies.items()):
        row = p.select(F.col("threshold").alias(f"__t{i}")) if isinstance(p, DataFrame) else None
        if row is None:
            row = scored.sparkSession.range(1).select(p.alias(f"__t{i}"))
        cut = row if cut is None else cut.join(F.broadcast(row))
    d = attach_row(rows, cut)
    aggs = []
    for i in range(len(policies)):
        cols = threshold_metrics_at(d, F.col(f"__t{i}"))
        aggs.append(F.first(f"__t{i}").alias(f"t{i}"))
        aggs += [c.alias(f"{i}_{name}") for c, name in zip(cols, ["approval_rate", "precision", "recall", "f1", "cost"])]
    wide = d.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("policy"),
            F.round(F.col(f"t{i}"), 3).alias("threshold"),
            F.col(f"{i}_approval_rate").alias("approval_rate"),
            F.col(f"{i}_precision").alias("precision"),
            F.col(f"{i}_recall").alias("recall"),
            F.col(f"{i}_f1").alias("f1"),
            F.col(f"{i}_cost").alias("avg_cost_per_applicant"),
        )
        for i, name in enumerate(policies)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _bins(scored: DataFrame, edges_row: DataFrame) -> DataFrame:
    """Right-closed bins (lower, upper] over sorted distinct edges, the first holding the minimum."""
    d = attach_row(scored, edges_row)
    inner = F.slice(F.col("__edges"), 2, F.greatest(F.size("__edges") - 2, F.lit(0)))
    d = d.withColumn("bin", F.size(F.filter(inner, lambda e: e < F.col("score"))).cast("int"))
    out = d.groupBy("bin").agg(
        F.first(F.element_at("__edges", F.col("bin") + 1)).alias("lower"),
        F.first(F.element_at("__edges", F.least(F.col("bin") + 2, F.size("__edges")))).alias("upper"),
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_predicted"),
        F.avg(F.col("label").cast("double")).alias("actual_default_rate"),
    )
    return out.orderBy("bin")


def calibration_table(scored: DataFrame) -> DataFrame:
    """Mean score and actual default rate per decile, with exact interpolated edges."""
    probs = [i / 10 for i in range(11)]
    edges = exact_percentiles(scored, "score", probs).agg(
        F.array_sort(F.array_distinct(F.collect_list("value"))).alias("__edges")
    )
    return _bins(scored, edges)


def approx_score_deciles(scored: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Deciles from a one-pass quantile sketch (rank error at most ``rank_error`` x n)
    with exact per-bin figures. The outer edges are the exact minimum and maximum."""
    accuracy = int(round(1.0 / rank_error))
    inner = F.percentile_approx("score", [i / 10 for i in range(1, 10)], accuracy)
    edges = scored.agg(
        F.array_sort(F.array_distinct(F.concat(F.array(F.min("score")), inner, F.array(F.max("score"))))).alias("__edges")
    )
    return _bins(scored, edges)
