"""Feature preparation: feature sets, stratified splits and folds, scaling,
one-hot encoding and class weights.

Fitted statistics (means, deviations, category lists) are aggregates computed
on training rows only; the fitted preprocessor is a handful of numbers and
labels, and applying it is a projection of column expressions, so scoring
runs row-local inside whole-stage codegen.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.ordering import attach_row, ordered_positions
from loanlens.schema import FEATURE_SETS, ML_FEATURE_COLUMNS, model_inputs

SEED = 42


def select_feature_set(spark, columns: list[str] | None = None) -> DataFrame:
    """(feature_set, position, column, kind) for both feature sets in view order."""
    rows = []
    for name in FEATURE_SETS:
        numeric, categorical = model_inputs(name)
        inputs = [c for c in columns or ML_FEATURE_COLUMNS if c in numeric + categorical]
        rows += [(name, i, c, "categorical" if c in categorical else "numeric") for i, c in enumerate(inputs, start=1)]
    return spark.createDataFrame(rows, "feature_set string, position int, column string, kind string")


def complete_rows(features: DataFrame, feature_set: str = "at_application") -> DataFrame:
    """Modelling rows with no NULL among the feature set's numerics."""
    numerics, _ = model_inputs(feature_set)
    cond = F.lit(True)
    for c in numerics:
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def _hash_rank(df: DataFrame, seed: int) -> DataFrame:
    """Position of each row within its class in a seeded hash order of loan_id.

    Depends only on loan_id and the seed: the same on every run, partitioning
    and cluster size, whatever the input row order.
    """
    d = df.select("loan_id", F.col("loan_status").cast("int").alias("label"),
                  F.xxhash64(F.lit(seed), F.col("loan_id")).alias("__h"))
    pos = ordered_positions(d, ["label", "__h", "loan_id"])
    counts = d.groupBy("label").agg(F.count(F.lit(1)).alias("n_class"))
    zero = counts.agg(F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n_class"))), F.lit(0)).alias("__n0"))
    pos = attach_row(pos, zero).join(F.broadcast(counts), "label")
    return pos.withColumn("class_pos", F.col("position") - F.when(F.col("label") == 1, F.col("__n0")).otherwise(0))


def stratified_split(labelled: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """loan_id and part 'train'/'test'. The test part holds ceil(test_size x N) rows;
    each class gets the floor or ceiling of its share (largest remainders first)."""
    ranked = _hash_rank(labelled, seed)
    counts = ranked.groupBy("label").agg(F.first("n_class").alias("n_class"))
    total = counts.agg(F.sum("n_class").alias("__N"))
    q = attach_row(counts, total).withColumns({
        "__exact": F.col("n_class") * F.lit(test_size),
    }).withColumns({
        "__floor": F.floor("__exact"),
        "__frac": F.col("__exact") - F.floor("__exact"),
        "__target": F.ceil(F.col("__N") * F.lit(test_size) - F.lit(1e-9)),
    })
    # Remaining seats go to the classes with the largest fractional parts.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("__frac"), "label")
    q = q.withColumn("__order", F.row_number().over(w))
    spare = q.agg((F.first("__target") - F.sum("__floor")).alias("__spare"))
    q = attach_row(q, spare).select(
        "label", (F.col("__floor") + F.when(F.col("__order") <= F.col("__spare"), 1).otherwise(0)).alias("quota")
    )
    out = ranked.join(F.broadcast(q), "label")
    return out.select("loan_id", F.when(F.col("class_pos") < F.col("quota"), "test").otherwise("train").alias("part"))


def stratified_kfold(labelled: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """loan_id and fold 0..k-1; within each class fold sizes differ by at most one."""
    ranked = _hash_rank(labelled, seed)
    return ranked.select("loan_id", F.pmod(F.col("class_pos"), F.lit(k)).cast("int").alias("fold"))


def class_weights(rows: DataFrame) -> DataFrame:
    """Counts of each class and the boosting and balanced logistic weights."""
    c = rows.agg(
        F.count_if(F.col("loan_status") == 1).cast("bigint").alias("n_pos"),
        F.count_if(F.col("loan_status") == 0).cast("bigint").alias("n_neg"),
    )
    n = F.col("n_pos") + F.col("n_neg")
    return c.select(
        "n_pos", "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("n_neg") / F.col("n_pos")).alias("scale_pos_weight"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), n / (2.0 * F.col("n_pos"))).alias("weight_pos"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), n / (2.0 * F.col("n_neg"))).alias("weight_neg"),
    )


@dataclass
class Preprocessor:
    """Standard scaling of numerics (population deviation, zero counts as 1) then
    one indicator per training category, categories sorted by code point."""

    numeric: list[str]
    categorical: list[str]
    means: list[float] = field(default_factory=list)
    stds: list[float] = field(default_factory=list)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, rows: DataFrame, numeric, categorical) -> "Preprocessor":
        numeric, categorical = list(numeric), list(categorical)
        if not numeric and not categorical:
            raise ValueError("no feature columns given")
        overlap = set(numeric) & set(categorical)
        if overlap:
            raise ValueError(f"columns listed as both numeric and categorical: {sorted(overlap)}")
        stats = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in numeric],
                         *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in numeric],
                         *[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(f"v_{c}") for c in categorical]
                         ).first()
        means = [float(stats[f"m_{c}"]) if stats[f"m_{c}"] is not None else 0.0 for c in numeric]
        stds = []
        for c in numeric:
            s = stats[f"s_{c}"]
            stds.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
        cats = {c: list(stats[f"v_{c}"] or []) for c in categorical}
        return cls(numeric, categorical, means, stds, cats)

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}_{v}" for c in self.categorical for v in self.categories[c]]

    @property
    def slot_fields(self) -> list[str]:
        """The raw field of each slot."""
        return list(self.numeric) + [c for c in self.categorical for _ in self.categories[c]]

    def scaled(self) -> list[Column]:
        return [((F.col(c).cast("double") - m) / s) for c, m, s in zip(self.numeric, self.means, self.stds)]

    def indicators(self) -> list[Column]:
        return [F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0))
                for c in self.categorical for v in self.categories[c]]

    def features_column(self) -> Column:
        return F.array(*self.scaled(), *self.indicators())

    def transform(self, df: DataFrame, keep=("loan_id",)) -> DataFrame:
        keep = [k for k in keep if k in df.columns]
        return df.select(*keep, self.features_column().alias("features"))

    def to_json(self) -> str:
        return json.dumps(asdict(self))


def fit_preprocessor(rows: DataFrame, feature_set: str = "at_application") -> Preprocessor:
    numeric, categorical = model_inputs(feature_set)
    return Preprocessor.fit(rows, numeric, categorical)
