"""Default-scoring models: preprocessing plus an MLlib classifier.

The logistic model minimises 0.5 |b|^2 + sum of w x log-loss with balanced
weights w. MLlib minimises (1 / sum w) sum w x loss + regParam / 2 |b|^2, so
regParam = 1 / sum w gives the same optimum; standardization is off because
the preprocessor already scales. Boosted trees are MLlib's model, fitted by
``boosting``, with the positive class weighted by negatives / positives.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.operators.boosting import fit_all_boosted
from loanlens.operators.features import Preprocessor, fit_preprocessor
from loanlens.session import concurrently, cut_lineage

N_TREES = 300
MAX_DEPTH = 4
STEP_SIZE = 0.05
SEED = 42


def training_frame(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    """loan_id, label and the feature vector of each labelled row."""
    return feature_frame(rows.where(F.col("loan_status").isNotNull()), pre)


def feature_frame(rows: DataFrame, pre: Preprocessor) -> DataFrame:
    """loan_id, label (NULL if unknown) and the feature vector of each row."""
    return rows.select(
        "loan_id", F.col("loan_status").cast("int").alias("label"),
        pre.features_column().alias("features"),
    )


def with_weights(frame: DataFrame, kind: str) -> tuple[DataFrame, float]:
    """Add the class weight column: balanced for logistic, negatives / positives on
    positives for boosting. Returns the frame and the total weight."""
    c = frame.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    p, n = int(c["p"]), int(c["n"])
    if p == 0 or n == 0:
        raise ValueError("both classes are needed to fit a scoring model")
    if kind == "logistic":
        wp, wn = (p + n) / (2.0 * p), (p + n) / (2.0 * n)
    else:
        wp, wn = n / p, 1.0
    w = F.when(F.col("label") == 1, F.lit(wp)).otherwise(F.lit(wn))
    return frame.withColumn("weight", w), wp * p + wn * n


@dataclass
class ScoringModel:
    """A fitted preprocessor and classifier that score raw rows."""

    preprocessor: Preprocessor
    classifier: object
    kind: str
    n_rows_fit: int
    params: dict = field(default_factory=dict)

    def score(self, df: DataFrame, keep=("loan_id",), features: bool = False) -> DataFrame:
        """Add ``score``, the default probability, to each row; other rows play no part."""
        keep = [k for k in keep if k in df.columns]
        x = df.select(*keep, self.preprocessor.features_column().alias("__f"))
        x = x.withColumn("features", array_to_vector("__f"))
        out = self.classifier.transform(x)
        cols = [*keep, vector_to_array("probability").getItem(1).alias("score")]
        if features:
            cols.append(F.col("__f").alias("feature_values"))
        return out.select(*cols)

    @property
    def feature_names(self) -> list[str]:
        return self.preprocessor.feature_names

    def save(self, path: str) -> None:
        self.classifier.write().save(f"{path}/classifier")
        spark = _spark_of(self.classifier)
        meta = {"kind": self.kind, "n_rows_fit": self.n_rows_fit, "params": self.params,
                "preprocessor": json.loads(self.preprocessor.to_json())}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/preprocessor")

    @classmethod
    def load(cls, spark, path: str) -> "ScoringModel":
        meta = json.loads(spark.read.text(f"{path}/preprocessor").first()[0])
        kind = meta["kind"]
        clf = (LogisticRegressionModel if kind == "logistic" else GBTClassificationModel).load(f"{path}/classifier")
        pre = Preprocessor(**meta["preprocessor"])
        return cls(pre, clf, kind, int(meta["n_rows_fit"]), meta.get("params", {}))


def _spark_of(model):
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def fit_logistic(x: DataFrame, total_w: float | None = None) -> tuple[LogisticRegressionModel, dict]:
    """Fit (features array, label, weight); returns the model and its parameters."""
    x = x.withColumn("features", array_to_vector("features"))
    if total_w is None:
        total_w = float(x.count())
    est = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                             regParam=1.0 / total_w, elasticNetParam=0.0, standardization=False,
                             fitIntercept=True, maxIter=2000, tol=1e-10)
    return est.fit(x), {"regParam": 1.0 / total_w, "maxIter": 2000}


class Training(NamedTuple):
    """What a scoring model is to be fitted on, and how."""

    rows: DataFrame
    feature_set: str = "at_application"
    kind: str = "logistic"
    sampler: str | None = None


def fit_scoring_model(rows: DataFrame, feature_set: str = "at_application", kind: str = "logistic",
                      sampler: str | None = None, n_trees: int = N_TREES, seed: int = SEED,
                      recall: float | None = None) -> ScoringModel:
    """Fit preprocessing, an optional oversampler and a classifier on labelled rows.

    The preprocessor is fitted on ``rows`` only. With ``sampler='smote'`` the
    synthetic rows are used for fitting and no class weight is applied; scoring
    never oversamples. ``recall`` lets the oversampler search approximately.
    """
    return fit_scoring_models([Training(rows, feature_set, kind, sampler)], n_trees, seed, recall)[0]


def fit_scoring_models(trainings: list[Training], n_trees: int = N_TREES, seed: int = SEED,
                       recall: float | None = None) -> list[ScoringModel]:
    """Fit several scoring models, each on its own rows; the boosted ones share their passes over the rows."""
    from loanlens.operators.smote import smote

    def prepared(t: Training) -> tuple[ScoringModel, DataFrame]:
        if t.kind not in ("logistic", "boosted"):
            raise ValueError(f"unknown estimator {t.kind!r}")
        pre = fit_preprocessor(t.rows, t.feature_set)
        frame = training_frame(t.rows, pre)
        n_rows = frame.count()
        if t.sampler == "smote":
            # A fit reads its rows several times; the neighbours are searched for once.
            frame = cut_lineage(smote(frame, seed=seed, recall=recall)).select("label", "features")
            x, total_w = frame.withColumn("weight", F.lit(1.0)), None
        elif t.sampler is None:
            x, total_w = with_weights(frame, t.kind)
        else:
            raise ValueError(f"unknown sampler {t.sampler!r}")
        if t.kind == "logistic":
            clf, params = fit_logistic(x, total_w)
        else:
            clf, params = None, {"maxIter": n_trees, "maxDepth": MAX_DEPTH, "stepSize": STEP_SIZE, "seed": SEED}
        return ScoringModel(pre, clf, t.kind, n_rows, {**params, "feature_set": t.feature_set, "sampler": t.sampler}), x

    fitted = concurrently(prepared, trainings)
    boosted = [(model, x) for model, x in fitted if model.kind == "boosted"]
    if boosted:
        classifiers = fit_all_boosted([x for _, x in boosted], n_trees, MAX_DEPTH, STEP_SIZE)
        for (model, _), classifier in zip(boosted, classifiers, strict=True):
            model.classifier = classifier
    return [model for model, _ in fitted]


def logistic_coefficients(model: ScoringModel) -> list[tuple[str, float]]:
    """(feature, coefficient) per slot plus the intercept."""
    clf = model.classifier
    coefs = [float(v) for v in clf.coefficients.toArray()]
    return list(zip(model.feature_names, coefs)) + [("(intercept)", float(clf.intercept))]
