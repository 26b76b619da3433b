"""The scoring model as a Spark ML stage, for use in a ``Pipeline``.

``LoanScorer`` fits preprocessing, an optional oversampler and a classifier on
rows of the modelling table. What it returns, and what a saved pipeline holds,
only scores: the oversampler takes no part after fitting.

    model = Pipeline(stages=[LoanScorer(kind="boosted")]).fit(rows)
    model.write().save(path)
    PipelineModel.load(path).transform(new_rows)
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from loanlens.operators.models import N_TREES, SEED, ScoringModel, fit_scoring_model


class LoanScorer(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a default-scoring model to rows with ``loan_id``, ``loan_status`` and the columns of a feature set."""

    featureSet = Param(Params._dummy(), "featureSet", "at_application or portfolio", TypeConverters.toString)
    kind = Param(Params._dummy(), "kind", "logistic or boosted", TypeConverters.toString)
    sampler = Param(Params._dummy(), "sampler", "smote, or none for class weights", TypeConverters.toString)
    nTrees = Param(Params._dummy(), "nTrees", "trees of a boosted model", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the oversampler", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featureSet: str = "at_application", kind: str = "logistic", sampler: str = "none", nTrees: int = N_TREES, seed: int = SEED) -> None:
        super().__init__()
        self._setDefault(featureSet="at_application", kind="logistic", sampler="none", nTrees=N_TREES, seed=SEED)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LoanScorerModel:
        value = self.getOrDefault
        sampler = None if value("sampler") == "none" else value("sampler")
        return LoanScorerModel(fit_scoring_model(dataset, value("featureSet"), value("kind"), sampler, value("nTrees"), value("seed")))


class LoanScorerModel(Model, MLReadable, MLWritable):
    """Adds ``score``, the default probability, to every row; all other columns stay as they are."""

    def __init__(self, scoring: ScoringModel) -> None:
        super().__init__()
        self.scoring = scoring

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.scoring.score(dataset, keep=[c for c in dataset.columns if c != "score"])

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: LoanScorerModel) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.scoring.save(f"{path}/scoring")


class _Reader(MLReader):
    def load(self, path: str) -> LoanScorerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = LoanScorerModel(ScoringModel.load(self.sparkSession, f"{path}/scoring"))
        stage._resetUid(metadata["uid"])
        return stage
