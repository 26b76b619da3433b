from pyspark.ml import Pipeline, PipelineModel

from loanlens.operators import models
from loanlens.operators.estimator import LoanScorer
from loanlens.plans import modelling


def test_a_reloaded_pipeline_scores_alike(spark, tiny, tmp_path):
    rows = modelling.fitting_rows(spark, tiny).where("loan_status is not null")
    stage = LoanScorer(kind="logistic", sampler="smote")
    stage.write().save(f"{tmp_path}/stage")
    assert {p.name: v for p, v in LoanScorer.load(f"{tmp_path}/stage").extractParamMap().items()} == {p.name: v for p, v in stage.extractParamMap().items()}
    fitted = Pipeline(stages=[stage]).fit(rows)
    fitted.write().save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    first, again = ({r["loan_id"]: r["score"] for r in m.transform(rows).collect()} for m in (fitted, loaded))
    assert first == again and len(first) == rows.count()
    assert loaded.transform(rows).columns == [*rows.columns, "score"]
    # Scoring adds no synthetic rows, and weights instead of a sampler give the plain model.
    plain = {r["loan_id"]: r["score"] for r in models.fit_scoring_model(rows).score(rows).collect()}
    assert {r["loan_id"]: r["score"] for r in LoanScorer().fit(rows).transform(rows).collect()} == plain != first
