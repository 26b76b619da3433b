import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as feat
from loanlens.operators import models
from loanlens.plans import decisions as D
from loanlens.plans import load as L
from loanlens.plans import modelling as M
from loanlens.plans.portfolio import ml_features


def test_split_tables_frames(spark, sf001):
    from loanlens.operators.normalize import split_tables

    dated = L.backfill_loan_dates(spark, sf001)
    frames = split_tables(dated)
    n = dated.count()
    assert frames["loans"].count() == n and frames["customers"].count() == n and frames["credit_bureau"].count() == n
    assert frames["loans"].select("application_ref").distinct().count() == n
    assert frames["cities"].count() == dated.select("country", "state", "city").distinct().count()
    assert "loan_id" not in frames["loans"].columns
    row = frames["customers"].join(dated.select(F.col("client_ID").alias("client_id"), "person_age"), "client_id").first()
    assert row["age"] == row["person_age"]


def test_approx_deciles_within_rank_error(spark, sf001):
    scored = D.scored(spark, sf001)
    approx = D.approx_score_deciles(spark, sf001).orderBy("bin").collect()
    scores = sorted(r["score"] for r in scored.collect())
    n = len(scores)
    inner = [r["lower"] for r in approx[1:]]
    for k, edge in enumerate(inner, start=1):
        lo = sum(1 for s in scores if s < edge)
        hi = sum(1 for s in scores if s <= edge)
        assert edge in scores
        assert lo - 0.001 * n - 1 <= k * n / 10 <= hi + 0.001 * n + 1
    assert sum(r["n"] for r in approx) == n


def test_preprocess_matches_scale_and_one_hot(spark, sf001):
    vec = {r["form_id"]: r for r in M.preprocess_features(spark, sf001).collect()}
    scaled = {r["form_id"]: r for r in M.standard_scale(spark, sf001).collect()}
    hot = {}
    for r in M.one_hot_encode(spark, sf001).collect():
        hot.setdefault(r["form_id"], {})[r["feature"]] = r["value"]
    some = list(vec)[:50]
    for fid in some:
        names = vec[fid]["feature_names"]
        values = dict(zip(names, vec[fid]["features"]))
        for c in scaled[fid].asDict():
            if c != "form_id":
                assert values[c] == pytest.approx(scaled[fid][c])
        for f, v in hot[fid].items():
            assert values[f] == v


def test_scores_follow_the_coefficients(spark, sf001):
    rows = feat.complete_rows(ml_features(spark, sf001))
    model = models.fit_scoring_model(rows, "at_application", "logistic")
    coefs = dict(models.logistic_coefficients(model))
    forms = M.valid_forms(spark, sf001)
    scored = model.score(forms, keep=["form_id"], features=True).collect()
    b = np.array([coefs[f] for f in model.feature_names])
    for r in scored[:100]:
        z = coefs["(intercept)"] + float(np.dot(b, r["feature_values"]))
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)
    again = {r["form_id"]: r["score"] for r in model.score(forms.limit(20), keep=["form_id"]).collect()}
    first = {r["form_id"]: r["score"] for r in scored}
    assert all(first[k] == v for k, v in again.items())


def test_boosted_beats_no_skill_on_held_out_rows(spark, sf001):
    labelled = ml_features(spark, sf001).where("loan_status IS NOT NULL")
    data = labelled.join(feat.stratified_split(labelled), "loan_id")
    res = M._holdout_metrics(data, "at_application", "boosted", None, n_trees=20)
    base = data.where("part = 'test'").agg(F.avg("loan_status")).first()[0]
    assert res["roc_auc"] > 0.6 and res["pr_auc"] > base


def test_cross_validation_summary(spark, sf001):
    out = {r["fold"]: r for r in M.cross_validate(spark, sf001).collect()}
    folds = [out[str(i)] for i in range(5)]
    mean = sum(r["roc_auc"] for r in folds) / 5
    std = math.sqrt(sum((r["roc_auc"] - mean) ** 2 for r in folds) / 5)
    assert out["mean"]["roc_auc"] == pytest.approx(mean) and out["std"]["roc_auc"] == pytest.approx(std)
    assert all(0.5 < r["roc_auc"] <= 1 for r in folds)


def test_compare_models_structure(spark, sf001):
    rows = {(r["model"], r["feature_set"]): r for r in M.compare_models(spark, sf001, n_trees=20).collect()}
    assert rows[("no_skill", "none")]["roc_auc"] == pytest.approx(0.5)
    for k in ("logistic", "boosted"):
        p, a = rows[(k, "portfolio")], rows[(k, "at_application")]
        assert p["leakage_premium_roc_auc"] == pytest.approx(p["roc_auc"] - a["roc_auc"])


def test_score_applications_restates_logistic(spark, sf001):
    model = M._logistic(spark, sf001)
    forms = M.valid_forms(spark, sf001)
    scored = model.score(forms, keep=["form_id"], features=True).collect()
    coefs = dict(models.logistic_coefficients(model))
    b = np.array([coefs[f] for f in model.feature_names])
    for r in scored:
        z = coefs["(intercept)"] + float(np.dot(b, np.array(r["feature_values"], dtype=float)))
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9, abs=1e-12)
        assert 0 < r["score"] < 1
    # a form's score does not depend on which other forms are scored with it
    some = model.score(forms.where(F.col("form_id") % 2 == 0), keep=["form_id"]).collect()
    by_id = {r["form_id"]: r["score"] for r in scored}
    assert some and all(by_id[r["form_id"]] == r["score"] for r in some)
    job = {r["form_id"]: r["score"] for r in M.score_applications(spark, sf001).collect()}
    assert job.keys() == by_id.keys()
    assert all(job[k] == pytest.approx(v, rel=1e-9) for k, v in by_id.items())


def test_holdout_cv_agreement_arithmetic(spark, sf001):
    rows = {r["metric"]: r for r in M.holdout_cv_agreement(spark, sf001).collect()}
    assert set(rows) == {"roc_auc", "pr_auc"}
    for r in rows.values():
        assert 0 < r["holdout"] <= 1 and 0 < r["cv_mean"] <= 1
        assert r["gap"] == pytest.approx(abs(r["holdout"] - r["cv_mean"]))
        assert r["ok"] == (r["gap"] < 0.02)


@pytest.fixture(scope="module")
def small_bundle(spark, tiny):
    return M.ensure_bundle(spark, tiny, n_trees=8)


def test_price_cutoffs_on_known_scores(spark):
    """Two defaults of 1000 and two good loans that would earn 100 each; only the cutoff between them costs nothing."""
    scored = spark.createDataFrame([(1, 0, 0.9, 1), (2, 0, 0.8, 1), (3, 1, 0.3, 0), (4, 1, 0.2, 0), (5, 1, 0.5, None)], "loan_id long, fold int, score double, label int")
    terms = spark.createDataFrame([(i, 1000.0, None if i == 4 else 10.0, 12) for i in range(1, 6)], "loan_id long, loan_amnt double, loan_int_rate double, loan_term_months int")
    got = M.price_cutoffs(scored, terms).collect()
    assert {(r["n"], r["threshold"], r["avg_cost"], r["recommended"]) for r in got} == {(4, 0.305, 0.0, 0.31)}
