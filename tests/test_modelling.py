import json
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as feat
from loanlens.operators import models
from loanlens.operators.smote import _block_pair_knn, _target_cells, nearest_neighbours, smote
from loanlens.plans import modelling as M
from loanlens.plans.portfolio import ml_features
from loanlens.schema import model_inputs
from tests.sql_check import assert_same

CASES = [
    (M.select_feature_set, M.SELECT_FEATURE_SET_SQL),
    (M.class_weights, M.CLASS_WEIGHTS_SQL),
    (M.standard_scale, M.STANDARD_SCALE_SQL),
    (M.one_hot_encode, M.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, tol=1e-9)


def test_feature_set_unknown_raises():
    with pytest.raises(ValueError, match="unknown feature set"):
        model_inputs("everything")


def test_split_quotas_and_stability(spark, sf001):
    labelled = ml_features(spark, sf001).where("loan_status IS NOT NULL")
    split = feat.stratified_split(labelled)
    joined = split.join(labelled, "loan_id")
    n = labelled.count()
    n_test = split.where("part = 'test'").count()
    assert split.count() == n and n_test == math.ceil(0.2 * n - 1e-9)
    for label, cnt in joined.groupBy("loan_status").count().collect():
        t = joined.where((F.col("loan_status") == label) & (F.col("part") == "test")).count()
        assert t in (math.floor(0.2 * cnt), math.ceil(0.2 * cnt))
    again = feat.stratified_split(labelled.repartition(3))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_kfold_balance(spark, sf001):
    labelled = ml_features(spark, sf001).where("loan_status IS NOT NULL")
    folds = feat.stratified_kfold(labelled).join(labelled, "loan_id")
    sizes = folds.groupBy("loan_status", "fold").count().collect()
    for label in (0, 1):
        s = [r["count"] for r in sizes if r["loan_status"] == label]
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_preprocessor_learns_nothing_from_rows_it_scores(spark, sf001):
    rows = ml_features(spark, sf001)
    fitted, scored = rows.where("country = 'Canada' AND loan_term_months < 60"), rows.where("country <> 'Canada'")
    pre = feat.Preprocessor.fit(fitted, ["loan_amnt"], ["country"])
    amounts = [float(r[0]) for r in fitted.select("loan_amnt").collect()]
    assert pre.feature_names == ["loan_amnt", "country_Canada"]
    want = {r[0]: (float(r[1]) - np.mean(amounts)) / np.std(amounts) for r in scored.select("loan_id", "loan_amnt").collect()}
    got = {r["loan_id"]: r["features"] for r in pre.transform(scored).collect()}
    assert got.keys() == want.keys()
    assert all(x == pytest.approx(want[i]) and known == 0.0 for i, (x, known) in got.items())


def test_logistic_matches_direct_solve(spark, sf001):
    rows = feat.complete_rows(ml_features(spark, sf001))
    model = models.fit_scoring_model(rows, "at_application", "logistic")
    frame = models.training_frame(rows, model.preprocessor).collect()
    X = np.array([r["features"] for r in frame])
    y = np.array([r["label"] for r in frame], dtype=float)
    p, n = y.sum(), len(y) - y.sum()
    w = np.where(y == 1, len(y) / (2 * p), len(y) / (2 * n))
    Xb = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(50):
        mu = 1 / (1 + np.exp(-Xb @ beta))
        grad = Xb.T @ (w * (mu - y)) + reg @ beta
        hess = Xb.T @ (Xb * (w * mu * (1 - mu))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    coefs = dict(models.logistic_coefficients(model))
    got = np.array([coefs[f] for f in model.feature_names] + [coefs["(intercept)"]])
    assert np.allclose(got, beta, atol=1e-4)


def _brute_force_knn(pts, k):
    out = {}
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(1))
        out[i] = [j for _, j in sorted((d[j], j) for j in range(len(pts)) if j != i)[:k]]
    return out


def _knn_lists(spark, pts, block_rows):
    rows = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)],
                                 "loan_id long, features array<double>")
    got = {}
    for r in nearest_neighbours(rows, k=5, block_rows=block_rows).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["cand_id"]))
    return {q: [c for _, c in sorted(v)] for q, v in got.items()}


@pytest.mark.parametrize("block_rows", [8, 1000])
def test_smote_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(60, 3)).round(1)  # rounding creates ties
    want = _brute_force_knn(pts, 5)
    assert _knn_lists(spark, pts, block_rows) == want


def test_smote_neighbours_with_hot_duplicate_vector(spark):
    # A third of the rows share one vector; a few vectors repeat up to the tie limit.
    rng = np.random.default_rng(11)
    base = rng.normal(size=(40, 4)).round(1)
    pts = np.vstack([base, np.repeat(base[:1], 25, axis=0), np.repeat(base[1:2], 6, axis=0),
                     np.repeat(base[2:3], 3, axis=0)])
    pts = pts[rng.permutation(len(pts))]
    want = _brute_force_knn(pts, 5)
    assert _knn_lists(spark, pts, 6) == want


def test_smote_balances_and_interpolates(spark):
    rng = np.random.default_rng(5)
    data = [(i, 1 if i % 5 == 0 else 0, [float(v) for v in rng.normal(size=2)]) for i in range(100)]
    rows = spark.createDataFrame(data, "loan_id long, label int, features array<double>")
    out = smote(rows, seed=42).collect()
    synth = [r for r in out if r["synthetic"]]
    assert len(out) == 100 + 60 and len(synth) == 60
    assert sum(1 for r in out if r["label"] == 1) == sum(1 for r in out if r["label"] == 0)
    again = smote(rows, seed=42).where("synthetic").collect()
    assert sorted(tuple(r["features"]) for r in synth) == sorted(tuple(r["features"]) for r in again)


def test_smote_keeps_unlabelled_loans_and_draws_between_defaults(spark):
    # Made-up loans: defaults lie on the line y = 2x, one loan has no label.
    data = [(i, 1, [float(i), 2.0 * i]) for i in range(8)] + [(i, 0, [50.0, float(i)]) for i in range(8, 30)] + [(30, None, [3.0, 3.0])]
    out = smote(spark.createDataFrame(data, "loan_id long, label int, features array<double>")).collect()
    assert sorted((r["loan_id"], r["label"], r["features"]) for r in out if not r["synthetic"] and r["label"] is not None) == sorted(data[:30])
    assert [(r["loan_id"], r["features"]) for r in out if r["label"] is None] == [(30, [3.0, 3.0])]
    drawn = [r["features"] for r in out if r["synthetic"]]
    assert len(drawn) == 22 - 8
    assert all(y == pytest.approx(2 * x) and 0 <= x <= 7 for x, y in drawn)


def test_approximate_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(8)
    pts = rng.normal(size=(40, 12))[rng.integers(0, 40, 2500)] + rng.normal(size=(2500, 12)) * 0.7
    pts[:300] = pts[0]  # a vector that many rows share
    rows = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "loan_id long, features array<double>")
    got = nearest_neighbours(rows, recall=0.95, cell_rows=60).collect()
    assert len(got) == 5 * len(pts) == len({(r["query_id"], r["cand_id"]) for r in got}) and all(r["query_id"] != r["cand_id"] for r in got)
    true = {}
    for i, p in enumerate(pts):
        true[i] = np.partition(np.sqrt(((np.delete(pts, i, 0) - p) ** 2).sum(1)), 4)[4]
    assert sum(r["dist"] <= true[r["query_id"]] * (1 + 1e-9) for r in got) > 0.93 * len(got)


def test_approximate_neighbours_of_few_rows_are_all_others(spark):
    rows = spark.createDataFrame([(i, [float(i)]) for i in range(4)], "loan_id long, features array<double>")
    assert nearest_neighbours(rows, recall=0.9, cell_rows=1).count() == 12
    assert nearest_neighbours(rows.limit(0), recall=0.9).count() == 0


def test_default_neighbours_of_the_book(spark, sf001):
    got = M.approx_default_neighbours(spark, sf001).collect()
    defaults = M.fitting_rows(spark, sf001).where("loan_status = 1").count()
    assert len(got) == 5 * defaults and {r["position"] for r in got} == {1, 2, 3, 4, 5}


def test_a_block_of_neighbours_needs_no_difference_of_every_pair():
    """2,000 against 20,000 rows of 40 features: all differences at once would take 12 GB, row by row over ten seconds."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(20_000, 40)).round(1) + 1000.0
    rows = pd.DataFrame({"loan_id": np.arange(len(x)), "features": list(x)})
    began = time.process_time()
    got = _block_pair_knn(5)(rows[:2000], rows.sample(frac=1, random_state=1))
    assert time.process_time() - began < 10
    assert len(got) == 10_000
    for i in range(0, 2000, 400):
        d = ((x - x[i]) ** 2).sum(1)
        d[i] = np.inf
        assert got["cand_id"][got["query_id"] == i].tolist() == np.argsort(d, kind="stable")[:5].tolist()


def test_copies_for_many_cells_are_handed_on_in_portions():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(5000, 6))
    rows = pd.DataFrame({"loan_id": np.arange(5000), "features": list(x), "cell": np.zeros(5000, int)})
    cells = _target_cells(x[:40], np.arange(40), np.full(40, 125), np.full(40, 9.0), 5, reach=30)
    parts = list(cells([rows]))
    assert sum(map(len, parts)) >= 30 * 5000 and max(map(len, parts)) <= 20_000
