import numpy as np
import pytest

from loanlens.operators import calibrate
from loanlens.plans import decisions, modelling
from loanlens.plans.portfolio import pending_features
from loanlens.sources.tables import Tables


def least_squares(rates: list[float], weights: list[int]) -> list[float]:
    """The non-decreasing fit by its min-max formula, for short lists."""
    r, w = np.array(rates), np.array(weights, float)

    def mean(a: int, b: int) -> float:
        return (r[a : b + 1] * w[a : b + 1]).sum() / w[a : b + 1].sum()

    return [max(min(mean(a, b) for b in range(i, len(r))) for a in range(i + 1)) for i in range(len(r))]


def check(rows):
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model_version"], []).append(r)
    for own in by_model.values():
        own.sort(key=lambda r: r["score"])
        got = [r["probability"] for r in own]
        assert all(a <= b + 1e-12 for a, b in zip(got, got[1:])) and 0 <= got[0] and got[-1] <= 1
        assert sum(r["n"] * r["probability"] for r in own) == pytest.approx(sum(r["n"] * r["default_rate"] for r in own))
    return by_model


def test_matches_least_squares(spark):
    rng = np.random.default_rng(4)
    data = [(f"m{i % 2}" if i % 7 else None, float(rng.integers(0, 25)) / 25, int(rng.random() < 0.4)) for i in range(400)]
    data += [("m0", None, 1), ("m0", float("nan"), 1), ("m0", 0.5, None)]
    scored = spark.createDataFrame(data, "model_version string, score double, label int")
    by_model = check(calibrate.calibrate_scores(scored).collect())
    assert set(by_model) == {None, "m0", "m1"} and sum(r["n"] for own in by_model.values() for r in own) == 400
    for own in by_model.values():
        want = least_squares([r["default_rate"] for r in own], [r["n"] for r in own])
        assert [r["probability"] for r in own] == pytest.approx(want)
    assert calibrate.calibrate_scores(scored.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_logged_scores(spark, request, which):
    assert check(decisions.calibrate_scores(spark, request.getfixturevalue(which)).collect())


def test_forecast_adds_up(spark):
    """Made-up scores: defaults are certain from 0.6 on and never happen below."""
    known = spark.createDataFrame([(0.1, 0), (0.3, 0), (0.6, 1), (0.9, 1)], "score double, label int")
    calibration = calibrate.fit_calibration(calibrate.outcome_rates(known))
    scored = spark.createDataFrame([("A", 100.0, 0.2), ("A", 50.0, 0.7), (None, 10.0, 1.0)], "loan_grade string, loan_amnt double, score double")
    unscored = spark.createDataFrame([("A",), ("B",)], "loan_grade string")
    got = {r[0]: (r[1], r[2], float(r[3]), r[4], r[5]) for r in calibrate.forecast_losses(scored, unscored, calibration).collect()}
    assert got == {"A": (3, 2, 150.0, 1.0, 50.0), "B": (1, 0, 0.0, 0.0, 0.0), None: (1, 1, 10.0, 1.0, 10.0)}


def test_pending_losses(spark, tiny):
    rows = modelling.forecast_pending_losses(spark, tiny, n_trees=5).collect()
    assert sum(r["n_loans"] for r in rows) == pending_features(Tables(spark, tiny)).count()
    for r in rows:
        assert 0 <= r["expected_defaults"] <= r["n_scored"] <= r["n_loans"] and r["expected_loss"] <= r["amount"]
