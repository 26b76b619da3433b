import tempfile

import pytest

from loanlens.operators import audits
from loanlens.plans import monitoring as m
from tests.sql_check import assert_same

CASES = [
    (m.reconcile_daily_ingest, m.RECONCILE_DAILY_INGEST_SQL),
    (m.input_drift_report, m.INPUT_DRIFT_REPORT_SQL),
    (m.protected_group_audit, m.PROTECTED_GROUP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, tol=1e-7)


def test_drift_of_a_shifted_number_and_a_new_category(spark):
    schema = "same double, moved double, kind string"
    old = spark.createDataFrame([(float(i % 50), float(i), "a" if i % 2 else "b") for i in range(1000)], schema)
    new = spark.createDataFrame([(float(i % 50), float(i + 500), "a" if i % 4 else "c") for i in range(1000)] + [(float("nan"), None, None)], schema)
    got = {r["field"]: r for r in audits.input_drift(old, new, ["same", "moved"], ["kind"]).collect()}
    assert got["same"]["psi"] < 0.02 and got["moved"]["psi"] > 2 and got["kind"]["psi"] > 1
    assert got["moved"]["unseen_share"] == pytest.approx(500 / 1001) and got["kind"]["unseen_share"] == pytest.approx(250 / 1001)
    assert got["same"]["new_null_share"] == pytest.approx(1 / 1001) and got["same"]["old_null_share"] == 0


def test_segments_without_outcomes_or_names(spark):
    decisions = spark.createDataFrame([(i, "v1", 0.1, d) for i, d in enumerate(["APPROVE", "REJECT", "APPROVE", "APPROVE", "REJECT"])], "loan_id long, model_version string, score double, decision string")
    people = spark.createDataFrame([(0, 0, "F"), (1, 0, "F"), (2, None, "M"), (3, 1, None), (4, 1, None)], "loan_id long, loan_status int, gender string")
    got = {r["segment"]: tuple(r)[3:] for r in audits.group_audit(decisions, people, ["gender"]).collect()}
    assert got == {"F": (2, 0.5, 0.5, 0.5, None), "M": (1, 1.0, 1.0, None, None), None: (2, 0.5, 0.5, None, 0.5)}
