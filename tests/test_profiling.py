import pytest
from pyspark.sql import functions as F

from loanlens.functions.ordering import row_positions
from loanlens.operators import profile
from loanlens.plans import profiling as P
from loanlens.plans.portfolio import ml_features
from tests.sql_check import assert_same

CASES = [
    (P.null_profile, P.NULL_PROFILE_SQL),
    (P.missing_rate_by_group, P.MISSING_RATE_BY_GROUP_SQL),
    (P.value_frequencies, P.VALUE_FREQUENCIES_SQL),
    (P.default_rate_by_category, P.DEFAULT_RATE_BY_CATEGORY_SQL),
    (P.separation_scan, P.SEPARATION_SCAN_SQL),
    (P.variance_ratio_scan, P.VARIANCE_RATIO_SCAN_SQL),
    (P.single_feature_auc, P.SINGLE_FEATURE_AUC_SQL),
    (P.box_stats_by_group, P.BOX_STATS_BY_GROUP_SQL),
    (P.range_audit, P.RANGE_AUDIT_SQL),
    (P.imputation_histograms, P.IMPUTATION_HISTOGRAMS_SQL),
    (P.numeric_profile, P.NUMERIC_PROFILE_SQL),
    (P.redundant_column_scan, P.REDUNDANT_COLUMN_SCAN_SQL),
    (P.key_dependency_audit, P.KEY_DEPENDENCY_AUDIT_SQL),
    (P.feature_domains, P.FEATURE_DOMAINS_SQL),
    (P.tail_audit, P.TAIL_AUDIT_SQL),
    (P.block_default_rates, P.BLOCK_DEFAULT_RATES_SQL),
    (P.leakage_report, P.LEAKAGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql, tol=1e-7)


def test_approx_quantiles_within_rank_error(spark, sf001):
    approx = P.approx_feature_quantiles(spark, sf001).collect()
    features = ml_features(spark, sf001)
    for r in approx:
        col = features.where(F.col(r["column"]).isNotNull()).select(F.col(r["column"]).cast("double").alias("v"))
        n = col.count()
        below = col.where(F.col("v") < r["value"]).count()
        at_or_below = col.where(F.col("v") <= r["value"]).count()
        target = r["p"] * n
        # some rank within [below, at_or_below] lies within 0.001 n of p n
        assert below - 0.001 * n - 1 <= target <= at_or_below + 0.001 * n + 1


def test_sample_from_profile(spark, sf001):
    a = P.sample_from_profile(spark, sf001, n=3000, seed=7)
    rows = a.collect()
    assert len(rows) == 3000
    assert min(r["loan_amnt"] for r in rows) >= 1
    assert min(r["loan_int_rate"] for r in rows) >= 0
    again = P.sample_from_profile(spark, sf001, n=3000, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    hist = spark.read.parquet(f"{sf001}/loans.parquet").where("data_source = 'historical'")
    seen = {r[0] for r in hist.select("loan_intent").distinct().collect()}
    assert {r["loan_intent"] for r in rows} <= seen
    clients = {r[0] for r in hist.select("client_id").distinct().collect()}
    assert {r["client_id"] for r in rows} <= clients


def test_sample_shares_follow_history(spark, sf001):
    import math

    n = 20000
    sample = P.sample_from_profile(spark, sf001, n=n, seed=3)
    hist = spark.read.parquet(f"{sf001}/loans.parquet").where("data_source = 'historical'")
    for col in ("loan_intent", "loan_grade", "loan_term_months"):
        h = hist.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("v")).count().collect()
        total = sum(r["count"] for r in h)
        got = {r["v"]: r["count"] / n for r in sample.groupBy(F.col(col).cast("string").alias("v")).count().collect()}
        for r in h:
            p = r["count"] / total
            assert abs(got.get(r["v"], 0.0) - p) <= 0.01 + 4 * math.sqrt(p * (1 - p) / n)


def test_missing_rate_rounds_exact_halves_to_even(spark):
    from loanlens.operators.profile import missing_rate_by_group

    rows = [("a", None if i < 23 else 1.0) for i in range(160)] + [("b", None if i < 49 else 1.0) for i in range(160)]
    got = missing_rate_by_group(spark.createDataFrame(rows, "g string, v double"), (("v", "g"),)).collect()
    assert {r.group: r.pct_missing for r in got} == {"a": 14.38, "b": 30.62}


def test_missing_rate_rounds_exact_halves_to_even(spark):
    rows = spark.createDataFrame([("a", None if i < 23 else 1.0) for i in range(160)] + [("b", None if i < 49 else 1.0) for i in range(160)], "g string, v double")
    got = {r["group"]: r["pct_missing"] for r in profile.missing_rate_by_group(rows, [("v", "g")]).collect()}
    assert got == {"a": 14.38, "b": 30.62}


def test_no_correlation_with_a_column_that_is_constant_where_both_are_known(spark):
    rows = spark.createDataFrame([(0.1, float(i)) for i in range(7)] + [(55.3, None)], "x double, y double")
    got = profile.redundant_column_scan(rows).first()
    assert (got["n"], got["corr"]) == (7, None)


def test_positions_of_ids_beyond_double_precision(spark):
    ids = [(1 << 53) + i for i in range(40)]
    got = row_positions(spark.createDataFrame([(i,) for i in reversed(ids)], "loan_id long"), "loan_id").collect()
    assert sorted((r["loan_id"], r["position"]) for r in got) == [(i, n) for n, i in enumerate(ids)]
