import pytest

from loanlens.plans import portfolio
from tests.sql_check import assert_same

CASES = [
    (portfolio.ml_features, portfolio.ML_FEATURES_SQL),
    (portfolio.grade_summary, portfolio.GRADE_SUMMARY_SQL),
    (portfolio.country_summary, portfolio.COUNTRY_SUMMARY_SQL),
    (portfolio.monthly_disbursement, portfolio.MONTHLY_DISBURSEMENT_SQL),
    (portfolio.city_summary, portfolio.CITY_SUMMARY_SQL),
    (portfolio.portfolio_kpis, portfolio.PORTFOLIO_KPIS_SQL),
    (portfolio.partial_months, portfolio.PARTIAL_MONTHS_SQL),
    (portfolio.segment_rate_spread, portfolio.SEGMENT_RATE_SPREAD_SQL),
    (portfolio.avg_loan_amnt_by_age_bucket, portfolio.AVG_LOAN_AMNT_BY_AGE_BUCKET_SQL),
    (portfolio.default_rate_by_grade, portfolio.DEFAULT_RATE_BY_GRADE_SQL),
    (portfolio.util_rank_in_country, portfolio.UTIL_RANK_IN_COUNTRY_SQL),
    (portfolio.dashboard_aggregates, portfolio.DASHBOARD_AGGREGATES_SQL),
    (portfolio.vintage_default_rates, portfolio.VINTAGE_DEFAULT_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_dashboard_writes_tables(spark, sf001, tmp_path):
    paths = portfolio.write_dashboard(spark, sf001, str(tmp_path / "dash"))
    assert set(paths) >= {"grade_summary", "country_summary", "city_summary", "monthly_disbursement",
                          "portfolio_kpis", "partial_months"}
    assert spark.read.parquet(paths["portfolio_kpis"]).count() == 1
