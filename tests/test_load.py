import datetime as dt
import hashlib
import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanlens.operators import clean
from loanlens.plans import load as L
from loanlens.schema import LOANS
from loanlens.sources.tables import Tables
from tests.sql_check import assert_same

CASES = [
    (L.read_loan_book, L.READ_LOAN_BOOK_SQL),
    (L.clean_outliers, L.CLEAN_OUTLIERS_SQL),
    (L.impute_median, L.IMPUTE_MEDIAN_SQL),
    (L.check_invariants, L.IMPUTE_MEDIAN_SQL),
    (L.drop_redundant, L.DROP_REDUNDANT_SQL),
    (L.dedupe_cities, L.DEDUPE_CITIES_SQL),
    (L.assign_surrogate_keys, L.ASSIGN_SURROGATE_KEYS_SQL),
    (L.resolve_city_id, L.RESOLVE_CITY_ID_SQL),
    (L.constraint_violations, L.CONSTRAINT_VIOLATIONS_SQL),
    (L.duplicate_keys, L.DUPLICATE_KEYS_SQL),
    (L.orphan_keys, L.ORPHAN_KEYS_SQL),
    (L.load_quality_report, L.LOAD_QUALITY_REPORT_SQL),
    (L.validate_applications, L.VALIDATE_APPLICATIONS_SQL),
    (L.application_ref, L.APPLICATION_REF_SQL),
    (L.stamp_pending, L.STAMP_PENDING_SQL),
    (L.historical_loans, L.HISTORICAL_LOANS_SQL),
    (L.load_tables, L.LOAD_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_clean_outliers_small_cases(spark):
    rows = [(25.0, 3.0), (144.0, 4.0), (21.0, 123.0), (40.0, 5.0), (None, 50.0), (16.0, -1.0)]
    df = spark.createDataFrame(rows, "person_age double, person_emp_length double")
    got = [tuple(r) for r in clean.clean_outliers(df).collect()]
    assert got == [(25.0, 3.0), (None, None), (21.0, None), (40.0, 5.0), (None, 50.0), (16.0, -1.0)]


def test_impute_fills_gaps_with_the_median_of_cleaned_values(spark, odd):
    column = "person_emp_length"
    cleaned = clean.clean_outliers(Tables(spark, odd).loan_book).select("person_age", column)
    values = [r[column] for r in cleaned.collect()]
    known = [v for v in values if v is not None and not math.isnan(v)]
    assert len(known) < len(values)
    filled = [r[column] for r in clean.impute_median(cleaned, [column]).collect()]
    assert sorted(filled) == sorted(known + [statistics.median(known)] * (len(values) - len(known)))


def test_impute_even_count_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "person_age double")
    out = clean.impute_median(df, ["person_age"]).collect()
    assert sorted(r[0] for r in out) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_check_invariants_raises(spark):
    base = "person_age double, person_emp_length double"
    with pytest.raises(clean.InvariantError, match="NULL person_age"):
        clean.check_invariants(spark.createDataFrame([(None, 1.0)], base))
    with pytest.raises(clean.InvariantError, match="1 rows"):
        clean.check_invariants(spark.createDataFrame([(26.0, 20.0), (40.0, 2.0)], base))


def test_backfill_dates_and_refs(spark, sf001):
    out = L.backfill_loan_dates(spark, sf001).select("loan_date", "data_source", "application_ref")
    stats = out.agg(F.min("loan_date"), F.max("loan_date"), F.count("*"), F.count_distinct("application_ref"),
                    F.max(F.length("application_ref"))).first()
    assert stats[0] >= dt.date(2026, 10, 1) - dt.timedelta(days=720)
    assert stats[1] < dt.date(2026, 10, 1)
    assert stats[2] == stats[3]
    assert stats[4] <= 64
    again = L.backfill_loan_dates(spark, sf001).select("application_ref", "loan_date")
    assert sorted(map(tuple, out.select("application_ref", "loan_date").collect())) == sorted(map(tuple, again.collect()))


def test_conform_flags_overflow(spark):
    from loanlens.operators.normalize import conform_loans
    row = [("c1", "EDUCATION", "A", 1000.005, 1234.5, 36, 1, 0.12345, 10.0, 0.5, dt.date(2026, 1, 1), None, "r1")]
    schema = ("client_id string, loan_intent string, loan_grade string, loan_amnt double, loan_int_rate double, "
              "loan_term_months int, loan_status int, loan_percent_income double, other_debt double, "
              "debt_to_income_ratio double, loan_date date, data_source string, application_ref string")
    out = conform_loans(spark.createDataFrame(row, schema)).first()
    assert str(out["loan_amnt"]) == "1000.01"
    assert out["loan_int_rate"] is None and out["failed"] == ["loan_int_rate"]
    assert str(out["loan_percent_income"]) == "0.1235"
    assert out["data_source"] == "historical"


def test_fractional_ages_round_to_whole_years(spark):
    from loanlens.operators.normalize import _conform

    ages = spark.createDataFrame([(26.5,), (26.4,), (40000.0,), (None,)], "age double")
    assert [r[0] for r in ages.select(_conform("age", "smallint")).collect()] == [27, 26, None, None]


def _half_away(v, dtype):
    """Python restatement of a decimal column's rounding: (value or None, fits)."""
    import decimal

    if v is None:
        return None, True
    if dtype == "smallint":
        n = int(v)
        return (n, True) if -32768 <= n <= 32767 else (None, False)
    prec, scale = (int(x) for x in dtype[len("decimal("):-1].split(","))
    q = decimal.Decimal(repr(float(v))).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)
    return (q, True) if abs(q) < decimal.Decimal(10) ** (prec - scale) else (None, False)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conform_types_match_python_rounding(spark, request, which):
    from loanlens import schema
    from loanlens.operators import normalize

    frame = L.split_tables(spark, request.getfixturevalue(which))
    # made-up rows past each type's range and on rounding halves
    extra = frame.limit(3).withColumns({
        "application_ref": F.concat(F.lit("made-up-"), F.monotonically_increasing_id().cast("string")),
        "loan_amnt": F.lit(1e13), "loan_term_months": F.lit(40000), "debt_to_income_ratio": F.lit(-0.00005),
        "loan_int_rate": F.lit(12.345), "loan_percent_income": F.lit(123.4), "data_source": F.lit(None),
    })
    frame = frame.unionByName(extra.select(*frame.columns))
    load_time = dt.datetime(2026, 12, 31, 8, 0, 0)
    got = normalize.conform_loans(frame, load_time).collect()
    types = {f.name: f.dataType.simpleString() for f in schema.TABLES["loans"].fields}
    targets = sorted(c for c, t in types.items() if t == "smallint" or t.startswith("decimal"))
    want = []
    for r in frame.collect():
        row, failed = r.asDict(), []
        for c in targets:
            v, fits = _half_away(row[c], types[c])
            row[c] = v
            if not fits:
                failed.append(c)
        row["data_source"] = row["data_source"] or "historical"
        want.append((row["application_ref"], tuple(row[c] for c in targets), row["data_source"], tuple(failed)))
    have = [(r["application_ref"], tuple(r[c] for c in targets), r["data_source"], tuple(r["failed"]))
            for r in got]
    assert sorted(have, key=repr) == sorted(want, key=repr)
    assert {r["created_at"] for r in got} == {load_time}
    made_up = [r for r in got if r["application_ref"].startswith("made-up-")]
    assert made_up and all(r["failed"] == ["loan_amnt", "loan_percent_income", "loan_term_months"] for r in made_up)
    assert all(str(r["debt_to_income_ratio"]) == "-0.0001" and str(r["loan_int_rate"]) == "12.35" for r in made_up)
    assert all(r["data_source"] == "historical" for r in made_up)
