import datetime as dt
import hashlib
import tempfile

from pyspark.sql import functions as F
from loanlens.sources.tables import Tables
from loanlens.streaming.intake import daily_intake, stream_daily_intake

CMP = ["loan_id", "application_ref", "client_id", "loan_intent", "loan_grade", "loan_amnt", "loan_int_rate",
       "loan_term_months", "loan_status", "loan_percent_income", "other_debt", "debt_to_income_ratio",
       "loan_date", "data_source"]


def test_stream_daily_intake_matches_batch(spark, tiny):
    root = tempfile.mkdtemp(prefix="run-")
    got = stream_daily_intake(spark, tiny, root)
    apps = Tables(spark, tiny).applications
    want = daily_intake(apps.select("seq", "application_date", "client_id", "received_at"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    late = got.agg(F.sum("n_late")).first()[0]
    assert late >= 0
    assert got.agg(F.sum("n_applications")).first()[0] == apps.select("seq").distinct().count()


def test_intake_refreshes_only_new_days(spark, tiny):
    from loanlens.streaming.intake import run_intake

    work = tempfile.mkdtemp(prefix="run-")
    apps = Tables(spark, tiny).applications
    apps.where("application_date < date'2026-11-01'").coalesce(1).write.parquet(f"{work}/applications.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    first = run_intake(spark, work, root, max_files_per_trigger=1)
    apps.where("application_date >= date'2026-10-25'").coalesce(1).write.mode("append").parquet(
        f"{work}/applications.parquet")
    second = run_intake(spark, work, root, max_files_per_trigger=1)
    got = spark.read.parquet(*second["days"].values()).drop("day")
    want = daily_intake(apps.select("seq", "application_date", "client_id", "received_at"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    untouched = [d for d in first["days"] if d < "2026-10-25"]
    assert untouched and all(first["days"][d] == second["days"][d] for d in untouched)
