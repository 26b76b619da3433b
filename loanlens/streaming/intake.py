"""Streaming intake tracking of the application feed.

Micro-batches land the few columns the report needs, partitioned by
application date, one folder per epoch (rewritten whole if a batch is
replayed), and record which dates they carry; the stream keeps no growing
state. The per-day table is then brought up to date for the dates touched
since it was last computed, reading only those dates' landed folders. A
replayed application (same seq) counts once and a late one counts toward its
own application_date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.streams import read_stream
from loanlens.streaming import state
from loanlens.streaming.upsert import stream_root

LANDED_SCHEMA = "seq bigint, application_date date, client_id string, received_at timestamp"
DAILY_SCHEMA = ("application_date date, n_applications bigint, n_clients bigint, n_late bigint, "
                "first_received timestamp, last_received timestamp")


def daily_intake(landed: DataFrame) -> DataFrame:
    """Per application_date: applications, clients, late arrivals and arrival span."""
    rows = landed.dropDuplicates(["seq"])
    day_end = F.to_timestamp(F.date_add("application_date", 1))
    return rows.groupBy("application_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_applications"),
        F.count_distinct("client_id").cast("bigint").alias("n_clients"),
        F.count_if(F.col("received_at") >= day_end).cast("bigint").alias("n_late"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def _land(spark: SparkSession, root: str):
    def land(df: DataFrame, epoch: int) -> None:
        path = state.version_path(root, epoch)
        if state.is_committed(spark, path):
            return
        rows = df.select("seq", "application_date", "client_id", "received_at")
        days = sorted(str(r[0]) for r in rows.select("application_date").distinct().collect())
        rows.withColumn("day", F.col("application_date")).write.mode("overwrite").partitionBy("day").parquet(
            f"{path}/landed")
        state.write_json(spark, f"{path}/days.json", days)
        state.commit(spark, path)
    return land


def refresh_daily(spark: SparkSession, root: str) -> dict:
    """Recompute the per-day rows of dates landed since the last refresh; returns the day manifest."""
    manifest = state.read_json(spark, f"{root}/daily/manifest.json", {"through": -1, "days": {}})
    versions = state.committed_versions(spark, root)
    days_of = {v: state.read_json(spark, f"{state.version_path(root, v)}/days.json", []) for v in versions}
    touched = sorted({d for v in versions if v > manifest["through"] for d in days_of[v]})
    if touched:
        last = versions[-1]
        paths = [f"{state.version_path(root, v)}/landed/day={d}" for d in touched for v in versions if d in days_of[v]]
        landed = spark.read.schema(LANDED_SCHEMA).parquet(*paths)
        out = f"{root}/daily/r{last:012d}"
        daily_intake(landed).withColumn("day", F.col("application_date")).write.mode("overwrite") \
            .partitionBy("day").parquet(out)
        days = dict(manifest["days"])
        for d in touched:
            days[d] = f"{out}/day={d}"
        manifest = {"through": last, "days": days}
        state.write_json(spark, f"{root}/daily/manifest.json", manifest)
    return manifest


def run_intake(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> dict:
    query = (
        read_stream(spark, folder, "applications", max_files_per_trigger).writeStream
        .foreachBatch(_land(spark, root))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return refresh_daily(spark, root)


def stream_daily_intake(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The per-day intake table after reading the whole feed as a stream."""
    root = root or stream_root(spark, folder, "daily_intake")
    manifest = run_intake(spark, folder, root)
    if not manifest["days"]:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(*manifest["days"].values())
