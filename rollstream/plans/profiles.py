"""Traffic profiles over valid events: volumes, lag, hot accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.functions import time as TB
from rollstream.operators.quantiles import nearest_rank
from rollstream.plans.common import events, split
from rollstream.session import materialize


def _with_account(spark: SparkSession, folder: str) -> DataFrame:
    ev = events(spark, folder)
    return ev.select("seq", "cl", "ts", "arrival_ts", J.as_text(J.field(F.col("payload"), "empId")).alias("empId"))


def class_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of event time and class: events and exact distinct accounts."""
    ev = _with_account(spark, folder).select("seq", "cl", "ts", "empId").distinct()
    keyed = ev.select(TB.bucket("ts", "HOUR").alias("hour"), "cl", "empId")
    # Two-step distinct count: (hour, cl, empId) groups first, so a hot account
    # is combined map-side instead of being carried row by row.
    per_account = keyed.groupBy("hour", "cl", "empId").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("hour", "cl").agg(
        F.sum("n").cast("long").alias("events"), F.count("empId").alias("accounts")
    )


def hot_accounts_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts sending the most valid events, with their share."""
    ev = _with_account(spark, folder).select("seq", "empId").distinct()
    # One row per account (NULL included), written once: both the total and
    # the top k read it, so the queue is parsed a single time.
    per_account = materialize(ev.groupBy("empId").agg(F.count(F.lit(1)).alias("events")))
    total = per_account.select(F.sum("events")).scalar()
    counts = per_account.where(F.col("empId").isNotNull())
    top = counts.orderBy(F.col("events").desc(), F.col("empId").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("empId").asc())).cast("int")
    )
    return ranked.select("rank", "empId", "events", (F.col("events") / total).alias("share"))


def daily_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, UTC day and class: events and first and last event time."""
    ev = _with_account(spark, folder).where(F.col("empId").isNotNull()).select("seq", "cl", "ts", "empId").distinct()
    return ev.groupBy(TB.utc_date("ts").alias("day"), "empId", "cl").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def event_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: how far event time trails arrival, with exact nearest-rank
    p50 and p99, the largest lag and the shares of late and early events."""
    v = split(spark, folder).where("valid").select("seq", "cl", "ts", "arrival_ts").distinct()
    # The narrow (cl, lag) table is written once and read by every pass of
    # the percentile selection, instead of parsing the queue for each pass.
    lag = materialize(v.select("cl", (F.unix_millis("arrival_ts") - F.col("ts")).alias("lag_ms")))
    stats = lag.groupBy("cl").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("lag_ms").alias("max_ms"),
        F.avg(F.when(F.col("lag_ms") > 600000, 1.0).otherwise(0.0)).alias("late_share"),
        F.avg(F.when(F.col("lag_ms") < -600000, 1.0).otherwise(0.0)).alias("early_share"),
    )
    pct = nearest_rank(lag, "cl", "lag_ms", {"p50_ms": (50, 100), "p99_ms": (99, 100)})
    return stats.join(pct, "cl").select(
        "cl", "events", "p50_ms", "p99_ms", "max_ms", "late_share", "early_share"
    )
