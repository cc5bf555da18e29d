"""Validation jobs: decoding, refusal reasons, redeliveries and time buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import time as TB
from rollstream.operators.decode import decode
from rollstream.plans.common import messages, split

#: Redelivered messages (DuckDB dialect).
REDELIVERIES_SQL = """
SELECT seq, count(*) AS copies, min(arrival_ts) AS first_arrival
FROM messages
GROUP BY seq
HAVING count(*) > 1
"""


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each message once: its body as text and the JSON type it holds."""
    return decode(messages(spark, folder)).select("seq", "raw", "kind").distinct()


def extract_class(spark: SparkSession, folder: str) -> DataFrame:
    """The routing class of each message holding a JSON object, with a status
    saying whether ``cl`` is missing or not a string."""
    s = split(spark, folder).where(F.col("kind") == "object")
    cl = F.when(F.col("cl_status") == "ok", F.col("cl_text"))
    return s.select("seq", cl.alias("cl"), F.col("cl_status").alias("status")).distinct()


def extract_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The event time of each message holding a JSON object, in epoch ms,
    with a status saying whether ``ts`` is missing or unusable."""
    s = split(spark, folder).where(F.col("kind") == "object")
    ts = F.when(F.col("ts_status") == "ok", F.col("ts_ms"))
    return s.select("seq", ts.alias("ts"), F.col("ts_status").alias("status")).distinct()


def split_invalid(spark: SparkSession, folder: str) -> DataFrame:
    """Every message once, valid or refused with the first failing reason."""
    return split(spark, folder).select("seq", "valid", "reason", "cl", "ts").distinct()


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Refused messages per UTC arrival day and reason."""
    refused = split(spark, folder).where(~F.col("valid")).select("seq", "arrival_ts", "reason").distinct()
    return refused.groupBy(TB.date_of_timestamp("arrival_ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def dedup_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once, how often, and when first."""
    m = messages(spark, folder)
    return (
        m.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("arrival_ts").alias("first_arrival"))
        .where(F.col("copies") > 1)
    )


def bucket_day(spark: SparkSession, folder: str) -> DataFrame:
    """Start of each valid event's UTC day in epoch ms (archive file names)."""
    v = split(spark, folder).where("valid")
    return v.select("seq", TB.day_ms("ts").alias("day_ms")).distinct()


def bucket_index_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event's time floored to every index granularity."""
    v = split(spark, folder).where("valid").select("seq", "ts").distinct()
    pairs = F.array(
        *[F.struct(F.lit(g).alias("granularity"), TB.bucket("ts", g).alias("bucket")) for g in TB.INDEX_GRANULARITIES]
    )
    return v.select("seq", F.inline(pairs))
