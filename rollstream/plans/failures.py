"""Failure jobs: bursts of failed cube writes, causes, and what tripped cubes missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.operators import failures as FL
from rollstream.operators import routing as R
from rollstream.plans.common import configure, split
from rollstream.sources.tables import read_cube_failures, read_cube_versions

#: Failure runs stated as one sequential window over each cube's log (DuckDB
#: dialect): a test of the sliced computation in ``failure_bursts``.
FAILURE_RUNS_SQL = """
WITH f AS (SELECT DISTINCT cube, seq, failed_at, cause FROM cube_failures),
ordered AS (
  SELECT *, failed_at - lag(failed_at) OVER w AS gap, row_number() OVER w AS rn
  FROM f
  WINDOW w AS (PARTITION BY cube ORDER BY failed_at, seq, cause NULLS FIRST)
),
runs AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 500 THEN 1 ELSE 0 END)
              OVER (PARTITION BY cube ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run_id
  FROM ordered
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY cube, run_id ORDER BY rn) AS pos FROM runs
)
SELECT cube, min(failed_at) AS run_start, max(failed_at) AS run_end,
       count(*) AS failures, max(CASE WHEN pos = 21 THEN seq END) AS trip_seq
FROM numbered
GROUP BY cube, run_id
"""

#: Failures per cube and cause (DuckDB dialect).
FAILURE_CAUSES_SQL = """
WITH f AS (SELECT DISTINCT cube, seq, failed_at, cause FROM cube_failures)
SELECT cube, cause, count(*) AS failures,
       make_timestamp(min(failed_at) * 1000) AS first_at,
       make_timestamp(max(failed_at) * 1000) AS last_at,
       count(DISTINCT seq) AS events
FROM f
GROUP BY cube, cause
"""


def _failures(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_cube_failures(spark, folder)


def failure_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Per cube, runs of failures at most 500 ms apart and the 21st failure of
    a run, which trips the cube."""
    return FL.failure_runs(_failures(spark, folder)).select("cube", "run_start", "run_end", "failures", "trip_seq")


def failure_cause_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cube and cause: failures logged, first and last time, distinct events."""
    f = _failures(spark, folder).distinct()
    per_seq = f.groupBy("cube", "cause", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.min("failed_at").alias("lo"), F.max("failed_at").alias("hi")
    )
    return per_seq.groupBy("cube", "cause").agg(
        F.sum("n").cast("long").alias("failures"),
        F.timestamp_millis(F.min("lo")).alias("first_at"),
        F.timestamp_millis(F.max("hi")).alias("last_at"),
        F.count(F.lit(1)).alias("events"),
    )


def stream_cube_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Cubes tripped by a failure burst, when, and how many routed events they
    missed from then on while the archive kept taking them."""
    tripped = FL.trips(_failures(spark, folder)).withColumn("tripped_at", F.timestamp_millis("tripped_at"))
    v = split(spark, folder).where("valid").select("seq", "arrival_ts", "cl").distinct()
    routed = R.route_as_of(v, R.in_force_routes(read_cube_versions(spark, folder)))
    # one row per tripped cube: broadcast after the size check
    after = routed.join(R.checked_broadcast(tripped), "cube").where(F.col("arrival_ts") >= F.col("tripped_at"))
    missed = after.select("cube", "seq").distinct().groupBy("cube").agg(F.count(F.lit(1)).alias("missed"))
    return tripped.join(missed, "cube", "left").select(
        "cube", "tripped_at", F.coalesce("missed", F.lit(0)).cast("long").alias("missed")
    )
