"""Routing jobs: route tables, one-to-many routing, unrouted and misspelled
classes, definition changes, segments and lateness per cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.functions import time as TB
from rollstream.operators import routing as R
from rollstream.operators.lateness import window_verdict
from rollstream.plans.common import SALES, configure, definitions, events, split
from rollstream.sources.tables import read_cube_versions

#: Route intervals of the definition history (DuckDB dialect).
ROUTE_INTERVALS_SQL = """
WITH v AS (
  SELECT version, cube, action, definition, changed_at AS from_ts,
         lead(changed_at) OVER (PARTITION BY cube ORDER BY version) AS to_ts
  FROM cube_versions
)
SELECT version, unnest(json_keys(definition, '$.sources')) AS cl, cube, from_ts, to_ts
FROM v
WHERE action = 'put'
"""


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_cube_versions(spark, folder)


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return split(spark, folder).where("valid").select("seq", "arrival_ts", "cl", "ts").distinct()


def route_history(spark: SparkSession, folder: str) -> DataFrame:
    """The definition history as routes with validity intervals."""
    return R.route_history(_versions(spark, folder))


def route_to_cubes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event once per live cube listing its class."""
    routed = R.route_live(_valid(spark, folder), R.live_routes(_versions(spark, folder)))
    return routed.select("seq", "cube", "version")


def route_as_of_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event once per cube whose definition in force at its arrival
    lists its class, with that definition's version."""
    routed = R.route_as_of(_valid(spark, folder), R.in_force_routes(_versions(spark, folder)))
    return routed.select("seq", "cube", "version")


def unrouted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events no live cube takes: archived but never rolled up."""
    classes = R.live_routes(_versions(spark, folder)).select("cl").distinct()
    v = _valid(spark, folder).select("seq", "cl")
    return v.join(R.checked_broadcast(classes), "cl", "left_anti").select("seq", "cl")


def filter_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events whose class some live cube subscribes to."""
    classes = R.live_routes(_versions(spark, folder)).select("cl").distinct()
    v = _valid(spark, folder).select("seq", "cl", "ts")
    return v.join(R.checked_broadcast(classes), "cl", "left_semi")


def class_normal_form(cl: Column) -> Column:
    """A class without zero-width characters, surrounding white space and case."""
    no_invisible = F.regexp_replace(cl, "[​‌‍﻿]", "")
    return F.lower(F.regexp_replace(no_invisible, r"^\s+|\s+$", ""))


def misspelled_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of valid events that no definition subscribes to but that equal
    a subscribed class once case, outer spaces and invisible characters are
    ignored: the class meant, and how many events were lost to it."""
    subscribed = R.route_history(_versions(spark, folder)).select(F.col("cl").alias("intended")).distinct()
    subscribed = subscribed.withColumn("norm", class_normal_form(F.col("intended")))
    counts = _valid(spark, folder).groupBy("cl").agg(F.count(F.lit(1)).alias("events"))
    counts = counts.join(subscribed.select(F.col("intended").alias("cl")), "cl", "left_anti")
    counts = counts.withColumn("norm", class_normal_form(F.col("cl")))
    return counts.join(R.checked_broadcast(subscribed), "norm").select("cl", "intended", "events")


def cube_definition_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each definition change classified as created, replaced, unchanged,
    dropped or none."""
    return R.definition_changes(_versions(spark, folder))


def cube_time_column(spark: SparkSession, folder: str) -> Column:
    """Cube time of a routed event (columns ``version``, ``cl``, ``payload``,
    ``ts``): the event time, or the field a version's rule maps to ``ts``,
    NULL when that field is not a usable time."""
    expr = None
    for version, _, spec in definitions(spark, folder):
        for cl, rules in spec.sources:
            fields = [f for f, c in rules if c == "ts"]
            if not fields:
                continue
            value = F.coalesce(*[J.field(F.col("payload"), f) for f in reversed(fields)])
            cond = (F.col("version") == version) & (F.col("cl") == cl)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.col("ts")
    override = expr
    return F.when(override.isNull(), F.col("ts")).otherwise(J.as_epoch_ms(override))


def _routed_with_settings(spark: SparkSession, folder: str, as_of: bool) -> DataFrame:
    versions = _versions(spark, folder)
    ev = events(spark, folder).select("seq", "arrival_ts", "cl", "ts", "payload")
    routes = R.in_force_routes(versions) if as_of else R.live_routes(versions)
    routed = R.route_as_of(ev, routes) if as_of else R.route_live(ev, routes)
    routed = routed.withColumn("cube_ts", cube_time_column(spark, folder)).drop("payload")
    settings = R.checked_broadcast(R.definition_settings(versions))
    return routed.join(settings, ["cube", "version"]).where(F.col("cube_ts").isNotNull())


def bucket_segment_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """Each event routed to a live cube with the storage segment it falls in."""
    r = _routed_with_settings(spark, folder, as_of=False)
    seg = F.timestamp_millis(R.floor_by_name(F.col("cube_ts"), F.col("segment_granularity")))
    return r.select("seq", "cube", seg.alias("segment")).distinct()


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per cube, UTC arrival day and verdict: routed events the window period
    accepts or would refuse as late or early, with each version's settings."""
    r = _routed_with_settings(spark, folder, as_of=True)
    r = r.select("seq", "cube", "arrival_ts", "cube_ts", "segment_granularity", "window_ms").distinct()
    verdict = window_verdict(F.col("cube_ts"), F.col("arrival_ts"), F.col("segment_granularity"), F.col("window_ms"))
    return r.groupBy("cube", TB.date_of_timestamp("arrival_ts").alias("day"), verdict.alias("verdict")).agg(
        F.count(F.lit(1)).alias("events")
    )


def window_period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the sales cube's window period (DAY segments, 10 minutes) on
    every valid purchase: accepted, late or early."""
    v = _valid(spark, folder).where(F.col("cl") == "purchase")
    verdict = window_verdict(
        F.col("ts"), F.col("arrival_ts"), "DAY",
        F.lit(SALES.tuning.window_period_ms),
    )
    return v.select("seq", verdict.alias("verdict"))
