"""Routing: which cubes take an event, from the history of cube definitions.

The definition history is configuration (one row per change, it does not grow
with the events), so the route tables built from it are tiny.  They are
broadcast to the event scan after their size is checked, which keeps the join
on the handful of event classes from shuffling every event to a few tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollstream.functions import time as TB

#: Largest route table broadcast to the event scan; beyond it a shuffle join runs.
MAX_BROADCAST_ROWS = 200_000

FAR_FUTURE = "9999-12-31 23:59:59"


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count runs on the small table only.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def parsed_definitions(cube_versions: DataFrame) -> DataFrame:
    """Definition history with the parsed definition (``doc``, a variant)."""
    return cube_versions.withColumn("doc", F.try_parse_json("definition"))


def _source_classes(doc: Column) -> Column:
    return F.map_keys(F.try_variant_get(doc, "$.sources", "map<string,variant>"))


def route_history(cube_versions: DataFrame) -> DataFrame:
    """One row per (put version, class of its sources): ``version, cl, cube,
    from_ts, to_ts``, ``to_ts`` being the time of the cube's next change
    (put or delete), NULL while still in force."""
    w = Window.partitionBy("cube").orderBy("version")
    d = parsed_definitions(cube_versions).withColumn("to_ts", F.lead("changed_at").over(w))
    puts = d.where(F.col("action") == "put")
    return puts.select(
        "version",
        F.explode(_source_classes(F.col("doc"))).alias("cl"),
        "cube",
        F.col("changed_at").alias("from_ts"),
        "to_ts",
    )


def in_force_routes(cube_versions: DataFrame) -> DataFrame:
    """Routes with the arrival interval in which each version is in force.

    A version is in force at time ``t`` when it is the cube's highest version
    with ``changed_at <= t``; so it holds from its own ``changed_at`` until the
    earliest ``changed_at`` among the cube's later versions.  Deletes route
    nothing.  Columns: ``cube, version, cl, from_ts, to_ts`` (``to_ts``
    exclusive, far future when open).
    """
    later = Window.partitionBy("cube").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    d = parsed_definitions(cube_versions).withColumn(
        "to_ts", F.coalesce(F.min("changed_at").over(later), F.to_timestamp(F.lit(FAR_FUTURE)))
    )
    puts = d.where((F.col("action") == "put") & (F.col("to_ts") > F.col("changed_at")))
    return puts.select(
        "cube",
        "version",
        F.explode(_source_classes(F.col("doc"))).alias("cl"),
        F.col("changed_at").alias("from_ts"),
        "to_ts",
    )


def live_routes(cube_versions: DataFrame) -> DataFrame:
    """Routes of the current definitions: ``cube, version, cl``.

    The current definition of a cube is its row of highest version, unless
    that row is a delete.
    """
    last = Window.partitionBy("cube").orderBy(F.col("version").desc())
    d = parsed_definitions(cube_versions).withColumn("_rank", F.row_number().over(last))
    live = d.where((F.col("_rank") == 1) & (F.col("action") == "put"))
    return live.select("cube", "version", F.explode(_source_classes(F.col("doc"))).alias("cl"))


def route_live(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Each event once per live cube that lists its class (one-to-many)."""
    return events.join(checked_broadcast(routes), "cl")


def route_as_of(events: DataFrame, routes: DataFrame, at: str = "arrival_ts") -> DataFrame:
    """Each event once per cube whose definition in force at ``at`` lists its class."""
    r = checked_broadcast(routes.withColumnRenamed("cl", "_route_cl"))
    cond = (
        (events["cl"] == r["_route_cl"])
        & (r["from_ts"] <= events[at])
        & (events[at] < r["to_ts"])
    )
    return events.join(r, cond).drop("_route_cl", "from_ts", "to_ts")


def canonical_definition(doc: Column) -> Column:
    """Text equal for two definitions of the same cube.

    Compares name, dimensions (order kept; a lone string is a one-item list),
    index granularity, sources, the tuning block after defaults (``tune`` or
    ``tuning``; empty window period is PT10M; one partition) and the
    aggregators in any order.  Variant objects keep their keys sorted, so
    JSON key order never matters.
    """
    dims_list = F.try_variant_get(doc, "$.rollup.dimensions", "array<string>")
    dims_one = F.try_variant_get(doc, "$.rollup.dimensions", "string")
    dims = F.coalesce(dims_list, F.when(dims_one.isNotNull(), F.array(dims_one)), F.array().cast("array<string>"))
    tune = F.coalesce(F.try_variant_get(doc, "$.tune", "variant"), F.try_variant_get(doc, "$.tuning", "variant"))
    window = F.try_variant_get(tune, "$.windowPeriod", "string")
    tuning = F.struct(
        F.coalesce(F.upper(F.try_variant_get(tune, "$.segmentGranularity", "string")), F.lit("HOUR")).alias("segment"),
        F.when(F.coalesce(F.trim(window), F.lit("")) == "", F.lit("PT10M")).otherwise(window).alias("window"),
        F.coalesce(F.try_variant_get(tune, "$.partitions", "long"), F.lit(1)).alias("partitions"),
    )
    aggs = F.try_variant_get(doc, "$.rollup.aggregators", "array<variant>")
    return F.to_json(
        F.struct(
            F.try_variant_get(doc, "$.name", "string").alias("name"),
            dims.alias("dimensions"),
            F.try_variant_get(doc, "$.rollup.indexGranularity", "string").alias("granularity"),
            F.to_json(F.try_variant_get(doc, "$.sources", "variant")).alias("sources"),
            tuning.alias("tuning"),
            F.array_sort(F.transform(F.coalesce(aggs, F.array().cast("array<variant>")), lambda a: F.to_json(a))).alias(
                "aggregators"
            ),
        )
    )


def definition_changes(cube_versions: DataFrame) -> DataFrame:
    """The effect of each change: ``created``, ``replaced``, ``unchanged``,
    ``dropped`` or ``none`` (a delete of a cube that is not live)."""
    w = Window.partitionBy("cube").orderBy("version")
    d = parsed_definitions(cube_versions).withColumn("canon", canonical_definition(F.col("doc")))
    d = d.withColumn("prev_action", F.lag("action").over(w)).withColumn("prev_canon", F.lag("canon").over(w))
    live_before = F.col("prev_action") == "put"
    effect = (
        F.when(F.col("action") == "put",
               F.when(~F.coalesce(live_before, F.lit(False)), F.lit("created"))
               .when(F.col("canon") == F.col("prev_canon"), F.lit("unchanged"))
               .otherwise(F.lit("replaced")))
        .otherwise(F.when(F.coalesce(live_before, F.lit(False)), F.lit("dropped")).otherwise(F.lit("none")))
    )
    return d.select("version", "cube", effect.alias("effect"))


def fresh_starts(cube_versions: DataFrame) -> DataFrame:
    """When a cube starts afresh, because it is created or replaced: ``cube, started_at`` (epoch ms)."""
    changes = definition_changes(cube_versions).where(F.col("effect").isin("created", "replaced"))
    return changes.join(cube_versions.select("version", "cube", "changed_at"), ["version", "cube"]).select(
        "cube", F.unix_millis("changed_at").alias("started_at")
    )


def period_ms(period: Column, default_ms: int = 600_000) -> Column:
    """An ISO-8601 period (``PT10M``, ``PT1H``, ``P1D``, ``PT30S``) in ms;
    empty or NULL gives ``default_ms``."""
    p = F.upper(F.trim(period))
    pattern = r"^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$"

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(p, pattern, i).try_cast("long"), F.lit(0))

    total = (
        part(1) * 7 * TB.DAY_MS + part(2) * TB.DAY_MS + part(3) * 3_600_000 + part(4) * 60_000 + part(5) * 1_000
    )
    return F.when(F.coalesce(p, F.lit("")) == "", F.lit(default_ms)).when(p.rlike(pattern), total)


def definition_settings(cube_versions: DataFrame) -> DataFrame:
    """Per put version: ``cube, version, segment_granularity, window_ms, partitions``."""
    d = parsed_definitions(cube_versions).where(F.col("action") == "put")
    tune = F.coalesce(F.try_variant_get("doc", "$.tune", "variant"), F.try_variant_get("doc", "$.tuning", "variant"))
    return d.select(
        "cube",
        "version",
        F.coalesce(F.upper(F.try_variant_get(tune, "$.segmentGranularity", "string")), F.lit("HOUR")).alias(
            "segment_granularity"
        ),
        period_ms(F.try_variant_get(tune, "$.windowPeriod", "string")).alias("window_ms"),
        F.coalesce(F.try_variant_get(tune, "$.partitions", "long"), F.lit(1)).alias("partitions"),
    )


def floor_by_name(ts: Column, granularity: Column) -> Column:
    """``ts`` (epoch ms) floored to a granularity given per row by name."""
    out = None
    for g in list(TB.FIXED_WIDTH_MS) + list(TB.CALENDAR_UNITS):
        value = TB.floor_granularity_ms(ts, g)
        out = F.when(granularity == g, value) if out is None else out.when(granularity == g, value)
    return out
