"""Cube jobs: the flagship rollup, each metric type, merging and mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.functions import time as TB
from rollstream.operators.mapping import map_fields, mapped_json, mapped_name
from rollstream.operators.rollup import merge_rollups, rollup, rollup_partials
from rollstream.plans.common import SALES, definition, events, messages
from rollstream.spec import Aggregator, CubeSpec, custom_aggregator


#: Page traffic per hour.  A click counts for the page it leads to, if it names one.
TRAFFIC = CubeSpec.from_json(
    {
        "name": "traffic",
        "rollup": {
            "dimensions": ["page"],
            "indexGranularity": "HOUR",
            "aggregators": [
                {"type": "count", "name": "count"},
                {"type": "hyperUnique", "fieldName": "empId", "name": "visitors"},
            ],
        },
        "sources": {"view": {"page": "page", "empId": "empId"}, "click": {"page": "page", "target": "page"}},
    }
)


def _purchases_by_day(aggregators: list[dict], dims=("depId",)) -> CubeSpec:
    return CubeSpec.from_json(
        {
            "name": "purchases_daily",
            "rollup": {"dimensions": list(dims), "indexGranularity": "DAY", "aggregators": aggregators},
            "sources": {"purchase": {d: d for d in dims} | {"x": "x", "items": "items"}},
        }
    )


def cube_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The sales cube over the whole queue: hourly ``count`` and ``x`` per
    ``(empId, depId)`` of valid purchases, with no lateness check."""
    return rollup(map_fields(events(spark, folder), SALES), SALES)


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per UTC day and department (a count, merged by sum)."""
    spec = _purchases_by_day([{"type": "count", "name": "count"}])
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_double_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the purchase amount ``x`` per UTC day and department."""
    spec = _purchases_by_day([{"type": "doubleSum", "fieldName": "x", "name": "x"}])
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_double_min(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest purchase amount per UTC day and department (missing counts as 0)."""
    spec = _purchases_by_day([{"type": "doubleMin", "fieldName": "x", "name": "min_x"}])
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_long_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of truncated item counts per UTC day and department."""
    spec = _purchases_by_day([{"type": "longSum", "fieldName": "items", "name": "items"}])
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_long_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest truncated item count of one purchase per UTC day and department."""
    spec = _purchases_by_day([{"type": "longMax", "fieldName": "items", "name": "max_items"}])
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Mean purchase amount per UTC day and department, as a user-defined
    metric whose partial keeps (sum, count) and whose merge adds them."""
    mean = custom_aggregator(
        "mean_x",
        ["x"],
        {"s": "sum({x})", "n": "count(1)"},
        {"s": "sum({s})", "n": "sum({n})"},
        "{s} / {n}",
    )
    spec = _purchases_by_day([{"type": "count", "name": "events"}])
    spec = spec.with_(aggregators=spec.aggregators + (mean,))
    return rollup(map_fields(events(spark, folder), spec), spec)


def _errors_first(spark: SparkSession, folder: str) -> CubeSpec:
    return definition(spark, folder, 3)


def agg_double_max(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly error count and largest latency per service and code, from the
    first definition of the errors cube."""
    spec = _errors_first(spark, folder)
    keep = tuple(a for a in spec.aggregators if a.name in ("count", "max_latency"))
    spec = spec.with_(aggregators=keep)
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly latency histogram per error service, with the errors cube's breaks."""
    spec = _errors_first(spark, folder)
    hist = tuple(a for a in spec.aggregators if a.type == "histogram")
    spec = spec.with_(dimensions=("service",), aggregators=hist)
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_long_min(spark: SparkSession, folder: str) -> DataFrame:
    """The refunds cube: per UTC day of cube time and department, events,
    refunded amount and earliest payment time (``paid`` is its time)."""
    spec = definition(spark, folder, 6)
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Daily logins per method and how many failed (a filtered count)."""
    spec = definition(spark, folder, 4)
    keep = tuple(a for a in spec.aggregators if a.type != "cardinality")
    spec = spec.with_(aggregators=keep)
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (account, address) pairs per day and login method."""
    spec = definition(spark, folder, 4)
    keep = tuple(a for a in spec.aggregators if a.type == "cardinality")
    spec = spec.with_(aggregators=keep)
    return rollup(map_fields(events(spark, folder), spec), spec)


def agg_hyper_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic cube: events and approximate distinct visitors per page and hour, from a
    mergeable sketch."""
    return rollup(map_fields(events(spark, folder), TRAFFIC), TRAFFIC)


def merge_rollups_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sales partials computed per arrival-day batch, merged to a daily
    cube per department; equals a direct daily rollup whatever the batches."""
    spec = SALES.with_(dimensions=("depId",))
    ev = events(spark, folder).withColumn("batch", TB.date_of_timestamp("arrival_ts"))
    mapped = map_fields(ev, spec)
    from rollstream.operators.rollup import aggregate_rows, rollup_rows

    rows = rollup_rows(mapped, spec, keep=("seq", "batch")).distinct()
    partials = aggregate_rows(rows.drop("seq"), spec.with_(dimensions=("batch",) + spec.dimensions))
    partials = partials.drop("batch")
    return merge_rollups(partials, spec, "DAY")


def project_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The sales cube's dimension fields of each purchase, as strings."""
    ev = events(spark, folder).where(F.col("cl") == "purchase")
    p = F.col("payload")
    out = ev.select(
        "seq",
        J.as_text(J.field(p, "empId")).alias("empId"),
        J.as_text(J.field(p, "depId")).alias("depId"),
    )
    return out.distinct()


def multi_value_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """``tags`` of each view as a sorted multi-valued dimension key."""
    ev = events(spark, folder).where(F.col("cl") == "view")
    out = ev.select("seq", J.as_multi_value(J.field(F.col("payload"), "tags")).alias("tags"))
    return out.dropDuplicates(["seq"])


def remap_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Refund events with the cube time the refunds cube takes from ``paid``."""
    spec = CubeSpec.from_json(
        {"name": "refunds", "rollup": {}, "sources": {"refund": {"paid": "ts"}}}
    )
    mapped = map_fields(events(spark, folder), spec)
    return mapped.select("seq", "ts", "cube_ts", F.col("time_status").alias("status")).distinct()


def map_fields_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped rows of the refunds cube (definition version 6) as JSON text."""
    spec = definition(spark, folder, 6)
    mapped = map_fields(events(spark, folder), spec)
    return mapped.select("seq", "cl", mapped_json(spec).alias("mapped")).distinct()


def union_class_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One cube fed by two classes with their own rules (traffic, version 2):
    every view and click with its mapped page and account."""
    spec = definition(spark, folder, 2)
    mapped = map_fields(events(spark, folder), spec)
    return mapped.select(
        "seq",
        "cl",
        J.as_text(F.col(mapped_name("page"))).alias("page"),
        J.as_text(F.col(mapped_name("empId"))).alias("empId"),
        ((F.col("cl") == "view") & F.col(mapped_name("tags")).isNotNull()).alias("tags_present"),
    ).distinct()
