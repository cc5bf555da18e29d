"""Field mapping: the row a cube receives from an event.

Rules are ``{event field: cube column}`` per event class.  Keys are literal
top-level names (``a.b`` is one key).  An absent field is skipped and a JSON
null is copied; when several rules fill the same column the last one present
wins, so the field variants are coalesced in reverse rule order before any
cast.  Unmapped fields, ``cl`` included, are dropped.  A rule that targets
``ts`` replaces the event time for that cube only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.spec import CubeSpec

MAPPED_PREFIX = "__m_"


def mapped_name(column: str) -> str:
    """Name of the internal variant column holding cube column ``column``."""
    return MAPPED_PREFIX + column


def _target_value(spec: CubeSpec, target: str, payload: Column) -> Column:
    """Variant for ``target``: per class, the last present field that maps to it."""
    branches = []
    for cl, rules in spec.sources:
        fields = [f for f, c in rules if c == target]
        if not fields:
            continue
        values = [J.field(payload, f) for f in reversed(fields)]
        branches.append((cl, values[0] if len(values) == 1 else F.coalesce(*values)))
    if not branches:
        return F.lit(None).cast("variant")
    expr = None
    for cl, value in branches:
        expr = F.when(F.col("cl") == cl, value) if expr is None else expr.when(F.col("cl") == cl, value)
    return expr


def map_fields(events: DataFrame, spec: CubeSpec, payload_col: str = "payload") -> DataFrame:
    """Keep the events of the cube's classes and add the mapped columns.

    Adds one variant column per cube column (see :func:`mapped_name`),
    ``time_override`` (the variant a ``ts`` rule took, or NULL), ``cube_ts``
    (event time for this cube, epoch ms) and ``time_status`` (``ok`` or
    ``bad_ts`` when the override is not a usable time).
    """
    taken = events.where(F.col("cl").isin(*spec.classes)) if spec.classes else events.limit(0)
    return mapped_columns(taken, spec, payload_col)


def mapped_columns(events: DataFrame, spec: CubeSpec, payload_col: str = "payload") -> DataFrame:
    """:func:`map_fields` for events of all classes; the values mean something for the cube's only."""
    payload = F.col(payload_col)
    cols = [_target_value(spec, c, payload).alias(mapped_name(c)) for c in spec.columns()]
    override = _target_value(spec, "ts", payload) if spec.remaps_time() else F.lit(None).cast("variant")
    out = events.select("*", *cols, override.alias("time_override"))
    override_ms = J.as_epoch_ms(F.col("time_override"))
    return out.withColumn(
        "cube_ts", F.when(F.col("time_override").isNull(), F.col("ts")).otherwise(override_ms)
    ).withColumn(
        "time_status", F.when(F.col("cube_ts").isNull(), F.lit("bad_ts")).otherwise(F.lit("ok"))
    )


def mapped_json(spec: CubeSpec) -> Column:
    """The mapped row as a JSON object text: ``ts`` first, then each filled column.

    ``ts`` is the event time unless a ``ts`` rule copied another value.  Absent
    columns are left out; JSON nulls are kept.
    """
    ts_value = F.coalesce(F.col("time_override"), F.col("ts").cast("variant"))
    parts = [ts_value.alias("ts")] + [F.col(mapped_name(c)).alias(c) for c in spec.columns()]
    return F.to_json(F.struct(*parts))
