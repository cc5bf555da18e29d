"""Lateness of events for real-time cubes, by the arrival clock.

An event is in time when ``S(arrival - W) <= S(ts) <= S(arrival + W)``, where
``S`` floors to the cube's segment granularity and ``W`` is its window
period: a segment accepts stragglers until ``W`` after its end, and early
events until ``W`` before its start.  Only the arrival clock decides, so one
far-future event cannot make later events late.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollstream.functions import time as TB


def _floor(ts: Column, granularity: Column | str) -> Column:
    if isinstance(granularity, str):
        return TB.floor_granularity_ms(ts, granularity)
    from rollstream.operators.routing import floor_by_name

    return floor_by_name(ts, granularity)


def window_verdict(ts: Column, arrival: Column, granularity: Column | str, window_ms: Column) -> Column:
    """``late``, ``early`` or ``accepted`` for event time ``ts`` (epoch ms)
    arriving at ``arrival`` (TIMESTAMP)."""
    a = F.unix_millis(arrival)
    seg = _floor(ts, granularity)
    return (
        F.when(seg < _floor(a - window_ms, granularity), F.lit("late"))
        .when(seg > _floor(a + window_ms, granularity), F.lit("early"))
        .otherwise(F.lit("accepted"))
    )


def in_time(ts: Column, arrival: Column, granularity: Column | str, window_ms: Column) -> Column:
    return window_verdict(ts, arrival, granularity, window_ms) == "accepted"
