"""Builders of small inputs and a plain-Python reading of the queue."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd

UTC = dt.timezone.utc


def messages(spark, bodies, start_seq=1, arrival=None):
    """A queue of the given bodies (str or bytes), one message per minute."""
    base = arrival or dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for i, b in enumerate(bodies):
        body = b.encode("utf-8") if isinstance(b, str) else b
        rows.append((start_seq + i, base + dt.timedelta(minutes=i), bytearray(body)))
    return spark.createDataFrame(rows, "seq long, arrival_ts timestamp, body binary")


def _bad_constant(text):
    raise ValueError(text)


def classify_body(body: bytes):
    """(valid, reason, cl, ts) of one body, by reading the rules directly."""
    text = body.decode("utf-8", "replace")
    try:
        value = json.loads(text, parse_constant=_bad_constant)
    except ValueError:
        return False, "malformed", None, None
    if not isinstance(value, dict):
        return False, "malformed", None, None
    if "cl" not in value:
        return False, "missing_cl", None, None
    if not isinstance(value["cl"], str):
        return False, "bad_cl", None, None
    if "ts" not in value:
        return False, "missing_ts", None, None
    ts = value["ts"]
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return False, "bad_ts", None, None
    try:
        t = int(ts)
    except (OverflowError, ValueError):
        return False, "bad_ts", None, None
    if not (-62135596800000 <= t <= 253402300799999):
        return False, "bad_ts", None, None
    return True, None, value["cl"], t


def read_queue(folder: str) -> pd.DataFrame:
    """The queue once per seq with each body decoded by hand."""
    m = pd.read_parquet(f"{folder}/messages.parquet").drop_duplicates("seq").sort_values("seq")
    parsed = [classify_body(bytes(b)) for b in m["body"]]
    m["valid"] = [p[0] for p in parsed]
    m["reason"] = [p[1] for p in parsed]
    m["cl"] = [p[2] for p in parsed]
    m["ts"] = [p[3] for p in parsed]
    m["payload"] = [
        json.loads(bytes(b).decode("utf-8", "replace")) if p[0] else None for b, p in zip(m["body"], parsed)
    ]
    return m


def dim(value):
    """A field as a dimension string (strings as they are, others as compact JSON)."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def metric(value):
    """A field as a metric input (numbers, decimal strings; else 0)."""
    import re

    if isinstance(value, bool) or value is None:
        return 0.0
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", value):
        return float(value)
    return 0.0
