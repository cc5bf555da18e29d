"""Decoding and validation of queued messages.

A message body is read as UTF-8 (invalid bytes replaced), parsed once into a
variant, and checked in order: the body must be a JSON object, ``cl`` must be
present and a JSON string, ``ts`` must be present and a JSON number, which is
truncated toward zero to epoch ms and must fall in years 1 to 9999.  The first
failing check names the refusal reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.functions import json as J

REASONS = ("malformed", "missing_cl", "bad_cl", "missing_ts", "bad_ts")


def json_kind(raw: Column, payload: Column) -> Column:
    """Type of the single JSON value of ``raw``: object, array, string,
    number, boolean, null, or invalid when it does not parse.

    Once the text parses, its first non-blank character tells the type.
    """
    first = F.substring(F.ltrim(raw, F.lit(" \t\n\r")), 1, 1)
    return (
        F.when(payload.isNull(), F.lit("invalid"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The values are produced by a one-element generator, which Catalyst does
    not inline into later filters or projections, so an expensive expression
    (a JSON parse, a variant lookup) is not repeated wherever it is used.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``raw`` (the body as text), ``payload`` (its parsed variant) and ``kind``."""
    with_raw = messages.withColumn("raw", J.utf8_text(F.col("body")))
    # In two steps, so each text is parsed once.
    raw, single = F.col("raw"), J.closed_once(F.col("raw"))
    parsed = once(with_raw, _wrapped=F.when(~single, J.wrapped(raw)))
    payload = F.when(single, F.try_parse_json(raw)).otherwise(J.unwrapped(F.col("_wrapped"), raw))
    parsed = once(parsed, payload=payload).drop("_wrapped")
    return once(parsed, kind=json_kind(F.col("raw"), F.col("payload")))


def classify(decoded: DataFrame) -> DataFrame:
    """Add ``cl_status``, ``ts_status``, ``reason``, ``valid``, ``cl`` and ``ts``.

    ``cl`` and ``ts`` are NULL on refused rows.
    """
    payload = F.col("payload")
    is_object = F.col("kind") == "object"
    looked = once(
        decoded,
        _clv=F.when(is_object, J.field(payload, "cl")),
        _tsv=F.when(is_object, J.field(payload, "ts")),
    )
    clv, tsv = F.col("_clv"), F.col("_tsv")
    read = once(
        looked,
        _cl_type=J.json_type(clv),
        _cl_text=F.try_variant_get(clv, "$", "string"),
        _ts=J.as_whole(tsv),
    )
    ts_ms = J.in_years(F.col("_ts"))
    cl_status = (
        F.when(~is_object, F.lit(None).cast("string"))
        .when(clv.isNull(), F.lit("missing_cl"))
        .when(F.col("_cl_type") != "STRING", F.lit("bad_cl"))
        .otherwise(F.lit("ok"))
    )
    ts_status = (
        F.when(~is_object, F.lit(None).cast("string"))
        .when(tsv.isNull(), F.lit("missing_ts"))
        .when(ts_ms.isNull(), F.lit("bad_ts"))
        .otherwise(F.lit("ok"))
    )
    reason = (
        F.when(~is_object, F.lit("malformed"))
        .when(cl_status != "ok", cl_status)
        .when(ts_status != "ok", ts_status)
    )
    out = read.select(
        *decoded.columns,
        cl_status.alias("cl_status"),
        ts_status.alias("ts_status"),
        reason.alias("reason"),
        reason.isNull().alias("valid"),
        F.col("_cl_text").alias("cl_text"),
        ts_ms.alias("ts_ms"),
        F.when(reason.isNull(), F.col("_cl_text")).alias("cl"),
        F.when(reason.isNull(), ts_ms).alias("ts"),
    )
    return out


def split_messages(messages: DataFrame) -> DataFrame:
    """Decode and classify: every input row with ``valid``, ``reason``, ``cl``, ``ts``."""
    return classify(decode(messages))


def valid_events(messages: DataFrame) -> DataFrame:
    """Decoded valid events: ``seq, arrival_ts, body, raw, payload, cl, ts``.

    Redelivered copies are still present; callers drop them on the narrow
    projection they need (see :func:`once_per_seq`).
    """
    return split_messages(messages).where("valid").select(
        "seq", "arrival_ts", "body", "raw", "payload", "cl", "ts"
    )


def once_per_seq(df: DataFrame) -> DataFrame:
    """Drop redelivered copies.

    Copies of a message are equal in every column, so a plain ``distinct`` on
    an already narrow projection removes them with a hash aggregate whose map
    side combines repeats before the shuffle.  Variant columns cannot be
    compared and must be projected away first.
    """
    return df.distinct()
