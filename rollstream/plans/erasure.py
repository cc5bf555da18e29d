"""Removal of one account from everything that is stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.functions import time as TB
from rollstream.operators.decode import once
from rollstream.operators.shared_rollup import cube_partials, shared_rollup, shared_rows
from rollstream.plans.archive import ARCHIVED, dead_letters, labelled_events
from rollstream.plans.stored_cubes import BUSIEST_ACCOUNT, archived_events, live_cubes, rebuild_cubes
from rollstream.session import materialize, new_run_dir
from rollstream.sinks.cubes import replace_segments, segment_of_bucket
from rollstream.sinks.published import publish, published, read_parts, write_parts
from rollstream.spec import CubeSpec


def store_by_day(rows: DataFrame, path: str, day: Column) -> None:
    """Store ``rows`` as a table whose days can be replaced all at once."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = rows.withColumn("segment", F.date_format(day, "yyyy-MM-dd")).withColumn("batch_id", F.lit(0).cast("long"))
    parts = write_parts(named.repartitionByRange(tasks, "segment", "seq"), path)
    publish(rows.sparkSession, path, parts, rows.schema, lambda part: False)


def of_account(payload: Column, account: str) -> Column:
    """Whether a message's top-level ``empId`` is, as text, exactly ``account``."""
    return F.coalesce(J.as_text(J.field(payload, "empId")) == account, F.lit(False))


def marked(rows: DataFrame, text: Column, account: str) -> DataFrame:
    """Messages with ``gone``, whether they are of ``account``; each ``text`` is parsed once."""
    parsed = once(rows, _wrapped=J.wrapped(text))
    return once(parsed, gone=of_account(J.unwrapped(F.col("_wrapped"), text), account)).drop("_wrapped")


def erase_rows(spark: SparkSession, path: str, text: Column, account: str) -> DataFrame:
    """Take an account's messages out of a table stored by day; ``segment, removed, kept`` per day that held any.

    ``text`` is the message's text.  Only the days that held the account are written again, and
    all of them change in one step.
    """
    present = published(spark, path)
    rows = marked(read_parts(spark, path, present.schema, list(present.parts)), text, account)
    counts = materialize(rows.groupBy("segment").agg(F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept")).where("removed > 0"))
    days = {str(r["segment"]) for r in counts.select("segment").collect()}
    if days:
        old = [part for part in present.parts if part.segment in days]
        held = marked(read_parts(spark, path, present.schema, old), text, account)
        parts = write_parts(held.where("NOT gone").drop("gone"), path)
        if not publish(spark, path, parts, present.schema, lambda part: part not in old, needed=frozenset(old)):
            raise RuntimeError(f"{path} was changed meanwhile; nothing was removed from it")
    return counts


def erase_from_cubes(archive: DataFrame, specs: list[CubeSpec], root: str, account: str) -> DataFrame:
    """Rebuild the segments of stored cubes that hold events of an account without them, from archived events;
    ``cube, part, removed, kept`` per segment, in events.

    Cubes without a dimension for the account are cleaned too.
    """
    events = once(archived_events(archive), gone=of_account(F.col("payload"), account))
    rows = materialize(shared_rows(events, specs, keep=("gone",)))
    found = []
    for spec in specs:
        mine = rows.where(F.col("cube") == spec.name).withColumn("segment", segment_of_bucket(spec))
        start = F.min(TB.bucket(F.unix_millis("bucket"), spec.tuning.segment_granularity)).alias("part")
        counts = mine.groupBy("segment").agg(start, F.count_if("gone").alias("removed"), F.count_if(~F.col("gone")).alias("kept"))
        counts = materialize(counts.where("removed > 0"))
        segments = [r["segment"] for r in counts.select("segment").collect()]
        if segments:
            left = shared_rollup(mine.where(F.col("segment").isin(*segments) & ~F.col("gone")), specs)
            replace_segments(cube_partials(left, spec), root, spec, segments)
        found.append(counts.select(F.lit(spec.name).alias("cube"), "part", "removed", "kept"))
    return reduce(DataFrame.unionByName, found)


def erase_account(spark: SparkSession, folder: str, account: str = BUSIEST_ACCOUNT) -> DataFrame:
    """Remove an account from the raw archive, the quarantine and all live cubes; what was removed where.

    The cubes are cleaned first and the archive, from which they are, last.  So a run that stops halfway
    can be repeated, and a run after a whole one finds nothing.
    """
    root = new_run_dir(spark, "erasure")
    specs = live_cubes(spark, folder)
    archived = labelled_events(spark, folder, "arrival_ts", "cl", "raw").where(F.col("label").isin(*ARCHIVED))
    store_by_day(archived.select("seq", "arrival_ts", "cl", "ts", "raw", "day"), f"{root}/archive", F.col("day"))
    store_by_day(dead_letters(spark, folder), f"{root}/quarantine", TB.date_of_timestamp("arrival_ts"))
    rebuild_cubes(read_days(spark, f"{root}/archive"), specs, f"{root}/cubes")
    return erase_everywhere(spark, root, specs, account)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """A table stored by :func:`store_by_day`."""
    present = published(spark, path)
    return read_parts(spark, path, present.schema, list(present.parts)).drop("segment", "batch_id")


def erase_everywhere(spark: SparkSession, root: str, specs: list[CubeSpec], account: str) -> DataFrame:
    """Clean the cubes, the quarantine and the archive under ``root``."""
    nothing = F.lit(None).cast("string").alias("cube")
    part = F.to_timestamp("segment", "yyyy-MM-dd").alias("part")
    cubes = erase_from_cubes(read_days(spark, f"{root}/archive"), specs, f"{root}/cubes", account)
    quarantine = erase_rows(spark, f"{root}/quarantine", J.utf8_text(F.col("body")), account)
    archive = erase_rows(spark, f"{root}/archive", F.col("raw"), account)
    stores = [cubes.select(F.lit("cube").alias("store"), "cube", "part", "removed", "kept")]
    stores += [rows.select(F.lit(name).alias("store"), nothing, part, "removed", "kept") for name, rows in (("quarantine", quarantine), ("archive", archive))]
    return reduce(DataFrame.unionByName, stores)
