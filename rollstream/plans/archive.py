"""Archive jobs: admission labels, the day archive, dead letters, segments
and rebuilding cube segments from the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollstream.functions import time as TB
from rollstream.operators.admission import admission_state, chunk_width_for, label
from rollstream.operators.decode import once
from rollstream.operators.lateness import window_verdict
from rollstream.operators.mapping import map_fields
from rollstream.operators.rollup import rollup
from rollstream.plans.common import SALES, messages, split
from rollstream.session import new_run_dir, stage
from rollstream.sinks import overwrite_partitions
from rollstream.sinks.archive import ARCHIVE_COLUMNS, read_archive, write_archive
from rollstream.sinks.cubes import read_cube, replace_segments, segment_name, write_segments
from rollstream.operators.rollup import merge_rollups

ARCHIVED = ("current", "previous")


def chunk_width(spark: SparkSession, folder: str) -> int:
    """``seq`` span of an admission chunk, from the queue's seq range.

    Min, max and count come from Parquet footers (aggregate push-down).
    """
    row = messages(spark, folder).agg(F.min("seq"), F.max("seq"), F.count("seq")).first()
    lo, hi, n = row[0], row[1], row[2]
    if not n:
        return 1
    return chunk_width_for(int(lo), int(hi), int(n))


def staged_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Valid events with ``seq, ts``, the given columns and ``day`` (days since epoch), parsed once for all
    that read them.  Redelivered copies are included."""
    valid = split(spark, folder).where("valid")
    return stage(valid.select("seq", "ts", *columns, TB.epoch_day("ts").alias("day")))


def labelled_events(spark: SparkSession, folder: str, *columns: str, valid: DataFrame | None = None) -> DataFrame:
    """Valid events once each: ``seq, ts``, the given columns, ``day`` (DATE) and their admission ``label``.

    The order of events decides the labels, but only their position and day take part in finding
    them; texts are shuffled once, and only if asked for.  ``valid`` are the staged events, if there are any yet.
    """
    valid = staged_events(spark, folder, *columns) if valid is None else valid
    state = admission_state(valid.select("seq", "day").distinct(), chunk_width(spark, folder))
    events = valid.select("seq", "ts", *columns, "day").distinct()
    labelled = events.limit(0).withColumn("label", F.lit(None).cast("string")) if state is None else label(events, state)
    return labelled.withColumn("day", F.date_from_unix_date("day"))


def archive_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event's archive label, in arrival (``seq``) order."""
    return labelled_events(spark, folder).select("seq", "day", "label")


def archive_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day and label: events and their first and last ``seq``."""
    l = labelled_events(spark, folder)
    return l.groupBy("day", "label").agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


#: Batches of the high-water report are whole hours from this instant.
HIGH_WATER_ORIGIN = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def archive_high_water(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly arrival batch: events archived, and the highest ``seq`` up to
    which input may be acknowledged (every message of this and earlier
    batches archived or refused)."""
    origin_ms = int(HIGH_WATER_ORIGIN.timestamp() * 1000)
    batch = F.floor((F.unix_millis("arrival_ts") - F.lit(origin_ms)) / F.lit(3_600_000)).cast("long")
    m = messages(spark, folder).select(batch.alias("batch_id"), "seq")
    per_batch = m.groupBy("batch_id").agg(F.max("seq").alias("max_seq"))
    l = labelled_events(spark, folder, "arrival_ts").where(F.col("label").isin(*ARCHIVED))
    archived = l.select(batch.alias("batch_id"), "seq").groupBy("batch_id").agg(F.count(F.lit(1)).alias("archived"))
    # one row per hour of arrival: a running maximum over a small table
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        per_batch.join(archived, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("archived", F.lit(0)).cast("long").alias("archived"),
            F.max("max_seq").over(w).alias("high_water"),
        )
    )


def write_day_archive(spark: SparkSession, folder: str, path: str, batch_id: int = 0, valid: DataFrame | None = None) -> None:
    """Write the archive of admitted events of the whole queue as one batch."""
    l = labelled_events(spark, folder, "arrival_ts", "cl", "raw", valid=valid).where(F.col("label").isin(*ARCHIVED))
    write_archive(l.select(*ARCHIVE_COLUMNS), path, batch_id)


def sink_archive_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Write the day archive (compressed, one partition per UTC event day, seq
    order within a day) and read it back."""
    path = new_run_dir(spark, "archive")
    write_day_archive(spark, folder, path)
    return read_archive(spark, path).select(*ARCHIVE_COLUMNS)


#: Days read back by the archive range scan and rebuilt by re-ingestion.
RANGE_FIRST_DAY = dt.date(2024, 3, 10)
RANGE_LAST_DAY = dt.date(2024, 3, 12)


def scan_archive(spark: SparkSession, folder: str, first: dt.date = RANGE_FIRST_DAY, last: dt.date = RANGE_LAST_DAY) -> DataFrame:
    """Archived events of a range of days, reading only those day partitions."""
    path = new_run_dir(spark, "archive")
    write_day_archive(spark, folder, path)
    return read_archive(spark, path, first, last).select("seq", "arrival_ts", "cl", "ts", "raw")


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Refusals of every stage: ``seq, stage, arrival_ts, body, reason``.

    ``decode``: invalid messages; ``archive``: events too old or too young
    for the open day; ``lateness``: purchases outside the sales cube's window
    period.  A message refused at several stages has one row per stage.

    All stages look at a message in one pass, and only the bodies of refused ones are shuffled.
    """
    rows = split(spark, folder).withColumn("day", TB.epoch_day("ts"))
    valid = F.col("valid")
    state = admission_state(rows.where(valid).select("seq", "day").distinct(), chunk_width(spark, folder))
    labelled = rows.withColumn("label", F.lit(None).cast("string")) if state is None else label(rows, state)
    verdict = window_verdict(F.col("ts"), F.col("arrival_ts"), "DAY", F.lit(SALES.tuning.window_period_ms))

    def refusal(stage: str, refused: Column, reason: Column) -> Column:
        return F.when(refused, F.struct(F.lit(stage).alias("stage"), reason.alias("reason")))

    refusals = F.array(
        refusal("decode", ~valid, F.col("reason")),
        refusal("archive", valid & ~F.col("label").isin(*ARCHIVED), F.col("label")),
        refusal("lateness", valid & (F.col("cl") == "purchase") & (verdict != "accepted"), verdict),
    )
    found = labelled.select("seq", "arrival_ts", "body", F.inline(F.filter(refusals, lambda r: r.isNotNull())))
    return found.distinct().select("seq", "stage", "arrival_ts", "body", "reason")


def sink_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table (partitioned by stage and arrival day) and read it back."""
    path = new_run_dir(spark, "dead_letter")
    rows = dead_letters(spark, folder).withColumn("arrival_day", TB.date_of_timestamp("arrival_ts"))
    overwrite_partitions(rows, path, ["stage", "arrival_day"])
    back = spark.read.option("basePath", path).parquet(path)
    return back.select("seq", "stage", "arrival_ts", "body", "reason")


def archive_vs_cube_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: purchases archived against purchases counted by the sales
    cube, and the difference (loss or double counting)."""
    l = labelled_events(spark, folder, "cl").where(F.col("label").isin(*ARCHIVED) & (F.col("cl") == "purchase"))
    archived = l.groupBy("day").agg(F.count(F.lit(1)).alias("archived"))
    from rollstream.plans.cubes import cube_rollup

    cube = cube_rollup(spark, folder)
    counted = cube.groupBy(TB.date_of_timestamp("bucket").alias("day")).agg(F.sum("count").alias("counted"))
    both = archived.join(counted, "day", "full_outer")
    a = F.coalesce("archived", F.lit(0)).cast("long")
    c = F.coalesce("counted", F.lit(0)).cast("long")
    return both.select("day", a.alias("archived"), c.alias("counted"), (c - a).alias("difference")).where(
        (F.col("archived") != 0) | (F.col("counted") != 0)
    )


def rebuild_from_archive(archive: DataFrame, spec=SALES) -> DataFrame:
    """A cube rebuilt from archived events (no lateness check)."""
    return rollup(map_fields(parsed_again(archive, spec), spec), spec)


def parsed_again(events: DataFrame, spec) -> DataFrame:
    """The events that a cube takes, with their text parsed; they are known to be valid."""
    return once(events.where(F.col("cl").isin(*spec.classes)), payload=F.try_parse_json("raw"))


def reingest_days(
    spark: SparkSession, folder: str, first: dt.date = RANGE_FIRST_DAY, last: dt.date = RANGE_LAST_DAY
) -> DataFrame:
    """Rebuild the sales cube's day segments for a range of days from the
    archive, replacing those segments whole and all at once, and read the
    rebuilt segments back."""
    root = new_run_dir(spark, "cubes")
    archive_path = new_run_dir(spark, "archive")
    valid = staged_events(spark, folder, "arrival_ts", "cl", "raw")
    write_day_archive(spark, folder, archive_path, valid=valid)
    write_segments(rollup(map_fields(parsed_again(valid, SALES), SALES), SALES), root, SALES, batch_id=0)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    segments = [segment_name(dt.datetime.combine(d, dt.time())) for d in days]
    replace_segments(rebuild_from_archive(read_archive(spark, archive_path, first, last)), root, SALES, segments)
    stored = read_cube(spark, root, SALES).where(F.col("segment").isin(*segments))
    return merge_rollups(stored.drop("segment", "batch_id"), SALES)


def sink_cube_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales cube under its name, one partition per day segment,
    sharded as its tuning says; read back one row per segment with its cube
    rows and events."""
    from rollstream.plans.cubes import cube_rollup

    root = new_run_dir(spark, "cubes")
    write_segments(cube_rollup(spark, folder), root, SALES, batch_id=0)
    stored = read_cube(spark, root, SALES)
    seg = F.to_timestamp(F.col("segment").cast("string"), "yyyy-MM-dd'T'HH-mm")
    return stored.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").cast("long").alias("events")
    )
