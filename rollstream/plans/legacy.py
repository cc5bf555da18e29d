"""Old-file jobs: import compressed day archives and concatenated JSON files,
audit them, and backfill the sales cube for their period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import time as TB
from rollstream.operators.decode import classify, decode, once
from rollstream.operators.mapping import map_fields
from rollstream.operators.rollup import merge_rollups, rollup
from rollstream.plans.common import SALES
from rollstream.session import configure, new_run_dir
from rollstream.sinks import overwrite_partitions
from rollstream.sinks.cubes import read_cube, write_segments
from rollstream.sources import legacy as L
from rollstream.sources.tables import read_legacy_archives, read_raw_json_files


def _lz4(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.lz4_pieces(read_legacy_archives(spark, folder))


def _concatenated(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return L.concatenated_pieces(read_raw_json_files(spark, folder))


def import_texts(pieces: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Decode old files once and store what they hold under ``root``: the texts of all records, and the rejects.

    The first table has ``path, position, raw, cl, ts, reason``, with a reason where a text is no valid event.  The
    second, ``path, position, offset, reason, detail, raw``, has every record that can't be read (reason
    ``unreadable``) or is no valid event.
    """
    found = pieces.where(F.col("kind") != "run")
    checked = validate_texts(found.select("path", "position", "raw", "offset", F.col("reason").alias("detail"), (F.col("kind") == "reject").alias("unreadable")))
    unreadable = F.col("unreadable")
    rows = checked.select(
        "path", "position", "offset", "detail", "cl", "ts",
        F.when(~unreadable, F.col("raw")).alias("raw"), F.when(unreadable, "unreadable").otherwise(F.col("reason")).alias("reason"),
        "unreadable", (unreadable | F.col("reason").isNotNull()).alias("rejected"),
    )
    overwrite_partitions(rows, f"{root}/records", ["unreadable", "rejected"])
    stored = pieces.sparkSession.read.schema(rows.schema).parquet(f"{root}/records")
    rejects = stored.where("rejected").select("path", "position", "offset", "reason", "detail", "raw")
    return stored.where("NOT unreadable").select("path", "position", "raw", "cl", "ts", "reason"), rejects


def scan_legacy_lz4(spark: SparkSession, folder: str) -> DataFrame:
    """Event texts of the old compressed day archives, one row per record; rejects are stored beside them."""
    return import_texts(_lz4(spark, folder), new_run_dir(spark, "import"))[0].select("path", "position", "raw")


def scan_concatenated_json(spark: SparkSession, folder: str) -> DataFrame:
    """Event texts of the old concatenated JSON files, one row per value; the rest of a file that
    can't be read is stored as a reject."""
    return import_texts(_concatenated(spark, folder), new_run_dir(spark, "import"))[0].select("path", "position", "raw")


def legacy_reject_table(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of the old-file import: every record of both kinds of file that can't be read or is no
    valid event, with the reason and, where there is one, its text."""
    rejects = import_texts(_all_texts(spark, folder), new_run_dir(spark, "import"))[1]
    return rejects.select("path", "position", "reason", "raw")


def validate_texts(texts: DataFrame) -> DataFrame:
    """Event texts (``raw``) with ``valid``, ``reason``, ``cl``, ``ts`` and ``payload``
    by the same rules as queued messages."""
    as_messages = texts.withColumn("body", F.encode("raw", "UTF-8"))
    return classify(decode(as_messages.withColumnRenamed("raw", "_text"))).drop("_text")


def legacy_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per old archive file: runs, records, rejected records, and valid events
    whose day differs from the day in the file name."""
    pieces = _lz4(spark, folder)
    checked = validate_texts(pieces.where(F.col("kind") == "record").select("path", "raw"))
    off_day = checked.where(F.col("valid") & (TB.day_ms("ts") != L.file_day_ms(F.col("path"))))
    off = off_day.groupBy("path").agg(F.count(F.lit(1)).alias("off_day"))
    counts = pieces.groupBy("path").agg(
        F.count(F.when(F.col("kind") == "run", 1)).alias("runs"),
        F.count(F.when(F.col("kind") == "record", 1)).alias("records"),
        F.count(F.when(F.col("kind") == "reject", 1)).alias("rejected"),
    )
    files = read_legacy_archives(spark, folder).select("path")
    return (
        files.join(counts, "path", "left")
        .join(off, "path", "left")
        .select(
            "path",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("runs", "records", "rejected", "off_day")],
        )
    )


def _all_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _lz4(spark, folder).unionByName(_concatenated(spark, folder))


def _by_day(texts: DataFrame) -> DataFrame:
    """Rows in order of day and place, a large day spread over many tasks."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["day", "path", "position"]
    return texts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def import_legacy_and_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Import both kinds of old files into a day-partitioned archive table, with
    their rejects beside it, and read the archive back."""
    root = new_run_dir(spark, "import")
    texts, _ = import_texts(_all_texts(spark, folder), root)
    good = texts.where("reason IS NULL").select("path", "position", "cl", "ts", "raw", TB.utc_date("ts").alias("day"))
    overwrite_partitions(_by_day(good), f"{root}/archive", ["day"])
    back = spark.read.parquet(f"{root}/archive")
    return back.select("path", "position", "cl", "ts", "raw", "day")


def legacy_backfill_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly sales cube over the events of the old files (each copy
    counts), written by day segment and read back."""
    root = new_run_dir(spark, "backfill")
    texts, _ = import_texts(_all_texts(spark, folder), root)
    purchases = once(texts.where("reason IS NULL AND cl = 'purchase'"), payload=F.try_parse_json("raw"))
    # copies found in several files are separate events: no de-duplication
    write_segments(rollup(map_fields(purchases, SALES), SALES, once_per_seq=False), f"{root}/cubes", SALES)
    return merge_rollups(read_cube(spark, f"{root}/cubes", SALES), SALES)
