"""Batch readers of the landed input tables, each with a fixed schema.

Every reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with an explicit schema, so nothing is inferred and
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

CUBE_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("cube", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("definition", T.StringType()),
    ]
)

CUBE_FAILURES_SCHEMA = T.StructType(
    [
        T.StructField("cube", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("failed_at", T.LongType()),
        T.StructField("cause", T.StringType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when its scan has fewer splits than the
    cluster has cores.

    A queue landed as a few large row groups cannot be split by the reader,
    and decoding it would then run on a handful of cores.  Large inputs come
    as many files and splits and pass through untouched, so no shuffle is
    added where the scan is already parallel.  Hashing on ``key`` keeps the
    copies of a redelivered message in one partition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The queue as landed: ``seq, arrival_ts, body``; redelivered copies included."""
    return spread(spark.read.schema(MESSAGES_SCHEMA).parquet(table_path(folder, "messages")), "seq")


def read_cube_versions(spark: SparkSession, folder: str) -> DataFrame:
    """History of cube definitions: ``version, changed_at, cube, action, definition``."""
    return spark.read.schema(CUBE_VERSIONS_SCHEMA).parquet(table_path(folder, "cube_versions"))


def read_cube_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Log of failed cube writes: ``cube, seq, failed_at, cause``."""
    return spark.read.schema(CUBE_FAILURES_SCHEMA).parquet(table_path(folder, "cube_failures"))


def read_legacy_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Old compressed day archive files, one row per file."""
    return spark.read.schema(FILES_SCHEMA).parquet(table_path(folder, "legacy_archives"))


def read_raw_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Old landing files of back-to-back JSON objects, one row per file."""
    return spark.read.schema(FILES_SCHEMA).parquet(table_path(folder, "raw_json_files"))
