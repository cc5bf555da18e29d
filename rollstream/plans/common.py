"""Inputs shared by the jobs: decoded messages and cube definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.operators.decode import split_messages, valid_events
from rollstream.session import configure
from rollstream.sources.tables import read_cube_versions, read_messages
from rollstream.spec import CubeSpec

#: The sample ``sales`` cube: hourly purchase count and amount per account and
#: department, with day segments.
SALES_DEFINITION = {
    "name": "sales",
    "rollup": {
        "dimensions": ["empId", "depId"],
        "indexGranularity": "HOUR",
        "aggregators": [
            {"type": "count", "name": "count"},
            {"type": "doubleSum", "fieldName": "x", "name": "x"},
        ],
    },
    "tune": {"segmentGranularity": "DAY"},
    "sources": {"purchase": {"empId": "empId", "depId": "depId", "x": "x"}},
}

SALES = CubeSpec.from_json(SALES_DEFINITION)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, folder)


def split(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed message with ``valid``, ``reason``, ``cl`` and ``ts``."""
    return split_messages(messages(spark, folder))


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events (copies not yet dropped) with their parsed payload."""
    return valid_events(messages(spark, folder))


def definition(spark: SparkSession, folder: str, version: int) -> CubeSpec:
    """The cube definition put by ``version`` of the definition history.

    Definitions are configuration: one short JSON text is read to build the
    job's columns.
    """
    configure(spark)
    rows = (
        read_cube_versions(spark, folder)
        .where((F.col("version") == version) & (F.col("action") == "put"))
        .select("definition")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"no single put with version {version}")
    return CubeSpec.from_json(rows[0]["definition"], f"version {version}")


def definitions(spark: SparkSession, folder: str) -> list[tuple[int, str, CubeSpec]]:
    """Every put of the definition history as ``(version, cube, spec)``.

    Read on the driver only to build column expressions that depend on the
    rules (which field a cube takes its time from); the history is
    configuration and does not grow with the events.
    """
    configure(spark)
    rows = (
        read_cube_versions(spark, folder)
        .where(F.col("action") == "put")
        .select("version", "cube", "definition")
        .collect()
    )
    return [(r["version"], r["cube"], CubeSpec.from_json(r["definition"], r["cube"])) for r in rows]
