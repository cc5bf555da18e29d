"""Table writers: day archive, cube segments and the dead-letter table.

All writers use Spark's dynamic partition overwrite, so re-running a batch
replaces exactly the partitions that batch writes and nothing else.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], compression: str = "zstd") -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write.  Other errors are raised,
    so a fault of the storage isn't taken for a fresh start."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
