"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Runtime SQL settings every job of the library needs.  A repeated JSON key
#: keeps its last value instead of failing the parse, and all calendar work is
#: done in UTC.  Python tasks get rows in small batches, since a row can hold a
#: whole text or file.
RUNTIME_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library depends on and return the session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write tables (archives, cubes, stream checkpoints) put them under
    this folder, which on a cluster must be a shared file system.  The setting
    is read, never invented: a session without it cannot run those jobs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before "
            "running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/rollstream/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the work root and read it back.

    Used where several steps need parts of the same costly rows: they are computed once, and
    each step reads only its columns.  Without a checkpoint folder the frame is returned as it
    is and recomputed.
    """
    spark = df.sparkSession
    try:
        path = new_run_dir(spark, "staged")
    except RuntimeError:
        return df
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and cut its lineage.

    Used where a plan reads the same decoded events more than once, so the
    JSON is parsed once.  Reliable checkpoints survive executor loss.  Without
    a checkpoint folder the frame is returned as it is and recomputed.
    """
    spark = df.sparkSession
    try:
        work_root(spark)
    except RuntimeError:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rollstream/rdd-checkpoints")
    return df.checkpoint(eager=True)
