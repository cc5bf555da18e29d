"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    This cuts the lineage, so a result that several later steps read is computed
    once and survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row.

    A lambda passed to ``transform`` or ``filter`` evaluates every expression in
    its body again for each element; bound this way the value is a variable.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def with_columns(df: DataFrame, new: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``df`` (all by default), then ``new``, which replace
    columns of the same name whatever their case."""
    taken = {name.lower() for name in new}
    old = [df[f"`{c}`"] for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    return df.select(*old, *[col.alias(name) for name, col in new.items()])


def words_of(text: Column) -> Column:
    """The runs of letters and digits of a text; one empty word may stand at either end.

    Replacing first and splitting at single spaces is several times faster than splitting
    at the pattern.
    """
    return F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), " ")
