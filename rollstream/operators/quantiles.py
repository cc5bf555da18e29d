"""Exact nearest-rank percentiles per group without sorting a group in one task.

A percentile ``p`` of ``n`` values is the smallest value with at least
``ceil(p * n)`` values at or below it.  Sorting a whole group is a
single-task job when one key holds a large share of the rows, so this is a
two-pass selection instead:

1. every value gets a coarse, order-preserving bucket (a sign, its binary
   exponent and its next 8 bits, so at most about 33,000 buckets per group
   whatever the data);  counts per ``(group, bucket)`` are a small table, and
   a running sum over it finds the bucket that holds each wanted rank;
2. only rows in those buckets are read again, counted per distinct value, and
   the rank is found inside the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANTISSA_BITS = 8


def order_key(v: Column) -> Column:
    """An order-preserving coarse bucket of a BIGINT column."""
    a = F.abs(v)
    e = (F.length(F.bin(a)) - 1).cast("long")
    shift = F.greatest(e - F.lit(MANTISSA_BITS), F.lit(0)).cast("int")
    m = F.call_function("shiftright", a, shift)
    pos = e * F.lit(1 << (MANTISSA_BITS + 1)) + m
    return F.when(v == 0, F.lit(0).cast("long")).when(v > 0, pos).otherwise(-pos)


def nearest_rank(df: DataFrame, group: str, value: str, wanted: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    ``wanted`` maps an output column to a fraction ``(num, den)``; the result
    has one row per group with one column per fraction.
    """
    keyed = df.where(F.col(value).isNotNull()).select(group, value, order_key(F.col(value)).alias("_bk"))
    per_bucket = keyed.groupBy(group, "_bk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(
        group,
        "_bk",
        "_n",
        F.sum("_n").over(w).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_total"),
    )
    targets = None
    for name, (num, den) in wanted.items():
        rank = ((F.col("_total") * num + (den - 1)) / den).cast("long")
        t = cum.where((F.col("_cum") >= rank) & (F.col("_cum") - F.col("_n") < rank)).select(
            group, "_bk", F.lit(name).alias("_which"), (rank - (F.col("_cum") - F.col("_n"))).alias("_rank_in")
        )
        targets = t if targets is None else targets.unionByName(t)
    # One row per (group, wanted percentile).  Spark broadcasts it when its
    # measured size is under the broadcast threshold and shuffles otherwise.
    hits = keyed.join(targets.select(group, "_bk").distinct(), [group, "_bk"], "left_semi")
    per_value = hits.groupBy(group, "_bk", value).agg(F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = per_value.select(
        group, "_bk", value, "_c", F.sum("_c").over(wv).alias("_cc")
    )
    picked = within.join(targets, [group, "_bk"]).where(
        (F.col("_cc") >= F.col("_rank_in")) & (F.col("_cc") - F.col("_c") < F.col("_rank_in"))
    )
    return picked.groupBy(group).pivot("_which", list(wanted)).agg(F.first(value))
