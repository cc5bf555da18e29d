"""Cube segment storage: what is written is what is read back, each segment
shard holds whole groups, and a rewrite of a batch replaces it."""

import dataclasses
import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollstream.plans.common import SALES
from rollstream.operators.rollup import merge_partials
from rollstream.sinks import cubes
from rollstream.sinks.cubes import  query_cube, read_cube, write_segments
from rollstream.spec import CubeSpec


def _rows(spark):
    """Made-up sales rollup rows over several hours and days, with a NULL
    dimension and repeated dimension tuples in different buckets."""
    base = dt.datetime(2024, 3, 1, 22, 0)
    data = []
    for i in range(60):
        bucket = base + dt.timedelta(hours=i % 7, minutes=15 * (i % 3))
        emp = None if i % 11 == 0 else f"e{i % 5}"
        data.append((bucket, emp, f"d{i % 3}", i + 1, float(i) / 4))
    return spark.createDataFrame(data, "bucket timestamp, empId string, depId string, count long, x double")


def _hourly(partitions):
    tuning = dataclasses.replace(SALES.tuning, segment_granularity="HOUR", partitions=partitions)
    return SALES.with_(tuning=tuning)


def test_rewriting_a_batch_replaces_it(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spec = _hourly(1)
    rows = _rows(spark)
    write_segments(rows, root, spec, batch_id=4)
    write_segments(rows, root, spec, batch_id=4)
    write_segments(rows.limit(0), root, spec, batch_id=5)
    stored = read_cube(spark, root, spec)
    assert stored.count() == rows.count()
    assert sorted(r[0] for r in stored.select("batch_id").distinct().collect()) == [4]


UTC = dt.timezone.utc


def _table(df, columns=("bucket", "empId", "depId", "count", "x")):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_requests_to_a_stored_cube(spark, scratch):
    spec, rows = _hourly(2), _rows(spark)
    for batch in range(2):
        write_segments(rows, scratch, spec, batch_id=batch)
    data = rows.toPandas()
    kept = data[(data["empId"] != "e1") & (data["bucket"] >= "2024-03-02")]
    want = kept.groupby("depId").agg(count=("count", "sum"), x=("x", "sum")) * 2
    day = dt.datetime(2024, 3, 2, tzinfo=UTC)
    found = query_cube(spark, scratch, spec, "DAY", ("depId",), ~F.col("empId").eqNullSafe("e1"), first=day, last=day + dt.timedelta(days=1))
    assert {r["depId"]: (r["count"], r["x"]) for r in found.collect()} == {k: tuple(v) for k, v in zip(want.index, want.to_numpy())}
    assert all("2024-03-01" not in f for f in found.inputFiles())
    assert query_cube(spark, scratch, spec, first=day + dt.timedelta(days=9)).collect() == []


def test_order_of_merging_visitor_counts_makes_no_difference(spark):
    spec = CubeSpec.from_json({"name": "pages", "rollup": {"dimensions": ["page"], "aggregators": [{"type": "hyperUnique", "name": "visitors", "fieldName": "empId"}]}})
    hour = F.lit(dt.datetime(2024, 3, 1)).alias("bucket")
    batches = spark.range(24 * 46).groupBy((F.col("id") % 24).alias("batch")).agg(F.hll_sketch_agg(F.col("id").cast("string"), 12).alias("visitors"))
    held = spark.createDataFrame(batches.collect(), batches.schema).coalesce(1)

    def merged(order):
        return merge_partials(held.sortWithinPartitions(order).select(hour, F.lit("p").alias("page"), "visitors"), spec)

    up, down = merged(F.col("batch")), merged(F.col("batch").desc())
    assert cubes.finalize(up, spec).first() != cubes.finalize(down, spec).first()  # the estimates do differ
    assert cubes.differences(up, down, spec).collect() == []
    assert cubes.differences(up, merged(F.col("batch")).limit(0), spec).count() == 1
    fewer = merge_partials(held.where("batch > 3").select(hour, F.lit("p").alias("page"), "visitors"), spec)
    assert cubes.differences(up, fewer, spec).count() == 1
