"""Cube storage: one table per cube under its name, cut into segments.

A segment is a time slice of the cube (its segment granularity).  Each segment is sharded
``partitions`` ways by a hash of the dimensions.  Rows may be partial rollups from several
batches; readers merge them, and closed segments can be compacted to one file per shard.
Every change to a cube, however many segments it touches, is published in one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstream.functions import time as TB
from rollstream.operators.rollup import finalize, merge_partials, merge_rollups
from rollstream.sinks.published import Part, publish, published, read_parts, write_parts
from rollstream.spec import CubeSpec

#: Batch number of rows that don't come from a batch of the stream: rebuilt or compacted ones.
NO_BATCH = -1


def cube_path(root: str, spec: CubeSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}"


def segment_name(start: dt.datetime) -> str:
    """Name of the segment that starts at ``start``.  It has no colon, which a folder
    name would hold in escaped form."""
    return start.strftime("%Y-%m-%dT%H-%M")


def segment_start(name: str) -> dt.datetime:
    return dt.datetime.strptime(name, "%Y-%m-%dT%H-%M").replace(tzinfo=dt.timezone.utc)


def segment_end(name: str, granularity: str) -> dt.datetime:
    """The first instant after a segment."""
    start = segment_start(name)
    width = TB.width_ms(granularity)
    if width:
        return start + dt.timedelta(milliseconds=width)
    months = {"WEEK": 0, "MONTH": 1, "QUARTER": 3, "YEAR": 12}.get(granularity)
    if months is None:
        return dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    if not months:
        return start + dt.timedelta(days=7)
    return start.replace(year=start.year + (start.month - 1 + months) // 12, month=(start.month - 1 + months) % 12 + 1)


def segment_of_bucket(spec: CubeSpec) -> Column:
    """Name of the segment that a row's ``bucket`` belongs to."""
    start = TB.floor_granularity_ms(F.unix_millis("bucket"), spec.tuning.segment_granularity)
    return F.date_format(F.timestamp_millis(start), "yyyy-MM-dd'T'HH-mm")


def with_segment(cube_rows: DataFrame, spec: CubeSpec) -> DataFrame:
    return cube_rows.withColumn("segment", segment_of_bucket(spec))


def _by_shard(rows: DataFrame, spec: CubeSpec) -> DataFrame:
    """Cluster rows so that each ``(segment, shard)`` is written by one task.

    Rows of a segment are spread over ``spec.tuning.partitions`` shards by a
    hash of the dimensions, so a shard holds whole groups.  The number of
    write tasks is the session's shuffle partitions, given explicitly: left
    to adaptive execution, a small batch spanning many segments is merged
    into one task that writes every segment file in turn.
    """
    n = max(1, spec.tuning.partitions)
    dims = [F.col(f"`{d}`") for d in spec.dimensions]
    shard = F.pmod(F.hash(*dims), F.lit(n)) if dims else F.lit(0)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "segment", shard)


def _written(cube_rows: DataFrame, root: str, spec: CubeSpec, covers: int = NO_BATCH) -> list[Part]:
    return write_parts(_by_shard(with_segment(cube_rows, spec), spec), cube_path(root, spec), covers)


def write_segments(cube_rows: DataFrame, root: str, spec: CubeSpec, batch_id: int | None = 0) -> None:
    """Add the rows of a batch, one file per segment shard, in place of what the cube holds of it.

    With ``batch_id`` None the rows bring a column ``batch_id`` of their own and may be of many batches.
    """
    rows = cube_rows if batch_id is None else cube_rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    parts = _written(rows, root, spec)
    batches = {part.batch_id for part in parts} | {batch_id}
    publish(rows.sparkSession, cube_path(root, spec), parts, cube_rows.drop("batch_id").schema, lambda part: part.batch_id not in batches)


def replace_segments(
    cube_rows: DataFrame, root: str, spec: CubeSpec, segments: Iterable[str] | None, covers: int = NO_BATCH
) -> None:
    """Replace whole segments of a stored cube with rebuilt rows, all in one step.

    Rows outside ``segments`` are left out and other segments stay as they are.  A segment listed but
    without rebuilt rows becomes empty.  None stands for all segments.  Running the same rebuild
    again gives the same table.  ``covers`` is the last batch whose events the rebuilt rows hold: a
    replay of it or an earlier one adds nothing to these segments.
    """
    rows = cube_rows.withColumn("batch_id", F.lit(NO_BATCH).cast("long"))
    listed = None if segments is None else set(segments)
    if listed is not None:
        rows = rows.where(segment_of_bucket(spec).isin(*listed))
    parts = _written(rows, root, spec, covers)
    publish(rows.sparkSession, cube_path(root, spec), parts, cube_rows.schema, lambda part: listed is not None and part.segment not in listed)


def read_cube(
    spark: SparkSession, root: str, spec: CubeSpec, first: dt.datetime | None = None, last: dt.datetime | None = None
) -> DataFrame:
    """Stored cube rows (partials of every batch) with ``segment`` and ``batch_id``.

    With ``first`` and ``last`` (instants in UTC), only the segments that may hold buckets from
    the one up to, but not including, the other.
    """
    path = cube_path(root, spec)
    listing = published(spark, path)
    width = spec.tuning.segment_granularity
    parts = [
        part
        for part in listing.parts
        if (first is None or segment_end(part.segment, width) > first) and (last is None or segment_start(part.segment) < last)
    ]
    return read_parts(spark, path, listing.schema, parts)


def query_cube(
    spark: SparkSession,
    root: str,
    spec: CubeSpec,
    granularity: str | None = None,
    dimensions: tuple[str, ...] | None = None,
    where=None,
    first: dt.datetime | None = None,
    last: dt.datetime | None = None,
) -> DataFrame:
    """Answer a request from the partial rows of a stored cube: ``bucket, <dimensions>, <metrics>``.

    ``granularity`` is that of the answer (the cube's own if None), ``dimensions`` are those to keep
    (all if None), ``where`` is a condition on the cube's dimensions, dropped ones included, and
    ``first`` and ``last`` limit the buckets to a half-open range, of which only the segments are read.
    """
    rows = read_cube(spark, root, spec, first, last)
    if first is not None:
        rows = rows.where(F.col("bucket") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("bucket") < F.lit(last))
    if where is not None:
        rows = rows.where(where)
    return merge_rollups(rows, spec if dimensions is None else spec.with_(dimensions=tuple(dimensions)), granularity)


def closed_segments(spark: SparkSession, root: str, spec: CubeSpec, now: dt.datetime) -> list[str]:
    """The stored segments that no event accepted from ``now`` on belongs to: their end is the
    cube's window period ago."""
    late = dt.timedelta(milliseconds=spec.tuning.window_period_ms)
    names = {part.segment for part in published(spark, cube_path(root, spec)).parts}
    return sorted(name for name in names if segment_end(name, spec.tuning.segment_granularity) + late <= now)


def compact_segments(spark: SparkSession, root: str, spec: CubeSpec, now: dt.datetime) -> list[str]:
    """Merge the batches of each closed segment into one file per shard; the segments merged.

    The new rows are compared with the merged old ones before they take their place.  Open
    segments and those in one piece stay untouched, so a second run does nothing.
    """
    path = cube_path(root, spec)
    listing = published(spark, path)
    held: dict[str, list[Part]] = {name: [] for name in closed_segments(spark, root, spec, now)}
    for part in listing.parts:
        if part.segment in held:
            held[part.segment].append(part)
    old = [part for parts in held.values() if len(parts) > 1 for part in parts]
    if not old:
        return []
    merged = merge_partials(read_parts(spark, path, listing.schema, old), spec)
    covers = max(max(part.batch_id, part.covers) for part in old)
    new = _written(merged.withColumn("batch_id", F.lit(NO_BATCH).cast("long")), root, spec, covers)
    differing = differences(merged, read_parts(spark, path, merged.schema, new), spec).limit(1).count()
    if differing:
        raise RuntimeError(f"compacted rows of {path} differ from the merged ones; nothing was replaced")
    gone = frozenset(old)
    done = publish(spark, path, new, merged.schema, lambda part: part not in gone, needed=gone)
    return sorted({part.segment for part in old}) if done else []


def _settled(partials: DataFrame, spec: CubeSpec) -> DataFrame:
    """Partial rows with sketches whose estimates don't depend on the order in which they were merged.

    A large sketch that took in small ones estimates by their order too, until it is merged with another large one.
    """
    kinds = {a.name: (a.inner if a.type == "filtered" else a).type for a in spec.aggregators}
    sketches = [name for name, kind in kinds.items() if kind in ("hyperUnique", "cardinality")]
    return partials.withColumns({name: F.hll_union(F.col(f"`{name}`"), F.col(f"`{name}`"), True) for name in sketches})


def differences(left: DataFrame, right: DataFrame, spec: CubeSpec) -> DataFrame:
    """Groups whose metrics differ between two tables of merged partial rows, by more than the
    rounding of sums, or that only one of them has."""
    keys = ["bucket", *spec.dimensions]
    a, b = finalize(_settled(left, spec), spec), finalize(_settled(right, spec), spec)
    metrics = [name for name in a.columns if name not in keys]
    a = a.select(*[F.col(f"`{k}`").alias(f"k{i}") for i, k in enumerate(keys)], F.struct(*[F.col(f"`{m}`") for m in metrics]).alias("a"))
    b = b.select(*[F.col(f"`{k}`").alias(f"l{i}") for i, k in enumerate(keys)], F.struct(*[F.col(f"`{m}`") for m in metrics]).alias("b"))
    same = F.lit(True)
    for metric in metrics:
        x, y = F.col(f"a.`{metric}`"), F.col(f"b.`{metric}`")
        if a.schema["a"].dataType[metric].dataType.typeName() == "double":
            near = F.abs(x - y) <= 1e-9 * F.greatest(F.abs(x), F.abs(y))
            same = same & (x.eqNullSafe(y) | F.coalesce(near, F.lit(False)))
        else:
            same = same & x.eqNullSafe(y)
    both = a.join(b, [F.col(f"k{i}").eqNullSafe(F.col(f"l{i}")) for i in range(len(keys))], "full_outer")
    return both.where(F.col("a").isNull() | F.col("b").isNull() | ~same)
