"""Rollup: one row per time bucket and dimension tuple, with mergeable metrics.

Each aggregator compiles to three steps: partial aggregates over mapped rows,
merge aggregates over partial rows (so rollups written per batch or shard can
be combined, also at a coarser grain) and a final expression.  Everything is
built-in Spark SQL, so the partial step runs map-side before the shuffle on
``(bucket, dimensions)``, which also absorbs hot dimension values.

Metric inputs: a JSON number gives its value, a string holding a decimal
number is parsed, anything else counts as 0 (also for min and max), unless the
cube sets ``missing_as_zero=False``, which switches to SQL null-skipping.
Distinct-count sketches skip nulls.  ``n`` histogram breaks give ``n+1`` bins,
each closed on the right.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.functions import time as TB
from rollstream.operators.mapping import mapped_name
from rollstream.spec import Aggregator, CubeSpec, DimFilter

#: log2 of the number of HLL buckets in distinct-count sketches
HLL_LG_K = 12


def _field_variant(column: str) -> Column:
    return F.col(mapped_name(column))


def _double_input(spec: CubeSpec, column: str) -> Column:
    if column == "ts":
        return F.col("cube_ts").cast("double")
    v = _field_variant(column)
    return J.as_metric(v) if spec.missing_as_zero else J.as_metric_or_null(v)


def _long_input(spec: CubeSpec, column: str) -> Column:
    if column == "ts":
        return F.col("cube_ts")
    v = _field_variant(column)
    return J.as_long_metric(v) if spec.missing_as_zero else J.as_long_metric_or_null(v)


def _text(column: str) -> Column:
    if column == "ts":
        return F.col("cube_ts").cast("string")
    return J.as_text(_field_variant(column))


def filter_predicate(f: DimFilter) -> Column:
    """A dimension filter as a boolean column over mapped fields (NULL never matches)."""
    if f.type == "and":
        out = F.lit(True)
        for sub in f.fields:
            out = out & filter_predicate(sub)
        return out
    if f.type == "or":
        out = F.lit(False)
        for sub in f.fields:
            out = out | filter_predicate(sub)
        return out
    if f.type == "not":
        return ~F.coalesce(filter_predicate(f.fields[0]), F.lit(False))
    value = _text(f.dimension)
    if f.type == "selector":
        return value.isNull() if f.value is None else (value == F.lit(f.value))
    if f.type == "in":
        return value.isin(*[str(v) for v in f.values])
    if f.type == "regex":
        return value.rlike(f.pattern)
    if f.type == "bound":
        v = value.try_cast("double") if f.numeric else value
        cond = F.lit(True)
        if f.lower is not None:
            lo = F.lit(float(f.lower)) if f.numeric else F.lit(str(f.lower))
            cond = cond & ((v > lo) if f.lower_strict else (v >= lo))
        if f.upper is not None:
            hi = F.lit(float(f.upper)) if f.numeric else F.lit(str(f.upper))
            cond = cond & ((v < hi) if f.upper_strict else (v <= hi))
        return cond
    raise ValueError(f"unknown filter type {f.type!r}")


def _input(a: Aggregator, suffix: str = "") -> str:
    return f"__i_{a.name}{suffix}"


def _mask_name(a: Aggregator) -> str:
    return f"__f_{a.name}"


def row_inputs(spec: CubeSpec, a: Aggregator) -> list[Column]:
    """Per-row metric inputs of one aggregator, as plain (non-variant) columns.

    Rolling up first projects every event to its bucket, dimensions and these
    inputs, so redelivered copies can be dropped on narrow rows before any
    aggregation.
    """
    t = a.type
    if t == "filtered":
        pred = F.coalesce(filter_predicate(a.filter), F.lit(False))
        return [pred.alias(_mask_name(a))] + row_inputs(spec, renamed(a.inner, a.name))
    if t == "count":
        return []
    if t in ("doubleSum", "doubleMin", "doubleMax"):
        return [_double_input(spec, a.field).alias(_input(a))]
    if t in ("longSum", "longMin", "longMax"):
        return [_long_input(spec, a.field).alias(_input(a))]
    if t == "hyperUnique":
        return [_text(a.field).alias(_input(a))]
    if t == "cardinality":
        texts = [_text(f) for f in a.fields]
        if a.by_row:
            any_present = F.lit(False)
            for x in texts:
                any_present = any_present | x.isNotNull()
            return [F.when(any_present, F.to_json(F.array(*texts))).alias(_input(a))]
        return [x.alias(_input(a, f"_{i}")) for i, x in enumerate(texts)]
    if t == "histogram":
        v = _double_input(spec, a.field)
        index = F.lit(len(a.breaks))
        for i in reversed(range(len(a.breaks))):
            index = F.when(v <= F.lit(a.breaks[i]), F.lit(i)).otherwise(index)
        return [F.when(v.isNotNull(), index).alias(_input(a))]
    if t == "custom":
        return [_double_input(spec, f).alias(f"__c_{a.name}_{f}") for f in a.fields]
    raise ValueError(f"unknown aggregator type {t!r}")


def renamed(a: Aggregator, name: str) -> Aggregator:
    return replace(a, name=name)


def _masked(value: Column, mask: Column | None) -> Column:
    return value if mask is None else F.when(mask, value)


def partial_columns(spec: CubeSpec, a: Aggregator, mask: Column | None = None) -> list[Column]:
    """Aggregate expressions over the row inputs, aliased to partial column names."""
    t = a.type
    if t == "filtered":
        return partial_columns(spec, renamed(a.inner, a.name), F.col(_mask_name(a)))
    if t == "count":
        return [F.count(_masked(F.lit(1), mask)).alias(a.name)]
    x = F.col(_input(a))
    if t in ("doubleSum", "longSum"):
        return [F.sum(_masked(x, mask)).alias(a.name)]
    if t in ("doubleMin", "longMin"):
        return [F.min(_masked(x, mask)).alias(a.name)]
    if t in ("doubleMax", "longMax"):
        return [F.max(_masked(x, mask)).alias(a.name)]
    if t == "hyperUnique" or (t == "cardinality" and a.by_row):
        return [F.hll_sketch_agg(_masked(x, mask), HLL_LG_K).alias(a.name)]
    if t == "cardinality":
        sketches = [F.hll_sketch_agg(_masked(F.col(_input(a, f"_{i}")), mask), HLL_LG_K) for i in range(len(a.fields))]
        union = sketches[0]
        for s in sketches[1:]:
            union = F.hll_union(union, s, True)
        return [union.alias(a.name)]
    if t == "histogram":
        return [
            F.count(_masked(F.when(x == i, F.lit(1)), mask)).alias(f"{a.name}__bin{i}")
            for i in range(len(a.breaks) + 1)
        ]
    if t == "custom":
        if mask is not None:
            raise ValueError("custom metrics cannot be filtered")
        out = []
        for p, e in a.partials:
            for f in a.fields:
                e = e.replace("{" + f + "}", f"`__c_{a.name}_{f}`")
            out.append(F.expr(e).alias(f"{a.name}__{p}"))
        return out
    raise ValueError(f"unknown aggregator type {t!r}")


def partial_names(a: Aggregator) -> list[str]:
    if a.type == "filtered":
        return partial_names(replace(a.inner, name=a.name))
    if a.type == "histogram":
        return [f"{a.name}__bin{i}" for i in range(len(a.breaks) + 1)]
    if a.type == "custom":
        return [f"{a.name}__{p}" for p, _ in a.partials]
    return [a.name]


def _fill_partials(expr: str, a: Aggregator) -> str:
    for p, _ in a.partials:
        expr = expr.replace("{" + p + "}", f"`{a.name}__{p}`")
    return expr


def merge_columns(a: Aggregator) -> list[Column]:
    """Aggregate expressions that combine partial rows of one metric."""
    t = a.inner.type if a.type == "filtered" else a.type
    names = partial_names(a)
    if t in ("count", "doubleSum", "longSum", "histogram"):
        return [F.sum(n).alias(n) for n in names]
    if t in ("doubleMin", "longMin"):
        return [F.min(n).alias(n) for n in names]
    if t in ("doubleMax", "longMax"):
        return [F.max(n).alias(n) for n in names]
    if t in ("hyperUnique", "cardinality"):
        return [F.hll_union_agg(n, True).alias(n) for n in names]
    if t == "custom":
        return [F.expr(_fill_partials(e, a)).alias(f"{a.name}__{p}") for p, e in a.merges]
    raise ValueError(f"unknown aggregator type {t!r}")


def final_column(a: Aggregator) -> Column:
    """The metric value from its (merged) partial columns."""
    t = a.inner.type if a.type == "filtered" else a.type
    name = a.name
    if t == "count":
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    if t == "doubleSum":
        return F.coalesce(F.col(name), F.lit(0.0)).cast("double").alias(name)
    if t == "longSum":
        return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    if t in ("doubleMin", "doubleMax"):
        return F.col(name).cast("double").alias(name)
    if t in ("longMin", "longMax"):
        return F.col(name).cast("long").alias(name)
    if t in ("hyperUnique", "cardinality"):
        return F.coalesce(F.hll_sketch_estimate(F.col(name)).cast("double"), F.lit(0.0)).alias(name)
    if t == "histogram":
        return F.array(*[F.col(n).cast("long") for n in partial_names(a)]).alias(name)
    if t == "custom":
        return F.expr(_fill_partials(a.final, a)).alias(name)
    raise ValueError(f"unknown aggregator type {t!r}")


def dimension_columns(spec: CubeSpec) -> list[Column]:
    """Declared dimensions as strings (or sorted string arrays when multi-valued)."""
    out = []
    for d in spec.dimensions:
        v = _field_variant(d) if d != "ts" else F.col("cube_ts").cast("variant")
        out.append((J.as_multi_value(v) if d in spec.multi_value else J.as_text(v)).alias(d))
    return out


def ensure_mapped(mapped: DataFrame, spec: CubeSpec) -> DataFrame:
    """Add NULL variant columns for dimensions or fields no rule fills."""
    needed = set(spec.dimensions)
    for a in spec.aggregators:
        needed |= a.input_fields()
    needed.discard("ts")
    missing = [c for c in needed if mapped_name(c) not in mapped.columns]
    for c in missing:
        mapped = mapped.withColumn(mapped_name(c), F.lit(None).cast("variant"))
    return mapped


def rollup_rows(mapped: DataFrame, spec: CubeSpec, keep: tuple = ("seq",)) -> DataFrame:
    """Each usable mapped event as ``keep..., bucket, <dimensions>, <metric inputs>``.

    Rows whose cube time is unusable (``time_status = 'bad_ts'``) are left out.
    """
    mapped = ensure_mapped(mapped, spec).where(F.col("time_status") == "ok")
    inputs = [c for a in spec.aggregators for c in row_inputs(spec, a)]
    kept = [F.col(k) for k in keep if k in mapped.columns]
    return mapped.select(
        *kept, TB.bucket(F.col("cube_ts"), spec.index_granularity).alias("bucket"), *dimension_columns(spec), *inputs
    )


def aggregate_rows(rows: DataFrame, spec: CubeSpec) -> DataFrame:
    """Partial rollup of row inputs: ``bucket, <dimensions>, <partial columns>``."""
    aggs = [c for a in spec.aggregators for c in partial_columns(spec, a)]
    return rows.groupBy("bucket", *[F.col(f"`{d}`") for d in spec.dimensions]).agg(*aggs)


def rollup_partials(mapped: DataFrame, spec: CubeSpec, once_per_seq: bool = True) -> DataFrame:
    """Partial rollup of mapped events.

    With ``once_per_seq`` the narrow rows are de-duplicated first, so
    redelivered copies of a message count once.
    """
    rows = rollup_rows(mapped, spec)
    if once_per_seq:
        rows = rows.distinct()
    return aggregate_rows(rows.drop("seq"), spec)


def finalize(partials: DataFrame, spec: CubeSpec) -> DataFrame:
    """Metric values from (merged) partial rows."""
    dims = [F.col(f"`{d}`") for d in spec.dimensions]
    return partials.select("bucket", *dims, *[final_column(a) for a in spec.aggregators])


def rollup(mapped: DataFrame, spec: CubeSpec, once_per_seq: bool = True) -> DataFrame:
    """The cube: ``bucket TIMESTAMP, <dimensions>, <metrics>``."""
    return finalize(rollup_partials(mapped, spec, once_per_seq), spec)


def merge_partials(partials: DataFrame, spec: CubeSpec, granularity: str | None = None) -> DataFrame:
    """Combine partial rollups (from batches or shards), optionally re-bucketed
    to a coarser ``granularity``, into merged partial rows."""
    df = partials
    if granularity is not None:
        df = df.withColumn("bucket", TB.bucket(F.unix_millis("bucket"), granularity))
    aggs = [c for a in spec.aggregators for c in merge_columns(a)]
    return df.groupBy("bucket", *[F.col(f"`{d}`") for d in spec.dimensions]).agg(*aggs)


def merge_rollups(partials: DataFrame, spec: CubeSpec, granularity: str | None = None) -> DataFrame:
    """Merged and finalized cube from partial rollups."""
    return finalize(merge_partials(partials, spec, granularity), spec)
