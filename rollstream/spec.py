"""Cube definitions: what a cube groups by, what it measures and where its
rows come from.

A definition is JSON of the form::

    {"name": "sales",
     "rollup": {"dimensions": ["empId", "depId"], "indexGranularity": "HOUR",
                "aggregators": [{"type": "count", "name": "count"},
                                {"type": "doubleSum", "fieldName": "x", "name": "x"}]},
     "tuning": {"segmentGranularity": "DAY", "windowPeriod": "PT10M", "partitions": 1},
     "sources": {"purchase": {"empId": "empId", "depId": "depId", "x": "x"}}}

``sources`` maps an event class to rules ``{event field: cube column}`` kept in
declaration order.  The tuning block may be spelled ``tune`` or ``tuning``; an
empty or absent ``windowPeriod`` means ``PT10M``.  Definitions are small
configuration objects handed to the operators as arguments.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from rollstream.functions.time import parse_period_ms

DEFAULT_WINDOW_PERIOD = "PT10M"
DEFAULT_SEGMENT_GRANULARITY = "HOUR"


@dataclass(frozen=True)
class DimFilter:
    """A predicate on mapped fields read as strings.

    ``type`` is ``selector`` (equals ``value``), ``in`` (one of ``values``),
    ``bound`` (``lower``/``upper`` with strictness, compared as strings or as
    numbers when ``numeric``), ``regex`` (``pattern``), or ``and``/``or``/``not``
    over ``fields``.
    """

    type: str
    dimension: str | None = None
    value: str | None = None
    values: tuple = ()
    lower: str | None = None
    upper: str | None = None
    lower_strict: bool = False
    upper_strict: bool = False
    numeric: bool = False
    pattern: str | None = None
    fields: tuple = ()

    @staticmethod
    def from_json(obj: dict) -> "DimFilter":
        t = obj["type"]
        if t in ("and", "or"):
            return DimFilter(t, fields=tuple(DimFilter.from_json(f) for f in obj.get("fields", [])))
        if t == "not":
            return DimFilter(t, fields=(DimFilter.from_json(obj["field"]),))
        if t == "selector":
            v = obj.get("value")
            return DimFilter(t, dimension=obj["dimension"], value=None if v is None else str(v))
        if t == "in":
            return DimFilter(t, dimension=obj["dimension"], values=tuple(obj.get("values", [])))
        if t == "bound":
            return DimFilter(
                t,
                dimension=obj["dimension"],
                lower=obj.get("lower"),
                upper=obj.get("upper"),
                lower_strict=bool(obj.get("lowerStrict", False)),
                upper_strict=bool(obj.get("upperStrict", False)),
                numeric=obj.get("ordering", "lexicographic") == "numeric",
            )
        if t == "regex":
            return DimFilter(t, dimension=obj["dimension"], pattern=obj["pattern"])
        raise ValueError(f"unknown filter type {t!r}")

    def dimensions(self) -> set[str]:
        out = {self.dimension} if self.dimension else set()
        for f in self.fields:
            out |= f.dimensions()
        return out


@dataclass(frozen=True)
class Aggregator:
    """One metric of a cube.

    ``type`` is one of count, doubleSum, longSum, doubleMin, doubleMax,
    longMin, longMax, hyperUnique, cardinality, histogram, filtered or custom.
    """

    type: str
    name: str
    field: str | None = None
    fields: tuple = ()
    by_row: bool = False
    breaks: tuple = ()
    filter: DimFilter | None = None
    inner: "Aggregator | None" = None
    #: custom metrics: partial aggregates, merge aggregates, final expression
    partials: tuple = ()
    merges: tuple = ()
    final: str | None = None

    @staticmethod
    def from_json(obj: dict) -> "Aggregator":
        t = obj["type"]
        if t == "filtered":
            inner = Aggregator.from_json(obj["aggregator"])
            return Aggregator(
                t, name=obj.get("name", inner.name), filter=DimFilter.from_json(obj["filter"]), inner=inner
            )
        if t == "cardinality":
            return Aggregator(
                t, name=obj["name"], fields=tuple(obj.get("fieldNames", [])), by_row=bool(obj.get("byRow", False))
            )
        if t == "histogram":
            return Aggregator(
                t, name=obj["name"], field=obj["fieldName"], breaks=tuple(float(b) for b in obj.get("breaks", []))
            )
        if t == "count":
            return Aggregator(t, name=obj["name"])
        return Aggregator(t, name=obj["name"], field=obj.get("fieldName"))

    def input_fields(self) -> set[str]:
        out: set[str] = set()
        if self.field:
            out.add(self.field)
        out |= set(self.fields)
        if self.filter:
            out |= self.filter.dimensions()
        if self.inner:
            out |= self.inner.input_fields()
        return out

    def canonical(self) -> str:
        return json.dumps(_aggregator_json(self), sort_keys=True, separators=(",", ":"))


def custom_aggregator(
    name: str, fields: tuple | list, partials: dict[str, str], merges: dict[str, str], final: str
) -> Aggregator:
    """A user-defined metric given as Spark SQL.

    ``partials`` maps partial names to aggregate expressions over one cube's
    rows, where ``{field}`` stands for the metric input of a cube column from
    ``fields`` (read by the metric rule); ``merges`` maps the same names to
    aggregate expressions over partial rows, where ``{partial}`` stands for a
    partial column; ``final`` computes the metric from the merged partials,
    again as ``{partial}``.  For example a mean::

        custom_aggregator("mean_x", ["x"],
                          {"s": "sum({x})", "n": "count(1)"},
                          {"s": "sum({s})", "n": "sum({n})"},
                          "{s} / {n}")
    """
    return Aggregator(
        "custom",
        name=name,
        fields=tuple(fields),
        partials=tuple(partials.items()),
        merges=tuple(merges.items()),
        final=final,
    )


def _aggregator_json(a: Aggregator) -> dict:
    out: dict[str, Any] = {"type": a.type, "name": a.name}
    if a.field is not None:
        out["fieldName"] = a.field
    if a.fields:
        out["fieldNames"] = list(a.fields)
        out["byRow"] = a.by_row
    if a.breaks:
        out["breaks"] = list(a.breaks)
    if a.filter is not None:
        out["filter"] = repr(a.filter)
    if a.inner is not None:
        out["aggregator"] = _aggregator_json(a.inner)
    if a.partials:
        out["partials"] = list(a.partials)
        out["merges"] = list(a.merges)
        out["final"] = a.final
    return out


@dataclass(frozen=True)
class Tuning:
    segment_granularity: str = DEFAULT_SEGMENT_GRANULARITY
    window_period: str = DEFAULT_WINDOW_PERIOD
    partitions: int = 1

    @property
    def window_period_ms(self) -> int:
        return parse_period_ms(self.window_period, DEFAULT_WINDOW_PERIOD)


@dataclass(frozen=True)
class CubeSpec:
    name: str
    dimensions: tuple
    index_granularity: str
    aggregators: tuple
    sources: tuple  # ((class, ((field, column), ...)), ...)
    tuning: Tuning = field(default_factory=Tuning)
    #: dimensions read as sorted string arrays instead of single strings
    multi_value: tuple = ()
    #: False switches metric inputs from "missing counts as 0" to SQL null-skipping
    missing_as_zero: bool = True

    @staticmethod
    def from_json(text: str | dict | None, name: str = "") -> "CubeSpec":
        """The cube that a definition describes; one that takes no events if the
        definition is NULL or no JSON object."""
        try:
            obj = json.loads(text) if isinstance(text, str) else text
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            obj = {"name": name}
        rollup = obj.get("rollup", {})
        dims = rollup.get("dimensions", [])
        if isinstance(dims, str):
            dims = [dims]
        tune = obj.get("tune", obj.get("tuning"))
        tuning = Tuning()
        if isinstance(tune, dict):
            tuning = Tuning(
                segment_granularity=(tune.get("segmentGranularity") or DEFAULT_SEGMENT_GRANULARITY).upper(),
                window_period=tune.get("windowPeriod") or DEFAULT_WINDOW_PERIOD,
                partitions=int(tune.get("partitions") or 1),
            )
        sources = tuple(
            (cl, tuple((f, c) for f, c in rules.items())) for cl, rules in obj.get("sources", {}).items()
        )
        return CubeSpec(
            name=obj.get("name", name),
            dimensions=tuple(dims),
            index_granularity=rollup.get("indexGranularity", "NONE").upper(),
            aggregators=tuple(Aggregator.from_json(a) for a in rollup.get("aggregators", [])),
            sources=sources,
            tuning=tuning,
        )

    @property
    def classes(self) -> tuple:
        return tuple(cl for cl, _ in self.sources)

    def rules(self, cl: str) -> tuple:
        for c, rules in self.sources:
            if c == cl:
                return rules
        return ()

    def columns(self) -> list[str]:
        """Cube columns any rule fills, in first-seen order (``ts`` excluded)."""
        seen: list[str] = []
        for _, rules in self.sources:
            for _, col in rules:
                if col != "ts" and col not in seen:
                    seen.append(col)
        return seen

    def remaps_time(self) -> bool:
        return any(col == "ts" for _, rules in self.sources for _, col in rules)

    def with_(self, **changes) -> "CubeSpec":
        from dataclasses import replace

        return replace(self, **changes)

    def canonical(self) -> str:
        """Text equal for two definitions that describe the same cube.

        Aggregator order is ignored; dimension order is not.
        """
        return json.dumps(
            {
                "name": self.name,
                "dimensions": list(self.dimensions),
                "indexGranularity": self.index_granularity,
                "aggregators": sorted(a.canonical() for a in self.aggregators),
                "sources": {cl: dict(rules) for cl, rules in self.sources},
                "tuning": [self.tuning.segment_granularity, self.tuning.window_period, self.tuning.partitions],
                "multi_value": list(self.multi_value),
                "missing_as_zero": self.missing_as_zero,
            },
            sort_keys=True,
            separators=(",", ":"),
        )
