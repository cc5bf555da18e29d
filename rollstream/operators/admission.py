"""Archive admission: which day file each valid event goes to.

Events are taken in ``seq`` order.  ``p`` is the open day; the first event
sets it.  An event of day ``d`` is

* ``current`` when ``d = p``, or when ``d = p + 1``, which first rolls ``p``;
* ``previous`` when ``d = p - 1`` and ``p`` has rolled at least once;
* ``too_old`` when ``d < p - 1``, or ``d = p - 1`` before any roll;
* ``too_young`` when ``d > p + 1``; ``p`` does not move.

``p`` only ever moves up by one day, at a *roll point*: ``r[D + 1]`` is the
first ``seq`` after ``r[D]`` whose day is ``D + 1``.  Once the roll points are
known, each event's label follows from ``r[d]``, ``r[d + 1]`` and ``r[d + 2]``
alone, so labelling is a broadcast join on ``day`` with no global sort.

Finding the roll points is a fold over the whole order, done in two parallel
steps and one tiny sequential one:

1. events are cut into chunks of consecutive ``seq`` (bounded size); for each
   chunk and each open day it could be entered with (one per distinct
   ``day - 1`` in the chunk; any other open day passes through unchanged)
   the rolls inside the chunk are computed in pandas;
2. consecutive chunks are gathered into groups, and each group's chunk
   tables are composed in parallel into one table per group (a transfer
   function over the open days any of its chunks can take in);
3. the small table ``(group, open day in) -> (open day out, rolls)`` is
   chained in group order, starting from the first event's day or a carried
   state.

The state ``(open day, has rolled)`` after the last event is returned as well,
so a stream can carry it from one micro-batch to the next.
"""

from __future__ import annotations

import sys

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollstream.operators.routing import checked_broadcast

#: Target number of events per chunk; a chunk's (seq, day) pairs sit in one
#: task's memory (16 bytes each, and several copies of them while they are ordered).
CHUNK_EVENTS = 1 << 18

#: Consecutive chunks composed in one task before the final chain.
GROUP_CHUNKS = 1024

LABELS = ("current", "previous", "too_old", "too_young")

_TRANSFER_SCHEMA = T.StructType(
    [
        T.StructField("chunk", T.LongType()),
        T.StructField("first_seq", T.LongType()),
        T.StructField("first_day", T.IntegerType()),
        T.StructField("p_in", T.IntegerType()),
        T.StructField("p_out", T.IntegerType()),
        T.StructField("roll_days", T.ArrayType(T.IntegerType())),
        T.StructField("roll_seqs", T.ArrayType(T.LongType())),
    ]
)

_ROLL_SCHEMA = T.StructType(
    [
        T.StructField("roll_day", T.IntegerType()),
        T.StructField("roll_seq", T.LongType()),
        T.StructField("p_init", T.IntegerType()),
        T.StructField("rolled_init", T.BooleanType()),
        T.StructField("p_final", T.IntegerType()),
        T.StructField("rolled_final", T.BooleanType()),
    ]
)


def _chunk_transfer(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rolls inside one chunk for every open day it could be entered with."""
    pdf = pdf.sort_values("seq", kind="stable")
    seqs = pdf["seq"].to_numpy(dtype=np.int64)
    days = pdf["day"].to_numpy(dtype=np.int64)
    chunk = int(pdf["chunk"].iloc[0])
    by_day = {int(d): seqs[days == d] for d in np.unique(days)}
    rows = []
    for p_in in sorted({d - 1 for d in by_day}):
        p, cur = p_in, None
        roll_days, roll_seqs = [], []
        while p + 1 in by_day:
            arr = by_day[p + 1]
            i = 0 if cur is None else int(np.searchsorted(arr, cur, side="right"))
            if i >= len(arr):
                break
            cur = int(arr[i])
            p += 1
            roll_days.append(p)
            roll_seqs.append(cur)
        rows.append((chunk, int(seqs[0]), int(days[0]), p_in, p, roll_days, roll_seqs))
    return pd.DataFrame(rows, columns=[f.name for f in _TRANSFER_SCHEMA.fields])


def _transfer_table(pdf: pd.DataFrame) -> tuple[dict, list[int]]:
    """Transfer rows keyed by ``(chunk, p_in)``, and the chunks in order."""
    table = {(int(c), int(p)): (int(o), d, s) for c, p, o, d, s in zip(
        pdf["chunk"], pdf["p_in"], pdf["p_out"], pdf["roll_days"], pdf["roll_seqs"])}
    return table, sorted({int(c) for c in pdf["chunk"]})


def _walk(table: dict, chunks: list[int], p: int) -> tuple[int, list[int], list[int]]:
    """Open day after ``chunks`` entered with ``p``, and the rolls on the way.
    A chunk with no row for the open day leaves it unchanged."""
    rolls_d, rolls_s = [], []
    for c in chunks:
        hit = table.get((c, p))
        if hit is None:
            continue
        p, ds, ss = hit
        rolls_d.extend(int(x) for x in ds)
        rolls_s.extend(int(x) for x in ss)
    return p, rolls_d, rolls_s


def _group_transfer(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compose the chunk tables of one group of consecutive chunks.

    Entered with an open day that no chunk of the group lists, the group
    passes it through unchanged, so the group's table needs a row only for
    the open days its chunks list."""
    table, chunks = _transfer_table(pdf)
    first = pdf.loc[pdf["first_seq"].idxmin()]
    group = int(pdf["group"].iloc[0])
    rows = []
    for p_in in sorted({int(p) for p in pdf["p_in"]}):
        p_out, ds, ss = _walk(table, chunks, p_in)
        rows.append((group, int(first["first_seq"]), int(first["first_day"]), p_in, p_out, ds, ss))
    return pd.DataFrame(rows, columns=[f.name for f in _TRANSFER_SCHEMA.fields])


def _chain(initial: tuple[int, bool] | None):
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        if initial is None:
            first = pdf.loc[pdf["first_seq"].idxmin()]
            p_init, rolled_init = int(first["first_day"]), False
        else:
            p_init, rolled_init = int(initial[0]), bool(initial[1])
        table, chunks = _transfer_table(pdf)
        p, rolls_d, rolls_s = _walk(table, chunks, p_init)
        rolled = rolled_init or p > p_init
        if not rolls_d:
            return pd.DataFrame(
                [(None, None, p_init, rolled_init, p, rolled)], columns=[f.name for f in _ROLL_SCHEMA.fields]
            ).astype({"roll_day": "Int32", "roll_seq": "Int64"})
        return pd.DataFrame(
            {
                "roll_day": rolls_d,
                "roll_seq": rolls_s,
                "p_init": p_init,
                "rolled_init": rolled_init,
                "p_final": p,
                "rolled_final": rolled,
            }
        )

    return chain


def roll_points(
    events: DataFrame,
    chunk_width: int,
    initial: tuple[int, bool] | None = None,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Roll points of ``events`` (``seq`` unique, ``day`` INT days since epoch).

    ``chunk_width`` is the ``seq`` span of a chunk and ``group_chunks`` the
    number of consecutive chunks composed together.  Returns one row per roll
    (``roll_day, roll_seq``) plus the initial and final state on every row;
    a single row with NULL roll columns when nothing rolls.  Empty input gives
    no row.
    """
    chunked = events.select(F.floor(F.col("seq") / F.lit(chunk_width)).cast("long").alias("chunk"), "seq", "day")
    transfer = chunked.groupBy("chunk").applyInPandas(_chunk_transfer, _TRANSFER_SCHEMA)
    # A few rows per chunk; groups of consecutive chunks compose in parallel.
    grouped = transfer.withColumn("group", F.floor(F.col("chunk") / F.lit(group_chunks)).cast("long"))
    per_group = grouped.groupBy("group").applyInPandas(_group_transfer, _TRANSFER_SCHEMA)
    # A few rows per group of about 270 million events: the final chain is one
    # small sequential task.
    single = per_group.withColumn("_all", F.lit(True))
    return single.groupBy("_all").applyInPandas(_chain(initial), _ROLL_SCHEMA)


def chunk_width_for(seq_min: int, seq_max: int, count: int, target: int = CHUNK_EVENTS) -> int:
    """A ``seq`` span holding about ``target`` events on average.

    It is never wider than ``4 * target``.  As positions are unique, no chunk then holds more
    events than that, even if a few outlying positions stretch the whole range.
    """
    if count <= 0:
        return 1
    chunks = max(1, -(-count // target))
    return max(1, min(-(-(seq_max - seq_min + 1) // chunks), 4 * target))


@dataclass(frozen=True)
class AdmissionState:
    """Open day before and after a run of events, and the roll points between."""

    p_init: int
    rolled_init: bool
    p_final: int
    rolled_final: bool
    rolls: tuple  # ((day, seq), ...) in order

    def carried(self) -> tuple[int, bool]:
        return self.p_final, self.rolled_final


def admission_state(
    events: DataFrame,
    chunk_width: int,
    initial: tuple[int, bool] | None = None,
    group_chunks: int = GROUP_CHUNKS,
) -> AdmissionState | None:
    """Roll points of ``events`` (``seq`` unique, ``day`` INT), brought to the
    driver: at most one row per day of the open-day range.  None when there
    are no events."""
    rows = roll_points(events, chunk_width, initial, group_chunks).collect()
    if not rows:
        if initial is None:
            return None
        p, rolled = initial
        return AdmissionState(p, rolled, p, rolled, ())
    r0 = rows[0]
    rolls = tuple(sorted((r["roll_day"], r["roll_seq"]) for r in rows if r["roll_day"] is not None))
    return AdmissionState(r0["p_init"], r0["rolled_init"], r0["p_final"], r0["rolled_final"], rolls)


_NEG, _POS = -(1 << 63), (1 << 63) - 1


def _lookup_rows(state: AdmissionState) -> list[tuple[int, int, int, int]]:
    roll = dict(state.rolls)

    def r(d: int) -> int:
        if d <= state.p_init:
            return _NEG
        return roll.get(d, _POS)

    return [(d, r(d), r(d + 1), r(d + 2)) for d in range(state.p_init - 1, state.p_final + 1)]


def label(events: DataFrame, state: AdmissionState) -> DataFrame:
    """Add ``label`` to ``events`` (``seq``, ``day``) from their roll points.

    ``R(D)`` is ``-inf`` at or before the initial open day, the roll ``seq`` of
    ``D`` when ``p`` rolled to it and ``+inf`` otherwise.  With ``p`` the open
    day once the event is read: ``R(d) > seq`` means ``p < d`` (too young);
    ``R(d + 1) > seq`` means ``p = d`` (current); ``R(d + 2) > seq`` means
    ``p = d + 1`` (previous once ``p`` has rolled, else too old); otherwise too
    old.  The lookup has one row per day of the open-day range and is
    broadcast.
    """
    spark = events.sparkSession
    lookup = spark.createDataFrame(
        _lookup_rows(state), "day int, r0 long, r1 long, r2 long"
    )
    joined = events.join(checked_broadcast(lookup), "day", "left")
    d, seq = F.col("day"), F.col("seq")
    rolled_by = F.lit(state.rolled_init) | (d + 1 > F.lit(state.p_init))
    lbl = (
        F.when(d > F.lit(state.p_final), F.lit("too_young"))
        .when(d < F.lit(state.p_init - 1), F.lit("too_old"))
        .when(F.col("r0") > seq, F.lit("too_young"))
        .when(F.col("r1") > seq, F.lit("current"))
        .when((F.col("r2") > seq) & rolled_by, F.lit("previous"))
        .otherwise(F.lit("too_old"))
    )
    return joined.withColumn("label", lbl).drop("r0", "r1", "r2")


def admit(
    events: DataFrame,
    chunk_width: int,
    initial: tuple[int, bool] | None = None,
    group_chunks: int = GROUP_CHUNKS,
) -> tuple[DataFrame, AdmissionState | None]:
    """Label ``events`` (``seq`` unique, ``day``) and return the final state."""
    state = admission_state(events.select("seq", "day"), chunk_width, initial, group_chunks)
    if state is None:
        return events.withColumn("label", F.lit(None).cast("string")).limit(0), None
    return label(events, state), state


# The pandas steps above run in Python workers; shipping their code with the
# job lets executors run them without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
