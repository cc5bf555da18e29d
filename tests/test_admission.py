"""Archive admission cut into many chunks and groups, checked against a plain
fold over the events in order."""

import numpy as np
import pytest

from helpers import messages
from rollstream.operators.admission import admit, chunk_width_for, roll_points
from rollstream.plans.archive import dead_letters


def _fold(seqs, days, initial=None):
    labels = {}
    p, rolled = (None, False) if initial is None else initial
    for s, d in zip(seqs, days):
        if p is None:
            p = d
            labels[s] = "current"
        elif d < p - 1:
            labels[s] = "too_old"
        elif d == p - 1:
            labels[s] = "previous" if rolled else "too_old"
        elif d == p:
            labels[s] = "current"
        elif d == p + 1:
            p, rolled = d, True
            labels[s] = "current"
        else:
            labels[s] = "too_young"
    return labels, (p, rolled)


def _events(seed, n):
    """Made-up arrival order: days drift upward with stragglers, jumps ahead
    and gaps in ``seq``."""
    rng = np.random.default_rng(seed)
    seqs = np.cumsum(rng.integers(1, 4, size=n))
    base = 19_000 + np.cumsum(rng.random(n) < 0.02)
    noise = rng.choice([-3, -2, -1, 0, 0, 0, 0, 1, 2, 5], size=n)
    return seqs.tolist(), (base + noise).astype(int).tolist()


@pytest.mark.parametrize(
    "seed, chunk_width, group_chunks, initial",
    [
        (1, 7, 1, None),
        (2, 13, 3, None),
        (3, 50, 4, (19_001, False)),
        (4, 5, 1000, (18_990, True)),
        (5, 10_000, 2, None),
    ],
)
def test_labels_equal_plain_fold(spark, seed, chunk_width, group_chunks, initial):
    seqs, days = _events(seed, 1500)
    events = spark.createDataFrame(list(zip(seqs, days)), "seq long, day int")
    expected, final = _fold(seqs, days, initial)
    rolls = roll_points(events, chunk_width, initial, group_chunks).collect()
    labelled, state = admit(events, chunk_width, initial, group_chunks)
    got = {r["seq"]: r["label"] for r in labelled.collect()}
    assert got == expected
    assert state.carried() == final
    assert rolls[0]["p_final"] == final[0]


def test_chunks_stay_small_however_dense_the_positions():
    for events in (3_000_000, 180_000_000):
        assert chunk_width_for(1, events, events) <= 300_000


def test_dead_letters_read_the_queue_in_one_pass(spark, scratch):
    # Made up: a view that opens the day, a purchase two days late with a copy, and no JSON.
    late = '{"cl": "purchase", "ts": 1703894400000}'
    queue = messages(spark, ['{"cl": "view", "ts": 1704067200000}', late, "{"])
    queue.unionByName(queue.where("seq > 1")).write.parquet(f"{scratch}/messages.parquet")
    found = dead_letters(spark, scratch)
    rows = sorted((r["seq"], r["stage"], r["reason"]) for r in found.collect())
    assert rows == [(2, "archive", "too_old"), (2, "lateness", "late"), (3, "decode", "malformed")]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [seq") == 1
