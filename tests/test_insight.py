"""Visits, credited purchases, event fields and the cost of dimensions against a plain reading."""

import datetime as dt
import json
import math

from helpers import messages, read_queue
from rollstream.operators.journeys import credit_last_view, visits


def _events(small):
    q = read_queue(small)
    return sorted(((int(r.ts), int(r.seq), r.cl, r.payload) for r in q[q["valid"]].itertuples()), key=lambda e: e[:2])


def test_a_visit_goes_on_after_a_pause_of_exactly_its_limit(spark):
    times = [0, 1_800_000, 3_600_000, 5_400_001]
    rows = [("a", i, t, None, False, 0.0) for i, t in enumerate(times)] + [(None, 9, 5, None, False, 0.0)]
    found = visits(spark.createDataFrame(rows, "empId string, seq long, ts long, page string, purchase boolean, x double"))
    assert sorted((r["start"], r["end"], r["events"]) for r in found.collect()) == [(0, 3_600_000, 3), (5_400_001, 5_400_001, 1)]


def test_credit_reaches_over_days_and_orders_ties_by_position(spark):
    day = 86_400_000
    rows = [("a", 1, 0, False, 0.0, "old"), ("a", 3, 5 * day, False, 0.0, "late"), ("a", 2, 5 * day, True, 1.0, None), ("a", 4, 5 * day, True, 2.0, None), ("b", 5, day, True, 3.0, None), (None, 6, 0, False, 0.0, "no"), (None, 7, 1, True, 4.0, None)]
    found = credit_last_view(spark.createDataFrame(rows, "empId string, seq long, ts long, purchase boolean, x double, ref string"))
    assert {r["x"]: r["ref"] for r in found.collect()} == {1.0: "old", 2.0: "late", 3.0: None, 4.0: None}
