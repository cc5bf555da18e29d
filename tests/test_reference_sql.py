"""Each query that has reference SQL beside it returns what DuckDB returns."""

import pytest

from rollstream.plans import failures, routes, validation
from tests.oracle import assert_same, run_sql

CASES = [
    ("dedup_redeliveries", validation.dedup_redeliveries, validation.REDELIVERIES_SQL, ["seq"]),
    ("failure_bursts", failures.failure_bursts, failures.FAILURE_RUNS_SQL, ["cube", "run_start"]),
    ("failure_cause_summary", failures.failure_cause_summary, failures.FAILURE_CAUSES_SQL, ["cube", "cause"]),
    ("route_history", routes.route_history, routes.ROUTE_INTERVALS_SQL, ["version", "cl"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_dir, scale, name, job, sql, keys):
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder).toPandas()
    expected = run_sql(folder, sql)
    assert len(expected) > 0
    assert_same(got, expected, keys)
