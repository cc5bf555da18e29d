"""Routing and lateness jobs against a plain reading of the tables."""

import json

import numpy as np
import pandas as pd
import pytest

from rollstream.plans import cubes, routes
from tests.helpers import read_queue


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, read_queue(folder), pd.read_parquet(f"{folder}/cube_versions.parquet")


def _in_force(versions, at):
    """Per cube, the (version, classes) of its definition in force at ``at``."""
    out = {}
    for cube, g in versions[versions["changed_at"] <= at].groupby("cube"):
        last = g.sort_values("version").iloc[-1]
        if last["action"] == "put":
            doc = json.loads(last["definition"]) if isinstance(last["definition"], str) else {}
            sources = doc.get("sources") if isinstance(doc, dict) else None
            out[cube] = (int(last["version"]), set(sources) if isinstance(sources, dict) else set())
    return out


def test_route_as_of_version(spark, tables):
    folder, q, versions = tables
    v = q[q["valid"]]
    expected = set()
    for seq, at, cl in zip(v["seq"], v["arrival_ts"], v["cl"]):
        for cube, (version, classes) in _in_force(versions, at).items():
            if cl in classes:
                expected.add((int(seq), cube, version))
    got = routes.route_as_of_version(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r["seq"], r["cube"], r["version"]) for r in got} == expected


def test_window_period_filter(spark, tables):
    folder, q, _ = tables
    v = q[q["valid"] & (q["cl"] == "purchase")]
    day = 86_400_000
    arrival = v["arrival_ts"].dt.tz_localize(None).astype("datetime64[ms]").astype("int64").to_numpy()
    ts = v["ts"].astype("int64").to_numpy()
    seg = ts - np.mod(ts, day)
    lo = (arrival - 600_000) - np.mod(arrival - 600_000, day)
    hi = (arrival + 600_000) - np.mod(arrival + 600_000, day)
    verdict = np.where(seg < lo, "late", np.where(seg > hi, "early", "accepted"))
    expected = dict(zip(v["seq"].astype(int), verdict))
    got = {r["seq"]: r["verdict"] for r in routes.window_period_filter(spark, folder).collect()}
    assert got == expected


def test_merged_partials_equal_direct_rollup(spark, tables):
    folder, _, _ = tables
    merged = cubes.merge_rollups_by_day(spark, folder).toPandas()
    count = cubes.agg_count(spark, folder).toPandas()
    total = cubes.agg_double_sum(spark, folder).toPandas()
    direct = count.merge(total, on=["bucket", "depId"], how="outer")
    keys = ["bucket", "depId"]
    both = direct.fillna({"depId": "\0"}).merge(
        merged.fillna({"depId": "\0"}), on=keys, how="outer", suffixes=("_direct", ""), indicator=True
    )
    assert (both["_merge"] == "both").all()
    assert (both["count"] == both["count_direct"]).all()
    assert np.allclose(both["x"], both["x_direct"], rtol=1e-9, atol=1e-6)
