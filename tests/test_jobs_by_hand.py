"""Jobs over decoded messages, checked against a plain-Python reading of the
same tables (the queue decoded message by message, then folded or counted)."""

import math

import numpy as np
import pandas as pd
import pytest

from rollstream.plans import archive, cubes, profiles, validation
from tests.helpers import dim, metric, read_queue

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def queue(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, read_queue(folder)


def _valid(q):
    return q[q["valid"]].copy()


def _utc(ms):
    return pd.to_datetime(np.asarray(ms, dtype="int64"), unit="ms")


def _floor(ms, width):
    ms = np.asarray(ms, dtype="int64")
    return ms - np.mod(ms, width)


def test_cube_rollup(spark, queue):
    folder, q = queue
    v = _valid(q)
    v = v[v["cl"] == "purchase"]
    rows = pd.DataFrame(
        {
            "bucket": _utc(_floor(v["ts"], 3_600_000)),
            "empId": [dim(p.get("empId")) for p in v["payload"]],
            "depId": [dim(p.get("depId")) for p in v["payload"]],
            "x": [metric(p.get("x")) for p in v["payload"]],
        }
    )
    expected = (
        rows.fillna({"empId": "\0", "depId": "\0"})
        .groupby(["bucket", "empId", "depId"])
        .agg(count=("x", "size"), x=("x", "sum"))
        .reset_index()
    )
    got = cubes.cube_rollup(spark, folder).toPandas().fillna({"empId": "\0", "depId": "\0"})
    got["bucket"] = pd.to_datetime(got["bucket"]).astype("datetime64[ns]")
    merged = expected.merge(got, on=["bucket", "empId", "depId"], how="outer", suffixes=("_exp", ""), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["count"] == merged["count_exp"]).all()
    assert np.allclose(merged["x"], merged["x_exp"], rtol=1e-9, atol=1e-6)


def test_reject_reason_counts(spark, queue):
    folder, q = queue
    r = q[~q["valid"]]
    expected = r.groupby([r["arrival_ts"].dt.date, "reason"]).size()
    got = validation.reject_reason_counts(spark, folder).toPandas()
    got = got.set_index(["day", "reason"])["messages"]
    assert dict(got) == {k: int(n) for k, n in expected.items()}


def test_class_volume_hourly(spark, queue):
    folder, q = queue
    v = _valid(q)
    v["hour"] = _utc(_floor(v["ts"], 3_600_000))
    v["emp"] = [dim(p.get("empId")) for p in v["payload"]]
    expected = v.groupby(["hour", "cl"]).agg(events=("seq", "size"), accounts=("emp", "nunique"))
    got = profiles.class_volume_hourly(spark, folder).toPandas()
    got["hour"] = pd.to_datetime(got["hour"]).astype("datetime64[ns]")
    got = got.set_index(["hour", "cl"]).sort_index()
    expected = expected.sort_index()
    assert list(got.index) == list(expected.index)
    assert (got["events"].to_numpy() == expected["events"].to_numpy()).all()
    assert (got["accounts"].to_numpy() == expected["accounts"].to_numpy()).all()


def test_hot_accounts_topk(spark, queue):
    folder, q = queue
    v = _valid(q)
    v["emp"] = [dim(p.get("empId")) for p in v["payload"]]
    counts = v.dropna(subset=["emp"]).groupby("emp").size().reset_index(name="events")
    counts["key"] = [e.encode("utf-8") for e in counts["emp"]]
    top = counts.sort_values(["events", "key"], ascending=[False, True]).head(10)
    got = profiles.hot_accounts_topk(spark, folder).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(1, len(top) + 1))
    assert list(got["empId"]) == list(top["emp"])
    assert list(got["events"]) == list(top["events"])
    assert np.allclose(got["share"], top["events"].to_numpy() / len(v))


def _nearest_rank(values, p):
    s = np.sort(values)
    return int(s[max(1, math.ceil(p * len(s))) - 1])


def test_event_lag_profile(spark, queue):
    folder, q = queue
    v = _valid(q)
    arrival_ms = v["arrival_ts"].dt.tz_localize(None).astype("datetime64[ms]").astype("int64")
    v["lag"] = arrival_ms - v["ts"].astype("int64")
    got = profiles.event_lag_profile(spark, folder).toPandas().set_index("cl")
    assert set(got.index) == set(v["cl"])
    for cl, g in v.groupby("cl"):
        lags = g["lag"].to_numpy(dtype="int64")
        row = got.loc[cl]
        assert row["events"] == len(lags)
        assert row["p50_ms"] == _nearest_rank(lags, 0.50)
        assert row["p99_ms"] == _nearest_rank(lags, 0.99)
        assert row["max_ms"] == lags.max()
        assert math.isclose(row["late_share"], float((lags > 600_000).mean()))
        assert math.isclose(row["early_share"], float((lags < -600_000).mean()))


def _admission_fold(seqs, days):
    labels = {}
    p, rolled = None, False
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
    return labels


def test_archive_admission_equals_sequential_fold(spark, queue):
    folder, q = queue
    v = _valid(q).sort_values("seq")
    days = (v["ts"].astype("int64") // 86_400_000).tolist()
    expected = _admission_fold(v["seq"].tolist(), days)
    got = archive.archive_admission(spark, folder).toPandas()
    assert len(got) == len(expected)
    assert dict(zip(got["seq"], got["label"])) == expected
