import pytest
from pyspark.sql import functions as F

from rollstream.operators.decode import decode, split_messages
from rollstream.plans import validation
from tests.helpers import messages, read_queue

# Bodies and the verdict each must get.
CASES = [
    ('{"cl":"a","ts":1}', True, None, "a", 1),
    ('{"cl":"","ts":1}', True, None, "", 1),
    ('{"cl":"a","ts":1.9}', True, None, "a", 1),
    ('{"cl":"a","ts":-1.9}', True, None, "a", -1),
    ('{"cl":"a","ts":1.7e12}', True, None, "a", 1700000000000),
    ('{"cl":"a","ts":1,"ts":2}', True, None, "a", 2),
    ('  {"cl" : "a" , "ts" : 3 }\n', True, None, "a", 3),
    ('{"cl":"a","ts":1', False, "malformed", None, None),
    ("{'cl':'a','ts':1}", False, "malformed", None, None),
    ("[1]", False, "malformed", None, None),
    ("null", False, "malformed", None, None),
    ("", False, "malformed", None, None),
    ('"text"', False, "malformed", None, None),
    ("{}", False, "missing_cl", None, None),
    ('{"CL":"a","ts":1}', False, "missing_cl", None, None),
    ('{"cl":1,"ts":"1"}', False, "bad_cl", None, None),
    ('{"cl":null,"ts":1}', False, "bad_cl", None, None),
    ('{"cl":"a"}', False, "missing_ts", None, None),
    ('{"cl":"a","ts":"1"}', False, "bad_ts", None, None),
    ('{"cl":"a","ts":true}', False, "bad_ts", None, None),
    ('{"cl":"a","ts":null}', False, "bad_ts", None, None),
    ('{"cl":"a","ts":99999999999999999999}', False, "bad_ts", None, None),
    ('{"cl":"a","ts":1e400}', False, "bad_ts", None, None),
]


def test_decoding_rules(spark):
    df = split_messages(messages(spark, [c[0] for c in CASES]))
    got = {r["seq"]: r for r in df.select("seq", "valid", "reason", "cl", "ts").collect()}
    for i, (body, valid, reason, cl, ts) in enumerate(CASES, start=1):
        r = got[i]
        assert (r["valid"], r["reason"], r["cl"], r["ts"]) == (valid, reason, cl, ts), body


def test_invalid_utf8_is_replaced_and_kept(spark):
    body = b'{"cl":"a\xff","ts":5}'
    df = split_messages(messages(spark, [body]))
    r = df.select("raw", "valid", "cl").first()
    assert r["raw"] == body.decode("utf-8", "replace")
    assert r["valid"] and r["cl"] == "a�"


def test_kinds(spark):
    bodies = ['{"a":1}', "[1]", '"s"', "12", "-1.5", "true", "false", "null", "", "{bad"]
    df = validation.decode(messages(spark, bodies))
    got = [r["kind"] for r in df.orderBy("seq").collect()]
    assert got == ["object", "array", "string", "number", "number", "boolean", "boolean", "null", "invalid", "invalid"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_split_invalid_matches_plain_reading(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = read_queue(folder)
    got = validation.split_invalid(spark, folder).toPandas().sort_values("seq")
    assert len(got) == len(expected) == got["seq"].nunique()
    merged = got.merge(expected, on="seq", suffixes=("", "_exp"))
    assert (merged["valid"] == merged["valid_exp"]).all()
    assert (merged["reason"].fillna("") == merged["reason_exp"].fillna("")).all()
    valid = merged[merged["valid"]]
    assert (valid["cl"] == valid["cl_exp"]).all()
    assert (valid["ts"].astype("int64") == valid["ts_exp"].astype("int64")).all()


def test_dedup_redeliveries(spark, small):
    import pandas as pd

    m = pd.read_parquet(f"{small}/messages.parquet")
    counts = m.groupby("seq").size()
    expected = set(counts[counts > 1].index)
    got = validation.dedup_redeliveries(spark, small).collect()
    assert {r["seq"] for r in got} == expected
    assert all(r["copies"] == counts[r["seq"]] for r in got)


def test_each_body_is_parsed_once(spark):
    plan = decode(messages(spark, ['{"cl": "view", "ts": 1}']))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("end of raw\":0") == 1
