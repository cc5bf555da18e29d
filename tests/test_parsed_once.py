"""Jobs parse each message once, however many of their steps read it.  All messages are made up for the tests."""

import json

import pytest

from rollstream.operators.decode import split_messages
from rollstream.plans import archive, common
from tests.helpers import messages

AT = 1710115200000  # 2024-03-11


@pytest.fixture()
def tables(spark, scratch):
    view = {"cl": "view", "ts": AT, "empId": "e", "ref": {"src": "mail", "campaign": "spring"}}
    sale = {"cl": "purchase", "ts": AT + 1, "empId": "e", "depId": "d", "x": 2}
    messages(spark, [json.dumps(view), json.dumps(sale)]).write.parquet(f"{scratch}/messages.parquet")
    return scratch


def _from_queue(df):
    return [name for name in df.inputFiles() if "/messages.parquet/" in name]


def test_labelled_events(spark, tables):
    labelled = archive.labelled_events(spark, tables, "raw")
    assert _from_queue(labelled) == []
    assert [r["label"] for r in labelled.collect()] == ["current", "current"]


def test_reingest_days(spark, tables, monkeypatch):
    reads, read = [], common.messages
    monkeypatch.setattr(common, "messages", lambda *a: reads.append(a) or read(*a))
    rows = archive.reingest_days(spark, tables).collect()
    assert [(r["empId"], r["depId"], r["count"], r["x"]) for r in rows] == [("e", "d", 1, 2.0)]
    assert len(reads) == 1


@pytest.mark.parametrize(
    "body, kind",
    [
        ('{"cl":"a","ts":1}', "object"),
        ('{"cl":"a","ts":1} \n', "object"),
        ('{"cl":"a","ts":1,"o":{"k":1}}', "object"),
        ('{"cl":"a","ts":1}}', "invalid"),
        ('{"cl":"a","ts":1} x', "invalid"),
        ('{"cl":"a","ts":1},{"ts":2}', "invalid"),
        ('{"cl":"a","ts":1,"b":"}', "invalid"),
        ("1}", "invalid"),
    ],
)
def test_only_whole_values_are_taken(spark, body, kind):
    row = split_messages(messages(spark, [body])).select("kind", "valid").first()
    assert tuple(row) == (kind, kind == "object")
