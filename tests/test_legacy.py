"""Old-file import: archives built here with a small LZ4 block encoder must
decode to exactly the texts put in; damaged files give rejects."""

import json

import pandas as pd

from helpers import classify_body
from rollstream.plans import legacy
from rollstream.sources.legacy import (
    RUN_MARKER,
    concatenated_pieces,
    lz4_pieces,
    scan_concatenated_file,
    scan_lz4_file,
)


def _length(n):
    out = bytearray()
    while n >= 255:
        out.append(255)
        n -= 255
    out.append(n)
    return bytes(out)


def encode_block(data: bytes, history: bytes = b"") -> bytes:
    """Greedy LZ4 block encoder; matches may reach into ``history``."""
    buf = history + data
    base = len(history)
    table = {}
    for k in range(max(0, base - 65535), max(0, base - 3)):
        table[buf[k : k + 4]] = k
    out = bytearray()
    i = anchor = base
    end = len(buf)
    while i + 12 <= end:
        key = buf[i : i + 4]
        cand = table.get(key)
        table[key] = i
        if cand is None or i - cand > 65535:
            i += 1
            continue
        m = 4
        while i + m < end - 5 and buf[cand + m] == buf[i + m]:
            m += 1
        lit = buf[anchor:i]
        token = (min(len(lit), 15) << 4) | min(m - 4, 15)
        out.append(token)
        if len(lit) >= 15:
            out += _length(len(lit) - 15)
        out += lit
        off = i - cand
        out += bytes([off & 255, off >> 8])
        if m - 4 >= 15:
            out += _length(m - 4 - 15)
        i += m
        anchor = i
    lit = buf[anchor:end]
    out.append(min(len(lit), 15) << 4)
    if len(lit) >= 15:
        out += _length(len(lit) - 15)
    out += lit
    return bytes(out)


def record(text: bytes, history: bytes) -> bytes:
    block = encode_block(text, history)
    return len(block).to_bytes(2, "little") + block


def literal_record_of_size(size: int) -> tuple[bytes, int]:
    """A record whose block (literals only) is exactly ``size`` bytes, and
    the number of literal bytes it holds."""
    for lit in range(size, 0, -1):
        block = bytes([0xF0]) + _length(lit - 15) + b"a" * lit
        if len(block) == size:
            return size.to_bytes(2, "little") + block, lit
    raise AssertionError(size)


# Event texts made up for the test.
EVENTS = [json.dumps({"cl": "view", "ts": 1709251200000 + i, "page": f"/p/{i % 3}", "empId": "E1"}).encode()
          for i in range(40)]


def build_archive():
    content = bytearray(RUN_MARKER)
    history = b""
    for e in EVENTS[:25]:
        content += record(e, history)
        history += e
    # a reopened file starts a new run with no history
    content += RUN_MARKER
    history = b""
    for e in EVENTS[25:]:
        content += record(e, history)
        history += e
    return bytes(content)


def test_archive_round_trip():
    content = build_archive()
    pieces = list(scan_lz4_file("archive_1709251200000.lz4", content))
    records = [p for p in pieces if p[1] == "record"]
    assert [p[3] for p in records] == [e.decode() for e in EVENTS]
    assert [p[2] for p in records] == list(range(len(EVENTS)))
    assert sum(p[1] == "run" for p in pieces) == 2
    assert not [p for p in pieces if p[1] == "reject"]


def test_matches_reach_into_earlier_records():
    history = EVENTS[0]
    block = encode_block(EVENTS[1], history)
    assert len(block) < len(EVENTS[1]) // 2


def test_length_reading_lz_is_a_record():
    size = int.from_bytes(b"LZ", "little")
    rec, lit = literal_record_of_size(size)
    assert rec[:2] == b"LZ"
    content = RUN_MARKER + rec + record(EVENTS[0], b"a" * lit)
    records = [p for p in scan_lz4_file("f", content) if p[1] == "record"]
    assert len(records) == 2 and records[0][3] == "a" * lit
    assert records[1][3] == EVENTS[0].decode()


def test_bad_record_is_rejected_and_reading_resumes_at_next_run():
    # one literal, then a match with offset 0, which no block may hold
    bad = (4).to_bytes(2, "little") + b"\x10A\x00\x00"
    content = bytearray(RUN_MARKER)
    history = b""
    for e in EVENTS[:20]:
        content += record(e, history)
        history += e
    content += bad
    for e in EVENTS[20:25]:
        content += record(e, history)
        history += e
    content += RUN_MARKER
    history = b""
    for e in EVENTS[25:]:
        content += record(e, history)
        history += e
    pieces = list(scan_lz4_file("f", bytes(content)))
    rejects = [p for p in pieces if p[1] == "reject"]
    records = [p for p in pieces if p[1] == "record"]
    assert [(p[2], p[4]) for p in rejects] == [(20, "match offset out of range")]
    # the rest of the damaged run is skipped; the next run decodes
    assert [p[3] for p in records] == [e.decode() for e in EVENTS[:20] + EVENTS[25:]]
    assert [p[2] for p in records] == list(range(20)) + list(range(21, 21 + len(EVENTS[25:])))


def test_file_ending_inside_a_record_is_rejected():
    good = build_archive()
    tail = list(scan_lz4_file("f", good[:-3]))
    assert tail[-1][1] == "reject" and tail[-1][4] == "record cut off"
    assert [p[3] for p in tail if p[1] == "record"] == [e.decode() for e in EVENTS[:-1]]
    one_byte = list(scan_lz4_file("f", good + b"\x05"))
    assert one_byte[-1][1] == "reject" and one_byte[-1][4] == "length cut off"


def test_invalid_utf8_is_replaced():
    text = b'{"cl":"view","ts":1,"page":"\xff"}'
    pieces = list(scan_lz4_file("f", RUN_MARKER + record(text, b"")))
    assert pieces[1][3] == text.decode("utf-8", "replace")


# Concatenated JSON texts made up for the test.
OBJECTS = [
    '{"cl":"view","ts":1,"msg":"a}{b"}',
    '{"cl":"view","ts":2,"msg":"say \\"hi\\""}',
    '{"cl":"view","ts":3,"path":"C:\\\\"}',
    '{"cl":"view","ts":4,"ref":{"a":[1,{"b":"]"}]}}',
    '{"cl":"view","ts":5,"msg":"\u00e9t\u00e9"}',
]


def test_concatenated_split():
    content = (OBJECTS[0] + OBJECTS[1] + " \n" + OBJECTS[2] + "\r\n" + OBJECTS[3] + OBJECTS[4]).encode()
    pieces = list(scan_concatenated_file("f", content))
    assert [p[3] for p in pieces] == OBJECTS
    assert [p[2] for p in pieces] == list(range(len(OBJECTS)))


def test_concatenated_cut_off_and_stray_bytes():
    content = (OBJECTS[0] + OBJECTS[1][:-4]).encode()
    pieces = list(scan_concatenated_file("f", content))
    assert [p[1] for p in pieces] == ["record", "reject"]
    assert pieces[1][5] == len(OBJECTS[0].encode())
    nul = (OBJECTS[0] + OBJECTS[1]).encode() + b"\x00\x00"
    pieces = list(scan_concatenated_file("f", nul))
    assert [p[1] for p in pieces] == ["record", "record", "reject"]


def test_pieces_in_spark_match_plain_scan(spark):
    files = [("events/archive/n1/archive_1709251200000.lz4", build_archive()),
             ("events/archive/n2/archive_1709337600000.lz4", build_archive()[:-2])]
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary")
    got = sorted(tuple(r) for r in lz4_pieces(df).collect())
    expected = sorted(t for p, c in files for t in scan_lz4_file(p, c))
    assert got == expected
    raw = [("r1.json", "".join(OBJECTS).encode())]
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in raw], "path string, content binary")
    assert [r["raw"] for r in concatenated_pieces(df).orderBy("position").collect()] == OBJECTS


def test_every_record_is_imported_or_rejected(spark, small):
    want, good = {}, set()
    for table, scan in (("legacy_archives", scan_lz4_file), ("raw_json_files", scan_concatenated_file)):
        for file in pd.read_parquet(f"{small}/{table}.parquet").itertuples():
            for path, kind, position, raw, _, _ in scan(file.path, file.content):
                if kind == "reject":
                    want[path, position] = "unreadable", None
                elif kind == "record":
                    valid, reason, _, _ = classify_body(raw.encode())
                    want[path, position] = reason, raw
                    if valid:
                        good.add((path, position))
    rejects = legacy.legacy_reject_table(spark, small).collect()
    assert len(rejects) == len({(r["path"], r["position"]) for r in rejects})
    assert {(r["path"], r["position"]): (r["reason"], r["raw"]) for r in rejects} == {k: v for k, v in want.items() if k not in good}
    assert {r["reason"] for r in rejects} == {"unreadable"}
    assert {(r["path"], r["position"]) for r in legacy.import_legacy_and_raw(spark, small).collect()} == good


def test_invalid_texts_are_rejected_with_their_reason(spark, scratch):
    # Made-up pieces of files: two records that are no valid events among good ones.
    pieces = [("a", "run", None, None, None, 0), ("a", "record", 0, '{"cl":"x","ts":1}', None, 7), ("a", "record", 1, "[1]", None, 30),
              ("a", "reject", 2, None, "record cut off", 40), ("b", "record", 0, '{"cl":1}', None, 0)]
    table = spark.createDataFrame(pieces, "path string, kind string, position long, raw string, reason string, offset long")
    texts, rejects = legacy.import_texts(table, scratch + "/import")
    assert [tuple(r) for r in texts.where("reason IS NULL").collect()] == [("a", 0, '{"cl":"x","ts":1}', "x", 1, None)]
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("a", 1, 30, "malformed", None, "[1]"), ("a", 2, 40, "unreadable", "record cut off", None), ("b", 0, 0, "bad_cl", None, '{"cl":1}')
    ]
