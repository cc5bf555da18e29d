"""Messages that hold more than one JSON value, late files, and segment replacement."""

import datetime as dt

from pyspark.sql import functions as F

from rollstream.functions import json as J
from rollstream.plans.common import SALES
from rollstream.sinks.cubes import read_cube, replace_segments, segment_name, write_segments
from rollstream.spec import CubeSpec


def test_text_after_the_value_is_refused(spark):
    # Deliberately broken texts, made up for the test.
    good = ['{"a":1}', ' {"a":1} \n', "[1]", '{"a":{"b":[1,2]}}', '"x"', "null"]
    bad = ['{"a":1} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}\x00', '{"a":1}]', '{"a":1}]}', "", " ", "{"]
    # These close the list or object they are read in and open another one.
    bad += ['{"cl":"a","ts":1}],"x":[1', '1],"raw":[{"cl":"a","ts":1}', '{"a":1}],\n"raw":[{"a":1}', '{"a":[1]}],"end of raw":1,"x":[1', '1},"x":{"y":1']
    good += ['{"a":[1],"b":[[2],[3]]}', '{"a":"],[","b":"}{"}', "[[1],[2]]"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "raw string")
    found = {r["raw"]: r["ok"] for r in rows.select("raw", J.parse(F.col("raw")).isNotNull().alias("ok")).collect()}
    assert found == {t: t in good for t in good + bad}


def test_replaced_segment_holds_the_new_rows_alone(spark, scratch):
    day = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 11)
    rows = lambda *n: spark.createDataFrame([(d, "e", "d", c, 1.0) for d, c in zip(day, n)], "bucket timestamp, empId string, depId string, count long, x double")
    write_segments(rows(1, 2), scratch, SALES)
    for _ in range(2):  # the same again changes nothing
        replace_segments(rows(99, 98), scratch, SALES, [segment_name(day[0])])
        assert sorted((r["bucket"], r["count"]) for r in read_cube(spark, scratch, SALES).collect()) == [(day[0], 99), (day[1], 2)]


def test_missing_definition_takes_no_events():
    for text in (None, "[1]", "{", "null"):
        spec = CubeSpec.from_json(text, "gone")
        assert spec.name == "gone" and not spec.sources and not spec.aggregators
