"""Malformed JSON and word borders, with made-up bodies."""

import pytest
from pyspark.sql import functions as F

from gatesift.functions.strict_json import is_json_value
from gatesift.operators.candidates import json_values
from gatesift.sources.proxy_log import classify_lines

BODIES = [
    ("{'a': 'x'}", None), ('{"a":"x"} junk }', None), ('{"a":"x"}{"b":"y"}', None), ('{"a":"x"}] }', None), ("", None),
    ('{"a":"x"}', ["x"]), ('{"n":{"k":1,"k":2},"s":"x,y:z","e":""}', ['{"k": 1, "k": 2}', "x,y:z", '""']),
    ('[{"k":1,"k":2}]', ['[{"k": 1, "k": 2}]']), ("5", []), ("null", []), (' {"a":null,"b":[1,2],"a":"z"} ', ["z", "[1, 2]"]),
]


@pytest.mark.parametrize("body,expected", BODIES)
def test_json_bodies(spark, body, expected):
    row = spark.createDataFrame([(body,)], "body string").select(
        is_json_value(F.col("body")).alias("valid"), json_values(F.col("body")).alias("values")
    ).first()
    assert row.valid == (expected is not None)
    assert row["values"] == (expected or [])


def test_two_records_on_a_line_are_no_record(spark):
    record = '{"action":"BLOCKED","src_ip":"192.0.2.1"}'
    lines = [(1, "f", record), (2, "f", record + record), (3, "f", record + " tail }")]
    got = classify_lines(spark.createDataFrame(lines, "line_id long, log_file string, line string"))
    assert {r.line_id: r.form for r in got.collect()} == {1: "json", 2: None, 3: None}
