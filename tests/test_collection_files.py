import random

import pytest
from pyspark.sql import functions as F

from gatesift.functions.text import decode_utf8_dropping_invalid
from gatesift.sources.collection_files import read_collection_files

PIECES = [b"a", b"b c", b"\n", b"\r", b"\r\n", b"\xff", b"\xe2\x82", b"\xe2\x82\xac", b"\xef\xbb\xbf", b"\xef\xbf\xbd", b"\t", b"\xed\xa0\x80", b"\xf0\x9f\x98\x80"]


def expected_lines(data: bytes) -> list[str]:
    text = data.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")
    lines = text.split("\n")
    return [line.lstrip("﻿") for line in (lines[:-1] if not lines[-1] else lines)]


def test_bytes_outside_utf8_are_dropped(spark):
    rng = random.Random(1)
    rows = [bytearray(rng.choices([0x41, 0x80, 0xBF, 0xC2, 0xE0, 0xA0, 0xED, 0xEF, 0xBD, 0xF0, 0x90, 0xF4, 0x8F, 0xFF], k=8)) for _ in range(500)]
    got = spark.createDataFrame([(r,) for r in rows], "b binary").select("b", decode_utf8_dropping_invalid("b").alias("t")).collect()
    assert all(r.t == bytes(r.b).decode("utf-8", "ignore") for r in got)


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_lines_come_in_file_order_however_files_are_split(spark, tmp_path, capsys, split_bytes):
    rng = random.Random(2)
    files = {f"file {i}%20,ü.txt": b"".join(rng.choices(PIECES, k=rng.choice([3, 40, 400]))) for i in range(12)}
    files |= {"empty": b"", "only bad": b"\xff", "bad end": b"x\n\xff", "bad between": b"x\r\xff\ny", "mark": b"\xef\xbb\xbfx\n\xff", "ended": b"x\n\xff\n"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "unlisted").write_bytes(b"z")
    rows = [(i, name, "SQL", "lines") for i, name in enumerate(files)] + [(90, "absent", "XSS", "lines"), (91, "unlisted", "LEGAL", "csv"), (92, "bad end", "XSS", "lines")]
    sources = spark.createDataFrame(rows, "source_rank int, source_name string, injection_type string, format string")
    before = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        got = read_collection_files(spark, sources, str(tmp_path)).orderBy("source_rank", "line_no").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = [(rank, kind, i, text) for rank, name, kind, form in rows if form == "lines" and name in files for i, text in enumerate(expected_lines(files[name]))]
    assert [tuple(r) for r in got] == want
    assert "absent" in capsys.readouterr().out


def test_no_files(spark, tmp_path):
    sources = spark.createDataFrame([(1, "absent", "SQL", "lines")], "source_rank int, source_name string, injection_type string, format string")
    assert read_collection_files(spark, sources, str(tmp_path)).filter(F.col("line_no") >= 0).count() == 0
