import pytest

from gatesift.operators.training_data import resolve_columns, training_rows_from_text
from gatesift.sources.corpus_files import read_headed_csv


def test_columns_by_name_else_by_position(spark):
    def columns(*names):
        return resolve_columns(spark.createDataFrame([("",) * len(names)], [*names]))

    assert columns("index", "Is_Malicious", "PAYLOAD") == ["PAYLOAD", "Is_Malicious"]
    assert columns("text", "flag", "payload") == ["text", "flag"]
    with pytest.raises(ValueError):
        columns("text")


def test_rows_of_a_headed_file(spark, tmp_path):
    (tmp_path / "corpus.csv").write_text('Text,Flag,more\nNA,1,x\n"say ""a,b""",0.0,\n  NA ,0,\nnull,yes,\n,1,\nodd,2,\nlast,,\n', encoding="utf-8")
    table = read_headed_csv(spark, str(tmp_path / "corpus.csv"))
    assert set(dict(table.dtypes).values()) == {"string"}
    got = {(r.payload, r.label) for r in training_rows_from_text(table).collect()}
    assert got == {("NA", 1), ('say "a,b"', 0), ("null", 1), ("last", 0)}
