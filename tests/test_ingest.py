import gzip
import json
import os

import pytest
from threadlens.schemas import COMMENT_SCHEMA
from threadlens.sources.tables import read_table

DATASETS = ["sf01", "odd"]


def _taken(rows):
    return [
        r for r in rows
        if r["path"].rsplit("/", 1)[-1].endswith(".json.gz") and r["line"].strip(" \t\n\r\x0b\x0c") != ""
    ]


def _expected_field(value, dtype):
    name = dtype.simpleString()
    if value is None:
        return None
    if name == "string":
        return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    if name in ("bigint", "int"):
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if name == "boolean":
        return value if isinstance(value, bool) else None
    raise AssertionError(name)


def _as_text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def _write_gzip(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        file.write(text)


def test_consolidate_extracts_stacks_folders(spark, sf001, tmp_path):
    from threadlens.operators.extract import consolidate_extracts
    from threadlens.sources.files import write_json

    comments = read_table(spark, sf001, "comments").select(*COMMENT_SCHEMA.fieldNames())
    a, b = str(tmp_path / "y2019"), str(tmp_path / "y2020")
    write_json(comments.where("year = 2019"), a, compression="gzip")
    write_json(comments.where("year = 2020 OR year IS NULL"), b)
    out = str(tmp_path / "all")
    consolidate_extracts(spark, [a, b], out)
    back = spark.read.schema(COMMENT_SCHEMA).json(out)
    want = comments.where("year IN (2019, 2020) OR year IS NULL")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_consolidation_takes_the_fields_from_the_files(spark, tmp_path):
    from threadlens.operators.extract import consolidate_extracts

    for name, text in {"a": '{"id": "1", "author": "007", "new": 5}', "b": '{"author": "x", "id": "2", "at": "12.0"}', "c": ""}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.json").write_text(text)
    fields = consolidate_extracts(spark, [str(tmp_path / name) for name in "abc"], str(tmp_path / "out"))
    back = spark.read.schema(fields).json(str(tmp_path / "out"))
    assert dict(back.dtypes) == {"id": "string", "author": "string", "new": "bigint", "at": "string"}
    assert sorted(map(tuple, back.select("id", "author", "new", "at").collect())) == [("1", "007", 5, None), ("2", "x", None, "12.0")]
    assert consolidate_extracts(spark, [str(tmp_path / "c")], str(tmp_path / "empty")) is None


def test_csv_types_are_inferred(spark, tmp_path):
    from threadlens.sources.files import read_csv

    (tmp_path / "scores.csv").write_text('name,score,share\nada,3,0.5\n"",-1,\n,,2\n')
    table = read_csv(spark, str(tmp_path / "scores.csv"))
    assert dict(table.dtypes) == {"name": "string", "score": "int", "share": "double"}
    assert [tuple(row) for row in table.collect()] == [("ada", 3, 0.5), ("", -1, None), (None, None, 2.0)]
