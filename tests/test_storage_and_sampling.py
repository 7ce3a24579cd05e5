"""Sources, sinks and sampling on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentra.operators.lines import current_book_lines
from sentra.operators.sampling import sample_fraction
from sentra.sources.csv import read_vector_csv, write_vector_csv
from sentra.sources.jsonl import read_json_records, split_broken_lines, write_json_lines
from sentra.sources.tables import export_parquet
from sentra.sources.text import read_text_lines, write_text_files
from sentra.sources.versions import overwrite_version, read_version


def test_csv_round_trip_keeps_text_and_vectors(spark, tmp_path):
    # made-up text with quotes, commas, line breaks and a trailing carriage return
    rows = [(0, 'a "q", b\nc\r\nd\r', [0.1, 1e-5, -2.5]), (1, None, None), (2, "", [1.0]),
            (3, " sp ", [0.30000000000000004])]
    df = spark.createDataFrame(rows, "row_index long, sentence string, v array<double>")
    write_vector_csv(df, str(tmp_path / "csv"))
    back = read_vector_csv(spark, str(tmp_path / "csv"),
                           "row_index long, sentence string, v string", ["v"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])


def test_text_files_round_trip(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    lines = spark.createDataFrame(
        [("s3a://b/batch=1/a%20b.txt", "a%20b.txt", t, 2, "second"),
         ("s3a://b/batch=1/a%20b.txt", "a%20b.txt", t, 1, ""),
         ("s3a://b/batch=2/c.txt", "c.txt", t, 1, "  tabs\tand spaces ")],
        "file_path string, file_name string, file_modification_time timestamp, "
        "line_no long, value string")
    assert write_text_files(lines, str(tmp_path / "txt")) == 2
    back = read_text_lines(spark, str(tmp_path / "txt")).select("file_name", "value").collect()
    assert sorted(map(tuple, back)) == sorted([("a%20b.txt", ""), ("a%20b.txt", "second"),
                                               ("c.txt", "  tabs\tand spaces ")])


def test_json_lines_round_trip(spark, tmp_path):
    t = dt.datetime(2026, 1, 1)
    recs = spark.createDataFrame(
        [("s3a://b/x/split_00.jsonl", t, 1, "Q\nline", ("a", "b", "c", "d", None), "a", "A", "s"),
         ("s3a://b/x/split_00.jsonl", t, 2, None, None, None, None, None)],
        "file_path string, file_modification_time timestamp, line_no long, question string, "
        "options struct<A:string,B:string,C:string,D:string,E:string>, answer string, "
        "answer_idx string, meta_info string")
    assert write_json_lines(recs, str(tmp_path / "j")) == 1
    back = read_json_records(spark, str(tmp_path / "j")).select(
        "file_name", "question", "options", "answer").collect()
    got = [(r.file_name, r.question, tuple(r.options) if r.options else None, r.answer)
           for r in back]
    assert sorted(map(str, got)) == sorted(map(str, [
        ("split_00.jsonl", "Q\nline", ("a", "b", "c", "d", None), "a"),
        ("split_00.jsonl", None, None, None)]))


def test_versions_and_export(spark, tmp_path):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    path = str(tmp_path / "v")
    assert overwrite_version(df, path) == 1
    assert overwrite_version(df.filter("id < 10"), path) == 2
    assert read_version(spark, path).count() == 10
    assert read_version(spark, path, 1).count() == 100
    export_parquet(df, str(tmp_path / "e"), files=4)
    assert len(list((tmp_path / "e").glob("*.parquet"))) == 4
    with pytest.raises(Exception):
        export_parquet(df, str(tmp_path / "e"), files=4)


def test_sample_ignores_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 700).alias("k"))  # repeated rows included
    a = sorted(r.k for r in sample_fraction(df.repartition(7), 0.1, 5).collect())
    b = sorted(r.k for r in sample_fraction(df.coalesce(1), 0.1, 5).collect())
    c = sorted(r.k for r in sample_fraction(df, 0.1, 6).collect())
    assert a == b and a != c
    assert abs(len(a) - 200) <= 5 * (0.1 * 0.9 * 2000) ** 0.5 + 1


def test_broken_json_lines_are_kept_apart(spark, tmp_path):
    # made-up lines; every one that is not a single JSON object counts as broken
    good = ['{"question": "a\\nb", "options": {"A": "x"}}', "{}", '{"question": null, "answer": "é"}']
    broken = ['{"question": "cut 5', "[5]", "7", "junk", '{"question": "a"} {"question": "b"}', '{"question": "a"} junk',
              '{"question": "a"}, {}', '{"question": "a"}, "b": 1', "{}}", "{}]"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "r.jsonl").write_text("\n".join(good + broken) + "\n", encoding="utf-8")
    rows = read_json_records(spark, str(tmp_path / "in"))
    assert sorted(r.broken_line for r in rows.where("broken_line is not null").collect()) == sorted(broken)
    kept = rows.where("broken_line is null").collect()
    assert {(r.question, r.options.A if r.options else None, r.answer) for r in kept} == {
        ("a\nb", "x", None), (None, None, None), (None, None, "é")}
    split_broken_lines(rows, str(tmp_path / "records"), str(tmp_path / "broken"))
    assert spark.read.parquet(str(tmp_path / "records")).count() == len(good)
    assert spark.read.parquet(str(tmp_path / "broken")).count() == len(broken)


def test_current_lines_shuffle_texts_once(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("a", "a", old, n, f"old {n}") for n in range(700)] + 2 * [("a", "a", new, n, f"new {n}") for n in range(600)]
    rows += 2 * [("b", None, old, n, None) for n in (None, -1, 0, 2 ** 40)]
    rows += [("b", "b", None, 1, "no time"), (None, "c", new, 1, "no path")]
    lines = spark.createDataFrame(rows, "file_path string, file_name string, file_modification_time timestamp, line_no long, value string")
    want = {r for r in rows if r[0] and r[2] == (new if r[0] == "a" else old)}
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        current = current_book_lines(lines.repartition(5))
        plan = current._jdf.queryExecution().executedPlan().toString()
        got = [tuple(r) for r in current.collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(got) == len(want) and set(got) == want
    assert "Exchange" not in plan.split("Join")[0]
