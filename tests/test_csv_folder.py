import csv
import io
import random

import pytest

from reelcast.plans.feeds import film_files_load
from reelcast.sources.csv_folder import load_csv_folder
from reelcast.sources.csv_records import read_csv_records


def test_files_with_different_headers_become_one_typed_table(spark, tmp_path):
    # Files made up for the test: byte-order mark, carriage returns, repeated and blank names, a missing header.
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_bytes("﻿g,g_1,g,,n\r\n1,2.5,x,,9223372036854775808\r\n\r\n-3,1e3, 4,NA,1\n1,2\n".encode())
    (folder / "b.csv").write_text('g,file_id\n+5,"a ""q"", b"\n')
    (folder / "c.csv").write_text("\n1,2\n")
    (folder / "d.csv").write_text("g,only named\n")
    found = load_csv_folder(spark, str(folder))
    assert sorted(tuple(r) for r in found.columns.collect()) == [
        ("Unnamed: 3", "double", 1, 2, 2), ("file_id", "string", 1, 1, 0), ("g", "bigint", 3, 3, 0),
        ("g_1", "double", 1, 2, 0), ("g_2", "string", 1, 2, 0), ("n", "double", 1, 2, 0), ("only named", "double", 1, 0, 0)]
    table = spark.read.parquet(found.table)
    assert sorted(r["g"] for r in table.collect()) == [-3, 1, 5] and "_file_id" in table.columns
    assert {r["g_2"] for r in table.collect()} == {"x", " 4", None}
    assert sorted((r["file_id"][-5:], r["line"], r["reason"]) for r in found.quarantine.collect()) == [
        ("a.csv", "1,2", "field_count"), ("c.csv", "1,2", "no_header")]


@pytest.mark.parametrize("block", [61, 1 << 20])
def test_records_do_not_depend_on_where_files_are_divided(spark, tmp_path, block):
    # Values made up for the test: quotes, commas and line breaks in any order.
    choice = random.Random(5)
    rows = [[i, *["".join(choice.choice('ab",\n ') for _ in range(choice.randrange(9))) for _ in range(2)]] for i in range(40)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(rows)
    (tmp_path / "a.csv").write_text(out.getvalue())
    (tmp_path / "b.csv").write_text('x\n"open\n\nuntil the end\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        records, unclosed = read_csv_records(spark, str(tmp_path))
        found = {(r["file"][-5:], r["record"]): r["line"] for r in records.collect()}
        assert [next(csv.reader(io.StringIO(found["a.csv", i + 1]))) for i in range(40)] == [[str(v) for v in r] for r in rows]
        assert len(found) == 41 and found["b.csv", 1] == "x"
        assert sorted((r["record"], r["line"]) for r in unclosed.collect()) == [(2, ""), (2, '"open'), (2, "until the end")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_line_breaks_in_quotes_stay_in_their_values(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('a,b\n1,"x\ny"\n2,z\n3,"w\n')
    found = load_csv_folder(spark, str(tmp_path / "in"))
    assert sorted((r["a"], r["b"]) for r in spark.read.parquet(found.table).collect()) == [(1, "x\ny"), (2, "z")]
    assert [(r["line"], r["reason"]) for r in found.quarantine.collect()] == [('3,"w', "open_quote")]


def test_film_files_keep_records_whole(spark, tmp_path):
    (tmp_path / "in" / "file_id=7").mkdir(parents=True)
    (tmp_path / "in" / "file_id=7" / "a.csv").write_text('title,cast,runtime_min\r\nA,"Ann,\nBo",90\r\n\r\nB,"C\nD"\r\n')
    rows = film_files_load(spark, str(tmp_path / "in"), str(tmp_path / "bad")).collect()
    assert [(r["file_id"], r["title"], r["cast"], r["runtime_min"], r["genre"]) for r in rows] == [(7, "A", "Ann,\nBo", 90, None)]
    assert [(r["line"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == [('B,"C\nD"\r', "field_count")]
