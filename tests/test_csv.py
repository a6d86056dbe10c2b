import datetime as dt

from reelcast.sources.csv import ingest_feed_lines, read_csv, repaired_header_names, write_csv

LINES = "file_id bigint, line_no int, line string"


def test_header_repair(spark):
    df = spark.createDataFrame([(1, 1, "﻿g,,g,g\r"), (2, 1, '"a,b",c')], LINES)
    got = sorted((r["file_id"], r["position"], r["name"]) for r in repaired_header_names(df).collect())
    assert got == [(1, 0, "g"), (1, 1, "Unnamed: 1"), (1, 2, "g_1"), (1, 3, "g_2"), (2, 0, "a,b"), (2, 1, "c")]


def test_feed_lines_parse_and_quarantine(spark):
    # Feed lines made up for the test.
    lines = [(7, 1, "catalog_ref,title,box_office_opening_day,runtime_min,,title"),
             (7, 2, 'c1,"x ""y"", z",12.5,90,junk,dup'),
             (7, 3, "c2,NA,not a number,N/A,,"),
             (7, 3, "c2,NA,not a number,N/A,,"),
             (7, 4, ""),
             (7, 5, "c3,too,few"),
             (7, 6, "c4,Ωμέγα ,1e3,7,,\r"),
             (8, 2, "no,header,here")]
    out = ingest_feed_lines(spark.createDataFrame(lines, LINES))
    rows = {r["line_no"]: r for r in out.rows.where("file_id = 7").collect()}
    assert set(rows) == {2, 3, 6}
    assert rows[2]["title"] == 'x "y", z' and rows[2]["box_office_opening_day"] == 12.5 and rows[2]["runtime_min"] == 90
    assert rows[3]["title"] is None and rows[3]["box_office_opening_day"] is None and rows[3]["runtime_min"] is None
    assert rows[6]["title"] == "Ωμέγα " and rows[6]["box_office_opening_day"] == 1000.0
    assert rows[2]["director"] is None
    q = sorted((r["file_id"], r["line_no"], r["reason"]) for r in out.quarantine.collect())
    assert q == [(7, 5, "field_count"), (8, 2, "no_header")]
    rep = {r["file_id"]: r for r in out.report.collect()}
    assert (rep[7]["good"], rep[7]["blank"], rep[7]["repeated"], rep[7]["quarantined"]) == (3, 1, 1, 1)


def test_csv_files_round_trip(spark, tmp_path):
    # Rows made up for the test: commas, quotes, line breaks, blanks, empty text and nulls.
    rows = [(1, "a, b", None, dt.date(2020, 1, 2), 1.5), (2, 'say "hi"', "", None, 1e9),
            (3, "line\nbreak", " lead", dt.date(1999, 12, 31), -0.1), (4, "cr\rhere", "trail ", None, None),
            (5, "Ωμέγα", "x", None, 7694246.459999999)]
    schema = "id int, t string, u string, d date, v double"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "out"))
    back = sorted(tuple(r) for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect())
    assert back == sorted(rows)


def test_taken_header_names_get_the_first_free_number(spark):
    from reelcast.sources.csv import repaired_header_names
    lines = [(i, 1, line) for i, line in enumerate(["g,,g", "g,g_1,g", "g,g,g_1"])]
    names = {}
    for r in repaired_header_names(spark.createDataFrame(lines, "file_id bigint, line_no int, line string")).orderBy("position").collect():
        names.setdefault(r["file_id"], []).append(r["name"])
    assert names == {0: ["g", "Unnamed: 1", "g_1"], 1: ["g", "g_1", "g_2"], 2: ["g", "g_1", "g_1_1"]}
