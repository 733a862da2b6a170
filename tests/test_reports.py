from __future__ import annotations

import json

from pyspark.sql import functions as F

from shapecast.plans import reports


def test_number_formats(spark):
    df = spark.createDataFrame([(x,) for x in [3.125, 2.675, 0.005, 100.0, 0.0, 0.209, 60.0, 66.666666, 0.31135]], "x double")
    got = df.select(reports.fixed(F.col("x"), 2).alias("f"), reports.compact(F.col("x"), 4).alias("c")).collect()
    assert [r["f"] for r in got] == ["3.12", "2.67", "0.01", "100.00", "0.00", "0.21", "60.00", "66.67", "0.31"]
    assert [r["c"] for r in got] == ["3.125", "2.675", ".005", "100", "0", ".209", "60", "66.6667", ".3114"]


def test_lines_and_records(spark):
    fc = spark.createDataFrame(
        [("EQ:ABC.SP", 0, 7, 9, 66.666666, 33.333333, 0.31135, 0.209, 3)],
        "stock_id string, partition int, offset long, n_matches long, pct_up double, pct_down double, avg_up double, avg_down double, chunk long",
    )
    assert reports.report_lines_vb3(fc).first()["line"] == "EQ:ABC.SP; 9; 66.67; 33.33; .3114; .209"
    assert reports.report_lines_v2(fc).first()["line"] == " 9; 66.67; 33.33; .3114; .209"
    assert reports.report_lines_java(fc).first()["line"] == "9; 66.67; 33.33; 0.3114; 0.2090"
    rec = reports.forecast_records(fc, ["partition", "offset"]).first()
    assert rec["key"] == "EQ:ABC.SP"
    assert json.loads(rec["value"]) == {
        "StockID": "EQ:ABC.SP", "NoOfPattern": "9", "NoOfPos": "66.67", "NoOfNeg": "33.33", "AvgChgPos": "0.3114", "AvgChgNeg": "0.2090",
    }


def test_write_report_replaces_one_file_and_keeps_order(spark, scratch):
    rows = [("in/a.txt", 3, "c"), ("in/a.txt", 1, "a"), ("in/a.txt", 2, ""), ("in/b.txt", 1, "x")]
    out = str(scratch / "reports")
    reports.write_report(spark.createDataFrame(rows, "path string, line_no long, line string"), out)
    reports.write_report(spark.createDataFrame([("in/a.txt", 1, "new")], "path string, line_no long, line string"), out)
    texts = {}
    for f in (scratch / "reports").rglob("part-*"):
        texts.setdefault(f.parent.name, []).append(f.read_text())
    assert texts == {"report=in%252Fa.txt": ["new\n"], "report=in%252Fb.txt": ["x\n"]}
    first = str(scratch / "first")
    reports.write_report(spark.createDataFrame(rows, "path string, line_no long, line string"), first)
    (part,) = list((scratch / "first" / "report=in%252Fa.txt").glob("part-*"))
    assert part.read_text() == "a\n\nc\n"
