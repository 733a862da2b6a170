"""Columns with clashing names, numerals without letters and bytes that are no UTF-8."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shapecast.llm.contamination import find_contamination
from shapecast.llm.language import has_letter
from shapecast.llm.mixture import mix_sources
from shapecast.llm.passages import remove_repeated_passages
from shapecast.llm.urls import check_captures


def test_numerals_are_no_letters():
    assert not any(map(has_letter, ["", "½ ²", "12_ ③", "Ⅷ"])) and all(map(has_letter, ["½a", "²é", "漢"]))


def test_clashing_columns(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so one two three four five six seven eight nine ten", "a"), (2, None, "b")], "doc_id long, text string, row string")
    clash = docs.select("*", F.lit("x").alias("items"), F.lit("x").alias("n_words"), F.lit("x").alias("row_"))
    found = {r["doc_id"]: (r["row"], r["row_"], r["n_words"], r["n_hit"], r["items"]) for r in find_contamination(clash, items).collect()}
    assert found == {1: ("a", "x", 11, 10, ["1"]), 2: ("b", "x", 0, 0, [])}
    captures = spark.createDataFrame([("http://bad.example/", dt.datetime(2026, 1, 5), "h", "x", "y")], "url string, fetched_at timestamp, history string, host string, categories string")
    entries = spark.createDataFrame([("bad.example", "spam", dt.datetime(2026, 1, 1), True)], "domain string, category string, at timestamp, listed boolean")
    assert [(r["history"], r["host"], r["categories"]) for r in check_captures(captures, entries).collect()] == [("h", "bad.example", ["spam"])]
    mixed = spark.createDataFrame([(["a"], 10, "b", "c", "d")], "sources array<string>, size long, before string, draw string, target string")
    assert [(r["before"], r["draw"], r["target"], r["taken"]) for r in mix_sources(mixed, "sources", "size").collect()] == [("b", "c", 15.0, 15)]


def test_bytes_that_are_no_text(spark):
    # Deliberately broken text made for the test: the byte FF is never part of UTF-8.
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.range(1, 3).select(F.col("id").alias("doc_id"), F.concat(F.lit(passage.encode()), F.unhex(F.lit("20FF"))).cast("string").alias("text"))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r["n_hit"] for r in find_contamination(docs, items).collect()} == {13}
    kept = {r["doc_id"]: r["kept"] for r in remove_repeated_passages(docs).collect()}
    assert kept[1].startswith(passage) and not kept[2].startswith("w")
