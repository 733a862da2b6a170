"""URL lists as of the time of each capture; hosts and dates are made up for the test."""

from __future__ import annotations

import datetime as dt

from shapecast.llm.urls import check_captures


def day(n):
    return dt.datetime(2026, 1, n)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = [("Bad.example", "spam", day(5), True), ("bad.example", "spam", day(10), False), ("sub.bad.example", "adult", day(7), True), ("bad.example", "spam", day(20), True), (None, "spam", day(1), True), ("tie.example", "spam", day(3), True), ("tie.example", "spam", day(3), False)]
    captures = [
        (1, "http://bad.example/x", day(4), []), (2, "https://u:p@www.BAD.example:80/", day(5), ["spam"]), (3, "http://bad.example", day(10), []),
        (4, "http://a.sub.bad.example./", day(8), ["adult", "spam"]), (5, "http://bad.example?q", day(25), ["spam"]), (6, "http://notbad.example/", day(6), []),
        (7, None, day(6), []), (8, "no url", day(6), []), (9, "http://bad.example/", None, []), (10, "http://tie.example/", day(4), []), (1, "http://bad.example/x", day(4), []),
    ]
    frame = spark.createDataFrame([c[:3] for c in captures], "id long, url string, fetched_at timestamp")
    listed = spark.createDataFrame(entries, "domain string, category string, at timestamp, listed boolean")
    found = sorted((r["id"], r["categories"]) for r in check_captures(frame, listed).collect())
    assert found == sorted((c[0], c[3]) for c in captures)
    assert check_captures(frame.limit(0), listed).count() == 0 and check_captures(frame, listed.limit(0)).count() == len(captures)
