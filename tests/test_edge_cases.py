"""Odd input that jobs must survive: broken JSON, overflowing prices, files in pieces, interrupted runs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from shapecast.plans import messages, text
from shapecast.sources.topics import TOPIC_SCHEMA
from shapecast.streaming import jobs

TICK = '{"StockID":"EQ:A","price":"%s"}'


def _topic(spark, values):
    start = dt.datetime(2026, 3, 2, 10)
    rows = [(None, None if v is None else v.encode(), "in", 0, i, start + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_message_times_do_not_depend_on_the_session_zone(spark):
    raw = _topic(spark, ['{"sender":"a","recipient":"b","sentAt":"2026-03-04T10:11:12","message":"hi"}', '{"sender":"a","recipient":"b","sentAt":"2026-03-04T10:11:12\\n","message":"hi"}'])
    found = set()
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        times = messages.message_event_time(messages.ingest_messages(raw)).select(F.unix_seconds("event_time").alias("s")).collect()
        found.add(tuple(r["s"] for r in times))
    assert found == {(int(dt.datetime(2026, 3, 4, 10, 11, 12, tzinfo=dt.timezone.utc).timestamp()),)}
