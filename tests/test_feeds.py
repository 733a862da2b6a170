from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from shapecast import queries as q
from shapecast.plans import feeds, messages
from shapecast.sources.topics import read_topic_table
from tests.test_windows_messages import T0, topic


def test_exactly_the_span_is_no_gap(spark):
    tick = '{"StockID":"A","price":"x"}'
    seconds = [5, 605, 1205.000001, 1206]
    raw = topic(spark, [(0, i, tick, T0 + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)])
    assert [(r["gap_start"], r["gap_seconds"]) for r in feeds.feed_gaps(raw).collect()] == [(T0 + dt.timedelta(seconds=605), 600.000001)]


def test_resends(spark):
    later = T0 + dt.timedelta(seconds=1)
    rows = [(1, 0, "a", T0), (0, 7, "a", T0), (0, 9, "a", T0), (0, 10, "a", later), (0, 11, None, T0), (0, 12, "", T0), (0, 13, None, T0), (0, 14, "a", None), (0, 15, "a", None)]
    raw = topic(spark, rows)
    want = {(0, 7, 3), (0, 10, 1), (0, 11, 2), (0, 12, 1), (0, 14, 1), (0, 15, 1)}
    assert {tuple(r) for r in feeds.first_sends(raw).collect()} == want
    cleaned = feeds.without_resends(raw)
    assert cleaned.schema == raw.schema
    assert {tuple(r) for r in feeds.first_sends(cleaned).collect()} == {(p, o, 1) for p, o, _ in want}


def test_restored_messages_equal_ingested(spark, data_dir, scratch):
    fields = ["sender", "recipient", "sent_at", "message"]
    sent = messages.ingest_messages(read_topic_table(spark, str(data_dir / "odd"), "message_feed")).filter("sent_at is not null")
    restored = q.message_backup_restore(spark, str(data_dir / "odd")).collect()
    assert Counter(tuple(r[f] for f in fields) for r in restored) == Counter(map(tuple, sent.select(*fields).collect()))
    assert len({(r["window_start"], r["position"]) for r in restored}) == len(restored)
    # Made-up records: one good, the others deliberately broken.
    good = '{"inputMessages":[{"sender":null,"recipient":"","sentAt":[2026,3,4,10,11],"message":" a\\n"}]}'
    records = spark.createDataFrame([(good,), ("",), (None,), ("{",)], "json string")
    messages.land_restored(records, f"{scratch}/restored")
    minute = dt.datetime(2026, 3, 4, 10, 11)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/restored/messages").collect()] == [(minute, 1, None, "", minute, " a\n")]
    assert spark.read.parquet(f"{scratch}/restored/quarantine").count() == 3
