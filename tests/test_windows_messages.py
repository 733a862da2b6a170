from __future__ import annotations

import datetime as dt
import json

from shapecast.plans import messages as msg
from shapecast.plans import timewindows as tw
from shapecast.sources.topics import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def topic(spark, rows):
    """rows: (partition, offset, payload, timestamp)."""
    data = [(None, None if p is None else p.encode("utf-8"), "t", part, off, ts, 0) for part, off, p, ts in rows]
    return spark.createDataFrame(data, TOPIC_SCHEMA)


def test_late_labels_and_refirings(spark):
    # Made-up ticks of one instrument in one partition, times in milliseconds.
    times = [1000, 5200, 2000, 6000, 3000, 4000]
    payloads = ['{"StockID":"A","price":"1"}', '{"StockID":"A","price":"22"}', '{"StockID":"A","price":"333"}',
                '{"StockID":"A","price":"4"}', '{"StockID":"A","price":"5"}', '{"StockID":"A","price":"6"}']
    rows = [(0, i, p, T0 + dt.timedelta(milliseconds=t)) for i, (p, t) in enumerate(zip(payloads, times))]
    raw = topic(spark, rows)
    labels = [r["label"] for r in tw.late_window_labels(raw).orderBy("offset").collect()]
    assert labels == ["on time", "on time", "late", "on time", "dropped", "dropped"]
    lengths = [len(p) for p in payloads]
    updates = {(r["window_start"], r["firing"]): r["trace"] for r in tw.late_window_updates(raw).collect()}
    assert updates[(T0, 1)] == str(lengths[0])
    assert updates[(T0, 2)] == f"{lengths[0]}{lengths[2]}"
    assert updates[(T0 + dt.timedelta(seconds=5), 1)] == f"{lengths[1]}{lengths[3]}"
    assert len(updates) == 3
    traces = {r["window_start"]: r["trace"] for r in tw.window_length_trace(raw).collect()}
    assert traces[T0] == "".join(str(lengths[i]) for i in [0, 2, 4, 5])


def test_window_concat_orders_by_time(spark):
    rows = [(0, 0, "a", T0), (1, 0, "bb", T0 + dt.timedelta(seconds=1)), (0, 1, None, T0), (0, 2, "ccc", T0 + dt.timedelta(seconds=2)),
            (0, 3, "", T0 + dt.timedelta(seconds=3)), (0, 4, "z", T0 + dt.timedelta(seconds=7))]
    got = {r["window_start"]: r["value"] for r in tw.window_concat(topic(spark, rows)).collect()}
    assert got == {T0: "abbccc", T0 + dt.timedelta(seconds=5): "z"}


def test_ingest_messages_and_backups(spark):
    # Made-up chat messages; handles and text are invented for the test.
    good = [
        {"sender": "a", "recipient": "b", "sentAt": "2026-03-04T10:11:12", "message": " hi \n"},
        {"sender": "a", "recipient": "b", "sentAt": "2026-03-04T10:11:12.123456789", "message": None},
        {"sender": "a", "recipient": "b", "sentAt": [2026, 3, 4, 10, 11, 13, 5000], "message": "x"},
        {"sender": "a", "recipient": "b", "sentAt": [2026, 3, 4, 10, 12]},
        {"sender": "c", "recipient": "d", "sentAt": None, "message": "y"},
    ]
    bad = ['{"sender":"a","sentAt":"04/03/2026 10:11"}', '{"sender":"a","priority":1}', '{"sender":"a"', "", None,
           '{"sender":"a","sentAt":[2026,2,30,1,1]}', '{"sender":1}']
    rows = [(0, i, json.dumps(m), T0) for i, m in enumerate(good)] + [(0, 100 + i, b, T0) for i, b in enumerate(bad)]
    raw = topic(spark, rows)
    ingested = {r["offset"]: r for r in msg.ingest_messages(raw).collect()}
    assert sorted(ingested) == [0, 1, 2, 3, 4]
    assert ingested[1]["sent_at"] == dt.datetime(2026, 3, 4, 10, 11, 12, 123456)
    assert ingested[2]["sent_at"] == dt.datetime(2026, 3, 4, 10, 11, 13, 5)
    assert ingested[3]["sent_at"] == dt.datetime(2026, 3, 4, 10, 12)
    assert ingested[0]["message"] == " hi \n"
    assert sorted(r["offset"] for r in msg.message_quarantine(raw).collect()) == [100 + i for i in range(len(bad))]
    times = {r["offset"]: (r["event_time"], r["watermark"]) for r in msg.message_event_time(msg.ingest_messages(raw)).collect()}
    assert times[1] == (dt.datetime(2026, 3, 4, 10, 11, 12), dt.datetime(2026, 3, 4, 10, 11, 11, 985000))
    backups = msg.backup_messages(msg.ingest_messages(raw), dt.datetime(2026, 3, 9))
    rows = backups.collect()
    assert sorted(r["n"] for r in rows) == [1, 3]
    exported = {r["window_start"]: json.loads(r["json"]) for r in msg.export_backups_json(backups).collect()}
    first = exported[dt.datetime(2026, 3, 4, 10, 11)]
    assert [m["sentAt"] for m in first["inputMessages"]] == [[2026, 3, 4, 10, 11, 12], [2026, 3, 4, 10, 11, 12, 123456000], [2026, 3, 4, 10, 11, 13, 5000]]
    assert first["inputMessages"][1]["message"] is None
    assert first["backupTimestamp"] == [2026, 3, 9, 0, 0]


def test_lateness_summary_counts_labels(spark):
    times = [1000, 5200, 2000, 6000, 3000]
    rows = [(0, i, '{"StockID":"A","price":"1"}', T0 + dt.timedelta(milliseconds=t)) for i, t in enumerate(times)]
    got = tw.tick_lateness_summary(topic(spark, rows)).collect()
    assert [(r["stock_id"], r["day"], r["n_on_time"], r["n_late"], r["n_dropped"]) for r in got] == [("A", T0.date(), 3, 1, 1)]
