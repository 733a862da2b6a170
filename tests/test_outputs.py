"""What jobs write: topics, reports and backups, also when a job is repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shapecast.plans import messages, reports
from shapecast.sources.published import publish_records, read_published
from shapecast.sources.topics import read_table, read_topic_table


def test_batches_of_several_jobs_follow_each_other(spark, scratch):
    topic = f"{scratch}/out"
    rows = spark.createDataFrame([("a", "1", 1), (None, "2", 2), ("a", "3", 3)], "key string, value string, n int")
    for job, number in (("x", 0), ("y", 0), ("x", 0), ("x", 1)):
        publish_records(rows, topic, job, ["n"], [F.col("n")], number, F.array(F.struct(F.lit("job").alias("key"), F.lit(job).cast("binary").alias("value"))))
    found = read_published(spark, topic).filter("key is not null").orderBy("offset").collect()
    assert [(r["value"], r["headers"][0]["value"]) for r in found] == [(v, j) for j in (b"x", b"y", b"x") for v in (b"1", b"3")]
    assert read_published(spark, f"{scratch}/nothing").count() == 0


def test_publishing_reads_records_twice(spark, scratch):
    """Once to count them and once to store them with their offsets; null keys and repeated records are kept."""
    rows, reads = [("a", "1", 1), (None, "2", 2), ("a", None, 3), ("a", "1", 4), (None, None, 5)], spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    schema = "key string, value string, n int"
    records = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    place = F.array(F.struct(F.lit("n").alias("key"), F.col("n").cast("string").cast("binary").alias("value")))
    publish_records(records, f"{scratch}/out", "x", ["n"], [F.floor(F.col("n") / 2)], headers=place)
    assert reads.value == 2 * len(rows)
    found = {int(r["headers"][0]["value"]): r for r in read_published(spark, f"{scratch}/out").collect()}
    assert {n: (r["key"] and r["key"].decode(), r["value"] and r["value"].decode(), n) for n, r in found.items()} == {r[2]: r for r in rows}
    for home in {r["partition"] for r in found.values()}:
        assert [r["offset"] for n, r in sorted(found.items()) if r["partition"] == home] == list(range(sum(r["partition"] == home for r in found.values())))


def test_backups_archived_again_replace_each_other(spark, data_dir, scratch):
    found = messages.ingest_messages(read_topic_table(spark, str(data_dir / "odd"), "message_feed"))
    first = messages.archive_backups(messages.backup_messages(found, dt.datetime(2026, 3, 9)), f"{scratch}/backups")
    before = {(r["window_start"], r["n"]) for r in first.collect()}
    again = messages.archive_backups(messages.backup_messages(found, dt.datetime(2026, 3, 10)), f"{scratch}/backups")
    rows = again.collect()
    assert {(r["window_start"], r["n"]) for r in rows} == before and len(rows) == len(before) > 10
    assert {r["backup_timestamp"] for r in rows} == {dt.datetime(2026, 3, 10)}


def test_skipped_hour_of_a_clock_change_is_read_as_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        time = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.25' as t").select(F.unix_millis(messages.as_utc(F.col("t"))))
        assert time.first()[0] == dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.UTC).timestamp() * 1000 + 250
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
