"""Chat message archiving: ingest JSON messages, assign event time, bundle backups.

Messages arrive as JSON ``{"sender", "recipient", "sentAt", "message"}`` records.
``sentAt`` is zoneless local time, either ISO text or an array
``[year, month, day, hour, minute, second, nanos]`` whose last one or two parts may
be missing. Records that do not parse go to a quarantine with their raw value.
Backups bundle the messages of each event-time window and are published as nested
JSON with array-form timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapecast.functions.ticks import field, json_object
from shapecast.operators.sequence import DEFAULT_BUCKET, number_rows, running_max
from shapecast.plans.staging import materialize, spread_input

MESSAGE_FIELDS = ["sender", "recipient", "sentAt", "message"]
ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"
BACKUP_FIELDS = "inputMessages array<struct<sender:string,recipient:string,sentAt:array<bigint>,message:string>>"
INT_ARRAY = r"^ARRAY<(TINYINT|SMALLINT|INT|BIGINT)>$"


def _text_or_null(v: Column) -> tuple[Column, Column]:
    """(valid, value): a field is valid when absent, JSON null or a JSON string."""
    kind = F.schema_of_variant(v)
    valid = v.isNull() | kind.isin("STRING", "VOID")
    return valid, F.when(kind == "STRING", F.variant_get(v, "$", "string"))


def time_from_array(parts: Column) -> Column:
    """The zoneless time of [year, month, day, hour, minute, second, nanos], whose last one or two parts may be missing; null when it is none."""
    n = F.size(parts)
    y, mo, d, h, mi = (F.get(parts, F.lit(i)) for i in range(5))
    sec = F.when(n >= 6, F.get(parts, F.lit(5))).otherwise(F.lit(0))
    nanos = F.when(n >= 7, F.get(parts, F.lit(6))).otherwise(F.lit(0))
    in_range = (n >= 5) & (n <= 7) & sec.between(0, 59) & nanos.between(0, 999_999_999)
    seconds = sec.cast("decimal(16,6)") + (F.floor(nanos / 1000).cast("decimal(16,6)") / F.lit(1_000_000))
    return F.when(in_range & F.greatest(y, mo, d, h, mi).isNotNull(), F.try_make_timestamp_ntz(y, mo, d, h, mi, seconds))


def _sent_at(v: Column) -> tuple[Column, Column]:
    """(valid, value) of ``sentAt`` as TIMESTAMP_NTZ cut to microseconds."""
    kind = F.schema_of_variant(v)
    text = F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    from_text = F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))
    parts = F.when(kind.rlike(INT_ARRAY), F.try_variant_get(v, "$", "array<bigint>"))
    value = F.coalesce(from_text, time_from_array(parts))
    valid = v.isNull() | (kind == "VOID") | value.isNotNull()
    return valid, value


def parse_messages(raw: DataFrame) -> DataFrame:
    """Every record with ``good`` and the typed fields (meaningful when good)."""
    text = raw.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("raw"))
    parsed = text.select("*", json_object(F.col("raw")).alias("_obj"))
    obj = F.col("_obj")
    keys = F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))
    only_known = F.forall(keys, lambda k: k.isin(*MESSAGE_FIELDS))
    cols = {}
    valids = [obj.isNotNull(), F.coalesce(only_known, F.lit(False))]
    for name in ["sender", "recipient", "message"]:
        ok, value = _text_or_null(field(obj, name))
        valids.append(ok)
        cols[name] = value
    ok, sent = _sent_at(field(obj, "sentAt"))
    valids.append(ok)
    good = valids[0]
    for v in valids[1:]:
        good = good & v
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        "raw",
        F.coalesce(good, F.lit(False)).alias("good"),
        cols["sender"].alias("sender"),
        cols["recipient"].alias("recipient"),
        sent.alias("sent_at"),
        cols["message"].alias("message"),
    )


def ingest_messages(raw: DataFrame) -> DataFrame:
    """Typed good messages; see ``message_quarantine`` for the rest."""
    parsed = materialize(parse_messages(spread_input(raw)))
    return parsed.filter("good").select("partition", "offset", "sender", "recipient", "sent_at", "message")


def message_quarantine(raw: DataFrame) -> DataFrame:
    parsed = materialize(parse_messages(spread_input(raw)))
    return parsed.filter(~F.col("good")).select("partition", "offset", F.col("raw").alias("value"))


def as_utc(ntz: Column) -> Column:
    """Reads a zoneless time as UTC, whatever the session time zone, also for times that a change of clocks skips there."""
    return F.expr("timestamp'1970-01-01 00:00:00Z'") + (ntz - F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def message_event_time(messages: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Event time (sent_at as UTC, cut to the second) and the watermark 15 ms behind
    the largest event time so far in the topic partition."""
    timed = messages.filter(F.col("sent_at").isNotNull()).select(
        "partition", "offset", F.date_trunc("second", as_utc(F.col("sent_at"))).alias("event_time")
    )
    timed = running_max(timed, ["partition"], ["offset"], [F.floor(F.col("offset") / bucket)], "event_time", "_max")
    return timed.select("partition", "offset", "event_time", (F.col("_max") - F.expr("INTERVAL 15 MILLISECONDS")).alias("watermark"))


def backup_messages(messages: DataFrame, backup_timestamp, size: str = "60 seconds") -> DataFrame:
    """One backup per event-time window: its messages in (sent_at, partition, offset)
    order, their count, the run's backup time and a random version-4 UUID."""
    rows = messages.filter(F.col("sent_at").isNotNull()).withColumn("event_time", F.date_trunc("second", as_utc(F.col("sent_at"))))
    rows = rows.select(F.window("event_time", size).alias("w"), F.struct("sent_at", "partition", "offset", "sender", "recipient", "message").alias("m"))
    grouped = rows.groupBy("w").agg(F.array_sort(F.collect_list("m")).alias("items"))
    items = F.transform(
        "items",
        lambda m: F.struct(m["sender"].alias("sender"), m["recipient"].alias("recipient"), m["sent_at"].alias("sentAt"), m["message"].alias("message")),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.size("items").cast("long").alias("n"),
        items.alias("input_messages"),
        F.lit(backup_timestamp).cast("timestamp_ntz").alias("backup_timestamp"),
        F.expr("uuid()").alias("uuid"),
    )


def archive_backups(backups: DataFrame, path: str) -> DataFrame:
    """Writes backups under ``path``, by UTC day, and returns those of all days it holds.

    A day that is archived again replaces what was there, so a repeated run adds nothing.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int"))
    rows = backups.withColumn("day", day).repartition("day", F.pmod(F.xxhash64("window_start"), F.lit(16)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return backups.sparkSession.read.schema(backups.schema).parquet(path)


def time_array(ts: Column) -> Column:
    """[year, month, day, hour, minute], then second when second or fraction is not
    zero, then nanoseconds when the fraction is not zero; null stays null."""
    micros = F.date_format(ts, "SSSSSS").cast("long")
    sec = F.second(ts).cast("long")
    base = F.array(*[f(ts).cast("long") for f in (F.year, F.month, F.dayofmonth, F.hour, F.minute)])
    empty = F.array().cast("array<bigint>")
    with_sec = F.when((sec != 0) | (micros != 0), F.array(sec)).otherwise(empty)
    with_nanos = F.when(micros != 0, F.array(micros * 1000)).otherwise(empty)
    return F.when(ts.isNotNull(), F.concat(base, with_sec, with_nanos))


def export_backups_json(backups: DataFrame) -> DataFrame:
    """Backups as nested JSON with array-form times; null fields are written."""
    body = F.struct(
        F.transform(
            "input_messages",
            lambda m: F.struct(
                m["sender"].alias("sender"), m["recipient"].alias("recipient"), time_array(m["sentAt"]).alias("sentAt"), m["message"].alias("message")
            ),
        ).alias("inputMessages"),
        time_array(F.col("backup_timestamp")).alias("backupTimestamp"),
        F.col("uuid").alias("uuid"),
    )
    return backups.select("window_start", "backup_timestamp", "uuid", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def conversations(messages: DataFrame) -> DataFrame:
    """Every message between the same two people, in either direction, in order of ``sent_at``.

    Sends of one message (equal in sender, recipient, time and text) count once, at the first place where it was sent,
    which also orders messages of the same time. Messages without a sender, recipient or time are left out. A long
    conversation is numbered day by day, so it does not end up in one task.
    """
    known = messages.filter(F.col("sender").isNotNull() & F.col("recipient").isNotNull() & F.col("sent_at").isNotNull())
    once = known.groupBy("sender", "recipient", "sent_at", "message").agg(F.min(F.struct("partition", "offset")).alias("first"))
    people = [F.least("sender", "recipient").alias("person_a"), F.greatest("sender", "recipient").alias("person_b")]
    rows = once.select(*people, "sender", "sent_at", "message", "first")
    numbered = number_rows(rows, ["person_a", "person_b"], ["sent_at", "first"], [F.to_date("sent_at")], rank="position")
    return numbered.select("person_a", "person_b", "position", "sender", "sent_at", "message")


def restore_messages(records: DataFrame) -> DataFrame:
    """The messages in backup records (column ``json``), typed, with their minute and their place in its backup."""
    entries = records.select(F.posexplode(F.from_json("json", BACKUP_FIELDS)["inputMessages"]).alias("place", "m"))
    entries = entries.select("place", "m.*").withColumn("sent_at", time_from_array(F.col("sentAt")))
    return entries.select(
        F.window(as_utc(F.col("sent_at")), "60 seconds")["start"].alias("window_start"),
        (F.col("place") + 1).cast("long").alias("position"),
        "sender", "recipient", "sent_at", "message",
    )


def unreadable_backups(records: DataFrame) -> DataFrame:
    """Backup records that are null, empty or not readable, unchanged."""
    return records.filter(F.from_json("json", BACKUP_FIELDS)["inputMessages"].isNull())


def land_restored(records: DataFrame, out_dir: str) -> None:
    """Writes restored messages to ``<out_dir>/messages`` and unreadable records to ``<out_dir>/quarantine``, both new."""
    restore_messages(records).write.parquet(f"{out_dir}/messages")
    unreadable_backups(records).write.parquet(f"{out_dir}/quarantine")
