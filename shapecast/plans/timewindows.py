"""Tumbling time windows over the text and tick topics, with allowed lateness.

* ``window_concat`` joins all payloads of each 5-second window of the text topic.
* ``window_length_trace`` writes, per instrument and 5-second event-time window,
  the payload lengths one after another as text (12 and 7 give "127").
* ``late_window_labels`` and ``late_window_updates`` model a window operator with
  500 ms allowed lateness and a watermark after every row of a topic partition:
  a row is on time while no earlier row of its partition reached the window end,
  late while that maximum is less than 500 ms past the end, and dropped after.

The largest earlier event time per partition comes from ``running_max``, which
splits a partition into offset buckets instead of holding it in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapecast.operators.sequence import DEFAULT_BUCKET, join_text, running_max
from shapecast.plans.forecast import typed_ticks
from shapecast.plans.staging import materialize
from shapecast.plans.state import LiveState, bucket_of
from shapecast.sources.published import publish_records

ON_TIME = "on time"
LATE = "late"
DROPPED = "dropped"

EMISSION_SCHEMA = "key string, window_start timestamp, firing bigint, trace string"
WINDOW_SCHEMA = "key string, window_start timestamp, partition int, fired bigint, trace string"


def _offset_span() -> Column:
    """Ranges of a topic's offsets, in order, whose rows a task can join."""
    return F.struct("partition", F.floor(F.col("offset") / (1 << 16)))


def window_concat(text: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per tumbling window of the record time: all non-null payloads joined in order.

    Order within a window is ``(timestamp, partition, offset)``; in a live run the
    record time would be the processing time.
    """
    rows = text.filter(F.col("value").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select(F.window("timestamp", size).alias("w"), "timestamp", "partition", "offset", F.col("value").cast("string").alias("value"))
    tenth = F.floor(F.unix_micros("timestamp") / 100_000)
    joined = join_text(rows, ["w"], ["timestamp", "partition", "offset"], tenth, "value", "value")
    return joined.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value")


def window_concat_records(windows: DataFrame, key: str = "myKey") -> DataFrame:
    """Window results as records under one constant key."""
    return windows.select("window_start", F.lit(key).alias("key"), "value")


def windowed_ticks(typed: DataFrame, size: str = "5 seconds", bucket: int = DEFAULT_BUCKET, reached: Column | None = None) -> DataFrame:
    """Non-empty keyed envelopes with event time, window, payload length and the
    earlier maximum.

    Non-empty envelopes are the records whose payload is one JSON object, read
    from the typed tick table so each payload is parsed once. ``prior_max`` is the
    largest event time among earlier non-empty envelopes of the same topic
    partition (null when there is none), and at least ``reached`` if that is given; ``len`` is the payload length in UTF-16
    code units.
    """
    env = typed.filter(F.col("is_object"))
    timed = env.select(
        "partition",
        "offset",
        F.col("stock_id").alias("key"),
        F.col("length").alias("len"),
        F.coalesce(F.col("ts"), F.timestamp_seconds(F.lit(0))).alias("event_time"),
    )
    timed = running_max(timed, ["partition"], ["offset"], [F.floor(F.col("offset") / bucket)], "event_time", "prior_max", inclusive=False)
    if reached is not None:
        timed = timed.withColumn("prior_max", F.greatest("prior_max", reached))
    keyed = timed.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    return keyed.select("*", F.window("event_time", size).alias("w"))


def window_length_trace(raw: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Per instrument and window, payload lengths (UTF-16 units) joined as text."""
    rows = windowed_ticks(typed_ticks(raw), size).select("key", F.col("w.start").alias("window_start"), "partition", "offset", F.col("len").cast("string").alias("len"))
    return join_text(rows, ["key", "window_start"], ["partition", "offset"], _offset_span(), "len", "trace")


def _labelled(typed: DataFrame, size: str, lateness_ms: int, reached: Column | None = None) -> DataFrame:
    rows = windowed_ticks(typed, size, reached=reached)
    end = F.col("w.end")
    limit = end + F.make_dt_interval(secs=F.lit(lateness_ms / 1000.0))
    m = F.col("prior_max")
    label = F.when(m.isNull() | (m < end), F.lit(ON_TIME)).when(m < limit, F.lit(LATE)).otherwise(F.lit(DROPPED))
    return rows.select("*", label.alias("label"))


def late_window_labels(raw: DataFrame, size: str = "5 seconds", lateness_ms: int = 500) -> DataFrame:
    """Each windowed tick labelled on time, late or dropped."""
    return _labelled(typed_ticks(raw), size, lateness_ms).select("partition", "offset", "key", F.col("w.start").alias("window_start"), "label")


def _traces(labelled: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """The on-time rows' trace per window (and the columns in ``also``), and for each late row the trace of its window's late rows up to it."""
    rows = labelled.filter(F.col("label") != DROPPED)
    rows = rows.select("key", F.col("w.start").alias("window_start"), "partition", "offset", "label", F.col("len").cast("string").alias("len"))
    on_time = rows.filter(F.col("label") == ON_TIME)
    on_time = join_text(on_time, ["key", "window_start", *also], ["partition", "offset"], _offset_span(), "len", "on_time_trace")
    w = Window.partitionBy("key", "window_start").orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late = rows.filter(F.col("label") == LATE).select(
        "key",
        "window_start",
        "partition",
        F.array_join(F.collect_list("len").over(w), "").alias("late_trace"),
        F.row_number().over(Window.partitionBy("key", "window_start").orderBy("partition", "offset")).alias("late_rank"),
    )
    return on_time, late


def late_window_updates(raw: DataFrame, size: str = "5 seconds", lateness_ms: int = 500) -> DataFrame:
    """Every emission of each instrument window: the first firing with its on-time
    rows, then one refiring per late row with the trace so far.

    On-time rows of a window always precede its late rows in offset order, so an
    emission's trace is the on-time trace followed by the late rows up to the one
    that causes it. The on-time trace is built once per window by a grouped sort;
    only the few late rows carry a running prefix, so a busy window costs linear
    work rather than one growing string per row.
    """
    on_time, late = _traces(_labelled(typed_ticks(raw), size, lateness_ms))
    first = on_time.select("key", "window_start", F.lit(1).cast("long").alias("firing"), F.col("on_time_trace").alias("trace"))
    refired = late.join(on_time, on=["key", "window_start"], how="left").select(
        "key",
        "window_start",
        (F.col("late_rank") + F.when(F.col("on_time_trace").isNotNull(), 1).otherwise(0)).cast("long").alias("firing"),
        F.concat(F.coalesce(F.col("on_time_trace"), F.lit("")), F.col("late_trace")).alias("trace"),
    )
    return first.unionByName(refired)


def update_windows(load: DataFrame, state: LiveState, size: int = 5, lateness_ms: int = 500) -> DataFrame:
    """The emissions that a load of the tick topic adds to those of its predecessors, numbered on per window.

    A window stays open until its topic partition has reached its end, and is kept for late rows until
    the allowed lateness is over. So the state holds the last few seconds of each partition, however long
    the stream runs. All rows of an instrument's window come from one partition.
    """
    typed = typed_ticks(state.unseen(load)).dropDuplicates(["partition", "offset"])
    reached = state.before["facts"].get("reached", {})
    times = F.unix_micros(F.coalesce("ts", F.timestamp_seconds(F.lit(0))))
    latest = {str(r["partition"]): r["t"] for r in typed.filter("is_object").groupBy("partition").agg(F.max(times).alias("t")).collect()}
    now = state.after["facts"]["reached"] = reached | {p: max(t, reached.get(p, t)) for p, t in latest.items()}

    def of_partition(found: dict[str, int]) -> Column:
        pairs = [F.lit(x) for p, t in found.items() for x in (int(p), t)]
        return F.timestamp_micros(F.create_map(*pairs)[F.col("partition")] if pairs else F.lit(None).cast("long"))

    on_time, late = map(materialize, _traces(_labelled(typed, f"{size} seconds", lateness_ms, of_partition(reached)), "partition"))
    keys = ["key", "window_start"]
    waiting = state.read("windows", WINDOW_SCHEMA).withColumnsRenamed({"partition": "p", "trace": "before"})
    open_windows = waiting.join(on_time, keys, "full").select(
        *keys,
        F.coalesce("p", "partition").alias("partition"),
        F.coalesce("fired", F.lit(0)).cast("long").alias("fired"),
        F.concat(F.coalesce("before", F.lit("")), F.coalesce("on_time_trace", F.lit(""))).alias("trace"),
    )
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(float(size)))
    closes = (F.col("fired") == 0) & (of_partition(now) >= end)
    open_windows = materialize(open_windows.withColumn("closes", closes).withColumn("fired", F.col("fired") + F.col("closes").cast("long")))
    first = open_windows.filter("closes").select(*keys, F.col("fired").alias("firing"), "trace")
    refired = late.drop("partition").join(open_windows, keys, "left").select(
        *keys, (F.coalesce("fired", F.lit(0)) + F.col("late_rank")).alias("firing"), F.concat(F.coalesce("trace", F.lit("")), "late_trace").alias("trace")
    )
    all_late = late.groupBy(*keys).agg(F.min("partition").alias("p"), F.max("late_rank").alias("n_late"), F.max_by("late_trace", "late_rank").alias("late_trace"))
    kept = open_windows.join(all_late, keys, "full").select(
        *keys,
        F.coalesce("partition", "p").alias("partition"),
        (F.coalesce("fired", F.lit(0)) + F.coalesce("n_late", F.lit(0))).alias("fired"),
        F.concat(F.coalesce("trace", F.lit("")), F.coalesce("late_trace", F.lit(""))).alias("trace"),
    )
    kept = kept.filter(of_partition(now) < end + F.make_dt_interval(secs=F.lit(lateness_ms / 1000.0)))
    state.write("windows", kept.withColumn("bucket", bucket_of("key")), state.parts("windows"))
    return first.unionByName(refired)


def publish_traces(emissions: DataFrame, topic: str, number: int) -> None:
    """Appends a batch of emissions to the topic stored under ``topic``, all under one key, in order of windows and firings."""
    records = emissions.select(F.lit("myKey").alias("key"), F.col("trace").alias("value"), "window_start", F.col("key").alias("instrument"), "firing")
    publish_records(records, topic, "traces", ["window_start", "instrument", "firing"], [F.floor(F.unix_seconds("window_start") / 3600)], number)


# Reference SQL (DuckDB) for window_concat: 5-second windows aligned to the epoch,
# non-null payloads joined in (timestamp, partition, offset) order.
WINDOW_CONCAT_SQL = """
WITH r AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 5000000) * 5) AS window_start,
         "timestamp" AS ts, partition, "offset", decode(value) AS value
  FROM text_feed
  WHERE value IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end,
       string_agg(value, '' ORDER BY ts, partition, "offset") AS value
FROM r
GROUP BY window_start
"""


def tick_lateness_summary(raw: DataFrame, size: str = "5 seconds", lateness_ms: int = 500) -> DataFrame:
    """Per instrument and UTC day of event time: ticks on time, late and dropped
    under the allowed lateness, to watch feed delays and tune the lateness."""
    utc_day = F.to_date(F.to_utc_timestamp(F.col("event_time"), F.current_timezone()))
    rows = _labelled(typed_ticks(raw), size, lateness_ms).select("key", utc_day.alias("day"), "label")
    out = rows.groupBy("key", "day").agg(
        F.count_if(F.col("label") == ON_TIME).alias("n_on_time"),
        F.count_if(F.col("label") == LATE).alias("n_late"),
        F.count_if(F.col("label") == DROPPED).alias("n_dropped"),
    )
    return out.select(F.col("key").alias("stock_id"), "day", "n_on_time", "n_late", "n_dropped")

# Reference SQL (DuckDB) for window_concat_records: each window's text under myKey.
WINDOW_CONCAT_RECORDS_SQL = f"""
SELECT window_start, 'myKey' AS key, value FROM ({WINDOW_CONCAT_SQL})
"""
