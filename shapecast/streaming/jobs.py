"""Structured Streaming jobs: the live forecast, count windows, landing and text demos.

Each job takes a streaming DataFrame of Kafka-shaped rows (from ``read_kafka`` or
from stored topic files read as a stream), so the same plan serves a broker and a replay.
The tick jobs process each micro-batch as a distributed batch job over the new ticks and
a kept tail. The text and message jobs return a streaming DataFrame; ``run_available``
and ``run_updates`` drive it over what is available now and read the result back. A
stopped job resumes from the same checkpoint without loss or repeats.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shapecast.operators.sequence import cut_windows
from shapecast.plans.feeds import BAR_SCHEMA, correct_bars, read_bars
from shapecast.plans.forecast import ForecastConfig
from shapecast.plans.incremental import forecast_increment, keep_ticks, match_shapes, settle_forecasts, take_ticks, window_increment
from shapecast.plans.reports import forecast_records, write_report
from shapecast.plans.staging import checkpoint_dir, materialize, spread_input, staged_until_done
from shapecast.plans.state import LiveState, bucket_of
from shapecast.plans.text import non_empty_text
from shapecast.plans.timewindows import EMISSION_SCHEMA, update_windows

FORECAST_SCHEMA = "stock_id string, partition int, offset bigint, n_matches bigint, pct_up double, pct_down double, avg_up double, avg_down double"
STRETCH_SCHEMA = "stock_id string, values array<double>, ends array<struct<at: int, slot: bigint, partition: int, offset: bigint>>"
OUTCOME_SCHEMA = "stock_id string, partition int, offset bigint, favoured string, outcome string, change double, hit boolean"
ALERT_SCHEMA = "partition int, offset bigint, shape string, stock_id string, r double"
LINE_SCHEMA = "path string, line_no bigint, line string"


def run_increments(raw: DataFrame, location: str, step: Callable[[DataFrame, LiveState], DataFrame], schema: str) -> DataFrame:
    """Runs ``step`` over every available micro-batch of a topic stream; returns all output so far.

    ``step`` maps a micro-batch and the state that its predecessor left to an output, and leaves the
    next state. It is an ordinary distributed job, so an instrument with very many ticks is spread
    over tasks like in the batch jobs. A batch repeated after a restart overwrites its own output.
    """
    follow_loads(raw, location, step).trigger(availableNow=True).start().awaitTermination()
    return read_batches(raw.sparkSession, f"{location}/out", schema)


def follow_loads(raw: DataFrame, location: str, step: Callable[[DataFrame, LiveState], DataFrame | None], publish: Callable[[DataFrame, int], None] | None = None):
    """A stream writer that runs ``run_load`` on each micro-batch."""
    state = LiveState(location)
    return raw.writeStream.foreachBatch(lambda batch, number: run_load(batch, number, state, step, publish)).option("checkpointLocation", f"{location}/checkpoint")


def run_load(load: DataFrame, number: int, state: LiveState, step: Callable[[DataFrame, LiveState], DataFrame | None], publish: Callable[[DataFrame, int], None] | None = None) -> None:
    """Process load ``number`` (rising from 0): store its output, if it has one, hand that to ``publish`` with the number, then let its state count."""
    with staged_until_done(load.sparkSession):
        state.begin(load.sparkSession, number)
        output = step(load, state)
        if output is not None:
            folder = f"{state.location}/out/load={number}"
            output.write.mode("overwrite").parquet(folder)
            if publish:
                publish(load.sparkSession.read.schema(output.schema).parquet(folder), number)
        state.finish()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that micro-batches store under ``path``; empty when none has run yet."""
    spark.createDataFrame([], f"{schema}, load int").write.mode("append").partitionBy("load").parquet(path)
    return spark.read.schema(f"{schema}, load int").parquet(path).drop("load")


def stream_count_window(raw: DataFrame, location: str, history: int = 2000, step: int = 1) -> DataFrame:
    """The live count window: per instrument, on every S-th tick, its last N prices.

    Each micro-batch stores the prices that its windows are made of once; the windows are cut from them when the result is read.
    """
    ForecastConfig(history=history, step=step)

    def windows(load: DataFrame, state: LiveState) -> DataFrame:
        new, kept = take_ticks(load, state, history)
        keep_ticks(new, state, history)
        return window_increment(new, kept, history, step)

    found = cut_windows(spread_input(run_increments(raw, location, windows, STRETCH_SCHEMA)), ["stock_id"], history)
    return found.select("stock_id", "partition", "offset", F.size("history").cast("long").alias("n_slots"), "history")


def forecast_load(cfg: ForecastConfig) -> Callable[[DataFrame, LiveState], DataFrame]:
    """The step that forecasts a load's firings."""

    def forecast(load: DataFrame, state: LiveState) -> DataFrame:
        new, kept = take_ticks(load, state, cfg.history)
        keep_ticks(new, state, cfg.history)
        return forecast_increment(new, kept, cfg).drop("query_end")

    return forecast


def stream_forecasts(raw: DataFrame, location: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per firing with a match, the forecast summary."""
    return run_increments(raw, location, forecast_load(cfg), FORECAST_SCHEMA)


def forecast_outcome_stream(raw: DataFrame, location: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Every forecast whose outcome is known: the favoured direction, what happened H prices later, and whether they agree."""

    def settle(load: DataFrame, state: LiveState) -> DataFrame:
        new, kept = take_ticks(load, state, cfg.history)
        keep_ticks(new, state, cfg.history)
        return settle_forecasts(forecast_increment(new, kept, cfg, outcomes=True), new, state, cfg.horizon)

    return run_increments(raw, location, settle, OUTCOME_SCHEMA)


def shape_alert_stream(raw: DataFrame, location: str, shapes: dict[str, tuple[float, ...]], threshold: float = 0.7) -> DataFrame:
    """Every usable price at which its instrument's latest prices follow one of ``shapes``, which have the same length."""
    length = len(next(iter(shapes.values())))
    if any(len(s) != length for s in shapes.values()):
        raise ValueError("shapes must have the same length")

    def match(load: DataFrame, state: LiveState) -> DataFrame:
        new, kept = take_ticks(load, state, length, usable=True)
        keep_ticks(new, state, length)
        return match_shapes(new, kept, shapes, threshold)

    return run_increments(raw, location, match, ALERT_SCHEMA)


def live_forecast_stream(raw: DataFrame, location: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """The live job: keyed JSON forecast records with the firing tick's position."""
    return forecast_records(stream_forecasts(raw, location, cfg), ["partition", "offset"])


def price_bar_stream(raw: DataFrame, location: str, seconds: int = 60) -> DataFrame:
    """The table of price bars of everything that has arrived, corrected where late ticks came in."""
    follow_loads(raw, location, lambda load, state: correct_bars(load, state, seconds)).trigger(availableNow=True).start().awaitTermination()
    return read_bars(LiveState(location).resume(raw.sparkSession).read("bars", BAR_SCHEMA))


def late_window_update_stream(raw: DataFrame, location: str, size: int = 5, lateness_ms: int = 500, publish: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Each instrument window when it closes, and again for every late row within the allowed lateness.

    ``publish`` gets the new emissions of each micro-batch.
    """
    step = follow_loads(raw, location, lambda load, state: update_windows(load, state, size, lateness_ms), publish)
    step.trigger(availableNow=True).start().awaitTermination()
    return read_batches(raw.sparkSession, f"{location}/out", EMISSION_SCHEMA)


def text_passthrough_stream(raw: DataFrame) -> DataFrame:
    """Every non-empty payload of the text topic, unchanged."""
    return non_empty_text(raw)


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's output and checkpoint under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark.range(1)).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def run_available(stream: DataFrame, location: str, output_mode: str = "append") -> DataFrame:
    """Runs a streaming job over all available input into Parquet under ``location``.

    The checkpoint sits beside the output, so running again with the same location
    resumes where the last run stopped. Returns the sink's content as a batch frame.
    """
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{location}/out")
        .option("checkpointLocation", f"{location}/checkpoint")
        .outputMode(output_mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{location}/out")


def publish_forecasts(raw: DataFrame, location: str, servers: str, topic: str, cfg: ForecastConfig = ForecastConfig()):
    """Runs the live job continuously and sends each micro-batch's records to a Kafka topic,
    keyed by instrument, with the firing tick's partition and offset as headers."""
    from shapecast.sources.topics import position_headers

    def publish(found: DataFrame, number: int) -> None:
        records = forecast_records(found, ["partition", "offset"]).select("key", "value", position_headers().alias("headers"))
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).option("includeHeaders", "true").save()

    return follow_loads(raw, location, forecast_load(cfg), publish).start()


def run_updates(stream: DataFrame, location: str, keys: list[str]) -> DataFrame:
    """Runs an aggregating stream in update mode over all available input.

    Each micro-batch's updated rows are stored with their batch id; the result is
    the latest version of each key. A replayed batch after a restart overwrites its
    own folder, so nothing is counted twice.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{location}/out/load={batch_id}")

    query = (
        stream.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{location}/checkpoint")
        .outputMode("update")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema)
    stored = read_batches(spark, f"{location}/out", f"{fields}, batch bigint")
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*stream.columns), F.col("batch")).alias("r"))
    return latest.select("r.*")


def tick_length_trace_stream(raw: DataFrame, size: str = "5 seconds", lateness: str = "500 milliseconds") -> DataFrame:
    """The event-time demo: per instrument and window of broker time, payload lengths
    concatenated as text, with the given allowed lateness, under the key myKey."""
    from shapecast.functions.ticks import json_object, string_field, utf16_length

    text = raw.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    parsed = text.select("*", json_object(F.col("value")).alias("_obj"))
    fields = [
        "partition",
        "offset",
        string_field(F.col("_obj"), "StockID").alias("stock_id"),
        utf16_length(F.col("value")).alias("len"),
        F.coalesce(F.col("timestamp"), F.timestamp_seconds(F.lit(0))).alias("event_time"),
    ]
    # The one-element array keeps the filter above the parse, which it would repeat.
    keyed = parsed.select(F.inline(F.array(F.struct(*fields)))).filter(F.col("stock_id").isNotNull() & (F.col("stock_id") != ""))
    windows = keyed.withWatermark("event_time", lateness).groupBy("stock_id", F.window("event_time", size).alias("w"))
    agg = windows.agg(F.array_sort(F.collect_list(F.struct("partition", "offset", "len"))).alias("items"))
    return agg.select(
        "stock_id",
        F.col("w.start").alias("window_start"),
        F.lit("myKey").alias("key"),
        F.array_join(F.transform("items", lambda s: s["len"].cast("string")), "").alias("value"),
    )


def text_window_concat_stream(raw: DataFrame, size: str = "5 seconds") -> DataFrame:
    """The text demo: all payloads of each processing-time window joined in arrival
    order, under the key myKey."""
    rows = raw.filter(F.col("value").isNotNull()).select(
        "timestamp", "partition", "offset", F.col("value").cast("string").alias("value"), F.current_timestamp().alias("arrived")
    )
    windows = rows.withWatermark("arrived", size).groupBy(F.window("arrived", size).alias("w"))
    agg = windows.agg(F.array_sort(F.collect_list(F.struct("timestamp", "partition", "offset", "value"))).alias("items"))
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.lit("myKey").alias("key"),
        F.array_join(F.transform("items", lambda s: s["value"]), "").alias("value"),
    )


def message_backup_stream(raw: DataFrame, backup_timestamp, size: str = "60 seconds") -> DataFrame:
    """The archiving job: messages with event time (sentAt as UTC, cut to the second,
    15 ms watermark) bundled per window into JSON backups."""
    from shapecast.plans.messages import as_utc, export_backups_json, parse_messages

    good = parse_messages(raw).filter("good").filter(F.col("sent_at").isNotNull())
    timed = good.select("*", F.date_trunc("second", as_utc(F.col("sent_at"))).alias("event_time"))
    windows = timed.withWatermark("event_time", "15 milliseconds").groupBy(F.window("event_time", size).alias("w"))
    agg = windows.agg(F.array_sort(F.collect_list(F.struct("sent_at", "partition", "offset", "sender", "recipient", "message"))).alias("items"))
    items = F.transform(
        "items",
        lambda m: F.struct(m["sender"].alias("sender"), m["recipient"].alias("recipient"), m["sent_at"].alias("sentAt"), m["message"].alias("message")),
    )
    backups = agg.select(
        F.col("w.start").alias("window_start"),
        F.size("items").cast("long").alias("n"),
        items.alias("input_messages"),
        F.lit(backup_timestamp).cast("timestamp_ntz").alias("backup_timestamp"),
        F.expr("uuid()").alias("uuid"),
    )
    return export_backups_json(backups)


def tick_file_reports(
    files: DataFrame, location: str, cfg: ForecastConfig = ForecastConfig(history=200), lines_of: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Watches landed tick files and keeps one text report per file under ``location``/reports.

    Lines are kept in buckets of files. Every file that a micro-batch has lines of is reported anew
    from all of its lines so far, and only the buckets of such files are read. So a file may arrive in
    several pieces and in any order, and its report is that of the whole file. Returns the reports' lines.
    ``lines_of`` turns a micro-batch into ``path, line_no, line`` where it has other columns: ``number_lines``
    for a folder watched with ``stream_landed_files``.
    """
    from shapecast.plans.files import file_forecast_report

    def report(load: DataFrame, state: LiveState) -> None:
        load = lines_of(load) if lines_of else load
        new = materialize(load.select("path", "line_no", "line", bucket_of("path").alias("bucket")))
        touched = new.select("path").distinct()
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        earlier = state.read("lines", LINE_SCHEMA, buckets).join(touched, "path", "left_semi")
        lines = materialize(file_forecast_report(new.drop("bucket").unionByName(earlier), cfg))
        write_report(lines, f"{location}/reports", touched)
        others = state.read("reports", LINE_SCHEMA, buckets).join(touched, "path", "left_anti")
        state.write("lines", new)
        state.write("reports", lines.unionByName(others).withColumn("bucket", bucket_of("path")), buckets)

    follow_loads(files, location, report).trigger(availableNow=True).start().awaitTermination()
    return LiveState(location).resume(files.sparkSession).read("reports", LINE_SCHEMA)
