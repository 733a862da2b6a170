"""Named jobs over a folder of stored tables, each a function of (spark, tables_dir).

Every function reads the Kafka-shaped topics or landed files it needs from
``<tables_dir>/<table>.parquet`` and returns the job's result as a DataFrame. The
parameters are those the jobs are run with in production; the library functions
they call take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shapecast.plans import catalogue, companions, feeds, forecast, messages, reports, text, timewindows
from shapecast.plans.forecast import ForecastConfig
from shapecast.plans.staging import materialize
from shapecast.sources.topics import PRICE_CHUNK_SCHEMA, TICK_FILE_SCHEMA, read_table, read_topic_table, stream_table, stream_topic_table
from shapecast.streaming import jobs

# The backup time of a run is passed in by the caller; this fixed value keeps runs comparable.
BACKUP_TIME = dt.datetime(2026, 3, 9, 0, 0, 0)

# Chart shapes that traders watch for, as ten prices in order; only their proportions matter.
SHAPES = {
    "double_bottom": (4, 2, 0, 1, 2, 2, 1, 0, 2, 4),
    "double_top": (0, 2, 4, 3, 2, 2, 3, 4, 2, 0),
    "head_and_shoulders": (0, 2, 1, 3, 5, 5, 3, 1, 2, 0),
}


def _ticks(spark: SparkSession, d: str) -> DataFrame:
    return read_topic_table(spark, d, "tick_feed")


def _files(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "tick_files", TICK_FILE_SCHEMA)


def _chunks(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "price_chunks", PRICE_CHUNK_SCHEMA)


def forecast_ticks(spark, d):
    """Live-policy forecast per instrument (N=2000, S=1, P=10, H=5, T=0.7): one summary per firing with a match."""
    return forecast.forecast_ticks(_ticks(spark, d), ForecastConfig())


def pattern_correlations(spark, d):
    """Every firing's query pattern scored by Pearson r against each candidate of its history."""
    return forecast.pattern_correlations(_ticks(spark, d), ForecastConfig())


def pattern_matches(spark, d):
    """Candidates with r at or above the threshold, with the direction and size of the move H ahead."""
    return forecast.pattern_matches(_ticks(spark, d), ForecastConfig())


def close_pattern_matches(spark, d):
    """Earlier stretches that an instrument's prices repeat almost exactly (r of at least 0.95), with the move that followed."""
    return forecast.pattern_matches(_ticks(spark, d), ForecastConfig(threshold=0.95))


def outcome_summary(spark, d):
    """Per firing, match count, percent up and down, and mean rise and fall."""
    return forecast.forecast_ticks(_ticks(spark, d), ForecastConfig())


def forecast_full_history(spark, d):
    """Full-buffer forecast: only histories of N+1 usable prices are scored."""
    return forecast.forecast_full_history(_ticks(spark, d), ForecastConfig(history=200))


def forecast_long_patterns(spark, d):
    """The live forecast from long shapes: the latest 60 prices, and what followed 15 prices later (N=2000, T=0.7)."""
    return forecast.forecast_ticks(_ticks(spark, d), ForecastConfig(pattern=60, horizon=15))


def forecast_topic_backfill(spark, d):
    """The live forecast over the stored topic as keyed JSON records."""
    fc = forecast.forecast_ticks(_ticks(spark, d), ForecastConfig())
    records = materialize(reports.forecast_records(fc, ["partition", "offset"]))
    reports.publish_forecasts(records, jobs.scratch_location(spark, "forecasts-out"), "backfill")
    return records


def firing_emit_flags(spark, d):
    """Every live firing with its usable history size, match count and whether it emits."""
    return forecast.firing_emit_flags(_ticks(spark, d), ForecastConfig())


def forecast_threshold_sweep(spark, d):
    """Per instrument and threshold, firings with a match and total matches."""
    return forecast.forecast_threshold_sweep(_ticks(spark, d), (0.5, 0.7, 0.9, 0.95), ForecastConfig())


def forecast_config_grid(spark, d):
    """Per instrument and (P, H), firings with a match, total matches and mean percent up."""
    return forecast.forecast_config_grid(_ticks(spark, d), (5, 10, 20), (1, 5, 10), 2000, 0.7)


def forecast_backtest(spark, d):
    """Per instrument, how often the favoured direction matched the actual move."""
    return forecast.forecast_backtest(_ticks(spark, d), ForecastConfig())


def report_lines_v2(spark, d):
    """Full-buffer forecasts as compact report lines."""
    return reports.report_lines_v2(forecast.forecast_full_history(_ticks(spark, d), ForecastConfig(history=200)))


def report_lines_vb3(spark, d):
    """Full-buffer forecasts as instrument-first compact report lines."""
    return reports.report_lines_vb3(forecast.forecast_full_history(_ticks(spark, d), ForecastConfig(history=200)))


def read_text_topic(spark, d):
    """The plain string topic's payloads as text."""
    return text.read_text_topic(read_topic_table(spark, d, "text_feed"))


def uppercase_text(spark, d):
    """Each payload of the string topic upper-cased whole."""
    return text.uppercase_text(read_topic_table(spark, d, "text_feed"))


def window_concat(spark, d):
    """All payloads of each 5-second window joined in arrival order."""
    return timewindows.window_concat(read_topic_table(spark, d, "text_feed"))


def window_concat_records(spark, d):
    """Window results as records under the constant key myKey."""
    return timewindows.window_concat_records(timewindows.window_concat(read_topic_table(spark, d, "text_feed")))


def window_length_trace(spark, d):
    """Per instrument and 5-second window, payload lengths joined as text."""
    return timewindows.window_length_trace(_ticks(spark, d))


def late_window_labels(spark, d):
    """Each windowed tick labelled on time, late or dropped under 500 ms lateness."""
    return timewindows.late_window_labels(_ticks(spark, d))


def late_window_updates(spark, d):
    """Every emission of each instrument window under 500 ms lateness."""
    return timewindows.late_window_updates(_ticks(spark, d))


def ingest_messages(spark, d):
    """Chat messages as typed rows; unparsable records go to a quarantine."""
    return messages.ingest_messages(read_topic_table(spark, d, "message_feed"))


def message_event_time(spark, d):
    """Message event time (sentAt as UTC, whole seconds) and its 15 ms watermark."""
    return messages.message_event_time(messages.ingest_messages(read_topic_table(spark, d, "message_feed")))


def message_backups(spark, d):
    """One backup per one-minute window of messages."""
    backups = messages.backup_messages(messages.ingest_messages(read_topic_table(spark, d, "message_feed")), BACKUP_TIME)
    return messages.archive_backups(backups, jobs.scratch_location(spark, "backups"))


def export_backups_json(spark, d):
    """Backups as nested JSON with array-form times."""
    backups = messages.backup_messages(messages.ingest_messages(read_topic_table(spark, d, "message_feed")), BACKUP_TIME)
    return messages.export_backups_json(backups)


def stream_count_window(spark, d):
    """The count window run as a stream that keeps the last N ticks of each instrument between micro-batches."""
    return jobs.stream_count_window(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "count-window"), 2000, 1)


def live_forecast_stream(spark, d):
    """The live forecast job as a stream: keyed JSON records per firing with a match."""
    return jobs.live_forecast_stream(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "live-forecast"))


def forecast_outcome_stream(spark, d):
    """Whether each live forecast's favoured direction came true, published once enough prices have followed."""
    return jobs.forecast_outcome_stream(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "outcomes"))


def late_window_update_stream(spark, d):
    """Each instrument's 5-second windows as they close, and again for every row up to 500 ms late, published under myKey."""
    topic = jobs.scratch_location(spark, "window-traces")

    def publish(emissions: DataFrame, number: int) -> None:
        timewindows.publish_traces(emissions, topic, number)

    return jobs.late_window_update_stream(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "late-windows"), publish=publish)


def shape_alert_stream(spark, d):
    """Every tick at which an instrument's latest ten prices follow a known chart shape."""
    return jobs.shape_alert_stream(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "shape-alerts"), SHAPES)


def text_passthrough_stream(spark, d):
    """Non-empty payloads of the string topic, read as a stream."""
    stream = jobs.text_passthrough_stream(stream_topic_table(spark, d, "text_feed"))
    return jobs.run_available(stream, jobs.scratch_location(spark, "text-passthrough"))


def tick_length_trace_stream(spark, d):
    """Per instrument and 5-second event-time window, payload lengths under myKey, as a stream."""
    stream = jobs.tick_length_trace_stream(stream_topic_table(spark, d, "tick_feed"))
    return jobs.run_updates(stream, jobs.scratch_location(spark, "length-trace"), ["stock_id", "window_start"])


def text_window_concat_stream(spark, d):
    """Payloads of each 5-second processing-time window joined under myKey, as a stream."""
    stream = jobs.text_window_concat_stream(stream_topic_table(spark, d, "text_feed"))
    return jobs.run_updates(stream, jobs.scratch_location(spark, "text-concat"), ["window_start"])


def message_backup_stream(spark, d):
    """Message backups per one-minute event-time window as JSON, as a stream."""
    stream = jobs.message_backup_stream(stream_topic_table(spark, d, "message_feed"), BACKUP_TIME)
    return jobs.run_updates(stream, jobs.scratch_location(spark, "message-backup"), ["window_start"])


def tick_file_report_stream(spark, d):
    """Per-file forecast reports as landed files arrive."""
    files_stream = stream_table(spark, d, "tick_files", TICK_FILE_SCHEMA)
    return jobs.tick_file_reports(files_stream, jobs.scratch_location(spark, "file-reports"), ForecastConfig(history=200))


def tick_lateness_summary(spark, d):
    """Per instrument and UTC day, ticks on time, late and dropped under 500 ms lateness."""
    return timewindows.tick_lateness_summary(_ticks(spark, d))


def forecast_float32_parity(spark, d):
    """The live forecast replayed in single precision, as archived records printed it."""
    from shapecast.plans.parity import forecast_float32_parity as parity

    return parity(_ticks(spark, d), ForecastConfig())


def tick_price_bars(spark, d):
    """One-minute price bars per instrument, kept by a stream that corrects them when late ticks arrive."""
    return jobs.price_bar_stream(stream_topic_table(spark, d, "tick_feed"), jobs.scratch_location(spark, "price-bars"))


def tick_gap_report(spark, d):
    """Per instrument, the times of over ten minutes without a tick."""
    return feeds.feed_gaps(_ticks(spark, d), 600)


def tick_topic_without_resends(spark, d):
    """The first send of every tick record and how often it was sent."""
    return feeds.first_sends(_ticks(spark, d))


def forecast_hit_rate_by_threshold(spark, d):
    """Per instrument and threshold, how often the favoured direction came true."""
    return forecast.forecast_hit_rates(_ticks(spark, d), (0.5, 0.7, 0.9, 0.95), ForecastConfig())


def pattern_search_across_instruments(spark, d):
    """Which other instruments had the shape of FX:KOVRAL.SP's last ten prices, and what followed."""
    return forecast.search_shape(_ticks(spark, d), "FX:KOVRAL.SP", ForecastConfig())


def message_backup_restore(spark, d):
    """The messages in the published backup records, as a typed table."""
    return messages.restore_messages(export_backups_json(spark, d))


def message_conversations(spark, d):
    """Everything two people wrote to each other, in order and without resends."""
    return messages.conversations(messages.ingest_messages(read_topic_table(spark, d, "message_feed")))


def instruments_moving_together(spark, d):
    """The five instruments whose hourly moves are most like each instrument's own."""
    return companions.closest_companions(_ticks(spark, d))


def price_shape_catalogue(spark, d):
    """Twenty typical price shapes and what followed them, stored as a table that later runs can read."""
    return materialize(catalogue.learn_shapes(_ticks(spark, d), 20, ForecastConfig()))
