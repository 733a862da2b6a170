"""Watching and cleaning the tick feed: price bars, outages and repeated sends.

Each job reads the topic once and sums it up before any shuffle, so an instrument with
very many ticks costs a task no more than one row per bar or span of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapecast.plans.forecast import ticks_once
from shapecast.plans.positions import new_records
from shapecast.plans.staging import materialize
from shapecast.plans.state import LiveState

_PLACED_PRICE = "struct<ts:timestamp,partition:int,offset:bigint,price:double>"
BAR_SCHEMA = f"stock_id string, bar_start timestamp, first {_PLACED_PRICE}, last {_PLACED_PRICE}, high double, low double, n_ticks bigint"


def bar_parts(ticks: DataFrame, seconds: int = 60) -> DataFrame:
    """What one load of typed ticks adds to each instrument's bars; ``join_parts`` joins the parts of several loads.

    Bars are aligned to the epoch. Ticks without a usable price or a timestamp are left out.
    """
    ticks = ticks.filter(F.col("price").isNotNull() & F.col("ts").isNotNull())
    ticks = ticks.withColumn("bar_start", F.window("ts", f"{seconds} seconds")["start"])
    placed = F.struct("ts", "partition", "offset", "price")
    return ticks.groupBy("stock_id", "bar_start").agg(
        F.min(placed).alias("first"), F.max(placed).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"), F.count("price").alias("n_ticks")
    )


def join_parts(parts: DataFrame) -> DataFrame:
    """One row per instrument and bar; a late tick counts in the bar of its own time, whichever load brought it."""
    return parts.groupBy("stock_id", "bar_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"), F.sum("n_ticks").alias("n_ticks")
    )


def correct_bars(load: DataFrame, state: LiveState, seconds: int = 60) -> None:
    """Bring the stored bar table up to date with a load of the topic, in any order; a record seen before adds nothing.

    The table has one row per instrument and bar, stored by hour, and a load writes only the hours it has ticks for.
    """
    ticks = ticks_once(load).select("partition", "offset", "ts", "stock_id", "price").filter(F.col("price").isNotNull() & F.col("ts").isNotNull())
    parts = materialize(bar_parts(new_records(ticks, state), seconds))
    hour = F.floor(F.unix_seconds("bar_start") / 3600).alias("bucket")
    touched = [r["bucket"] for r in parts.select(hour).distinct().collect()]
    state.write("bars", join_parts(state.read("bars", BAR_SCHEMA, touched).unionByName(parts)).withColumn("bucket", hour), touched)


def read_bars(bars: DataFrame) -> DataFrame:
    """Open, high, low and close of stored bars."""
    return bars.select("stock_id", "bar_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "n_ticks")


def feed_gaps(raw: DataFrame, seconds: int = 600) -> DataFrame:
    """Times of more than ``seconds`` between an instrument's consecutive ticks, by broker time.

    Two ticks of one span of that length are never a gap apart, so only each span's
    first and last tick are compared with those of its neighbours.
    """
    ticks = ticks_once(raw).filter((F.col("stock_id") != "") & F.col("ts").isNotNull())
    spans = ticks.groupBy("stock_id", F.window("ts", f"{seconds} seconds")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = F.lag("last").over(Window.partitionBy("stock_id").orderBy("first"))
    gaps = spans.select("stock_id", before.alias("gap_start"), F.col("first").alias("gap_end"))
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.filter(micros > seconds * 1_000_000).withColumn("gap_seconds", micros / 1e6)


def first_sends(raw: DataFrame) -> DataFrame:
    """The first send of each record, in (partition, offset) order, and how often the record was sent.

    Sends of one record agree in key, value and timestamp, nulls included; a row without a timestamp
    is a record of its own. Values are compared by SHA-256, so payloads are not shuffled.
    """
    place = F.struct("partition", "offset")
    same = [F.col("key"), F.sha2("value", 256).alias("digest"), F.col("timestamp"), F.when(F.col("timestamp").isNull(), place).alias("alone")]
    sends = raw.groupBy(*same).agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n_sends"))
    return sends.select("kept.partition", "kept.offset", "n_sends")


def without_resends(raw: DataFrame) -> DataFrame:
    """The topic with only the first send of each record, for any job that reads the topic."""
    return raw.join(first_sends(raw), ["partition", "offset"], "left_semi").select(*raw.columns)
