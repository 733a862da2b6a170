"""Which records of a topic have been seen, for jobs that take them in any order.

A job that follows each partition's offsets needs only the last one. Where older records may still
arrive, one bit per offset tells new from seen: 32,768 offsets take 4 KB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.plans.staging import materialize
from shapecast.plans.state import LiveState

SEEN_SCHEMA = "partition int, span bigint, seen binary"
SPANS = 512
"""Spans of offsets in a bucket of the stored table."""


def new_records(load: DataFrame, state: LiveState) -> DataFrame:
    """The rows of ``load`` (with ``partition`` and ``offset``) that no earlier load had, each once.

    A load reads and writes only the spans of offsets that it touches. Partitions and offsets are never null or negative.
    """
    span, bit = F.call_function("bitmap_bucket_number", "offset"), F.call_function("bitmap_bit_position", "offset")
    load = materialize(load.dropDuplicates(["partition", "offset"])).withColumn("span", span).withColumn("bit", bit)
    bucket = (F.col("partition").cast("long") * F.lit(1 << 32) + F.floor(F.col("span") / SPANS)).alias("bucket")
    touched = [r["bucket"] for r in load.select(bucket).distinct().collect()]
    before = state.read("seen", SEEN_SCHEMA, touched)
    held = F.conv(F.hex(F.substring("seen", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(held, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    fresh = materialize(load.join(before, ["partition", "span"], "left").filter(~known).drop("seen"))
    marks = fresh.groupBy("partition", "span").agg(F.call_function("bitmap_construct_agg", "bit").alias("seen"))
    after = before.unionByName(marks).groupBy("partition", "span").agg(F.call_function("bitmap_or_agg", "seen").alias("seen"))
    state.write("seen", after.withColumn("bucket", bucket), touched)
    return fresh.drop("span", "bit")
