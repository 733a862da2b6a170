"""Jobs that keep state between micro-batches: the same result for any split, after a restart and when records are read again."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from shapecast.plans.staging import spread_input
from shapecast.sources.topics import TOPIC_SCHEMA
from tests.test_windows_messages import topic


def run_in_parts(spark, raw, scratch, job, parts, again=0.0):
    """Runs ``job`` once for each part of the topic, restarting it each time; every part but the first repeats a share of what came before."""
    spans = raw.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    placed = raw.join(spans, "partition").withColumn("place", (F.col("offset") - F.col("lo")) * parts / (F.col("hi") - F.col("lo") + 1))
    for k in range(parts):
        chosen = placed.filter((F.col("place") >= k - again) & (F.col("place") < k + 1)).select(*raw.columns)
        chosen.coalesce(1).write.parquet(f"{scratch}/landing/part{k}")
        found = job(spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/part*"), f"{scratch}/run")
    return found


def rows_of(frame, columns):
    return Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in columns) for r in frame.collect())


def test_planning_a_load_runs_nothing(spark):
    """A load may be a join, whose shuffles would run if its tasks were counted after them."""
    load, sc = spark.range(100).join(spark.range(100).groupBy("id").count(), "id"), spark.sparkContext
    sc.setJobGroup("planning", "")
    spread_input(load)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("planning")
