"""Topics stored as tables: records are appended with dense offsets, as a broker would number them.

A job publishes in numbered batches. A batch becomes visible as a whole, and one that is published
again adds nothing, so a job can be repeated after a failure. Several jobs may publish to one topic in turn, one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapecast.operators.sequence import count_buckets, number_rows
from shapecast.plans.staging import materialize, staged_until_done
from shapecast.plans.state import LiveState

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>"
)
PARTITIONS = 12


def publish_records(records: DataFrame, path: str, job: str, order: Sequence[str], spans: Sequence[Column], number: int = 0, headers: Column | None = None) -> None:
    """Append ``records`` (``key``, ``value`` and the columns in ``order``) to the topic stored under ``path`` as batch ``number`` of ``job``.

    Records with equal keys go to one partition, those without a key to the first, and offsets there follow ``order``.
    ``spans`` are columns that never decrease along ``order``, with few enough rows for a task in each (see ``number_rows``).
    Batches of a job have rising numbers. ``headers`` is made of the columns in ``order``.
    """
    spark = records.sparkSession
    state = LiveState(path).resume(spark)
    done, ends = state.after["facts"].setdefault("done", {}), state.after["facts"].setdefault("ends", {})
    if done.get(job, -1) >= number:
        return
    with staged_until_done(spark):
        home = F.coalesce(F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)), F.lit(0)).cast("int")
        rows = records.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.struct(*order).alias("_place"),
            home.alias("_home"),
            *[s.alias(f"_span{i}") for i, s in enumerate(spans)],
        )
        buckets = [F.col(f"_span{i}") for i in range(len(spans))]
        counts = materialize(count_buckets(rows, ["_home"], buckets))
        numbered = number_rows(rows, ["_home"], ["_place"], buckets, rank="_rank", counts=counts)
        sizes = {str(r["_home"]): r["n"] for r in counts.groupBy("_home").agg(F.sum("_n").alias("n")).collect()}
        first = F.create_map(*[F.lit(x) for p in range(PARTITIONS) for x in (p, ends.get(str(p), 0))])
        topic = path.rstrip("/").rsplit("/", 1)[-1]
        made = F.lit(None).cast("array<struct<key:string,value:binary>>") if headers is None else headers
        state.write(
            "records",
            # Headers are made last, so that they are not sorted with the records.
            numbered.select("key", "value", "_home", "_rank", "_place.*").select(
                "key", "value", F.lit(topic).alias("topic"), F.col("_home").alias("partition"), (first[F.col("_home")] + F.col("_rank") - 1).cast("long").alias("offset"),
                F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"), made.alias("headers"), F.col("_home").alias("bucket"),
            ),
        )
        done[job] = number
        ends |= {p: ends.get(p, 0) + n for p, n in sizes.items()}
        state.finish()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """All records of a stored topic, with the columns of a Kafka source that includes headers."""
    return LiveState(path).resume(spark).read("records", RECORD_SCHEMA)
