"""Instruments whose prices move together, hour by hour."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapecast.plans.forecast import ticks_once
from shapecast.plans.staging import materialize

BLOCK = 256
"""Instruments in a block; a task holds the moves of two blocks."""


def hourly_moves(raw: DataFrame, least: int = 24) -> tuple[DataFrame, int]:
    """``stock_id`` and its non-zero ``moves`` (hour number, change), for instruments with ``least`` of them; and the number of hours.

    Only hours (UTC) in which some instrument has a usable price with a timestamp count, numbered from 0. A move is the change from an
    instrument's last price in its previous hour with one.
    """
    ticks = ticks_once(raw).filter(F.col("price").isNotNull() & F.col("ts").isNotNull())
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    closes = materialize(ticks.groupBy("stock_id", hour).agg(F.max(F.struct("ts", "partition", "offset", "price"))["price"].alias("price")))
    # One row per hour, so a single task numbers a hundred years of them at ease.
    hours = closes.select("hour").distinct().withColumn("i", (F.row_number().over(Window.orderBy("hour")) - 1).cast("int"))
    change = F.col("price") - F.lag("price").over(Window.partitionBy("stock_id").orderBy("hour"))
    moves = closes.withColumn("change", change).filter("change <> 0").join(hours, "hour")
    rows = moves.groupBy("stock_id").agg(F.collect_list(F.struct("i", "change")).alias("moves")).filter(F.size("moves") >= least)
    return rows, closes.select("hour").distinct().count()


def closest_companions(raw: DataFrame, most: int = 5, least: int = 24) -> DataFrame:
    """For each instrument, the ``most`` others whose hourly moves have the highest Pearson correlation with its own.

    Instruments are cut into blocks. Each pair of blocks is one task's matrix product, of which every instrument keeps its best few,
    so neither pairs nor all series ever meet in one place. Correlations equal to 9 decimals are ordered by the companion's name in byte order.
    """
    moves, hours = hourly_moves(raw, least)
    moves = materialize(moves)
    blocks = max(1, -(-moves.count() // BLOCK))
    placed = moves.withColumn("block", F.pmod(F.xxhash64("stock_id"), F.lit(blocks)).cast("int"))
    numbers = F.sequence(F.lit(0), F.lit(blocks - 1))
    # The pair (a, b) of blocks gets both; each pair is dealt once.
    pairs = placed.select("*", F.explode(numbers).alias("other"))
    pairs = pairs.select("stock_id", "moves", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def correlate(table: pa.Table) -> pa.Table:
        names = np.array([n.encode() for n in table.column("stock_id").to_pylist()], object)
        order = np.argsort(names, kind="stable")
        names, home = names[order], table.column("block").to_numpy()[order]
        values = np.zeros((len(names), hours))
        lists = table.column("moves").combine_chunks()
        row = np.repeat(np.argsort(order), lists.value_lengths().to_numpy())
        values[row, lists.flatten().field("i").to_numpy()] = lists.flatten().field("change").to_numpy()
        values -= values.mean(axis=1, keepdims=True)
        values /= np.linalg.norm(values, axis=1, keepdims=True)
        a, b = table.column("a")[0].as_py(), table.column("b")[0].as_py()
        found = []
        for mine, theirs in {(a, b), (b, a)}:
            rows, others = np.flatnonzero(home == mine), np.flatnonzero(home == theirs)
            for i in rows:
                r = values[others] @ values[i]
                best = np.argsort(-np.round(r, 9), kind="stable")[: most + 1]
                found += [(names[i].decode(), names[others[k]].decode(), float(r[k])) for k in best if others[k] != i]
        return pa.table({c: pa.array([f[i] for f in found], kind) for i, (c, kind) in enumerate((("stock_id", pa.string()), ("companion", pa.string()), ("r", pa.float64())))})

    near = pairs.groupBy("a", "b").applyInArrow(correlate, "stock_id string, companion string, r double")
    place = Window.partitionBy("stock_id").orderBy(F.desc(F.round("r", 9)), "companion")
    return near.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= most).select("stock_id", "rank", "companion", "r")
