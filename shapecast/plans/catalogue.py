"""A small catalogue of the price shapes that occur, and what followed each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.operators.products import add_marked, move_values
from shapecast.operators.sequence import list_blocks
from shapecast.plans.forecast import ForecastConfig, number_ticks, usable_prices
from shapecast.plans.staging import materialize

BLOCK = 4096
"""Patterns in a stored block of prices."""
FIRST_GUESSES = 20_000
"""About how many patterns the first guesses are picked from."""
FOLLOWED = ["n", "ups", "downs", "rise", "fall", "rise_rest", "fall_rest", "ups_unknown", "downs_unknown"]


def learn_shapes(raw: DataFrame, shapes: int = 20, cfg: ForecastConfig = ForecastConfig(), seeds: tuple[int, ...] = (1, 2, 3), rounds: int = 60) -> DataFrame:
    """At most ``shapes`` typical patterns of P usable prices, with how many patterns are like each and what came H prices later.

    Patterns are centred and scaled to length 1, where closeness is Pearson correlation, and clustered by k-means from several
    starts; the best result stays. Flat patterns take no part. ``shape`` has mean 0 and sum of squares 1.

    Prices are stored once, in blocks. Each round reads them all, builds the patterns in the tasks and serves every start.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    p = cfg.pattern
    prices = usable_prices(number_ticks(raw))
    width = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The width is fixed since adaptive execution would merge narrow blocks into few files, and so into few tasks for every round.
    blocks = materialize(list_blocks(prices, ["stock_id"], "pos", "price", BLOCK, p - 1 + cfg.horizon).repartition(width).select("values"))
    every = max(1, (blocks.mapInArrow(lambda batches: _counted(batches, p), "n long").agg(F.sum("n")).first()[0] or 0) // FIRST_GUESSES)
    guesses = materialize(blocks.mapInArrow(lambda batches: _picked(batches, p, every), "unit array<double>"))
    if guesses.isEmpty():
        return _catalogue(blocks, np.zeros((0, p)), cfg)
    vectors = guesses.select(array_to_vector("unit").alias("features"))
    starts = [KMeans(k=shapes, distanceMeasure="cosine", maxIter=0, seed=seed).fit(vectors).clusterCenters() for seed in seeds]
    return _catalogue(blocks, _refined(blocks, [_scaled(np.array(s)) for s in starts], rounds), cfg)


def _scaled(shapes: np.ndarray) -> np.ndarray:
    """Shapes with mean 0 and length 1, without those that are flat."""
    shapes = shapes - shapes.mean(axis=1, keepdims=True)
    size = np.sqrt((shapes**2).sum(axis=1, keepdims=True))
    return shapes[size[:, 0] > 0] / size[size[:, 0] > 0]


def _patterns(batches: Iterator[pa.RecordBatch], p: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of each block: the scaled patterns that are not flat, as columns, the index of their first price, and the block's prices."""
    for batch in batches:
        for values in batch.column("values"):
            prices = values.values.to_numpy(zero_copy_only=False)
            if len(prices) < p:
                continue
            with np.errstate(all="ignore"):
                xs = np.lib.stride_tricks.sliding_window_view(prices[: BLOCK + p - 1], len(prices[: BLOCK + p - 1]) - p + 1)
                units = xs - np.add.reduce(xs) / p
                norm = np.sqrt(np.einsum("ij,ij->j", units, units))
                units /= norm
                at = np.flatnonzero((xs != xs[0]).any(axis=0) & (norm > 0))
                if len(at) < len(norm):
                    units = units[:, at]
                yield units if np.isfinite(units.sum()) else np.nan_to_num(units), at, prices


def _counted(batches: Iterator[pa.RecordBatch], p: int) -> Iterator[pa.RecordBatch]:
    for _, at, _ in _patterns(batches, p):
        yield pa.RecordBatch.from_arrays([pa.array([len(at)])], ["n"])


def _picked(batches: Iterator[pa.RecordBatch], p: int, every: int) -> Iterator[pa.RecordBatch]:
    """About one in ``every`` patterns, picked at random, but the same ones in each run over a block."""
    for units, at, prices in _patterns(batches, p):
        draw = np.random.default_rng(prices[:p].view(np.uint64))
        units = units[:, (draw.random(len(at)) * every < 1) & units.any(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(list(units.T), pa.list_(pa.float64()))], ["unit"])


def _refined(blocks: DataFrame, starts: list[np.ndarray], rounds: int) -> np.ndarray:
    """The best shapes after k-means from each of ``starts`` over all patterns, until they no longer move."""
    p, moving = starts[0].shape[1], set(range(len(starts)))
    fit = dict.fromkeys(moving, -np.inf)
    for _ in range(rounds):
        now = {s: starts[s] for s in moving}

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {s: np.zeros((len(shapes), p + 1)) for s, shapes in now.items()}
            for units, _, _ in _patterns(batches, p):
                units = units.astype(np.float32)
                for s, shapes in now.items():
                    r = shapes.astype(np.float32) @ units
                    best = r.max(axis=0)
                    totals[s][:, :p] += (r == best).astype(np.float32) @ units.T
                    totals[s][0, p] += best.sum(dtype=np.float64)
            rows = [(s, k, list(row)) for s, total in totals.items() for k, row in enumerate(total)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["start", "k", "total"])

        sums = [F.sum(F.col("total")[j]).alias(f"t{j}") for j in range(p + 1)]
        found = blocks.mapInArrow(add_up, "start long, k long, total array<double>").groupBy("start", "k").agg(*sums).collect()
        for s, shapes in now.items():
            total = np.array([row[2:] for row in sorted(found) if row["start"] == s])
            fit[s] = total[0, p]
            size = np.sqrt((total[:, :p] ** 2).sum(axis=1, keepdims=True))
            starts[s] = np.where(size > 0, total[:, :p] / np.where(size > 0, size, 1.0), shapes)
            if ((starts[s] * shapes).sum(axis=1) >= 1 - 1e-4).all():
                moving.discard(s)
        if not moving:
            break
    return _scaled(starts[max(fit, key=fit.get)])


def _catalogue(blocks: DataFrame, shapes: np.ndarray, cfg: ForecastConfig) -> DataFrame:
    """One row per shape: its members, their mean correlation and, over those with a later price, what followed."""
    p, names = cfg.pattern, ["members", "r", *FOLLOWED]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(shapes), len(names)))
        for units, at, prices in _patterns(batches, p) if len(shapes) else ():
            r = shapes @ units
            home = r.argmax(axis=0)
            member = home == np.arange(len(shapes))[:, None]
            totals[:, 0] += member.sum(axis=1)
            totals[:, 1] += np.bincount(home, r.max(axis=0), len(shapes))
            known = at + p - 1 + cfg.horizon < len(prices)
            last = at[known] + p - 1
            with np.errstate(all="ignore"):
                moves = move_values(prices[last], prices[last + cfg.horizon])
            totals[:, 2 : 2 + moves.shape[1]] += add_marked(member[:, known], moves)
        yield pa.RecordBatch.from_arrays([pa.array(range(1, len(shapes) + 1), pa.int32()), pa.array(shapes.tolist(), pa.list_(pa.float64())), *map(pa.array, totals.T)], ["shape_id", "shape", *names])

    parts = blocks.mapInArrow(add_up, f"shape_id int, shape array<double>, {', '.join(f'{n} double' for n in names)}")
    total = parts.groupBy("shape_id", "shape").agg(*[F.sum(n).alias(n) for n in names]).filter("members > 0")

    def followed(value):
        return F.when(F.col("n") > 0, value)

    def mean(kind, count):
        return followed((F.col(kind) + F.col(f"{kind}_rest")) / F.greatest(F.col(count) - F.col(f"{count}_unknown"), F.lit(1.0)))

    return total.select(
        "shape_id",
        "shape",
        F.col("members").cast("long").alias("n_members"),
        (F.col("r") / F.col("members")).alias("mean_r"),
        followed(F.col("ups") * 100.0 / F.col("n")).alias("pct_up"),
        followed(F.col("downs") * 100.0 / F.col("n")).alias("pct_down"),
        mean("rise", "ups").alias("avg_up"),
        mean("fall", "downs").alias("avg_down"),
    )
