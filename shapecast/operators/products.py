"""Pattern matches, and forecasts from them, by matrix products.

Positions are cut into blocks. A block's firings and the prices that their histories reach meet in
one task, which builds the patterns, scales each to length one, and scores many
firings against many candidates with one matrix product. Only narrow price rows are
shuffled, whatever the pattern length, and only what a job asks for leaves the task. What follows the
matches is added up by a second matrix product, so pairs are never listed. A hot instrument is
spread over its blocks.

A matrix product adds in an order of its own, so its last digits can differ from those of
``correlate``. Pairs so close to the threshold that this could matter are scored again in that
order, so both ways find the same matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from shapecast.operators.sequence import outcome_columns

PAIRS_PER_PRODUCT = 2**17
PAIRS_PER_BLOCK = 2**24
LARGEST_BLOCK = 2**16


class Patterns:
    """All stretches of ``p`` prices of a series, by the index of their first price.

    With single-precision prices, means, deviations and their products are rounded to single
    precision and only sums are double, and a pattern is flat only when its squares add up to zero.
    """

    def __init__(self, prices: np.ndarray, p: int):
        xs = [prices[j : len(prices) - p + 1 + j] for j in range(p)]
        single = prices.dtype == np.float32
        mean = reduce(np.add, xs) / prices.dtype.type(p)
        self.devs = np.array([x - mean for x in xs])
        squares = reduce(np.add, [(d * d).astype(np.float64) for d in self.devs])
        self.norm = np.sqrt(squares)
        self.flat = squares == 0 if single else reduce(np.maximum, xs) == reduce(np.minimum, xs)
        # Squares that vanish or overflow leave no direction; NaN sends such patterns to ``score``.
        edge = 1e-15 if single else 1e-150
        sure = (self.norm > edge) & (self.norm < 1 / edge)
        # Single precision halves the work; how far r may then be from what ``score`` gives.
        self.units = np.where(self.flat, 0.0, self.devs / np.where(sure, self.norm, np.nan)).astype(np.float32)
        self.doubt = 1.2e-7 * (p + 4) + (1e-6 if single else 0.0)

    def score(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pearson r of pairs, added from the oldest price to the latest; 0 when either side is flat."""
        total = reduce(np.add, [(d[a] * d[b]).astype(np.float64) for d in self.devs])
        length = self.norm[a] * self.norm[b]
        return np.where(self.flat[a] | self.flat[b] | (length == 0), 0.0, total / length)

    def hits(self, query: np.ndarray, first: np.ndarray, last: np.ndarray, thresholds: Sequence[float]) -> Iterator[tuple[slice, slice, list[np.ndarray]]]:
        """For stretches of firings and of candidates, a table for each threshold of the pairs that reach it.

        Firing i asks with pattern ``query[i]`` and may meet ``first[i]`` to ``last[i] - 1``.
        """
        step = max(1, PAIRS_PER_PRODUCT // max(1, int((last - first).max(initial=0))))
        for start in range(0, len(query), step):
            part = slice(start, start + step)
            low, high = first[part].min(), last[part].max()
            if low >= high:
                continue
            asks = query[part]
            r = self.units[:, asks].T @ self.units[:, low:high]
            # Histories move on little from firing to firing, so only the edges hold candidates that some firing may not meet.
            begin, end = first[part, None], last[part, None]
            for edge in (slice(0, begin.max() - low), slice(max(end.min() - low, 0), None)):
                candidate = np.arange(low, high)[edge]
                np.copyto(r[:, edge], -np.inf, where=(candidate < begin) | (candidate >= end))
            found = []
            for t in thresholds:
                hit = r > np.float32(t + self.doubt)
                firing, candidate = np.divmod(np.flatnonzero(hit == (r < np.float32(t - self.doubt))), high - low)
                if len(firing):
                    hit[firing, candidate] = self.score(asks[firing], candidate + low) >= t
                found.append(hit)
            yield part, slice(low, high), found

    def matches(self, query: np.ndarray, first: np.ndarray, last: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(firing, candidate) of the pairs that reach ``threshold``, in this order."""
        for part, candidates, (hit,) in self.hits(query, first, last, [threshold]):
            firing, candidate = np.nonzero(hit)
            yield firing + part.start, candidate + candidates.start


def move_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each move from a to b: 1, whether it rises or falls, the size of its rise or fall in percent, and whether that is unknown.

    Sizes come in two parts, a multiple of 2**-20 and the rest. Multiples add up exactly in any order, so
    totals do not depend on how positions are cut into blocks.
    """
    up, down, known = b > a, b < a, a != 0
    change = np.where(up, (b / a - 1.0) * 100.0, (1.0 - b / a) * 100.0)
    coarse = np.where(np.abs(change) < 2**20, np.rint(change * 2**20) / 2**20, change)
    rest = np.where(np.isfinite(change), change - coarse, 0.0)
    sizes = [np.where(which & known, part, 0.0) for part in (coarse, rest) for which in (up, down)]
    unknown = [] if known.all() else [up & ~known, down & ~known]
    return np.array([np.ones(len(a)), up, down, *sizes, *unknown]).T


def add_marked(hit: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of ``hit``, the sum of the rows of ``values`` that it marks."""
    finite = np.isfinite(values)
    total = hit.astype(np.float64) @ np.where(finite, values, 0.0)
    for i in np.flatnonzero(~finite.all(axis=1)):
        total[hit[:, i]] += np.where(finite[i], 0.0, values[i])
    return total


def _score_blocks(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    results: dict[str, type],
    score: Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, list[np.ndarray]]],
    ahead: int = 0,
) -> DataFrame:
    """Calls ``score`` with each block's prices, its firings' query patterns and first candidates, and the first price's position.

    ``firings``: group, ``pos`` (position of the query's last price), ``floor`` and the ``ids`` columns.
    ``prices``: group, ``pos`` (rising by one from row to row), ``price`` and ``start_key``, which rises with ``pos``.
    A candidate is in a firing's history when ``start_key`` at its first price is greater than ``floor``.
    ``max_history`` bounds the number of prices in any history. Every block also needs the prices of one
    history before it, so short histories get blocks of several times their length. It also has the ``ahead``
    prices that follow each of its firings, as far as they are known.

    ``score`` returns the firing of each output row and the columns named in ``results`` (``int`` or ``float``).
    """
    block = max(max_history // 4, min(LARGEST_BLOCK, PAIRS_PER_BLOCK // max_history))
    reach = max(max_history, p)
    own = F.floor(F.col("pos") / block).cast("long")
    begin = F.floor(F.greatest(F.col("pos") - ahead, F.lit(1)) / block).cast("long")
    blocks = F.sequence(begin, F.floor((F.col("pos") + reach) / block).cast("long"))
    asks = firings.filter(F.col("pos") >= p).select(*group, *ids, F.col("pos").cast("long").alias("_pos"), F.col("floor").cast("long").alias("_floor"), own.alias("_blk"))
    series = prices.select(*group, F.col("pos").cast("long").alias("_pos"), F.col("price").alias("_price"), F.col(start_key).cast("long").alias("_start"), F.explode(blocks).alias("_blk"))
    named = [*group, *ids]
    schema = StructType([asks.schema[c] for c in named])
    for name, kind in results.items():
        schema = schema.add(name, LongType() if kind is int else DoubleType())

    def run(fired: pa.Table, known: pa.Table) -> pa.Table:
        rows, columns = np.zeros(0, np.int64), [np.zeros(0)] * len(results)
        if len(fired) and len(known) >= p:
            fired, known = fired.sort_by("_pos"), known.sort_by("_pos")
            start = known.column("_pos")[0].as_py()
            query = fired.column("_pos").to_numpy() - start - (p - 1)
            first = np.searchsorted(known.column("_start").to_numpy(), fired.column("_floor").to_numpy(), "right")
            with np.errstate(all="ignore"):
                rows, columns = score(known.column("_price").to_numpy(), np.maximum(query, 0), first, start)
        columns = [pa.array(c.astype(np.int64 if kind is int else np.float64)) for c, kind in zip(columns, results.values(), strict=True)]
        return pa.table([*fired.select(named).take(pa.array(rows)).columns, *columns], names=schema.names)

    # Each input row fans out into about max_history pairs, so the session's shuffle width sizes the
    # join; adaptive execution would merge its small input into a few tasks.
    width = int(firings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, "_blk"]
    asks, series = (side.repartition(width, *keys).groupBy(*keys) for side in (asks, series))
    return asks.cogroup(series).applyInArrow(run, schema)


SUMMARY = {"n_matches": int, "pct_up": float, "pct_down": float, "avg_up": float, "avg_down": float}


def summarize_firings(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    horizon: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    threshold: float,
    outcomes: bool = False,
) -> DataFrame:
    """What ``summarize`` gives for the matches of ``correlate``: one row per firing with a match.

    The inputs are those of ``_score_blocks``.
    Output: group, ``ids``, ``n_matches``, ``pct_up``, ``pct_down``, ``avg_up``, ``avg_down``.
    With ``outcomes``, also what the forecast is judged by: ``a``, the last price of the query, and ``b``, the price
    ``horizon`` positions later, null where it is not known yet.
    """

    def score(price: np.ndarray, query: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, list[np.ndarray]]:
        moves = move_values(price[p - 1 : -horizon], price[p - 1 + horizon :])
        totals = np.zeros((len(query), 9))
        for part, candidates, (hit,) in Patterns(price, p).hits(query, first, query - horizon, [threshold]):
            totals[part, : moves.shape[1]] = add_marked(hit, moves[candidates])
        some = np.flatnonzero(totals[:, 0])
        n, up, down, rise, fall, rise_rest, fall_rest, up_unknown, down_unknown = totals[some].T
        means = [(rise + rise_rest) / np.maximum(up - up_unknown, 1.0), (fall + fall_rest) / np.maximum(down - down_unknown, 1.0)]
        columns = [n, up * 100.0 / n, down * 100.0 / n, *means]
        if outcomes:
            last = query[some] + p - 1
            columns += [price[last], np.append(price, np.full(horizon, np.nan))[last + horizon]]
        return some, columns

    if not outcomes:
        return _score_blocks(firings, prices, group, p, max_history, start_key, ids, SUMMARY, score)
    judged = _score_blocks(firings, prices, group, p, max_history, start_key, ids, SUMMARY | {"a": float, "b": float}, score, ahead=horizon)
    return judged.withColumn("b", F.when(~F.isnan("b"), F.col("b")))


def summarize_firings_single(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    horizon: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    threshold: float,
) -> DataFrame:
    """``summarize_firings`` in single precision.

    Changes are added one by one in candidate order into a single-precision total, and every
    ratio is rounded to single precision.
    """

    def score(price: np.ndarray, query: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, list[np.ndarray]]:
        size, price, one, hundred = len(query), price.astype(np.float32), np.float32(1), np.float32(100)
        a, b = price[p - 1 : -horizon], price[p - 1 + horizon :]
        kinds = {"up": (b > a, (b / a - one) * hundred), "down": (b < a, (one - b / a) * hundred)}
        n = np.zeros(size)
        count, known = ({kind: np.zeros(size) for kind in kinds} for _ in range(2))
        total = {kind: np.zeros(size, np.float32) for kind in kinds}
        for firing, candidate in Patterns(price, p).matches(query, first, query - horizon, threshold):
            n += np.bincount(firing, minlength=size)
            for kind, (moved, change) in kinds.items():
                count[kind] += np.bincount(firing, moved[candidate], size)
                sized = (moved & (a != 0))[candidate]
                known[kind] += np.bincount(firing[sized], minlength=size)
                np.add.at(total[kind], firing[sized], change[candidate[sized]])
        some = np.flatnonzero(n)
        shares = [(count[kind][some] / n[some]).astype(np.float32) * hundred for kind in kinds]
        means = [(total[kind][some] / np.maximum(known[kind][some], 1.0)).astype(np.float32) for kind in kinds]
        return some, [n[some], *shares, *means]

    return _score_blocks(firings, prices, group, p, max_history, start_key, ids, SUMMARY, score)


def tally_firings(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    horizons: Sequence[int],
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    thresholds: Sequence[float],
) -> DataFrame:
    """How many matches each firing has, and how many of them rose and fell, for every horizon and threshold.

    The pairs are scored once for all of them. The inputs are those of ``_score_blocks``.
    Output: group, ``ids``, ``horizon``, ``threshold``, ``n_matches``, ``n_up``, ``n_down``; no row where nothing matches.
    """
    settings = [(h, float(t)) for h in horizons for t in thresholds]

    def score(price: np.ndarray, query: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, list[np.ndarray]]:
        totals = np.zeros((len(settings), 3, len(query)))
        moves = {h: move_values(price[p - 1 : -h], price[p - 1 + h :])[:, :3] for h in horizons}
        for part, candidates, hits in Patterns(price, p).hits(query, first, query - min(horizons), thresholds):
            for h in sorted(horizons):
                values = moves[h][candidates]
                for t, hit in zip(thresholds, hits, strict=True):
                    for row, end in zip(hit, query[part] - h - candidates.start, strict=True):
                        row[max(end, 0) :] = False
                    totals[settings.index((h, float(t))), :, part] = add_marked(hit[:, : len(values)], values).T
        setting, some = np.nonzero(totals[:, 0])
        return some, [*np.array(settings)[setting].T, *totals[setting, :, some].T]

    results = {"horizon": int, "threshold": float, "n_matches": int, "n_up": int, "n_down": int}
    return _score_blocks(firings, prices, group, p, max_history, start_key, ids, results, score)


def match_firings(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    horizon: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    threshold: float,
) -> DataFrame:
    """The pairs of ``correlate`` with r of at least ``threshold``, with the same digits.

    The inputs are those of ``_score_blocks``.
    Output: group, ``ids``, ``query_end``, ``cand_end``, ``r``, ``direction``, ``change``.
    """

    def score(price: np.ndarray, query: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, list[np.ndarray]]:
        patterns, found = Patterns(price, p), [(np.zeros(0, np.int64),) * 2]
        found += patterns.matches(query, first, query - horizon, threshold)
        firing, candidate = (np.concatenate(side) for side in zip(*found, strict=True))
        last = candidate + p - 1
        r = patterns.score(query[firing], candidate)
        return firing, [query[firing] + p - 1 + start, last + start, r, price[last], price[last + horizon]]

    results = {"query_end": int, "cand_end": int, "r": float, "_a": float, "_b": float}
    pairs = _score_blocks(firings, prices, group, p, max_history, start_key, ids, results, score)
    direction, change = outcome_columns(F.col("_a"), F.col("_b"))
    return pairs.select(*group, *ids, "query_end", "cand_end", "r", direction.alias("direction"), change.alias("change"))
