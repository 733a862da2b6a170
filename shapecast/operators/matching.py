"""Pattern matching: the blocked band self-join that scores candidates by correlation.

Each firing has a query pattern (the P prices ending at its position ``pos``) and a
history; its candidates are the patterns that end at ``c <= pos - H - 1`` and start
inside the history. Joining firings and candidates on the group alone would pair
every row of an instrument with every other. Instead positions are cut into
blocks of ``band_block`` firings; each candidate is copied into the few blocks (about five) whose
firings can reach it, and the join runs on ``(group, block)`` with the band as the
remaining condition. Work per firing stays near its history length, and a hot
instrument spreads over many join keys.

Patterns overlap almost wholly, so ``correlate_series`` copies single prices into the blocks and builds
the patterns there; ``correlate`` takes patterns that exist already.

Pearson r is written out as plain column arithmetic over precomputed deviations, so
the whole pair stage stays in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapecast.operators.sequence import outcome_columns, pattern_columns


def reaches(threshold: float, r: str = "r") -> Column:
    """Whether a correlation counts as a match; NaN, which sorts above every number, does not."""
    return (F.col(r) >= threshold) & ~F.isnan(r)


def check_params(history: int, step: int, pattern: int, horizon: int, threshold: float) -> None:
    """Raises ``ValueError`` for parameters outside their valid ranges."""
    for name, value, low in (("history", history, 1), ("step", step, 1), ("pattern", pattern, 2), ("horizon", horizon, 1)):
        if not isinstance(value, int) or isinstance(value, bool) or value < low:
            raise ValueError(f"{name} must be an integer of at least {low}, got {value!r}")
    if not isinstance(threshold, (int, float)) or isinstance(threshold, bool) or not 0.0 <= float(threshold) <= 1.0:
        raise ValueError(f"threshold must lie in [0, 1], got {threshold!r}")


def _left_sum(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def pearson(products: Sequence[Column], norms: Column, flat: Column) -> Column:
    """Pearson r from the products of deviations and the product of both norms; 0 when either side is flat."""
    return F.when(flat | (norms == 0), F.lit(0.0)).otherwise(_left_sum(products) / norms)


def pattern_features(patterns: DataFrame, p: int, prefix: str) -> DataFrame:
    """Adds deviations from the mean (``<prefix>d1..dP``), the norm and a flat flag.

    The norm is sqrt of the sum of squared deviations; a pattern whose values are
    all equal is flat and scores r = 0 against everything.
    """
    xs = [F.col(c) for c in pattern_columns(p)]
    mean = _left_sum(xs) / float(p)
    devs = [(x - mean).alias(f"{prefix}d{j}") for j, x in enumerate(xs, start=1)]
    with_devs = patterns.select("*", *devs)
    dcols = [F.col(f"{prefix}d{j}") for j in range(1, p + 1)]
    ss = _left_sum([d * d for d in dcols])
    flat = F.greatest(*xs) == F.least(*xs)
    return with_devs.select("*", F.sqrt(ss).alias(f"{prefix}norm"), flat.alias(f"{prefix}flat"))


def correlate(
    firings: DataFrame,
    patterns: DataFrame,
    group: Sequence[str],
    p: int,
    horizon: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
    band_block: int | None = None,
) -> DataFrame:
    """Scores every (firing, candidate) pair by Pearson r.

    ``firings``: group, ``pos`` (position of the query's last price), ``floor`` and the
    ``ids`` columns. A candidate is in a firing's history when its ``start_key`` (a
    column of ``patterns``) is greater than the firing's ``floor``.
    ``patterns``: output of ``subsequences`` with ``ahead`` and ``start_key``.
    ``max_history`` bounds the number of prices in any history.

    Output: group, ``ids``, ``_blk``, ``query_end``, ``cand_end``, ``r``, ``direction`` and
    ``change``. ``_blk`` is kept so that per-firing aggregates reuse the join's
    partitioning instead of shuffling the pairs again.
    """
    band_block = band_block or max(64, (max_history + 3) // 4)
    xcols = pattern_columns(p)
    query = pattern_features(patterns.select(*group, "pos", *xcols), p, "q").drop(*xcols)
    fired = firings.join(query, on=[*group, "pos"])
    fired = fired.select("*", F.floor(F.col("pos") / band_block).cast("long").alias("_blk"))
    keys = [*group, "_blk"]

    cands = patterns.filter(F.col("ahead").isNotNull())
    cands = pattern_features(cands, p, "c")
    direction, change = outcome_columns(F.col(f"x{p}"), F.col("ahead"))
    lo = F.floor((F.col("pos") + horizon + 1) / band_block).cast("long")
    hi = F.floor((F.col("pos") + max_history - p) / band_block).cast("long")
    cands = cands.select(
        *group,
        F.col("pos").alias("cand_end"),
        F.col(start_key).alias("_start"),
        *[f"cd{j}" for j in range(1, p + 1)],
        "cnorm",
        "cflat",
        direction.alias("direction"),
        change.alias("change"),
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))).alias("_blk"),
    )

    return _score_pairs(_deal(fired, keys), _deal(cands, keys), keys, group, p, horizon, ids)


def correlate_series(
    firings: DataFrame,
    prices: DataFrame,
    group: Sequence[str],
    p: int,
    horizon: int,
    max_history: int,
    start_key: str,
    ids: Sequence[str],
) -> DataFrame:
    """``correlate`` from single prices, which take a small part of the room that patterns would.

    ``firings`` are those of ``correlate``. ``prices``: group, ``pos`` (1, 2, ... without gaps), ``price`` (never
    null) and ``start_key``, which a candidate takes from its first price.
    """
    block = max(64, (max_history + 3) // 4)
    keys, xcols = [*group, "_blk"], pattern_columns(p)

    def spread(last: Column) -> Column:
        return F.explode(F.sequence(F.floor(F.col("pos") / block).cast("long"), F.floor(last / block).cast("long"))).alias("_blk")

    # A firing follows the price at its position, so its query is the P prices before it.
    near = prices.select(*group, "pos", "price", spread(F.col("pos") + (p - 1)))
    asks = firings.select(*group, "pos", "floor", *ids, F.floor(F.col("pos") / block).cast("long").alias("_blk"), F.lit(True).alias("_fires"))
    within = f"PARTITION BY {', '.join(f'`{k}`' for k in keys)} ORDER BY pos, _fires"
    query = [F.expr(f"lag(price, {p + 1 - j}) IGNORE NULLS OVER ({within})").alias(x) for j, x in enumerate(xcols, start=1)]
    fired = _deal(near.unionByName(asks, allowMissingColumns=True), keys).select(*keys, "pos", "floor", *ids, "_fires", *query)
    fired = pattern_features(fired.filter(F.col("_fires") & F.col("x1").isNotNull()), p, "q").drop("_fires", *xcols)

    series = prices.select(*group, "pos", "price", F.col(start_key).alias("_key"), spread(F.col("pos") + max(max_history, p)))
    w = Window.partitionBy(*keys).orderBy("pos")
    stretch = [F.lag("price", p - j).over(w).alias(x) for j, x in enumerate(xcols, start=1)]
    cands = _deal(series, keys).select(*keys, F.col("pos").alias("cand_end"), F.lag("_key", p - 1).over(w).alias("_start"), *stretch, F.lead("price", horizon).over(w).alias("ahead"))
    direction, change = outcome_columns(F.col(f"x{p}"), F.col("ahead"))
    cands = pattern_features(cands.filter(F.col("x1").isNotNull()), p, "c").select("*", direction.alias("direction"), change.alias("change"))
    return _score_pairs(fired, cands.drop("ahead", *xcols), keys, group, p, horizon, ids)


def _deal(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deals blocks over as many tasks as the session's shuffles have.

    Each row fans out into about ``max_history`` pairs, so its small size says little about the work;
    adaptive execution would merge the rows into a few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _score_pairs(fired: DataFrame, cands: DataFrame, keys: Sequence[str], group: Sequence[str], p: int, horizon: int, ids: Sequence[str]) -> DataFrame:
    """Joins the firings and candidates of each block and scores the pairs inside the band."""
    f, c = fired.alias("f"), cands.alias("c")
    in_band = (F.col("c.cand_end") <= F.col("f.pos") - (horizon + 1)) & (F.col("c._start") > F.col("f.floor"))
    cond = [F.col(f"f.{k}") == F.col(f"c.{k}") for k in keys]
    cond.append(in_band)
    pairs = f.join(c, on=cond, how="inner")
    products = [F.col(f"f.qd{j}") * F.col(f"c.cd{j}") for j in range(1, p + 1)]
    denom = F.col("f.qnorm") * F.col("c.cnorm")
    # A threshold filter on r is pushed into the join condition ahead of the band,
    # so r tests the cheap band first and is only computed for pairs inside it.
    r = F.when(in_band, pearson(products, denom, F.col("f.qflat") | F.col("c.cflat")))
    return pairs.select(
        *[F.col(f"f.{k}").alias(k) for k in group],
        *[F.col(f"f.{k}").alias(k) for k in ids],
        F.col("f._blk").alias("_blk"),
        F.col("f.pos").alias("query_end"),
        F.col("c.cand_end").alias("cand_end"),
        r.alias("r"),
        F.col("c.direction").alias("direction"),
        F.col("c.change").alias("change"),
    )


def summarize(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per firing: match count, percent up and down, mean rise and mean fall.

    Flat matches count only in ``n_matches``; each mean is 0 when its direction has
    no match with a known change.
    """
    up = F.col("direction") == "up"
    down = F.col("direction") == "down"
    agg = matches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.count_if(up).alias("_ups"),
        F.count_if(down).alias("_downs"),
        F.avg(F.when(up, F.col("change"))).alias("_avg_up"),
        F.avg(F.when(down, F.col("change"))).alias("_avg_down"),
    )
    n = F.col("n_matches").cast("double")
    return agg.select(
        *keys,
        "n_matches",
        (F.col("_ups") * 100.0 / n).alias("pct_up"),
        (F.col("_downs") * 100.0 / n).alias("pct_down"),
        F.coalesce(F.col("_avg_up"), F.lit(0.0)).alias("avg_up"),
        F.coalesce(F.col("_avg_down"), F.lit(0.0)).alias("avg_down"),
    )
