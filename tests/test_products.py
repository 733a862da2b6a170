from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapecast.operators import products
from shapecast.operators.matching import correlate, correlate_series, reaches, summarize
from shapecast.operators.products import Patterns, _score_blocks, match_firings, summarize_firings, tally_firings
from shapecast.operators.sequence import subsequences
from shapecast.plans.forecast import ForecastConfig, forecast_backtest, forecast_config_grid, forecast_hit_rates, forecast_threshold_sweep, forecast_ticks, firing_emit_flags, instrument_ticks, pattern_correlations, pattern_matches
from shapecast.plans.parity import forecast_float32_parity
from shapecast.sources.topics import read_topic_table


def series():
    """Made-up prices: a walk in whole steps (many ties), flat stretches, zeros, and sizes whose squares vanish or overflow."""
    draw = random.Random(5)
    walk = [100.0]
    for _ in range(700):
        walk.append(walk[-1] + draw.choice((-1, 0, 0, 1)))
    odd = [0.0, 3.0, 0.0, 1.0] * 10 + [7.0] * 30 + [1e-170 * draw.randint(1, 9) for _ in range(40)] + [1e160 * draw.randint(1, 9) for _ in range(40)]
    return {"walk": walk, "odd": odd + walk[:60] + odd, "short": [1.0, 2.0]}


@pytest.mark.parametrize("p,horizon,history,threshold", [(2, 1, 50, 1.0), (5, 3, 300, 0.7), (10, 5, 2000, 0.0), (30, 4, 20, 0.5)])
def test_summaries_are_those_of_the_pairs(spark, p, horizon, history, threshold):
    rows = [(name, i, x) for name, xs in series().items() for i, x in enumerate(xs, start=1)]
    prices = spark.createDataFrame(rows, "name string, pos long, price double")
    firings = prices.select("name", "pos", (F.col("pos") - history).alias("floor"), F.col("pos").alias("id"))
    patterns = subsequences(prices, ["name"], "pos", "price", p, horizon).withColumn("first_pos", F.col("pos") - (p - 1))
    pairs = correlate(firings, patterns, ["name"], p, horizon, history, "first_pos", ["id"]).filter(reaches(threshold))
    expected = {(r[0], r[1]): r[2:] for r in summarize(pairs, ["name", "id"]).collect()}
    got = {(r[0], r[1]): r[2:] for r in summarize_firings(firings, prices, ["name"], p, horizon, history, "pos", ["id"], threshold).collect()}
    assert got.keys() == expected.keys()
    assert bool(got) == (p < history)
    for key, row in expected.items():
        assert got[key][0] == row[0], key
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or a == b for a, b in zip(got[key], row, strict=True)), (key, got[key], row)


def test_summaries_tell_what_came_true(spark, monkeypatch):
    """Also where the later price lies in another block of positions, or is not known yet."""
    monkeypatch.setattr(products, "PAIRS_PER_BLOCK", 1)
    xs, p, horizon, history = series()["walk"], 5, 7, 40
    prices = spark.createDataFrame([("A", i, x) for i, x in enumerate(xs, start=1)], "name string, pos long, price double")
    firings = prices.select("name", "pos", (F.col("pos") - history).alias("floor"), F.col("pos").alias("id"))
    settings = firings, prices, ["name"], p, horizon, history, "pos", ["id"], 0.5
    got = summarize_firings(*settings, outcomes=True)
    assert {r["id"]: (r["a"], r["b"]) for r in got.collect()} == {
        r["id"]: (xs[r["id"] - 1], xs[r["id"] + horizon - 1] if r["id"] + horizon <= len(xs) else None) for r in summarize_firings(*settings).collect()
    }
    assert got.filter("b is null").count() > 0


def test_few_prices_are_copied_between_blocks(spark):
    prices = spark.range(1, 40_001).select(F.lit("A").alias("name"), F.col("id").alias("pos"), F.col("id").cast("double").alias("price"))

    def count(price, query, first, start):
        return np.zeros(1, np.int64), [np.array([len(price)])]

    got = _score_blocks(prices.withColumn("floor", F.lit(0)), prices, ["name"], 10, 2000, "pos", [], {"n": int}, count)
    assert 40_000 < sum(r["n"] for r in got.collect()) < 60_000


def test_matches_and_tallies_are_those_of_the_pairs(spark):
    p, horizons, history, thresholds = 5, (1, 3), 300, (0.5, 0.9)
    rows = [(name, i, x) for name, xs in series().items() for i, x in enumerate(xs, start=1)]
    prices = spark.createDataFrame(rows, "name string, pos long, price double")
    firings = prices.select("name", "pos", (F.col("pos") - history).alias("floor"), F.col("pos").alias("id"))
    tallies = tally_firings(firings, prices, ["name"], p, horizons, history, "pos", ["id"], thresholds)
    got = {(r["name"], r["id"], r["horizon"], r["threshold"]): (r["n_matches"], r["n_up"], r["n_down"]) for r in tallies.collect()}
    want = {}
    for h in horizons:
        patterns = subsequences(prices, ["name"], "pos", "price", p, h).withColumn("first_pos", F.col("pos") - (p - 1))
        pairs = correlate(firings, patterns, ["name"], p, h, history, "first_pos", ["id"])
        for t in thresholds:
            columns = ["name", "id", "query_end", "cand_end", "r", "direction", "change"]
            expected = pairs.filter(reaches(t)).select(columns).collect()
            found = match_firings(firings, prices, ["name"], p, h, history, "pos", ["id"], t).select(columns).collect()
            assert expected and sorted(map(str, found)) == sorted(map(str, expected))
            for r in expected:
                n, up, down = want.get((r["name"], r["id"], h, t), (0, 0, 0))
                want[r["name"], r["id"], h, t] = (n + 1, up + (r["direction"] == "up"), down + (r["direction"] == "down"))
    assert got == want


@pytest.mark.parametrize("job", [pattern_matches, firing_emit_flags, forecast_backtest, forecast_hit_rates, forecast_threshold_sweep, forecast_config_grid, forecast_float32_parity])
def test_jobs_shuffle_prices_and_not_patterns(spark, data_dir, job):
    plan = job(read_topic_table(spark, str(data_dir / "odd"), "tick_feed"))._jdf.queryExecution().analyzed().treeString()
    assert "_price" in plan and "qnorm" not in plan


@pytest.mark.parametrize("p,horizon,history", [(2, 1, 50), (5, 3, 300), (70, 4, 100)])
def test_pairs_from_single_prices_are_those_from_patterns(spark, p, horizon, history):
    rows = [(name, i, x) for name, xs in series().items() for i, x in enumerate(xs, start=1)]
    prices = spark.createDataFrame(rows, "name string, pos long, price double")
    # Two firings at each price: ticks without a usable price ask with the last prices before them.
    firings = prices.select("name", "pos", (F.col("pos") - history).alias("floor"), F.explode(F.array(F.col("pos"), -F.col("pos"))).alias("id"))
    patterns = subsequences(prices, ["name"], "pos", "price", p, horizon).withColumn("first_pos", F.col("pos") - (p - 1))
    expected = correlate(firings, patterns, ["name"], p, horizon, history, "first_pos", ["id"])
    got = correlate_series(firings, prices, ["name"], p, horizon, history, "pos", ["id"]).select(expected.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_pairs_are_scored_from_shuffled_prices(spark, data_dir):
    pairs = pattern_correlations(read_topic_table(spark, str(data_dir / "odd"), "tick_feed"))
    plan = spark._jvm.PythonSQLUtils.explainString(pairs._jdf.queryExecution(), "formatted")
    shuffled = [part for part in plan.split("\n\n") if ") Exchange\n" in part and "Input" in part]
    assert shuffled and not any(column in part for part in shuffled for column in ("x1#", "cd1#", "qd1#"))


def test_single_precision_finds_the_matches_of_double_precision():
    price = np.round(100 + np.cumsum(np.random.default_rng(4).normal(size=400)), 2)
    patterns = Patterns(price, 10)
    assert patterns.units.dtype == np.float32
    asks, n = np.arange(patterns.units.shape[1]), patterns.units.shape[1]
    r = np.array([patterns.score(np.full(n, i), asks) for i in asks])
    for t in np.sort(r[r > 0.69])[[0, 500, 5000]]:
        found = np.zeros((n, n), bool)
        for firing, candidate in patterns.matches(asks, np.zeros(n, np.int64), np.full(n, n), t):
            found[firing, candidate] = True
        assert (found == (r >= t)).all()


def test_series_are_made_of_four_columns_of_ticks(spark):
    # Payloads made up for this test: two ticks, one of them without a usable price, and two records that are no ticks.
    payloads = ['{"StockID":"A","price":"1.5"}', '{"StockID":"A","price":"x"}', '{"StockID":"","price":"2"}', "none"]
    raw = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(payloads)], "partition int, offset long, timestamp timestamp, value string")
    ticks = instrument_ticks(raw)
    assert ticks.columns == ["stock_id", "partition", "offset", "price"]
    assert sorted(map(tuple, ticks.collect()), key=lambda r: r[2]) == [("A", 0, 0, 1.5), ("A", 0, 1, None)]
