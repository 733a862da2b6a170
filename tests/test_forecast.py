from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from shapecast.plans import forecast as fc
from shapecast.sources.topics import TOPIC_SCHEMA, read_topic_table


def topic_rows(spark, payloads, partition=0):
    """Kafka-shaped rows for the payloads, in offset order."""
    rows = [
        (None, None if p is None else p.encode("utf-8"), "ticks-in", partition, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def ticks(stock, prices):
    return [json.dumps({"StockID": stock, "price": p}) for p in prices]


def summaries(df):
    return {(r["partition"], r["offset"]): (r["stock_id"], r["n_matches"], r["pct_up"], r["pct_down"], r["avg_up"], r["avg_down"]) for r in df.collect()}


def close(a, b):
    assert a.keys() == b.keys(), (sorted(set(a) ^ set(b))[:10], len(a), len(b))
    for k in a:
        x, y = a[k], b[k]
        assert x[0] == y[0] and x[1] == y[1], (k, x, y)
        for u, v in zip(x[2:], y[2:]):
            assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (k, x, y)


@pytest.mark.parametrize(
    "history,p,h,t,expected",
    [
        ([1, 2, 3, 4], 3, 1, 0.7, None),
        ([1, 2, 3, 4, 5], 3, 1, 0.7, (1, 100.0, 0.0, 100 / 3, 0.0)),
        ([1, 2, 3, 4, 5, 6], 3, 1, 0.7, (2, 100.0, 0.0, 29.166666666666668, 0.0)),
        ([6, 5, 4, 3, 2, 1], 3, 1, 0.7, (2, 0.0, 100.0, 0.0, 29.166666666666668)),
        ([1, 2, 3, 4, 5, 6], 3, 2, 0.7, (1, 100.0, 0.0, 200 / 3, 0.0)),
        ([5, 5, 5, 5, 5, 5], 3, 1, 0.7, None),
        ([5, 5, 5, 5, 5, 5], 3, 1, 0.0, (2, 0.0, 0.0, 0.0, 0.0)),
        ([1, 2, 4, 2, 3, 3, 1, 2], 2, 1, 0.7, (3, 100 / 3, 100 / 3, 100.0, 50.0)),
        ([1, 2, 3, 2, 1], 3, 1, 0.7, None),
        ([2, 1, 0, 3, 2, 1], 3, 1, 0.7, (1, 100.0, 0.0, 0.0, 0.0)),
    ],
)
def test_kernel_cases(spark, history, p, h, t, expected):
    raw = topic_rows(spark, ticks("A", [str(v) for v in history]))
    cfg = fc.ForecastConfig(history=len(history), step=len(history), pattern=p, horizon=h, threshold=t)
    got = summaries(fc.forecast_ticks(raw, cfg))
    if expected is None:
        assert got == {}
    else:
        assert list(got) == [(0, len(history) - 1)]
        row = got[(0, len(history) - 1)]
        assert row[1] == expected[0]
        for u, v in zip(row[2:], expected[1:]):
            assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12)


def test_eviction_step_and_empty_slots(spark):
    raw = topic_rows(spark, ticks("A", [str(v) for v in range(1, 9)]))
    got = summaries(fc.forecast_ticks(raw, fc.ForecastConfig(history=5, step=1, pattern=3, horizon=1)))
    assert {k[1] + 1: (v[1], round(v[4], 4)) for k, v in got.items()} == {5: (1, 33.3333), 6: (1, 25.0), 7: (1, 20.0), 8: (1, 16.6667)}
    got = summaries(fc.forecast_ticks(raw, fc.ForecastConfig(history=5, step=2, pattern=3, horizon=1)))
    assert {k[1] + 1: (v[1], round(v[4], 4)) for k, v in got.items()} == {6: (1, 25.0), 8: (1, 16.6667)}
    raw = topic_rows(spark, ticks("A", ["1", "2", "3", "4", "5", "", "6"]))
    got = summaries(fc.forecast_ticks(raw, fc.ForecastConfig(history=6, step=1, pattern=3, horizon=1)))
    assert {k[1] + 1: (v[1], round(v[4], 4)) for k, v in got.items()} == {5: (1, 33.3333), 6: (1, 33.3333), 7: (1, 25.0)}


def test_scaling_prices_changes_nothing(spark):
    prices = [1.0, 1.5, 1.2, 1.8, 1.1, 2.0, 1.4, 1.9, 1.3, 2.2, 1.0, 1.7]
    cfg = fc.ForecastConfig(history=20, step=1, pattern=3, horizon=2)
    one = summaries(fc.forecast_ticks(topic_rows(spark, ticks("A", [str(p) for p in prices])), cfg))
    two = summaries(fc.forecast_ticks(topic_rows(spark, ticks("A", [str(p * 4) for p in prices])), cfg))
    close(one, two)


def test_invalid_parameters_are_rejected():
    for bad in [dict(history=0), dict(step=0), dict(pattern=1), dict(horizon=0), dict(threshold=1.5), dict(threshold=-0.1)]:
        with pytest.raises(ValueError):
            fc.ForecastConfig(**bad)


def _records(path):
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    return [(r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in t]


def test_config_grid_equals_separate_runs(spark, data_dir):
    raw = read_topic_table(spark, str(data_dir / "sf0.001"), "tick_feed")
    grid = {(r["stock_id"], r["p"], r["h"]): r for r in fc.forecast_config_grid(raw, (5, 10), (1, 5), 200, 0.7).collect()}
    for p in (5, 10):
        for h in (1, 5):
            one = fc.forecast_ticks(raw, fc.ForecastConfig(history=200, pattern=p, horizon=h))
            per = {r["stock_id"]: r for r in one.groupBy("stock_id").agg({"n_matches": "sum", "pct_up": "avg", "*": "count"}).collect()}
            for (sid, gp, gh), row in grid.items():
                if (gp, gh) != (p, h):
                    continue
                if sid in per:
                    assert row["n_forecasts"] == per[sid]["count(1)"]
                    assert row["total_matches"] == per[sid]["sum(n_matches)"]
                    assert math.isclose(row["mean_pct_up"], per[sid]["avg(pct_up)"], rel_tol=1e-9)
                else:
                    assert row["n_forecasts"] == 0 and row["mean_pct_up"] is None


@pytest.mark.parametrize("pattern,threshold", [(2, 0.9), (6, 0.95), (6, 1.0)])
def test_high_thresholds_lose_no_match(spark, pattern, threshold):
    # Made-up prices: waves, a flat stretch, exact repeats, and values whose squares vanish or overflow.
    waves = [100 + 5 * math.sin(i / 3) + (i * i) % 7 / 10 for i in range(150)]
    prices = waves + [7.0] * 12 + waves[:40] + [x * 1e-170 for x in waves[:30]] + [x * 1e160 for x in waves[:30]] + [x * 1e-158 for x in waves[:30]]
    raw = topic_rows(spark, ticks("A", [repr(x) for x in prices]))
    cfg = fc.ForecastConfig(history=250, pattern=pattern, horizon=2, threshold=threshold)
    scored = {(r["offset"], r["cand_end"]): r["r"] for r in fc.pattern_correlations(raw, cfg).collect()}
    want = {k: r for k, r in scored.items() if r >= threshold}
    found = [((r["offset"], r["cand_end"]), r["r"]) for r in fc.pattern_matches(raw, cfg).collect()]
    assert len(found) == len(want) and dict(found) == want and want


def test_high_thresholds_score_fewer_pairs(spark, data_dir):
    raw = read_topic_table(spark, str(data_dir / "sf0.001"), "tick_feed")
    cfg = fc.ForecastConfig(history=200, threshold=0.95)
    assert fc.live_pairs(raw, cfg, cfg.threshold).count() < fc.live_pairs(raw, cfg).count() / 2
