from __future__ import annotations

import pyarrow.parquet as pq

from shapecast.plans import forecast as fc
from shapecast.sources.topics import read_topic_table


def _records(path):
    t = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    return [(r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace")) for r in t]


def test_threshold_sweep_never_rises(spark, data_dir):
    raw = read_topic_table(spark, str(data_dir / "odd"), "tick_feed")
    rows = fc.forecast_threshold_sweep(raw, (0.5, 0.7, 0.9, 0.95), fc.ForecastConfig(history=200)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["stock_id"], []).append((r["threshold"], r["n_forecasts"], r["total_matches"]))
    for sid, vals in by_id.items():
        vals.sort()
        assert [v[0] for v in vals] == [0.5, 0.7, 0.9, 0.95]
        for (_, f1, m1), (_, f2, m2) in zip(vals, vals[1:]):
            assert f2 <= f1 and m2 <= m1
    at_07 = {r["stock_id"]: (r["n_forecasts"], r["total_matches"]) for r in rows if r["threshold"] == 0.7}
    one = fc.forecast_ticks(raw, fc.ForecastConfig(history=200)).groupBy("stock_id").agg({"*": "count", "n_matches": "sum"}).collect()
    for r in one:
        assert at_07[r["stock_id"]] == (r["count(1)"], r["sum(n_matches)"])
