from __future__ import annotations

import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from shapecast.plans.forecast import ForecastConfig
from shapecast.sources.topics import read_table


def _close(got, want):
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[0] == w[0], (k, g, w)
        for u, v in zip(g[1:], w[1:]):
            assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (k, g, w)


def test_blocks_hold_what_follows_them(spark):
    from shapecast.operators.sequence import list_blocks

    rows = spark.createDataFrame([("a", i, float(i)) for i in range(1, 12)] + [("b", 1, 7.0)], "g string, pos long, v double")
    got = {(r["g"], r["_blk"]): r["values"] for r in list_blocks(rows, ["g"], "pos", "v", 5, 3).collect()}
    assert got == {("a", 0): [1, 2, 3, 4, 5, 6, 7, 8], ("a", 1): [6, 7, 8, 9, 10, 11], ("a", 2): [11], ("b", 0): [7]}


def test_numbers_go_on_from_earlier_rows(spark):
    from shapecast.operators.sequence import number_rows

    rows = spark.createDataFrame([("a", i, i % 3 > 0) for i in range(10)] + [("b", 4, True)], "g string, at long, odd boolean")
    earlier = spark.createDataFrame([("a", 100, 50), ("c", 1, 1)], "g string, n long, n_odd long")
    found = number_rows(rows, ["g"], ["at"], [F.floor(rows["at"] / 4)], "n", {"n_odd": rows["odd"]}, earlier, "later")
    got = {(r["g"], r["at"]): (r["n"], r["n_odd"], r["later"]) for r in found.collect()}
    odd = [sum(j % 3 > 0 for j in range(i + 1)) for i in range(10)]
    assert got == {("a", i): (101 + i, 50 + odd[i], 9 - i) for i in range(10)} | {("b", 4): (1, 1, 0)}
