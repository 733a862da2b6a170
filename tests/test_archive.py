"""Jobs over the whole archive against plain loops: conversations, companions and typical shapes."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from shapecast.plans import catalogue, companions, messages
from shapecast.plans.forecast import ForecastConfig
from shapecast.sources.topics import read_topic_table
from tests.test_windows_messages import topic


def test_conversations_equal_loops(spark, data_dir):
    sent = messages.ingest_messages(read_topic_table(spark, str(data_dir / "sf0.001"), "message_feed"))
    first = {}
    for r in sent.collect():
        if None not in (r["sender"], r["recipient"], r["sent_at"]):
            key = (r["sender"], r["recipient"], r["sent_at"], r["message"])
            first[key] = min(first.get(key, (99, 0)), (r["partition"], r["offset"]))
    talks = defaultdict(list)
    for (sender, recipient, at, text), place in first.items():
        talks[tuple(sorted((sender, recipient), key=str.encode))].append((at, place, sender, text))
    want = {(*people, i, r[2], r[0], r[3]) for people, rows in talks.items() for i, r in enumerate(sorted(rows, key=lambda r: r[:2]), 1)}
    again = messages.conversations(sent.unionByName(sent.selectExpr("partition + 50 as partition", "offset", "sender", "recipient", "sent_at", "message")))
    assert want and {tuple(r) for r in again.collect()} == want


def companions_by_hand(ticks, least):
    closes = defaultdict(dict)
    for sid, price, ts, part, off in ticks:
        if price is not None and ts:
            hour = ts.replace(minute=0, second=0, microsecond=0)
            closes[sid][hour] = max(closes[sid].get(hour, (dt.datetime.min,)), (ts, part, off, price))
    hours = sorted({h for found in closes.values() for h in found})
    moves = {}
    for sid, found in closes.items():
        row, last = [], None
        for hour in hours:
            row.append(found[hour][3] - last if hour in found and last is not None else 0.0)
            last = found[hour][3] if hour in found else last
        if np.count_nonzero(row) >= least:
            moves[sid] = row
    r = np.corrcoef(list(moves.values()))
    names, want = list(moves), {}
    for i, sid in enumerate(names):
        near = sorted((-round(r[i][j], 9), other.encode(), other) for j, other in enumerate(names) if j != i)[:5]
        want |= {(sid, k): (other, -x) for k, (x, _, other) in enumerate(near, 1)}
    return want


def test_too_few_prices_give_an_empty_catalogue(spark):
    raw = topic(spark, [(0, i, '{"StockID":"A","price":"5"}', None) for i in range(12)])
    assert catalogue.learn_shapes(raw, 3, ForecastConfig()).collect() == []


def test_catalogue_finds_rare_shapes_and_stores_no_row_per_pattern(spark, monkeypatch):
    # Made-up prices: one instrument hardly ever moves, and then in one of two ways.
    prices = [5.0] * 3000
    prices[1000:1004] = [5, 6, 7, 8]
    prices[2000:2004] = [8, 7, 6, 5]
    raw, stored = topic(spark, [(0, i, f'{{"StockID":"A","price":"{x}"}}', None) for i, x in enumerate(prices)]), []
    keep = catalogue.materialize
    monkeypatch.setattr(catalogue, "materialize", lambda df: stored.append(keep(df)) or stored[-1])
    monkeypatch.setattr(catalogue, "FIRST_GUESSES", 10)
    pats = np.array([prices[i : i + 4] for i in range(2997) if len(set(prices[i : i + 4])) > 1])
    rows = catalogue.learn_shapes(raw, 3, ForecastConfig(pattern=4, horizon=1)).collect()
    assert sum(r["n_members"] for r in rows) == len(pats) and len(rows) > 1
    assert stored[0].count() == 1
