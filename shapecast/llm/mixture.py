"""Mixing overlapping sources to target weights with a minimum-cost flow.

Documents are summed by membership pattern (the set of sources they belong to).
Word capacity then flows from patterns to source quotas: a pattern's words cost
nothing the first time they are taken and more with every repeat, so the flow
repeats as little as it can. Within a pattern, documents are taken in seeded order
until its flow is used up; the last one is taken in part.
"""

from __future__ import annotations

import itertools
from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
MOST_PATTERNS = 100_000


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and what is left over is shared again."""
    out, left, free = {}, float(total), dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if unit * w > most * sizes[s]]
        if not full:
            return out | {s: unit * w for s, w in free.items()}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
            del free[s]
    return out


def min_cost_flow(edges: list[tuple], source: object, sink: object) -> dict[tuple, int]:
    """Flow per (from, to, cost) edge that sends the most at the least cost. ``edges``: (from, to, capacity, cost)."""
    ends, room, cost, out = [], [], [], {}
    for a, b, capacity, price in edges:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out.setdefault(x, []).append(len(ends))
            ends.append(y)
            room.append(r)
            cost.append(c)
    while True:
        best, via, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in out.get(node, ()):
                if room[e] > 0 and best[node] + cost[e] < best.get(ends[e], float("inf")):
                    best[ends[e]], via[ends[e]] = best[node] + cost[e], e
                    queue.append(ends[e])
        if sink not in via:
            break
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        sent = min(room[e] for e in path)
        for e in path:
            room[e] -= sent
            room[e ^ 1] += sent
    return {(a, b, price): room[2 * i + 1] for i, (a, b, _, price) in enumerate(edges)}


def route(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern, repeats counted, to meet the sources' targets."""
    edges = [("start", ("pattern", p), size, k * k) for p, size in patterns.items() for k in range(repeats)]
    edges += [(("pattern", p), ("source", s), repeats * size, 0) for p, size in patterns.items() for s in p]
    edges += [(("source", s), "end", round(t), 0) for s, t in targets.items()]
    flow = min_cost_flow(edges, "start", "end")
    return {p: sum(flow["start", ("pattern", p), k * k] for k in range(repeats)) for p in patterns}


def mix_sources(docs: DataFrame, sources: str, size: str, weights: tuple = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 1) -> DataFrame:
    """Add ``source_size`` and ``target`` (of the first source) and ``taken`` (words the mix takes) to ``docs``.

    ``sources`` names an array column of source names, null included; sources in code
    point order, null last, get ``weights`` in turn. The mix holds ``share`` times all words;
    no source's target and no document exceeds ``repeats`` times its size. Only sums per
    distinct pattern reach the driver, and more than ``MOST_PATTERNS`` of them are an error.
    Columns of ``docs`` under the new names are replaced. Repeated rows are documents of their own; rows alike in every column may trade places.
    """
    totals = docs.groupBy(sources).agg(F.sum(size).alias("n")).limit(MOST_PATTERNS + 1).collect()
    if len(totals) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} distinct patterns of sources")
    patterns = {tuple(r[0]): int(r[1] or 0) for r in totals}
    names = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in patterns.items() if s in p) for s in names}
    turn = dict(zip(names, itertools.cycle(weights), strict=False))
    targets = capped_targets(sizes, turn, share * sum(patterns.values()), repeats)
    taken = route(patterns, targets, repeats)
    kind = dict(docs.dtypes)[sources]
    plan = docs.sparkSession.createDataFrame(
        [(list(p), sizes[p[0]] if p else 0, float(targets[p[0]]) if p else 0.0, taken[p], n) for p, n in patterns.items()],
        f"pattern {kind}, source_size long, target double, flow long, pattern_size long",
    ).withColumn("pattern", F.to_json(F.struct("pattern")))

    columns = [F.col(f"`{c}`") for c in docs.columns]
    pattern, draw = F.to_json(F.struct(F.col(sources).alias("pattern"))), F.xxhash64(F.lit(seed), *columns)
    drawn = docs.select(F.struct(*columns).alias("row"), pattern.alias("pattern"), F.col(size).alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(BUCKETS)).alias("bucket"))
    order = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("pattern", "bucket").agg(F.sum("size").alias("n"))
    sums = sums.select("pattern", "bucket", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    inside = Window.partitionBy("pattern", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    placed = drawn.join(sums, ["pattern", "bucket"]).join(F.broadcast(plan), "pattern")
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    rounds = [F.greatest(F.lit(0), F.least(F.col("size"), F.col("flow") - k * F.col("pattern_size") - F.col("start"))) for k in range(repeats)]
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("source_size", "target", "taken")]
    return placed.withColumn("start", start).select(*kept, "source_size", "target", sum(rounds[1:], rounds[0]).cast("long").alias("taken"))
