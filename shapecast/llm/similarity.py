"""Jaccard join of word n-gram sets with prefix trees.

N-grams are put in one order for the whole corpus, rarest first. Sets that reach the
similarity share one of their first n-grams, so only sets whose first n-grams occur
elsewhere go on. Sets connected by such n-grams form a family. A family's sets are
stored in a prefix tree; a set walks the tree once, shares the overlap counted on
common paths, and leaves a branch when too little of it remains to reach the
similarity. Large families are cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.llm.components import connected_components
from shapecast.llm.exchange import answers_for, exchange, from_planes, hashes_in, questions, resolve, slices
from shapecast.llm.texts import mix, prefix_sums, runs_within, span_hashes, words_of
from shapecast.plans.staging import materialize

BLOCK = 32


def _sets(docs: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct n-gram; a text of fewer words than ``size`` has one, its whole word sequence."""
    rows, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for texts in slices(docs):
        words = words_of(texts, lower=True)
        sums = prefix_sums(words.hashes)
        at = runs_within(words.bounds, size)
        counts = np.diff(words.bounds)
        short = np.flatnonzero((counts > 0) & (counts < size))
        row = np.concatenate((np.searchsorted(words.bounds, at, "right") - 1, short))
        gram = np.concatenate((span_hashes(sums, at, at + size), span_hashes(sums, words.bounds[short], words.bounds[short + 1])))
        order = np.lexsort((gram, row))
        row, gram = row[order], gram[order]
        new = np.append(True, (row[1:] != row[:-1]) | (gram[1:] != gram[:-1]))[: len(row)]
        rows.append(row[new] + texts.first)
        grams.append(gram[new])
    return np.concatenate(rows), np.concatenate(grams)


def _frequencies(rows: list[dict]) -> list[np.ndarray]:
    """For each n-gram, a step on a logarithmic scale of how many sets have it; 0 means one."""
    grams = np.concatenate([hashes_in(r) for r in rows])
    counts = np.concatenate([from_planes(r["extra"], np.uint32) for r in rows])
    _, index = np.unique(grams, return_inverse=True)
    steps = np.ceil(6 * np.log2(np.bincount(index, counts)))[index]
    return np.split(np.minimum(steps, 255), np.cumsum([r["size"] for r in rows])[:-1])


def least_overlap(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The smallest intersection with which sets of sizes a and b reach ``percent`` of their union."""
    return -(-percent * (a + b) // (100 + percent))


class PrefixTree:
    """Sorted sets of ranks in a tree whose edges hold the ranks that a run of sets shares."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        ordered, sizes = [sets[i] for i in self.order], sizes[self.order]
        self.levels = []
        level = [(0, 0, len(sets), 0)]
        while level:
            nodes, below, ranks = [], [], []
            for parent, low, high, depth in level:
                first, last = ordered[low], ordered[high - 1]
                reach = min(len(first), len(last))
                differ = np.flatnonzero(first[depth:reach] != last[depth:reach])
                end = depth + int(differ[0]) if len(differ) else reach
                ranks.append(first[depth:end])
                longest = max(len(s) for s in ordered[low:high]) - end
                start = low
                while start < high and len(ordered[start]) == end:
                    start += 1
                nodes.append((parent, low, start, end - depth, longest, sizes[low:high].min()))
                while start < high:
                    token, stop = ordered[start][end], start + 1
                    while stop < high and ordered[stop][end] == token:
                        stop += 1
                    below.append((len(nodes) - 1, start, stop, end))
                    start = stop
            self.levels.append((*np.array(nodes, np.int64).T, np.concatenate(ranks)))
            level = below

    def matches(self, known: np.ndarray, size: int, percent: int) -> Iterator[tuple[int, int]]:
        """(set, overlap) for the stored sets that may reach the similarity; ``known`` marks the ranks of the set that asks."""
        overlaps = np.zeros(1, np.int64)
        for parent, low, high, length, longest, smallest, ranks in self.levels:
            alive = np.flatnonzero(overlaps[parent] >= 0)
            counted = np.full(len(parent), -1)
            if not len(alive):
                return
            starts = (np.cumsum(length) - length)[alive]
            spans = length[alive]
            at = np.repeat(starts - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            sums = np.append(0, np.cumsum(known[ranks[at]]))
            ends = np.cumsum(spans)
            found = overlaps[parent[alive]] + sums[ends] - sums[ends - spans]
            enough = found + longest[alive] >= least_overlap(size, smallest[alive], percent)
            counted[alive[enough]] = found[enough]
            for node in np.flatnonzero((counted >= 0) & (high > low)).tolist():
                for i in range(low[node], high[node]):
                    yield self.order[i], int(counted[node])
            overlaps = counted


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int, asking: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect all sets which links between ``asking`` sets and any others connect."""
    ranks = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = [np.sort(s) for s in np.split(ranks, np.cumsum([len(s) for s in sets])[:-1])]
    tree, parent, out = PrefixTree(sets, sizes), list(range(len(sets))), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    known = np.zeros(int(ranks.max()) + 1, bool)
    for i in np.flatnonzero(asking).tolist():
        known[sets[i]] = True
        for j, overlap in tree.matches(known, int(sizes[i]), percent):
            if i != j and overlap >= least_overlap(int(sizes[i]), int(sizes[j]), percent) and root(i) != root(j):
                parent[root(i)] = root(j)
                out.append((i, j))
        known[sets[i]] = False
    return out


def similar_groups(docs: DataFrame, key: str = "doc_id", size: int = 3, percent: int = 90) -> DataFrame:
    """(key, n_shingles, component) of each document: its set's size and the smallest key that links lead to.

    Two documents link when their sets of distinct ``size``-word n-grams share at least ``percent``
    percent of their union. Words are separated by ASCII white space, with A-Z lower-cased. A null or
    empty text has an empty set, which links with nothing. A document with a null key links like any
    other and never names a component, unless all keys in it are null.
    """
    shared = exchange(docs, key)
    buckets = shared.buckets

    def ask_grams(docs: pa.Table, _: None) -> Iterator[dict]:
        grams, counts = np.unique(_sets(docs, size)[1], return_counts=True)
        yield questions(docs.column("part")[0].as_py(), 0, grams, buckets, counts.astype(np.uint32))

    def describe(docs: pa.Table, answers: pa.Table) -> Iterator[dict]:
        if not len(docs):
            return
        rows, grams = _sets(docs, size)
        steps = answers_for(answers, 0)[np.searchsorted(np.unique(grams), grams)]
        order = np.lexsort((grams, steps, rows))
        grams, steps = grams[order], steps[order]
        bounds = np.searchsorted(rows, np.arange(len(docs) + 1))
        names = np.append(np.uint64(0), np.cumsum(mix(grams), dtype=np.uint64))
        names = mix(names[bounds[1:]] - names[bounds[:-1]]).view(np.int64)
        counts = np.diff(bounds)
        prefixes, tokens = [], []
        for a, n in zip(bounds[:-1].tolist(), counts.tolist(), strict=True):
            first = n - least_overlap(n, -(-percent * n // 100), percent) + 1 if n else 0
            prefix = grams[a : a + first][steps[a : a + first] > 0]
            prefixes.append(prefix.view(np.int64).tolist())
            tokens.append(grams[a : a + n][steps[a : a + n] > 0].tobytes() if len(prefix) else None)
        yield {key: docs.column("key").to_pylist(), "n_shingles": counts, "name": names, "prefix": prefixes, "tokens": tokens}

    asked = resolve(shared.ask(ask_grams), _frequencies)
    described = materialize(shared.finish(describe, f"`{key}` long, n_shingles long, name long, prefix array<bigint>, tokens binary", asked))

    sets = described.where(F.size("prefix") > 0).dropDuplicates(["name"])
    firsts = sets.select("name", F.explode("prefix").alias("gram"))
    heads = firsts.groupBy("gram").agg(F.min("name").alias("head"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(firsts.join(heads, "gram").select(F.col("head").alias("a"), F.col("name").alias("b")))
    blocks = families.groupBy("component").agg(F.count("*").alias("n"))
    blocks = blocks.select("component", F.ceil(F.col("n") / F.greatest(F.lit(float(BLOCK)), F.sqrt("n"))).cast("int").alias("blocks"))
    placed = families.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(F.col("node").alias("name"), "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(group: pa.Table) -> pa.Table:
        names, own = group.column("name").to_numpy(), group.column("own").to_numpy()
        members = [np.frombuffer(t, np.uint64) for t in group.column("tokens").to_pylist()]
        pairs = link_sets(members, group.column("n_shingles").to_numpy(), percent, own == group.column("i")[0].as_py())
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.table({"a": names[found[:, 0]], "b": names[found[:, 1]]})

    links = placed.join(sets.select("name", "n_shingles", "tokens"), "name").groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("name"), F.col("component").alias("joined"))
    named = described.select(key, "n_shingles", "name").join(groups, "name", "left").withColumn("joined", F.when(F.col("n_shingles") > 0, F.coalesce("joined", "name")))
    smallest = named.where("joined is not null").groupBy("joined").agg(F.min(key).alias("component"))
    return named.join(smallest, "joined", "left").select(key, "n_shingles", F.coalesce("component", key).alias("component"))
