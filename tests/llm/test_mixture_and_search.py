"""Source mixing against its targets, and top-k search against a full sort."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from shapecast.llm.mixture import capped_targets, mix_sources, route
from shapecast.llm.search import search, whole_vectors


def test_targets_are_met_and_reruns_agree(spark):
    rng = np.random.default_rng(3)
    rows = [(i, ["b"] if i % 3 else ["a"], int(rng.integers(0, 50))) for i in range(3000)] + [(-1, [None], 700), (None, ["c"], 0), (7, ["b"], 10), (7, ["b"], 10)]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    found = mix_sources(docs, "sources", "size").collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        source = r["sources"][0]
        assert 0 <= r["taken"] <= 2 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert r["source_size"] >= r["size"]
    assert len(found) == len(rows) and sizes[None] == 700 and targets[None] == 1400
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5), "sources", "size").collect()))
    assert mix_sources(docs.limit(0), "sources", "size").count() == 0


def test_left_over_words_are_shared_again():
    targets = capped_targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 210 * 1.5, 2)
    assert targets["a"] == 20 and abs(sum(targets.values()) - 315) < 1e-9 and targets["c"] <= 200


def test_flow_repeats_as_little_as_it_can():
    # The shared documents go to b, since a can meet its target alone.
    taken = route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100, "b": 110}, 2)
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}


def test_search_equals_a_full_sort(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(400, 12)).round(2)
    data[50] = data[51]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 10), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (None, [1.0] * 12), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = whole_vectors(frame, "vec_id", "embedding")
    found = defaultdict(list)
    for r in search(vectors, vectors.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = np.floor(256 * data.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 400, 50):
        scores = whole @ whole[q]
        want = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert found[q] == [(i, scores[i]) for i in want]
    assert len(found) == 8 and search(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_in_many_tiles_moves_narrow_rows(spark, monkeypatch):
    monkeypatch.setattr("shapecast.llm.search.QUERY_ROWS", 7)
    data = np.random.default_rng(6).integers(-256, 256, size=(300, 8))
    vectors = spark.createDataFrame([(i, [int(x) for x in v]) for i, v in enumerate(data)], "id long, vector array<long>")
    found = search(vectors, vectors.where("id % 5 = 0"), 3)
    # A row that packs many vectors would make Arrow batches, which are cut by rows, grow with the table.
    assert "binary" not in found._jdf.queryExecution().analyzed().treeString() and "shard" not in found._jdf.queryExecution().analyzed().treeString()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    for q in range(0, 300, 5):
        scores = data @ data[q]
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:3]
        assert [got[q, n] for n in (1, 2, 3)] == [(i, scores[i]) for i in want]
    assert len(got) == 180
