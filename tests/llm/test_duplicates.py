"""Duplicate removal, near copies and benchmark passages against brute force over small made-up corpora."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shapecast.llm.components import connected_components
from shapecast.llm.contamination import find_contamination
from shapecast.llm.exchange import exchange
from shapecast.llm.passages import remove_repeated_passages
from shapecast.llm.similarity import similar_groups
from shapecast.llm.suffixes import remove_repeated_strings, repeated_starts

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def corpus():
    """Texts with copies, edited copies, shared passages, a text that repeats itself, and odd rows."""
    rng = random.Random(4)

    def words(n):
        return [rng.choice(("alpha", "Beta", "gamma", "dé", "e", "zeta!")) + str(rng.randint(0, 60)) for _ in range(n)]

    texts = [words(rng.randint(0, 120)) for _ in range(60)]
    passage = words(40)
    for i in range(0, 60, 4):
        at = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:at] + passage + texts[i][at:]
    for i in range(20):
        copy = list(texts[i * 3])
        for _ in range(i % 4):
            if copy:
                copy[rng.randrange(len(copy))] = "edited"
        texts.append(copy)
    texts += [["again"] * 90, ["two", "words"], ["two", "words"], ["one"]]
    rows = [(i, rng.choice((" ", "\n", "  ")).join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(500, None), (501, ""), (502, " \t"), (503, "\0" * 250), (504, "é" * 300)]


def split(text):
    return (text or "").encode().split()


def test_passages_of_earlier_documents_go(spark, corpus):
    first = {}
    for key, text in sorted(corpus):
        w = split(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), key)
    want = {}
    for key, text in corpus:
        w = split(text)
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < key for k in range(13)}
        want[key] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    frame = spark.createDataFrame(corpus, SCHEMA)
    assert {r["doc_id"]: tuple(r)[1:] for r in remove_repeated_passages(frame).collect()} == want
    assert sum(w[1] > 0 for w in want.values()) > 20
    repeated = frame.union(frame.where("doc_id = 0")).union(spark.createDataFrame([(None, corpus[0][1])], SCHEMA))
    assert remove_repeated_passages(repeated).count() == len(corpus) + 2
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def test_rows_without_a_key_or_with_the_same_one_are_spread(spark):
    """They fill many parts, and passages still go by key."""
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(rng.choice((None, None, 5, 5, 3)), f"{passage} own{i}") for i in range(400)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert exchange(frame, "doc_id").docs.groupBy("part").count().agg({"count": "max"}).first()[0] < 80
    found = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_passages(frame).collect())
    assert found == sorted((key or 0, 0 if key == 3 else 20) for key, _ in rows)


@pytest.mark.parametrize("widest", [256, 1])
def test_strings_that_occur_again_go(spark, corpus, widest):
    data = {key: (text or "").encode() for key, text in corpus}
    counts = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    frame = spark.createDataFrame(corpus, SCHEMA)
    found = {r["doc_id"]: r for r in remove_repeated_strings(frame, widest=widest).collect()}
    for key, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if counts[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(d, gone, strict=True) if not g)
        assert (found[key]["n_bytes"], found[key]["n_removed"], bytes(found[key]["kept"])) == (len(d), sum(gone), kept)
        assert found[key]["n_spans"] == (b"\0" + bytes(gone)).count(b"\0\1")
    assert remove_repeated_strings(frame.limit(0)).count() == 0


@pytest.mark.parametrize("period", [100, 101, 102])
def test_a_line_that_repeats_in_one_text_goes(spark, period):
    rng = random.Random(period)
    line = "".join(rng.choice("abcdefgh") for _ in range(period - 1)) + "\n"
    row = remove_repeated_strings(spark.createDataFrame([(1, line * 4), (2, "other")], SCHEMA)).where("doc_id = 1").first()
    assert (row["n_bytes"], row["n_removed"]) == (4 * period, 4 * period)


def test_suffix_array_finds_all_repeats():
    rng = random.Random(1)
    for letters in (b"a", b"ab\0\xff", b"abc") * 10:
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(8, 60))) for _ in range(7)]
        texts.append(texts[0][3:] + texts[1])
        counts = Counter(t[i : i + 8] for t in texts for i in range(len(t) - 7))
        assert [r.tolist() for r in repeated_starts(texts, 8)] == [[counts[t[i : i + 8]] > 1 for i in range(len(t) - 7)] for t in texts]


def test_near_copies_form_groups(spark, corpus):
    lower = {key: [w.lower() for w in split(text)] for key, text in corpus}
    sets = {k: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for k, w in lower.items()}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and group[b] < group[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a], changed = group[b], True
    frame = spark.createDataFrame(corpus, SCHEMA)
    found = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in similar_groups(frame).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}
    assert len(set(group.values())) < len(group) - 8
    assert similar_groups(frame.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    names = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert len(names) == 43 and len(set(names.values())) == 2 and names[0] == names[40] != names[100]


def test_benchmark_passages_are_found(spark, corpus):
    long = next(text for _, text in sorted(corpus) if text and len(text.split()) > 60)
    items = [(1, " ".join(long.upper().split()[5:30])), (2, "TWO-words"), (10, "never seen words"), (3, None), (4, "..."), (5, "again again")]

    def words(text):
        spaced = "".join(c if c.isalnum() else " " for c in (text or ""))
        return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in spaced.split()]

    windows = [(i, w[s : s + 10]) for i, w in ((i, words(t)) for i, t in items) if w for s in range(max(1, len(w) - 9))]
    frame = spark.createDataFrame(corpus, SCHEMA)
    rows = {r["doc_id"]: r for r in find_contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for key, text in corpus:
        if text and "\0" in text:
            continue
        w = words(text)
        spans = [(i, s, s + len(x)) for i, x in windows for s in range(len(w) - len(x) + 1) if w[s : s + len(x)] == x]
        assert (rows[key]["n_words"], rows[key]["n_hit"]) == (len(w), len({p for _, a, b in spans for p in range(a, b)}))
        assert rows[key]["items"] == sorted({str(i) for i, _, _ in spans})
    assert sum(r["n_hit"] > 0 for r in rows.values()) > 3
    assert find_contamination(frame.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0
