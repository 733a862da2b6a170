"""Token counts and alignment against the tokenizer libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shapecast.llm import alignment, token_counts
from shapecast.llm.hashtables import HashTable
from shapecast.llm.queries import token_alignment
from shapecast.llm.queries import token_counts as count_documents
from shapecast.llm.texts import text_slices

PARTS = [*"aZ09 .'!_\n\t  \r", "'s", "n't", "the ", " and", "é", "½", " ", "　", "漢", "́", "\x00", "\x1c", "\x85", "😀", "▁", "<s>", "<0x0A>", "<|endoftext|>"]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def odd_texts():
    """Made-up texts in which pieces of all kinds meet, with empty, repeated and very long ones."""
    draw = random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randrange(40))) for _ in range(3000)]
    return [*texts, None, "", " ", "a ", "a ", "x" * 30_000, "to be or not to be " * 20_000]


def aligned_by_hand(text, a, b):
    """The groups of a text as lists of (id, bytes) of either side; none if a side does not spell it."""
    if not text:
        return []
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}
    left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (left, right)):
        return []
    groups, n, m = [([], [])], 0, 0
    while left or right:
        if n <= m and left:
            groups[-1][0].append(left[0][0])
            n += len(left.pop(0)[1])
        else:
            groups[-1][1].append(right[0][0])
            m += len(right.pop(0)[1])
        if n == m and groups[-1][1]:
            groups.append(([], []))
    return groups[:-1]


def test_counts_equal_the_library(spark, folder):
    path = f"{folder}/byte_bpe_50k.json"
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_tokens", F.lit("replaced"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, path).collect()}
    library = Tokenizer.from_file(path)
    want = [(len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts]
    assert [got[i] for i in range(len(texts))] == want
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def test_counts_do_not_depend_on_the_tables(folder):
    """Neither an empty cache nor a table of half of the pieces changes a count."""
    with open(f"{folder}/byte_bpe_50k.json") as file:
        content = file.read()
    (texts,) = text_slices(pa.array(odd_texts()[:3000]))
    before = token_counts._token_counts(texts, content, HashTable())
    known = HashTable()
    _, hashes, lengths = token_counts._piece_lengths(texts, content, HashTable())
    some, first = np.unique(hashes, return_index=True)
    known.add(some[::2], lengths[first[::2]])
    token_counts._caches.clear()
    assert (token_counts._token_counts(texts, content, known) == before).all()


def test_groups_and_links_equal_those_by_hand(spark, folder, scratch):
    texts = odd_texts()
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    groups = [aligned_by_hand(t, a, b) for t in texts]
    assert sum(map(bool, groups)) > 1000
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    highest = defaultdict(int)
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    want = {}
    for i, g in enumerate(groups):
        spelled = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        links = [(counts[x[-1], y[-1]], highest[y[-1]]) for x, y in g]
        digest = hashlib.sha256(spelled.encode()).hexdigest() if g else ""
        want[i] = (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g), sum(n == m for n, m in links), sum(n for n, _ in links), digest)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = {r["doc_id"]: tuple(r[c] for c in names) for r in token_alignment(spark, str(scratch)).collect()}
    assert got == want


def test_empty_table_and_readable_groups(spark, folder):
    pair = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([("hello",), (None,)], "text string").withColumn("links", F.lit(1))
    rows = alignment.align_tokens(docs, *pair).collect()
    assert [r["groups"] for r in rows] == ["23748|6312,28709", ""]  # " hello" against " hell" and "o"
    assert alignment.rate_links(alignment.align_tokens(docs.limit(0), *pair), *pair).collect() == []


def test_documents_over_the_limit(spark, folder, scratch):
    spark.createDataFrame([(1, "a " * 256, "x"), (2, "a " * 257, "x"), (None, None, None)], "doc_id long, text string, n_bytes string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in count_documents(spark, str(scratch)).collect()}
    assert [(rows[k]["n_bytes"], rows[k]["over_limit"]) for k in (1, 2, None)] == [(512, False), (514, rows[2]["n_tokens"] > 512), (0, False)]
