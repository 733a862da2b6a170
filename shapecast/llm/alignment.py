"""Which tokens of two tokenizers cover the same bytes of a text.

Per slice of a batch, ``pandas.merge_asof`` finds, by document, the token of the other side that covers
each token's start. The union of both directions holds every overlap. Where an overlap's two tokens
end together, a group ends: the tokens of both sides since the last such place spell the same bytes.

Two tokens that end together agree in all bytes of the shorter one, so the linked pairs that can
occur follow from both vocabularies alone. They are numbered, and counts of them have a fixed bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.llm.hashtables import HashTable
from shapecast.llm.models import score_texts
from shapecast.llm.texts import Texts
from shapecast.llm.tokens import ByteTokenizer, PieceTokenizer, byte_tokenizer, piece_hashes, piece_tokenizer, pieces_at, read_file

CACHED = 1 << 18
"""Pieces that a worker process keeps for each tokenizer before it starts anew."""


ALIGNED = 1 << 18
"""Text bytes that a task aligns at a time."""

RATED = 250
"""Documents whose links are looked up at a time."""


class TokenCache:
    """Tokens of pieces of text; a piece is encoded when it is first met."""

    def __init__(self, tokenizer: ByteTokenizer | PieceTokenizer):
        self.tokenizer = tokenizer
        self.spelling = tokenizer.token_bytes()
        self.widths = np.array([len(b) for b in self.spelling], np.int32)
        self._clear()

    def _clear(self) -> None:
        self.table = HashTable()
        self.tokens, self.n_tokens = np.zeros(1 << 16, np.int32), 0
        self.firsts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        encoded = self.tokenizer.encode(pieces)
        # A piece that its tokens do not spell gets size -1.
        exact = [b"".join(map(self.spelling.__getitem__, ids)) == p for ids, p in zip(encoded, pieces, strict=True)]
        sizes = np.array([len(ids) if e else -1 for ids, e in zip(encoded, exact, strict=True)], np.int32)
        tokens = np.array([i for ids, e in zip(encoded, exact, strict=True) if e for i in ids], np.int32)
        self.table.add(hashes, np.arange(len(self.sizes), len(self.sizes) + len(hashes), dtype=np.int32))
        self.firsts = np.append(self.firsts, self.n_tokens + np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0))
        self.sizes = np.append(self.sizes, sizes)
        if self.n_tokens + len(tokens) > len(self.tokens):
            self.tokens = np.append(self.tokens[: self.n_tokens], np.zeros(self.n_tokens + 2 * len(tokens), np.int32))
        self.tokens[self.n_tokens : self.n_tokens + len(tokens)] = tokens
        self.n_tokens += len(tokens)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, each token's text, and which texts the tokens spell exactly."""
        if len(self.sizes) > CACHED:
            self._clear()
        starts = self.tokenizer.starts(texts)
        hashes = piece_hashes(texts, starts)
        entries = self.table.get(hashes)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            self._learn(new, pieces_at(texts, starts, missing[first]))
            entries[missing] = self.table.get(hashes[missing])
        sizes = self.sizes[entries]
        owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.bounds)))
        spelled = np.ones(len(texts), bool)
        spelled[owner[sizes < 0]] = False
        sizes = np.maximum(sizes, 0)
        ends = np.cumsum(sizes)
        places = np.repeat(self.firsts[entries] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.tokens[places], np.repeat(owner, sizes), spelled


@lru_cache(maxsize=4)
def _cache(content: str | bytes) -> TokenCache:
    return TokenCache(byte_tokenizer(content, True) if isinstance(content, str) else piece_tokenizer(content))


def linkable_pairs(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Sorted codes (left id << 32 | right id) of all pairs of tokens of which one ends with the other."""
    found = set()
    for one, other, code in ((left, right, lambda a, b: a << 32 | b), (right, left, lambda a, b: b << 32 | a)):
        ids = defaultdict(list)
        for i, token in enumerate(other):
            ids[token].append(i)
        for i, token in enumerate(one):
            found.update(code(i, j) for at in range(len(token)) for j in ids.get(token[at:], ()))
    return np.array(sorted(found), np.int64)


@lru_cache(maxsize=2)
def _pairs(left: str, right: bytes) -> np.ndarray:
    return linkable_pairs(_cache(left).spelling, _cache(right).spelling)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (text, start; sorted by start, covering the same bytes) whose byte ranges overlap, in order."""
    found = []
    for one, other in ((a, b), (b, a)):
        covering = pd.DataFrame({"text": other["text"], "start": other["start"], "covers": np.arange(len(other)), "since": other["start"]})
        found.append(pd.merge_asof(one[["text", "start"]], covering, on="start", by="text"))
    over_a, over_b = found
    # Tokens that start together were found from both sides.
    new = np.flatnonzero(over_b["since"].to_numpy() != over_b["start"].to_numpy())
    codes = np.append(np.arange(len(a)) << 32 | over_a["covers"].to_numpy(), over_b["covers"].to_numpy()[new] << 32 | new)
    codes.sort(kind="stable")
    return codes >> 32, codes & 0xFFFFFFFF


@lru_cache(maxsize=2)
def _decimals(count: int) -> np.ndarray:
    """Digits of the numbers below ``count``, filled up with zero bytes."""
    width = len(str(count))
    return np.array([str(i) for i in range(count)], f"S{width}").view(np.uint8).reshape(count, width)


def _spell(ids: np.ndarray, after: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids, each followed by the character in ``after`` (0 for none), as bytes; and where each id's part ends."""
    digits = _decimals(count)
    shown = np.empty((len(ids), digits.shape[1] + 1), np.uint8)
    shown[:, :-1], shown[:, -1] = digits[ids], after
    used = shown != 0
    return shown[used], np.cumsum(used.sum(axis=1))


def _align(texts: Texts, left: str, right: bytes) -> dict[str, np.ndarray | list]:
    """``texts`` begin with a space each; those of one byte are empty."""
    sides, spelled = [], np.diff(texts.bounds) > 1
    for content in (left, right):
        ids, owner, exact = _cache(content).encode(texts)
        sides.append((ids, owner, _cache(content).widths))
        spelled &= exact
    tables = []
    for ids, owner, widths in sides:
        ids, owner = ids[spelled[owner]], owner[spelled[owner]]
        sizes = widths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        tables.append(pd.DataFrame({"text": owner, "start": ends - sizes, "end": ends, "id": ids}))
    a, b = tables
    in_a, in_b = overlaps(a, b)
    together = a["end"].to_numpy()[in_a] == b["end"].to_numpy()[in_b]
    last_a, last_b = in_a[together], in_b[together]
    ids_a, ids_b, owner = a["id"].to_numpy(), b["id"].to_numpy(), a["text"].to_numpy()[last_a]

    # Both sides' tokens in one row: those of side a of a group, then those of side b.
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    at_a = np.arange(len(a)) + np.repeat(np.cumsum(size_b) - size_b, size_a)
    at_b = np.arange(len(b)) + np.repeat(np.cumsum(size_a), size_b)
    ids, after = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = ids_a, ids_b
    after[at_a[last_a]] = ord("|")
    after[at_b[last_b]] = ord(";")
    final = np.flatnonzero(np.diff(owner, append=-1))
    after[at_b[last_b[final]]] = 0
    shown, ends = _spell(ids, after, max(len(w) for _, _, w in sides))
    n = [np.bincount(x, minlength=len(texts)) for x in (a["text"], b["text"], owner)]
    text_ends = np.zeros(len(texts), np.int64)
    text_ends[owner[final]] = ends[at_b[last_b[final]]]
    text_ends = np.maximum.accumulate(text_ends)
    raw, text_starts = shown.tobytes(), np.append(0, text_ends[:-1])
    links = np.searchsorted(_pairs(left, right), ids_a[last_a].astype(np.int64) << 32 | ids_b[last_b]).astype(np.int32)
    return {
        "n_a": n[0], "n_b": n[1], "n_groups": n[2],
        "groups": [raw[i:j].decode() for i, j in zip(text_starts.tolist(), text_ends.tolist(), strict=True)],
        "links": np.split(links, np.cumsum(n[2])[:-1]),
    }


def align_tokens(docs: DataFrame, left: str, right: str) -> DataFrame:
    """``docs`` with its ``text`` column replaced by how the tokens of two tokenizers line up.

    ``left`` is the path of a byte-level tokenizer's JSON file, ``right`` that of a sentencepiece model, which
    puts a space before a text; the left side gets that space too. New columns: tokens of either side
    (``n_a``, ``n_b``), ``n_groups``, the ``groups`` as text such as ``5,7|9;2|3,4`` and, for each group,
    the pair of tokens that end it in ``links``, numbered as in ``link_tokens``. Special tokens' strings are plain text.
    Null and empty texts, and texts that either side's tokens do not spell exactly, have no tokens.
    """
    a, b = read_file(left).decode(), read_file(right)
    spaced = docs.withColumn("text", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))))
    return score_texts(spaced, lambda texts: _align(texts, a, b), "n_a long, n_b long, n_groups long, groups string, links array<int>", ALIGNED)


def link_tokens(left: str, right: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the left and the right side of each numbered link."""
    codes = _pairs(read_file(left).decode(), read_file(right))
    return codes >> 32, codes & 0xFFFFFFFF


def rate_links(aligned: DataFrame, left: str, right: str) -> DataFrame:
    """``aligned`` (read twice) with ``links`` replaced by what the whole table says of them.

    A pair's count is how many links hold it. ``n_best`` counts the links whose pair is the most frequent one of its right token,
    ties included, and ``count_sum`` adds up the counts. The table of counts that is broadcast has a row for each pair that occurs; no more can than the
    vocabularies allow, however large the corpus.
    """
    tokens = link_tokens(left, right)[1]
    counts = np.zeros(len(tokens), np.int64)
    found = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas()
    counts[found["link"].to_numpy(np.int64)] = found["count"].to_numpy(np.int64)
    highest = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, tokens, counts)
    table = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[tokens]))
    kept = [c for c in aligned.columns if c not in ("links", "n_best", "count_sum")]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept] + ["n_best long", "count_sum long"])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = table.value
        for whole in batches:
            for at in range(0, whole.num_rows, RATED):
                batch = whole.slice(at, RATED)
                links = batch.column("links")
                ends = np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
                ids = links.flatten().to_numpy()
                sums = [np.diff(np.append(0, np.cumsum(x[ids], dtype=np.int64))[ends]) for x in (best, counts)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    return aligned.select(*kept, "links").mapInArrow(rate, schema)
