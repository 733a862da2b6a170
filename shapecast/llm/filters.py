"""How filters for texts interact: what each one removes, alone and after others, in every order.

``measure_texts`` takes one pass over the bytes of each text with a finite-state transducer given by a
table: the state says whether a word is open, and each byte yields events (a word opens or closes, a
capital, a symbol, a code point). The words that it closes go into a hash table in which equal hashes
are verified byte by byte, which counts the distinct ones. ``audit_filters`` needs only how many
documents fail each combination of filters, so documents are summed up before they are shuffled.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapecast.llm.models import score_texts
from shapecast.llm.texts import BYTE_VALUES, Texts, mix, prefix_sums, span_hashes

OUTSIDE, INSIDE = 0, 1
OPENS, CLOSES, CAPITAL, SYMBOL, POINT = 1, 2, 4, 8, 16
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"


def _transducer() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and the events for each (state before, byte)."""
    after, events = np.full(256, INSIDE, np.uint8), np.zeros((2, 256), np.uint8)
    after[list(SPACES)] = OUTSIDE
    events[OUTSIDE, after == INSIDE] |= OPENS
    events[INSIDE, after == OUTSIDE] |= CLOSES
    events[:, ord("A") : ord("Z") + 1] |= CAPITAL
    events[:, list(SYMBOLS)] |= SYMBOL
    events[:, :0x80] |= POINT
    events[:, 0xC0:] |= POINT
    return after, events.ravel()


_AFTER, _EVENTS = _transducer()


def _same_bytes(raw: bytes, eights: np.ndarray, starts: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words a[i] and b[i] are equal, compared eight bytes at a time and very long ones as a whole."""
    same = lengths[a] == lengths[b]
    for at in range(0, 32, 8):
        left = np.flatnonzero(same & (lengths[a] > at))
        if not len(left):
            return same
        x, y = eights[starts[a[left]] + at], eights[starts[b[left]] + at]
        beyond = (np.maximum(8 - (lengths[a[left]] - at), 0) * 8).astype(np.uint64)
        same[left] = ((x ^ y) << beyond) == 0
    for i in np.flatnonzero(same & (lengths[a] > 32)).tolist():
        p, q, n = int(starts[a[i]]), int(starts[b[i]]), int(lengths[a[i]])
        same[i] = raw[p : p + n] == raw[q : q + n]
    return same


def _first_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks one occurrence of each distinct word of each text."""
    raw = data.tobytes() + bytes(40)
    eights = np.ndarray(len(data) + 32, "<u8", buffer=raw, strides=(1,))
    hashes = mix(span_hashes(prefix_sums(BYTE_VALUES[data]), starts, ends) + owner.astype(np.uint64))
    slots = np.full(1 << int(2 * len(starts) + 1).bit_length(), -1, np.int64)
    lengths, first = ends - starts, np.zeros(len(starts), bool)
    left, step = np.arange(len(starts)), 0
    while len(left):
        at = (hashes[left] + np.uint64(step)) & np.uint64(len(slots) - 1)
        free = slots[at] < 0
        slots[at[free]] = left[free]
        held = slots[at]
        first[left[held == left]] = True
        found = held == left
        check = np.flatnonzero(~found & (hashes[held] == hashes[left]) & (owner[held] == owner[left]))
        found[check] = _same_bytes(raw, eights, starts, lengths, held[check], left[check])
        left, step = left[~found], step + 1
    return first


def _measures(texts: Texts) -> dict[str, np.ndarray]:
    data, bounds = texts.data, texts.bounds
    state = _AFTER[data]
    before = np.append(OUTSIDE, state)[:-1].astype(np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    before[bounds[filled]] = OUTSIDE
    events = _EVENTS[before * 256 + data]
    closes = np.append(events & CLOSES, 0).astype(bool)
    last = bounds[filled + 1]
    closes[last[state[last - 1] == INSIDE]] = True
    starts, ends = np.flatnonzero(events & OPENS), np.flatnonzero(closes)
    owner = np.searchsorted(bounds, starts, "right") - 1

    def per_text(event: int) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum((events & event) != 0))[bounds])

    distinct = np.bincount(owner[_first_words(data, starts, ends, owner)], minlength=len(texts))
    return {"words": np.bincount(owner, minlength=len(texts)), "distinct_words": distinct, "capitals": per_text(CAPITAL), "symbols": per_text(SYMBOL), "points": per_text(POINT)}


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` column replaced by whole numbers: ``words``, ``distinct_words``, ``capitals`` (A-Z), ``symbols`` (``#$%&*|``) and code ``points``.

    Words are runs of characters other than space and tab to carriage return; case counts. A null text counts as empty.
    """
    return score_texts(docs, _measures, "words long, distinct_words long, capitals long, symbols long, points long")


def later_copies(rows: DataFrame, same: str, key: str, count: str) -> DataFrame:
    """Split rows that stand for ``count`` documents each by ``copied``: whether another document with an equal ``same`` has a smaller ``key``.

    The documents of a row are alike in all columns but ``key``. They are summed up before the shuffle, so a text with
    very many copies costs a task few rows. A missing key is larger than any other; documents with equal keys are no copies of each other.
    """
    alike = [c for c in rows.columns if c not in (key, count)]
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"))
    sums = rows.groupBy(*alike).agg(F.sum(count).alias("n"), F.min(place).alias("first"), F.min_by(count, place).alias("n_first"))
    earliest = F.min("first").over(Window.partitionBy(same))
    sums = sums.withColumn("kept", F.when(F.col("first") == earliest, F.col("n_first")).otherwise(0))
    parts = F.array(F.struct(F.lit(False).alias("copied"), F.col("kept").alias(count)), F.struct(F.lit(True).alias("copied"), (F.col("n") - F.col("kept")).alias(count)))
    return sums.select(*alike, F.inline(parts)).where(F.col(count) > 0)


def _steps(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, the filter of this step, the filters before it) of every order; filters are bits."""
    found = []
    for order in permutations(range(len(names))):
        done = 0
        for step, i in enumerate(order, 1):
            found.append(("".join(names[j] for j in order), step, 1 << i, done))
            done |= 1 << i
    return found


def audit_filters(rows: DataFrame, names: str) -> DataFrame:
    """What each filter does at its place in every order of the filters, for each ``part``.

    ``rows`` stand for ``n`` documents each: their ``part``, the filters that they ``fail`` (bit i for the
    filter names[i]) and how many are ``good`` and ``toxic``. With five filters there are 120 orders of five steps.
    Returned numbers of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (its filter would remove them,
    had none before done so), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, what its filter removes over all orders. A part without documents has no rows.
    """
    sums = rows.groupBy("part", "fail").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    kinds = "array<struct<filter_order:string,step:int,own:int,before:int>>"
    steps = F.from_json(F.lit("[" + ",".join(f'{{"filter_order":"{o}","step":{s},"own":{f},"before":{b}}}' for o, s, f, b in _steps(names)) + "]"), kinds)
    each = sums.select("*", F.inline(steps))
    own = F.col("fail").bitwiseAND(F.col("own")) != 0
    earlier = F.col("fail").bitwiseAND(F.col("before")) != 0
    orders = len(_steps(names)) // len(names)
    shares = F.element_at(F.array(*[F.lit(orders // k) for k in range(1, len(names) + 1)]), F.greatest(F.lit(1), F.bit_count("fail")))

    def total(condition: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return each.groupBy("part", "filter_order", "step").agg(
        total(~own & ~earlier).alias("kept"), total(own & ~earlier).alias("removed"), total(own & earlier).alias("redundant"),
        total(F.col("fail") == F.col("own")).alias("unique_fails"), total(own & ~earlier, "good").alias("good_lost"),
        total(own & ~earlier, "toxic").alias("toxic_lost"), total(own, F.col("n") * shares).alias("shapley"),
    )
