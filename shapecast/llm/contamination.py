"""Benchmark decontamination as a prefix-filtered set join.

An item's windows are runs of ten words (a shorter item is one window). A window occurs
in a document only if all its shingles do, so its rarest shingle is prefix enough: the
join looks up one shingle per window, then checks that the window would lie inside the
document, then compares its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.llm.models import score_texts
from shapecast.llm.texts import ALPHANUMERIC, LOWER, byte_class, prefix_sums, runs_within, span_hashes, text_slices, word_counts, words_of
from shapecast.plans.staging import materialize

WINDOW = 10
SHINGLE = 3
MEMBERS = ALPHANUMERIC | byte_class(bytes(range(65, 91)))
FILTER_BITS = 23


def _strings(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def item_windows(items: DataFrame, key: str) -> DataFrame:
    """(item, words, shingles): each window's words and the hashes of its shingles in order."""
    kind = dict(items.dtypes)[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("item")
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, MEMBERS, lower=True)
                spelled = _strings(LOWER[texts.data].tobytes(), words.starts, words.ends)
                sums = prefix_sums(words.hashes)
                found = {"item": [], "words": [], "shingles": []}
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                    for start in range(a, max(b - WINDOW + 1, a + (b > a))):
                        end = min(start + WINDOW, b)
                        at = np.arange(start, max(end - SHINGLE + 1, start + 1))
                        found["item"].append(keys[texts.first + i].as_py())
                        found["words"].append(spelled[start:end])
                        found["shingles"].append(span_hashes(sums, at, np.minimum(at + SHINGLE, end)).view(np.int64).tolist())
                yield pa.RecordBatch.from_pydict(found, schema=pa.schema([("item", keys.type), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]))

    return items.select(F.col(key).alias("item"), "text").mapInArrow(run, f"item {kind}, words array<string>, shingles array<bigint>")


def membership_bits(hashes: DataFrame) -> np.ndarray:
    """A filter of fixed size (a bit for each of 2**23 hash prefixes) over a column ``shingle``; false hits only cost time."""
    slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = hashes.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in words.collect():
        out[r["at"]] = r["bits"]
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _occurrences(words, sums: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the shingles of one to three words that the filter holds."""
    starts, hashes = [], []
    for n in range(1, SHINGLE + 1):
        at = runs_within(words.bounds, n)
        found = span_hashes(sums, at, at + n)
        held = bits[(found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        starts.append(at[held])
        hashes.append(found[held])
    return np.concatenate(starts), np.concatenate(hashes).view(np.int64)


def count_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often shingles occur in the documents: all of ``wanted`` that occur, and a few others."""
    bits = membership_bits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, MEMBERS, lower=True)
                found, n = np.unique(_occurrences(words, prefix_sums(words.hashes), bits)[1], return_counts=True)
                yield pa.RecordBatch.from_pydict({"shingle": found, "n": n})

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def find_candidates(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(row, at, total, left, near, shingle): where wanted shingles occur, with the words around that a window could cover."""
    bits = membership_bits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, MEMBERS, lower=True)
                at, hashes = _occurrences(words, prefix_sums(words.hashes), bits)
                owner = np.searchsorted(words.bounds, at, "right") - 1
                low, high = np.maximum(words.bounds[owner], at - WINDOW + 1), np.minimum(words.bounds[owner + 1], at + WINDOW)
                raw = LOWER[texts.data].tobytes()
                near = [_strings(raw, words.starts[a:b], words.ends[a:b]) for a, b in zip(low, high, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(owner + texts.first)), *map(pa.array, (at - words.bounds[owner], np.diff(words.bounds)[owner], at - low)), pa.array(near, pa.list_(pa.string())), pa.array(hashes)],
                    names=["row", "at", "total", "left", "near", "shingle"],
                )

    return docs.select("row", "text").mapInArrow(run, "row long, at long, total long, left long, near array<string>, shingle long")


def find_contamination(docs: DataFrame, items: DataFrame, item_key: str = "item_id") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` (array of the items with an occurring window, as sorted strings) to ``docs``.

    Words are runs of digits, letters a-z of either case and non-ASCII characters. A word inside
    any occurrence of a window is hit. Null and empty texts have no words, and a
    null ``items`` text has no window; repeated rows each get the same result. Columns of ``docs`` under the new names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = docs.withColumn(row, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    windows = item_windows(items, item_key)
    shingles = windows.select(F.explode("shingles").alias("shingle"))
    counts = count_shingles(docs, shingles)
    listed = windows.select("item", "words", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    rarest = listed.groupBy("item", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("first"))
    rarest = materialize(rarest.where("first.n > 0").select("item", "words", "first.shingle", "first.offset"))
    found = find_candidates(rows.select(F.col(row).alias("row"), "text"), rarest).join(rarest, "shingle")
    start, length = F.col("at") - F.col("offset"), F.size("words")
    inside = (start >= 0) & (start + length <= F.col("total")) & (F.col("left") >= F.col("offset"))
    same = F.slice("near", (F.col("left") - F.col("offset") + 1).cast("int"), length) == F.col("words")
    hits = found.where(inside).where(same).select("row", "item", start.alias("start"), (start + length).alias("end"))
    by_row = hits.groupBy("row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"),
    )
    counted = score_texts(rows, lambda texts: {"n_words": word_counts(texts, MEMBERS)}, "n_words long").join(by_row.withColumnRenamed("row", row), row, "left")
    return counted.drop(row).fillna({"n_hit": 0}).withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
