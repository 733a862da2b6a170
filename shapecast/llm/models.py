"""Helpers for operators that fit a small model on a bounded sample of labelled rows and score every text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapecast.llm.texts import SLICE_BYTES, Texts, text_slices


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row: crc32 of its key as text, modulo ``folds``; a null key counts as an empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def draw(rows: DataFrame, label: str, by: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all of a label that has fewer, chosen by a hash of column ``by``.

    The chosen share of a label follows from its count, so the number of rows is bounded
    whatever the size of the table, and reruns choose the same rows.
    """
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    return rows.where(F.pmod(F.xxhash64(by, F.lit(17)), F.lit(1 << 30)) / float(1 << 30) < share[F.col(label)])


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, label: str, most: int = 5000) -> DataFrame:
    """(key, text, label) of the documents of about ``most`` keys of each label.

    The keys are chosen before any text is read, so their number is bounded, they can be sent to
    every task and the texts stay where they are. Null keys and labels take no part; a label given
    twice to one key counts once.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label).distinct()
    return docs.select(key, "text").join(F.broadcast(draw(known, label, key, most)), key)


def bounded_sample(rows: DataFrame, label: str, most: int) -> list[tuple[bytes, object]]:
    """Up to about ``most`` (text, label) rows of each label, chosen by a hash of the text; a text counts once for a label, however many copies it has."""
    rows = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select("text", F.col(label).alias("label"))
    found = [(r["text"].encode(), r["label"]) for r in draw(rows, "label", "text", most).toLocalIterator()]
    return sorted(found, key=lambda r: (str(r[1]), r[0]))


def score_texts(rows: DataFrame, scorer: Callable[[Texts], dict[str, np.ndarray | list]], fields: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Replace the ``text`` column by the columns that ``scorer`` returns for each slice of texts.

    ``fields`` names them as DDL, e.g. ``"score double"``. Columns of ``rows`` with these names are replaced.
    """
    added = [f.split()[0] for f in fields.split(",")]
    kept = [c for c in rows.columns if c not in ("text", *added)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept] + [fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text"), slice_bytes):
                part = batch.slice(texts.first, len(texts))
                found = scorer(texts)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *(pa.array(found[c]) for c in added)], names=[*kept, *added])

    return rows.select(*kept, "text").mapInArrow(run, schema)
