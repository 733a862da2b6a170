"""Scores of texts: held-out accuracy on the stored tables and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shapecast.llm import language, quality, toxicity
from shapecast.llm.models import labelled_texts
from shapecast.llm.queries import language_labels, quality_scores, toxicity_scores

ODD = [(1, None), (2, ""), (3, "12 !?"), (4, "word " * 40_000), (None, "plain words"), (5, "plain words"), (5, "plain words")]


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    high, low = scores[labels == 1], scores[labels == 0]
    return float(((high[:, None] > low).mean() + (high[:, None] >= low).mean()) / 2)


@pytest.mark.parametrize(("query", "label", "least"), [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.97)])
def test_held_out_scores_follow_the_labels(spark, data_dir, query, label, least):
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet")).select("doc_id", label)
    rows = query(spark, str(data_dir / "sf0.1")).where("held_out").join(labels, "doc_id").toPandas()
    assert area_under_curve(rows["score"].to_numpy(), rows[label].to_numpy()) > least
    assert (rows["predicted"] == rows[label]).mean() > 0.95


def test_held_out_languages_are_found(spark, data_dir):
    truth = spark.read.parquet(str(data_dir / "sf0.1" / "documents.parquet")).select("doc_id", "lang")
    rows = language_labels(spark, str(data_dir / "sf0.1")).where("held_out").join(truth, "doc_id")
    assert rows.where(F.col("lang") == F.col("lang_pred")).count() > 0.99 * rows.count()


def test_odd_texts_have_defined_scores(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    # Made up for the test: labelled chat-like lines.
    lines = [(f"you are a rotten scoundrel {i}", 1, 0, "en") for i in range(30)] + [(f"wir gehen heute nach hause {i}", 0, 1, "de") for i in range(30)]
    labelled = spark.createDataFrame(lines, "text string, toxic int, quality int, lang string")
    found = language.identify_languages(docs, labelled).collect()
    assert [r["lang_pred"] for r in found[:3]] == ["und"] * 3 and len(found) == len(ODD)
    for score in (toxicity.score_toxicity, quality.score_quality):
        rows = score(docs, labelled).collect()
        assert len(rows) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
        assert not score(docs.limit(0), labelled).collect()
        assert len(score(docs, labelled.limit(0)).collect()) == len(ODD)
    kept = language.keep_known_languages(docs.union(labelled.select(F.lit(9).cast("long"), "text")).withColumn("lang", F.lit("x")), labelled)
    assert kept.columns == ["doc_id", "text", "lang"] and kept.where("doc_id = 9").count() == 60


def test_more_languages_than_bits_in_a_word_are_told_apart(spark):
    # Made up for the test: 130 languages of one long word each.
    words = {f"l{i:03}": "".join(chr(97 + (i * k + k * k) % 26) for k in range(1, 25)) + chr(97 + i // 26) * 5 for i in range(130)}
    rows = [(name, f"{word} {word}") for name, word in words.items() for _ in range(3)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = language.identify_languages(docs, docs).collect()
    assert len(found) == 390 and all(r["lang"] == r["lang_pred"] for r in found)


def test_labelled_texts_are_bounded_and_whole_below_the_bound(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "concat('text ', id) as text", "'x' as quality")
    labels = spark.range(2000).selectExpr("id as doc_id", "cast(id < 40 as int) as quality")
    odd = spark.createDataFrame([(None, 1), (5, None), (3, 1), (99999, 1)], "doc_id long, quality int")
    found = labelled_texts(docs, labels.union(odd), "doc_id", "quality", 100).collect()
    assert sorted(r["doc_id"] for r in found if r["quality"] == 1) == list(range(40))
    assert 50 < sum(r["quality"] == 0 for r in found) < 150
    assert all(r["text"] == f"text {r['doc_id']}" for r in found)
    assert labelled_texts(docs, labels.limit(0), "doc_id", "quality").count() == 0
