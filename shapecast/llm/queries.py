"""Named training-data jobs over a folder of stored tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shapecast.llm.alignment import align_tokens, rate_links
from shapecast.llm.contamination import find_contamination
from shapecast.llm.filters import audit_filters, later_copies, measure_texts
from shapecast.llm.language import identify_languages
from shapecast.llm.mixture import mix_sources
from shapecast.llm.models import fold, labelled_texts, score_texts
from shapecast.llm.passages import remove_repeated_passages
from shapecast.llm.quality import score_quality
from shapecast.llm.search import search, whole_vectors
from shapecast.llm.similarity import similar_groups
from shapecast.llm.suffixes import remove_repeated_strings
from shapecast.llm.texts import read_documents, word_counts
from shapecast.llm.token_counts import count_tokens
from shapecast.llm.toxicity import score_toxicity
from shapecast.plans.staging import materialize


def _labelled(spark: SparkSession, tables_dir: str, label: str, learned: Column) -> DataFrame:
    """Texts of a bounded number of documents with a non-null label, among those that meet ``learned``."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(learned)
    return labelled_texts(read_documents(spark, tables_dir), labels, "doc_id", label)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    labelled = _labelled(spark, tables_dir, "toxic", fold(F.col("doc_id"), 5) != 0)
    return score_toxicity(docs, labelled).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_documents(spark, tables_dir).select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "text")
    labelled = read_documents(spark, tables_dir).where(fold(F.col("doc_id"), 3) != 1)
    return identify_languages(docs, labelled)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    docs = read_documents(spark, tables_dir).select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "text")
    labelled = _labelled(spark, tables_dir, "quality", fold(F.col("doc_id"), 4) != 2)
    return score_quality(docs, labelled).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return search(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of one and a half times the corpus, its sources weighing 3, 1, 2 in turn."""
    docs = read_documents(spark, tables_dir).select("doc_id", F.array("source").alias("sources"), "text")
    docs = score_texts(docs, lambda texts: {"size": word_counts(texts)}, "size long").select("doc_id", "size", "sources")
    return mix_sources(docs, "sources", "size").drop("sources")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items these are."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_contamination(read_documents(spark, tables_dir).select("doc_id", "text"), items)
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the thirteen-word passages that an earlier document has too."""
    found = remove_repeated_passages(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once in the corpus."""
    found = remove_repeated_strings(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, named by its smallest id."""
    return similar_groups(read_documents(spark, tables_dir)).withColumnRenamed("component", "component_id")


def token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which documents have over 512 tokens."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    counts = count_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order, and how many good and toxic documents that costs.

    A removes texts of under 200 words, B those with less than half as many distinct words as words, C those with over 2 % capitals,
    D those with a symbol, E those that a document with a smaller id has too. A document with several labels of a kind counts as 1 if one of them is.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    measured = measure_texts(docs.withColumn("same", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))))
    fails = [F.col("words") < 200, 100 * F.col("distinct_words") < 50 * F.col("words"), 100 * F.col("capitals") > 2 * F.col("points"), F.col("symbols") > 0]
    bits = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    rows = measured.withColumn("fail", bits).groupBy("doc_id", "part", "same", "fail").agg(F.count("*").alias("n"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
    labels = labels.agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c) for c in ("quality", "toxic")])
    rows = later_copies(rows.join(labels, "doc_id", "left").fillna(False, ["quality", "toxic"]), "same", "doc_id", "n")
    counted = [F.when(F.col(c), F.col("n")).otherwise(0).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    return audit_filters(rows.select("part", (F.col("fail") + F.col("copied").cast("int") * 16).alias("fail"), "n", *counted), "ABCDE")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pair = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    aligned = align_tokens(read_documents(spark, tables_dir).select("doc_id", "text"), *pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links"))
    return rate_links(aligned, *pair)
