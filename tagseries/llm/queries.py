"""Each operator over a folder of Parquet tables (``documents``, ``labels``,
``embeddings``), with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagseries.llm import (
    backoff_scores,
    exact_documents,
    languages,
    mixing,
    near_documents,
    near_vectors,
    quality_votes,
    repeated_passages,
    toxic_spans,
    whitening,
)


def _share(parts: int) -> Column:
    """Which of ``parts`` equal shares a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_documents.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text; the latest of each stays."""
    return exact_documents.exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = languages.fit_languages(docs.where(_share(4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_share(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity and toxic words, learned from two thirds of the
    labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = toxic_spans.fit_spans(docs, labels.where(_share(3) != 1))
    found = toxic_spans.score_spans(docs, model)
    return found.select("doc_id", F.coalesce(_share(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted", "spans")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors.near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document without its passages of 35 words that occur twice."""
    found = repeated_passages.remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log-probability under a model of nine tenths of them."""
    return backoff_scores.score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), _share(10) != 0)


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_topic(docs: DataFrame) -> DataFrame:
    """``docs`` with ``topic``: what kind of text a document is."""
    text = F.coalesce("text", F.lit(""))
    kind = F.when(text.contains(" | "), "table").when(text.contains("http"), "web").when(F.length(text) < 500, "note").when(F.length(text) < 5000, "article")
    return docs.withColumn("topic", kind.otherwise("book"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` mixed so that small sources, languages and topics gain weight
    while three quarters of all words stay."""
    own = with_topic(docs)
    powers = {"source": 0.7, "lang": 0.8, "topic": 0.9}
    cells = mixing.word_cells(own, list(powers))
    return mixing.mix_sources(own, {c: mixing.tempered_targets(cells, c, p) for c, p in powers.items()}, share=0.75, cells=cells)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's chance in the mix, and whether it is drawn."""
    found = mixed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "source", "lang", "topic", "probability", "repeats", "kept")


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's measures, and whether it is good enough to keep."""
    found = quality_votes.judge_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's coordinates on the four leading components."""
    return whitening.whiten_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
