"""Ready-to-run jobs: each reads ``<folder>/<table>.parquet`` whole and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planloom.llm import (
    exact_copies, language, mixing, near_copies, near_vectors, packing, passages, quality, secrets, toxicity, warc)
from planloom.session import Scratch
from planloom.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return what each record holds."""
    scratch = Scratch(spark, "archive")
    path = scratch.new_path("warc")
    warc.write_pages(_table(spark, folder, "pages"), path)
    warc.register(spark)
    return scratch.finish(warc.page_records(spark.read.format("warc").load(path)))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.98 or more within a label."""
    return near_vectors.near_vector_groups(_table(spark, folder, "embeddings"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs, language.learn(docs.where(~language.held_out())))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "bits", "accepted")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-copies of every document, and the one that stays."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    docs = _table(spark, folder, "documents")
    return secrets.scan_texts(docs, secrets.fit_tagger(docs))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's tokens in packed training sequences, with checksums for the ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer or default_tokenizer(), with_ids=False)
    return packing.pack(pieces)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = _table(spark, folder, "documents")
    return quality.rate_documents(docs, quality.fit_lines(docs, _table(spark, folder, "labels")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of those that are not held out."""
    docs = _table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, folder, "labels").where(~language.held_out()))
    scores = toxicity.score_texts(docs, lexicon)
    return scores.select("doc_id", language.held_out().alias("held_out"), F.col("score"), "predicted")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with the target weights takes."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))
