"""Turn stored documents into packed training sequences, stage by stage.

Each stage reads what the stage before it kept. All but the last return the
columns of ``documents``; the last returns token ids with their places in the
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planloom.llm import jobs, language, mixing, near_copies, packing, secrets
from planloom.session import Scratch
from planloom.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents go whose text has no letters or is in no learned language."""
    found = language.identify(docs, language.learn(docs.where(~language.held_out())))
    rejected = found.where("NOT accepted AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies stays."""
    return near_copies.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts are replaced; every document stays."""
    return secrets.mask_texts(docs, secrets.fit_tagger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are mixed to their target weights; documents of small sources are repeated."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of at most 4096."""
    return packing.pack(packing.token_pieces(docs, jobs.default_tokenizer()))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing each stage's result for the next."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, folder), name.replace(" ", "-"))
    return scratch.finish(STAGES[-1][1](spark, docs, folder))
