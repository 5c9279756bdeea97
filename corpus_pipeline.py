"""Prepare a folder's documents for training, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns what it keeps; it is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl.llm import langid, lines, mixing, neardup, packing
from spendcrawl.llm.common import saved
from spendcrawl.llm.jobs import tokenizer_path

# Texts that fit no learned language: mixtures of several, or none at all.
LEAST_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the labelled languages.

    Null and empty texts have no letters and go. Repeated rows stay or go together.
    """
    found = langid.predict_languages(docs, langid.train_language_model(docs))
    unknown = (F.col("lang_pred") == langid.UNKNOWN) | (F.col("score") < LEAST_SCORE)
    # Written first, so that Spark broadcasts the list while it is small and texts stay where they lie.
    rejected = saved(found.where(unknown).select("doc_id").distinct(), "unknown-languages")
    return docs.join(rejected, "doc_id", "left_anti").select(*(docs[f"`{c}`"] for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents hold out of all but one of them.

    Every row stays, with ``n_chars`` counted anew where its text changed; null texts stay null.
    """
    rows = lines.drop_shared_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    changed = F.col("n_dropped") > 0
    return rows.select(
        *(F.when(changed, new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return neardup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its share of the mix asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language id", keep_known_languages),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns where each piece of each document lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
