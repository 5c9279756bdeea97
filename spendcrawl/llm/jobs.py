"""Corpus jobs over a data folder: each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl.llm import cutting, langid, lines, mixing, neardup, packing, quality, rules, textstats, topk, whitening
from spendcrawl.llm.archives import read_warc
from spendcrawl.llm.common import saved

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` parts a document is in, for holding out test rows."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in packed sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_path())


def patterned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, packed by patterns of lengths."""
    return cutting.pack_by_patterns(_documents(spark, folder), tokenizer_path(BYTE_TOKENIZER))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    model = langid.train_language_model(docs.where(~held_out))
    return langid.predict_languages(docs, model).withColumn("held_out", held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    stats = saved(textstats.text_stats(_documents(spark, folder)), "stats")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold("doc_id", 5) == 0
    model = quality.train_quality_model(stats, labels.where(~held_out))
    return quality.score_quality(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others that hold them too, and a digest of the rest."""
    return lines.drop_shared_lines(_documents(spark, folder)).select(
        "doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it.

    Cutoffs are proven per language.
    """
    stats = saved(textstats.text_stats(_documents(spark, folder), "lang").withColumnRenamed("lang", "stratum"), "stats")
    cutoffs = rules.fit_cutoffs(stats, spark.read.parquet(f"{folder}/labels.parquet"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rules.apply_rules(stats, cutoffs).select(*base, "base_failed", "kept")


def archived_pages(spark: SparkSession, path: str, page_id: Column) -> DataFrame:
    """What WARC files hold of each page; ``page_id`` finds the id in a record's ``http`` fields."""
    records = read_warc(spark, path).select(
        page_id.alias("page_id"),
        F.coalesce(F.octet_length("payload"), F.col("http")["content-length"]).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        "id",
        F.col("refers_to").alias("stored"),
    )
    records = saved(records, "records")
    stored = records.select(F.col("id").alias("stored"), F.col("page_id").alias("refers_to"))
    return records.drop("id").join(stored, "stored", "left").drop("stored")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return neardup.near_duplicates(_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by exact inner product."""
    vectors = topk.integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return topk.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    vectors = whitening.whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, by its source's target."""
    return mixing.mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")
