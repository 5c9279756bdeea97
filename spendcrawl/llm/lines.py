"""Drop lines that many documents share, keeping each in one document.

Lines are compared by key: ASCII white space stripped at both ends, A-Z lower-cased. A
key of at least ``min_chars`` code points that is found in at least ``min_docs``
documents loses its lines everywhere but in the document with the largest id.

Texts stay where they are until the end: only a pair of 64-bit hashes per line is
grouped, and each document then drops its own lines by their hashes.

Defined results: a null or empty text is one empty line; rows that repeat a ``doc_id``
count as one document and are treated alike; a row without ``doc_id`` neither counts nor
loses lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcrawl.llm.common import saved

MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: Column) -> Column:
    """What lines are compared by."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def _digest(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def _grouped(digests: Column) -> Column:
    """Digests dealt by hash into about the root of their number of groups.

    A line is then looked up in one small group, so that a document with very many lines
    to drop doesn't compare each of its lines with all of them.
    """
    groups = F.ceil(F.sqrt(F.size(digests))).cast("int")
    return F.transform(
        F.sequence(F.lit(0), groups - 1), lambda n: F.filter(digests, lambda d: F.pmod(d["a"], groups) == n)
    )


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, drop``: the digests of the lines that each document has to drop, see ``_grouped``."""
    keys = (
        docs.where("doc_id is not null")
        .select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", line_key(F.col("line")).alias("key"))
    )
    lines = saved(
        keys.where(F.char_length("key") >= min_chars).select("doc_id", _digest(F.col("key")).alias("line")),
        "lines",
    )
    shared = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("line", "keeper")
    )
    drops = lines.join(shared, "line").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_set("line").alias("drop"))
    return drops.select("doc_id", _grouped(F.col("drop")).alias("drop"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """The documents with all their columns in ``doc``, and what became of their lines.

    Returns ``doc, text, n_lines, n_dropped``; ``text`` holds the lines that stay.
    """
    drops = shared_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "of")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("whole"))
    lines = F.split("whole", "\n")
    digested = F.transform(lines, lambda line: F.struct(line.alias("line"), _digest(line_key(line)).alias("digest")))
    stays = F.filter(
        digested,
        lambda x: ~F.array_contains(F.get("drop", F.pmod(x["digest"]["a"], F.size("drop")).cast("int")), x["digest"]),
    )["line"]
    return (
        rows.join(drops, F.col("doc.doc_id") == F.col("of"), "left")
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("stays", F.when(F.col("drop").isNotNull(), stays))
        .select(
            "doc",
            F.when(F.col("stays").isNull(), F.col("whole")).otherwise(F.array_join("stays", "\n")).alias("text"),
            "n_lines",
            F.when(F.col("stays").isNull(), F.lit(0))
            .otherwise(F.col("n_lines") - F.size("stays"))
            .cast("long")
            .alias("n_dropped"),
        )
    )
