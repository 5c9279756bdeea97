"""Job postings seen on cards: one row per posting id, kept current by merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.storage import cut_lineage, saved

POSTING_COLUMNS = [
    "id", "title", "company", "location", "url", "first_seen", "last_seen", "sightings",
]


def with_posting_id(cards: DataFrame) -> DataFrame:
    """Card rows that carry a posting id (neither NULL nor empty)."""
    return cards.where(F.col("id").isNotNull() & (F.col("id") != ""))


def _sighting() -> F.Column:
    # Latest sighting first: greatest fetch time, then capture, then smallest card position.
    return F.struct(
        F.col("fetched_at"),
        F.col("capture_id"),
        (-F.col("card_pos")).alias("neg_pos"),
        F.col("title"),
        F.col("company"),
        F.col("location"),
        F.col("url"),
    )


def summarize_postings(cards: DataFrame) -> DataFrame:
    """Partial posting state per id: latest sighting, first and last seen, sightings.

    ``cards`` holds ``capture_id, fetched_at, card_pos`` and the card fields.
    Every aggregate is associative, so partial states of any split of the cards
    combine into the state of the whole (see ``combine_postings``).
    """
    return (
        with_posting_id(cards)
        .groupBy("id")
        .agg(
            F.max(_sighting()).alias("latest"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("sightings"),
        )
    )


def combine_postings(states: DataFrame) -> DataFrame:
    """Combine partial posting states that share an id."""
    return states.groupBy("id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").cast("long").alias("sightings"),
    )


def present_postings(states: DataFrame) -> DataFrame:
    """Flatten posting states to the published columns."""
    return states.select(
        "id",
        "latest.title",
        "latest.company",
        "latest.location",
        "latest.url",
        "first_seen",
        "last_seen",
        F.col("sightings").cast("long").alias("sightings"),
    )


def distinct_postings(cards: DataFrame) -> DataFrame:
    """One row per posting id with its latest details, first and last sighting and count."""
    return present_postings(summarize_postings(cards))


def _versions(spark, location: str, complete: bool = True) -> list[int]:
    """Numbers of the versions at ``location``; Spark marks a version complete after its last file."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{location}/version=*" + "/_SUCCESS" * complete)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder) or []
    return sorted(int(str(f.getPath()).split("/version=")[-1].split("/")[0]) for f in found)


def _current(spark, location: str, part: str) -> DataFrame | None:
    """A part of the newest complete version, None before the first merge."""
    versions = _versions(spark, location)
    return spark.read.parquet(f"{location}/version={versions[-1]}/part={part}") if versions else None


def unmerged(captures: DataFrame, location: str) -> DataFrame:
    """Captures whose cards the postings table at ``location`` lacks, found by their ids alone.

    The list of their ids is written first: when it is empty no page is read, and while it is
    small Spark broadcasts it, so pages are filtered where they lie.
    """
    merged = _current(captures.sparkSession, location, "batches")
    if merged is None:
        return captures
    done = merged.select(F.col("batch").cast("long").alias("capture_id"))
    new = saved(captures.select("capture_id").distinct().join(done, "capture_id", "left_anti"), "unmerged_captures")
    return captures.where("false") if new.isEmpty() else captures.join(new, "capture_id", "left_semi")


def merge_postings(
    cards: DataFrame, location: str, batch_col: str = "batch", batches: DataFrame | None = None
) -> DataFrame:
    """Merge batches of card rows into the postings table at ``location``.

    New ids are inserted; for a known id the details change only for a later
    sighting, first and last seen widen and sightings grow. A batch (a value of
    ``batch_col``) merged before is skipped, so merging it again changes
    nothing, and the final table does not depend on the order of the merges.

    ``batches`` lists all batches read, those without any card included.

    Each merge writes a new version with the postings and the list of merged batches.
    It counts only once it is complete, so a merge that dies at any point leaves the
    previous version current.
    """
    spark = cards.sparkSession
    merged = _current(spark, location, "batches")
    if merged is None:
        fresh = cards
        previous_states = None
        merged = spark.createDataFrame([], f"{batch_col} string")
    else:
        merged = merged.select(F.col("batch").alias(batch_col))
        previous_states = _current(spark, location, "postings").select(
            "id", "latest", "first_seen", "last_seen", "sightings"
        )
        fresh = cards.join(merged, batch_col, "left_anti")
    fresh = cut_lineage(fresh)  # the pages behind the cards are read once
    new_batches = fresh.select(F.col(batch_col).cast("string").alias("batch"))
    if batches is not None:
        new_batches = new_batches.unionByName(batches.select(F.col(batch_col).cast("string").alias("batch")))
    if previous_states is not None and new_batches.isEmpty():
        return read_postings(spark, location)
    states = summarize_postings(fresh)
    if previous_states is not None:
        states = combine_postings(previous_states.unionByName(states))
    all_batches = merged.select(F.col(batch_col).cast("string").alias("batch")).unionByName(new_batches).distinct()
    postings_part = states.select(
        "id", "latest", "first_seen", "last_seen", F.col("sightings").cast("long"),
        F.lit(None).cast("string").alias("batch"), F.lit("postings").alias("part"),
    )
    batches_part = all_batches.select(
        F.lit(None).cast("string").alias("id"),
        F.lit(None).cast(states.schema["latest"].dataType).alias("latest"),
        F.lit(None).cast("timestamp").alias("first_seen"),
        F.lit(None).cast("timestamp").alias("last_seen"),
        F.lit(None).cast("long").alias("sightings"),
        F.col("batch"),
        F.lit("batches").alias("part"),
    )
    next_version = max(_versions(spark, location, complete=False), default=-1) + 1
    postings_part.unionByName(batches_part).write.partitionBy("part").parquet(f"{location}/version={next_version}")
    return read_postings(spark, location)


def read_postings(spark, location: str) -> DataFrame:
    """The current version of the postings table at ``location``."""
    return present_postings(_current(spark, location, "postings"))
