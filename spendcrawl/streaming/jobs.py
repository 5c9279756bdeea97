"""Streaming jobs: stream definitions plus runners that drain the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcrawl import storage
from spendcrawl.config import AMOUNT_PRECISION, AMOUNT_SCALE, DEFAULT_SITE
from spendcrawl.functions.text import utc_date
from spendcrawl.operators import captures as capture_ops
from spendcrawl.operators import cities as city_ops
from spendcrawl.operators import pages as page_ops
from spendcrawl.operators import searches as search_ops
from spendcrawl.operators import spend as spend_ops
from spendcrawl.tables import read_table, read_table_stream

CARD_COLUMNS = ["capture_id", "card_pos", "id", "title", "company", "location", "url", "error"]
STAGED_COLUMNS = ["company_id", "address", "total_spend", "city"]


def card_page_stream(captures: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Successful results pages of a stream of captures, with only the columns the walk needs."""
    kind = page_ops.page_kind(F.col("url"), site)
    return (
        capture_ops.successful(captures)
        .where(kind.isin("first", "result"))
        .select("capture_id", "url", "fetched_at", kind.alias("page_kind"), "html")
    )


def append_new_cards(pages: DataFrame, sink: str) -> None:
    """Walk a batch of pages and append the cards of captures the sink does not hold yet.

    Pages are walked where they arrived. Repeated deliveries of a capture, in the same batch or any later
    one, and a replayed batch after a restart find their capture already
    written and add nothing. No watermark is involved, so a late row is never
    dropped. The sink is partitioned by fetch day.
    """
    spark = pages.sparkSession
    walked = page_ops.walk_each_once(pages, page_ops.with_cards)
    batch = walked.withColumn("fetch_day", utc_date("fetched_at"))
    existing = capture_ops.read_if_exists(spark, sink)
    if existing is not None:
        batch = batch.join(
            existing.select("fetch_day", "capture_id").distinct(), ["fetch_day", "capture_id"], "left_anti"
        )
    cards = page_ops.explode_cards(batch, ["fetch_day", "capture_id"])
    cards.write.mode("append").partitionBy("fetch_day").parquet(sink)


def offer_count_stream(captures: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Current offer count per search URL: the latest capture by fetch time wins.

    A late row older than the stored one never replaces it, since the state keeps
    the greatest (fetched_at, capture_id) per URL.
    """
    kind = page_ops.page_kind(F.col("url"), site)
    first_pages = (
        capture_ops.successful(captures)
        .where(kind == "first")
        .select("capture_id", "url", "fetched_at", "html")
    )
    counted = page_ops.with_offer_count(first_pages)
    latest = counted.groupBy("url").agg(
        F.max(F.struct("fetched_at", "capture_id", "offer_count")).alias("l")
    )
    return latest.select("url", "l.capture_id", "l.fetched_at", "l.offer_count")


def _drain(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_to_files(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream appending rows to Parquet files at ``sink`` (exactly once per input)."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start(sink)


def write_batches(stream: DataFrame, job, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start a stream that applies ``job`` to every batch of rows and keeps each result at ``sink``.

    A batch is an ordinary DataFrame, so any operator works on it. It has a folder of its own,
    which a replay after a restart rewrites: no batch counts twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        job(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def replace_table(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start an aggregating stream that rewrites its whole current result at ``sink`` per trigger."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_sink(spark: SparkSession, sink: str, schema_columns: list) -> DataFrame:
    return spark.read.parquet(sink).select(*schema_columns)


def stream_job_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Job cards extracted as captures land, appended to a card sink."""
    sink = storage.job_folder(spark, "stream_job_cards", folder)
    checkpoint = storage.state_folder(spark, "stream_job_cards", folder, sink)
    stream = card_page_stream(read_table_stream(spark, folder, "page_captures"))
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_new_cards(batch, sink))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return _read_sink(spark, sink, CARD_COLUMNS)


def stream_offer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current offer count of every search URL, maintained as first pages land."""
    sink = storage.job_folder(spark, "stream_offer_counts", folder)
    checkpoint = storage.state_folder(spark, "stream_offer_counts", folder, sink)
    stream = offer_count_stream(read_table_stream(spark, folder, "page_captures"))
    _drain(replace_table(stream, sink, checkpoint))
    return _read_sink(spark, sink, ["url", "capture_id", "fetched_at", "offer_count"])


def stream_stage_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Staged addresses appended to a sink as raw rows arrive."""
    sink = storage.job_folder(spark, "stream_stage_addresses", folder)
    checkpoint = storage.state_folder(spark, "stream_stage_addresses", folder, sink)
    cities = city_ops.stage_cities(read_table(spark, folder, "raw_cities"))
    stream = read_table_stream(spark, folder, "raw_addresses")
    _drain(write_batches(stream, lambda batch: spend_ops.stage_addresses(batch, cities), sink, checkpoint))
    return _read_sink(spark, sink, STAGED_COLUMNS)


def stream_spend_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Total spend per city kept current as raw address rows arrive."""
    sink = storage.job_folder(spark, "stream_spend_by_city", folder)
    checkpoint = storage.state_folder(spark, "stream_spend_by_city", folder, sink)
    cities = city_ops.stage_cities(read_table(spark, folder, "raw_cities"))
    stream = read_table_stream(spark, folder, "raw_addresses")

    def totals(batch: DataFrame) -> DataFrame:
        return spend_ops.spend_by_city(spend_ops.stage_addresses(batch, cities))

    _drain(write_batches(stream, totals, sink, checkpoint))
    amount = T.DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE)
    return _read_sink(spark, sink, ["city", "sum"]).groupBy("city").agg(F.sum("sum").cast(amount).alias("sum"))


def stream_validate_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted searches passed on as they are submitted; rejected ones quarantined."""
    root = storage.job_folder(spark, "stream_validate_searches", folder)
    state = storage.state_folder(spark, "stream_validate_searches", folder, root)
    accepted = search_ops.validate_searches(read_table_stream(spark, folder, "search_specs"))
    rejected = search_ops.reject_searches(read_table_stream(spark, folder, "search_specs"))
    queries = [
        append_to_files(accepted, root + "/accepted", state + "/accepted"),
        append_to_files(rejected, root + "/quarantine", state + "/quarantine"),
    ]
    for query in queries:
        _drain(query)
    return _read_sink(spark, root + "/accepted", list(search_ops.VALID_COLUMNS))



