"""Search jobs: validation, URLs, offer counts, result-page planning and card collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcrawl import storage
from spendcrawl.config import DEFAULT_SITE, SAVED_SEARCH
from spendcrawl.operators import agents as agent_ops
from spendcrawl.operators import captures as capture_ops
from spendcrawl.operators import searches as search_ops
from spendcrawl.operators.lookup import assign_from_pool
from spendcrawl.plans import crawl
from spendcrawl.sources.files import read_lines
from spendcrawl.tables import read_table

NO_CAPTURE = "not fetched"


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_specs")


def valid_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted searches, defaults filled, title and location stripped."""
    return search_ops.validate_searches(_specs(spark, folder))


def rejected_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches failing validation, with the names of the failing fields."""
    return search_ops.reject_searches(_specs(spark, folder))


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected searches per failing field."""
    rejected = rejected_searches(spark, folder)
    return rejected.select(F.explode("errors").alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("searches")
    )


def accepted_with_urls(specs: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Accepted searches with their search URL and filter codes."""
    accepted = search_ops.validate_searches(specs, keep=("submitted_at",))
    return accepted.select(
        "*",
        search_ops.search_url(site).alias("url"),
        search_ops.time_code().alias("time_code"),
        search_ops.remote_code().alias("remote_code"),
    )


def search_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Search URL of every accepted search."""
    return accepted_with_urls(_specs(spark, folder)).select("search_id", "url")


def search_url_overrides(spark: SparkSession, folder: str, saved: dict = SAVED_SEARCH) -> DataFrame:
    """URLs of one-off searches: a saved search with each row's own values in place of its fields.

    The URL is NULL where a filter has a name without a code.
    """
    searches = search_ops.override_search(_specs(spark, folder), saved)
    coded = search_ops.time_code().isNotNull() & search_ops.remote_code().isNotNull()
    return searches.select("search_id", F.when(coded, search_ops.search_url()).alias("url"))


def search_urls_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Search URLs written the exploratory notebook's way."""
    specs = _specs(spark, folder).where(
        F.col("title").isNotNull() & F.col("location").isNotNull()
    )
    return specs.select("search_id", search_ops.search_url_notebook().alias("url"))


def distinct_search_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct URLs to fetch, with how many searches share each and the first submission."""
    accepted = accepted_with_urls(_specs(spark, folder))
    return accepted.groupBy("url").agg(
        F.count_distinct("search_id").alias("searches"),
        F.min("submitted_at").alias("first_submitted_at"),
    )


def user_agent_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Desktop agents of the agent file; fails when none is usable."""
    return agent_ops.agent_pool(read_table(spark, folder, "agent_lines"))


def agents_of_file(spark: SparkSession, path: str) -> DataFrame:
    """Desktop agents of the user-agent text file at ``path``; fails when it is missing or has none."""
    return agent_ops.agent_pool(read_lines(spark, path)).select("agent")


def assign_user_agents(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """One reproducible, uniformly drawn pool agent for every page request."""
    requests = (
        crawl.capture_log(spark, folder)
        .select("crawl_id", "url", "attempt")
        .distinct()
    )
    pool = user_agent_pool(spark, folder)
    return assign_from_pool(
        requests, ["crawl_id", "url", "attempt"], pool, "agent", "line_no", "user_agent", seed
    )


def agent_rotation_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per user agent in the crawl log, and how often the pool lists that agent.

    With uniform draws, attempts per agent follow the pool's line counts; an
    agent outside the pool (``pool_lines`` 0) points at a stale agent file.
    """
    captures = capture_ops.distinct_captures(
        crawl.capture_log(spark, folder).select("capture_id", "user_agent")
    )
    used = captures.groupBy("user_agent").agg(F.count(F.lit(1)).alias("attempts"))
    pool = user_agent_pool(spark, folder).groupBy(F.col("agent").alias("user_agent")).agg(
        F.count(F.lit(1)).alias("pool_lines")
    )
    return used.join(pool, "user_agent", "left").select(
        "user_agent", "attempts", F.coalesce("pool_lines", F.lit(0)).cast("long").alias("pool_lines")
    )


def _distinct_accepted(specs: DataFrame, site: str) -> DataFrame:
    # Rows sharing a search_id are copies of one submission.
    return accepted_with_urls(specs, site).dropDuplicates(["search_id"])


def _counts(captures: DataFrame, site: str, counts: DataFrame | None) -> DataFrame:
    return crawl.latest_offer_counts(captures, site) if counts is None else counts


def saved_counts(captures: DataFrame, location: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Latest offer count per search URL, written once so later steps reuse it.

    The first pages are walked once for the whole job instead of once per step.
    """
    spark = captures.sparkSession
    crawl.latest_offer_counts(captures, site).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def offer_outcomes(
    specs: DataFrame, captures: DataFrame, site: str = DEFAULT_SITE, counts: DataFrame | None = None
) -> DataFrame:
    """Each accepted search with its URL, latest offer count and outcome.

    Outcomes: ``offers`` (count above 0), ``empty`` (0), ``count error`` (no
    digits) and ``not fetched`` (no successful capture of the URL).
    """
    searches = _distinct_accepted(specs, site)
    counts = _counts(captures, site, counts).select("url", "capture_id", "offer_count")
    joined = searches.join(counts, "url", "left")
    outcome = (
        F.when(F.col("capture_id").isNull(), F.lit(NO_CAPTURE))
        .when(F.col("offer_count").isNull(), F.lit("count error"))
        .when(F.col("offer_count") > 0, F.lit("offers"))
        .otherwise(F.lit("empty"))
    )
    return joined.withColumn("outcome", outcome)


def empty_searches(outcomes: DataFrame, strict: bool = False) -> DataFrame:
    """Searches whose results page shows zero offers, with the scraper's message.

    With ``strict``, the first such search fails the job with its message, as
    the scraper does for a single search, instead of being reported.
    """
    empty = outcomes.where(F.col("outcome") == "empty")
    message = search_ops.empty_search_message()
    if strict:
        message = F.raise_error(message).cast("string")
    return empty.select(
        "search_id", "title", "location", "distance", "time_code", "remote_code", "url",
        message.alias("message"),
    )


def search_offer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """First half of the search job: validate, build URLs, read offer counts.

    Rejected searches and the empty-search report are written next to the result.
    """
    specs, captures = _specs(spark, folder), crawl.capture_log(spark, folder)
    location = storage.job_folder(spark, "search_offer_counts", folder)
    search_ops.reject_searches(specs).write.mode("overwrite").parquet(location + "/rejected")
    counts = saved_counts(captures, storage.cut_folder(spark, "offer_counts", location))
    outcomes = offer_outcomes(specs, captures, counts=counts)
    outcomes.select("search_id", "url", "offer_count", "outcome").write.mode("overwrite").parquet(
        location + "/outcomes"
    )
    saved = spark.read.parquet(location + "/outcomes")
    empty_searches(outcomes).write.mode("overwrite").parquet(location + "/empty_searches")
    return saved


def empty_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted searches whose latest results page shows zero offers."""
    specs, captures = _specs(spark, folder), crawl.capture_log(spark, folder)
    return empty_searches(offer_outcomes(specs, captures))


def offers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised offers per searched location, each distinct URL counted once."""
    specs, captures = _specs(spark, folder), crawl.capture_log(spark, folder)
    urls = accepted_with_urls(specs).select("url", "location").distinct()
    counts = crawl.latest_offer_counts(captures).where(F.col("offer_count").isNotNull())
    return (
        urls.join(counts.select("url", "offer_count"), "url")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("urls"), F.sum("offer_count").cast("long").alias("offers"))
    )


def planned_pages(
    specs: DataFrame, captures: DataFrame, site: str = DEFAULT_SITE, counts: DataFrame | None = None
) -> DataFrame:
    """Result-page requests of each distinct search URL: one per offset of ten results."""
    urls = accepted_with_urls(specs, site).select("url").distinct()
    counts = _counts(captures, site, counts).where(F.col("offer_count").isNotNull())
    with_counts = urls.join(counts.select("url", "offer_count"), "url")
    offsets = with_counts.select(
        F.col("url").alias("search_url"),
        F.explode(search_ops.page_offsets(F.col("offer_count"))).alias("offset"),
    )
    return offsets.select(
        "search_url",
        "offset",
        search_ops.result_page_url(F.col("search_url"), F.col("offset"), site).alias("page_url"),
    )


def page_offset_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Planned result-page URLs of every search URL, from its latest offer count."""
    return planned_pages(_specs(spark, folder), crawl.capture_log(spark, folder))


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Planned result pages without a successful capture, with the attempts made so far."""
    specs, captures = _specs(spark, folder), crawl.capture_log(spark, folder)
    plan = planned_pages(specs, captures)
    log = captures.select("url", "crawl_id", "attempt", "status").where(
        F.col("url").startswith(DEFAULT_SITE + "/jobs-guest/")
    )
    stats = log.groupBy("url").agg(
        F.max((F.col("status") == 200).cast("int")).alias("ok"),
        F.count_distinct("crawl_id", "attempt").alias("attempts"),
    )
    joined = plan.join(stats, plan["page_url"] == stats["url"], "left")
    return joined.where(F.coalesce(F.col("ok"), F.lit(0)) == 0).select(
        "search_url", "offset", "page_url", F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts")
    )


def collect_search_cards(
    specs: DataFrame, captures: DataFrame, site: str = DEFAULT_SITE, counts: DataFrame | None = None
) -> DataFrame:
    """Cards of every result page of every search with offers.

    Pages are planned and read once per distinct URL; searches sharing a URL
    receive the same cards. A planned page without a successful capture gives a
    single row with the error ``not fetched``.
    """
    counts = _counts(captures, site, counts)
    outcomes = offer_outcomes(specs, captures, site, counts)
    # One row per search and page, so that the pages of a URL many searches share join in several tasks.
    with_offers = outcomes.where(F.col("outcome") == "offers").select(
        "search_id", "url", F.explode(search_ops.page_offsets(F.col("offer_count"))).alias("offset")
    )
    plan = planned_pages(specs, captures, site, counts)
    result_captures = captures.where(
        crawl.page_ops.page_kind(F.col("url"), site) == "result"
    )
    latest = capture_ops.saved_latest(result_captures).select(F.col("url").alias("page_url"), "capture_id")
    cards = crawl.card_rows(result_captures.join(latest.select("capture_id"), "capture_id", "left_semi"), site)
    pages = plan.join(latest, "page_url", "left").join(cards, "capture_id", "left")
    missing = F.col("capture_id").isNull()
    page_cards = pages.select(
        "search_url",
        "offset",
        "card_pos",
        "id",
        "title",
        "company",
        "location",
        "url",
        F.when(missing, F.lit(NO_CAPTURE)).otherwise(F.col("error")).alias("error"),
        # A fetched page without cards gives no row.
        (missing | F.col("card_pos").isNotNull() | F.col("error").isNotNull()).alias("keep"),
    ).where("keep").drop("keep")
    return with_offers.join(
        page_cards,
        (with_offers["url"] == page_cards["search_url"]) & (with_offers["offset"] == page_cards["offset"]),
    ).select(
        "search_id", page_cards["offset"], "card_pos", "id", "title", "company", "location",
        page_cards["url"], "error",
    )


def search_job_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The whole search job, from submitted searches to the cards of every result page.

    Writes the rejected searches, the empty-search report and the card rows.
    """
    specs, captures = _specs(spark, folder), crawl.capture_log(spark, folder)
    location = storage.job_folder(spark, "search_job_cards", folder)
    search_ops.reject_searches(specs).write.mode("overwrite").parquet(location + "/rejected")
    counts = saved_counts(captures, storage.cut_folder(spark, "offer_counts", location))
    empty_searches(offer_outcomes(specs, captures, counts=counts)).write.mode("overwrite").parquet(
        location + "/empty_searches"
    )
    collect_search_cards(specs, captures, counts=counts).write.mode("overwrite").parquet(
        location + "/cards"
    )
    return spark.read.parquet(location + "/cards")


def best_postings_per_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten collected postings that fit each search best, whichever search found them."""
    from spendcrawl.operators.words import best_postings

    details = crawl.posting_details(spark, folder).select("id", "description")
    text = F.concat_ws(" ", "title", "company", "location", "description")
    postings = crawl.distinct_postings(spark, folder).join(details, "id", "left").select("id", text.alias("text"))
    return best_postings(valid_searches(spark, folder).select("title", "location"), postings)


def _agent_requests(urls: DataFrame, pool: DataFrame, crawl_id: int, attempts: int, seed: int) -> DataFrame:
    """One request per URL carrying the user agent to send on each attempt."""
    per_attempt = urls.select(
        F.lit(crawl_id).cast("long").alias("crawl_id"),
        "url",
        F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("attempt"),
    )
    drawn = assign_from_pool(
        per_attempt, ["crawl_id", "url", "attempt"], pool, "agent", "line_no", "agent", seed
    )
    # At most ``attempts`` agents per URL are gathered.
    return drawn.groupBy("crawl_id", "url").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("attempt", "agent"))), lambda s: s["agent"]
        ).alias("user_agents")
    )


def attempts_as_captures(fetched: DataFrame) -> DataFrame:
    """Flatten the attempt log of fetched requests into crawl-log rows.

    The capture id is a hash of crawl, URL and attempt, so a rerun of the same
    crawl produces the same ids and landing stays idempotent.
    """
    attempts = fetched.select("crawl_id", "url", F.explode("attempt_log").alias("a"))
    return attempts.select(
        F.xxhash64("crawl_id", "url", "a.attempt").alias("capture_id"),
        "crawl_id",
        "url",
        F.col("a.attempt").alias("attempt"),
        F.col("a.fetched_at").alias("fetched_at"),
        F.col("a.status").alias("status"),
        F.col("a.error").alias("error"),
        F.col("a.html").alias("html"),
        F.col("a.user_agent").alias("user_agent"),
    )


def fetch_search_pages(
    spark: SparkSession,
    folder: str,
    transport_factory,
    location: str,
    crawl_id: int,
    site: str = DEFAULT_SITE,
    seed: int = 7,
    partitions: int | None = None,
    sleep=None,
) -> DataFrame:
    """Fetch first pages of the accepted searches, then their result pages, into a capture log.

    Each distinct search URL is fetched once with the retry rules and a pooled
    user agent per attempt; every attempt lands in the capture log at
    ``location`` (partitioned by fetch day, idempotent). Offer counts of the
    fetched first pages plan the result pages, which are fetched the same way.
    ``partitions`` bounds the concurrent connections to the site. A crawl that was
    killed is finished by running it again with its ``crawl_id``: pages that were fetched
    are not requested again. Returns the landed capture log.
    """
    from spendcrawl.operators.fetch import MAX_ATTEMPTS, fetch_in_rounds
    import time

    pause = time.sleep if sleep is None else sleep
    specs = _specs(spark, folder)
    pool = agent_ops.agent_pool(read_table(spark, folder, "agent_lines"))
    urls = accepted_with_urls(specs, site).select("url").distinct()

    def fetch_and_land(requested: DataFrame, step: str) -> DataFrame:
        requests = _agent_requests(requested, pool, crawl_id, MAX_ATTEMPTS, seed)
        saved = f"{location.rstrip('/')}/_fetched/crawl={crawl_id}/{step}"
        for _ in fetch_in_rounds(
            requests, transport_factory, saved, sleep=pause, log_attempts=True, partitions=partitions
        ):
            pass
        return capture_ops.land_capture_log(
            attempts_as_captures(spark.read.parquet(saved)), location.rstrip("/") + "/captures"
        )

    log = fetch_and_land(urls, "first")
    pages = planned_pages(specs, log.where(F.col("crawl_id") == crawl_id), site)
    fetch_and_land(pages.select(F.col("page_url").alias("url")).distinct(), "result")
    return spark.read.parquet(location.rstrip("/") + "/captures")
