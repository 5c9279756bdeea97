"""Crawl-log jobs: pages, offer counts, job cards, postings and fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcrawl import storage
from spendcrawl.config import DEFAULT_SITE, DETAIL_PATH, PAGE_SIZE
from spendcrawl.functions.text import utc_date
from spendcrawl.operators import captures as capture_ops
from spendcrawl.operators import pages as page_ops
from spendcrawl.operators import postings as posting_ops
from spendcrawl.operators import searches as search_ops
from spendcrawl.operators.spend import approx_distinct
from spendcrawl.tables import PAGE_CAPTURES, SOURCE_ROW, read_table


def capture_log(spark: SparkSession, folder: str) -> DataFrame:
    # Each stored row's identity lets page walks drop repeated deliveries without a shuffle.
    return read_table(spark, folder, "page_captures", source_row=True)


def _identity(captures: DataFrame) -> list:
    return [SOURCE_ROW] if SOURCE_ROW in captures.columns else []


def _pages(captures: DataFrame, kinds: tuple, site: str, extra: tuple = ()) -> DataFrame:
    """Successful captures of the given page kinds, with only the columns the walk needs."""
    kind = page_ops.page_kind(F.col("url"), site)
    return (
        capture_ops.successful(captures)
        .where(kind.isin(list(kinds)))
        .select("capture_id", "url", *extra, kind.alias("page_kind"), "html", *_identity(captures))
    )


def offer_count_pages(captures: DataFrame, site: str = DEFAULT_SITE, extra: tuple = ()) -> DataFrame:
    """Offer count of every successful first results page, one row per capture.

    Each distinct capture is read once (see ``walk_each_once``).
    """
    pages = _pages(captures, ("first",), site, extra)
    counted = page_ops.walk_each_once(pages, page_ops.with_offer_count)
    return counted.select("capture_id", "url", *extra, "offer_count", "error")


def card_pages(captures: DataFrame, site: str = DEFAULT_SITE, extra: tuple = ()) -> DataFrame:
    """Successful first and result pages with their extracted cards, one row per capture."""
    pages = _pages(captures, ("first", "result"), site, extra)
    return page_ops.walk_each_once(pages, page_ops.with_cards)


def card_rows(captures: DataFrame, site: str = DEFAULT_SITE, extra: tuple = ()) -> DataFrame:
    """Job cards as rows ``capture_id, card_pos, id, title, company, location, url, error``."""
    pages = card_pages(captures, site, extra)
    return page_ops.explode_cards(pages, ["capture_id", *extra])


def offer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised number of offers on every successfully fetched first results page."""
    return offer_count_pages(capture_log(spark, folder))


def latest_capture_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent successful capture of each URL."""
    return capture_ops.latest_capture_per_url(capture_log(spark, folder).drop("html", SOURCE_ROW))


def latest_offer_counts(captures: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """For each first-page URL, its latest successful capture and that page's offer count.

    Only those captures are read, however often a URL was polled.
    """
    first = captures.where(page_ops.page_kind(F.col("url"), site) == "first")
    latest = capture_ops.saved_latest(first)
    pages = first.join(latest.select("capture_id"), "capture_id", "left_semi")
    counts = offer_count_pages(pages, site).select("capture_id", "offer_count", "error")
    return latest.join(counts, "capture_id")


def job_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Job cards of every successfully fetched results page."""
    return card_rows(capture_log(spark, folder))


def cards_per_page(spark: SparkSession, folder: str) -> DataFrame:
    """Number of job cards found on each fetched results page."""
    pages = card_pages(capture_log(spark, folder))
    return pages.select("capture_id", page_ops.count_cards(pages).alias("cards"))


def list_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every list item of every successful page, with its position and text."""
    log = capture_log(spark, folder)
    captures = capture_ops.successful(log).select("capture_id", "html", *_identity(log))
    items = page_ops.walk_each_once(captures, page_ops.with_list_items)
    return items.select(
        "capture_id", F.posexplode("items").alias("item_pos", "text")
    ).select("capture_id", F.col("item_pos").cast("int"), "text")


def card_field_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How often each card field is missing, to notice markup changes."""
    cards = job_cards(spark, folder).where(F.col("card_pos").isNotNull())
    fields = page_ops.CARD_FIELDS
    totals = cards.agg(
        F.count(F.lit(1)).alias("cards"),
        *[F.count_if(F.col(f).isNull()).alias(f) for f in fields],
        F.count_if(F.col("error").isNotNull()).alias("error"),
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f).cast("long").alias("missing"))
                for f in fields + ["error"]
            ]
        )
    )
    return totals.select(F.col("cards").cast("long"), stacked.alias("g")).select(
        "g.field", "cards", "g.missing"
    )


def detail_urls_of(cards: DataFrame, site: str = DEFAULT_SITE) -> DataFrame:
    """Detail-page URL of every distinct posting id on the cards."""
    ids = posting_ops.with_posting_id(cards).select("id").distinct()
    return ids.select("id", F.concat(F.lit(site + DETAIL_PATH), F.col("id")).alias("url"))


def detail_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Detail-page URL of every distinct posting id found on the cards."""
    return detail_urls_of(job_cards(spark, folder))


def detail_page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting id with its most recent successfully fetched detail page, if any.

    The latest capture of each URL is chosen without its page; only the chosen pages move.
    """
    captures = capture_log(spark, folder)
    urls = detail_urls_of(card_rows(captures))
    detail = capture_ops.successful(captures).where(
        F.col("url").startswith(DEFAULT_SITE + DETAIL_PATH)
    )
    latest = capture_ops.saved_latest(detail).select("capture_id")
    pages = capture_ops.drop_repeated_deliveries(detail.join(latest, "capture_id", "left_semi"))
    return urls.join(pages, "url", "left").select("id", "url", "capture_id", "fetched_at", "html")


def dated_cards(captures: DataFrame) -> DataFrame:
    """Card rows with the fetch time of their capture."""
    return card_rows(captures, extra=("fetched_at",))


def distinct_postings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per posting with its latest details and first and last sighting."""
    return posting_ops.distinct_postings(dated_cards(capture_log(spark, folder)))


def new_postings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Postings first seen on each UTC day."""
    postings = distinct_postings(spark, folder)
    return postings.groupBy(utc_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_postings")
    )


def postings_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per hiring company text."""
    cards = job_cards(spark, folder).where(F.col("company").isNotNull())
    posting = F.when((F.col("id").isNotNull()) & (F.col("id") != ""), F.col("id"))
    return cards.groupBy("company").agg(F.count_distinct(posting).alias("postings"))


def approx_distinct_postings_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct postings per card location (HyperLogLog sketch)."""
    cards = job_cards(spark, folder).where(F.col("location").isNotNull())
    posting = F.when((F.col("id").isNotNull()) & (F.col("id") != ""), F.col("id"))
    return cards.groupBy("location").agg(
        approx_distinct(posting).cast("long").alias("postings")
    )


def fetch_health_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of attempts, successes and each kind of failure."""
    return capture_ops.fetch_health_by_day(capture_log(spark, folder))


def land_capture_log(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl log landed as a table partitioned by fetch day, repeated deliveries dropped."""
    location = storage.job_folder(spark, "capture_log", folder)
    log = read_table(spark, folder, "page_captures", source_row=True)
    landed = capture_ops.land_capture_log(log, location)
    return landed.select(*PAGE_CAPTURES.fieldNames(), "fetch_day")


def upsert_postings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Postings table kept current by merging each day's cards into it.

    The table keeps the ids of the captures merged so far, so a run adds the cards of new
    captures only, those that landed late for an earlier day included.
    """
    location = storage.job_folder(spark, "postings", folder)
    log = capture_ops.successful(capture_log(spark, folder))
    captures = posting_ops.unmerged(log.where(page_ops.page_kind(F.col("url")).isin("first", "result")), location)
    batch = F.col("capture_id").cast("string").alias("batch")
    return posting_ops.merge_postings(
        dated_cards(captures).withColumn("batch", batch), location, batches=captures.select(batch)
    )


def offer_count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised offers of each search URL per UTC day, to follow how a search's market moves.

    One row per (url, day) with a successful first-page capture: captures that
    day, the count of the day's latest capture (by fetch time, then capture id)
    and the day's smallest and largest readable counts. A URL polled all day
    long costs one partial row per map task before the shuffle.
    """
    counts = offer_count_pages(capture_log(spark, folder), extra=("fetched_at",))
    latest = F.max(F.struct("fetched_at", "capture_id", "offer_count"))
    return (
        counts.groupBy("url", utc_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("captures"),
            latest["offer_count"].alias("latest_count"),
            F.min("offer_count").alias("min_count"),
            F.max("offer_count").alias("max_count"),
        )
    )


def posting_details(spark: SparkSession, folder: str) -> DataFrame:
    """Title, company and description of every posting, from its latest detail page."""
    captures = capture_log(spark, folder)
    prefix = DEFAULT_SITE + DETAIL_PATH
    detail = capture_ops.successful(captures).where(F.col("url").startswith(prefix))
    latest = capture_ops.saved_latest(detail).select("capture_id")
    pages = detail.join(latest, "capture_id", "left_semi").select("capture_id", "url", "html")
    return page_ops.walk_each_once(pages, page_ops.with_details).select(
        F.substring("url", len(prefix) + 1, 1 << 30).alias("id"), "capture_id", "title", "company", "description"
    )


def changes_between_pages(pages: DataFrame) -> DataFrame:
    """Ids that only one of two successive pages of a URL shows, from ``url, fetched_at, capture_id, ids``.

    Pages are put in order day by day, and each day's first page follows the last page of the
    URL's day before it, so the pages of a URL that is polled all the time are spread over tasks.
    """
    pages = storage.cut_lineage(pages.withColumn("day", utc_date("fetched_at")))
    page = F.struct("fetched_at", "capture_id", "ids")
    last = pages.groupBy("url", "day").agg(F.max(page).alias("last"))
    before = last.select(
        "url", "day", F.lag("last").over(Window.partitionBy("url").orderBy("day")).alias("day_before")
    )
    same_day = F.lag(page).over(Window.partitionBy("url", "day").orderBy("fetched_at", "capture_id"))
    pairs = (
        pages.withColumn("same_day", same_day)
        .join(before, ["url", "day"])
        .withColumn("previous", F.coalesce("same_day", "day_before"))
        .where("previous IS NOT NULL")
    )

    def only_in(ids, others, change):
        return F.transform(F.array_except(ids, others), lambda i: F.struct(i.alias("id"), F.lit(change).alias("change")))

    changes = F.concat(only_in("ids", "previous.ids", "new"), only_in("previous.ids", "ids", "gone"))
    return pairs.select(
        "url", "capture_id", F.col("previous.capture_id").alias("previous_capture_id"), F.inline(changes)
    )


def first_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Offers that appeared on or left a search's first page between two fetches."""
    pages = card_pages(capture_log(spark, folder), extra=("fetched_at",))
    listed = pages.where((F.col("page_kind") == "first") & F.col("cards").isNotNull())
    return changes_between_pages(
        listed.select("url", "fetched_at", "capture_id", page_ops.posting_ids().alias("ids"))
    )


def crawl_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """What each crawl run collected of each search, next to what the site advertised."""
    captures = capture_log(spark, folder)
    pages = card_pages(captures, extra=("crawl_id", "fetched_at")).select(
        "crawl_id", "url", "fetched_at", "capture_id", "page_kind", page_ops.posting_ids().alias("ids")
    )
    pages = storage.cut_lineage(pages)
    first = (
        pages.where(F.col("page_kind") == "first")
        .groupBy("crawl_id", "url")
        .agg(F.max(F.struct("fetched_at", "capture_id", "ids")).alias("page"))
        .select("crawl_id", "url", "page.capture_id", "page.ids")
    )
    first = storage.saved(first, "first_pages")
    counted = offer_count_pages(captures.join(first.select("capture_id"), "capture_id", "left_semi"))
    first = first.join(counted.select("capture_id", "offer_count"), "capture_id")
    result = (
        pages.where(F.col("page_kind") == "result")
        .select("crawl_id", search_ops.result_page_of(F.col("url")).alias("of"), "ids")
        .select("crawl_id", F.col("of.search_url").alias("url"), "of.offset", "ids")
    )
    planned = first.select("crawl_id", "url", "offer_count").join(result, ["crawl_id", "url"])
    planned = planned.where((F.col("offset") < F.col("offer_count")) & (F.col("offset") % PAGE_SIZE == 0))
    shown = first.select("crawl_id", "url", "offer_count", F.lit(None).cast("long").alias("offset"), "ids").unionByName(planned)
    return (
        shown.select("crawl_id", "url", "offer_count", "offset", F.explode_outer("ids").alias("id"))
        .groupBy("crawl_id", "url", "offer_count")
        .agg(F.count_distinct("offset").alias("pages_fetched"), F.count_distinct("id").alias("postings"))
        .select(
            "crawl_id",
            "url",
            "offer_count",
            F.coalesce(F.ceil(F.col("offer_count") / PAGE_SIZE), F.lit(0)).cast("long").alias("pages_planned"),
            "pages_fetched",
            "postings",
        )
    )


def covered_sets(members: DataFrame) -> DataFrame:
    """Sets that another set contains, from distinct ``url, id`` rows: ``url, postings, covered_by``.

    Equal sets are treated as one, named by its smallest url. A set can only be contained in
    one that has its rarest member, so only those are compared.
    """
    sets = storage.cut_lineage(members.groupBy("url").agg(F.array_sort(F.collect_set("id")).alias("ids")))
    distinct = storage.cut_lineage(
        sets.groupBy("ids").agg(F.min("url").alias("name")).select("name", "ids", F.size("ids").alias("n"))
    )
    member = distinct.select("name", "n", F.explode("ids").alias("id"))
    holders = member.groupBy("id").agg(F.count(F.lit(1)).alias("holders"))
    rarest = member.join(holders, "id").groupBy("name", "n").agg(F.min(F.struct("holders", "id"))["id"].alias("id"))
    pairs = rarest.join(member.select("id", F.col("name").alias("other"), F.col("n").alias("other_n")), "id")
    pairs = pairs.where("other_n > n").select("name", "other")
    larger = distinct.select(F.col("name").alias("other"), F.col("ids").alias("other_ids"), F.col("n").alias("other_n"))
    best = (
        pairs.join(distinct, "name")
        .join(larger, "other")
        .where(F.size(F.array_except("ids", "other_ids")) == 0)
        .groupBy("ids")
        .agg(F.min(F.struct(-F.col("other_n"), F.col("other")))["other"].alias("larger"))
    )
    named = distinct.select("ids", "name").join(best, "ids", "left")
    covering = F.coalesce("larger", F.when(F.col("url") != F.col("name"), F.col("name")))
    return (
        sets.join(named, "ids")
        .select("url", F.size("ids").cast("long").alias("postings"), covering.alias("covered_by"))
        .where("covered_by IS NOT NULL")
    )


def redundant_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches whose postings all show up under one other search as well, with that search."""
    captures = capture_log(spark, folder)
    kind = page_ops.page_kind(F.col("url"))
    latest = capture_ops.saved_latest(captures.where(kind.isin("first", "result")))
    pages = card_pages(captures.join(latest.select("capture_id"), "capture_id", "left_semi"))
    search = F.coalesce(search_ops.result_page_of(F.col("url"))["search_url"], F.col("url"))
    shown = pages.select(search.alias("url"), F.explode(page_ops.posting_ids()).alias("id")).distinct()
    searches = latest.where(page_ops.page_kind(F.col("url")) == "first").select("url")
    return covered_sets(shown.join(searches, "url", "left_semi"))


def posting_role_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Role group of every posting with a title, learned from the words of all titles."""
    from spendcrawl.operators.roles import group_titles

    return group_titles(distinct_postings(spark, folder).where("title IS NOT NULL").select("id", "title"))


def skill_words_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Words that set the descriptions behind one title word apart from all others, such as skills."""
    from spendcrawl.operators.words import words_by_title

    return words_by_title(posting_details(spark, folder))
