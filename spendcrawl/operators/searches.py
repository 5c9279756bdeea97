"""Job searches: validation, filter codes, URL building and result-page planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcrawl.config import (
    DEFAULT_DISTANCE,
    DEFAULT_REMOTE_MODE,
    DEFAULT_SITE,
    DEFAULT_TIME_POSTED,
    DISTANCE_MAX,
    DISTANCE_MIN,
    EMPTY_SEARCH_MESSAGE,
    NOTEBOOK_REMOTE_MODE_CODES,
    PAGE_SIZE,
    REMOTE_MODE_CODES,
    RESULT_PAGE_PATH,
    SEARCH_PATH,
    TIME_POSTED_CODES,
)
from spendcrawl.functions.text import form_encode, lookup_code, strip_whitespace

SEARCH_FIELDS = ("title", "location", "distance", "time_posted", "remote_mode")
VALID_COLUMNS = ("search_id",) + SEARCH_FIELDS


def check_fields(df: DataFrame, allowed) -> None:
    """Reject inputs with unknown fields, the way a closed schema would."""
    unknown = [c for c in df.columns if c not in set(allowed)]
    if unknown:
        raise ValueError(f"unknown search fields: {unknown}")


def _distance() -> Column:
    return F.coalesce(F.col("distance"), F.lit(DEFAULT_DISTANCE))


def _time_posted() -> Column:
    return F.coalesce(F.col("time_posted"), F.lit(DEFAULT_TIME_POSTED))


def _remote_mode() -> Column:
    return F.coalesce(F.col("remote_mode"), F.lit(DEFAULT_REMOTE_MODE))


def search_errors() -> Column:
    """Names of the failing fields, in field order; empty for an accepted search.

    Title and location need at least one character before stripping, so a
    blank title passes; distance (default 10) must lie in 0..100; time posted
    and remote mode (default ALL) must be exact, case- and space-sensitive names.
    """

    def needs_text(name):
        return F.col(name).isNull() | (F.length(F.col(name)) < 1)

    failing = [
        F.when(needs_text("title"), F.lit("title")),
        F.when(needs_text("location"), F.lit("location")),
        F.when(~_distance().between(DISTANCE_MIN, DISTANCE_MAX), F.lit("distance")),
        F.when(~_time_posted().isin(list(TIME_POSTED_CODES)), F.lit("time_posted")),
        F.when(~_remote_mode().isin(list(REMOTE_MODE_CODES)), F.lit("remote_mode")),
    ]
    return F.array_compact(F.array(*failing))


# Columns a search table may carry besides the search fields.
SEARCH_METADATA = ("submitted_at",)


def validate_searches(searches: DataFrame, keep: tuple = ()) -> DataFrame:
    """Accepted searches with defaults filled and title and location stripped.

    Columns named in ``keep`` (such as ``submitted_at``) pass through. A table
    with a column that is neither a search field nor known metadata is
    rejected as a whole.
    """
    check_fields(searches, VALID_COLUMNS + SEARCH_METADATA + tuple(keep))
    accepted = searches.where(F.size(search_errors()) == 0)
    return accepted.select(
        F.col("search_id"),
        strip_whitespace("title").alias("title"),
        strip_whitespace("location").alias("location"),
        _distance().cast("int").alias("distance"),
        _time_posted().alias("time_posted"),
        _remote_mode().alias("remote_mode"),
        *[F.col(c) for c in keep],
    )


def reject_searches(searches: DataFrame) -> DataFrame:
    """Searches that fail validation, with the names of the failing fields."""
    return (
        searches.withColumn("errors", search_errors())
        .where(F.size("errors") > 0)
        .select("search_id", "errors")
    )


def time_code(c="time_posted", table: dict = TIME_POSTED_CODES) -> Column:
    """Recency filter code of a time-posted name (``''`` for ALL, NULL if unknown)."""
    return lookup_code(c, table)


def remote_code(c="remote_mode", table: dict = REMOTE_MODE_CODES) -> Column:
    """Workplace filter code of a remote-mode name (``''`` for ALL, NULL if unknown)."""
    return lookup_code(c, table)


def search_url(site: str = DEFAULT_SITE, offset: Column | None = None) -> Column:
    """Search URL of an accepted search, form-encoded, filters only when set.

    ``keywords``, ``location`` and ``distance`` always; ``f_TPR`` and ``f_WT``
    only for a non-empty code. With an offset (even 0) the paged endpoint is
    used and ``position=1&pageNum=0&start=<offset>`` is appended.
    """
    tcode, rcode = time_code(), remote_code()
    query = F.concat(
        F.lit("keywords="),
        form_encode("title"),
        F.lit("&location="),
        form_encode("location"),
        F.lit("&distance="),
        F.col("distance").cast("string"),
        F.when(tcode != "", F.concat(F.lit("&f_TPR="), tcode)).otherwise(F.lit("")),
        F.when(rcode != "", F.concat(F.lit("&f_WT="), rcode)).otherwise(F.lit("")),
    )
    if offset is None:
        return F.concat(F.lit(site + SEARCH_PATH), query)
    return result_page_url(F.concat(F.lit(site + SEARCH_PATH), query), offset, site)


def override_search(overrides: DataFrame, saved: dict) -> DataFrame:
    """Searches made of a saved one and each row's own values, which are neither checked nor stripped.

    NULL and empty texts leave the saved value, and so does ``ALL`` for the two filters.
    """

    def own(name, *unset):
        return F.coalesce(F.when(~F.col(name).isin("", *unset), F.col(name)), F.lit(saved[name])).alias(name)

    return overrides.select(
        "search_id",
        own("title"),
        own("location"),
        F.coalesce("distance", F.lit(saved["distance"])).alias("distance"),
        own("time_posted", "ALL"),
        own("remote_mode", "ALL"),
    )


def search_url_notebook(site: str = DEFAULT_SITE, table: dict = NOTEBOOK_REMOTE_MODE_CODES) -> Column:
    """Search URL as the exploratory notebook writes it.

    Only U+0020 spaces are escaped (as ``%20``), nothing is stripped, both filter
    parameters are always present and an unknown name gives an empty code. Its
    workplace code table differs from the job's.
    """

    def spaces(name):
        return F.replace(F.col(name), F.lit(" "), F.lit("%20"))

    return F.concat(
        F.lit(site + SEARCH_PATH + "keywords="),
        spaces("title"),
        F.lit("&location="),
        spaces("location"),
        F.lit("&distance="),
        _distance().cast("string"),
        F.lit("&f_TPR="),
        F.coalesce(time_code(_time_posted()), F.lit("")),
        F.lit("&f_WT="),
        F.coalesce(remote_code(_remote_mode(), table), F.lit("")),
    )


def result_page_url(search_url_col: Column, offset: Column, site: str = DEFAULT_SITE) -> Column:
    """Paged result URL: the search URL's query text on the paged endpoint, at an offset."""
    query = F.substr(search_url_col, F.instr(search_url_col, "?") + 1)
    return F.concat(
        F.lit(site + RESULT_PAGE_PATH),
        query,
        F.lit("&position=1&pageNum=0&start="),
        offset.cast("string"),
    )


def result_page_of(url: Column, site: str = DEFAULT_SITE) -> Column:
    """The ``search_url`` and ``offset`` from which a result page's URL was formed; NULL for other URLs."""
    offset = F.regexp_extract(url, r"&position=1&pageNum=0&start=(0|[1-9][0-9]{0,17})\z", 1)
    query = F.regexp_extract(url, r"\?(.*)&position=1&pageNum=0&start=[0-9]+\z", 1)
    parts = F.struct(
        F.concat(F.lit(site + SEARCH_PATH), query).alias("search_url"), offset.try_cast("long").alias("offset")
    )
    return F.when(url.startswith(site + RESULT_PAGE_PATH) & (offset != ""), parts)


def page_offsets(count: Column, page_size: int = PAGE_SIZE) -> Column:
    """Offsets 0, page_size, ... below ``count``; empty for 0 or NULL."""
    return F.when(
        count > 0, F.sequence(F.lit(0).cast("long"), (count - 1).cast("long"), F.lit(page_size).cast("long"))
    ).otherwise(F.array().cast("array<bigint>"))


def empty_search_message() -> Column:
    """The scraper's message for a search whose results page shows zero offers."""
    template = EMPTY_SEARCH_MESSAGE.replace("%", "%%")
    for name in ("title", "location", "distance", "time_code", "remote_code", "url"):
        template = template.replace("{" + name + "}", "%s")
    return F.format_string(
        template,
        F.col("title"),
        F.col("location"),
        F.col("distance").cast("string"),
        F.col("time_code"),
        F.col("remote_code"),
        F.col("url"),
    )
