"""Read fetched pages: offer counts, job cards and list items.

Pages are walked in Python (``spendcrawl.functions.html``) inside
``mapInArrow`` tasks: each task receives Arrow batches of pages and returns
the same rows with the HTML column replaced by what was extracted, so the
large HTML column is never shuffled and every other column passes through.
Everything after the walk (digit parsing, exploding cards, counting) is done by
Spark expressions.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendcrawl.config import DEFAULT_SITE, DETAIL_CLASSES, DETAIL_PATH, RESULT_PAGE_PATH, SEARCH_PATH
from spendcrawl.functions import html as html_walker
from spendcrawl.operators.captures import drop_repeated_deliveries
from spendcrawl.tables import SOURCE_ROW

# Ship the walker and the batch functions with the tasks instead of requiring the
# package to be installed on every executor.
cloudpickle.register_pickle_by_value(html_walker)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OFFER_COUNT_TAG = "span"
OFFER_COUNT_CLASS = "results-context-header__job-count"

CARD = T.StructType(
    [
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
CARD_FIELDS = ["id", "title", "company", "location", "url"]
NO_RESULTS_LIST = "no results list"
HELD_PAGES = 64  # pages a task holds as text at a time


def page_kind(url: Column, site: str = DEFAULT_SITE) -> Column:
    """``first`` for a first results page, ``result`` for a paged fragment, ``detail`` for a posting."""
    return (
        F.when(url.startswith(site + SEARCH_PATH), F.lit("first"))
        .when(url.startswith(site + RESULT_PAGE_PATH), F.lit("result"))
        .when(url.startswith(site + DETAIL_PATH), F.lit("detail"))
    )


def walk_each_once(pages: DataFrame, walk, key: str = "capture_id") -> DataFrame:
    """Apply a page walk and keep one row per ``key``; repeated deliveries are identical copies.

    Where stored rows carry their identity, copies are filtered before any page is read, and
    neither pages nor what was extracted from them are shuffled. Other pages are walked
    where they lie and the copies dropped afterwards.
    """
    if SOURCE_ROW in pages.columns:
        return walk(drop_repeated_deliveries(pages))
    return walk(pages).dropDuplicates([key])


def few_pages(batches):
    """The batches in slices of ``HELD_PAGES`` rows, as pages take several times their size once they are text."""
    for batch in batches:
        for at in range(0, len(batch), HELD_PAGES):
            yield batch.slice(at, HELD_PAGES)


def _output_schema(df: DataFrame, html_col: str, added: list) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name != html_col]
    return T.StructType(fields + added)


def _replace_html(batch, html_col: str, columns: dict):
    import pyarrow as pa

    out = batch.drop_columns([html_col])
    for name, (values, arrow_type) in columns.items():
        out = out.append_column(name, pa.array(values, type=arrow_type))
    return out


def _card_arrow_type():
    import pyarrow as pa

    return pa.list_(
        pa.struct(
            [
                ("card_pos", pa.int32()),
                ("id", pa.string()),
                ("title", pa.string()),
                ("company", pa.string()),
                ("location", pa.string()),
                ("url", pa.string()),
                ("error", pa.string()),
            ]
        )
    )


def _cards_task(html_col: str, kind_col: str):
    def run(batches):
        import pyarrow as pa

        card_type = _card_arrow_type()
        for batch in few_pages(batches):
            pages = batch.column(html_col).to_pylist()
            kinds = batch.column(kind_col).to_pylist()
            cards, errors = [], []
            for page, kind in zip(pages, kinds):
                found = html_walker.job_cards(page, kind == "first")
                cards.append(found)
                errors.append(NO_RESULTS_LIST if found is None else None)
            yield _replace_html(
                batch,
                html_col,
                {"cards": (cards, card_type), "page_error": (errors, pa.string())},
            )

    return run


def with_cards(pages: DataFrame, html_col: str = "html", kind_col: str = "page_kind") -> DataFrame:
    """Replace the HTML of each results page by its job cards.

    Adds ``cards`` (array of card structs, in document order, NULL for a first
    page without a results list) and ``page_error``. ``kind_col`` says which
    pages are first pages (``first``); others are read as paged fragments.
    """
    schema = _output_schema(
        pages,
        html_col,
        [T.StructField("cards", T.ArrayType(CARD)), T.StructField("page_error", T.StringType())],
    )
    return pages.mapInArrow(_cards_task(html_col, kind_col), schema)


def explode_cards(pages_with_cards: DataFrame, keep: list) -> DataFrame:
    """One row per card; a page without a results list gives one row with NULL fields.

    A fragment without any ``li`` gives no row.
    """
    failed = F.array(
        F.struct(
            F.lit(None).cast("int").alias("card_pos"),
            *[F.lit(None).cast("string").alias(f) for f in CARD_FIELDS],
            F.col("page_error").alias("error"),
        )
    )
    rows = F.when(F.col("cards").isNull(), failed).otherwise(F.col("cards"))
    return pages_with_cards.select(*keep, F.inline(rows))


def count_cards(pages_with_cards: DataFrame) -> Column:
    """Number of cards found on each page (0 without a results list)."""
    return F.when(F.col("cards").isNull(), 0).otherwise(F.size("cards")).cast("long")


def _offer_task(html_col: str):
    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            pages = batch.column(html_col).to_pylist()
            texts = [html_walker.first_text(p, OFFER_COUNT_TAG, OFFER_COUNT_CLASS) for p in pages]
            yield _replace_html(batch, html_col, {"count_text": (texts, pa.string())})

    return run


def with_offer_count(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML of each first results page by its advertised offer count.

    The count is the text of the first ``span.results-context-header__job-count``
    with every character but ASCII digits dropped: ``1,000+`` reads 1000. No
    such span reads 0; a span without digits gives a NULL count and the error
    ``no digits``.
    """
    schema = _output_schema(pages, html_col, [T.StructField("count_text", T.StringType())])
    extracted = pages.mapInArrow(_offer_task(html_col), schema)
    digits = F.regexp_replace(F.col("count_text"), "[^0-9]", "")
    count = (
        F.when(F.col("count_text").isNull(), F.lit(0).cast("long"))
        .when(digits == "", F.lit(None).cast("long"))
        .otherwise(digits.try_cast("long"))
    )
    error = (
        F.when(F.col("count_text").isNull(), F.lit(None).cast("string"))
        .when(digits == "", F.lit("no digits"))
        .when(digits.try_cast("long").isNull(), F.lit("count too large"))
    )
    return extracted.withColumn("offer_count", count).withColumn("error", error).drop("count_text")


def _items_task(html_col: str):
    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            pages = batch.column(html_col).to_pylist()
            items = [html_walker.list_items(p) for p in pages]
            yield _replace_html(batch, html_col, {"items": (items, pa.list_(pa.string()))})

    return run


def with_list_items(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML of each page by the stripped text of its ``li`` elements, in order."""
    schema = _output_schema(
        pages, html_col, [T.StructField("items", T.ArrayType(T.StringType()))]
    )
    return pages.mapInArrow(_items_task(html_col), schema)


def _details_task(html_col: str, classes: dict):
    def run(batches):
        import pyarrow as pa

        for batch in few_pages(batches):
            found = [html_walker.texts_by_class(p, classes) for p in batch.column(html_col).to_pylist()]
            yield _replace_html(
                batch, html_col, {field: ([f[field] for f in found], pa.string()) for field in classes}
            )

    return run


def with_details(pages: DataFrame, html_col: str = "html", classes: dict = DETAIL_CLASSES) -> DataFrame:
    """Replace the HTML of each detail page by its fields, NULL where the page lacks one."""
    schema = _output_schema(pages, html_col, [T.StructField(field, T.StringType()) for field in classes])
    return pages.mapInArrow(_details_task(html_col, classes), schema)


def posting_ids(cards: str | Column = "cards") -> Column:
    """The distinct posting ids on a page, without missing and empty ones."""
    ids = (F.col(cards) if isinstance(cards, str) else cards)["id"]
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull() & (i != "")))
