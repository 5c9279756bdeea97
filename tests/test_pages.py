"""Page extraction on Spark: cards rendered from known rows are read back exactly."""

import html as html_lib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from spendcrawl.operators import pages as page_ops
from spendcrawl.plans import crawl

SITE = "https://jobboard.example"


def _render(cards, first_page=True):
    items = []
    for card in cards:
        parts = []
        if card["id"] is not None:
            parts.append(f'<div class="base-card x" data-entity-urn="urn:li:jobPosting:{card["id"]}">')
        else:
            parts.append("<div>")
        if card["url"] is not None:
            parts.append(f'<a class="base-card__full-link" href="{html_lib.escape(card["url"])}"></a>')
        for tag, cls, key in [("h3", "base-search-card__title", "title"),
                              ("h4", "base-search-card__subtitle", "company"),
                              ("span", "job-search-card__location", "location")]:
            if card[key] is not None:
                parts.append(f'<{tag} class="{cls}">\n  {html_lib.escape(card[key])} </{tag}>')
        parts.append("</div>")
        items.append("<li>" + "".join(parts) + "</li>")
    body = "\n".join(items)
    if first_page:
        return f'<html><body><ul class="jobs-search__results-list">{body}</ul></body></html>'
    return body


def test_rendered_cards_round_trip(spark):
    rng = random.Random(3)
    truth, pages = [], []
    for page_id in range(40):
        cards = []
        for pos in range(rng.randint(0, 6)):
            card = {
                "id": None if rng.random() < 0.1 else str(1000 + page_id * 10 + pos),
                "title": "R&D " + rng.choice(["Engineer", "Analyst <x>"]),
                "company": None if rng.random() < 0.1 else f"Company {page_id}",
                "location": "Site " + rng.choice("ABC"),
                "url": f"https://jobs.example.com/view/{page_id}?a=1&b=2",
            }
            cards.append(card)
            truth.append((page_id, pos, card["id"], card["title"], card["company"], card["location"], card["url"], None))
        kind = "first" if page_id % 2 else "result"
        pages.append((page_id, f"{SITE}/x", kind, _render(cards, kind == "first")))
    df = spark.createDataFrame(pages, "capture_id long, url string, page_kind string, html string")
    got = page_ops.explode_cards(page_ops.with_cards(df), ["capture_id"])
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(truth)


def test_page_without_list_gives_one_flagged_row(spark):
    df = spark.createDataFrame(
        [(1, "u", "first", "<p>no list</p>"), (2, "u", "result", "<p>no items</p>")],
        "capture_id long, url string, page_kind string, html string",
    )
    pages = page_ops.with_cards(df)
    rows = [tuple(r) for r in page_ops.explode_cards(pages, ["capture_id"]).collect()]
    assert rows == [(1, None, None, None, None, None, None, "no results list")]
    counts = sorted(tuple(r) for r in pages.select("capture_id", page_ops.count_cards(pages)).collect())
    assert counts == [(1, 0), (2, 0)]


def test_offer_counts(spark):
    span = '<span class="results-context-header__job-count">{}</span>'
    df = spark.createDataFrame(
        [(1, span.format("1,000+")), (2, "<p>none</p>"), (3, span.format("many")),
         (4, span.format("2 345 results")), (5, span.format("<b>8</b>7"))],
        "capture_id long, html string",
    )
    got = {r.capture_id: (r.offer_count, r.error) for r in page_ops.with_offer_count(df).collect()}
    assert got == {1: (1000, None), 2: (0, None), 3: (None, "no digits"), 4: (2345, None), 5: (87, None)}


def test_crawl_log_copies_count_once(spark):
    page = _render([{"id": "7", "title": "T", "company": "C", "location": "L", "url": "u"}])
    captures = spark.createDataFrame(
        [(1, 1, f"{SITE}/jobs/search?keywords=x", 1, 200, page),
         (1, 1, f"{SITE}/jobs/search?keywords=x", 1, 200, page),
         (2, 1, f"{SITE}/jobs/search?keywords=x", 1, 503, "")],
        "capture_id long, crawl_id long, url string, attempt int, status int, html string",
    ).withColumn("fetched_at", F.current_timestamp())
    cards = crawl.card_rows(captures)
    assert [tuple(r)[:3] for r in cards.collect()] == [(1, 0, "7")]


def test_large_input_path_gives_the_same_cards(spark):
    from _support import assert_same_rows, folder, spark_rows

    path = folder("odd")
    spread_rows = spark_rows(crawl.job_cards(spark, path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        pages = crawl.card_pages(crawl.capture_log(spark, path))
        plan = pages._jdf.queryExecution().executedPlan().toString()
        # Neither pages nor what is read from them is shuffled: only the list of copies is sent around.
        assert plan.count("Exchange") == plan.count("BroadcastExchange") > 0 and plan.count("MapInArrow") == 1
        in_place = spark_rows(crawl.job_cards(spark, path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(in_place, spread_rows)


def test_few_pages_are_held_as_text_at_a_time():
    batch = pa.RecordBatch.from_pydict({"capture_id": list(range(1000)), "html": ["<li>a</li>"] * 1000})
    found = list(page_ops._items_task("html")([batch]))
    assert max(map(len, found)) <= page_ops.HELD_PAGES
    assert [i for b in found for i in b["capture_id"].to_pylist()] == list(range(1000))
    assert all(items == ["a"] for b in found for items in b["items"].to_pylist())


def test_few_pages_are_held_with_their_cards_at_a_time():
    html = "<li><h3 class='base-search-card__title'>a</h3></li>"
    batch = pa.RecordBatch.from_pydict({"page_kind": ["result"] * 200, "html": [html] * 200})
    found = list(page_ops._cards_task("html", "page_kind")([batch]))
    assert max(map(len, found)) <= page_ops.HELD_PAGES
    assert [c["title"] for b in found for cards in b["cards"].to_pylist() for c in cards] == ["a"] * 200
