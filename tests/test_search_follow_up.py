"""Jobs that follow searches and postings over time, against plain Python over the crawl log's cards."""

from urllib.parse import quote_plus

import numpy as np
import pytest

from _support import folder
from spendcrawl.functions.html import texts_by_class
from spendcrawl.operators import searches as search_ops
from spendcrawl.operators.roles import group_titles
from spendcrawl.operators.spend import spend_by_place
from spendcrawl.plans import crawl, search
from spendcrawl.tables import read_table

SITE = "https://jobboard.example/jobs/search?"
PAGED = "https://jobboard.example/jobs-guest/jobs/api/seeMoreJobPostings/search?"


@pytest.fixture(scope="module")
def pages(spark):
    """Successful result pages of the odd tables by capture id, with their posting ids (None: no list)."""
    log = read_table(spark, folder("odd"), "page_captures").drop("html").where("status = 200").distinct()
    found = {r.capture_id: r.asDict() | {"ids": set()} for r in log.collect()}
    for card in crawl.job_cards(spark, folder("odd")).collect():
        if card.card_pos is None:
            found[card.capture_id]["ids"] = None
        elif card.id:
            found[card.capture_id]["ids"].add(card.id)
    return sorted(found.values(), key=lambda p: (p["fetched_at"], p["capture_id"]))


def test_first_page_changes(spark, pages):
    last, expected = {}, set()
    for page in pages:
        url, ids = page["url"], page["ids"]
        if not url.startswith(SITE) or ids is None:
            continue
        if url in last:
            before, old = last[url]
            expected |= {(url, page["capture_id"], before, i, "new") for i in ids - old}
            expected |= {(url, page["capture_id"], before, i, "gone") for i in old - ids}
        last[url] = page["capture_id"], ids
    got = [tuple(r) for r in crawl.first_page_changes(spark, folder("odd")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_crawl_coverage(spark, pages):
    counts = {r.capture_id: r.offer_count for r in crawl.offer_counts(spark, folder("odd")).collect()}
    first = {(p["crawl_id"], p["url"]): p for p in pages if p["url"].startswith(SITE)}
    expected = set()
    for (crawl_id, url), page in first.items():
        n = counts[page["capture_id"]]
        planned = {f"{PAGED}{url[len(SITE):]}&position=1&pageNum=0&start={k}" for k in range(0, n or 0, 10)}
        fetched = [p for p in pages if p["crawl_id"] == crawl_id and p["url"] in planned]
        ids = set().union(page["ids"] or (), *(p["ids"] for p in fetched))
        expected.add((crawl_id, url, n, len(planned), len({p["url"] for p in fetched}), len(ids)))
    got = [tuple(r) for r in crawl.crawl_coverage(spark, folder("odd")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def _covered(sets):
    out = set()
    for a, ids in sets.items():
        over = [(-len(o), b) for b, o in sets.items() if b != a and ids <= o and (len(o) > len(ids) or b < a)]
        if ids and over:
            out.add((a, len(ids), min(over)[1]))
    return out


def test_redundant_searches(spark, pages):
    latest = {p["url"]: p["ids"] or set() for p in pages}
    sets = {url: set(ids) for url, ids in latest.items() if url.startswith(SITE)}
    for url, ids in latest.items():
        query, _, offset = url.removeprefix(PAGED).rpartition("&position=1&pageNum=0&start=")
        if url.startswith(PAGED) and offset.isdigit() and SITE + query in sets:
            sets[SITE + query] |= ids
    got = {tuple(r) for r in crawl.redundant_searches(spark, folder("odd")).collect()}
    assert got == _covered(sets) and got


def test_covered_sets_with_equal_and_nested_sets(spark):
    sets = {"a": {1, 2}, "b": {1, 2}, "c": {1, 2, 3}, "d": {1, 2, 4}, "e": {5}, "f": {5}, "g": {6}, "h": {1}}
    rows = [(url, str(i)) for url, ids in sets.items() for i in ids]
    got = {tuple(r) for r in crawl.covered_sets(spark.createDataFrame(rows, "url string, id string")).collect()}
    assert got == _covered(sets)


def test_detail_texts():
    classes = {"title": "t", "company": "c", "description": "d", "none": "n"}
    # A made-up page: entities, comments, scripts, unclosed tags, a class among several.
    page = (
        "<script><b class='t'>no</b></script><h1 class='x t'> A &amp;amp; B<!-- c -->C </h1><h1 class='t'>2</h1>"
        "<a class=c></a><div class='d'><p>1<2<br><li>A</li><li>B<style>x</style></li></div>after"
    )
    assert texts_by_class(page, classes) == {"title": "A &amp; B C", "company": "", "description": "1<2 A B", "none": None}
    assert set(texts_by_class(None, classes).values()) == {None}


def test_posting_details_are_read_from_the_latest_page(spark, pages):
    prefix = "https://jobboard.example/jobs-guest/jobs/api/jobPosting/"
    latest = {p["url"].removeprefix(prefix): p["capture_id"] for p in pages if p["url"].startswith(prefix)}
    rows = crawl.posting_details(spark, folder("odd")).collect()
    assert len(rows) == len(latest) and {r.id: r.capture_id for r in rows} == latest
    assert any(r.description for r in rows)


def test_overrides_keep_saved_values_where_unset(spark):
    rows = [
        (1, None, None, None, None, None),
        (2, "   ", "", -1, "ALL", "REMOTE"),
        (3, "C++ & é", "Bath", 0, "DAY", ""),
        (4, "x", "y", 500, "week", None),
        (5, "x", "y", 5, None, "remote"),
    ]
    df = spark.createDataFrame(rows, "search_id long, title string, location string, distance int, time_posted string, remote_mode string")
    saved = {"title": "Data Engineer", "location": "Paris", "distance": 10, "time_posted": "WEEK", "remote_mode": "ALL"}
    made = search_ops.override_search(df, saved).select("search_id", search_ops.search_url().alias("url"))
    urls = {r.search_id: r.url for r in made.collect()}
    assert urls[1] == SITE + "keywords=Data+Engineer&location=Paris&distance=10&f_TPR=r604800"
    assert urls[2] == SITE + "keywords=+++&location=Paris&distance=-1&f_TPR=r604800&f_WT=3"
    assert urls[3] == SITE + f"keywords={quote_plus('C++ & é')}&location=Bath&distance=0&f_TPR=r86400"
    rows = search.search_url_overrides(spark, folder("odd")).join(read_table(spark, folder("odd"), "search_specs"), "search_id")
    for r in rows.collect():
        known = r.time_posted in (None, "", "ALL", "DAY", "WEEK", "MONTH") and r.remote_mode in (None, "", "ALL", "ONSITE", "HYBRID", "REMOTE")
        assert (r.url is not None) == known


def test_places_of_unmatched_addresses(spark):
    rows = [
        ("1 A ST,\nKELBY,\nKB1 2AA", 5), ("1 A ST,\nKELBY,\nKB1 2AA", None), ("2 B, C\nD", 1),
        ("X\n YORK \t,Z,\nNO", 2), ("", None), ("A\n,B", 3),
    ]
    staged = spark.createDataFrame(rows, "address string, amount int").selectExpr("address", "cast(amount as decimal(38,9)) total_spend")
    cities = spark.createDataFrame([("YORK",), ("YORK",), ("BATH",)], "city string")
    got = {(r.place, r.addresses, None if r.spend is None else int(r.spend), r.in_dictionary) for r in spend_by_place(staged, cities).collect()}
    assert got == {("KELBY", 2, 5, False), (None, 2, 1, False), ("YORK", 1, 2, True), ("", 1, 3, False)}


def _spread(rows, groups):
    return sum(((rows[groups == g] - rows[groups == g].mean(0)) ** 2).sum() for g in set(groups))


def test_titles_with_the_same_words_share_a_role(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    titles = [" ".join(rng.choice(words[k % 20 * 2 : k % 20 * 2 + 4], 3)) for k in range(400)]
    rows = [(str(k), t) for k, t in enumerate(titles)] + [("a", "Data  ENGINEER"), ("b", "engineer data data"), ("c", " "), ("d", "")]
    role = {r.id: r.role for r in group_titles(spark.createDataFrame(rows, "id string, title string")).collect()}
    assert len(role) == len(rows) and set(role.values()) <= set(range(20))
    assert role["a"] == role["b"] and role["c"] == role["d"]
    vectors = np.array([[w in t.split() for w in words] for t in titles], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    families = np.arange(400) % 20
    found = np.array([role[str(k)] for k in range(400)])
    one, best = _spread(vectors, np.zeros(400)), _spread(vectors, families)
    assert _spread(vectors, found) <= best + 0.4 * (one - best)
    assert group_titles(spark.createDataFrame([], "id string, title string")).count() == 0
