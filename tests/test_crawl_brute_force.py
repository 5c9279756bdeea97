"""Crawl-log jobs against brute-force pandas versions built on the reference walker."""

import pandas as pd
import pytest

import html_reference as walker
from _support import assert_same_rows, folder, spark_rows
from spendcrawl.plans import crawl, search

SITE = "https://jobboard.example"
FIRST = SITE + "/jobs/search?"
RESULT = SITE + "/jobs-guest/jobs/api/seeMoreJobPostings/search?"


@pytest.fixture(scope="module")
def log():
    frame = pd.read_parquet(f"{folder('odd')}/page_captures.parquet")
    frame["fetched_at"] = frame.fetched_at.dt.tz_convert("UTC").dt.tz_localize(None)
    frame = frame.drop_duplicates("capture_id")
    frame["fetched_at"] = [t.to_pydatetime() for t in frame.fetched_at]
    return frame


def _ok(log):
    return log[log.status == 200]


def _cards(log):
    rows = []
    for r in _ok(log).itertuples():
        first = r.url.startswith(FIRST)
        if not first and not r.url.startswith(RESULT):
            continue
        cards = walker.job_cards(r.html, first)
        if cards is None:
            rows.append((r.capture_id, None, None, None, None, None, None, "no results list", r.fetched_at))
            continue
        for c in cards:
            rows.append((r.capture_id, c["card_pos"], c["id"], c["title"], c["company"],
                         c["location"], c["url"], c["error"], r.fetched_at))
    return rows


def _count(page):
    text = walker.first_text(page, "span", "results-context-header__job-count")
    if text is None:
        return 0, None
    digits = "".join(ch for ch in text if "0" <= ch <= "9")
    return (int(digits), None) if digits else (None, "no digits")


def test_job_cards(spark, log):
    expected = [r[:8] for r in _cards(log)]
    assert_same_rows(spark_rows(crawl.job_cards(spark, folder("odd"))), expected)


def test_cards_per_page(spark, log):
    per_page = {}
    for r in _ok(log).itertuples():
        if r.url.startswith(FIRST) or r.url.startswith(RESULT):
            cards = walker.job_cards(r.html, r.url.startswith(FIRST))
            per_page[r.capture_id] = len(cards or [])
    assert_same_rows(spark_rows(crawl.cards_per_page(spark, folder("odd"))), list(per_page.items()))


def test_list_items(spark, log):
    expected = [
        (r.capture_id, pos, text)
        for r in _ok(log).itertuples()
        for pos, text in enumerate(walker.list_items(r.html))
    ]
    assert_same_rows(spark_rows(crawl.list_items(spark, folder("odd"))), expected)


def test_offer_counts_and_latest(spark, log):
    first = _ok(log)[_ok(log).url.str.startswith(FIRST)]
    expected = [(r.capture_id, r.url, *_count(r.html)) for r in first.itertuples()]
    assert_same_rows(spark_rows(crawl.offer_counts(spark, folder("odd"))), expected)
    latest = first.sort_values(["fetched_at", "capture_id"]).groupby("url").tail(1)
    want = [(r.url, r.capture_id, _count(r.html)[0]) for r in latest.itertuples()]
    got = crawl.latest_offer_counts(crawl.capture_log(spark, folder("odd"))).select("url", "capture_id", "offer_count")
    assert_same_rows(spark_rows(got), want)


def test_postings(spark, log):
    cards = [c for c in _cards(log) if c[2] not in (None, "")]
    by_id = {}
    for c in cards:
        by_id.setdefault(c[2], []).append(c)
    expected = []
    for ident, rows in by_id.items():
        latest = max(rows, key=lambda c: (c[8], c[0], -c[1]))
        times = [c[8] for c in rows]
        expected.append((ident, latest[3], latest[4], latest[5], latest[6], min(times), max(times), len(rows)))
    assert_same_rows(spark_rows(crawl.distinct_postings(spark, folder("odd"))), expected)
    urls = [(i, SITE + "/jobs-guest/jobs/api/jobPosting/" + i) for i in by_id]
    assert_same_rows(spark_rows(crawl.detail_urls(spark, folder("odd"))), urls)
    companies = {}
    for c in _cards(log):
        if c[4] is not None:
            companies.setdefault(c[4], set())
            if c[2] not in (None, ""):
                companies[c[4]].add(c[2])
    assert_same_rows(
        spark_rows(crawl.postings_by_company(spark, folder("odd"))),
        [(k, len(v)) for k, v in companies.items()],
    )


def test_card_field_gaps(spark, log):
    cards = [c for c in _cards(log) if c[1] is not None]
    expected = [(name, len(cards), sum(1 for c in cards if c[i] is None))
                for name, i in [("id", 2), ("title", 3), ("company", 4), ("location", 5), ("url", 6)]]
    expected.append(("error", len(cards), sum(1 for c in cards if c[7] is not None)))
    assert_same_rows(spark_rows(crawl.card_field_gaps(spark, folder("odd"))), expected)


def test_search_outcomes_cover_every_accepted_search(spark):
    outcomes = search.search_offer_counts(spark, folder("odd"))
    valid = search.valid_searches(spark, folder("odd")).select("search_id").distinct()
    assert outcomes.count() == valid.count()
    assert outcomes.select("search_id").distinct().count() == outcomes.count()


def test_detail_pages_and_new_postings(spark, log):
    ids = {c[2] for c in _cards(log) if c[2] not in (None, "")}
    detail = _ok(log)[_ok(log).url.str.startswith(SITE + "/jobs-guest/jobs/api/jobPosting/")]
    latest = detail.sort_values(["fetched_at", "capture_id"]).groupby("url").tail(1).set_index("url")
    expected = []
    for ident in ids:
        url = SITE + "/jobs-guest/jobs/api/jobPosting/" + ident
        if url in latest.index:
            row = latest.loc[url]
            expected.append((ident, url, int(row.capture_id), row.fetched_at, row.html))
        else:
            expected.append((ident, url, None, None, None))
    assert_same_rows(spark_rows(crawl.detail_page_captures(spark, folder("odd"))), expected)
    first_seen = {}
    for c in _cards(log):
        if c[2] not in (None, ""):
            first_seen[c[2]] = min(first_seen.get(c[2], c[8]), c[8])
    per_day = pd.Series([t.date() for t in first_seen.values()]).value_counts()
    assert_same_rows(
        spark_rows(crawl.new_postings_per_day(spark, folder("odd"))),
        [(day, int(n)) for day, n in per_day.items()],
    )


def test_approximate_counts_stay_within_five_percent(spark, log):
    exact = {}
    for c in _cards(log):
        if c[5] is not None:
            exact.setdefault(c[5], set())
            if c[2] not in (None, ""):
                exact[c[5]].add(c[2])
    got = {r.location: r.postings for r in crawl.approx_distinct_postings_by_location(spark, folder("odd")).collect()}
    assert set(got) == set(exact)
    for location, ids in exact.items():
        assert abs(got[location] - len(ids)) <= 0.05 * len(ids)
    from spendcrawl.plans import spend

    exact_companies = {r.city: r.companies for r in spend.distinct_companies_per_city(spark, folder("odd")).collect()}
    approx = {r.city: r.companies for r in spend.approx_companies_per_city(spark, folder("odd")).collect()}
    assert set(approx) == set(exact_companies)
    for city, n in exact_companies.items():
        assert abs(approx[city] - n) <= 0.05 * n
