"""Crawl-health jobs against brute-force pandas versions over the raw tables."""

import pandas as pd

from _support import assert_same_rows, folder, spark_rows
from spendcrawl.functions import html
from spendcrawl.operators import captures as capture_ops
from spendcrawl.plans import crawl, search

COUNT = ("span", "results-context-header__job-count")


def _log(name):
    return pd.read_parquet(f"{folder(name)}/page_captures.parquet").drop_duplicates("capture_id")


def test_offer_count_history_matches_brute_force(spark):
    log = _log("odd")
    first = log[(log.status == 200) & log.url.str.startswith("https://jobboard.example/jobs/search?")].copy()

    def count(page):
        text = html.first_text(page, *COUNT)
        if text is None:
            return 0
        digits = "".join(c for c in text if "0" <= c <= "9")
        return int(digits) if digits else None

    first["offer_count"] = [count(p) for p in first.html]
    first["day"] = first.fetched_at.dt.tz_convert("UTC").dt.date
    expected = []
    for (url, day), g in first.groupby(["url", "day"]):
        g = g.sort_values(["fetched_at", "capture_id"])
        readable = [c for c in g.offer_count if c is not None and c == c]
        latest = g.offer_count.iloc[-1]
        expected.append((
            url, day, len(g),
            None if latest is None or latest != latest else int(latest),
            min(readable) if readable else None,
            max(readable) if readable else None,
        ))
    assert_same_rows(spark_rows(crawl.offer_count_history(spark, folder("odd"))), expected)


def test_agent_rotation_balance_matches_brute_force(spark):
    log = _log("sf0.01")
    pool = [r.agent for r in search.user_agent_pool(spark, folder("sf0.01")).collect()]
    lines = pd.Series(pool).value_counts()
    expected = [
        (agent, int(n), int(lines.get(agent, 0)))
        for agent, n in log.user_agent.value_counts().items()
    ]
    assert_same_rows(spark_rows(search.agent_rotation_balance(spark, folder("sf0.01"))), expected)


def test_days_are_written_side_by_side_while_captures_land(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with capture_ops.open_writers(spark, 7):
        assert spark.conf.get(setting) == "7"
    assert spark.conf.get(setting) == before
