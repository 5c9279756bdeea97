"""User-agent pool filtering and reproducible assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendcrawl.operators.agents import agent_pool, filter_agent_lines
from spendcrawl.operators.lookup import assign_from_pool

DESKTOP = "Mozilla/5.0 (X11; Linux x86_64) Example/1.0 (KHTML, like Gecko) Browser/1.0"


def test_filter_rules(spark):
    lines = [
        (1, "  " + DESKTOP + "\t"),
        (2, "# " + DESKTOP),
        (3, "  #" + DESKTOP),
        (4, DESKTOP + " iPhone"),
        (5, DESKTOP.replace("Linux", "ANDROID")),
        (6, "x" * 59),
        (7, "x" * 60),
        (8, "　" + DESKTOP + "\x1f\r"),
        (9, ""),
        (10, DESKTOP),
    ]
    df = spark.createDataFrame(lines, "line_no long, line string")
    got = {r.line_no: r.agent for r in filter_agent_lines(df).collect()}
    assert sorted(got) == [1, 7, 8, 10]
    assert got[1] == got[8] == got[10] == DESKTOP


def test_empty_pool_fails(spark):
    df = spark.createDataFrame([(1, "# comment")], "line_no long, line string")
    with pytest.raises(ValueError):
        agent_pool(df)


def test_assignment_is_reproducible_and_fair(spark):
    pool = spark.createDataFrame([(i, f"agent{i % 4}") for i in range(5)], "line_no long, agent string")
    requests = spark.range(2000).select(F.col("id").alias("crawl_id"), F.lit("u").alias("url"))
    first = assign_from_pool(requests, ["crawl_id", "url"], pool, "agent", "line_no", "ua", seed=3)
    again = assign_from_pool(
        requests.repartition(7), ["crawl_id", "url"], pool.repartition(3), "agent", "line_no", "ua", seed=3
    )
    a = {r.crawl_id: r.ua for r in first.collect()}
    b = {r.crawl_id: r.ua for r in again.collect()}
    assert a == b and len(a) == 2000
    counts = Counter(a.values())
    # agent0 is listed twice, so it is drawn about twice as often.
    assert counts["agent0"] > 1.5 * counts["agent1"]
    assert max(counts.values()) <= 1.5 * 2000 * 2 / 5
