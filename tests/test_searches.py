"""Search validation and URL building on small tables built here."""

import random
from urllib.parse import quote_plus

from pyspark.sql import functions as F

from spendcrawl.functions.text import form_encode, strip_whitespace
from spendcrawl.operators import searches as ops

SPEC = "search_id long, title string, location string, distance int, time_posted string, remote_mode string"


def _specs(spark, rows):
    return spark.createDataFrame(rows, SPEC)


def test_validation_edges(spark):
    rows = [
        (1, "", "Paris", None, None, None),
        (2, "  ", "Paris", None, None, None),
        (3, "T", "P", -1, None, None),
        (4, "T", "P", 0, "ALL", "ALL"),
        (5, "T", "P", 100, "DAY", "ONSITE"),
        (6, "T", "P", 101, "week", "FLEX"),
        (7, None, None, None, " WEEK", ""),
    ]
    valid = {r.search_id: tuple(r) for r in ops.validate_searches(_specs(spark, rows)).collect()}
    assert sorted(valid) == [2, 4, 5]
    assert valid[2] == (2, "", "Paris", 10, "ALL", "ALL")
    rejected = {r.search_id: r.errors for r in ops.reject_searches(_specs(spark, rows)).collect()}
    assert rejected == {
        1: ["title"],
        3: ["distance"],
        6: ["distance", "time_posted", "remote_mode"],
        7: ["title", "location", "time_posted", "remote_mode"],
    }


def test_search_url_examples(spark):
    rows = [(1, "Data Engineer", "Paris", None, "WEEK", None), (2, "a b*~", "x", 5, "ALL", "REMOTE")]
    valid = ops.validate_searches(_specs(spark, rows))
    urls = {r.search_id: r.url for r in valid.select("search_id", ops.search_url().alias("url")).collect()}
    assert urls[1] == (
        "https://jobboard.example/jobs/search?keywords=Data+Engineer&location=Paris"
        "&distance=10&f_TPR=r604800"
    )
    assert urls[2].startswith("https://jobboard.example/jobs/search?keywords=a+b%2A~&location=x&distance=5")
    assert urls[2].endswith("&f_WT=3")
    paged = valid.select(ops.search_url(offset=F.lit(0)).alias("u")).collect()
    assert paged[0].u.startswith("https://jobboard.example/jobs-guest/jobs/api/seeMoreJobPostings/search?keywords=")
    assert paged[0].u.endswith("&position=1&pageNum=0&start=0")


def test_notebook_url_example(spark):
    rows = [(1, "Data Engineer", "France", None, None, None), (2, "x", "y", -3, "week", "ONSITE")]
    got = {r.search_id: r.u for r in _specs(spark, rows).select("search_id", ops.search_url_notebook().alias("u")).collect()}
    assert got[1] == (
        "https://jobboard.example/jobs/search?keywords=Data%20Engineer&location=France"
        "&distance=10&f_TPR=&f_WT="
    )
    assert got[2].endswith("&distance=-3&f_TPR=&f_WT=")


def test_form_encoding_matches_quote_plus(spark):
    rng = random.Random(11)
    alphabet = [chr(c) for c in range(1, 0x250)] + ["€", "日", "😀"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.e for r in df.select(form_encode("t").alias("e")).collect()]
    assert got == [quote_plus(t) for t in texts]


def test_strip_matches_python(spark):
    texts = [" \t\x1fa b　", "\x85x\xa0", "​x", "x\r\n", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip_whitespace("t").alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_page_offsets(spark):
    df = spark.createDataFrame([(0,), (10,), (25,), (None,)], "n long")
    got = [r.o for r in df.select(ops.page_offsets(F.col("n")).alias("o")).collect()]
    assert got == [[], [0], [0, 10, 20], []]


def test_empty_search_message(spark):
    df = spark.createDataFrame(
        [("T", "P", 10, "", "2", "u")],
        "title string, location string, distance int, time_code string, remote_code string, url string",
    )
    msg = df.select(ops.empty_search_message().alias("m")).first().m
    assert msg == (
        'No offers were found (0 resultados) fortitle="T", location="P", distance=10, '
        "time posted=, remote mode=2. URL: u"
    )


def test_strict_empty_search_fails_the_job(spark):
    import pytest

    from spendcrawl.plans.search import empty_searches

    outcomes = spark.createDataFrame(
        [(1, "T", "P", 10, "", "", "u", "empty"), (2, "T", "P", 10, "", "", "v", "offers")],
        "search_id long, title string, location string, distance int, time_code string, "
        "remote_code string, url string, outcome string",
    )
    assert [r.search_id for r in empty_searches(outcomes).collect()] == [1]
    with pytest.raises(Exception, match="No offers were found"):
        empty_searches(outcomes, strict=True).collect()


def test_unknown_fields_are_rejected(spark):
    import pytest

    df = spark.createDataFrame([(1, "T", "P", 10, "ALL", "ALL", "x")], SPEC + ", salary string")
    with pytest.raises(ValueError, match="unknown search fields"):
        ops.validate_searches(df)
