"""The postings table: merges in any order, repeated merges, against a one-shot build."""

import datetime as dt
import shutil

from _support import assert_same_rows, folder, spark_rows
from spendcrawl import storage
from spendcrawl.functions import html
from spendcrawl.operators import postings
from spendcrawl.plans import crawl

CARD = (
    "capture_id long, fetched_at timestamp, card_pos int, id string, title string, "
    "company string, location string, url string, batch string"
)


def _cards(spark):
    day = dt.datetime(2026, 3, 2)
    rows = []
    for b in range(4):
        for k in range(5):
            at = day + dt.timedelta(days=b, hours=k)
            rows.append((b * 10 + k, at, k, str(k % 3), f"t{b}{k}", "C", "L", "u", f"b{b}"))
    rows.append((99, day + dt.timedelta(days=1), 0, "", "x", "C", "L", "u", "b1"))
    rows.append((98, day + dt.timedelta(days=2), 1, None, "x", "C", "L", "u", "b2"))
    return spark.createDataFrame(rows, CARD)


def test_merge_order_and_repeats_do_not_matter(spark, tmp_path):
    cards = _cards(spark)
    expected = spark_rows(postings.distinct_postings(cards))
    for n, order in enumerate([["b2", "b0"], ["b3", "b1", "b0"], ["b0", "b1", "b2", "b3"]]):
        location = str(tmp_path / f"t{n}")
        for batch in order:
            postings.merge_postings(cards.where(cards.batch == batch), location)
        result = postings.merge_postings(cards, location)
        assert_same_rows(spark_rows(result), expected)
        assert_same_rows(spark_rows(postings.merge_postings(cards, location)), expected)


def test_upsert_job_equals_distinct_postings(spark):
    path = folder("sf0.01")
    assert_same_rows(
        spark_rows(crawl.upsert_postings_table(spark, path)),
        spark_rows(crawl.distinct_postings(spark, path)),
    )


def test_landing_twice_leaves_table_unchanged(spark):
    path = folder("odd")
    first = spark_rows(crawl.land_capture_log(spark, path))
    assert_same_rows(spark_rows(crawl.land_capture_log(spark, path)), first)


def _no_page_is_read(*_):
    raise AssertionError("a page was read")


def test_merging_and_landing_again_read_no_page(spark, monkeypatch):
    path = folder("odd")
    merged, landed = (spark_rows(job(spark, path)) for job in (crawl.upsert_postings_table, crawl.land_capture_log))
    monkeypatch.setattr(html, "job_cards", _no_page_is_read)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    files = len(spark.read.parquet(storage.job_folder(spark, "capture_log", path)).inputFiles())
    try:
        assert_same_rows(spark_rows(crawl.upsert_postings_table(spark, path)), merged)
        assert_same_rows(spark_rows(crawl.land_capture_log(spark, path)), landed)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(spark.read.parquet(storage.job_folder(spark, "capture_log", path)).inputFiles()) == files


def test_half_a_version_is_never_read(spark, tmp_path):
    cards, location = _cards(spark), str(tmp_path / "t")
    postings.merge_postings(cards.where("batch = 'b0'"), location)
    before = spark_rows(postings.read_postings(spark, location))
    # What a merge leaves that dies while it moves its files into place.
    shutil.copytree(f"{location}/version=0", f"{location}/version=1", ignore=shutil.ignore_patterns("_SUCCESS", "part=batches"))
    assert_same_rows(spark_rows(postings.read_postings(spark, location)), before)
    assert_same_rows(spark_rows(postings.merge_postings(cards, location)), spark_rows(postings.distinct_postings(cards)))


def test_late_captures_of_a_merged_day_count(spark, tmp_path):
    log = spark.read.parquet(folder("odd") + "/page_captures.parquet")
    landing = str(tmp_path / "log")
    for part in (0, 1):
        log.where(f"capture_id % 2 = {part}").write.mode("append").parquet(landing + "/page_captures.parquet")
        merged = spark_rows(crawl.upsert_postings_table(spark, landing))
        assert_same_rows(merged, spark_rows(crawl.distinct_postings(spark, landing)))
