"""Staging, lookup and mart edge cases on small tables built here."""

from decimal import Decimal

import pytest

from spendcrawl.operators import cities as city_ops
from spendcrawl.operators import quality
from spendcrawl.operators import spend as spend_ops
from spendcrawl.operators.lookup import candidate_pairs, lookup_delimited
from spendcrawl.plans.spend import build_mart

DICTIONARY = ["BATH", "LONDON", "LONDONDERRY", "YORK"]


def _cities(spark, names):
    return spark.createDataFrame([(n,) for n in names], "city string")


def test_stage_cities_rules(spark):
    raw = _cities(
        spark, [" York* ", "England", "England*", "england", "*", None, "Wales*", "straße", "a\tb "]
    )
    got = [r.city for r in city_ops.stage_cities(raw).collect()]
    assert got == ["YORK", "ENGLAND", "ENGLAND", "", "WALES", "STRASSE", "A\tB"]


ADDRESS_CASES = [
    ("1 A ST,\nYORK,\nY1", "YORK"),
    ("1 A ST,\nYork,\nY1", "OTHER"),
    ("YORK,\nY1", "OTHER"),
    ("1 A ST,\nYORK", "OTHER"),
    ("1 A ST,\nNEW YORK,", "OTHER"),
    ("1 A ST,\nLONDONDERRY,", "LONDONDERRY"),
    ("1 A ST,\nBATH,\nYORK,", "YORK"),
    ("1 A ST,\r\nBATH,\r\nZ", "BATH"),
    ("", "OTHER"),
]


def test_lookup_cases(spark):
    rows = [(str(i), text) for i, (text, _) in enumerate(ADDRESS_CASES)]
    rows.append(("dup", ADDRESS_CASES[0][0]))
    df = spark.createDataFrame(rows, "k string, address string")
    terms = _cities(spark, DICTIONARY + ["YORK"])
    got = lookup_delimited(df, "address", terms, "city", "city")
    result = {r.k: r.city for r in got.collect()}
    assert len(got.collect()) == len(rows)
    for i, (_, expected) in enumerate(ADDRESS_CASES):
        assert result[str(i)] == expected
    assert result["dup"] == "YORK"


def test_terms_with_commas_or_line_feeds(spark):
    df = spark.createDataFrame([("x,\nST, ALBANS,\n",), ("x,\nA\nB,",)], "address string")
    terms = _cities(spark, ["ST, ALBANS", "A\nB", "ALBANS", "B"])
    got = sorted(r.city for r in lookup_delimited(df, "address", terms, "city", "city").collect())
    assert got == ["B", "ST, ALBANS"]
    pairs = {tuple(r) for r in candidate_pairs(df, "address", terms, "city").collect()}
    assert pairs == {("x,\nST, ALBANS,\n", "ST, ALBANS"), ("x,\nA\nB,", "A\nB"), ("x,\nA\nB,", "B")}


def test_empty_term_matches_line_feed_then_comma(spark):
    df = spark.createDataFrame([("a,\n,b",), ("a,b",)], "address string")
    got = [r.city for r in lookup_delimited(df, "address", _cities(spark, [""]), "city", "city").collect()]
    assert got == ["", "OTHER"]


def test_lookup_matches_substring_search(spark):
    import random

    rng = random.Random(5)
    names = ["BATH", "YORK", "LEEDS", "LEEDSX", "A%B", "A_B", "", "É"]
    rows = []
    for i in range(400):
        lines = [rng.choice(names + ["ZED", "york", " YORK"]) for _ in range(rng.randint(0, 4))]
        seps = [rng.choice([",\n", "\n", ",", ",\r\n"]) for _ in lines]
        rows.append((i, "".join(line + sep for line, sep in zip(lines, seps))))
    df = spark.createDataFrame(rows, "k int, address string")
    terms = _cities(spark, names)
    got = {r.k: r.city for r in lookup_delimited(df, "address", terms, "city", "city").collect()}
    brute = {}
    for k, text in rows:
        hits = [n for n in names if "\n" + n + "," in text]
        brute[k] = max(hits) if hits else "OTHER"
    assert got == brute


def test_amount_cast(spark):
    df = spark.createDataFrame([("12.50",), (" 1e3 ",), ("0.0000000005",), (None,)], "t string")
    got = [r.d for r in df.select(spend_ops.cast_amount("t").alias("d")).collect()]
    assert got == [Decimal("12.5"), Decimal("1000"), Decimal("1E-9"), None]
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "t string").select(spend_ops.cast_amount("t")).collect()


def test_mart_groups_by_amount_and_orders(spark, tmp_path):
    staged = spark.createDataFrame(
        [("a", "x", Decimal(10), "YORK"), ("b", "x", Decimal(10), "YORK"),
         ("c", "x", Decimal(15), "YORK"), ("d", "x", None, "BATH")],
        "company_id string, address string, total_spend decimal(38,9), city string",
    )
    rows = [tuple(r) for r in build_mart(staged, str(tmp_path / "mart"), "test_mart").collect()]
    assert rows == [("BATH", None), ("YORK", Decimal(15)), ("YORK", Decimal(20))]
    totals = {r.city: r.sum for r in spend_ops.spend_by_city(staged).collect()}
    assert totals == {"YORK": Decimal(35), "BATH": None}


def test_unique_check_ignores_nulls(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), (None,)], "company_id string")
    assert [tuple(r) for r in quality.check_unique(df, "company_id").collect()] == [("1", 2)]
    report = quality.run_checks(
        {"m": df},
        [quality.Rule("m", "company_id", "unique"), quality.Rule("m", "company_id", "not_null")],
    )
    got = {(r.test, r.failures, r.passed) for r in report.collect()}
    assert got == {("unique", 1, False), ("not_null", 2, False)}


def test_top_cities_breaks_ties_by_name(spark):
    totals = spark.createDataFrame(
        [(c, Decimal(v) if v is not None else None) for c, v in
         [("B", 5), ("A", 5), ("C", 7), ("D", None)] + [(f"Z{i}", 1) for i in range(12)]],
        "city string, sum decimal(38,9)",
    )
    got = [(r["rank"], r.city) for r in spend_ops.top_by_sum(totals, 10).collect()]
    assert got[:3] == [(1, "C"), (2, "A"), (3, "B")]
    assert [r for r, _ in got] == list(range(1, 11))


def test_candidate_pairs_match_substring_search(spark):
    import random

    rng = random.Random(9)
    names = ["BATH", "YORK", "LEEDS", "", "É", "A,B", "YORK\nBATH", "A,\nYORK", "BATH,"]
    rows = []
    for i in range(300):
        lines = [rng.choice(names + ["york", "ZED"]) for _ in range(rng.randint(0, 4))]
        rows.append(("".join(line + rng.choice([",\n", "\n", ","]) for line in lines),))
    rows.append((None,))
    df = spark.createDataFrame(rows, "address string")
    terms = _cities(spark, names + ["YORK"])
    got = {tuple(r) for r in candidate_pairs(df, "address", terms, "city").collect()}
    brute = {(t, n) for (t,) in rows if t is not None for n in names if "\n" + n + "," in t}
    assert got == brute
