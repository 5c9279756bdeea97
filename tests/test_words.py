"""Word statistics of postings against direct counts over small made-up tables."""

import math
import random
import re
from itertools import product

import pytest

from spendcrawl.operators import words


def split(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    vocabulary = ["Data", "engineer", "SQL", "spark,", "über", "7", "(remote)", "data-driven", "Chef", "nurse"]
    return [" ".join(rng.choices(vocabulary, k=rng.randrange(12))) for _ in range(n)]


def test_best_postings_match_direct_scores(spark):
    postings = {str(n): text for n, text in enumerate(made_up_texts(60, 1))} | {"x": None, "y": postings_copy(1)}
    searches = [("Data Engineer", "Über"), ("data  engineer!", "ÜBER"), ("chef", ""), ("nothing", "here"), ("sql SQL", "7")]
    table = spark.createDataFrame(list(postings.items()), "id string, text string")
    found = words.best_postings(spark.createDataFrame(searches + searches[:1], "title string, location string"), table)
    lists = {k: split(v) for k, v in postings.items()}
    mean = sum(map(len, lists.values())) / len(lists)
    want = []
    for title, location in searches:
        scores = {}
        for w in set(split(title) + split(location)):
            n = sum(w in held for held in lists.values())
            for k, held in lists.items():
                if f := held.count(w):
                    gain = math.log(1 + (len(lists) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(held) / mean)
                    scores[k] = scores.get(k, 0) + gain
        best = sorted((-round(score, 6), k) for k, score in scores.items())[:10]
        want += [(title, location, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    got = sorted(map(tuple, found.collect()))
    assert [r[:4] for r in got] == [r[:4] for r in sorted(want)]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in sorted(want)], abs=2e-6)
    assert words.best_postings(spark.createDataFrame(searches, "title string, location string"), table.where("false")).count() == 0


def test_blocks_do_not_change_the_best_postings(spark, monkeypatch):
    texts = made_up_texts(40, 4)
    table = spark.createDataFrame([(str(n), texts[n % 40]) for n in range(400)], "id string, text string")
    searches = spark.createDataFrame([(t, "") for t in texts[:12]], "title string, location string")
    want = sorted(map(tuple, words.best_postings(searches, table).collect()))
    monkeypatch.setattr(words, "BLOCK_WORDS", 500)
    monkeypatch.setattr(words, "BLOCK_SEARCHES", 3)
    assert sorted(map(tuple, words.best_postings(searches, table).collect())) == want and want


def postings_copy(n):
    """The text of another posting, so that two postings tie."""
    return made_up_texts(60, 1)[n]


def test_title_words_match_direct_counts(spark):
    rows = list(zip(made_up_texts(80, 2), made_up_texts(80, 3))) + [(None, "data"), ("data", None)]
    found = words.words_by_title(spark.createDataFrame(rows, "title string, description string"))
    sets = [(set(split(t)), set(split(d))) for t, d in rows if t is not None and d is not None]
    want = {}
    for t, d in product({w for t, _ in sets for w in t}, {w for _, d in sets for w in d}):
        cells = [[sum((t in a) == x and (d in b) == y for a, b in sets) for y in (True, False)] for x in (True, False)]
        rows_, columns = [sum(r) for r in cells], [cells[0][k] + cells[1][k] for k in (0, 1)]
        if cells[0][0] and rows_[1] and cells[0][0] / rows_[0] > cells[1][0] / rows_[1]:
            score = 2 * sum(
                o * math.log(o * len(sets) / (rows_[x] * columns[y])) for x, r in enumerate(cells) for y, o in enumerate(r) if o
            )
            want[t, d] = (cells[0][0], cells[0][0] / rows_[0], cells[1][0] / rows_[1], round(score, 3))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
    assert got.keys() == want.keys() and want
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=2e-3)
    assert words.words_by_title(spark.createDataFrame([], "title string, description string")).count() == 0
