"""Repeating stretches of words against a brute-force search by definition."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcrawl.llm import periods


def runs_by_definition(words, least=12):
    """Every stretch of each period that no neighbour continues, unless a smaller period explains it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up_texts():
    rng = random.Random(5)
    texts = ["a " * 12, "a " * 11, "a b " * 6, "x " + "a b c " * 5 + "a d", "a b a b a a b a b a " * 4, "one two three"]
    for _ in range(150):
        words = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 25)
            words[at:at] = words[at : at + size] * rng.randrange(1, 5)
        texts.append(" ".join(words))
    return texts


def test_runs_match_their_definition(spark, documents):
    texts = [None, "", " \n\t", "a\x0bb\x1cc\td", "Ünïcode 日本 " * 20, *made_up_texts()]
    rows = [(n, t, "s") for n, t in enumerate(texts)]
    rows.append(rows[-1])  # a repeated row
    found = periods.find_runs(documents(rows).repartition(2)).collect()
    assert sorted(r.doc_id for r in found) == sorted(n for n, *_ in rows)
    for r in found:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        want = runs_by_definition(words)
        assert [tuple(x) for x in r.runs] == want
        assert r.text == collapsed(words, want)
    assert periods.find_runs(documents([])).count() == 0


@pytest.mark.parametrize("slice_words", [1, 50, 1 << 18])
def test_slices_do_not_change_runs(monkeypatch, slice_words):
    monkeypatch.setattr(periods, "SLICE_WORDS", slice_words)
    texts = [t.encode() for t in made_up_texts()]
    found = []
    for words, codes, starts in periods._slices(texts):
        runs = periods.runs_of(codes)
        for k, own in enumerate(words):
            found.append([(a - starts[k], n, p) for a, n, p in runs if starts[k] <= a < starts[k + 1]])
    assert found == [runs_by_definition(t.split()) for t in texts]


def test_very_long_texts():
    assert periods.runs_of(np.array([0] * 300_000 + [1])) == [(0, 300_000, 1)]
    cycle = np.append(np.tile(np.arange(700), 300), 700)
    assert periods.runs_of(cycle) == [(0, 210_000, 700)]


def test_digests_describe_the_longest_run(spark, documents):
    texts = ["x " + "a b c " * 5, "no run here", ("a " * 12 + "b ") + "a " * 12]
    rows = periods.run_digests(periods.find_runs(documents([(n, t, "s") for n, t in enumerate(texts)])))
    rows = rows.withColumn("same", F.col("runs_sha256") == F.sha2(F.lit("1,15,3\n"), 256)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] + (r.same,) for r in rows] == [
        (1, 1, 15, 3, 5000, True),
        (0, None, None, None, None, False),
        (2, 0, 12, 1, 12000, False),
    ]
