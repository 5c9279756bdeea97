"""Packing, line removal, near duplicates, mixing and text figures against brute force."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcrawl.llm import lines, mixing, neardup, packing, rules, textstats, tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the tests: no text, blanks, odd spaces, repeats, scripts beyond Latin-1.
ODD = [None, "", " ", "\n\n", "a", "a\x0bb\x1cc\td", "Ünïcode ΣΑΣ 日本語", "<|endoftext|> it's", "word " * 9000]


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_packing_round_trip(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = [(n, t, "s") for n, t in enumerate(ODD + [" ".join(words(k, k)) for k in range(1, 120)])]
    rows.append(rows[-1])  # a repeated row is packed twice
    packed = packing.pack_documents(documents(rows), TOKENIZER, length=256, with_ids=True).collect()
    sequences, texts = defaultdict(dict), defaultdict(list)
    for r in packed:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        assert r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = r.length
        texts[r.doc_id].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts.items()):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id, text, _ in rows[:-2]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(texts[doc_id])
        assert np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist() == want
        assert [p[1] for p in pieces] == list(range(0, len(want), 256))
    assert len(texts[rows[-1][0]]) == 2 * -(-(len(tokenizer.encode(rows[-1][1], add_special_tokens=False).ids) + 1) // 256)
    assert len(sequences) <= 1.05 * sum(r.length for r in packed) / 256 + 2


@pytest.mark.parametrize("sizes", [[70] * 20_000, [65 + n % 16 for n in range(10_000)] + [4000] * 180, [1, 4096, 4095, 1, 2048, 2048, 3]])
def test_packing_leaves_no_room_unused(spark, sizes):
    items = spark.createDataFrame(list(enumerate(sizes)), "item long, size long")
    bins = defaultdict(list)
    for item, number, offset in packing.best_fit(items, 4096).collect():
        bins[number].append((offset, sizes[item]))
    assert sum(map(len, bins.values())) == len(sizes)
    for parts in bins.values():
        ends = [0, *np.cumsum([size for _, size in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(bins) <= 1.02 * sum(sizes) / 4096 + 1


def test_shared_lines(spark, documents):
    long, other = "This line is Shared by many documents, word by word", "é" * 39
    texts = [f"{long}\nown {n}\n  {long.upper()}\t\n{other}" for n in range(5)] + ODD + [long + "!"] * 4
    rows = [(n, t, "s") for n, t in enumerate(texts)]
    got = {r.doc.doc_id: r for r in lines.drop_shared_lines(documents(rows)).collect()}
    for doc_id, text, _ in rows:
        dropped = 2 if doc_id < 4 else 0
        assert (got[doc_id].n_lines, got[doc_id].n_dropped) == ((text or "").count("\n") + 1, dropped)
        assert got[doc_id].text == (f"own {doc_id}\n{other}" if dropped else text or "")
    assert lines.drop_shared_lines(documents([])).count() == 0


def test_near_duplicates(spark, documents):
    texts = list(ODD)
    for group in range(6):  # an original with edited copies: linked through it, not all to each other
        base = words(120, group)
        texts.append(" ".join(base))
        for copy in range(7):
            edited = list(base)
            edited[copy * 15] = edited[copy * 15 + 7] = f"edit{copy}"
            texts.append(" ".join(edited))
    rows = [(n, t, "s") for n, t in enumerate(texts)]
    runs = {}
    for n, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs[n] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else {()}
    group = {n: n for n in runs}
    for a, b in combinations(runs, 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            group = {n: min(group[a], group[b]) if g in (group[a], group[b]) else g for n, g in group.items()}
    assert dict(neardup.near_duplicates(documents(rows)).collect()) == group
    kept = neardup.keep_one_of_each(documents(rows + rows[:20]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert neardup.near_duplicates(documents([])).count() == 0


def test_near_duplicates_among_form_letters(spark, documents):
    # Made-up copies of one letter with 3 to 12 words changed: most resemble each other, few enough to be linked.
    rng, letter, texts = random.Random(4), words(300, 1), []
    for n in range(1500):
        copy = list(letter)
        for at in rng.sample(range(300), rng.randint(3, 12)):
            copy[at] = f"{n}at{at}"
        texts.append(copy)
    number = defaultdict(lambda: len(number))
    runs = [{number[tuple(t[k : k + 5])] for k in range(296)} for t in texts]
    common = {run: k for k, run in enumerate(run for run, n in Counter(r for s in runs for r in s).items() if n > 1)}
    holds = np.zeros((len(runs), len(common)), np.float32)
    for n, own in enumerate(runs):
        holds[n, [common[r] for r in own if r in common]] = 1
    both, sizes = holds @ holds.T, np.array([len(r) for r in runs])
    similar = both >= 0.8 * (sizes[:, None] + sizes - both)
    group = np.arange(len(runs))
    while True:
        lower = np.minimum(group, np.where(similar, group, len(runs)).min(axis=1))
        if (lower == group).all():
            break
        group = lower
    got = neardup.near_duplicates(documents([(n, " ".join(t), "s") for n, t in enumerate(texts)]))
    assert dict(got.collect()) == dict(enumerate(group.tolist()))


def test_letters_of_one_form_that_are_no_copies_share_no_rare_run(spark):
    # Made-up letters: 200 runs of the form and 100 of their own each, so any two are half alike.
    rng = np.random.default_rng(6)
    form = rng.integers(0, 2**63, 200).astype(np.uint64)
    letters = [(n, n, neardup.pack_runs(np.append(form, rng.integers(0, 2**63, 100).astype(np.uint64)))) for n in range(3000)]
    copy = (3000, 3000, letters[7][2])
    texts = spark.createDataFrame([*letters, copy], "doc_id long, group long, runs binary")
    lists = neardup.rare_runs(texts, 0.8).groupBy("list").count()
    assert lists.agg(F.max("count")).first()[0] <= 3
    assert neardup._join_similar(texts, 0.8).collect() == [(7, 3000)]


def test_repeats_count_when_runs_are_weighed(spark, documents):
    # The same runs, but one text says most of them three times.
    once, twice = " ".join(words(60, 1)), " ".join(words(60, 2))
    rows = [(1, f"{once} {twice}", "s"), (2, f"{once} {once} {once} {twice}", "s"), (3, f"{once} {once} {once} {twice} end", "s")]
    assert dict(neardup.near_duplicates(documents(rows), weigh_repeats=True).collect()) == {1: 1, 2: 2, 3: 2}
    assert dict(neardup.near_duplicates(documents(rows)).collect()) == {1: 1, 2: 1, 3: 1}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(1, 2**62, 60).astype(np.uint64)
    a = rng.uniform(0.1, 9, 60)
    b = a * rng.uniform(0.5, 1.5, 60)
    same = neardup.dart_minhash(elements, a, 4000) == neardup.dart_minhash(elements, b, 4000)
    assert abs(same.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_mix_meets_targets(spark, documents):
    rows = [(n, " ".join(words(n % 37, n)), f"s{n % 3}") for n in range(600)]
    rows += [(1000 + n, "same size " * 5, None) for n in range(50)] + [(2000, "tiny one", "z"), (2001, None, "z")]
    mixed = mixing.mix_sources(documents(rows)).collect()
    assert sorted(mixed) == sorted(mixing.mix_sources(documents(rows[::-1])).collect())
    total, sizes, taken, target = 0, Counter(), Counter(), {}
    for r in mixed:
        assert r.taken == r.copies * r.size <= 3 * r.size
        total += r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[n % 3] for n, s in enumerate(order)}
    want, free = {}, set(order)
    while free:
        share = (total - sum(want.values())) / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share > 3 * sizes[s]}
        want |= {s: 3 * sizes[s] for s in full} or {s: weight[s] * share for s in free}
        free = free - full if full else set()
    for s in order:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 6
    again = mixing.mixed_documents(documents(rows)).groupBy("doc_id").count()
    assert dict(again.collect()) == {r.doc_id: r.copies for r in mixed if r.copies}
    assert mixing.mix_sources(documents([])).count() == 0


def test_text_figures():
    rng = random.Random(3)
    parts = ["a ", "b ", "é\n", "#|\n", "a b a b a ", "\t", "\x0b", "\x1c", "　"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if windows[tuple(w[k : k + 5])] > 1 for j in range(5)}
        seen, again = set(), 0
        for line in text.split("\n"):
            again += line in seen and bool(re.search(r"[^\x20\x09-\x0D]", line))
            seen.add(line)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert textstats.measure(text)[:5] == (len(w), sum(map(len, w)), symbols, again, len(repeated))


def test_cutoffs_are_proven():
    assert rules.at_most(0, 100, 0.05) == pytest.approx(0.95**100)
    assert rules.at_most(100, 100, 0.05) == pytest.approx(1)
    # 1,000 good documents, 3 of them noisy; 100 bad ones, all noisier.
    assert rules.choose_cutoff({0: 997, 50: 3}, {80: 100}, 0.02, 0.01)[1] == 79
    assert rules.choose_cutoff({0: 10}, {80: 100}, 0.02, 0.01)[1] is None  # too few to prove anything


def test_rules_spare_strata_without_labels(spark, documents):
    docs = documents([(n, "good plain text of some more words than ten " + str(n), "s") for n in range(600)] + [(900 + n, "bad!!! " * 3 + " ".join(words(20, n)), "s") for n in range(50)])
    stats = textstats.text_stats(docs, "lang").withColumnRenamed("lang", "stratum").cache()
    labels = stats.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    judged = rules.apply_rules(stats, rules.fit_cutoffs(stats, labels))
    assert judged.where("kept <> (doc_id < 900)").count() == 0
    elsewhere = rules.apply_rules(stats.withColumn("stratum", F.lit(None).cast("string")), rules.fit_cutoffs(stats, labels))
    assert elsewhere.where("not kept").count() == 0


def test_rules_judge_small_strata_and_texts_without_one(spark, documents):
    # Made-up texts and labels: 300 good ones in "de", 230 without a language, 120 each in "it" and "pt".
    langs = ["de"] * 300 + [None] * 230 + ["it"] * 120 + ["pt"] * 120
    rows = [(n, "good plain text of some more words than ten " + str(n), lang) for n, lang in enumerate(langs)]
    rows += [(900 + n, " ".join(f"bad!!! {k}{n}" for k in "abcdefgh"), lang) for n, lang in enumerate(["de", None, "it", "pt"] * 5)]
    docs = documents(rows).withColumn("lang", F.col("source"))
    stats = textstats.text_stats(docs, "lang").withColumnRenamed("lang", "stratum").cache()
    labels = stats.select("doc_id", (F.col("doc_id") < 900).cast("int").alias("quality"))
    judged = rules.apply_rules(stats, rules.fit_cutoffs(stats, labels))
    assert judged.where("base_failed").count() == 0
    assert judged.count() == len(rows) and judged.where("kept <> (doc_id < 900)").count() == 0


def test_labels_that_prove_cutoffs_have_no_say_in_the_formula(spark, documents):
    # Made-up labels: bad texts repeat every line, good ones none. Only some labels may set the weight of repeats.
    line = "a plain line of words without any symbol in it number"
    rows = [(n, "\n".join(f"{line} {n} {k if n < 2000 else 0}" for k in range(2)), "s") for n in range(2200)]
    stats = textstats.text_stats(documents(rows), "lang").withColumnRenamed("lang", "stratum")
    stats = stats.withColumn("n_repeat_words", F.lit(0)).cache()
    labels = stats.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"))
    cutoffs = rules.fit_cutoffs(stats, labels)
    assert cutoffs.first().weight > 0
    assert rules.apply_rules(stats, cutoffs).where("kept <> (doc_id < 2000)").count() == 0
    proving = labels.where("pmod(xxhash64(doc_id), 4) <> 0")
    assert rules.fit_cutoffs(stats, proving).first().weight == 0


def test_digests_do_not_depend_on_order(spark, documents):
    rows = [(n, f"line {n % 3}\n" * 3, "s") for n in range(20)]
    digest = lambda rows: {r[0]: r[1] for r in lines.drop_shared_lines(documents(rows), 3, 2).select("doc.doc_id", "text").collect()}
    assert digest(rows) == digest(rows[::-1])
    assert hashlib.sha256(digest(rows)[19].encode()).hexdigest()


def test_documents_with_very_many_shared_lines(spark, documents):
    shared = [f"this line number {n} is long enough and stands in every document" for n in range(3000)]
    rows = [(k, "\n".join(x for n, line in enumerate(shared) for x in (line, f"{k} {n}")), "s") for k in range(5)]
    got = {r.doc.doc_id: r for r in lines.drop_shared_lines(documents(rows)).collect()}
    for k in range(4):
        assert got[k].n_dropped == 3000
        assert got[k].text == "\n".join(f"{k} {n}" for n in range(3000))
    assert got[4].n_dropped == 0 and got[4].text == rows[4][1]


def test_runs_are_read_only_for_pairs_that_sketches_allow(spark, monkeypatch):
    # Made-up letters of one form, any two 0.7 alike, and a copy of one with five runs changed.
    rng = np.random.default_rng(8)
    new = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    form = new(280)
    letters = [np.append(form, new(60)) for _ in range(40)]
    letters.append(np.append(letters[7][5:], new(5)))
    texts = spark.createDataFrame([(n, n, neardup.pack_runs(t)) for n, t in enumerate(letters)], "doc_id long, group long, runs binary")
    read, check = [], neardup._similar
    monkeypatch.setattr(neardup, "_similar", lambda pairs, *rest: read.extend(pairs.select("a", "b").collect()) or check(pairs, *rest))
    assert neardup._join_similar(texts, 0.8).collect() == [(7, 40)]
    assert read == [(7, 40)]


def test_sketches_never_rule_out_similar_sets():
    rng = np.random.default_rng(9)
    for size in (1, 5, 60, 700, 5000):
        runs = rng.integers(0, 2**32, size).astype(np.uint32)
        sets = [np.unique(runs), np.unique(runs[: -(-size * 4 // 5)])]
        sketches = [neardup.sketch_runs(s) for s in sets]
        a, b = neardup.maybe_similar(np.arange(2), np.array([len(s) for s in sets]), sketches, 0.8)
        assert list(zip(a, b))[0] == (0, 1)


def test_words_that_occur_once_do_not_fill_the_memory():
    encode = tokens.TokenEncoder(TOKENIZER)
    first = encode.encode("word 0 and more")
    for n in range(0, 300_000, 5000):
        encode.encode(" ".join(map(str, range(n, n + 5000))))
        assert len(encode._ids) < 210_000
    assert encode.encode("word 0 and more") == first


def test_ids_of_words_that_occur_once_need_no_memory_of_words():
    encode, rng = tokens.encoder(TOKENIZER), np.random.default_rng(4)
    assert isinstance(encode, tokens.WordEndEncoder)
    # Made-up words, with letters of several scripts, signs, accents written apart and a character without a meaning.
    letters = list("aaeeiinnrrsstt  '.,7&ÀéßΣя日\xa0\t") + ["é", "̸", "\U0001f600", "͸"]
    for length in [*range(1, 300), 20_000]:
        text = "".join(rng.choice(letters, length))
        want = encode._tokenizer.encode(text, add_special_tokens=False).ids
        assert encode.encode(text) == np.array(want, "<u4").tobytes(), text
