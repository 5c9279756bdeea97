"""Language id, quality scores, chat windows, archives and top-k search."""

import gzip
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendcrawl.llm import archives, chat, langid, quality, textstats, topk

# Made-up vocabularies: two pairs of languages that resemble each other.
WORDS = {
    "aa": ["tionen", "sterer", "wingle", "thated"],
    "ab": ["tionun", "sterur", "wingla", "thatud"],
    "ba": ["quelos", "mirado", "jacion", "porque"],
    "bb": ["quelas", "mirade", "jacien", "porqua"],
}


def sentence(lang, n, rng):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(n, sentence(lang, rng.randrange(8, 40), rng), lang) for n, lang in enumerate(list(WORDS) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.train_language_model(docs.where("doc_id < 160"))
    assert sorted(sorted(vote.classes) for vote in model.languages) == [["aa", "ab"], ["ba", "bb"]]
    found = langid.predict_languages(docs.where("doc_id >= 160"), model).join(docs, "doc_id")
    assert found.where("lang <> lang_pred or score < 0 or score > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ! ½ ² ① Ⅷ"), (4, "x")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in langid.predict_languages(odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]
    nothing = langid.train_language_model(docs.where("false"))
    assert langid.predict_languages(odd, nothing).where("lang_pred <> 'und'").count() == 0


def test_quality_model_learns_features_and_pairs():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)  # only the pair tells
    model = quality.AdditiveModel.train(rows[:3000], labels[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.9
    assert quality.AdditiveModel.train(rows[:0], labels[:0]).score(rows[:2]).tolist() == [0.5, 0.5]


def test_quality_scores_every_row(spark):
    docs = spark.createDataFrame([(n, "fine text here. " * 9 if n % 2 else "BAD!! TEXT!! " * 9) for n in range(200)] + [(900, None)], "doc_id long, text string")
    stats = textstats.text_stats(docs).cache()
    labels = stats.select("doc_id", (F.col("doc_id") % 2).alias("quality")).where("doc_id < 150")
    scores = dict(quality.score_quality(stats, quality.train_quality_model(stats, labels)).collect())
    assert len(scores) == 201 and all((scores[n] > 0.5) == (n % 2 == 1) for n in range(200))


@pytest.mark.parametrize("budget, history", [(2048, 256), (60, 20), (5, 0)])
def test_conversations_come_back_whole(spark, budget, history):
    # Made-up turns that hold the template's own marks, nothing, or repeat each other.
    texts = ["\\### Assistant: </turn> ok", None, "a\n### b </turn></turn", "\\s\\h####\\", "plain words " * 30, ""]
    rng = random.Random(2)
    rows = [(c, t, "system" if not t and c % 2 else rng.choice(["user", "assistant", None, "odd\nrole"]), rng.choice(texts)) for c in range(12) for t in range(c + 1)]
    rows.append(rows[-1])
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    read = windows.select("*", chat.read_turns(F.col("text")).alias("turns")).orderBy("conv_id", "window").collect()
    for c in range(12):
        want = sorted((t, r or "", x or "") for k, t, r, x in rows if k == c)
        own = [w for w in read if w.conv_id == c]
        assert [tuple(t) for w in own for t in w.turns[w.repeats :]] == [t[1:] for t in want]
        learned = [w.text[s.start : s.start + s.length] for w in own for s in w.loss]
        assert len(learned) == sum(t[1] == "assistant" for t in want)
        if want[0][1] == "system":
            assert all(w.turns[0].role == "system" for w in own)


def test_conversations_are_cut_only_where_the_budget_ends(spark):
    # Made-up turns of 100 tokens each: 20 fit the budget, 21 do not; one turn almost fills a window.
    turn = " ".join(["at"] * 88)
    rows = [(c, t, "user" if t % 2 else "assistant", turn) for c, n in [(1, 20), (2, 21), (3, 60)] for t in range(n)]
    rows += [(4, 0, "user", turn), (4, 1, "assistant", "at " * 2000), (4, 2, "user", turn)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 2048, 256)
    held = F.transform(chat.read_turns(F.col("text")), lambda t: chat.turn_size(t["text"]))
    sizes = {(r.conv_id, r.window): (r.repeats, r.held) for r in windows.select("*", held.alias("held")).collect()}
    assert {k: (repeats, len(held)) for k, (repeats, held) in sizes.items()} == {
        (1, 0): (0, 20),
        (2, 0): (0, 20), (2, 1): (2, 3),
        (3, 0): (0, 20), (3, 1): (2, 19), (3, 2): (2, 19), (3, 3): (2, 8),
        (4, 0): (0, 1), (4, 1): (0, 1), (4, 2): (0, 1),
    }
    assert all(sum(held) <= 2048 for _, held in sizes.values())


def test_windows_of_rare_words_stay_within_the_budget(spark):
    # Made-up turns of words that no tokenizer knows, figures, marks and letters beyond ASCII.
    rng = random.Random(6)
    letters = "bcdfghjklmnpqrstvwxzaeiouäéß"
    def text():
        return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 12))) + rng.choice([" 12.5", "!?", ""]) for _ in range(60))
    rows = [(c, t, "user", text()) for c in range(5) for t in range(30)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        assert max(len(tokenizer.encode(w.text).ids) for w in windows) <= 2048


def arc(version, records):
    fields = "URL IP-address Archive-date Content-type Archive-length"
    if version == 2:
        fields = fields.replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length")
    about = f"{version} 0 Test\n{fields}\n".encode()
    more = " 200 - - 0 t.arc" if version == 2 else ""
    out = b""
    for url, block in [("filedesc://t.arc", about), *records]:
        out += f"{url} 192.0.2.1 20260302010203 text/html{more} {len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_become_warc(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n"
    same, odd = b"x" * 1500, b"WARC/1.1\r\n\r\n\r\n\xff\x00 not text"  # made-up payloads
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(arc(1, [("http://a/1", http % 1 + same), ("http://a/2", http % 2 + odd), ("dns:a", b"plain")]))
    (tmp_path / "arc" / "b.arc.gz").write_bytes(gzip.compress(arc(2, [("http://b/3", http % 3 + same), ("http://b/4", http % 4 + b"")])))
    number = F.col("http")["x-n"].cast("int")
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), newest=number)
    got = {r.url: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r.type for u, r in got.items()} == {"http://a/1": "revisit", "http://a/2": "response", "dns:a": "resource", "http://b/3": "response", "http://b/4": "response"}
    assert got["http://a/1"].refers_to == got["http://b/3"].id and got["http://a/1"].payload_digest == got["http://b/3"].payload_digest
    assert bytes(got["http://b/3"].payload) == same and bytes(got["http://a/2"].payload) == odd
    assert got["http://a/1"].date == "2026-03-02T01:02:03Z"
    with pytest.raises(ValueError, match="declared length"):
        list(archives.read_arc("short.arc", arc(1, [("http://a/1", same)])[:-100]))


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 6)).astype(float)
    vectors[100:400] = vectors[100]  # many ties
    rows = [(int(n), [float(x) for x in v]) for n, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [0.5]), (1005, [])]
    table = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = topk.top_k(table, table.where("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    whole = {n: np.floor(64 * np.pad(np.array(v, float), (0, 6 - len(v)))).astype(int) for n, v in rows if n < 1000 or n > 1003}
    want = []
    for q in sorted(n for n in whole if n % 20 == 0):
        best = sorted((-int(v @ whole[q]), n) for n, v in whole.items() if n != q)[:5]
        want += [(q, k + 1, n, -s) for k, (s, n) in enumerate(best)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(table.where("false"), table.where("false")).count() == 0


def test_top_k_skips_trees_that_hold_nothing_near(spark, monkeypatch):
    rng = np.random.default_rng(8)
    middles = rng.normal(0, 1, (8, 16))
    middles *= 1000 / np.linalg.norm(middles, axis=1)[:, None]
    vectors = np.floor(middles[np.arange(1600) % 8] + rng.normal(0, 4, (1600, 16))).astype(int)
    vectors[1000:1300] = vectors[1000]  # copies of one row, more than a tree holds
    vectors[:3] *= 10**8  # products beyond what floating point holds exactly
    monkeypatch.setattr(topk, "TREE_ROWS", 50)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<long>")
    asked = table.where("vec_id % 20 = 5")
    scores = vectors @ vectors[5::20].T
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(table, asked, 20).collect()}
    for column, query in enumerate(range(5, 1600, 20)):
        order = [n for n in np.lexsort((np.arange(1600), -scores[:, column])) if n != query][:20]
        assert [got[query, place + 1] for place in range(20)] == [(n, scores[n, column]) for n in order]
    table, asked = table.where("vec_id > 2"), asked.selectExpr("vec_id as query_id", "vector")
    forest = topk.plant(table, 16, 1597)
    floors = {query: int(np.sort(np.delete(scores[3:, c], query - 3))[-20]) for c, query in enumerate(range(5, 1600, 20))}
    floors = spark.createDataFrame(list(floors.items()), "query_id long, floor long")
    visits = topk.open_trees(forest, asked.join(floors, "query_id"), 16, home=False).count()
    assert visits < 80 * forest.trees.sum() / 2
