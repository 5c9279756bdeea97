"""Stages of the corpus pipeline on small made-up documents with awkward column names."""

import random

import corpus_pipeline as pipeline

# Columns named like others that the stages might use on the way.
EXTRA = ["_rejected", "_copy", "_kept_lines", "doc", "copy", "of", "drop", "whole", "a.b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
SHARED = "this line stands in many documents and says nothing of its own"


def table(spark, rows):
    return spark.createDataFrame(
        [(n, text, "en", source, len(text or ""), *[f"{c}{n}" for c in EXTRA]) for n, text, source in rows], SCHEMA
    )


def sentence(seed, n=40, words=("the", "cat", "sat", "on", "that", "mat", "with", "ten", "hats")):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(words)}{rng.choice(['', 's', 'ed'])}" for _ in range(n))


def kept(docs, given):
    """Rows by id, each checked to hold its other columns unchanged."""
    assert docs.columns == given.columns
    rows = docs.collect()
    for r in rows:
        assert [r[c] for c in EXTRA] == [f"{c}{r.doc_id}" for c in EXTRA]
    return rows


def test_texts_without_a_language_go(spark):
    docs = table(spark, [(n, sentence(n), "s") for n in range(40)] + [(90, None, "s"), (91, "", "s"), (92, "12 ½ !", None)])
    assert {r.doc_id for r in kept(pipeline.keep_known_languages(spark, docs, ""), docs)} == set(range(40))
    assert pipeline.keep_known_languages(spark, docs.where("false"), "").count() == 0


def test_shared_lines_go_and_lengths_follow(spark):
    docs = table(spark, [(n, f"own {n}\n{SHARED}", "s") for n in range(6)] + [(7, None, None)])
    rows = {r.doc_id: r for r in kept(pipeline.drop_shared_lines(spark, docs, ""), docs)}
    assert {n: r.text for n, r in rows.items()} == {n: f"own {n}" for n in range(5)} | {5: f"own 5\n{SHARED}", 7: None}
    assert rows[0].n_chars == 5 and rows[5].n_chars == len(f"own 5\n{SHARED}")


def test_one_of_each_copy_stays(spark):
    docs = table(spark, [(n, sentence(n % 3, 60), "s") for n in range(9)] + [(20, None, "s"), (21, "", "s")])
    rows = kept(pipeline.drop_near_duplicates(spark, docs, ""), docs)
    assert {r.doc_id for r in rows} >= {0, 1, 2} and not {r.doc_id for r in rows} & set(range(3, 9))


def test_mixed_documents_keep_their_columns(spark):
    docs = table(spark, [(n, sentence(n), "ab"[n % 2]) for n in range(30)])
    rows = kept(pipeline.mix_sources(spark, docs, ""), docs)
    assert {r.source for r in rows} == {"a", "b"} and all(r.text == sentence(r.doc_id) for r in rows)
