"""Packing by patterns: exact round trips, few sequences, and the linear program's bound."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendcrawl.llm import cutting
from spendcrawl.llm.tokens import encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: no text, blanks, odd spaces, control strings, scripts beyond Latin-1.
ODD = [None, "", " ", "\n\n", "a  b \n c", "İ. İ!", "Ünïcode ΣΑΣ 日本語", "<|endoftext|> it's", "word " * 9000]


def test_round_trip(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(4)
    texts = ODD + [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.randrange(150))) for _ in range(600)]
    rows = [(n, t, "s") for n, t in enumerate(texts)]
    rows.append(rows[-1])  # a repeated row is packed twice
    found = cutting.pack_by_patterns(documents(rows).repartition(3), TOKENIZER, length=512).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 512
    for doc_id, text, _ in rows[:-2]:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids) // 4, 512))
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) for r in own]
        assert {r.doc_tokens for r in own} == {len(ids) // 4}
    assert len(pieces[rows[-1][0]]) % 2 == 0
    assert len(sequences) <= 1.03 * sum(r.length for r in found) / 512 + 2
    assert cutting.pack_by_patterns(documents([]), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", [1, 3, 4, 5, 7, 8])
def test_plans_place_every_piece_once(seed):
    rng = random.Random(seed)
    sizes = rng.sample(range(1, 129), rng.randrange(1, 128))
    counts = {s: rng.randrange(1, 10 ** rng.randrange(1, 6)) for s in sizes}
    plan = cutting.plan_sequences(counts)
    placed = Counter()
    for pattern, times in plan:
        assert times > 0 and sum(s * n for s, n in pattern.items()) <= 128
        placed.update({s: n * times for s, n in pattern.items()})
    assert placed == Counter(counts)
    least = sum(use for _, use in cutting.best_patterns(counts))
    assert sum(times for _, times in plan) <= least + len(counts) + 1


def test_patterns_reach_the_least_number():
    # Three of 40 leave 8 units unused, two of 60 leave 8: only the mixed patterns fill sequences.
    uses = cutting.best_patterns({40: 200, 48: 100, 64: 50})
    assert abs(sum(use for _, use in uses) - 125) < 0.1
    assert sum(use for _, use in cutting.best_patterns({65: 10, 63: 10})) == pytest.approx(10)
    assert sum(use for _, use in cutting.best_patterns({128: 3})) == pytest.approx(3)


def test_ids_of_both_kinds_of_tokenizer():
    from tokenizers import Tokenizer

    rng = random.Random(9)
    signs = ["a", "İ", "é", "ß", " ", " ", "\n", ".", ",", "'s", "1", "日", "\xa0", "\x1c", "<|endoftext|>", "word", "Σ", "̇"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        own, whole = encoder(path), Tokenizer.from_file(path)
        for _ in range(5000):
            text = "".join(rng.choice(signs) for _ in range(rng.randrange(12)))
            assert own.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
