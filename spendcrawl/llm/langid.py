"""Predict the language of texts: first its family, then the language within the family.

Languages whose letter patterns are alike form a family. Linear support vector machines,
one for each pair of classes, choose the family by vote and then the language among that
family's, so closely related languages are told apart by a machine trained on them alone.
Features are the frequencies of hashed three-byte sequences of the lower-cased whole text.

Defined results: ``und`` with score 0 for null texts, texts without letters, and all texts
when nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 2048
# At most about this many labelled texts are learned from, the same number of each language.
SAMPLE = 2400
# ASCII characters other than letters count as blanks.
_FOLD = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint16)


def features(text: str) -> np.ndarray:
    """Root frequencies of hashed three-byte sequences, scaled to length 1."""
    data = _FOLD[np.frombuffer((" " + text.lower() + " ").encode("utf-8", "replace"), np.uint8)]
    if len(data) < 3:
        return np.zeros(BUCKETS, np.float32)
    codes = (data[:-2] * np.uint16(1021) + data[1:-1] * np.uint16(67) + data[2:] * np.uint16(3)) & np.uint16(BUCKETS - 1)
    counts = np.bincount(codes, minlength=BUCKETS)
    return (np.sqrt(counts) / np.sqrt(len(codes))).astype(np.float32)


def train_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 100) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss; classes weigh alike. The last one is the bias."""
    rows = np.hstack([rows, np.full((len(rows), 1), 0.3, np.float32)])
    importance = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    signs, importance = signs.astype(np.float32), importance.astype(np.float32)
    for step in range(steps):  # accelerated gradient descent
        miss = np.maximum(0, 1 - signs * (rows @ ahead))
        slope = penalty * ahead - 2 * (rows.T @ (importance * signs * miss))
        after = ahead - slope / np.float32(2 * 1.09 + penalty)
        ahead = after + np.float32(step / (step + 3)) * (after - weights)
        weights = after
    weights[-1] *= 0.3
    return weights


@dataclass
class PairwiseVote:
    """One-versus-one classifiers over a list of classes."""

    classes: list
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    @classmethod
    def train(cls, classes: list, rows: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        pairs, weights = list(combinations(range(len(classes)), 2)), []
        for a, b in pairs:
            own = (labels == a) | (labels == b)
            weights.append(train_svm(rows[own], np.where(labels[own] == a, 1.0, -1.0)))
        return cls(classes, pairs, np.array(weights).reshape(len(pairs), rows.shape[1] + 1))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's class and how sure the choice is, from 0 to 1."""
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
        sure = 1 / (1 + np.exp(-4 * margins))
        votes = np.zeros((len(rows), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += (margins[:, k] > 0) + sure[:, k] / len(self.pairs) / 2
            votes[:, b] += (margins[:, k] <= 0) + (1 - sure[:, k]) / len(self.pairs) / 2
        best = votes.argmax(1)
        least = np.ones(len(rows))
        for k, (a, b) in enumerate(self.pairs):
            least = np.where(best == a, np.minimum(least, sure[:, k]), least)
            least = np.where(best == b, np.minimum(least, 1 - sure[:, k]), least)
        return best, least


def group_families(centres: np.ndarray) -> list[list[int]]:
    """Join the languages whose mean features are nearest until about the root of their number is left."""
    families = [[k] for k in range(len(centres))]
    apart = centres - centres.mean(0)
    unit = apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)
    alike = unit @ unit.T
    while len(families) > max(1, round(len(centres) ** 0.5)):
        a, b = max(combinations(range(len(families)), 2), key=lambda p: alike[np.ix_(families[p[0]], families[p[1]])].mean())
        families[a] += families.pop(b)
    return families


@dataclass
class LanguageModel:
    families: PairwiseVote | None
    languages: list[PairwiseVote]

    @classmethod
    def train(cls, rows: np.ndarray, langs: list[str]) -> LanguageModel:
        names = sorted(set(langs))
        if not names:
            return cls(None, [])
        labels = np.array([names.index(x) for x in langs])
        families = group_families(np.array([rows[labels == k].mean(0) for k in range(len(names))]))
        family_of = np.array([next(f for f, own in enumerate(families) if k in own) for k in range(len(names))])
        within = []
        for own in families:
            mine = np.isin(labels, own)
            within.append(PairwiseVote.train([names[k] for k in own], rows[mine], np.array([own.index(k) for k in labels[mine]])))
        return cls(PairwiseVote.train(families, rows, family_of[labels]), within)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [n for n, text in enumerate(texts) if self.families and any(map(str.isalpha, text))]
        for at in range(0, len(known), 256):
            own = np.array(known[at : at + 256])
            rows = np.array([features(texts[n]) for n in own])
            family, sure = self.families.choose(rows)
            for f, vote in enumerate(self.languages):
                mine = np.flatnonzero(family == f)
                if len(mine):
                    for n, k, s in zip(own[mine], *vote.choose(rows[mine])):
                        langs[n], scores[n] = vote.classes[k], float(s)
            for n, s in zip(own, sure):
                scores[n] *= float(s)
        return langs, scores


def train_language_model(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``doc_id, text, lang`` rows, from at most about ``sample`` of them."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel.train(np.zeros((0, BUCKETS)), [])
    quota = max(1, sample // len(counts))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, quota / n))])
    drawn = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "row"])

    table = labelled.where(drawn).select("lang", "text").mapInArrow(run, "lang string, row binary").toArrow()
    rows = [np.frombuffer(x.as_py(), np.float16) for x in table["row"]]
    return LanguageModel.train(np.array(rows, np.float32).reshape(-1, BUCKETS), table["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few weights per pair of languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = shared.value.predict([t.as_py() or "" for t in batch.column(1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
