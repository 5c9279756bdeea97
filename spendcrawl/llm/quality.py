"""Score text quality with a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have a few pairs of
features. The tables are learned by boosting: in turn, over and over, a shallow tree is
fitted to what the sum of all tables still gets wrong, for one feature at a time, and
added to that feature's table; pairs follow once the single features are settled. A
text's score is the sum of its bins' entries, so scoring is a few array additions and
every entry can be read.

Defined results: texts without words are scored like any other, by all counts 0; without
labelled rows, or with one label only, every score is the (smoothed) share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.llm.textstats import COUNTS

# At most about this many labelled rows are learned from.
SAMPLE = 60_000
BINS = 32
ROUNDS = 120
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.15
# A leaf's value is damped by this many rows' worth of doubt.
DOUBT = 5.0


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios of the counts of texts, one row per text; 0 where a text has no words."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack(
        [
            np.log1p(c["n_words"]),
            c["word_chars"] / words,
            c["n_symbols"] / words,
            c["n_shouts"] / words,
            c["n_marks"] / words,
            c["n_stops"] / words,
            c["n_digits"] / chars,
            c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1),
            c["n_distinct_words"] / words,
            c["n_repeat_words"] / words,
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_top_word"] / words,
            c["n_words"] / np.maximum(c["n_lines"], 1),
        ]
    )


def _best_split(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins (the last axis) in two."""
    left_s, left_w = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right_s, right_w = slope.sum() - left_s, weight.sum() - left_w
    gain = left_s**2 / (left_w + DOUBT / 4) + right_s**2 / (right_w + DOUBT / 4)
    at = int(gain.argmax())
    return float(gain[at] - slope.sum() ** 2 / (weight.sum() + DOUBT / 4)), at + 1


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree of the given depth over one feature."""
    gain, at = _best_split(slope, weight) if depth and len(slope) > 1 else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (weight.sum() + DOUBT / 4))
    return np.concatenate([_tree(slope[k], weight[k], depth - 1) for k in (slice(at), slice(at, None))])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values per cell of a tree that cuts one feature of a pair, then the other on each side."""
    best = (-1.0, np.zeros_like(slope))
    for turn in (False, True):
        s, w = (slope.T, weight.T) if turn else (slope, weight)
        _, at = _best_split(s.sum(1), w.sum(1))
        values, gain = np.zeros_like(s), 0.0
        for k in (slice(at), slice(at, None)):
            more, cut = _best_split(s[k].sum(0), w[k].sum(0))
            gain += more
            for j in (slice(cut), slice(cut, None)):
                values[k, j] = s[k, j].sum() / (w[k, j].sum() + DOUBT / 4)
        best = max(best, (gain, values.T if turn else values), key=lambda x: x[0])
    return best


@dataclass
class AdditiveModel:
    """Edges of the bins, a table per feature, and a table per chosen pair over coarser bins."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    @classmethod
    def train(cls, rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        good = (labels.sum() + 1) / (len(labels) + 2)
        model = cls(float(np.log(good / (1 - good))))
        if not 0 < labels.sum() < len(labels):
            return model
        model.edges = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) for x in rows.T]
        model.tables = [np.zeros(len(e) + 1) for e in model.edges]
        bins = model.bins(rows)
        total = np.full(len(rows), model.base)

        def miss() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-total))
            return labels - chance, chance * (1 - chance)

        for _ in range(ROUNDS):
            for k, table in enumerate(model.tables):
                slope, weight = miss()
                step = RATE * _tree(*(np.bincount(bins[k], v, len(table)) for v in (slope, weight)))
                table += step
                total += step[bins[k]]

        shape = (BINS // 4, BINS // 4)

        def grid(a: int, b: int) -> tuple[float, np.ndarray]:
            cells = bins[a] // 4 * shape[1] + bins[b] // 4
            slope, weight = miss()
            return _pair_tree(*(np.bincount(cells, v, shape[0] * shape[1]).reshape(shape) for v in (slope, weight)))

        found = sorted(combinations(range(len(bins)), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
        model.pairs = {pair: np.zeros(shape) for pair in found}
        for _ in range(PAIR_ROUNDS):
            for (a, b), table in model.pairs.items():
                step = RATE * grid(a, b)[1]
                table += step
                total += step[bins[a] // 4, bins[b] // 4]
        return model

    def bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, x, side="right") for edges, x in zip(self.edges, rows.T)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a good label, from 0 to 1."""
        bins, total = self.bins(rows), np.full(len(rows), self.base)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (a, b), table in self.pairs.items():
            total += table[bins[a] // 4, bins[b] // 4]
        return 1 / (1 + np.exp(-total))


def train_quality_model(stats: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn from the text figures of labelled documents, of at most about ``sample`` of them.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad); rows with a null are left out.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int"))
    share = min(1.0, sample / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64(F.lit(13), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    table = stats.select("doc_id", *COUNTS).join(labels.where(drawn), "doc_id").toArrow()
    counts = np.column_stack([table[c].to_numpy() for c in COUNTS])
    order = np.lexsort([*counts.T, table["doc_id"].to_numpy()])  # the same model however rows arrive
    return AdditiveModel.train(features(counts[order]), table["quality"].to_numpy()[order].astype(float))


def score_quality(stats: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` for rows of text figures."""
    shared = stats.sparkSession.sparkContext.broadcast(model)  # a few tables of at most 64 entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.column_stack([batch.column(k + 1).to_numpy() for k in range(len(COUNTS))])
            scores = shared.value.score(features(counts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = stats.schema["doc_id"].dataType.simpleString()
    return stats.select("doc_id", *COUNTS).mapInArrow(run, f"doc_id {kind}, score double")
