"""Pack documents into sequences by patterns: which lengths share a sequence, and how often.

Documents are cut into full sequences and a rest. The rests are counted by length, in classes
of 1/128 of a sequence, and a linear program finds the patterns of classes that use the
fewest sequences. It starts with patterns of a single class; then a knapsack over the
classes' prices builds patterns that would lower the number of sequences, until no solution
can be better by more than ``GAP``. Patterns are used a whole number of times and the few rests
left over are laid out longest first. Then every piece looks up its place by its class and its
rank in that class.

The program has one row per class, so its size does not depend on the number of documents, and
only the number of rests in each class reaches Spark's driver.

Defined results: a null or empty text is one piece with the end id alone; repeated rows are
packed once each; an empty table gives an empty result; columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcrawl.llm.common import cut, saved
from spendcrawl.llm.packing import END_ID
from spendcrawl.llm.tokens import encoder

UNITS = 128  # classes of length in a sequence
GAP = 0.0005  # share of sequences that a better solution might still save
TRUST = 0.8  # how far prices stay with the best ones so far; keeps them from swinging
PATIENCE = 30
Pattern = dict[int, int]  # pieces of each class, by their units


def fill_by_price(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most that pieces are worth together in 0, 1, 2... units, and the last piece of each such filling.

    ``prices[u]`` is what a piece of ``u`` units is worth.
    """
    worth = np.zeros(len(prices))
    last = np.zeros(len(prices), int)
    for room in range(1, len(prices)):
        totals = prices[1 : room + 1] + worth[room - 1 :: -1]
        last[room] = totals.argmax() + 1
        worth[room] = totals[last[room] - 1]
    return worth, last


def best_patterns(counts: dict[int, int], units: int = UNITS) -> list[tuple[Pattern, float]]:
    """Patterns and how often to use each, so that all pieces are placed in the fewest sequences.

    The numbers of uses are fractions; there is at most one pattern for each class. Ends
    early, with a few sequences more, when ``PATIENCE`` rounds of pricing save nothing.
    """
    sizes = np.array(sorted(counts))
    wanted = np.array([counts[s] for s in sizes.tolist()], float)
    patterns = np.diag((units // sizes).astype(float))  # one column each
    inverse = np.diag(1 / (units // sizes))
    uses = wanted / (units // sizes)
    trusted = sizes / units
    least, trust, changes = (wanted * trusted).sum(), TRUST, 0
    fewest, idle = uses.sum(), 0
    while uses.sum() > least * (1 + GAP) and trust is not None and idle < PATIENCE:
        prices = np.zeros(units + 1)
        prices[sizes] = np.maximum(trust * trusted + (1 - trust) * inverse.sum(0), 0)
        worth, last = fill_by_price(prices)
        if (bound := (wanted * prices[sizes]).sum() / worth[units]) > least:
            least, trusted = bound, prices[sizes] / worth[units]
        improved = False
        for k in np.argsort(-(prices[sizes] + worth[units - sizes]))[:64]:  # the best pattern with each class
            column, room = np.zeros(len(sizes)), units - sizes[k]
            column[k] = 1
            while worth[room] > 0:
                if prices[last[room]] > 0:
                    column[np.searchsorted(sizes, last[room])] += 1
                room -= last[room]
            if (inverse.sum(0) * column).sum() <= 1 + 1e-7:
                continue
            # The new pattern replaces the one that is used up first.
            step = (inverse * column).sum(1)
            ratio = np.where(step > 1e-7, uses / np.where(step > 1e-7, step, 1), np.inf)
            out = np.where(ratio <= ratio.min() + 1e-9, step, 0).argmax()
            patterns[:, out] = column
            row = inverse[out] / step[out]
            step[out] = 0
            inverse -= step[:, None] * row
            inverse[out] = row
            changes += 1
            if changes % 50 == 0:  # rounding errors add up; one step of Newton's method takes them out
                inverse = 2 * inverse - np.einsum("ij,jk->ik", np.einsum("ij,jk->ik", inverse, patterns), inverse)
            uses = np.maximum((inverse * wanted).sum(1), 0)
            improved = True
        idle = 0 if uses.sum() < fewest * (1 - 1e-6) else idle + 1
        fewest = min(fewest, uses.sum())
        # Without an improving pattern, prices move to the program's own; at those it is solved.
        trust = TRUST if improved else trust / 2 if trust > 0.01 else 0.0 if trust else None
    return [
        ({int(s): int(n) for s, n in zip(sizes, column) if n}, float(use)) for column, use in zip(patterns.T, uses)
    ]


def plan_sequences(counts: dict[int, int], units: int = UNITS) -> list[tuple[Pattern, int]]:
    """Patterns with whole numbers of uses that place exactly the pieces in ``counts``."""
    left = Counter(counts)
    plan = []

    def use(pattern: Pattern, most: float) -> None:
        times = min(int(most), *(left[size] // n for size, n in pattern.items()))
        if times > 0:
            plan.append((pattern, times))
            left.subtract({size: n * times for size, n in pattern.items()})

    if counts:
        for pattern, uses in best_patterns(counts, units):
            use(pattern, uses + 1e-6)
    while left := +left:
        pattern, room = {}, units
        for size in sorted(left, reverse=True):
            if n := min(left[size], room // size):
                pattern[size] = n
                room -= n * size
        use(pattern, left.total())
    return plan


def _pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Full sequences and the rest of every document; rests have a class and a rank in it.

    Ranks count from 0 in each partition (``part``).
    """
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "units", "rank", "part"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32()]

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for n, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    own = ids[at : at + 4 * length]
                    units = -(-len(own) * UNITS // (4 * length))
                    rank, full = seen[units], len(own) == 4 * length
                    seen[units] += 1
                    rows.append((n, at // 4, len(own) // 4, zlib.crc32(own), len(ids) // 4, 0 if full else units, rank, part))
            if rows:
                n, *columns = zip(*rows)
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(n)), *arrays], names)

    fields = "start long, length long, ids_crc32 long, doc_tokens long, units int, rank long, part int"
    return docs.select("doc_id", "text").mapInArrow(cut_up, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}")


def pack_by_patterns(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document lies in the sequences.

    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``length``;
    ``ids_crc32``; ``doc_tokens``, the ids of the whole document with its end id;
    ``sequence_id``; and ``offset`` in the sequence, whose pieces lie side by side from 0.
    ``length`` must be a multiple of 128.
    """
    pieces = saved(_pieces(docs, tokenizer_path, length, end_id), "pieces")
    rests = cut(pieces.where("units > 0").groupBy("units", "part").agg(F.count("*").alias("n")))
    plan = plan_sequences(dict(rests.groupBy("units").agg(F.sum("n")).collect()))
    # Ranks of a class are dealt to its patterns in turn: (units, first rank, pieces in each sequence, first sequence).
    places, dealt, opened = [], Counter(), 0
    for pattern, times in plan:
        for units, each in pattern.items():
            places.append((units, dealt[units], each, opened))
            dealt[units] += each * times
        opened += times
    places = np.array(sorted(places), np.int64).reshape(-1, 4)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = (places[:, 0] << 48) + places[:, 1]
        for batch in batches:
            units, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("units", "rank"))
            _, first, each, sequence = places[np.searchsorted(firsts, (units << 48) + rank, "right") - 1].T
            number = pa.array(sequence + (rank - first) // each)
            yield pa.RecordBatch.from_arrays([*batch.columns, number], [*batch.schema.names, "sequence_id"])

    before = F.sum("n").over(W.partitionBy("units").orderBy("part")) - F.col("n")
    ranked = pieces.join(rests.select("units", "part", before.alias("before")), ["units", "part"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before")).drop("before", "part")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema)
    placed = ranked.mapInArrow(place, f"{fields}, sequence_id long")
    in_order = W.partitionBy("sequence_id").orderBy(F.desc("length"), "units", "rank")
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    full = pieces.where("units = 0").withColumn("sequence_id", -1 - (F.col("part").cast("long") * 2**40 + F.col("rank")))
    return placed.select(*columns, (F.sum("length").over(in_order) - F.col("length")).alias("offset")).unionByName(
        full.select(*columns, F.lit(0).cast("long").alias("offset"))
    )
