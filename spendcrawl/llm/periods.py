"""Stretches of text that repeat themselves back to back, found exactly and collapsed.

A run is a stretch of words in which every word equals the one ``period`` words later, the
period being the smallest one; it holds at least two periods and 12 words, and no
neighbouring word continues it. Boilerplate, stuck generators and copied paragraphs look so.

The runs of a text follow from the common prefixes of its suffixes. Suffixes are united into
classes by falling length of their common prefix, each class being the ordered set of its
positions. Two positions that become neighbours in a set when their common prefix has length
L, and that lie no more than L apart, repeat each other back to back: their distance is a
smallest period, and the pair at which the word before differs begins a run.

Texts are read where they lie: nothing is shuffled, and tasks work on slices of bounded size.

Defined results: null, empty and blank texts have no runs and collapse to an empty text;
repeated rows give repeated results; columns other than ``doc_id`` and ``text`` are ignored;
an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
SLICE_WORDS = 1 << 18  # words that one round of sorting covers; a longer text has its own round


def prefix_classes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order of all positions in which equal prefixes are neighbours, and prefix classes.

    The k-th array of the second result numbers positions so that two of them have the same
    number where the 2**k codes from there on are equal. The last code must be unique.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    first = np.ones(n, bool)
    first[1:] = codes[order[1:]] != codes[order[:-1]]
    number = np.empty(n, np.int64)
    number[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    classes = [number]
    while True:
        slots = np.flatnonzero(~(first & np.append(first[1:], True)))  # in classes of two and more
        if not len(slots):
            return order, classes
        at = order[slots]
        keys = number[at] * n + number[at + (1 << len(classes) - 1)]
        by_key = np.argsort(keys, kind="stable")
        at, keys = at[by_key], keys[by_key]
        order[slots] = at
        first[slots] = np.append(True, keys[1:] != keys[:-1])
        number = number.copy()
        number[at] = np.maximum.accumulate(np.where(first[slots], slots, 0))
        classes.append(number)


def common_prefixes(order: np.ndarray, classes: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``order`` that share ``least`` codes or more with the place before, and how many."""
    level = min(least.bit_length() - 1, len(classes) - 1)
    number = classes[level][order]
    slots = np.flatnonzero(number[1:] == number[:-1]) + 1
    a, b = order[slots - 1], order[slots]
    common = np.zeros(len(slots), np.int64)
    for k in range(len(classes) - 1, -1, -1):
        common += (classes[k][a + common] == classes[k][b + common]).astype(np.int64) << k
    return slots[common >= least], common[common >= least]


def runs_of(codes: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Every run as (start, length, period), in that order.

    ``codes`` may hold several texts, each followed by a code that occurs nowhere else.
    """
    order, classes = prefix_classes(codes)
    slots, lengths = common_prefixes(order, classes, -(-least // 2))
    parent = {int(s): int(s) for s in np.union1d(slots, slots - 1)}
    held = {s: [int(order[s])] for s in parent}
    found = []

    def top(slot: int) -> int:
        while parent[slot] != slot:
            parent[slot] = slot = parent[parent[slot]]
        return slot

    by_length = np.argsort(-lengths, kind="stable")
    for slot, common in zip(slots[by_length].tolist(), lengths[by_length].tolist()):
        few, many = sorted((top(slot - 1), top(slot)), key=lambda s: len(held[s]))
        parent[few] = many
        few, many = held.pop(few), held[many]
        pairs, before = [], -1
        for position, after in zip(few, [*few[1:], len(codes)]):
            at = bisect_left(many, position)
            if at and many[at - 1] > before:
                pairs.append((many[at - 1], position))
            if at < len(many) and many[at] < after:
                pairs.append((position, many[at]))
            before = position
        for start, again in pairs:
            period = again - start
            if period <= common and period + common >= least and codes[start - 1] != codes[again - 1]:
                found.append((start, period + common, period))
        if len(few) > 8:
            many += few
            many.sort()
        else:
            for position in few:
                insort(many, position)
    return sorted(found)


def _slices(texts: list[bytes | None]) -> Iterator[tuple[list[list[bytes]], np.ndarray, np.ndarray]]:
    """Words of consecutive texts, their codes with a unique one after each text, and where texts begin."""
    number = count()
    words, codes, starts = [], [], [0]
    for text in texts:
        own = (text or b"").split()
        if words and starts[-1] + len(own) > SLICE_WORDS:
            yield words, np.concatenate(codes), np.array(starts)
            number = count()
            words, codes, starts = [], [], [0]
        code = defaultdict(number.__next__)
        words.append(own)
        codes += [np.fromiter(map(code.__getitem__, own), np.int64, len(own)), np.array([next(number)])]
        starts.append(starts[-1] + len(own) + 1)
    if words:
        yield words, np.concatenate(codes), np.array(starts)


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` by start and period, and ``text`` without the repetitions.

    The collapsed text keeps the first period of each run; its words are joined by one space.
    """
    names = ["doc_id", "runs", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for words, codes, starts in _slices(batch.column(1).cast(pa.binary()).to_pylist()):
                runs = np.array(runs_of(codes), np.int64).reshape(-1, 3)
                of_text = np.searchsorted(starts, runs[:, 0], "right") - 1
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                repeated = np.cumsum(change) > 0
                kept = []
                for k, own in enumerate(words):
                    drop = repeated[starts[k] : starts[k] + len(own)]
                    kept.append(b" ".join([w for w, d in zip(own, drop.tolist()) if not d] if drop.any() else own))
                runs[:, 0] -= starts[of_text]
                spans = pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"]
                )
                ends = np.searchsorted(of_text, np.arange(len(words) + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(done, len(words)),
                    pa.ListArray.from_arrays(pa.array(ends), spans),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(words)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests of all of them and of the rest.

    The longest run is the first of its length; documents without runs have nulls there.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period, r.length)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
