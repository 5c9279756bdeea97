"""Figures about whole texts, measured in one pass over the table."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 5  # words in a run that counts as repeated when it occurs again
SYMBOLS = b"#*$%&|<>"
_SPACE = np.frombuffer(b" \t\n\x0b\f\r", np.uint8)
_UPPER, _LOWER, _DIGITS = (np.arange(a, b + 1) for a, b in ((65, 90), (97, 122), (48, 57)))
_MIXERS = np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)

COUNTS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters of [#*$%&|<>]
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in five-word windows found twice or more
    "n_lines",
    "n_distinct_words",
    "n_upper",  # A-Z
    "n_lower",  # a-z
    "n_digits",
    "n_stops",  # full stops and commas
    "n_shouts",  # exclamation and question marks
    "n_marks",  # other ASCII punctuation
    "n_top_word",  # occurrences of the most frequent word
)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by five-word windows that occur at least twice, the first one included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    hashes ^= np.fromiter(map(len, words), np.uint64, len(words)) << np.uint64(32)
    windows = np.zeros(n, np.uint64)
    for k, mixer in enumerate(_MIXERS):
        part = (hashes[k : k + n] + np.uint64(k)) * mixer
        windows = (windows ^ (windows >> np.uint64(29))) * _MIXERS[1] + (part ^ (part >> np.uint64(31)))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n + 1, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The ``COUNTS`` of one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    per_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines, seen, again = data.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            again += bool(line.split())
        seen.add(line)
    number = Counter(words)
    symbols = int(per_byte[list(SYMBOLS)].sum())
    stops, shouts = int(per_byte[[44, 46]].sum()), int(per_byte[[33, 63]].sum())
    upper, lower, digits = (int(per_byte[k].sum()) for k in (_UPPER, _LOWER, _DIGITS))
    return (
        len(words),
        len(text) - int(per_byte[_SPACE].sum()),
        symbols,
        again,
        repeated_words(words),
        len(lines),
        len(number),
        upper,
        lower,
        digits,
        stops,
        shouts,
        int(per_byte[33:127].sum()) - symbols - stops - shouts - upper - lower - digits,
        max(number.values()),
    )


def text_stats(docs: DataFrame, *also: str) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row's whole text, with the columns ``also`` names.

    All counts are 0 for null texts.
    """
    kept = docs.select("doc_id", *also).schema
    names = [*COUNTS, *kept.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py() or "") for t in batch.column(0)], np.int64).reshape(-1, len(COUNTS))
            columns = [pa.array(np.ascontiguousarray(rows[:, k])) for k in range(len(COUNTS))]
            yield pa.RecordBatch.from_arrays([*columns, *batch.columns[1:]], names)

    fields = [*(f"{c} long" for c in COUNTS), *(f"{f.name} {f.dataType.simpleString()}" for f in kept)]
    return docs.select("text", "doc_id", *also).mapInArrow(run, ", ".join(fields))
