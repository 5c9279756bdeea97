"""Pack documents into token sequences of a fixed length, by best fit from the largest piece down.

Documents are cut into pieces of at most one sequence; full pieces are sequences of
their own. The rest are placed from the largest down, each in the tightest free space that
holds it. Pieces of one size are interchangeable, so how many there are of each size
decides where they go: the plan is made from these counts alone, which are no more than a
sequence has tokens. Then every piece looks up its place by its size and its number among
the pieces of that size, in whatever partition it lies.

Defined results: a null or empty text is one piece with the end id alone; repeated rows
are packed once each; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcrawl.llm.common import cut, saved
from spendcrawl.llm.tokens import encoder

END_ID = 1


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32, item`` and, with ``with_ids``, ``ids``
    (little-endian unsigned 32-bit). ``item`` is a number of each piece's own.
    """
    end = end_id.to_bytes(4, "little")
    fields = "piece int, start long, length long, ids_crc32 long, item long"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {fields}" + ", ids binary" * with_ids

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        item = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for n, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    item += 1
                    rows.append((n, piece, at // 4, len(own) // 4, zlib.crc32(own), item, *([own] if with_ids else ())))
            if rows:
                n, *columns = zip(*rows)
                arrays = [batch.column(0).take(pa.array(n))]
                kinds = [pa.int32(), *[pa.int64()] * 4, pa.binary()]
                arrays += [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [f.strip().split()[0] for f in schema.split(",")])

    return docs.select("doc_id", "text").mapInArrow(cut_up, schema)


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where best fit puts ``counts[size]`` items of each size, the largest first.

    Returns ranges (size, first, bin, each, offset): from number ``first`` on, the items of this
    size lie side by side from ``offset`` in ``bin`` and those after it, ``each`` to a bin.
    """
    plan, opened = [], 0
    free, bins = [], {}  # the sizes of the gaps in order, and for each the ranges (first, number) of bins with it

    def keep(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in bins:
                insort(free, gap)
            bins.setdefault(gap, []).append((first, number))

    for size in sorted(counts, reverse=True):
        done, count = 0, counts[size]
        while done < count:
            at = bisect_left(free, size)
            if at < len(free):
                gap = free[at]
                first, number = bins[gap].pop()
                if not bins[gap]:
                    del bins[gap], free[at]
            else:
                gap, first, number = capacity, opened, -(-(count - done) // (capacity // size))
                opened += number
            # An item leaves its bin with the tightest gap of all, so the next ones follow it there.
            each = gap // size
            plan.append((size, done, first, each, capacity - gap))
            full = min(number, (count - done) // each)
            last = count - done - full * each if full < number else 0
            keep(gap - each * size, first, full)
            keep(gap - last * size, first + full, min(last, 1))
            keep(gap, first + full + min(last, 1), number - full - min(last, 1))
            done += full * each + last
    return plan


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Place items (``item`` unique, ``size`` from 1 to ``capacity``) into as few bins as it can.

    Returns ``item, bin, offset``; the items of a bin lie side by side from offset 0.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            size = batch.column(1).to_numpy()
            order = np.argsort(size, kind="stable")
            sizes, first, n = np.unique(size[order], return_index=True, return_counts=True)
            place = np.empty(len(size), np.int64)
            place[order] = np.arange(len(size)) + np.repeat(seen[sizes] - first, n)
            seen[sizes] += n
            columns = [*batch.columns, pa.array(place), pa.array(np.full(len(size), part, np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["item", "size", "place", "part"])

    numbered = items.select("item", F.col("size").cast("long").alias("size"))
    numbered = saved(numbered.mapInArrow(number, "item long, size long, place long, part int"), "numbered")
    counts = cut(numbered.groupBy("size", "part").agg(F.count("*").alias("n")))
    plan = plan_bins(dict(counts.groupBy("size").agg(F.sum("n")).collect()), capacity)
    plan = np.array(sorted(plan), np.int64).reshape(-1, 5)
    before = F.sum("n").over(W.partitionBy("size").orderBy("part")) - F.col("n")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (plan[:, 0] << 40) + plan[:, 1]
        for batch in batches:
            size, place = (batch.column(c).to_numpy() for c in (1, 2))
            _, first, bins, each, offset = plan[np.searchsorted(starts, (size << 40) + place, "right") - 1].T
            bins, inner = bins + (place - first) // each, (place - first) % each
            columns = [batch.column(0), pa.array(bins), pa.array(offset + inner * size)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "bin", "offset"])

    numbered = numbered.join(counts.select("size", "part", before.alias("before")), ["size", "part"])
    numbered = numbered.select("item", "size", (F.col("place") + F.col("before")).alias("place"))
    return numbered.mapInArrow(place, "item long, bin long, offset long")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    Columns: ``doc_id``; ``piece`` from 0; ``start``, the document's ids before it; ``length``;
    ``ids_crc32``; ``sequence_id``; ``offset`` in the sequence; and ``ids`` when asked for.
    """
    pieces = saved(token_pieces(docs, tokenizer_path, length, end_id, with_ids), "pieces")
    items = pieces.where(F.col("length") < length).select("item", F.col("length").alias("size"))
    columns = [F.col(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
    return pieces.join(best_fit(items, length), "item", "left").select(
        *columns,
        F.coalesce("bin", -1 - F.col("item")).alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
        *([F.col("ids")] if with_ids else []),
    )
