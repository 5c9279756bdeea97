"""Find near-duplicate documents: DartMinHash signatures, banded join, exact check.

A document is the set of its runs of five words. Darts are thrown, by hash, into the
region under each run's weight; per signature coordinate the earliest dart that hits a
document's region is kept, so two documents agree at a coordinate with a chance equal to
their weighted Jaccard similarity. Signatures are cut into bands; documents that share a
band are candidates.

Nothing is paired with everything: texts with the same words are first reduced to one
representative; in each shared band the members are compared with a hub, the member that
shares most bands with others; bands that still join separate groups name a new hub from
those left out, as long as that links many. The texts of the bands left go through an exact
set-similarity join: two similar sets share one of their rarest runs, and are of like size, so
only texts that share such a run are compared. Letters of one form that aren't copies share
none, and cost no more than other texts. So any two documents that share a band are either
compared, on their runs, or in one class already. Classes are the connected groups of links.

Defined results: texts without words (null ones too) are copies of each other; a text of
one to four words is one run; repeated rows are in one class; rows without ``doc_id``
form no class.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.llm.common import cut, few_rows, partitions, saved, scratch

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 4
# Holders of a run whose sketches are compared with as many others in one step.
BLOCK = 4096
# Runs are counted in so many places to tell rare ones; this steers the work, not the result.
PLACES = 1 << 18
# Hubs are named as long as a round finds more than one link for so many members of open bands.
FEW = 200

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finalizer of the public-domain SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def dart_minhash(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signature of a weighted set: per coordinate the hash of its earliest dart.

    An element's weight axis is cut at 0, 1, 2, 4, 8, ...; in every cell darts arrive in an order
    that depends on the element alone, at a rate equal to the cell's width. Only darts up to
    a time by which every coordinate is expected to be hit are thrown; if one is not, the time
    is doubled.
    """
    until = size * (np.log(size) + 4) / weights.sum()
    while True:
        hashes, times = [], []
        low, high = 0.0, 1.0
        while (inside := weights > low).any():
            left = _mix(elements[inside] + np.array([high], np.uint64) * _ODD[0])
            most, now, thrown = weights[inside], np.zeros(len(left)), 0
            while len(left):
                n = int(until * (high - low)) + 2
                steps = np.arange(thrown + 1, thrown + n + 1, dtype=np.uint64)
                dart = _mix(left[:, None] + steps * _ODD[1])
                at = now[:, None] - np.cumsum(np.log(_unit(dart)), axis=1) / (high - low)
                hit = at <= until
                if high > 1:
                    hit &= low + (high - low) * _unit(_mix(dart + _ODD[2])) <= most[:, None]
                hashes.append(dart[hit])
                times.append(at[hit])
                more = at[:, -1] <= until
                left, most, now, thrown = left[more], most[more], at[more, -1], thrown + n
            low, high = high, high * 2
        dart, time = np.concatenate(hashes), np.concatenate(times)
        order = np.argsort(-time, kind="stable")
        dart = dart[order]
        signature = np.zeros(size, np.uint64)
        where = (_mix(dart + _ODD[3]) % np.uint64(size)).astype(np.int64)
        signature[where] = dart  # of several darts at one coordinate the last, the earliest, stays
        if len(np.unique(where)) == size:
            return signature
        until *= 2


def word_runs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct runs of five words, and how often each occurs."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(WORDS, len(words))):
        total = _mix(total + hashes[k : k + n] + _ODD[0])
    return np.unique(total, return_counts=True)


def pack_runs(hashes: np.ndarray, counts: np.ndarray | None = None) -> bytes:
    """A set of hashes by their upper 32 bits, sorted; with ``counts``, each occurrence is an element.

    Two sets of a million runs differ by chance matches in about one run in four thousand.
    """
    if counts is not None:
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = _mix(np.repeat(hashes, counts) + nth.astype(np.uint64) * _ODD[3])
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32)).tobytes()


def unpack_runs(data: pa.Buffer | bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint32)


def signatures(docs: DataFrame, weigh_repeats: bool = False) -> DataFrame:
    """``doc_id, words`` (digest of the word sequence), ``runs`` (see ``pack_runs``), ``bands``.

    With ``weigh_repeats`` a run weighs as much as it occurs; else every run weighs 1.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(BANDS, dtype=np.uint64)
        for batch in few_rows(batches):
            digests, runs, bands = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                digests.append(blake2b(b" ".join(words), digest_size=16).digest())
                if not words:
                    runs.append(b"")
                    bands.append([])
                    continue
                elements, counts = word_runs(words)
                weights = counts.astype(float) if weigh_repeats else np.ones(len(elements))
                rows = dart_minhash(elements, weights, BANDS * ROWS).reshape(BANDS, ROWS)
                band = numbers
                for k in range(ROWS):
                    band = _mix(band * _ODD[1] + rows[:, k])
                runs.append(pack_runs(elements, counts if weigh_repeats else None))
                bands.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(digests, pa.binary()),
                    pa.array(runs, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "words", "runs", "bands"],
            )

    return (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(sign, "doc_id long, words binary, runs binary, bands array<long>")
    )


def _similar(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The pairs of documents ``a, b`` whose runs have at least this Jaccard similarity, as pairs of groups."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = unpack_runs(x.as_buffer()), unpack_runs(y.as_buffer())
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= similarity * (len(x) + len(y) - both))
            yield batch.select([0, 1]).rename_columns(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [runs.select(F.col("doc_id").alias(k), F.col("runs").alias(f"{k}_runs")) for k in "ab"]
    return (
        pairs.join(sides[1], "b").join(sides[0], "a").select("hub_group", "group", "a_runs", "b_runs")
        .mapInArrow(check, "a long, b long")
        .distinct()
    )


def sketch_runs(runs: np.ndarray) -> bytes:
    """A bit for each place of a small table: whether an odd number of runs falls there.

    Two sets differ in at least as many runs as their sketches differ in bits. A sketch takes an
    eighth to a quarter of the room of its runs.
    """
    places = 1 << max(6, (4 * len(runs) - 1).bit_length())
    return np.packbits(np.bincount(runs % places, minlength=places) & 1, bitorder="little").tobytes()


def maybe_similar(groups: np.ndarray, sizes: np.ndarray, sketches: list[bytes], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the pairs of sets from different groups whose sketches allow this similarity."""
    words = min(map(len, sketches)) // 8  # larger sketches are folded to the smallest
    folded = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words)) for s in sketches]
    columns = np.ascontiguousarray(np.stack(folded, axis=1))
    most = (1 - similarity) / (1 + similarity) * sizes + 1e-6
    found = []
    for low in range(0, len(sizes), 64):  # a few rows at a time limit the memory
        rows = slice(low, low + 64)
        differ = np.zeros((len(sizes[rows]), len(sizes) - low), np.int32)
        for column in columns:
            differ += np.bitwise_count(column[rows, None] ^ column[low:])
        near = (differ <= most[rows, None] + most[low:]) & (groups[rows, None] != groups[low:])
        found.append(np.stack(np.nonzero(near)) + low)
    return tuple(np.concatenate(found, axis=1))


def count_places(texts: DataFrame) -> np.ndarray:
    """How many of the texts' runs fall into each place; a run's place is its hash modulo ``PLACES``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                np.add.at(total, unpack_runs(runs.as_buffer()) % PLACES, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    counts = texts.select("runs").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    counts, total = counts.toArrow(), np.zeros(PLACES, np.int64)
    total[counts["place"].to_numpy()] = counts["n"].to_numpy()
    return total


def rare_runs(texts: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, group, list, at``: the lists that each text stands in, the rarest run first.

    A list belongs to a run and a class of sizes. A set of n runs shares at least similarity * n with
    a similar one, so two such sets, both sorted by one order, share one of their first
    n - similarity * n + 1 runs. Their sizes are in the same class or in neighbouring ones.
    """
    counts = count_places(texts)
    step = max(math.log(1 / similarity), 1e-9) * (1 + 1e-9)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, group, runs in zip(*batch.columns):
                runs = unpack_runs(runs.as_buffer())
                most = len(runs) - math.ceil(similarity * len(runs) - 1e-6) + 1
                first = runs[np.lexsort((runs, counts[runs % PLACES]))[:most]].astype(np.uint64)
                sizes = np.array([0, 1], np.uint64) + np.uint64(math.log(len(runs)) / step)
                lists = _mix(first[:, None] * _ODD[0] + sizes * _ODD[1]).ravel().view(np.int64)
                n = len(lists)
                columns = [np.full(n, doc_id.as_py()), np.full(n, group.as_py()), lists, np.arange(n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "group", "list", "at"])

    return texts.select("doc_id", "group", "runs").mapInArrow(choose, "doc_id long, group long, list long, at long")


def _join_similar(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs of groups ``a, b`` with similar members, from ``doc_id, group, runs`` rows.

    Two texts in several common lists are compared in the first one: where texts have the same
    first list, or are in the same group, they do not meet in later lists that hold many of them.
    Holders of a list are compared by small sketches; only the runs of pairs that these can't rule
    out are read.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [unpack_runs(r.as_buffer()) for r in batch.column(2)]
            columns = [*batch.columns[:2], pa.array([len(r) for r in runs], pa.int64()), pa.array(map(sketch_runs, runs), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "group", "size", "sketch"])

    sketches = texts.select("doc_id", "group", "runs").mapInArrow(sketch, "doc_id long, group long, size long, sketch binary")
    lists = cut(rare_runs(texts, similarity))
    several = lists.groupBy("list").agg((F.min("group") < F.max("group")).alias("several")).where("several")
    lists = lists.join(several.select("list"), "list", "left_semi")
    first = lists.groupBy("doc_id").agg(F.min_by("list", "at").alias("first"))
    lists = cut(lists.join(first, "doc_id").select("list", "doc_id", "group", "first"))
    new = (F.min("first") < F.max("first")) | (F.min("first") == F.col("list"))
    lists = lists.join(lists.groupBy("list").agg(new.alias("new")).where("new").select("list"), "list", "left_semi")

    # Holders of a list that need not meet each other are dealt into blocks of their own, the rest share blocks.
    by_group = lists.groupBy("list", "group").agg(F.count("*").alias("in_group")).where(F.col("in_group") >= BLOCK)
    by_first = lists.where("first <> list").groupBy("list", "first").agg(F.count("*").alias("in_first"))
    by_first = by_first.where(F.col("in_first") >= BLOCK)
    apart = F.when(F.col("in_group").isNotNull(), F.struct(F.lit("group").alias("by"), F.col("group").alias("of"))).when(
        F.col("in_first").isNotNull(), F.struct(F.lit("first").alias("by"), F.col("first").alias("of"))
    )
    dealt = lists.join(by_group, ["list", "group"], "left").join(by_first, ["list", "first"], "left")
    dealt = dealt.withColumn("apart", apart)
    rest = dealt.groupBy("list").agg(F.count_if(F.col("apart").isNull()).alias("rest"))
    number = F.pmod(F.xxhash64("doc_id"), F.ceil(F.greatest(F.coalesce("in_group", "in_first", "rest"), F.lit(1)) / BLOCK))
    block = F.struct("apart", number.alias("number")).alias("block")
    dealt = cut(dealt.join(rest, "list").select("list", "doc_id", "group", block))
    blocks = dealt.groupBy("list").agg(F.collect_set("block").alias("blocks"))
    others = F.filter("blocks", lambda other: ~F.coalesce(other["apart"] == F.col("block.apart"), F.lit(False)))
    met = dealt.join(blocks, "list").select("list", "doc_id", "group", "block", F.explode(others).alias("other"))
    # Two steps with the same hash would be done as one, which finds the same links.
    step = F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other"))
    steps = met.select("doc_id", step.alias("step")).join(sketches, "doc_id").select("step", "doc_id", "group", "size", "sketch")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in few_rows(batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, step in groupby(rows, lambda row: row[0]):
            _, docs, groups, sizes, codes = zip(*step)
            if min(groups) == max(groups):
                continue
            docs, groups = np.array(docs), np.array(groups)
            a, b = maybe_similar(groups, np.array(sizes), codes, similarity)
            a, b = np.where(groups[a] < groups[b], (a, b), (b, a))
            columns = [docs[a], docs[b], groups[a], groups[b]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "hub_group", "group"])

    steps = steps.repartition(partitions(steps), "step").sortWithinPartitions("step")
    pairs = cut(steps.mapInArrow(compare, "a long, b long, hub_group long, group long").distinct())
    return _similar(pairs, texts, similarity)


def connected(links: DataFrame) -> DataFrame:
    """``node, group``: each node of the links ``a, b`` with the smallest node it is connected to.

    In every round a node takes the smallest label among its neighbours and then the label of
    that label, so the length of the paths left to follow at least halves.
    """
    edges = cut(links.select("a", "b").unionAll(links.select("b", "a")).distinct())
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group"))
    labels = cut(labels.select("node", F.least("node", "group").alias("group")))
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("group").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("group").alias("was"), F.least("group", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("group").alias("far"))
        after = cut(lower.join(jump, "next").select("node", "was", F.least("next", "far").alias("group")))
        labels = after.select("node", "group")
        if after.where("was <> group").isEmpty():
            return labels


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, weigh_repeats: bool = False
) -> DataFrame:
    """``doc_id, class_id`` for every document; the class is named by its smallest ``doc_id``."""
    with scratch(docs.sparkSession) as save:
        signed = save(signatures(docs, weigh_repeats), "signatures")
        firsts = signed.groupBy("words").agg(F.min("doc_id").alias("first"))
        members = cut(signed.select("doc_id", "words").join(firsts, "words").select("doc_id", "first"))

        bands = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
            "doc_id", F.explode("bands").alias("band")
        )
        bands = save(bands, "bands")
        shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
        shared = cut(bands.join(shared, "band"))
        weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
        open_bands = cut(shared.drop("n").join(weight, "doc_id").withColumn("group", F.col("doc_id")).withColumn("may_lead", F.lit(True)))
        runs = signed.select("doc_id", "runs").join(weight, "doc_id", "left_semi")
        runs = save(runs.groupBy("doc_id").agg(F.max("runs").alias("runs")), "runs")

        merges = []  # per round: which groups have become part of which
        while True:
            hubs = open_bands.groupBy("band").agg(
                F.max(F.struct("may_lead", "weight", -F.col("doc_id"), "group")).alias("hub")
            )
            hubs = hubs.select("band", (-F.col("hub.col3")).alias("a"), F.col("hub.group").alias("hub_group"))
            tries = open_bands.join(hubs, "band")
            pairs = tries.where("group <> hub_group").select("a", F.col("doc_id").alias("b"), "hub_group", "group")
            found = cut(_similar(pairs.distinct(), runs, similarity))
            links = found.count()
            if links:
                merged = connected(found)
                merges.append(merged)
                named = merged.select(F.col("node").alias("group"), F.col("group").alias("now"))
                hub_groups = merged.select(F.col("node").alias("hub_group"), F.col("group").alias("hub_now"))
                tries = (
                    tries.join(named, "group", "left")
                    .join(hub_groups, "hub_group", "left")
                    .withColumn("group", F.coalesce("now", "group"))
                    .withColumn("may_lead", F.col("may_lead") & (F.col("group") != F.coalesce("hub_now", "hub_group")))
                )
            # A hub has been compared with its whole band and is done there.
            tries = cut(tries.where("doc_id <> a").select("band", "doc_id", "weight", "group", "may_lead"))
            still = tries.groupBy("band").agg((F.min("group") < F.max("group")).alias("more")).where("more").select("band")
            open_bands = cut(tries.join(still, "band", "left_semi"))
            left = open_bands.count()
            if links * FEW <= left:
                break
        if left:
            texts = save(open_bands.select("doc_id", "group").distinct().join(runs, "doc_id"), "texts")
            found = cut(_join_similar(texts, similarity))
            if not found.isEmpty():
                merges.append(connected(found))
    classes = members.select("doc_id", F.col("first").alias("class_id"))
    for merged in merges:
        classes = classes.join(merged, F.col("class_id") == F.col("node"), "left").select(
            "doc_id", F.coalesce("group", "class_id").alias("class_id")
        )
    return classes


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with their columns, of each class of near duplicates only the first one."""
    classes = cut(near_duplicates(docs, similarity))
    # Written first, so that Spark broadcasts the list while it is small and texts stay where they lie.
    dropped = saved(classes.where("doc_id <> class_id").select("doc_id").distinct(), "copies")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*(docs[f"`{c}`"] for c in docs.columns))
    if classes.groupBy("doc_id").count().where("count > 1").isEmpty():
        return kept
    named, rest = kept.where("doc_id is not null"), kept.where("doc_id is null")
    return named.dropDuplicates(["doc_id"]).unionAll(rest)
