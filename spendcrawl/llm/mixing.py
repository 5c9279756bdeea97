"""Mix sources to target weights: how often each document is taken.

A source's target is its share, by weight, of the words of the whole corpus, up to
``MOST`` times its own words; what sources cannot take is shared among the others.
Sources take all their documents as often as the target allows in full; the rest of the
target is a subset-sum problem over exact document lengths: documents are counted by
length, most of the budget is spread over all lengths alike, and what remains is met by a
bounded knapsack over the lengths still free. Which documents of a length are taken
follows from a seeded hash of their ids, so reruns agree.

Defined results: null text has size 0 and is never taken; a null source is a source of its
own, last in order; repeated rows count and are taken on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcrawl.llm.common import cut, numbered, saved, word_count

WEIGHTS = (1, 2, 3)
MOST = 3
# Documents of one source and length are chosen slot by slot, so that no group of them meets in one task.
SLOTS = 256
# The knapsack settles the last part of a budget, in words; lengths above it are served before.
LAST_PART = 1 << 15


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order, null last, take the weights in turn.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = numbered(totals, "n", F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("n") % len(weights) + 1).cast("int"))
    totals = cut(totals.withColumn("weight", weight).drop("n"))
    most_words, share, capped = most * F.col("source_size"), 0.0, -1
    while True:  # each round at least one more source reaches its limit
        full = F.col("weight") * share >= most_words
        everything, taken, free, now = totals.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(full, most_words)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count_if(full),
        ).first()
        if now == capped or not free:
            break
        capped, share = now, (everything - taken) / free
    target = F.least(F.col("weight") * share, most_words.cast("double"))
    return totals.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget``."""
    words = sum(n * c for n, c in zip(lengths, counts))
    take = [c * budget // words if words else 0 for c in counts]
    left = budget - sum(n * t for n, t in zip(lengths, take))
    order = sorted((k for k in range(len(lengths)) if lengths[k]), key=lambda k: -lengths[k])
    for k in order:
        if left <= LAST_PART:
            break
        more = min(counts[k] - take[k], max(0, left - LAST_PART // 2) // lengths[k])
        take[k] += more
        left -= more * lengths[k]
    free = [k for k in order if counts[k] > take[k]]
    if left <= 0 or not free:
        return take
    # Bit s of `sums` is set when some choice adds up to s words; one step adds 1, 2, 4, ... documents.
    limit = (1 << (left + min(lengths[free[-1]], left) + 1)) - 1
    sums, steps = 1, []
    for k in free:
        spare, group = min(counts[k] - take[k], left // lengths[k] + 1), 1
        while spare > 0 and not sums >> left & 1:
            group = min(group, spare)
            steps.append((sums, k, group))
            sums |= sums << group * lengths[k] & limit
            spare, group = spare - group, group * 2
    below = (sums & ((1 << left + 1) - 1)).bit_length() - 1
    above = sums >> left
    above = left + (above & -above).bit_length() - 1 if above else None
    best = above if above is not None and above - left < left - below else below
    for before, k, group in reversed(steps):
        if not before >> best & 1:
            take[k] += group
            best -= group * lengths[k]
    return take


def _choose(batches: Iterator[pd.DataFrame] | pd.DataFrame) -> pd.DataFrame:
    rows = batches
    take = fit_budget(rows["size"].tolist(), rows["docs"].tolist(), int(rows["budget"].iloc[0]))
    return rows[["source_key", "size"]].assign(take=take)


def _source_key(source: Column) -> Column:
    """A source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 7) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``."""
    slot = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(SLOTS)).cast("int")
    sized = saved(
        docs.select("doc_id", "source", word_count("text").alias("size"), _source_key(F.col("source")).alias("source_key"), slot.alias("slot")),
        "sizes",
    )
    targets = source_targets(sized, weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut(
        targets.withColumns({"whole": whole, "source_key": _source_key(F.col("source"))})
        .withColumn("budget", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
        .drop("source")
    )
    slots = cut(sized.groupBy("source_key", "size", "slot").agg(F.count("*").alias("docs")))
    chosen = (
        slots.groupBy("source_key", "size")
        .agg(F.sum("docs").alias("docs"))
        .join(targets.select("source_key", "budget"), "source_key")
        .groupBy("source_key")
        .applyInPandas(_choose, "source_key string, size long, take long")
    )
    before = F.sum("docs").over(W.partitionBy("source_key", "size").orderBy("slot")) - F.col("docs")
    slots = (
        slots.withColumn("before", before)
        .join(chosen, ["source_key", "size"])
        .select("source_key", "size", "slot", (F.col("take") - F.col("before")).alias("open"))
    )
    place = F.row_number().over(
        W.partitionBy("source_key", "size", "slot").orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), "doc_id")
    )
    copies = F.col("whole") + F.when(F.col("place") <= F.col("open"), 1).otherwise(0)
    return (
        sized.withColumn("place", place)
        .join(slots, ["source_key", "size", "slot"])
        .join(targets, "source_key")
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
        )
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST, seed: int = 7) -> DataFrame:
    """The documents with their columns, each as often as the mix takes it.

    Rows that repeat a ``doc_id`` are each taken as often as the one taken most.
    """
    copies = mix_sources(docs, weights, most, seed).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("n"))
    copies = copies.select(F.col("doc_id").alias("of"), F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("of"))).select("doc.*")
