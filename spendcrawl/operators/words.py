"""What the words of postings tell: which postings fit a search, and which words go with a title."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcrawl.storage import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How fast repeated words stop counting, and how much long postings are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Words of postings, and searches, that meet in one group at most.
BLOCK_WORDS, BLOCK_SEARCHES = 1 << 20, 1 << 14


def words(text: Column) -> Column:
    """The longest runs of letters and digits, lower-cased, in order and with repeats; none for NULL."""
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def best_postings(searches: DataFrame, postings: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` postings that fit each search best: ``title, location, rank, id, score``.

    ``searches`` has ``title, location``; ``postings`` has ``id, text``, one row per id. Scores
    are BM25: rare words count more, repeated words less and less, and long postings are
    held back. Searches with the same words are ranked once; postings that share no word with
    a search are left out; ties go to the smallest id.
    """
    found = saved(postings.select("id", words(F.col("text")).alias("words")), "posting_words")
    total = found.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("length")).first()
    asked = F.array_sort(F.array_distinct(F.concat(words(F.col("title")), words(F.col("location")))))
    searches = searches.select("title", "location", asked.alias("words")).distinct()
    sets = saved(searches.select("words").distinct().withColumn("search", F.monotonically_increasing_id()), "word_sets")
    wanted = sets.select("search", F.explode("words").alias("word"))
    counted = found.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    counted = counted.join(saved(wanted.select("word").distinct(), "wanted_words"), "word")
    counted = saved(counted.groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("f")), "word_counts")
    holders = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    holders = saved(holders.withColumn("number", F.monotonically_increasing_id()), "word_holders")
    rarity = F.log(1 + (total.n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / total.length)
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    held = counted.join(holders, "word").groupBy("id").agg(F.collect_list(F.struct("number", weight.alias("weight"))).alias("held"))
    asked = wanted.join(holders, "word").groupBy("search").agg(F.array_sort(F.collect_list("number")).alias("numbers"))

    # Every block of searches meets every block of postings in a group of its own, which returns its best.
    posting_blocks = -(-counted.count() // BLOCK_WORDS) or 1
    spread = -(-4 * found.sparkSession.sparkContext.defaultParallelism // posting_blocks)
    search_blocks = max(-(-sets.count() // BLOCK_SEARCHES), spread)

    def dealt(rows: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")).withColumn(other, met)

    pair = ["search_block", "posting_block"]
    scores = (
        dealt(asked, "search", pair[0], search_blocks, pair[1], posting_blocks)
        .groupBy(*pair)
        .cogroup(dealt(held, "id", pair[1], posting_blocks, pair[0], search_blocks).groupBy(*pair))
        .applyInArrow(_best_of_block(most), "search long, id string, score double")
    )
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= most).join(sets, "search")
    return searches.join(best, "words").select("title", "location", "rank", "id", "score")


def _best_of_block(most: int):
    """Scores a block of searches (``search, numbers``) against one of postings (``id, held``)."""

    def run(searches, postings):
        import numpy as np
        import pyarrow as pa

        postings = postings.sort_by("id")  # of equal scores the first ids stay
        held = postings["held"].combine_chunks()
        place = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy(zero_copy_only=False))
        number, weight = (held.flatten().field(k).to_numpy() for k in (0, 1))
        order = np.argsort(number, kind="stable")
        numbers, starts = np.unique(number[order], return_index=True)
        holders = dict(zip(numbers.tolist(), zip(np.split(place[order], starts[1:]), np.split(weight[order], starts[1:]))))
        score, best = np.zeros(len(held)), []
        for search, asked in zip(searches["search"].to_pylist(), searches["numbers"].to_pylist()):
            lists = [holders[n] for n in asked if n in holders]
            if not lists:
                continue
            score[:] = 0
            for places, weights in lists:
                score[places] += weights
            # The last place scores at least what the last of the best holders of any one word does.
            least = 0.0
            if enough := [places for places, _ in lists if len(places) >= most]:
                least = np.partition(score[min(enough, key=len)], -most)[-most] - 1e-6
            found = np.flatnonzero((score > 0) & (score >= least))
            rounded = np.round(score[found], 6)
            first = np.argsort(-rounded, kind="stable")[:most]
            best.append((np.full(len(first), search), found[first], rounded[first]))
        search, found, score = map(np.concatenate, zip(*best)) if best else (np.zeros(0, int),) * 3
        return pa.table(
            {"search": pa.array(search, pa.int64()), "id": postings["id"].take(pa.array(found)), "score": pa.array(score, pa.float64())}
        )

    return run


def words_by_title(postings: DataFrame) -> DataFrame:
    """Description words that are more frequent where a title has a certain word than elsewhere.

    ``postings`` has ``title, description``. Returns ``title_word, word, postings, share, elsewhere,
    score``: how many postings have both, the share of postings with the title word that have
    the other one, the same share among all others, and how surely the two belong together
    (the log-likelihood ratio of the four counts). Rows without title or description do not count.
    """
    rows = postings.where("title IS NOT NULL AND description IS NOT NULL").select(
        F.array_distinct(words(F.col("title"))).alias("title_words"),
        F.array_distinct(words(F.col("description"))).alias("words"),
    )
    rows = saved(rows, "title_words")
    total = rows.count()
    titles = rows.select(F.explode("title_words").alias("title_word")).groupBy("title_word").agg(F.count(F.lit(1)).alias("t"))
    others = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    pairs = rows.select(F.explode("title_words").alias("title_word"), "words").select("title_word", F.explode("words").alias("word"))
    both, t, d = (F.col(c) for c in ("postings", "t", "d"))

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)

    score = 2 * (
        part(both, t, d)
        + part(t - both, t, total - d)
        + part(d - both, total - t, d)
        + part(total - t - d + both, total - t, total - d)
    )
    counted = pairs.groupBy("title_word", "word").agg(F.count(F.lit(1)).alias("postings"))
    return (
        counted.join(titles.where(F.col("t") < total), "title_word")
        .join(others, "word")
        .select(
            "title_word", "word", "postings", (both / t).alias("share"),
            ((d - both) / (total - t)).alias("elsewhere"), F.round(score, 3).alias("score"),
        )
        .where("share > elsewhere")
    )
