"""Quality rules whose cutoffs are known to spare good documents.

Texts are rejected whose harm, a ratio of symbols, shouts and repeated lines, is above a
cutoff. The cutoffs are not set by hand: on labelled documents, for each stratum, cutoffs are
found for which it is proven that no more than a given share of good documents is
rejected. They are tried from the loosest on, each by an exact binomial test, and the
first that fails ends the search, so trying many costs no certainty; strata share the
allowed error between them. Of the proven cutoffs the one that best parts good from bad
documents is used. Strata with too few good labelled documents to prove anything are tested
together, and the promise then holds for them as a whole. If they are still too few,
nothing is rejected there.

Repeated lines weigh less than symbols and shouts. How much less is learned from a quarter of
the labelled documents, and the cutoffs are proven on the others, which had no say in it.

Defined results: base rules alone decide on texts of a stratum without labels; texts
without a stratum (null) are one of their own; texts without words fail the base rules.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Rejected good documents: at most this share per stratum, ...
FALSE_REJECTIONS = 0.02
# ... with at most this chance that the promise is broken anywhere.
ERROR = 0.05
STEPS = 200  # cutoffs are multiples of 1 / STEPS
# Repeated lines may weigh so much; of equally good weights the first is taken.
WEIGHTS = (0.0, 0.05, 0.1, 0.2, 0.5, 1.0)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def harm_step(weight: Column) -> Column:
    """Harm in steps, from the figures of ``text_stats``: symbols and shouts per letter, and repeated lines.

    Good texts repeat lines too, so the share of repeated lines has a weight of its own.
    """
    noise = (F.col("n_symbols") + F.col("n_shouts")) / F.greatest("word_chars", F.lit(1))
    repeats = F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    return F.ceil(F.least(noise + repeats * weight, F.lit(1.0)) * STEPS).cast("int")


def fails_base_rules() -> Column:
    """Too few words, or too many in repeated five-word windows."""
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def at_most(hits: int, trials: int, share: float) -> float:
    """The exact binomial chance of at most ``hits`` in ``trials`` when each has the chance ``share``."""
    total, log_p, log_q = 0.0, math.log(share), math.log1p(-share)
    for k in range(hits, -1, -1):
        ways = math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        term = math.exp(ways + k * log_p + (trials - k) * log_q)
        total += term
        if term < total * 1e-17 and k < trials * share:
            break
    return min(1.0, total)


def choose_cutoff(good: dict[int, int], bad: dict[int, int], share: float, error: float) -> tuple[float, int | None]:
    """What the best proven cutoff is worth, and the cutoff in steps.

    None if none is proven or none rejects more bad than good documents. ``good`` and ``bad`` count
    labelled documents by the smallest cutoff that spares them. With an ``error`` of 1 nothing is to
    be proven.
    """
    trials, good_lost, bad_caught, best = sum(good.values()), 0, 0, (0.0, None)
    for cutoff in range(STEPS, -1, -1):
        good_lost += good.get(cutoff + 1, 0)
        bad_caught += bad.get(cutoff + 1, 0)
        if error < 1 and at_most(good_lost, trials, share) > error:
            break
        # A good document lost weighs as much as ten bad ones caught.
        worth = bad_caught / max(1, sum(bad.values())) - 10 * good_lost / max(1, trials)
        if worth > best[0]:
            best = (worth, cutoff)
    return best


def fit_cutoffs(
    stats: DataFrame, labels: DataFrame, share: float = FALSE_REJECTIONS, error: float = ERROR
) -> DataFrame:
    """``stratum, weight, cutoff`` from ``stats`` with a ``stratum`` column and ``doc_id, quality`` labels.

    Strata are meant to be few (languages, say): their counts pass through Spark's driver.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    steps = F.explode(F.array(*(F.struct(F.lit(w).alias("weight"), harm_step(F.lit(w)).alias("step")) for w in WEIGHTS)))
    for_weight = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("for_weight")
    counted = stats.where(~fails_base_rules()).join(known, "doc_id").select("stratum", "quality", for_weight, steps.alias("at"))
    counted = counted.groupBy("for_weight", "stratum", "quality", "at.weight", "at.step").count().collect()
    tried = {w: (Counter(), Counter()) for w in WEIGHTS}
    for for_weight, _, quality, weight, step, n in counted:
        if for_weight:
            tried[weight][1 - quality][step] += n
    chosen = max(WEIGHTS, key=lambda w: choose_cutoff(*tried[w], share, 1)[0])
    strata: dict[str | None, tuple[Counter, Counter]] = {}
    for for_weight, stratum, quality, weight, step, n in counted:
        if not for_weight and weight == chosen:
            strata.setdefault(stratum, (Counter(), Counter()))[1 - quality][step] = n
    few = [s for s, (good, _) in strata.items() if at_most(0, good.total(), share) > error / len(strata)]
    tested = [[s] for s in strata if s not in few] + ([few] if few else [])
    rows = []
    for together in tested:
        good, bad = (sum((strata[s][side] for s in together), Counter()) for side in (0, 1))
        _, cutoff = choose_cutoff(good, bad, share, error / len(tested))
        rows += [(s, chosen, cutoff) for s in together]
    return stats.sparkSession.createDataFrame(rows, "stratum string, weight double, cutoff int")


def apply_rules(stats: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``stats`` with ``cutoff``, ``base_failed`` and ``kept``."""
    cutoffs = cutoffs.select(F.col("stratum").alias("_stratum"), F.col("weight").alias("_weight"), "cutoff")
    rejected = F.coalesce(harm_step(F.col("_weight")) > F.col("cutoff"), F.lit(False))
    return (
        stats.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("_stratum")), "left")  # one row per stratum
        .withColumn("base_failed", fails_base_rules())
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("_stratum", "_weight")
    )
