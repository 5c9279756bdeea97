"""Groups of job titles that share words."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcrawl.functions.text import PY_WHITESPACE_CLASS
from spendcrawl.storage import cut_lineage

GROUPS = 20
# Every word has a place of its own. Group means have as many places, so beyond this
# number of different words the rarest ones, which join the fewest titles, are left out.
MOST_WORDS = 1 << 18


def group_titles(titles: DataFrame, groups: int = GROUPS, seed: int = 7) -> DataFrame:
    """``id, role`` for ``id, title`` rows: a group number from 0, by k-means over the titles' words.

    Case, spacing, order and repetition of words make no difference.
    """
    words = F.array_sort(F.array_distinct(F.split(F.lower("title"), PY_WHITESPACE_CLASS + "+")))
    rows = cut_lineage(titles.select("id", F.filter(words, lambda w: w != "").alias("words")))
    if rows.isEmpty():
        return rows.select("id", F.lit(0).alias("role"))
    if rows.where(F.size("words") > 0).isEmpty():
        return rows.select("id", F.lit(0).alias("role"))
    vocabulary = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=MOST_WORDS, binary=True)
    counted = vocabulary.fit(rows).transform(rows)
    vectors = cut_lineage(Normalizer(inputCol="counts", outputCol="features").transform(counted).select("id", "features"))
    model = KMeans(k=groups, seed=seed, predictionCol="role", initSteps=5).fit(vectors)
    return model.transform(vectors).select("id", "role")
