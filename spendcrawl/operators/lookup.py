"""Find which dictionary term a free-text address names, and draw values from a pool.

An address names a term when it contains a line feed, the term, then a comma. So some line
of the address, up to its first comma, equals the last line of the term's own part before
its first comma (for most terms, the term itself). That turns the substring search into an
equality join at any dictionary size:

* the distinct lists of such lines are joined with the terms by equality and saved; many
  addresses share a list, and texts are never shuffled for it;
* every address finds its list's terms by a join on the list. Spark broadcasts the saved
  table while it is small, and otherwise splits a hot list (a shared registered office)
  across tasks;
* the few terms found are tested against the address itself, which settles terms that
  hold commas or line feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendcrawl.config import UNMATCHED_CITY
from spendcrawl.storage import saved

# A line feed, then the text up to the next comma, with no line feed in between.
CANDIDATE_PATTERN = r"\n([^\n,]*),"
# Pool rows are numbered within this many groups at once.
POOL_GROUPS = 256


def line_candidates(text: Column) -> Column:
    """Distinct texts between a line feed and the first comma after it."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 1))


def term_line(term: Column) -> Column:
    """The line by which an address that names the term is found."""
    return F.substring_index(F.substring_index(term, ",", 1), "\n", -1)


def with_named_terms(
    df: DataFrame, text_col: str, dictionary: DataFrame, term_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: an array of the distinct dictionary terms the text names, NULL or empty if none."""
    lined = df.withColumn("__lines", line_candidates(F.col(text_col)))
    terms = dictionary.select(F.col(term_col).alias("__term")).where("__term IS NOT NULL").distinct()
    terms = terms.withColumn("__line", term_line(F.col("__term")))
    lists = lined.where(F.size("__lines") > 0).select("__lines").distinct()
    found = (
        lists.select("__lines", F.explode("__lines").alias("__line"))
        .join(terms, "__line")
        .groupBy("__lines")
        .agg(F.collect_set("__term").alias("__terms"))
    )
    found = saved(found, "named_terms").withColumnRenamed("__lines", "__of")
    named = F.filter(
        "__terms", lambda term: F.contains(F.col(text_col), F.concat(F.lit("\n"), term, F.lit(",")))
    )
    joined = lined.join(found, F.col("__lines") == F.col("__of"), "left")
    return joined.withColumn(out_col, named).drop("__lines", "__of", "__terms")


def candidate_pairs(df: DataFrame, text_col: str, dictionary: DataFrame, term_col: str) -> DataFrame:
    """One row per distinct (text, term) where the non-NULL text names the term."""
    texts = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    named = with_named_terms(texts, text_col, dictionary, term_col, "__named")
    return named.select(text_col, F.explode("__named").alias(term_col))


def lookup_delimited(
    df: DataFrame,
    text_col: str,
    dictionary: DataFrame,
    term_col: str,
    out_col: str,
    default: str = UNMATCHED_CITY,
) -> DataFrame:
    """Add ``out_col``: the greatest dictionary term, in code-point order, the text names, else ``default``.

    Exactly one output row per input row: repeated dictionary terms and repeated
    input rows never multiply rows.
    """
    named = with_named_terms(df, text_col, dictionary, term_col, "__named")
    best = F.coalesce(F.array_max("__named"), F.lit(default))
    return named.withColumn(out_col, best).drop("__named")


def draw_index(seed: int, n: Column, *keys) -> Column:
    """Reproducible uniform draw in 1..n from a seed and a request's key values."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), n) + F.lit(1)).cast("long")


def number_pool(pool: DataFrame, value_col: str, order_col: str) -> DataFrame:
    """Pool values ``__value`` numbered 1..n as ``__idx``, the same however the pool is partitioned.

    Rows are numbered within groups by hash; a group's numbers start after those of the groups
    before it.
    """
    group = F.pmod(F.xxhash64(order_col, value_col), F.lit(POOL_GROUPS)).alias("__group")
    rows = pool.select(F.col(value_col).alias("__value"), F.col(order_col).alias("__order"), group)
    sizes = rows.groupBy("__group").agg(F.count(F.lit(1)).alias("__size"))
    # One row per group, so a window over all of them stays small.
    before = F.sum("__size").over(Window.orderBy("__group")) - F.col("__size")
    place = F.row_number().over(Window.partitionBy("__group").orderBy("__order", "__value"))
    return (
        rows.withColumn("__place", place)
        .join(sizes.select("__group", before.alias("__before")), "__group")
        .select((F.col("__before") + F.col("__place")).alias("__idx"), "__value")
    )


def assign_from_pool(
    df: DataFrame,
    keys: list,
    pool: DataFrame,
    value_col: str,
    order_col: str,
    out_col: str,
    seed: int = 0,
) -> DataFrame:
    """Give every row one pool value drawn uniformly with replacement.

    The draw depends only on the seed and the row's key values, never on
    partitioning or order: a hash of them picks a pool row number, and the
    value is found by an equi-join on that number.
    """
    numbered = saved(number_pool(pool, value_col, order_col), "numbered_pool")
    n = numbered.count()
    if n == 0:
        raise ValueError("the pool is empty")
    drawn = df.withColumn("__idx", draw_index(seed, F.lit(n), *[F.col(k) for k in keys]))
    return drawn.join(numbered, "__idx").drop("__idx").withColumnRenamed("__value", out_col)
