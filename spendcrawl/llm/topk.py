"""Exact nearest rows by inner product, with M-trees.

Rows go to the nearest of some sampled centres, and each centre's rows to trees of bounded size.
A tree is built once and stored as pages of vectors: each has a routing vector, a covering
radius, and the distance to the routing vector of its parent. A query is first searched in the
tree that can hold the best rows; then only in the trees that can still hold better ones than
found there. In a tree each query visits its own nearest pages first. Trees and pages are left
out when the triangle inequality shows that nothing in them can reach the query's best scores so
far; often the stored distance to the parent shows it before the distance to a page is computed.

Inner products become distances by one more component, which gives all rows around a centre the
same length; the larger the product, the nearer the row. Scores are compared exactly, as
integers; the bounds are widened by more than they can be rounded.

Defined results: ties go to the smaller id; vectors that are null, or that hold null, NaN or
infinite components, take no part; missing components of shorter vectors count as 0; rows
that share an id are one row, the one whose vector sorts last, as no row is its own neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from spendcrawl.llm.common import cut, saved

SCALE = 64
TREE_ROWS = 20_000
QUERY_BLOCK = 8_000
PAGE_ROWS = 256
# Centres are known to every task, so their number is limited; a centre can have many trees.
MOST_CENTRES = 4096


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, vector``: every component x as floor(scale * x)."""
    value = F.transform(F.col("embedding"), lambda x: x.cast("double"))
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return (
        table.select("vec_id", value.alias("value"), odd.alias("odd"))
        .where("vec_id is not null and value is not null and not odd")
        .select("vec_id", F.transform("value", lambda x: F.floor(x * scale).cast("long")).alias("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))


def nearest(points: np.ndarray, routes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of its nearest routing vector, and how far that is."""
    which, far = np.empty(len(points), int), np.empty(len(points))
    for at in range(0, len(points), 4096):
        apart = distances(points[at : at + 4096], routes)
        which[at : at + 4096] = apart.argmin(1)
        far[at : at + 4096] = apart.min(1)
    return which, far


def lifted(vectors: np.ndarray, most: float) -> np.ndarray:
    """Vectors with one more component, which makes their squared length ``most``."""
    lengths = (vectors.astype(float) ** 2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(0, most - lengths))]).astype(float)


def reach(sizes: np.ndarray, most: np.ndarray | float, scores: np.ndarray) -> np.ndarray:
    """How near a row must be to a query, of this squared length, to have at least this score."""
    return np.sqrt(np.maximum(0, sizes + most - 2 * scores.astype(float))) * (1 + 1e-9) + 1e-3


@dataclass
class Page:
    ids: np.ndarray  # ascending
    vectors: np.ndarray
    centre: np.ndarray
    radius: float
    parent: np.ndarray
    to_parent: float


def build_pages(ids: np.ndarray, vectors: np.ndarray, most: float) -> Iterator[Page]:
    """A tree's pages, under one level of routing vectors."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    points = lifted(vectors, most)
    spread = np.random.default_rng(len(ids)).permutation(len(ids))
    routes = points[spread[: max(1, len(ids) // PAGE_ROWS)]]
    page, far = nearest(points, routes)
    tops = routes[: max(1, round(len(routes) ** 0.5))]
    above, up = nearest(routes, tops)
    by_page = np.argsort(page, kind="stable")
    for k, rows in enumerate(np.split(by_page, np.searchsorted(page[by_page], np.arange(1, len(routes))))):
        for at in range(0, len(rows), 4 * PAGE_ROWS):  # copies of one vector can crowd a page
            own = rows[at : at + 4 * PAGE_ROWS]
            yield Page(ids[own], vectors[own], routes[k], far[own].max(), tops[above[k]], up[k])


def search_pages(
    pages: list[Page], most: float, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, row ids and scores: each query's k best rows that score at least its ``floor``, or more."""
    sizes = (queries.astype(float) ** 2).sum(1)
    points = np.column_stack([queries, np.zeros(len(queries))]).astype(float)
    exact = np.sqrt(sizes.max() * most) < 2**52  # else sums of products need 64-bit integers
    kind = np.float64 if exact else np.int64
    lowest = -np.inf if exact else np.iinfo(np.int64).min
    queries = queries.astype(kind)
    floor = np.where(floor == np.iinfo(np.int64).min, lowest, floor).astype(kind)
    best = np.repeat(floor[:, None], k, axis=1)  # the k-th best is in the first column
    # The least distance of a row in each page; the distance to the parent can spare the one to the page.
    least = np.full((len(queries), len(pages)), np.inf)
    within, to_parent = reach(sizes, most, floor), {}
    for n, page in enumerate(pages):
        key = page.parent.tobytes()
        if key not in to_parent:
            to_parent[key] = distances(points, page.parent[None])[:, 0]
        near = np.flatnonzero(np.abs(to_parent[key] - page.to_parent) - page.radius <= within)
        least[near, n] = distances(points[near], page.centre[None])[:, 0] - page.radius
    order = np.argsort(least, axis=1)
    least = np.take_along_axis(least, order, axis=1)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for step in range(len(pages)):
        active = np.flatnonzero(least[:, step] <= np.minimum(reach(sizes, most, best[:, 0]), np.finfo(float).max))
        if not len(active):
            break
        active = active[np.argsort(order[active, step], kind="stable")]
        visited, starts = np.unique(order[active, step], return_index=True)
        for n, near in zip(visited, np.split(active, starts[1:])):
            page = pages[n]
            scores = queries[near] @ page.vectors.astype(kind).T
            scores[ids[near][:, None] == page.ids] = lowest
            hits = (scores >= best[near, :1]) & (scores > lowest)
            many = np.flatnonzero(hits.sum(1) > k)
            if len(many):  # of equal scores the smaller ids, which come first, are enough
                falling = -scores[many] if exact else ~scores[many]
                first = np.argsort(falling, axis=1, kind="stable")[:, :k]
                top = np.zeros((len(many), scores.shape[1]), bool)
                np.put_along_axis(top, first, True, axis=1)
                hits[many] &= top
            q, r = np.nonzero(hits)
            if len(q):
                found.append((near[q], page.ids[r], scores[q, r]))
                better = np.unique(q)
                both = np.hstack([best[near[better]], np.where(hits[better], scores[better], lowest)])
                best[near[better]] = np.sort(np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    q, r, score = (np.concatenate(x) for x in zip(*found))
    keep = score >= best[q, 0]
    return q[keep], r[keep], score[keep].astype(np.int64)


def matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for n, values in enumerate(column):
        out[n, : len(values)] = values
    return out


@dataclass
class Forest:
    """Trees around centres: what every task knows of them, and their stored pages."""

    centres: np.ndarray  # lifted
    most: np.ndarray  # largest squared length of the rows around each centre
    radius: np.ndarray
    trees: np.ndarray  # how many trees each centre has
    pages: DataFrame


def plant(vectors: DataFrame, width: int, rows: int) -> Forest:
    """Deal ``vec_id, vector`` rows to trees and build each tree once."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MOST_CENTRES, math.ceil(rows / TREE_ROWS)))
    centres = np.unique(matrix(sample.toPandas()["vector"], width), axis=0)

    @F.pandas_udf("cell int, size double")
    def place(vector: pd.Series) -> pd.DataFrame:
        points = matrix(vector, width).astype(float)
        return pd.DataFrame({"cell": nearest(points, centres.astype(float))[0], "size": (points**2).sum(1)})

    placed = cut(vectors.withColumn("at", place("vector")).select("vec_id", "vector", "at.cell", "at.size"))
    most, trees = np.zeros(len(centres)), np.zeros(len(centres), int)
    for cell, n, size in placed.groupBy("cell").agg(F.count("*"), F.max("size")).collect():
        most[cell], trees[cell] = size, math.ceil(n / TREE_ROWS)
    middle = np.vstack([lifted(c[None], m) for c, m in zip(centres, most)])

    def build(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        cell = key[0]
        pages = []
        for page in build_pages(own["vec_id"].to_numpy(), matrix(own["vector"], width), most[cell]):
            far = distances(lifted(page.vectors, most[cell]), middle[cell][None]).max()
            arrays = [x.tobytes() for x in (page.ids, page.vectors, page.centre, page.parent)]
            pages.append((*key, *arrays, page.radius, page.to_parent, far))
        return pd.DataFrame(pages, columns=["cell", "tree", "ids", "vectors", "centre", "parent", "radius", "to_parent", "far"])

    tree = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(trees.tolist()), F.col("cell") + 1)).cast("int")
    pages = placed.withColumn("tree", tree).groupBy("cell", "tree").applyInPandas(
        build,
        "cell int, tree int, ids binary, vectors binary, centre binary, parent binary, radius double, to_parent double, far double",
    )
    pages, radius = saved(pages, "pages"), np.zeros(len(centres))
    for cell, far in pages.groupBy("cell").agg(F.max("far")).collect():
        radius[cell] = far
    return Forest(middle, most, radius, trees, pages)


def open_trees(forest: Forest, queries: DataFrame, width: int, home: bool) -> DataFrame:
    """``query_id, floor, cell, tree``: where to search rows that score at least the query's ``floor``.

    With ``home``, the one tree that can hold the best row; else all the others that can hold any.
    """
    centres, most, radius, trees = forest.centres, forest.most, forest.radius, forest.trees

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            queries = matrix(batch["vector"], width)
            sizes = (queries.astype(float) ** 2).sum(1)
            least = np.maximum(0, distances(np.column_stack([queries, np.zeros(len(queries))]).astype(float), centres) - radius)
            highest = np.where(trees > 0, most - least**2, -np.inf)
            ids, floor = batch["query_id"].to_numpy(), batch["floor"].to_numpy()
            own = highest.argmax(1)
            own_tree = ids % trees[own]
            if home:
                yield pd.DataFrame({"query_id": ids, "floor": floor, "cell": own, "tree": own_tree})
                continue
            q, cell = np.nonzero((least <= reach(sizes[:, None], most, floor[:, None])) & (trees > 0))
            q, cell = np.repeat(q, trees[cell]), np.repeat(cell, trees[cell])
            starts = np.flatnonzero(np.r_[True, (q[1:] != q[:-1]) | (cell[1:] != cell[:-1])])[: len(q)]
            tree = np.arange(len(q)) - np.repeat(starts, np.diff(np.r_[starts, len(q)]))
            new = (cell != own[q]) | (tree != own_tree[q])
            yield pd.DataFrame({"query_id": ids[q], "floor": floor[q], "cell": cell, "tree": tree})[new]

    return queries.mapInPandas(choose, "query_id long, floor long, cell int, tree int")


def search_trees(forest: Forest, asked: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best rows of each tree for the queries that ask it, in blocks of queries."""
    asked, most = cut(asked), forest.most
    blocks = asked.groupBy("cell", "tree").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks"))
    by_block = asked.join(blocks, ["cell", "tree"]).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
    by_block = by_block.drop("blocks").join(queries.select("query_id", "vector"), "query_id")
    pages = forest.pages.join(blocks, ["cell", "tree"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def search(key: tuple, own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        pages = [
            Page(
                np.frombuffer(p.ids, np.int64),
                np.frombuffer(p.vectors, np.int64).reshape(-1, width),
                np.frombuffer(p.centre),
                p.radius,
                np.frombuffer(p.parent),
                p.to_parent,
            )
            for p in own.itertuples()
        ]
        ids = asked["query_id"].to_numpy()
        q, r, score = search_pages(pages, most[key[0]], ids, matrix(asked["vector"], width), asked["floor"].to_numpy(), k)
        order = np.lexsort((r, -score, q))
        q, r, score = q[order], r[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < k
        return pd.DataFrame({"query_id": ids[q[top]], "vec_id": r[top], "score": score[top]})

    key = ["cell", "tree", "block"]
    return pages.groupBy(key).cogroup(by_block.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k best other rows by inner product.

    Both tables have ``vec_id`` (unique) and ``vector`` (array of long).
    """
    vectors = cut(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector"))
    queries = cut(queries.select(F.col("vec_id").cast("long").alias("query_id"), "vector"))
    rows, width, asked_width = (
        *vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first(),
        queries.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0],
    )
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked_width)
    forest = plant(vectors, width, rows)
    lowest = F.lit(np.iinfo(np.int64).min)
    asked = open_trees(forest, queries.withColumn("floor", lowest), width, home=True)
    first = cut(search_trees(forest, asked, queries, width, k))
    floor = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    known = queries.join(floor, "query_id", "left").withColumn("floor", F.coalesce("floor", lowest))
    found = first.unionAll(search_trees(forest, open_trees(forest, known, width, home=False), queries, width, k))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
