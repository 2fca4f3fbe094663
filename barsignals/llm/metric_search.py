"""The exact nearest vectors by inner product, found in a tree of metric nodes.

The largest inner product is the smallest distance once every stored vector has one more component that
brings all of them to the same length.  In that space the vectors form a tree of three levels: regions
around routing vectors, pages around routing vectors of their own, and the vectors.  Regions and pages know
their covering radius; pages and vectors know the distance to the routing vector above them.

A search takes nodes in the order of the least distance that they can offer, until that is more than the
distance of the k-th best vector so far.  By the triangle inequality the stored distances rule out most of
the rest before any distance to it is worked out.  Scores are computed in whole numbers; the distances only
decide what to pass over, with a margin for rounding.

Regions are dealt to tasks in blocks of bounded size.  Queries are first answered within their nearest
region, which tells how far they must look, and then visit only the other regions that can do better.

Vectors that are null, or hold a null, infinite or undefined component, take no part, nor do those with a squared length of
2 ** 62 or more, as their scores would not fit a long.  Shorter vectors count as if zeros followed.  Rows
that share an id are never each other's neighbours; a query that has several rows gets the best hits of them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.storage import written

# Vectors of a region, and queries, that meet in one task; regions of more vectors are cut into several blocks.
BLOCK = 1 << 14
# Most regions: their routing vectors are known to every task.
MAX_REGIONS = 1024
# Vectors of a page, on average.
PAGE = 256
# Part of the longest vector's length by which distances may be off.
MARGIN = 1e-6

HITS = "query_id long, id long, score long"


@dataclass(frozen=True)
class Space:
    """Vectors of ``width`` components, brought to the length ``longest``."""

    width: int
    longest: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """One row of whole numbers for each vector, in doubles as long as these hold every score exactly."""
        parts = [np.frombuffer(v, np.int32) for v in vectors.to_pylist()]
        rows = np.zeros((len(parts), self.width), np.float64 if self.longest < 2**26 else np.int64)
        for row, part in zip(rows, parts):
            row[: len(part)] = part
        return rows

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """The component that each stored vector has besides its own."""
        return np.sqrt(np.maximum(self.longest**2 - np.square(rows.astype(np.float64)).sum(1), 0))

    def distances(self, scores: np.ndarray, lengths: np.ndarray | float) -> np.ndarray:
        """Distances from inner products, where one side is ``longest`` and the other has ``lengths``."""
        return np.sqrt(np.maximum(self.longest**2 + np.square(lengths) - 2 * scores, 0))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of stored vectors ``a`` from stored vectors ``b``."""
        return self.distances(a.astype(np.float64) @ b.astype(np.float64).T + np.outer(self.lift(a), self.lift(b)), self.longest)


def whole_vectors(table: DataFrame, scale: float, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` (32-bit whole numbers: the components times ``scale``, rounded down), its ``width`` and squared ``length``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(sizes)
            with np.errstate(over="ignore", invalid="ignore"):
                values = np.floor(scale * values)
                squares = np.square(values)
            rows = np.split(values, ends[:-1])
            lengths = np.array([part.sum() for part in np.split(squares, ends[:-1])])
            fits = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False) & (lengths < 2.0**62))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(fits)),
                    pa.array([rows[k].astype(np.int32).tobytes() for k in fits], pa.binary()),
                    pa.array(sizes[fits]),
                    pa.array(lengths[fits]),
                ],
                names=["id", "vector", "width", "length"],
            )

    return table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).mapInArrow(
        each, "id long, vector binary, width long, length double"
    )


class _Tree:
    """The pages of one block of a region."""

    def __init__(self, space: Space, ids: np.ndarray, rows: np.ndarray):
        self.space = space
        heads = rows[:: max(1, min(PAGE, len(rows)))]
        apart = space.between(rows, heads)
        page = apart.argmin(1)
        order = np.lexsort((ids, page))
        self.ids, self.rows, self.apart = ids[order], rows[order], apart[order, page[order]]
        self.ends = np.searchsorted(page[order], np.arange(len(heads)), side="right")
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.radius = np.array([self.apart[a:b].max(initial=0) for a, b in zip(self.starts, self.ends)])
        self.heads, self.lift = heads, space.lift(heads)

    def search(self, own: int, query: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors within ``reach`` of a query, all but its ``own``."""
        length = np.sqrt(np.square(query.astype(np.float64)).sum())
        to_heads = self.space.distances((self.heads @ query).astype(np.float64), length)
        least = to_heads - self.radius
        margin = MARGIN * self.space.longest
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for page in np.argsort(least, kind="stable"):
            if least[page] > reach + margin:
                break
            at = slice(self.starts[page], self.ends[page])
            # Vectors whose distance from the page's routing vector puts them out of reach need no score.
            near = np.flatnonzero((np.abs(self.apart[at] - to_heads[page]) <= reach + margin) & (self.ids[at] != own))
            ids = np.concatenate([ids, self.ids[at][near]])
            scores = np.concatenate([scores, (self.rows[at][near] @ query).astype(np.int64)])
            if len(ids) > k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            if len(ids) == k:
                reach = min(reach, float(self.space.distances(np.float64(scores.min()), length)))
        return ids, scores


def _search_block(table: pa.Table, space: Space, k: int) -> pa.Table:
    """The hits of one block's queries among its stored vectors."""
    table = table.combine_chunks()
    is_query = table["is_query"].to_numpy()
    stored, queries = table.filter(pa.array(~is_query)), table.filter(pa.array(is_query))
    hits = []
    if len(stored) and len(queries):
        tree = _Tree(space, stored["id"].to_numpy(), space.matrix(stored["vector"]))
        for own, query, reach in zip(queries["id"].to_pylist(), space.matrix(queries["vector"]), queries["apart"].to_pylist()):
            ids, scores = tree.search(own, query, k, reach)
            hits.append((np.full(len(ids), own), ids, scores))
    columns = [np.concatenate(c) if hits else np.empty(0, np.int64) for c in (zip(*hits) if hits else [()] * 3)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def _met(stored: DataFrame, queries: DataFrame, blocks: DataFrame, lookups: int, space: Space, k: int) -> DataFrame:
    """The hits of ``queries`` in the regions that they name, each cut into ``blocks``, ``lookups`` groups of queries at a time."""
    each = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    placed = stored.join(F.broadcast(blocks), "region").withColumn("i", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("j", each(F.lit(lookups))).select("region", "i", "j", "id", "vector", F.lit(0.0).alias("apart"), F.lit(False).alias("is_query"))
    asked = queries.join(F.broadcast(blocks), "region").withColumn("i", each(F.col("blocks"))).withColumn("j", F.pmod(F.xxhash64("id"), F.lit(lookups)).cast("int"))
    asked = asked.select("region", "i", "j", "id", "vector", "apart", F.lit(True).alias("is_query"))
    return placed.union(asked).groupBy("region", "i", "j").applyInArrow(lambda table: _search_block(table, space, k), HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(table: DataFrame, is_query: Callable[[Column], Column], k: int = 5, scale: float = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``key`` and ``score`` of the ``k`` best vectors for each query.

    Components are multiplied by ``scale`` and rounded down.  ``is_query`` gets the key and says
    whether its row is a query.  Ties go to the smaller key.  A query with fewer than ``k`` others gets them all.
    """
    rows = written(whole_vectors(table, scale, key, vector), "whole-vectors")
    count, width, longest = rows.agg(F.count("*"), F.max("width"), F.max("length")).first()
    space = Space(width or 0, float(np.sqrt(longest or 0)))
    routing = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(min(MAX_REGIONS, -(-count // BLOCK))).select("vector").collect()
    heads = space.matrix(pa.array([r.vector for r in routing], pa.binary()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = space.between(space.matrix(batch.column(1)), heads)
            region = apart.argmin(1) if len(apart) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(region.astype(np.int32)), pa.array(apart[np.arange(len(apart)), region])], names=["id", "vector", "region", "apart"]
            )

    stored = written(rows.select("id", "vector").mapInArrow(place, "id long, vector binary, region int, apart double"), "placed-vectors")
    regions = stored.groupBy("region").agg(F.count("*").alias("n"), F.max("apart").alias("radius"))
    regions = written(regions.select("region", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), "radius"), "regions")
    radius = np.full(len(heads), -np.inf)
    for row in regions.collect():
        radius[row.region] = row.radius

    queries = stored.where(is_query(F.col("id")))
    lookups = max(1, -(-queries.count() // BLOCK))
    at_home = written(_met(stored, queries.withColumn("apart", F.lit(float("inf"))), regions, lookups, space, k), "first-hits")
    # How far a query must still look: to its k-th best hit at home, or anywhere if there are fewer.
    kth = _best(at_home, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("kth"))
    asked = queries.select("id", "vector", "region").join(kth, "id", "left")

    def reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = space.matrix(batch.column(1))
            lengths = np.sqrt(np.square(own.astype(np.float64)).sum(1))
            kth = pc.cast(batch.column(3), pa.float64(), safe=False).to_numpy(zero_copy_only=False)
            reach = np.where(np.isnan(kth), np.inf, space.distances(np.nan_to_num(kth), lengths))
            least = space.distances(own.astype(np.float64) @ heads.astype(np.float64).T, lengths[:, None]) - radius
            visits = least <= reach[:, None] + MARGIN * space.longest
            visits[np.arange(len(own)), batch.column(2).to_numpy()] = False
            row, region = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(region.astype(np.int32)), pa.array(reach[row])],
                names=["id", "vector", "region", "apart"],
            )

    onward = asked.select("id", "vector", "region", "kth").mapInArrow(reachable, "id long, vector binary, region int, apart double")
    hits = at_home.union(_met(stored, onward, regions, lookups, space, k))
    return _best(hits, k).select("query_id", "rank", F.col("id").alias(key), "score")
