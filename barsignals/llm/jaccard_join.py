"""Documents linked by the Jaccard similarity of their word n-grams, and their groups.

Candidates are found under several global orders of all n-grams.  Under a random order two sets
share their first n-gram with a probability equal to their similarity.  A filter takes the first
n-grams under ``ORDERS`` different orders together, so a pair must share all of them; ``FILTERS``
such filters are drawn, so that a linked pair slips through all of them with a probability below
(1 - 0.75 ** ORDERS) ** FILTERS, about 1e-10.  One more order, rarest n-grams first, filters both
the documents and the pairs: n-grams that no other candidate has come first in it, and a document
whose prefix holds nothing else has no partner.  What passes is verified on the full sets.

Groups may hold thousands of different copies, so pairs are not all written out.  Every document is
first compared with the best connected one that it shares a filter with, which joins most of a group
at once.  Then only pairs that lie in different groups so far are compared.  That leaves the groups
as they would be with all links.

Words are runs of characters other than ASCII white space, A to Z lower-cased.  A text of fewer
words than an n-gram has one element, all of its words.  Null and empty texts and texts without
words have an empty set, are linked with nothing and are groups of their own.  Equal sets are one
class, linked by definition.  Rows that share a key are one document only if their sets are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.bytes_text import Chunk, chunks, mixed, words
from barsignals.llm.components import connected_components
from barsignals.llm.storage import written

NGRAM = 5
ORDERS = 2
FILTERS = 28
# Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 75

_SALTS = mixed(np.arange(1, ORDERS * FILTERS + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
# n-grams times orders that are ranked at a time.
_BLOCK = 1 << 20


def ngram_sets(chunk: Chunk, n: int = NGRAM) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's n-grams."""
    _, hashes, first = words(chunk)
    rolled = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = (rolled * np.uint64(0x9FB21C651E98DF25)) ^ mixed(hashes[k : k + len(rolled)] + np.uint64(k))
    rolled = mixed(rolled)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= n:
            yield np.unique(rolled[start : end - n + 1])
        elif end > start:
            places = np.arange(n, n + end - start, dtype=np.uint64)
            yield mixed(mixed(hashes[start:end] + places).sum(keepdims=True, dtype=np.uint64))
        else:
            yield np.empty(0, np.uint64)


def _filters(ngrams: np.ndarray) -> np.ndarray:
    """One number for each filter: the first n-grams under its orders, taken together."""
    first = np.full(len(_SALTS), np.iinfo(np.uint64).max)
    for start in range(0, len(ngrams), _BLOCK // len(_SALTS)):
        part = ngrams[start : start + _BLOCK // len(_SALTS), None] ^ _SALTS
        part *= np.uint64(0xD6E8FEB86659FD93)
        part ^= part >> np.uint64(32)
        part *= np.uint64(0xD6E8FEB86659FD93)
        np.minimum(first, part.min(0), out=first)
    together = np.arange(FILTERS, dtype=np.uint64)
    for order in range(ORDERS):
        together = mixed(together * np.uint64(0x9E3779B97F4A7C15) + first[order::ORDERS])
    return together


def _sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            sets = list(ngram_sets(chunk, n))
            # The sum and the exclusive or of scrambled elements name a set but for chance.
            same = [(s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s))) if len(s) else (0, 0) for s in sets]
            keys = [_filters(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(chunk.first, len(chunk)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s[0] for s in same], np.uint64).view(np.int64)),
                    pa.array(np.array([s[1] for s in same], np.uint64).view(np.int64)),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["id", "n", "set_sum", "set_xor", "filters"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column(1)):
            sets = [s.view(np.int64) for s in ngram_sets(chunk, n)]
            ids = batch.column(0).slice(chunk.first, len(chunk))
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.list_(pa.int64()))], names=["id", "ngrams"])


def _reaches(common: Column) -> Column:
    """Whether so many common n-grams link sets of ``n_a`` and ``n_b``."""
    return common * (100 + SIMILARITY) >= SIMILARITY * (F.col("n_a") + F.col("n_b"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.size("ngrams").alias("n_a"), F.col("ngrams").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.size("ngrams").alias("n_b"), F.col("ngrams").alias("of_b"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b")
    return both.where(_reaches(F.size(F.array_intersect("of_a", "of_b")))).select("a", "b")


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", ngram: int = NGRAM) -> DataFrame:
    """``key``, ``n_shingles`` (size of its set), ``class_id`` and ``component_id`` of every row.

    ``class_id`` is the smallest key with the same set, ``component_id`` the smallest reachable by
    links, the document itself included.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketch = written(
        rows.mapInArrow(lambda it: _sketches(it, ngram), "id long, n long, set_sum long, set_xor long, filters array<long>"), "sketches"
    )
    same = ["n", "set_sum", "set_xor"]
    classes = written(sketch.where("n > 0").groupBy(*same).agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "classes")
    single = sketch.join(classes.select(F.col("class_id").alias("id"), *same), ["id", *same], "left_semi")
    filters = single.select("id", "n", F.explode("filters").alias("filter"))
    shared = filters.groupBy("filter").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    met = written(filters.join(shared.select("filter"), "filter"), "shared-filters")

    candidates = written(met.select("id").distinct(), "candidates")
    sets = written(
        # Candidates grow with the documents, so they are never broadcast.
        rows.join(candidates.hint("merge"), "id", "left_semi").mapInArrow(lambda it: _full_sets(it, ngram), "id long, ngrams array<long>"), "ngram-sets"
    )
    # Under the order of rarest n-grams first: how many of a document's n-grams other candidates have too.
    each = sets.select("id", F.explode("ngrams").alias("ngram"))
    common = each.groupBy("ngram").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least != most")
    support = each.join(common.select("ngram"), "ngram").groupBy("id").agg(F.count("*").alias("support"))
    met = written(met.join(support, "id").where(F.col("support") * 100 >= SIMILARITY * F.col("n")), "supported-filters")

    # First every document with the best supported one of those it meets.
    rank = F.struct((F.col("support") / F.col("n")).alias("share"), "n", "id")
    best = met.groupBy("filter").agg(F.max(rank).alias("rank"))
    stars = written(met.join(best, "filter").where(F.col("id") != F.col("rank.id")).select("id", "rank").distinct(), "stars")
    nearest = stars.groupBy("id").agg(F.max("rank").alias("rank"))
    links = written(_verified(nearest.select(F.col("id").alias("a"), F.col("rank.id").alias("b")), sets), "first-links")
    groups = connected_components(links)

    # Then the pairs that meet but are not in one group yet.  All that meet, directly or through others, are one
    # cluster, so that each document's set travels once; those of a cluster's largest group aren't compared again.
    clusters = connected_components(stars.select(F.col("id").alias("a"), F.col("rank.id").alias("b")))
    clusters = clusters.withColumnRenamed("component", "cluster").join(groups, "id", "left")
    clusters = written(clusters.withColumn("component", F.coalesce("component", "id")), "clusters")
    sizes = clusters.groupBy("cluster", "component").count().groupBy("cluster")
    sizes = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    still = clusters.join(sizes.where("groups > 1"), "cluster").join(met.select("id", "n", "support").distinct(), "id")
    still = written(still.join(sets, "id").join(single.select("id", "filters"), "id"), "open-clusters")
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("cluster", "id", "n", "support", "component", "filters", "ngrams")]
    linked = (
        (F.col("cluster_a") == F.col("cluster_b"))
        & (F.col("component_a") != F.col("component_b"))
        & _reaches(F.least("support_a", "support_b", "n_a", "n_b"))
        & F.arrays_overlap("filters_a", "filters_b")
        & _reaches(F.size(F.array_intersect("ngrams_a", "ngrams_b")))
    )
    pairs = still.where("component != main").select(side("a")).join(still.select(side("b")), linked)
    more = written(pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct(), "more-links")
    if more.head(1):
        groups = connected_components(links.union(more))
    groups = groups.select(F.col("id").alias("class_id"), "component")

    # Only sets with copies or links are joined back; any other document is its own class and group.
    known = classes.join(groups, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    known = known.where("copies > 1 or component != class_id").drop("copies")
    return sketch.join(known, same, "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("component", "id").alias("component_id"),
    )
