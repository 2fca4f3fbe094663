"""Documents that are copies of one another as a whole, but for small edits.

A document stands for the set of its neighbouring word pairs, and that set for its ``SKETCH`` smallest
hashes.  The share of equal hashes among the smallest of two documents estimates how similar their
sets are.

Every two documents that are similar enough are found.  They have at least ``SIMILARITY`` of either's hashes in
common, so with each document's hashes sorted by how many documents have them, the two share one of the first
``1 - SIMILARITY``.  These are rare, and most documents have enough of their own to meet nobody.  Each document is
first compared with the one of smallest id that it shares most of them with, which joins most of a large
group of copies; then all that meet and are not in one group yet are compared.  Two that first meet late in their
order lack all hashes before that place in common, so most pairs next to a large group are ruled out where they meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.components import connected_components
from barsignals.llm.storage import written

SKETCH = 128
# Least estimated similarity of copies.  One word in 35 changed leaves about 0.9; pages with a quarter of text of their own are below.
SIMILARITY = 0.65
# Every so many hashes of a sketch, one is kept to tell about how many are below a limit.
STEP = 4
UNLIMITED = 2**31 - 1
# Makes any hash positive.
SIGN = 2**31


def rare_hashes(sketches: DataFrame) -> DataFrame:
    """``id``, ``hash`` and ``place``: of each document's rarest hashes, as many as a copy can't all lack, those that others have too.

    ``place`` is how many of the document's hashes come before it.
    """
    each = sketches.select("id", F.size("sketch").alias("n"), F.explode("sketch").alias("hash"))
    shared = each.withColumn("documents", F.count("*").over(Window.partitionBy("hash"))).where("documents > 1")
    # One number for both, in the same order, is much cheaper to collect and sort than a pair.
    rank = F.shiftleft("documents", 32) + F.col("hash") + SIGN
    ranked = shared.groupBy("id", "n").agg(F.sort_array(F.collect_list(rank)).alias("shared"))
    # Hashes that no other document has are the rarest of all, so they take the first places.
    own = F.col("n") - F.size("shared")
    places = F.col("n") - F.ceil(SIMILARITY * F.col("n")) + 1 - own
    first = F.slice("shared", 1, F.greatest(places, F.lit(0)).cast("int"))
    each = ranked.select("id", own.alias("own"), F.posexplode(first).alias("pos", "rank"))
    return each.select("id", (F.col("rank").bitwiseAND(2**32 - 1) - SIGN).cast("int").alias("hash"), (F.col("own") + F.col("pos")).alias("place"))


def _end(sketch: Column) -> Column:
    """Up to where a sketch has all hashes of its document."""
    return F.when(F.size(sketch) == SKETCH, F.element_at(sketch, -1)).otherwise(F.lit(UNLIMITED))


def _enough(common: Column, a: Column, b: Column) -> Column:
    """Whether ``common`` hashes make copies of two documents with ``a`` and ``b`` hashes."""
    return common * (1 + SIMILARITY) >= SIMILARITY * (a + b)


def _similar(a: Column, b: Column) -> Column:
    """Whether two sketches are of copies."""
    # Up to where both sketches reach, they are a fair sample of the two sets.
    reach = F.least(_end(a), _end(b))
    within = lambda of: F.size(F.filter(of, lambda x: x <= reach))
    return _enough(F.size(F.array_intersect(a, b)), within(a), within(b))


def copies_of(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that are copies."""
    of = lambda name: sketches.select(F.col("id").alias(name), F.col("sketch").alias(f"of_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(_similar(F.col("of_a"), F.col("of_b"))).select("a", "b")


def open_pairs(rare: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of documents in different ``groups`` that share a ``rare`` hash and may be copies."""
    grouped = rare.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    by_hash = Window.partitionBy("hash")
    # Hashes whose documents are all in one group have nothing left to compare.
    left = grouped.withColumn("least", F.min("component").over(by_hash)).withColumn("most", F.max("component").over(by_hash))
    left = left.where("least != most").withColumn("members", F.count("*").over(Window.partitionBy("hash", "component")))
    # The largest group of a hash is only met by the others.
    left = left.withColumn("rank", F.struct("members", "component")).withColumn("largest", F.col("rank") == F.max("rank").over(by_hash))

    marks = F.transform(F.sequence(F.lit(1), F.floor(F.size("sketch") / STEP).cast("int")), lambda k: F.get("sketch", k * STEP - 1))
    marks = F.when(F.size("sketch") >= STEP, marks).otherwise(F.array().cast("array<int>"))
    marked = sketches.select("id", F.size("sketch").alias("n"), _end(F.col("sketch")).alias("end"), marks.alias("marks")).distinct()
    left = written(left.select("hash", "id", "place", "rank", "largest").join(marked, "id"), "open-hashes")

    side = lambda rows, name: rows.select("hash", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "place", "rank", "n", "end", "marks")])
    reach = F.least("end_a", "end_b")
    # At least so many of a document's hashes are within reach of both sketches.
    within = lambda name: F.when(F.col(f"end_{name}") <= reach, F.col(f"n_{name}")).otherwise(STEP * F.size(F.filter(f"marks_{name}", lambda x: x <= reach)))
    # Where two documents first meet, all that they have in common is still to come.
    common = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    met = (F.col("rank_a") < F.col("rank_b")) & _enough(common, within("a"), within("b"))
    one, other = side(left.where("not largest"), "a"), side(left, "b")
    pairs = one.join(other, (one["hash"] == other["hash"]) & met)
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def sketch(words: str) -> Column:
    """The smallest hashes of neighbouring pairs in ``words``, a column of arrays."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.hash(a, b))
    return F.slice(F.sort_array(F.array_distinct(pairs)), 1, SKETCH)


def page_sketches(docs: DataFrame, among: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``sketch`` of the documents whose ``id`` is ``among`` those given."""
    # Splitting a text costs more than moving it, so the others go first.  Those given grow with the documents, so they are never broadcast.
    given = docs.select(F.col(key).alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL").join(among.hint("merge"), "id", "left_semi")
    return given.select("id", F.split("text", " ").alias("words")).select("id", sketch("words").alias("sketch"))


def copy_groups(docs: DataFrame, among: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``component``, the smallest id of its copies, of the documents with copies whose ``id`` is ``among`` those given."""
    return sketched_groups(written(page_sketches(docs, among, key, text), "page-sketches"))


def sketched_groups(sketches: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id of its copies, of the documents with copies among those with ``sketches``, which are read repeatedly."""
    rare = written(rare_hashes(sketches), "rare-hashes")
    least = rare.withColumn("b", F.min("id").over(Window.partitionBy("hash"))).where("id != b")
    met = least.groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("n"))
    nearest = met.groupBy("a").agg(F.min_by("b", F.struct(-F.col("n"), "b")).alias("b"))
    links = written(copies_of(nearest, sketches), "first-copies")
    groups = connected_components(links)

    more = written(copies_of(open_pairs(rare, groups, sketches), sketches), "more-copies")
    return connected_components(links.union(more)) if more.head(1) else groups
