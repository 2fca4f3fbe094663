"""Boilerplate lines found by their templates and dropped.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by their first
tokens.  Within a leaf, a token that many documents have in the same place belongs to the
template; every other place is a variable field.  Lines that leave the same template, with most
of its places fixed, are one kind of line, and a kind found in many documents is boilerplate:
licence lines with changing years, headers with changing names.

Tokens are runs of characters other than ASCII white space; a token with a digit is always a variable
field, but a line that recurs digit for digit is boilerplate all the same.  Lines of fewer than ``min_tokens`` tokens are left alone, as they recur by chance.  A line
as long as a passage never does, so that few documents are enough for it to count.

Passages of more than ``passage_tokens`` tokens that two documents have word for word are boilerplate
too: one long line, or neighbouring shorter lines that are as long together.  Blank lines between
them do not matter.

Copies of one document count as one, so that what only they share is no boilerplate.  What is
boilerplate goes from every document, however much of it that is; only a document that would be left
without text keeps its lines.  A null text stays null, an empty one empty.  A line that recurs within
one document only counts once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.storage import written
from barsignals.llm.whole_copies import sketch, sketched_groups

FIELD = "<*>"


@dataclass(frozen=True)
class Tree:
    """How lines are sorted and what counts as boilerplate."""

    # Leading tokens that lead to a leaf.
    depth: int = 3
    min_tokens: int = 3
    # Documents that must share a token's place, and a template.
    min_documents: int = 20
    # The same for lines of more than ``passage_tokens`` tokens.
    min_passage_documents: int = 5
    passage_tokens: int = 50
    # Least share of fixed places in a template.
    min_fixed: float = 0.6

    def recurs(self, documents: str) -> Column:
        """Whether so many ``documents`` make a line of ``tokens`` tokens, or a place in it, recurring."""
        return F.col(documents) >= F.when(F.col("tokens") > self.passage_tokens, self.min_passage_documents).otherwise(self.min_documents)


TREE = Tree()


def _masked(line: Column) -> Column:
    """The line with ``FIELD`` for tokens with a digit."""
    return F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ ]*[0-9][^ ]*", FIELD)).otherwise(line)


def lines(docs: DataFrame, tree: Tree = TREE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``pos``, ``line`` with single blanks, number of ``tokens`` and ``leaf`` of each line; blank lines have no tokens."""
    # An outer explode needs no check of the split's result beforehand, which would split every text again.
    own = docs.where(F.col(f"`{text}`").isNotNull()).select(F.col(key).alias("id"), F.posexplode_outer(F.split(F.col(text), "\n")).alias("pos", "raw"))
    return parsed_lines(own, tree)


def parsed_lines(own: DataFrame, tree: Tree = TREE) -> DataFrame:
    """The columns of ``lines`` for rows with ``id``, ``pos`` and ``raw``, a line as it stands in the text."""
    # Most lines have single blanks already; looking for others is cheaper than replacing.
    uneven = reduce(Column.__or__, [F.contains("raw", F.lit(blank)) for blank in ("  ", "\t", "\r", "\v", "\f")])
    own = own.select("id", "pos", F.trim(F.when(uneven, F.regexp_replace("raw", r"\s+", " ")).otherwise(F.col("raw"))).alias("line"))
    # A blank is one byte, and bytes need no counting.
    tokens = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    own = own.withColumn("tokens", F.when(F.col("line") == "", 0).otherwise(tokens))
    leaf = F.xxhash64("tokens", _masked(F.substring_index("line", " ", tree.depth)))
    return own.withColumn("leaf", leaf)


def _of_two(rows: DataFrame, value: str, owner: str) -> DataFrame:
    """The ``rows`` whose ``value`` two or more ``owner``s have."""
    twice = rows.groupBy(value).agg(F.min(owner).alias("_least"), F.max(owner).alias("_most")).where("_least != _most")
    return rows.join(twice.select(value), value, "left_semi")


def shared_passages(hashed: DataFrame, tree: Tree = TREE) -> DataFrame:
    """``id``, ``first`` and ``last`` line, and ``passage``, a hash, of the passages that two documents share.

    ``hashed`` has ``id``, ``pos``, ``tokens`` and ``hash`` of all lines.  From each line on, and up to each line, the
    fewest lines that are long enough are one passage; together they cover any longer one.
    """
    shared = written(_of_two(hashed, "hash", "id"), "shared-lines")
    single = shared.where(F.col("tokens") > tree.passage_tokens).select("id", F.col("pos").alias("first"), F.col("pos").alias("last"), F.col("hash").alias("passage"))

    # Neighbouring shared lines are one run; within it, ``before`` and ``upto`` count tokens.
    in_order = Window.partitionBy("id").orderBy("pos")
    short = shared.where(F.col("tokens") <= tree.passage_tokens).withColumn("run", F.col("pos") - F.row_number().over(in_order))
    upto = F.sum("tokens").over(Window.partitionBy("id", "run").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    short = short.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("tokens")).where("tokens > 0")
    found = lambda over: F.struct(
        F.sum("tokens").over(over).alias("n"),
        F.min("pos").over(over).alias("first"),
        F.max("pos").over(over).alias("last"),
        F.xxhash64(F.collect_list("hash").over(over)).alias("passage"),
    )
    onward = found(Window.partitionBy("id", "run").orderBy("before").rangeBetween(0, tree.passage_tokens))
    back = found(Window.partitionBy("id", "run").orderBy("upto").rangeBetween(-tree.passage_tokens, 0))
    several = short.select("id", onward.alias("onward"), back.alias("back")).select("id", F.explode(F.array("onward", "back")).alias("p"))
    several = several.where(F.col("p.n") > tree.passage_tokens).select("id", "p.first", "p.last", "p.passage").distinct()
    passages = written(single.union(several), "passages")
    return _of_two(passages, "passage", "id")


def places(kinds: DataFrame) -> DataFrame:
    """A row for each fixed token of each of the ``kinds``, with ``spot``, a hash of its leaf, place and text.

    There are as many rows as tokens, so none of them carries a text.
    """
    each = kinds.select("leaf", "tokens", "kind", "n", F.posexplode(F.split("line", " ")).alias("place", "token"))
    return each.where(F.col("token") != FIELD).select("leaf", "tokens", "kind", "n", F.xxhash64("leaf", "place", "token").alias("spot"))


def chosen_pages(docs: DataFrame, chosen: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``sketch`` and ``found`` (``pos`` and ``raw``), the lines at the positions ``at``, of the documents with an ``id`` in ``chosen``."""
    own = docs.select(F.col(key).alias("id"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    # Those chosen grow with the documents, so they are never broadcast.
    given = own.join(chosen.withColumnRenamed("id", "_id").hint("merge"), F.col("id").eqNullSafe(F.col("_id")))
    split = given.select("id", "at", F.split("text", " ").alias("words"), F.split("text", "\n").alias("lines"))
    numbered = F.transform("lines", lambda raw, pos: F.struct(pos.alias("pos"), raw.alias("raw")))
    return split.select("id", sketch("words").alias("sketch"), F.filter(numbered, lambda line: F.array_contains("at", line.pos)).alias("found"))


def recurring_lines(docs: DataFrame, tree: Tree = TREE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``pos`` of the lines whose template recurs in as many documents as ``tree`` asks for, or that are in a shared passage, copies aside."""
    # Most lines are needed by their hashes alone, so their texts are not written.
    every = written(lines(docs, tree, key, text).withColumn("hash", F.xxhash64("line")).drop("line"), "lines")
    passages = written(shared_passages(every.drop("leaf"), tree), "shared-passages")
    parsed = every.where(F.col("tokens") >= tree.min_tokens)
    # A leaf that few documents reach cannot hold a recurring template.
    leaves = parsed.select("leaf", "tokens", "id").distinct().groupBy("leaf", "tokens").count().where(tree.recurs("count"))
    leaves = written(leaves.select("leaf"), "full-leaves")

    # Only documents with lines in such leaves, or with passages, are read again: for the texts of these lines, and to be told from their copies.
    places_in_text = parsed.join(leaves, "leaf", "left_semi").select("id", "pos").union(passages.select("id", F.lit(None).cast("int")))
    pages = written(chosen_pages(docs, places_in_text.groupBy("id").agg(F.collect_set("pos").alias("at")), key, text), "pages")
    # Rows that share an id have each other's positions too, so leaves are compared again.
    reached = parsed_lines(pages.select("id", F.inline("found")), tree).join(leaves, "leaf", "left_semi")
    reached = reached.select("id", "pos", "leaf", "tokens", F.xxhash64("line").alias("hash"), _masked(F.col("line")).alias("line"))
    reached = written(reached.withColumn("kind", F.xxhash64("line")), "leaf-lines")
    copies = written(sketched_groups(pages.where("id IS NOT NULL").select("id", "sketch")), "copies")
    paged = lambda rows: rows.join(copies, "id", "left").withColumn("page", F.coalesce("component", "id"))
    repeated = _of_two(paged(passages), "passage", "page").select("id", F.explode(F.sequence("first", "last")).alias("pos"))

    counted = paged(reached)
    kinds = counted.select("leaf", "tokens", "kind", "line", "page").distinct().groupBy("leaf", "tokens", "kind", "line").agg(F.count("*").alias("n"))
    spots = places(kinds)
    fixed = spots.groupBy("tokens", "spot").agg(F.sum("n").alias("support")).where(tree.recurs("support")).select("spot")
    # A template is its fixed tokens and their places; their hashes add up to the same sum in any order.
    templates = (
        spots.join(fixed, "spot")
        .groupBy("leaf", "tokens", "kind", "n")
        .agg(F.count("*").alias("fixed"), F.bit_xor("spot").alias("template"))
        .where(F.col("fixed") >= tree.min_fixed * F.col("tokens"))
    )
    templates = written(templates, "line-templates")
    frequent = templates.groupBy("leaf", "tokens", "template").agg(F.sum("n").alias("n")).where(tree.recurs("n"))
    boilerplate = templates.join(frequent.select("leaf", "template"), ["leaf", "template"], "left_semi").select("leaf", "kind")
    found = reached.join(boilerplate, ["leaf", "kind"], "left_semi").select("id", "pos").union(repeated)
    # A line that recurs digit for digit needs no fixed places.
    alike = counted.where(F.contains("line", F.lit(FIELD))).select("hash", "tokens", "page").distinct().groupBy("hash", "tokens").count().where(tree.recurs("count"))
    return found.union(reached.join(alike, "hash", "left_semi").select("id", "pos"))


def drop_boilerplate(docs: DataFrame, tree: Tree = TREE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``dropped_lines``, how many they were.

    A column ``dropped_lines`` of ``docs`` is replaced.  All rows stay.  Rows that share a key are told apart by nothing, so they lose the same lines.
    """
    found = recurring_lines(docs, tree, key, text).groupBy("id").agg(F.collect_set("pos").alias("_drop"))
    found = written(found, "recurring-lines").withColumnRenamed("id", "_id")
    # What is found grows with the documents, so it is never broadcast.
    joined = docs.join(found.hint("merge"), F.col(f"`{key}`") == F.col("_id"), "left")
    split = F.split(F.col(f"`{text}`"), "\n")
    kept = F.array_join(F.filter(split, lambda line, pos: ~F.array_contains("_drop", pos)), "\n")
    loses = F.col("_drop").isNotNull() & F.col("_kept").rlike(r"\S")
    marked = joined.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    marked = marked.withColumn("dropped_lines", F.when(loses, F.size("_drop")).otherwise(0)).withColumn(
        text, F.when(loses, F.col("_kept")).otherwise(F.col(f"`{text}`"))
    )
    return marked.select(*[F.col(f"`{c}`") for c in docs.columns if c != "dropped_lines"], "dropped_lines")
