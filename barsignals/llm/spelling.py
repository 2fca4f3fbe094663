"""Spelling variants of words: which rare word is one letter away from a frequent one.

Words are arranged in a trie by how often they hold the letters of each group in turn, not by their
spelling.  One letter inserted, deleted or replaced changes these counts by at most one more in one
group and one fewer in another.  So a depth-first search from the root may leave a word's own counts
once upwards and once downwards; the words of the leaves that it reaches are compared letter by letter.

The trie's first ``BRANCH_LEVELS`` levels deal the words to tasks: each word is stored in one branch and
looked up in the few branches that its budget reaches.  Of two branches within reach of each other, the words of
one are looked up in the other, and what is found counts for both sides.  The rest of a branch is searched inside a task, for
many words at once.  A branch or a set of look-ups that is too large for one task is cut into blocks, and
every block of one meets every block of the other.

Words are made of the letters A to Z, a to z and the characters U+00C0 to U+00FF.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.storage import written

WORD = "A-Za-zÀ-ÿ"
# Levels of the trie from its root: letters whose number is counted together.  The last level has all others.
LETTER_GROUPS = ("e", "nr", "it", "as", "h", "l", "d", "u", "o", "c", "g", "m")
BRANCH_LEVELS = 4
# Counts from here on share a branch.
MOST = 7
# Words, and look-ups, of a branch that meet in one task.
BLOCK = 1 << 17
# Words of a node that are compared rather than sorted further.
LEAF = 48
# Letters that are compared side by side; words of as many or more are compared one pair at a time.
WIDTH = 32
# Letters at either end of which one edit leaves one end as it was, in words of more than twice as many.
END = 3
# Pairs that are compared at a time.
PAIRS = 1 << 19

_GROUP_OF = np.full(256, len(LETTER_GROUPS), np.uint8)
for _level, _letters in enumerate(LETTER_GROUPS):
    _GROUP_OF[list(_letters.encode())] = _level


def word_occurrences(docs: DataFrame, min_letters: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` of every word of at least ``min_letters`` letters, A to Z lower-cased.  A null text has none."""
    # Shorter runs are passed over as a whole, as no part of them is long enough.
    found = F.regexp_extract_all(F.col(text), F.lit(f"([{WORD}]{{{min_letters},}})"), F.lit(1))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(key, F.explode(found).alias("_word")).select(key, F.translate("_word", upper, upper.lower()).alias("word"))


def count_words(occurrences: DataFrame, min_letters: int = 1, min_times: int = 1) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of the words that are long and frequent enough."""
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    return counted.where((F.length("word") >= min_letters) & (F.col("n") >= min_times))


def _branch_counts() -> list[Column]:
    """How many letters of each of the first groups a ``word`` has, up to ``MOST``."""
    return [F.least(F.length("word") - F.length(F.translate("word", letters, "")), F.lit(MOST)) for letters in LETTER_GROUPS[:BRANCH_LEVELS]]


def _own_branch() -> Column:
    return sum((F.col(f"c{k}") * (MOST + 1) ** k for k in range(BRANCH_LEVELS)), F.lit(0))


def _reached_branches() -> Column:
    """The branches in which a word with counts ``c0``, ``c1`` ... is looked up, and what is left of the budget in each.

    These are its own branch, those with one letter fewer in a group, and those with one more in an earlier
    group too.  The words of all other branches within reach are looked up from there.
    """
    reached = [F.struct(_own_branch().alias("branch"), F.lit(True).alias("more"), F.lit(True).alias("fewer"))]
    for fewer in range(BRANCH_LEVELS):
        for more in (None, *range(fewer)):
            branch, exists = _own_branch() - (MOST + 1) ** fewer, F.col(f"c{fewer}") > 0
            if more is not None:
                branch, exists = branch + (MOST + 1) ** more, exists & (F.col(f"c{more}") < MOST)
            budget = F.struct(branch.alias("branch"), F.lit(more is None).alias("more"), F.lit(False).alias("fewer"))
            reached.append(F.when(exists, budget))
    return F.array_compact(F.array(*reached))


class _Words:
    """The letters of words as rows of bytes, their lengths and their counts in each letter group."""

    def __init__(self, words: list[str]):
        self.text = [w.encode("latin-1") for w in words]
        self.length = np.fromiter(map(len, self.text), np.int64, len(words))
        self.letters = np.array([w[:WIDTH] for w in self.text], f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)
        # Short words may be near any.
        self.short = self.length <= 2 * END
        self.start, self.end = (
            np.array([int.from_bytes(end) for end in ends], np.uint32) for ends in ((w[:END] for w in self.text), (w[-END:] for w in self.text))
        )
        groups = _GROUP_OF[self.letters]
        self.counts = np.stack([(groups == g).sum(1, dtype=np.int16) for g in range(len(LETTER_GROUPS) + 1)], 1)
        self.counts[:, -1] -= np.maximum(WIDTH - self.length, 0).astype(np.int16)
        for k in np.flatnonzero(self.length > WIDTH):
            counts = np.bincount(_GROUP_OF[np.frombuffer(self.text[k], np.uint8)], minlength=len(LETTER_GROUPS) + 1)
            self.counts[k] = np.minimum(counts, np.iinfo(np.int16).max)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether exactly one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    low, high = 0, len(a)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low + (len(a) == len(b)) :] == b[low + 1 :]


class _Side:
    """Words of one side of a search, the preferred ones first, with how many words near each were found, and the first of them."""

    def __init__(self, table: pa.Table, others: int):
        self.table = table.sort_by([("n", "descending"), ("word", "ascending")])
        self.words = _Words(self.table["word"].to_pylist())
        self.near, self.first = np.zeros(len(table), np.int64), np.full(len(table), others)

    def add(self, own: np.ndarray, other: np.ndarray) -> None:
        self.near += np.bincount(own, minlength=len(self.near))
        np.minimum.at(self.first, own, other)

    def found(self, others: pa.Table) -> pa.Table:
        """The words with others near them: how many, and the first one with its number ``n``, negative."""
        rows = np.flatnonzero(self.near)
        first = others.take(pa.array(self.first[rows]))
        return pa.table({"word": self.table["word"].take(pa.array(rows)), "near": self.near[rows], "rank": pc.negate(first["n"]), "form": first["word"]})


class _Search:
    """Looks up the words ``sought`` among those ``stored``."""

    def __init__(self, stored: pa.Table, sought: pa.Table):
        self.left, self.right = _Side(sought, len(stored)), _Side(stored, len(sought))
        self.sought, self.stored = self.left.words, self.right.words
        more, fewer = (self.left.table[c].to_numpy() for c in ("more", "fewer"))
        # In their own branch, both words of a pair are looked up.
        self.at_home = more & fewer
        if len(stored) and len(sought):
            self.descend(BRANCH_LEVELS, np.arange(len(stored)), np.arange(len(sought)), more, fewer)

    def descend(self, level: int, stored: np.ndarray, sought: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> None:
        """Search the node of the words ``stored``, whose counts before ``level`` are within the budget of those ``sought``."""
        if len(stored) <= LEAF or level > len(LETTER_GROUPS):
            return self.compare(stored, sought)
        here, own = self.stored.counts[stored, level], self.sought.counts[sought, level]
        for count in np.unique(here):
            above, below = own + 1 == count, own - 1 == count
            enters = np.flatnonzero((own == count) | (above & more) | (below & fewer))
            if len(enters):
                self.descend(level + 1, stored[here == count], sought[enters], (more & ~above)[enters], (fewer & ~below)[enters])

    def compare(self, stored: np.ndarray, sought: np.ndarray) -> None:
        x, y = self.sought, self.stored
        for begin in range(0, len(sought), max(1, PAIRS // len(stored))):
            part = sought[begin : begin + max(1, PAIRS // len(stored)), None]
            likely = (x.start[part] == y.start[stored]) | (x.end[part] == y.end[stored]) | x.short[part] | y.short[stored]
            row, column = np.nonzero(likely)
            a, b = part[row, 0], stored[column]
            near = self.one_edit(a, b)
            a, b = a[near], b[near]
            self.left.add(a, b)
            away = ~self.at_home[a]
            self.right.add(b[away], a[away])

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n_a, n_b = self.sought.length[a], self.stored.length[b]
        x, y = self.sought.letters[a], self.stored.letters[b]
        differ = x != y
        near = (n_a == n_b) & (differ.sum(1) == 1)
        first = np.where(differ.any(1), differ.argmax(1), WIDTH)
        for longer, shorter, other in ((x, y, n_a - n_b == 1), (y, x, n_b - n_a == 1)):
            # The longer word without the first letter that differs is the shorter one.
            k = np.flatnonzero(other)
            moved = longer[k, 1:] != shorter[k, :-1]
            last = np.where(moved.any(1), WIDTH - 2 - moved[:, ::-1].argmax(1), -1)
            near[k] = last < first[k]
        for k in np.flatnonzero(np.maximum(n_a, n_b) >= WIDTH):
            near[k] = one_edit_apart(self.sought.text[a[k]], self.stored.text[b[k]])
        return near


def _near_in_branch(table: pa.Table) -> pa.Table:
    """For each word of one block of a branch: how many words of the other side are near it, and the most frequent of them."""
    table = table.combine_chunks()
    search = _Search(table.filter(pc.invert(table["sought"])), table.filter(table["sought"]))
    return pa.concat_tables([search.left.found(search.right.table), search.right.found(search.left.table)])


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK).cast("int")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of each word that has others one letter away.

    ``words`` has distinct ``word``s and their numbers ``n``.  ``form`` is the most frequent near word, of
    equally frequent ones the first in code-point order.
    """
    counted = words.select("word", "n", *[c.alias(f"c{k}") for k, c in enumerate(_branch_counts())])
    stored = counted.select(_own_branch().alias("branch"), "word", "n", F.lit(True).alias("more"), F.lit(True).alias("fewer"), F.lit(False).alias("sought"))
    sought = counted.select("word", "n", F.inline(_reached_branches())).select("branch", "word", "n", "more", "fewer", F.lit(True).alias("sought"))
    # There are at most (MOST + 1) ** BRANCH_LEVELS branches.
    sizes = stored.groupBy("branch").agg(F.count("*").alias("stored")).join(sought.groupBy("branch").agg(F.count("*").alias("lookups")), "branch")
    sizes = F.broadcast(written(sizes.select("branch", _blocks("stored").alias("stored_blocks"), _blocks("lookups").alias("lookup_blocks")), "branch-sizes"))

    def dealt(rows: DataFrame, name: str, blocks: str, others: str) -> DataFrame:
        """Each row in one block of its own kind, with every block of the other."""
        placed = rows.join(sizes, "branch").withColumn(name, F.pmod(F.xxhash64("word"), F.col(blocks)).cast("int"))
        other = ({"i", "j"} - {name}).pop()
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).select("branch", "i", "j", *stored.columns[1:])

    met = dealt(stored, "i", "stored_blocks", "lookup_blocks").union(dealt(sought, "j", "lookup_blocks", "stored_blocks"))
    found = met.groupBy("branch", "i", "j").applyInArrow(_near_in_branch, "word string, near long, rank long, form string")
    best = F.min(F.struct("rank", "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.rank")).alias("form_n")
    )


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every row of ``words``.

    A word's ``form`` is its most frequent near word if that occurs at least ``times`` as often, else null;
    ``root`` is where the chain of forms ends, the word itself if it has none.
    """
    if times < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = written(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= times * F.col("n")
    near = near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    )
    near = written(near, "near-words")
    # Each pass doubles how far a chain is followed; as forms grow ``times``-fold, a few passes reach the end.
    chains = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        chains = joined.select("word", "root")
        if not joined.where("moved").head(1):
            break
    return near.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
