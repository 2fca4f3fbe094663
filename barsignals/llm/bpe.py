"""Byte-pair encoding and decoding with a given vocabulary.

A text is cut into words, and the symbols of each word are merged pair by pair: the pairs
wait in a priority queue by merge rank, the symbols form a doubly linked list, and an entry
whose symbols have changed since it was queued is skipped.  Decoding concatenates the
vocabulary's strings.  Vocabularies are read from the JSON files of the ``tokenizers``
library (byte-level BPE); nothing is trained.

Null texts count as empty and encode to no tokens.  Equal texts encode equally.  Texts of any
length are encoded piece by piece; the pieces are cut only where a word ends in any case.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's byte-level splitter cuts text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A place where one word surely ends and the next begins.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 1 << 18
# Words remembered by one Python process: the first so many, which frequent words are among.  They take about
# 150 bytes each and stay as long as the process, beside whatever it works on later.
REMEMBERED_WORDS = 200_000
REMEMBERED_CHARS = 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and its byte.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}


class _Words(dict):
    """Encoded words as packed ids, filled as they are met."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= REMEMBERED_CHARS and len(self) < REMEMBERED_WORDS:
            self[word] = packed
        return packed


class BytePairVocabulary:
    """Vocabulary, merge ranks and special tokens of one byte-level BPE file."""

    def __init__(self, definition: str) -> None:
        self.definition = definition
        spec = json.loads(definition)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        vocabulary = spec["model"]["vocab"]
        self.strings = {i: to_bytes(token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.of_byte = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(vocabulary[left], vocabulary[right]): rank for rank, (left, right) in enumerate(merges)}
        self.wholes = [vocabulary[left + right] for left, right in merges]
        self.pattern = regex.compile(WORD_PATTERN)
        self.cut_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.words = _Words(self.encode_word)

    @classmethod
    def read(cls, path: str) -> BytePairVocabulary:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    def __reduce__(self):
        return _vocabulary, (self.definition,)

    def encode_word(self, word: bytes) -> list[int]:
        """Merge the word's symbols, lowest rank first, the leftmost of equal ones first."""
        symbols = [self.of_byte[b] for b in word]
        n, rank_of, wholes = len(symbols), self.ranks.get, self.wholes
        # The rank of the merge of each symbol with its follower, if there is one.
        ranks = [*map(rank_of, zip(symbols, symbols[1:])), None]
        # An entry holds a rank and the place of the left symbol in one number.
        queue = [rank * n + at for at, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        while queue:
            rank, at = divmod(heappop(queue), n)
            if ranks[at] != rank:
                continue
            follower = after[at]
            symbols[at] = whole = wholes[rank]
            symbols[follower] = ranks[follower] = ranks[at] = None
            after[at] = beyond = after[follower]
            if beyond < n:
                before[beyond] = at
                ranks[at] = rank = rank_of((whole, symbols[beyond]))
                if rank is not None:
                    heappush(queue, rank * n + at)
            ahead = before[at]
            if ahead >= 0:
                ranks[ahead] = rank = rank_of((symbols[ahead], whole))
                if rank is not None:
                    heappush(queue, rank * n + ahead)
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        packed, start = [], 0
        for special in self.cut_special.finditer(text):
            packed += [self._plain(text[start : special.start()]), struct.pack("<I", self.special[special[0]])]
            start = special.end()
        packed.append(self._plain(text[start:] if start else text))
        return b"".join(packed)

    def _plain(self, text: str) -> bytes:
        packed, start = [], 0
        while start < len(text):
            cut = _CUT.search(text, start + PIECE_CHARS) if len(text) - start > PIECE_CHARS else None
            end = cut.start() if cut else len(text)
            packed.append(b"".join(map(self.words.__getitem__, self.pattern.findall(text[start:end]))))
            start = end
        return b"".join(packed)

    def decode(self, ids: bytes) -> str:
        strings = map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(strings).decode("utf-8", "replace")


_LOADED: dict[str, BytePairVocabulary] = {}


def _vocabulary(definition: str) -> BytePairVocabulary:
    """One vocabulary for each Python process, so that its remembered words serve all tasks."""
    if definition not in _LOADED:
        _LOADED.clear()
        _LOADED[definition] = BytePairVocabulary(definition)
    return _LOADED[definition]


def _applied(batches: Iterable[pa.RecordBatch], function, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """``function`` on the second column of each batch, a few rows at a time so that a batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            keys, values = (c.slice(start, 1000) for c in batch.columns)
            out = pa.array((function(v.as_py()) for v in values), kind)
            yield pa.RecordBatch.from_arrays([keys, out], names=["key", "value"])


def encode_texts(docs: DataFrame, vocabulary: BytePairVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key and ``ids``, the packed token ids of its whole text."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("value"))
    kind = rows.schema["key"].dataType.simpleString()
    encoded = rows.mapInArrow(lambda it: _applied(it, vocabulary.encode, pa.binary()), f"key {kind}, value binary")
    return encoded.select(F.col("key").alias(key), F.col("value").alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary: BytePairVocabulary, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``encoded``'s keys and packed ids with ``text``, the concatenated strings of the ids."""
    rows = encoded.select(F.struct(F.col(key).alias("k"), F.col(ids).alias("i")).alias("key"), F.col(ids).alias("value"))
    kind = rows.schema["key"].dataType.simpleString()
    decoded = rows.mapInArrow(lambda it: _applied(it, vocabulary.decode, pa.string()), f"key {kind}, value string")
    return decoded.select(F.col("key.k").alias(key), F.col("key.i").alias("ids"), F.col("value").alias("text"))


def encode_and_decode(docs: DataFrame, vocabulary: BytePairVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, the packed ``ids`` of its text, and ``text``, what these ids decode to.

    Equals ``decode_ids`` of ``encode_texts``, with one Python process for each task instead of two.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("value"))

    def both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in _applied(batches, vocabulary.encode, pa.binary()):
            for decoded in _applied([encoded], vocabulary.decode, pa.string()):
                yield pa.RecordBatch.from_arrays([*encoded.columns, decoded["value"]], names=["key", "ids", "text"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(both, f"key {kind}, ids binary, text string").withColumnRenamed("key", key)


def token_count(ids: str = "ids"):
    """Number of tokens in a column of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
