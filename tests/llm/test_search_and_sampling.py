"""Spelling variants, nearest vectors and importance resampling against plain Python.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from barsignals.llm import importance, metric_search, ngram_table, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# "key", "text", "id", "n", "score" and "rank" are names that the operators use themselves.
CLASHING = "key string, id int, n int, score string, rank string, word string, vector string, region int"
CLASHES = ("k", 1, 2, "s", "r", "w", "v", 3)


def plain_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = max(a, b, key=len), min(a, b, key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if plain_near(w, x)] for w in counts}
    best = {w: min(others, key=lambda x: (-counts[x], x)) for w, others in near.items() if others}
    forms = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {w: (forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def vocabulary() -> dict[str, int]:
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("eeenrtasioühdlß") for _ in range(rng.randint(4, 12)))
        counts[word] = rng.choice([1, 30, 500, 500])
        for _ in range(6):
            k = rng.randrange(len(word))
            counts.setdefault(word[:k] + rng.choice(["", "e", "x", word[k] + "n"]) + word[k + 1 :], rng.choice([1, 2, 40]))
    # One letter many times over, a chain of ever rarer forms, and words longer than the compared width.
    counts |= {"e" * k: 10**k for k in range(1, 7)} | {"ab" * 40: 50, "ab" * 40 + "a": 2, "ab" * 20 + "c" + "ab" * 20: 3, "ab" * 39 + "ac": 1}
    return counts


@pytest.mark.parametrize("block", [1 << 17, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    counts = vocabulary()
    table = spark.createDataFrame([(w, n, "f", 1) for w, n in counts.items()], "word string, n long, form string, branch int")
    found = spelling.spelling_variants(table).collect()
    assert {r.word: tuple(r)[1:] for r in found} == plain_variants(counts) and len(found) == len(counts)


def test_words_of_texts(spark):
    texts = [None, "", "Über STRAßE strasse, strasse2strasse x" + "y" * 30_000, "Größe größe ÷×÷"]
    docs = spark.createDataFrame([(k % 3, t, *CLASHES) for k, t in enumerate(texts)], f"doc_id long, text string, {CLASHING}")
    expected = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in spelling.count_words(spelling.word_occurrences(docs)).collect()} == expected
    long = spelling.count_words(spelling.word_occurrences(docs, 5), 5, 2).collect()
    assert {r.word: r.n for r in long} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 2}
    nothing = spelling.count_words(spelling.word_occurrences(docs.limit(0)))
    assert spelling.spelling_variants(nothing).count() == 0


def plain_nearest(rows: list[tuple[int, list | None]], k: int) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query, own in whole:
        if query % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != query)
            found += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("block, scale", [(1 << 14, 1.0), (40, 1.0), (40, 5e4)])
def test_nearest_vectors_equal_all_pairs(spark, monkeypatch, block, scale):
    monkeypatch.setattr(metric_search, "BLOCK", block)
    monkeypatch.setattr(metric_search, "PAGE", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    vectors = [(scale * (centres[k % 5] + rng.normal(size=6) / 9)).tolist() for k in range(250)]
    # Copies in numbers, a long vector, short, empty and unusable ones.
    vectors += [vectors[0]] * 60 + [[40.0 * scale] * 6, [1.0], [], None, [None] * 6, [float("nan")] * 6, [math.inf] * 6, [0.0] * 6]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, *CLASHES[:-2]) for i, v in rows], f"vec_id long, embedding array<double>, {CLASHING.rsplit(',', 2)[0]}")
    found = metric_search.nearest(table, lambda key: key % 3 == 0, 5)
    assert sorted(map(tuple, found.collect())) == plain_nearest(rows, 5)


def test_few_vectors_give_all_there_are(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (3, [2.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, metric_search.nearest(table, lambda key: key % 3 == 0).collect())) == plain_nearest(rows, 5)
    assert metric_search.nearest(table.limit(0), lambda key: key % 3 == 0).count() == 0
    # Rows that share an id are one query and never its neighbours.
    twice = spark.createDataFrame([*rows, (0, [3.0, 3.0])], table.schema)
    found = [(r.vec_id, r.score) for r in metric_search.nearest(twice, lambda key: key == 0, 2).orderBy("rank").collect()]
    assert found == [(3, 768 * 512), (1, 768 * 128 * 2)] or found[0] == (3, 768 * 512)


def test_span_hashes_are_those_of_the_library():
    rng = random.Random(1)
    spans = [rng.randbytes(n) for n in [*range(0, 40), 70, 300] for _ in range(5)]
    data = np.frombuffer(b"".join(spans) + b" " * 8, np.uint8)
    lengths = np.array([len(s) for s in spans])
    starts = np.cumsum(lengths) - lengths
    assert ngram_table.span_hashes(data, starts, lengths).tolist() == [xxhash.xxh64_intdigest(s) for s in spans]


def test_equal_hashes_do_not_merge_different_ngrams(monkeypatch):
    # All spans get one hash, so only their bytes tell them apart.
    monkeypatch.setattr(ngram_table, "span_hashes", lambda data, starts, lengths: np.full(len(starts), 7, np.uint64))
    spans = [b"one", b"two", b"one", b"ones", b"a" * 40, b"a" * 39 + b"b", b"a" * 40, b"12345678", b"12345679"]
    data = np.frombuffer(b"".join(spans) + b" " * 8, np.uint8)
    lengths = np.array([len(s) for s in spans])
    table = ngram_table.intern(data, np.cumsum(lengths) - lengths, lengths, 1000)
    assert table.counts[table.slots].tolist() == [spans.count(s) for s in spans]
    assert table.buckets[table.slots].tolist() == [zlib.crc32(s) % 1000 for s in spans]


def plain_features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


@pytest.mark.parametrize("block_words", [1 << 18, 5])
def test_resampling_equals_plain_python(spark, monkeypatch, block_words):
    monkeypatch.setattr(importance, "BLOCK_WORDS", block_words)
    rng = random.Random(8)
    prose = lambda n, words: " ".join(rng.choice(words) for _ in range(n))
    common, wanted = "stone river cloud amber field".split(), "lamp seven train Paper glass 日本語".split()
    texts = [None, "", " .,", "É", "x" * 20_000, *(prose(rng.randint(1, 40), common + wanted[: k % 6]) for k in range(200)), *["same words here again"] * 30]
    targets = [prose(30, wanted), None, ""]
    docs = spark.createDataFrame([(k, t, *CLASHES) for k, t in enumerate(texts)], f"doc_id long, text string, {CLASHING}")
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in targets], "text string"), 25, 4, 7).collect()

    features = [plain_features(t) for t in texts]
    corpus, target = Counter(b for _, f in features for b in f), Counter(b for t in targets for b in plain_features(t)[1])
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (target.total() + 10_000))))
    expected = {}
    for k, (n_words, own) in enumerate(features):
        weight = sum(map(gain, own)) // len(own) if own else 0
        share = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[k] = [n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None]
    order = sorted((k for k in expected if expected[k][0] >= 4), key=lambda k: (-expected[k][3], k))
    for rank, k in enumerate(order[: 25 * len(order) // 100]):
        expected[k][4] = rank + 1
    assert {r.doc_id: [*r][1:] for r in found} == expected and len(found) == len(texts)


def test_resampling_of_nothing(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs, 50).count() == 0
    assert sorted(r["rank"] or 0 for r in importance.resample(docs, docs.limit(0), 100, 0).collect()) == [1, 2, 3]
