"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality) and ``embeddings`` (vec_id, embedding) as Parquet.  The jobs cover all rows and whole texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import bpe, credentials, decontaminate, exact_copies, importance, jaccard_join, language, line_templates, metric_search, quality, sharding
from barsignals.llm.storage import written

VOCABULARY_FILE = "byte_bpe_50k.json"
SHARDS = 40
# A text is called good from this score on.
GOOD_SCORE = 0.3
# Documents drawn towards the benchmark: a quarter of those with enough words.
DRAWN_PERCENT = 25
DRAWN_MIN_WORDS = 20
DRAW_SEED = 7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of ``data_dir``, with this package on the path of the session's Python workers."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary() -> bpe.BytePairVocabulary:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.BytePairVocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that models are not trained on."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(5)) == 0


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; count and fingerprint its tokens and the decoded text."""
    decoded = bpe.encode_and_decode(read(spark, data_dir, "documents"), vocabulary())
    return decoded.select(
        "doc_id", bpe.token_count().alias("n_tokens"), _sha256(F.col("ids")).alias("ids_sha256"), _sha256(F.col("text").cast("binary")).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a fingerprint of the plain ones, and all spans with the linked parts."""
    found = credentials.find_credentials(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.rank == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, credentials.STRONG),
        _sha256(credentials.listed(F.col("secrets")).cast("binary")).alias("base_sha256"),
        credentials.listed(F.concat("secrets", "linked")).alias("spans"),
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose templates recur across documents."""
    return line_templates.drop_boilerplate(read(spark, data_dir, "documents")).select("doc_id", "dropped_lines", "text")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest doc_id."""
    return exact_copies.mark_copies(read(spark, data_dir, "documents"), keep="largest")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under links of similar word n-grams."""
    return jaccard_join.link_documents(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model of the documents that are not held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    scores = quality.score_quality(docs, quality.train(docs.where(~held_out()), labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards whose row counts differ by one at most, in random order."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    # The texts are read once; counting and dealing work on the narrow table.
    return sharding.shuffle_into_shards(written(rows, "document-sizes"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank in a draw that favours such documents."""
    docs, target = read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    drawn = importance.resample(docs, target, DRAWN_PERCENT, DRAWN_MIN_WORDS, DRAW_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth one."""
    return metric_search.nearest(read(spark, data_dir, "embeddings"), lambda key: key % 50 == 0)
