"""From raw documents to token ids: the stages of corpus preparation, one after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``; ``run`` writes
each stage's result as Parquet and hands the reread table to the next.  All but the last stage
return the columns of ``docs``.

1. ``language``: documents without letters, or in none of the known languages more than in another, go.
2. ``boilerplate``: lines whose template recurs across documents are taken out of the texts.
3. ``near_duplicates``: one document of each group of similar ones stays, the one with the smallest id.
4. ``benchmark``: documents that hold a passage of the benchmark go.
5. ``tokens``: every text is encoded; the result has the ids and the text that they decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignals.llm import bpe, decontaminate, jaccard_join, language, line_templates
from barsignals.llm.queries import read, vocabulary
from barsignals.llm.storage import written

# A language is told from the next likely one with at least this score (0.5: not at all).
CLEAR_LANGUAGE = 0.51


def _without(docs: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the doc_ids in ``gone``, which are written first so that few of them cost no shuffle."""
    return docs.join(written(gone.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = language.identify(docs, language.train(docs))
    return _without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < CLEAR_LANGUAGE)), "no-language")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cleaned = line_templates.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(docs, jaccard_join.link_documents(docs).where("component_id != doc_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return _without(docs, decontaminate.find_passages(docs, read(spark, data_dir, "benchmark")), "benchmark-leaks")


def encode_and_decode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encode_and_decode(docs, vocabulary()).withColumn("n_tokens", bpe.token_count())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_and_decode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
