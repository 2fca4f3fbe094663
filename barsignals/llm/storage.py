"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barsignals.session import job_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The result has no lineage beyond its files, and the planner knows its size, so a
    small table is broadcast and a large one is not.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
