"""Keep one row per key, chosen by an explicit order column.

Both operators are grouped aggregations (``max_by`` / ``min_by`` per value column),
so Spark combines rows map-side before the shuffle: a key repeated millions of
times costs one row per task in the exchange, not millions.  Each value keeps the
winning row's value, null included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_key(order: Sequence[str]) -> Column:
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c) for c in order])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per ``keys``, the values of the row with the largest ``order`` (lexicographic)."""
    rank = _order_key(order)
    aggs = [F.max_by(F.col(v), rank).alias(v) for v in values]
    aggs += [F.max(F.col(c)).alias(c) for c in order[:1]]
    if len(order) > 1:
        aggs += [F.max_by(F.col(c), rank).alias(c) for c in order[1:]]
    return df.groupBy(*keys).agg(*aggs)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per ``keys``, the values of the row with the smallest ``order`` (lexicographic)."""
    rank = _order_key(order)
    aggs = [F.min_by(F.col(v), rank).alias(v) for v in values]
    aggs += [F.min(F.col(c)).alias(c) for c in order[:1]]
    if len(order) > 1:
        aggs += [F.min_by(F.col(c), rank).alias(c) for c in order[1:]]
    return df.groupBy(*keys).agg(*aggs)
