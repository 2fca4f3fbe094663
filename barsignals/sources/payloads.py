"""Decode landed provider candle responses.

A response's payload is JSON text ``{"s": status, "t": [...], "o": [...], "h": [...],
"l": [...], "c": [...], "v": [...]}`` with ``t`` in epoch seconds.  Each response is
classified once:

``bars``       s = "ok", a non-empty ``t`` and all five value arrays as long as ``t``
``no_data``    empty object, another status, or a missing or empty ``t``
``failed``     a fetch error, text that is not a JSON object, a missing value array
               or arrays of unequal length (``reason`` says which, first match wins)

Decoding is a JVM-side ``from_json`` plus ``posexplode`` of the zipped arrays; a bad
response fails only its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.functions import epoch_to_ts

PAYLOAD_SCHEMA = "s string, t array<bigint>, o array<double>, h array<double>, l array<double>, c array<double>, v array<double>"
VALUE_ARRAYS = ("o", "h", "l", "c", "v")

BARS = "bars"
NO_DATA = "no_data"
FAILED = "failed"


# The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def _parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("_p", F.from_json(F.col("payload"), PAYLOAD_SCHEMA)).withColumn(
        "_is_object", F.json_object_keys(F.col("payload")).isNotNull()
    )


def _has_times() -> Column:
    return (F.col("_p.s") == "ok") & F.col("_p.t").isNotNull() & (F.size(F.col("_p.t")) > 0)


def _all_arrays() -> Column:
    present = F.lit(True)
    for name in VALUE_ARRAYS:
        present = present & F.col(f"_p.{name}").isNotNull()
    return present


def _same_lengths() -> Column:
    n = F.size(F.col("_p.t"))
    same = F.lit(True)
    for name in VALUE_ARRAYS:
        same = same & (F.size(F.col(f"_p.{name}")) == n)
    return same


def _unreadable_time() -> Column:
    """A bar time beyond the years that a timestamp holds, such as one in microseconds."""
    return F.coalesce(F.exists("_p.t", lambda t: F.abs(t) > LAST_SECOND), F.lit(False))


def classify(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (bars / no_data / failed) and ``reason`` (failed only).

    Reasons: ``fetch_error`` (error text set), ``bad_json`` (payload is not a JSON
    object), ``missing_array`` (status ok with times but a value array absent),
    ``ragged`` (arrays of unequal length), ``bad_time`` (a time that is no date up to
    the year 9999).
    """
    p = _parsed(responses)
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(F.col("payload").isNull(), F.lit(None).cast("string"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(_has_times() & ~_all_arrays(), F.lit("missing_array"))
        .when(_has_times() & ~_same_lengths(), F.lit("ragged"))
        .when(_has_times() & _unreadable_time(), F.lit("bad_time"))
    )
    outcome = (
        F.when(reason.isNotNull(), F.lit(FAILED))
        .when(F.col("payload").isNotNull() & _has_times(), F.lit(BARS))
        .otherwise(F.lit(NO_DATA))
    )
    return p.withColumn("reason", reason).withColumn("outcome", outcome)


def decode(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "symbol", "batch_id")) -> DataFrame:
    """One row per array position of each response that carries bars.

    Columns ``keep..., pos, ts, o, h, l, c, v``; JSON nulls stay null, repeated
    times and bars outside the requested range are kept.
    """
    ok = classify(responses).where(F.col("outcome") == BARS)
    zipped = F.arrays_zip(*[F.col(f"_p.{n}").alias(n) for n in ("t", *VALUE_ARRAYS)])
    exploded = ok.select(*keep, F.posexplode(zipped).alias("pos", "_b"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        epoch_to_ts(F.col("_b.t")).alias("ts"),
        *[F.col(f"_b.{n}").alias(n) for n in VALUE_ARRAYS],
    )


def failures(responses: DataFrame) -> DataFrame:
    """The responses that fail, with their reason, payload and error text (a quarantine table)."""
    return classify(responses).where(F.col("outcome") == FAILED).drop("_p", "_is_object", "outcome")


def ok_payloads(responses: DataFrame) -> DataFrame:
    """Responses with status ok and at least one time; ``n_bars`` is the length of ``t``.

    Whether the value arrays are present or as long as ``t`` is not judged here.
    """
    p = _parsed(responses)
    return p.where(F.col("_is_object") & _has_times()).select(
        "response_id", "symbol", "batch_id", F.size(F.col("_p.t")).alias("n_bars")
    )
