"""Column expressions that read bar times written as text.

Stored files, vendor downloads and the warehouse view each accept a slightly
different set of spellings.  Every parser here works value by value (no format is
inferred from the rest of a column), runs inside the JVM, and returns a UTC
``timestamp`` or null.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Date, optional time of day with optional fraction, optional UTC offset ("Z" or "+hh:mm").
_FLEXIBLE = r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?$"
# The warehouse's two formats: "yyyy-M-d H:m:s" or "yyyy-M-d", nothing else.
_WAREHOUSE = r"^\d{4}-\d{1,2}-\d{1,2}(?: \d{1,2}:\d{1,2}:\d{1,2})?$"

# Datetime patterns applied once a value has passed the matching regex above.  The
# regex fixes the shape (four-digit year, one- or two-digit fields); the pattern
# checks that the date and time exist (no 2025-02-30, no 24:00:00).
# In a UTC session a value without an offset already reads as UTC, so the offset is
# optional (the faster patterns).  In any other session every value is given an
# offset ("Z" when it has none), so the result never depends on the session zone.
_UTC_FORMS = ("yyyy-M-d[ H:m:s[.SSSSSS][XXX]]", "yyyy-M-d'T'H:m:s[.SSSSSS][XXX]")
_ZONED_FORMS = ("yyyy-M-d[ H:m:s[.SSSSSS]]XXX", "yyyy-M-d'T'H:m:s[.SSSSSS]XXX")
_WAREHOUSE_UTC = ("yyyy-M-d H:m:s", "yyyy-M-d")
_WAREHOUSE_ZONED = ("yyyy-M-d H:m:sXXX", "yyyy-M-dXXX")
_OFFSET_AT_END = r"(?:Z|[+-]\d{2}:\d{2})$"
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def _session_is_utc() -> bool:
    """Whether the active session reads zone-less text as UTC (checked when the plan is built)."""
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES

OFFSET_APPLY = "apply"
OFFSET_DISCARD = "discard"


def _parse(text: Column, patterns) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in patterns])


def parse_bar_time(text: Column, offset: str = OFFSET_APPLY) -> Column:
    """Parse a stored or vendor time text.

    Accepted, after trimming spaces: a real date ``yyyy-M-d``, optionally followed
    by a space or ``T`` and ``H:m:s`` with an optional fraction and an optional UTC
    offset.  With ``offset="apply"`` the offset converts the value to UTC (an
    instant); with ``offset="discard"`` the wall clock is kept.  A value without an
    offset is UTC.  Anything else gives null.  Digits of a fraction beyond
    microseconds are dropped.
    """
    if offset not in (OFFSET_APPLY, OFFSET_DISCARD):
        raise ValueError(f"offset must be 'apply' or 'discard', not {offset!r}")
    trimmed = F.trim(text)
    value = F.when(trimmed.contains("."), F.regexp_replace(trimmed, r"(\.\d{6})\d+", "$1")).otherwise(trimmed)
    if offset == OFFSET_DISCARD:
        value = F.regexp_replace(value, _OFFSET_AT_END, "")
    if _session_is_utc():
        space_form, t_form = _UTC_FORMS
    else:
        space_form, t_form = _ZONED_FORMS
        # The guard regex has fixed the shape, so an offset is a final "Z" or a sign
        # six characters from the end; only a value with a time of day (a colon) has
        # one, which keeps "2024-01-05" from reading as an offset.
        has_offset = value.contains(":") & (value.endswith("Z") | F.substring(value, -6, 1).isin("+", "-"))
        value = F.when(has_offset, value).otherwise(F.concat(value, F.lit("Z")))
    # One pattern per value: a failed parse is costly, so pick the form by its separator.
    parsed = F.when(value.contains("T"), _parse(value, (t_form,))).otherwise(_parse(value, (space_form,)))
    return F.when(trimmed.rlike(_FLEXIBLE), parsed)


def parse_warehouse_time(text: Column) -> Column:
    """The warehouse view's parser: ``yyyy-M-d H:m:s``, else ``yyyy-M-d``, else null.

    Fields have one or two digits (four for the year) and must name a real date and
    time.  ``T`` separators, fractions and offsets are rejected.  Read as UTC.
    """
    trimmed = F.trim(text)
    if _session_is_utc():
        value, (with_time, date_only) = trimmed, _WAREHOUSE_UTC
    else:
        value, (with_time, date_only) = F.concat(trimmed, F.lit("Z")), _WAREHOUSE_ZONED
    parsed = F.when(trimmed.contains(":"), _parse(value, (with_time,))).otherwise(_parse(value, (date_only,)))
    return F.when(trimmed.rlike(_WAREHOUSE), parsed)


def epoch_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a UTC timestamp."""
    return F.timestamp_seconds(seconds)


def ts_to_epoch(ts: Column) -> Column:
    """A timestamp to whole epoch seconds."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
