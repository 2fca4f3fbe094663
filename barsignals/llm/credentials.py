"""Secrets in texts, and the parts of credentials that belong together.

Three kinds of span are secrets on their own: ``assign`` (a password, secret, token or API key
and its value), ``access`` (an access key identifier) and ``hex`` (a long hexadecimal string).
Other kinds are weak: an ``endpoint`` (a URL or IPv4 address), a ``login`` (a user name and its
value) and a ``blob`` (a long run of base64 letters with capitals, small letters and digits).
Weak candidates are common in clean text, so one is reported only when a secret that complements
it is at most ``SCOPE`` characters away in the same document: a blob needs an access identifier,
an endpoint or a login needs any secret.

Positions are code points from 0, the end exclusive.  Matches of one kind are leftmost and do not
overlap.  A null or empty text has no spans; equal texts have equal spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.storage import written

# Kind, pattern, and least length of what the pattern has to match; "value" measures the last group alone.
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
}
WEAK = {
    "endpoint": (r"https?://[A-Za-z0-9./:_-]+|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b", 0),
    "login": (r"""(?i:username|user|login|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""", 0),
    "blob": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{24,}", 0),
}
KINDS = [*STRONG, *WEAK]
# Characters between parts of one credential, at most.
SCOPE = 200

SPANS = "array<struct<start:int,rank:int,end:int>>"


def steps(text: Column, kind: str) -> Column:
    """Each match of one kind in order: the kind's ``rank`` in ``KINDS``, the match's ``place``, the ``gap`` before it, its ``size``, and whether it is ``kept``."""
    pattern, least = (STRONG | WEAK)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    measured = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    long_enough = lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= least if least else F.lit(True)
    own = F.transform(
        F.filter(measured, lambda s: s.match.isNotNull()),
        lambda s, place: F.struct(
            F.lit(KINDS.index(kind)).alias("rank"), place.alias("place"), s.gap.alias("gap"), F.length(s.match).alias("size"), long_enough(s.match).alias("kept")
        ),
    )
    none = F.array().cast("array<struct<rank:int,place:int,gap:int,size:int,kept:boolean>>")
    return F.when(text.rlike(pattern), own).otherwise(none)


def positions(parts: DataFrame) -> DataFrame:
    """``row``, ``rank``, ``start`` and ``end`` of the kept matches: gaps and sizes add up along each text."""
    matches = parts.select("row", F.inline("steps"))
    upto = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    matches = matches.withColumn("end", upto.cast("int")).where("kept")
    return matches.select("row", "rank", (F.col("end") - F.col("size")).alias("start"), "end")


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end`` by start, then kind, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s.rank + 1)
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", name(s), s.start, s.end)), ",")


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``secrets`` (spans that stand on their own) and ``linked`` (weak ones that a secret vouches for)."""
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    own = own.select("id", F.concat(*[steps(F.col("t"), kind) for kind in KINDS]).alias("steps"), F.monotonically_increasing_id().alias("row"))
    parts = written(own, "credential-parts")
    found = written(positions(parts), "credential-spans")

    # An interval join: a weak candidate meets the secrets in every scope that it touches, and in those next to them.
    scopes = lambda reach: F.explode(F.sequence(F.floor(F.col("start") / SCOPE) - reach, F.floor(F.col("end") / SCOPE) + reach)).alias("scope")
    secrets = found.where(F.col("rank") < len(STRONG))
    weak = found.where(F.col("rank") >= len(STRONG))
    a, b = weak.select("*", scopes(1)).alias("a"), secrets.select("*", scopes(0)).alias("b")
    near = (F.col("a.start") - F.col("b.end") <= SCOPE) & (F.col("b.start") - F.col("a.end") <= SCOPE)
    complements = (F.col("a.rank") != KINDS.index("blob")) | (F.col("b.rank") == KINDS.index("access"))
    same = (F.col("a.row") == F.col("b.row")) & (F.col("a.scope") == F.col("b.scope"))
    linked = a.join(b, same & near & complements, "left_semi").select(*found.columns).distinct()

    span = F.struct("start", "rank", "end")
    strong = F.col("rank") < len(STRONG)
    spans = secrets.union(linked).groupBy("row").agg(F.collect_list(F.when(strong, span)).alias("secrets"), F.collect_list(F.when(~strong, span)).alias("linked"))
    listed_or_none = [F.coalesce(name, F.array().cast(SPANS)).alias(name) for name in ("secrets", "linked")]
    return parts.select("id", "row").join(spans, "row", "left").select(F.col("id").alias(key), *listed_or_none)
