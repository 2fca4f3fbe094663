"""Chat turns recovered from plain transcripts.

A transcript is a table of lines.  Speakers are marked in many ways, or not at all, so the roles are
found by a hidden Markov model: its states are the roles, each once for lines of text and once for
the blank lines after them, and it observes each line's speaker marker, whether it asks something
and how long it is.  The most likely states (Viterbi) give each line its role, and consecutive
lines of one role become a turn in a canonical form.  The model is trained by counting transcripts
whose roles are known.

Transcripts of any length are decoded in parts of ``PART`` positions: each part reports how likely
it leads from any state to any other, those tables are chained into the states at the parts' borders,
and then each part is decoded between its borders.  The result is that of decoding in one go, also for
turns that cross a border.

Null lines count as blank.  Lines at the same position are taken in the order of their text; equal ones count once.  Markers
are stripped from the text; a turn without text is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignals.llm.storage import written

ROLES = ("system", "user", "assistant")
# Names that mark a speaker, by role; a marker is a name at the start of a line, bare of letters around it, and a closing sign.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "a"),
}
PART = 1 << 16
STATES = len(ROLES) * 2
# Observations: markers (none and one for each role) times asks or not times short or long; the last is a blank line.
OBSERVED = (len(ROLES) + 1) * 4 + 1


def _marker(role: str) -> str:
    return rf"(?i)^\s*(?:[#*<|\[]+\s*)?(?:{'|'.join(NAMES[role])})\s*(?:[|>\]]+|\*{{0,2}}:\*{{0,2}})\s*"


def observation(line: Column) -> Column:
    """The number of what the model sees of a line."""
    line = F.coalesce(line, F.lit(""))
    marker = F.lit(0)
    for k, role in enumerate(ROLES):
        marker = F.when(line.rlike(_marker(role)), k + 1).otherwise(marker)
    seen = marker * 4 + line.rlike(r"\?\s*$").cast("int") * 2 + (F.length(line) > 200).cast("int")
    return F.when(F.trim(line) == "", OBSERVED - 1).otherwise(seen)


def _parts(lines: DataFrame, conversation: str, position: str, text: str, *more: Column) -> DataFrame:
    """One row for each part of a transcript, with its lines' positions and observations in order."""
    own = lines.select(
        F.col(conversation).alias("id"), F.col(position).cast("long").alias("at"), observation(F.col(text)).alias("seen"), F.xxhash64(text).alias("tie"), *more
    )
    entry = F.struct("at", "tie", "seen", *(["role"] if more else []))
    return own.groupBy("id", F.floor(F.col("at") / PART).alias("part")).agg(F.sort_array(F.collect_list(entry)).alias("lines"))


def train(lines: DataFrame, conversation: str = "conv_id", position: str = "position", text: str = "line", role: str = "role") -> dict[str, np.ndarray]:
    """Log probabilities of the first state, of the next and of what is seen, counted on lines with known roles."""
    number = F.array_position(F.array(*map(F.lit, ROLES)), F.col(role)).cast("int") - 1
    parts = _parts(lines.where(F.col(role).isin(*ROLES)), conversation, position, text, number.alias("role"))
    states = F.transform("lines", lambda x: x.role * 2 + (x.seen == OBSERVED - 1).cast("int"))
    parts = parts.select("part", states.alias("states"), F.transform("lines", lambda x: x.seen).alias("seen"))
    counts = {"first": np.ones(STATES), "next": np.ones((STATES, STATES)), "seen": np.full((STATES, OBSERVED), 0.1)}
    pairs = F.explode(F.arrays_zip(F.slice("states", F.lit(1), F.size("states") - 1).alias("a"), F.slice("states", 2, PART).alias("b")))
    seen = parts.select(F.explode(F.arrays_zip("states", "seen")).alias("x")).groupBy("x.states", "x.seen").count()
    for state, observed, n in seen.collect():
        counts["seen"][state, observed] += n
    for before, after, n in parts.where(F.size("states") > 1).select(pairs.alias("x")).groupBy("x.a", "x.b").count().collect():
        counts["next"][before, after] += n
    for state, n in parts.where("part = 0").groupBy(F.col("states")[0].alias("s")).count().collect():
        counts["first"][state] += n
    return {name: np.log(x / x.sum(-1, keepdims=True)) for name, x in counts.items()}


def _transfer(model: dict[str, np.ndarray], seen: list[int]) -> np.ndarray:
    """The best log probability of ``seen`` from each state before it to each state at its end."""
    table = np.where(np.eye(STATES, dtype=bool), 0.0, -np.inf)
    for observed in seen:
        table = (table[:, :, None] + model["next"]).max(1) + model["seen"][:, observed]
    return table


def best_states(model: dict[str, np.ndarray], seen: list[int], before: int | None = None, last: int | None = None) -> list[int]:
    """The most likely states of ``seen``, between the state before it and its own last one where they are known."""
    score = (model["first"] if before is None else model["next"][before]) + model["seen"][:, seen[0]]
    back = []
    for observed in seen[1:]:
        step = score[:, None] + model["next"]
        back.append(step.argmax(0))
        score = step.max(0) + model["seen"][:, observed]
    states = [int(score.argmax()) if last is None else last]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def _borders(model: dict[str, np.ndarray], tables: pd.DataFrame) -> pd.DataFrame:
    """The state before each part of one transcript and the part's last one, from the parts' transfer tables."""
    tables = tables.sort_values("part")
    steps = [np.array(t).reshape(STATES, STATES) for t in tables["table"]]
    # The first part starts from the law of first states; its table was made for a state before it.
    score, back = np.array(tables["start"].iloc[0]), []
    for table in steps[1:]:
        step = score[:, None] + table
        back.append(step.argmax(0))
        score = step.max(0)
    states = [int(score.argmax())]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    states = states[::-1]
    return pd.DataFrame({"id": tables["id"], "part": tables["part"], "before": [-1, *states[:-1]], "last": states})


def parse_turns(
    lines: DataFrame, model: dict[str, np.ndarray], conversation: str = "conv_id", position: str = "position", text: str = "line"
) -> DataFrame:
    """One row for each turn: ``conversation``, ``start`` (its first position), ``role``, ``content`` and ``rendered``."""
    kind = lines.select(F.col(conversation)).schema[0].dataType.simpleString()
    parts = written(_parts(lines.where(F.col(position).isNotNull()), conversation, position, text), "transcript-parts")
    long = parts.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("id").alias("long_id"))
    of_long = parts.join(long, F.col("id").eqNullSafe(F.col("long_id")), "left_semi")

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [[x["seen"] for x in part] for part in batch["lines"]]
            starts = []
            for s in seen:
                first = model["first"] + model["seen"][:, s[0]]
                starts.append((first[:, None] + _transfer(model, s[1:])).max(0).tolist())
            yield pd.DataFrame({"id": batch["id"], "part": batch["part"], "table": [_transfer(model, s).ravel().tolist() for s in seen], "start": starts})

    borders = (
        of_long.mapInPandas(tables, f"id {kind}, part long, table array<double>, start array<double>")
        .groupBy("id")
        .applyInPandas(lambda t: _borders(model, t), f"id {kind}, part long, before int, last int")
    )
    borders = borders.select(F.col("id").alias("b_id"), F.col("part").alias("b_part"), "before", "last")
    bordered = parts.join(borders, F.col("id").eqNullSafe(F.col("b_id")) & (F.col("part") == F.col("b_part")), "left")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lambda x: None if pd.isna(x) or x < 0 else int(x)
        for batch in batches:
            out = []
            for key, number, part, before, last in zip(*(batch[c] for c in ("id", "part", "lines", "before", "last"))):
                states = best_states(model, [x["seen"] for x in part], known(before), known(last))
                # Lines that go on with the turn of the part before get its start later.
                role, start = None if known(before) is None else int(before) // 2, None
                for x, state in zip(part, states):
                    # A marker opens a turn even if the same speaker had the one before.
                    if state // 2 != role or 4 <= x["seen"] < OBSERVED - 1:
                        role, start = state // 2, x["at"]
                    out.append((key, number, x["at"], x["tie"], start, ROLES[role]))
            yield pd.DataFrame(out, columns=["id", "part", "at", "tie", "start", "role"]).astype({"start": "Int64"})

    roles = bordered.select("id", "part", "lines", "before", "last").mapInPandas(decode, f"id {kind}, part long, at long, tie long, start long, role string")
    roles = written(roles, "line-roles")
    # A turn that runs over the border of parts starts where the last turn before the border did.
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opened = roles.join(long, F.col("id").eqNullSafe(F.col("long_id")), "left_semi").groupBy("id", "part").agg(F.max("start").alias("start"))
    opened = opened.select(F.col("id").alias("o_id"), F.col("part").alias("o_part"), F.max("start").over(earlier).alias("opened"))
    roles = roles.join(opened, F.col("id").eqNullSafe(F.col("o_id")) & (F.col("part") == F.col("o_part")), "left")
    roles = roles.select("id", "at", "tie", F.coalesce("start", "opened").alias("start"), "role")
    own = lines.select(F.col(conversation).alias("c"), F.col(position).cast("long").alias("p"), F.coalesce(F.col(text), F.lit("")).alias("line"), F.xxhash64(text).alias("t"))
    same = F.col("id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("p")) & (F.col("tie") == F.col("t"))
    any_marker = "|".join(f"(?:{_marker(role)})" for role in ROLES)
    told = roles.distinct().join(own, same).withColumn("line", F.regexp_replace("line", any_marker, ""))
    turns = told.groupBy("id", "start", "role").agg(F.sort_array(F.collect_list(F.struct("at", "tie", "line"))).alias("lines"))
    content = F.trim(F.array_join(F.transform(F.array_distinct("lines"), lambda x: x.line), "\n"), F.lit(" \n\t\r"))
    turns = turns.select(F.col("id").alias(conversation), "start", "role", content.alias("content")).where("content != ''")
    return turns.withColumn("rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "content", F.lit("\n<|end|>\n")))
