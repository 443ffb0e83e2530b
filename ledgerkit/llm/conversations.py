"""Repair of conversations whose turns are missing, doubled, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant in
turn. Each conversation becomes a signature with one letter for each turn: its
role and what is wrong with it. The cheapest edits that make a signature sound
depend only on its letters from some turn on and on the roles expected there.
So signatures share an automaton, built from their ends: sorted by their
reversed letters, those with a common end stand side by side, and every node is
worked out once. Conversations with equal signatures share the whole answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACE, stored

DELETE, INSERT, KEEP, REROLE = "DIKR"  # of equally cheap edits, the first in this order
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# What may come next in each grammar state, and the state after it.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
MADE = [{role: state for role, state in options.items() if role != "s"} for options in NEXT]  # by inserting or changing a role
ROLES = {"u": "user", "a": "assistant"}
REMOVED = "x"  # letter of a turn that has to go; truncated turns have capital letters
OTHER = "o"  # letter of any other role


class Step(NamedTuple):
    """The cheapest way on from one node in one grammar state: its cost, and its first edit and where that leads."""

    cost: int
    edit: str
    state: int


def _with_inserts(steps: list[Step | None]) -> list[Step]:
    """The steps of one node once turns may also be inserted before it."""
    for _ in NEXT:
        for state, options in enumerate(MADE):
            for after in options.values():
                if steps[after] and (not steps[state] or (steps[after].cost + INSERT_COST, INSERT) < steps[state][:2]):
                    steps[state] = Step(steps[after].cost + INSERT_COST, INSERT, after)
    return steps


def end_node() -> list[Step]:
    """After the last turn: nothing to do where a conversation may end."""
    return _with_inserts([Step(0, "", START), None, None, Step(0, "", AFTER_ASSISTANT)])


def node_before(letter: str, rest: list[Step]) -> list[Step]:
    """The node of a signature's end that starts with ``letter``, from the node after it."""
    steps = []
    for state in range(len(NEXT)):
        ways = [Step(rest[state].cost + DELETE_COST, DELETE, state)]
        if letter != REMOVED:
            extra = TRUNCATED_COST if letter.isupper() else 0
            if (after := NEXT[state].get(letter.lower())) is not None:
                ways.append(Step(rest[after].cost + extra, KEEP, after))
            ways += [Step(rest[after].cost + extra + REROLE_COST, REROLE, after) for after in MADE[state].values()]
        steps.append(min(ways))
    return _with_inserts(steps)


def read_edits(nodes: list[list[Step]]) -> tuple[int, str]:
    """Cost and edits of a signature from its nodes, that of the end first."""
    at, state, edits = len(nodes) - 1, START, []
    while (step := nodes[at][state]).edit:
        edits.append(step.edit)
        state = step.state
        at -= step.edit != INSERT
    return nodes[-1][START].cost, "".join(edits)


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of signatures that come sorted by their reversed letters."""
    before, nodes = "", [end_node()]
    for batch in batches:
        out = []
        for backwards in batch["backwards"]:
            shared = 0
            for a, b in zip(before, backwards):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for letter in backwards[shared:]:
                nodes.append(node_before(letter, nodes[-1]))
            before = backwards
            out.append((backwards, *read_edits(nodes)))
        yield pd.DataFrame(out, columns=["backwards", "cost", "audit"])


def _repaired_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Checksums of the repaired conversations.

    A conversation's edits come first, then its turns in order. The checksum
    takes in turn by turn, so that a long conversation never stands in memory.
    """
    conversation = None
    for batch in batches:
        out = []
        for key, edits, role, text in zip(batch["conv_id"], batch["edits"], batch["role"], batch["text"]):
            if edits is not None:
                conversation, audit, at, last = key, edits, 0, None
                digest = hashlib.sha256()
            else:
                last, at = _take(digest, audit, at, last, role, text)
            # What is inserted before the next turn, or after the last one.
            while at < len(audit) and audit[at] == INSERT:
                last, at = _take(digest, audit, at, last, None, "")
            if at == len(audit):
                out.append((conversation, digest.hexdigest()))
        yield pd.DataFrame(out, columns=["of", "repaired_sha256"])


def _take(digest, audit: str, at: int, last: str | None, role: str | None, text: str) -> tuple[str | None, int]:
    """Adds one turn as its edit wants it; the role that now comes last, and the next edit's place."""
    edit = audit[at]
    if edit != DELETE:
        if edit != KEEP:
            role = ROLES["a" if last == "u" else "u"]
        digest.update(f"{chr(10) if last else ''}{role}:{text}".encode())
        last = role[0]
    return last, at + 1


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each ``conv_id``: counts of faults, the cheapest edits and a checksum of the result.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    conversation's turns are read by ``turn``, nulls first, those with equal
    numbers by role and text. A turn is blank, or a duplicate of an earlier one,
    or truncated: it lacks its closing mark. Blank turns and duplicates are
    deleted. A null role or text counts as one space, and turns without a
    conversation form one of their own. ``conversations`` names those to report
    even if none of their turns is left: with zeros and an empty audit.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    last_mark = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1)
    # One exchange of rows without their texts serves the search for duplicates and the grouping.
    slim = filled.select("conv_id", "turn", "role", F.md5("text").alias("text_key"), last_mark.alias("mark")).repartition("conv_id")
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text_key").orderBy("turn")) > 1
    fault = F.when(F.col("mark") == "", "blank").when(said_before, "duplicate").when(~F.col("mark").isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNull(), letter).otherwise(REMOVED)
    placed = F.struct(F.col("turn").isNotNull(), "turn", "role", "text_key", (letter == REMOVED).alias("removed"), letter.alias("letter"))
    groups = (
        slim.withColumn("fault", fault)
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
            *[F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")],
            F.array_sort(F.collect_list(placed)).alias("turns"),
        )
    )
    initials = F.transform("turns.role", lambda role: F.substring(role, 1, 1))
    pairs = F.zip_with(F.slice(initials, 1, F.size("turns") - 1), F.slice(initials, 2, F.size("turns")), lambda a, b: F.concat(a, b))
    signed = stored(
        groups.withColumn("illegal", F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("long"))
        .withColumn("backwards", F.array_join(F.reverse(F.col("turns.letter")), ""))
        .drop("turns"),
        "conversation-signatures",
    )
    ends = signed.select("backwards").distinct().repartitionByRange("backwards").sortWithinPartitions("backwards")
    repairs = stored(ends.mapInPandas(_repairs, "backwards string, cost long, audit string"), "signature-repairs")
    repaired = stored(signed.join(repairs, "backwards").drop("backwards"), "repaired-conversations")

    kind = turns.schema["conv_id"].dataType.simpleString()
    edits = repaired.select("conv_id", F.col("audit").alias("edits"))
    said = filled.withColumn("text_key", F.md5("text"))
    stream = edits.unionByName(said, allowMissingColumns=True).repartition("conv_id")
    stream = stream.sortWithinPartitions("conv_id", F.col("edits").isNull(), "turn", "role", "text_key").select("conv_id", "edits", "role", "text")
    hashes = stream.mapInPandas(_repaired_hashes, f"of {kind}, repaired_sha256 string")
    result = repaired.join(hashes, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    if conversations is None:
        return result
    named = conversations.select(F.col("conv_id").alias("of")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return named.join(result, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        F.col("of").alias("conv_id"),
        *counts,
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
