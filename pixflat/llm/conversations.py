"""Repair of conversations whose turns don't alternate or are damaged.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Each turn can be kept, given the role that fits (rerole) or deleted, and empty turns can
be inserted anywhere. Among the cheapest ways to a sound conversation, the one whose audit (the
edits' initials in order) sorts first is taken.

Every way to repair the rest of a conversation has one integer weight. Its high digits are
the cost; its low digits, as many for every way, spell the audit from the left, with zeros
behind its end. The smallest weight is therefore the answer, ties included, and is found from
the last turn to the first.

Turns are ordered by ``turn`` (null first), then ``role`` and ``text``. A null role or text
counts as one space. A turn that repeats an earlier one (role and text) is a duplicate, so
repeated rows go. A conversation with a null id is one like any other; an empty table gives
no rows; further columns are ignored. A conversation of any length is repaired whole, in one
task, because it is returned as one row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3  # costs
TRUNCATED = 3  # for leaving a text without its end
DIGITS = " DIKR"  # the audit's letters by their digit, in ASCII order; 0 is the end
BITS = 3  # of a digit

# The roles that may follow each role's initial ("" is the beginning), and where a conversation may end.
NEXT_ROLES = {"": ("system", "user"), "s": ("user",), "u": ("assistant",), "a": ("user",)}
SOUND_ENDS = ("", "a")
ADJACENT = {a + role[0] for a, roles in NEXT_ROLES.items() if a for role in roles}

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

REPAIRED = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)


@dataclass
class Turn:
    role: str
    text: str
    fault: str | None


def find_faults(turns: list[tuple[str, str]]) -> list[Turn]:
    """Each turn (role, text) with its first fault: blank, duplicate, truncated or None."""
    seen: set[tuple[str, str]] = set()
    out = []
    for role, text in turns:
        if not VISIBLE.search(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if LAST_VISIBLE.search(text)[1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def cheapest_audit(turns: list[Turn]) -> tuple[int, str]:
    """The cost and the audit of the best repair."""
    digits = 3 * len(turns) + 2  # of an audit, at most: no gap needs more than two insertions
    width = BITS * digits
    code = (1 << width) - 1

    def edit(letter: str, cost: int, rest: int | None) -> int | None:
        """The weight of a repair that starts with this edit; None if there is no such repair."""
        if rest is None:
            return None
        first = DIGITS.index(letter) << (width - BITS)
        return ((cost + (rest >> width)) << width) | first | ((rest & code) >> BITS)

    def with_insertions(weights: dict[str, int | None]) -> dict[str, int | None]:
        for _ in range(2):
            weights = {s: _least(w, edit("I", INSERT, weights[_inserted(s)])) for s, w in weights.items()}
        return weights

    after = with_insertions({s: 0 if s in SOUND_ENDS else None for s in NEXT_ROLES})
    for turn in reversed(turns):
        here = {}
        for state, roles in NEXT_ROLES.items():
            best = edit("D", DELETE, after[state])
            if turn.fault not in ("blank", "duplicate"):
                extra = TRUNCATED if turn.fault else 0
                best = _least(best, edit("R", REROLE + extra, after[_inserted(state)]))
                if turn.role[:1] in [r[0] for r in roles]:
                    best = _least(best, edit("K", KEEP + extra, after[turn.role[0]]))
            here[state] = best
        after = with_insertions(here)
    best = after[""]
    spelled = (DIGITS[(best >> at) & (1 << BITS) - 1] for at in range(width - BITS, -1, -BITS))
    return best >> width, "".join(spelled).rstrip()


def _inserted(state: str) -> str:
    """The initial of the user or assistant turn that may follow."""
    return NEXT_ROLES[state][-1][0]


def _least(a: int | None, b: int | None) -> int | None:
    return min((w for w in (a, b) if w is not None), default=None)


def apply_audit(turns: list[Turn], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) that the audit's edits leave."""
    rest, out, state = iter(turns), [], ""
    for letter in audit:
        turn = Turn("", "", None) if letter == "I" else next(rest)
        if letter != "D":
            role = turn.role if letter == "K" else NEXT_ROLES[state][-1]
            out.append((role, turn.text))
            state = role[0]
    return out


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``): the gaps in
    its turn numbers, its turns by fault, the adjacent turns whose roles may not follow each
    other (``illegal``), and the cost, audit and result of its repair."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, conversation in zip(batch["conv_id"], batch["turns"], strict=True):
                conversation = conversation.as_py()
                found = find_faults([(t["role"], t["text"]) for t in conversation])
                numbers = {t["turn"] for t in conversation} - {None}
                initials = [t.role[:1] for t in found]
                cost, audit = cheapest_audit(found)
                rows.append({
                    "conv_id": conv_id.as_py(),
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{fault: sum(t.fault == fault for t in found) for fault in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a + b not in ADJACENT for a, b in zip(initials, initials[1:])),
                    "cost": cost,
                    "audit": audit,
                    "repaired": [{"role": role, "text": text} for role, text in apply_audit(found, audit)],
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [part.split() for part in REPAIRED.split(", repaired")[0].split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in fields] + [("repaired", said)])
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(repair, REPAIRED)
