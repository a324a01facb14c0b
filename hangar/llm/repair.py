"""Repair the structure of conversations with the fewest edits, and keep an audit of them.

A sound conversation is an optional system turn and then user and assistant turns in alternation. For
every length there is only one such order of roles, so a conversation is aligned to each length that can
be reached, as two strings are aligned by edit distance. The cost of a repair found in one pass bounds how
far an alignment may stray from the diagonal, and which lengths are tried at all. The edits of the cheapest
ones are traced back, and the audit that comes first in ASCII order counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What edits cost, by their letter in the audit: delete, insert an empty turn, keep, change the role.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
#: Added for a truncated turn that is not deleted.
TRUNCATED = 5
_SPACE = " \t\n\v\f\r"
_NEVER = 1 << 40
_ROLES = {"u": "user", "a": "assistant"}
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")
_SCHEMA = pa.schema([*[(n, pa.int64()) for n in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
                     ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def target_roles(length: int) -> str:
    """The role initials of a sound conversation of this length (there is none of one turn)."""
    return "s" * (length % 2) + "ua" * (length // 2)


def fault_letters(turns: list[tuple[str, str]]) -> str:
    """A letter for the first fault of each turn (role, text): blank, duplicate, truncated, or ``-`` for none."""
    seen, letters = set(), []
    for turn in turns:
        end = turn[1].rstrip(_SPACE)[-1:]
        letters.append("b" if not end else "d" if turn in seen else "t" if end not in ".!?" else "-")
        seen.add(turn)
    return "".join(letters)


def _first_guess(initials: str, faults: str) -> int:
    """The cost of a repair found in one pass: drop faulty turns, and change the role of those out of turn."""
    cost, last = 0, ""
    for initial, fault in zip(initials, faults):
        if fault != "-":
            cost += COSTS["D"]
        elif not last and initial == "s":
            last = "s"
        else:
            last = "a" if last == "u" else "u"
            cost += COSTS["R"] * (initial != last)
    return cost + {"": 0, "a": 0, "u": COSTS["I"], "s": COSTS["D"]}[last]


class _Alignment:
    """Costs of aligning the turns from each one on to the last turns of a sound conversation.

    Sound conversations end alike, so one table serves all lengths. Row ``i`` holds the cost of turning all
    turns from ``i`` on into the last ``lows[i]``, ``lows[i] + 1``, ... turns of one. Costs above ``bound`` are not
    looked for, which keeps each row to a band around the number of turns that are left.
    """

    def __init__(self, initials: str, faults: str, bound: int):
        self.initials, self.faults, n = initials, faults, len(initials)
        up, down = bound // COSTS["D"], bound // COSTS["I"]  # deletions and insertions that the bound has room for
        self.lows = [max(0, n - i - up) for i in range(n + 1)]
        self.rest = [np.arange(down + 1) * COSTS["I"]]
        for i in range(n - 1, -1, -1):
            size = np.arange(self.lows[i], n - i + down + 1)
            below = np.concatenate([[_NEVER], self.rest[-1], [_NEVER] * 2])
            at = size - self.lows[i + 1] + 1
            costs = np.where(size % 2, self.turned(i, "a")[1], self.turned(i, "u")[1])
            best = np.minimum(below[at] + COSTS["D"], np.where(size > 0, below[at - 1] + costs, _NEVER))
            inserted = size * COSTS["I"]
            self.rest.append(np.minimum(np.minimum.accumulate(best - inserted) + inserted, _NEVER))
        self.rest.reverse()

    def turned(self, i: int, role: str) -> tuple[str, int]:
        """The edit that leaves turn ``i`` with a role initial, and its cost."""
        extra = _NEVER if self.faults[i] in "bd" else TRUNCATED * (self.faults[i] == "t")
        if self.initials[i] == role:
            return "K", COSTS["K"] + extra
        return "R", _NEVER if role == "s" else COSTS["R"] + extra

    def cost(self, i: int, size: int) -> int:
        """What it costs to turn the turns from ``i`` on into the last ``size`` turns."""
        at = size - self.lows[i]
        return int(self.rest[i][at]) if 0 <= at < len(self.rest[i]) else _NEVER

    def audit(self, i: int, size: int) -> str:
        """The edits of that cost which come first in ASCII order."""
        edits = []
        while i < len(self.initials) or size:
            left = self.cost(i, size)
            if i < len(self.initials) and left == COSTS["D"] + self.cost(i + 1, size):
                edit = "D"
            elif size and left == COSTS["I"] + self.cost(i, size - 1):
                edit = "I"
            else:
                edit = self.turned(i, "ua"[size % 2])[0]
            edits.append(edit)
            i, size = i + (edit != "I"), size - (edit != "D")
        return "".join(edits)


@lru_cache(maxsize=100_000)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """(cost, audit) for the role initials and fault letters of a conversation's turns.

    Blank and duplicate turns are always deleted. Time and memory grow with the turns times the cost.
    """
    n = len(initials)
    bound = min(COSTS["D"] * n, _first_guess(initials, faults))
    aligned = _Alignment(initials, faults, bound)
    # (cost, turns deleted before a system turn or -1 without one, length of the rest) for every length
    found = [(aligned.cost(0, size), -1, size) for size in range(0, n + bound // COSTS["I"] + 1, 2)]
    for i in (i for i, initial in enumerate(initials) if initial == "s"):
        first = COSTS["D"] * i + aligned.turned(i, "s")[1]
        found += [(first + aligned.cost(i + 1, size), i, size) for size in range(2, n - i + bound // COSTS["I"] + 1, 2)]
    least = min(found)[0]
    return least, min(aligned.audit(0, size) if i < 0 else "D" * i + "K" + aligned.audit(i + 1, size)
                      for cost, i, size in found if cost == least)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits of an audit."""
    target, source, repaired = target_roles(len(audit) - audit.count("D")), iter(turns), []
    for edit in audit:
        role, text = next(source) if edit != "I" else ("", "")
        if edit != "D":
            repaired.append((role if edit == "K" else _ROLES[target[len(repaired)]], text))
    return repaired


def repaired_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
                           order: str = "turn") -> DataFrame:
    """A row for each conversation with its faults, the cheapest repair and the repaired turns.

    Columns: conv_id; gaps in the numbers of ``order``; how many turns are blank, duplicates of an earlier one
    or truncated (the last letter ends no sentence), by the first that holds; illegal, the pairs of
    neighbouring roles that a sound conversation never has; cost and audit (a letter of ``COSTS`` for each
    edit); repaired, the turns (role, text) that are left.

    ``turns`` has ``conv``, ``order``, role and text. Turns come by ``order`` (nulls first), then role and text;
    null roles and texts are empty. ``conversations`` may name conversations without turns; they have zeros and
    nothing repaired. Turns without a conversation are left out. A task holds one conversation at a time.
    """

    def repair(conv_id: int, rows: list[tuple]) -> tuple:
        said = [(role, text) for _, role, text in rows]
        numbers = {number for number, _, _ in rows if number is not None}
        initials = "".join(role[:1] or " " for role, _ in said)
        faults = fault_letters(said)
        cost, audit = cheapest_edits(initials, faults)
        illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        return (conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit,
                [{"role": r, "text": t} for r, t in apply_edits(said, audit)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _SCHEMA)], schema=_SCHEMA)

        for batch in batches:
            done = []
            for conv_id, *row, present in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != current:
                    if current is not None:
                        done.append(repair(current, rows))
                    current, rows = conv_id, []
                if present:
                    rows.append(tuple(row))
            if done:
                yield batch_of(done)
        if current is not None:
            yield batch_of([repair(current, rows)])

    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), F.col(order).cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("present"))
    if conversations is not None:
        named = conversations.select(F.col(conv).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named.withColumn("present", F.lit(False)), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, RESULT)
