"""Repair of conversations with missing, repeated, cut off or misattributed turns.

A repaired conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Of all edits that lead there the cheapest are found by
weighted CYK parsing. The grammar has a nonterminal for every pair of states that a
conversation can be in before and after a span of turns. Its binary rules split a
span at any state between, its terminal rules edit one turn, and every terminal is
closed under insertions on both sides. A cell holds the least (cost, edits) of a
nonterminal. As a span's nonterminal can be split at any of its inner borders with
the same result, one split per span is enough: spans double in length from the
bottom up, so the work is in proportion to the conversation.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from itertools import pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: States are what the turns so far end with, "" at the start. Final ones may end it.
STATES, FINAL = ("", "s", "u", "a"), ("", "a")
NEXT = {("", "s"): "s", **{(state, "u"): "u" for state in ("", "s", "a")}, ("u", "a"): "a"}
LEGAL = {"su", "ua", "au"}
BLANKS = " \t\n\v\f\r"
#: Turns whose cells are remembered together.
SHORT = 8

SCHEMA = (
    "gaps LONG, blank LONG, duplicate LONG, truncated LONG, illegal LONG, cost LONG, audit STRING, "
    "turns ARRAY<STRUCT<role: STRING, text: STRING>>"
)

Cells = dict[tuple[str, str], tuple[int, str]]


def joined(left: Cells, right: Cells) -> Cells:
    """Cells of a span from those of its two parts."""
    out: Cells = {}
    for ((p, r), (cost, edits)), ((s, q), (more, further)) in product(left.items(), right.items()):
        if r == s:
            made = cost + more, edits + further
            out[p, q] = min(made, out.get((p, q), made))
    return out


def _insertions() -> Cells:
    """No insertion, or the fewest that lead from one state to another."""
    one: Cells = {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role in ROLES}
    return reduce(joined, [one | {(p, p): (0, "") for p in STATES}] * len(STATES))


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 16)
def _short_span(turns: tuple[str, ...]) -> Cells:
    if len(turns) > 1:
        middle = len(turns) // 2
        return joined(_short_span(turns[:middle]), _short_span(turns[middle:]))
    initial, fault = turns[0]
    edits: Cells = {(p, p): (DELETE, "D") for p in STATES}
    extra = CUT_OFF if fault == "t" else 0
    for (p, role), q in NEXT.items() if fault not in "bd" else ():
        if role == initial:
            edits[p, q] = (KEEP + extra, "K")
        elif role in ROLES:
            edits[p, q] = (REROLE + extra, "R")
    return joined(joined(INSERTIONS, edits), INSERTIONS)


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and edits for turns given as two characters each: the role's initial and
    the fault, as ``faults`` writes it. Of equally cheap edits, the first in ASCII."""
    spans = [_short_span(tuple(turns[i : i + SHORT])) for i in range(0, len(turns), SHORT)] or [INSERTIONS]
    while len(spans) > 1:
        pairs = (spans[i : i + 2] for i in range(0, len(spans), 2))
        spans = [joined(*pair) if len(pair) > 1 else pair[0] for pair in pairs]
    return min(cell for (p, q), cell in spans[0].items() if p == "" and q in FINAL)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns after the edits, one letter for each turn or insertion."""
    out, rest = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = "assistant" if out and out[-1][0][:1] == "u" else "user"
        if edit != "D":
            out.append((role, text))
    return out


def faults(turns: list[tuple[str, str]]) -> str:
    """The first fault of every turn: b blank, d duplicate of any earlier one, t
    truncated (no closing mark), or a hyphen for none."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        out.append("b" if not text else "d" if turn in seen else "-" if text[-1] in ".!?" else "t")
        seen.add(turn)
    return "".join(out)


def _repaired(rows: list) -> tuple:
    turns = [(r["role"], r["text"]) for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits([(i if i and i in "sua" else "?") + fault for i, fault in zip(initials, found)])
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(found.count(fault) for fault in "bdt"),
        sum(a + b not in LEGAL for a, b in pairwise(initials)),
        cost,
        edits,
        apply_edits(turns, edits),
    )


def repair(conversations: DataFrame, present: Column | None = None) -> DataFrame:
    """One row per ``conv_id`` of turns with ``turn``, ``role`` and ``text``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other, and ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault. ``cost`` and ``audit`` are the cheapest repair: K keeps a turn, R
    changes its role, D deletes it, I inserts one without text. ``turns`` is the
    repaired conversation.

    Turns are read by number, missing ones first, then by role and text. A null role
    or text counts as one space. Rows for which ``present`` is false only say that
    their conversation exists. A conversation is one row, as it is one example later.
    """
    own = F.struct("turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    turns = F.collect_list(own if present is None else F.when(present, own))
    repaired = F.udf(_repaired, SCHEMA, useArrow=True)
    return conversations.groupBy("conv_id").agg(repaired(F.sort_array(turns)).alias("_r")).select("conv_id", "_r.*")
