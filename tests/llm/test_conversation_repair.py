import heapq
import random
import re
from hashlib import sha256
from itertools import product

import pytest

from hourwise.llm import conversation_repair as cr
from hourwise.llm.queries import repaired_conversations, table

WELL_FORMED = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """Searches all edits from the cheapest on, without a grammar or cells."""
    waiting = [(0, "", 0, "")]
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and WELL_FORMED.fullmatch(roles):
            return cost, edits
        for role in "ua":
            heapq.heappush(waiting, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            extra = 3 * (fault == "t")
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, roles))
            if fault not in "bd":
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 3 + extra, edits + "R", at + 1, roles + role))


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(5)
    every = [i + fault for i, fault in product("sua?", "-tbd")]
    cases = [[]] + [[t] for t in every] + [list(p) for p in product(every, repeat=2)]
    for turns in cases + [rng.choices(every, [4, 1, 1, 1] * 4, k=3) for _ in range(60)] + [rng.choices(every, [9, 1, 0, 0] * 4, k=5) for _ in range(30)]:
        assert cr.cheapest_edits(turns) == brute_force(turns), turns


def test_how_spans_are_split_does_not_matter(monkeypatch):
    rng = random.Random(6)
    cases = [rng.choices([i + fault for i, fault in product("sua?", "-tbd")], k=rng.randrange(40)) for _ in range(50)]
    want = [cr.cheapest_edits(c) for c in cases]
    for short in (1, 3, 64):
        monkeypatch.setattr(cr, "SHORT", short)
        assert [cr.cheapest_edits(c) for c in cases] == want


def test_a_very_long_conversation():
    turns = ["u-", "a-", "ub", "at"] * 50_000
    cost, edits = cr.cheapest_edits(turns)
    assert cost == 8 * 50_000 and edits == "KKDD" * 50_000
    assert len(cr.apply_edits([("user", "")] * len(turns), edits)) == 100_000


# Turns made up for the test: nulls, repeats, missing and unnumbered ones.
ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye"), (1, 4, "user", "Bye"),
    (2, None, "user", None), (2, None, None, "What?"), (3, 7, "tool", "x."), (None, 0, "system", "Be kind."),
]


def test_faults_and_repairs_by_hand(spark):
    rows = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id LONG, turn LONG, role STRING, text STRING, turns STRING")
    found = {r.conv_id: r.asDict() for r in cr.repair(rows).collect()}
    as_pairs = lambda i: [tuple(t) for t in found[i]["turns"]]
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    values = lambda i: tuple(found[i][n] for n in names)
    assert values(1) == (2, 0, 1, 1, 1, 8, "KKDD") and as_pairs(1) == [("user", "Hi."), ("assistant", "Hello!")]
    # The role of one space comes first, then the user's missing text.
    assert values(2) == (0, 1, 0, 0, 1, 8, "DD") and as_pairs(2) == []
    assert values(3) == (0, 0, 0, 0, 0, 4, "D")
    assert values(None) == (0, 0, 0, 0, 0, 4, "D")
    assert len(found) == 4


def test_rows_not_present_leave_an_empty_conversation(spark):
    rows = spark.createDataFrame(ROWS, "conv_id LONG, turn LONG, role STRING, text STRING")
    for r in repaired_conversations(rows, rows.turn.isNull()).collect():
        if r.conv_id != 2:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repaired_conversations_are_well_formed(spark, request, folder):
    conversations = table(spark, request.getfixturevalue(folder), "conversations")
    rows = cr.repair(conversations).collect()
    assert len(rows) == conversations.select("conv_id").distinct().count()
    assert all(WELL_FORMED.fullmatch("".join(t.role[0] for t in r.turns)) for r in rows)
    assert cr.repair(conversations.limit(0)).collect() == []
