"""Cheapest repairs against a search over all edits. All turns are made up."""

import random
import re
from itertools import product

import pytest

from meterline.llm import conversation_repair
from meterline.llm.conversation_repair import cheapest_edits, repair, repair_conversations


def _search(rows):
    """The least (cost, letters) over every choice of edits, with up to two
    turns inserted at each place."""
    best = None
    places = [["", *(("I", role) for role in ("u", "a")), ("II", "ua"), ("II", "au")] for _ in range(len(rows) + 1)]
    edits = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in rows]
    for inserted in product(*places):
        for chosen in product(*edits):
            cost, letters, roles = 0, "", ""
            for at, new in enumerate(inserted):
                if new:
                    cost, letters, roles = cost + 2 * len(new[0]), letters + new[0], roles + new[1]
                if at < len(rows):
                    edit, (role, fault) = chosen[at], rows[at]
                    letters += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (fault == "truncated" and edit != "D")
                    roles += {"D": "", "K": role}.get(edit, edit[1:])
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    chance = random.Random(1)
    cases = [[(role, None) for role in roles] for size in range(4) for roles in product("sua", repeat=size)]
    cases += [[(chance.choice("suaax"), chance.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(3)] for _ in range(60)]
    for rows in cases:
        cost, edits = cheapest_edits(rows)
        assert (cost, "".join(edits)) == _search(rows), rows


@pytest.mark.parametrize("rows_at_once", [1, 2, 3, 7])
def test_long_conversations_are_decided_alike_in_pieces(monkeypatch, rows_at_once):
    chance = random.Random(2)
    cases = [[(chance.choice("suuaax"), chance.choice([None, None, None, "truncated", "blank"])) for _ in range(chance.randint(0, 60))] for _ in range(200)]
    whole = [cheapest_edits(rows) for rows in cases]
    monkeypatch.setattr(conversation_repair, "ROWS_AT_ONCE", rows_at_once)
    monkeypatch.setattr(conversation_repair, "_ORDER_BIT", conversation_repair._ROW_BITS * rows_at_once)
    monkeypatch.setattr(conversation_repair, "_COST_BIT", conversation_repair._ROW_BITS * rows_at_once + 3)
    assert [cheapest_edits(rows) for rows in cases] == whole


def test_a_repaired_conversation():
    rows = [("system", "Be kind."), ("user", "Hi"), ("user", "Hi"), ("assistant", " \t"), ("assistant", "Hello!"), ("assistant", "Bye.")]
    found = repair([0, 1, 1, 2, 5, None], rows)
    assert found == (2, 1, 1, 1, 3, 1 + 3 + 3 + 2, "KKDDKIK", [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("user", ""), ("assistant", "Bye.")])
    assert repair([], []) == (0, 0, 0, 0, 0, 0, "", [])


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 2, "assistant", "Two."), (1, None, "user", "One."), (2, 1, None, None), (3, 1, "user", "x" * 1_000_000 + "."), (3, 1, "user", "x" * 1_000_000 + "."),
        (None, 1, "user", "No id."), (None, 2, "assistant", "Same."), (4, 1, "", "No role."), (5, 7, "tool", "Result."), (5, -7, "user", "Ask?"),
    ]
    rows += [(6, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.") for turn in range(20_000)]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, cost int").repartition(3)
    found = {row.conv_id: row for row in repair_conversations(frame).collect()}
    assert {i: (row.audit, row.cost) for i, row in found.items() if i != 6} == {
        1: ("KK", 0), 2: ("D", 3), 3: ("KDI", 5), None: ("KK", 0), 4: ("D", 3), 5: ("KR", 2),
    }
    assert found[6].audit == "K" * 20_000 and len(found[6].turns) == 20_000 and found[5].gaps == 13
    assert [tuple(turn) for turn in found[5].turns] == [("user", "Ask?"), ("assistant", "Result.")]
    assert repair_conversations(frame.limit(0)).count() == 0
