"""Repairing the turn structure of conversations with the cheapest edits.

Training needs turns that alternate between user and assistant, after at most
one system turn. Each row can be kept, given another role or deleted, and empty
turns can be inserted anywhere. The edits of a conversation are a path
through a graph whose nodes are (row, last role so far). A path has one
whole number as its weight: the high digits are the cost, and below them every
row has three digits for the letters of its edits, padded with zeros. So the
least weight is the cheapest path and, among equally cheap ones, the one whose
letters come first in the alphabet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: A truncated text that is not deleted costs this much more.
TRUNCATED_COST = 1
#: What may follow each state, by the role's initial, with the state after it.
NEXT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
#: States in which a conversation may end.
ENDS = ("start", "assistant")
#: Octal digits of the letters, in alphabetical order.
DIGITS = {letter: digit for digit, letter in enumerate(sorted(COSTS), 1)}
#: More inserted turns in a row would lead back to a state passed before.
MOST_INSERTED = 2
_ROW_BITS = 3 * (MOST_INSERTED + 1)
#: Rows whose letters stand in one weight. When they are full, the letters of
#: each state's path make room for one digit, their place in alphabetical order.
ROWS_AT_ONCE = 64
_ORDER_BIT = _ROW_BITS * ROWS_AT_ONCE
_COST_BIT = _ORDER_BIT + 3
_END = (None, None)

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role: string, text: string>>"
)
_ROWS_PER_BATCH = 2000
_BLANKS = " \t\n\v\f\r"


def first_fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first fault of a row, given the earlier rows of its conversation."""
    shown = text.rstrip(_BLANKS)
    if not shown:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if shown[-1] in ".!?" else "truncated"


def _next_turn(state: str) -> str:
    """The role, and state, of a turn that is inserted or given another role."""
    return next(after for initial, after in NEXT[state].items() if initial != "s")


@cache
def ways(initial: str | None, fault: str | None) -> dict[str, list[tuple[str, int, int, str]]]:
    """The ways past a row: for each state after it, each state before it with
    the cheapest edits' cost, digits and letters. Past the end, turns can only be inserted."""
    best: dict[tuple[str, str], tuple[int, int, str]] = {}
    more = TRUNCATED_COST if fault == "truncated" else 0
    for before in NEXT:
        state, letters = before, ""
        for _ in range(MOST_INSERTED + 1):
            if initial is None:
                edits = [("", state, 0)] if state in ENDS else []
            else:
                edits = [(DELETE, state, COSTS[DELETE])]
                if fault not in ("blank", "duplicate"):
                    edits.append((REROLE, _next_turn(state), COSTS[REROLE] + more))
                    if initial in NEXT[state]:
                        edits.append((KEEP, NEXT[state][initial], COSTS[KEEP] + more))
            for letter, after, cost in edits:
                whole = letters + letter
                digits = sum(DIGITS[edit] << 3 * (MOST_INSERTED - place) for place, edit in enumerate(whole))
                found = cost + len(letters) * COSTS[INSERT], digits, whole
                best[after, before] = min(best.get((after, before), found), found)
            state, letters = _next_turn(state), letters + INSERT
    return {after: [(before, *best[after, before]) for before in NEXT if (after, before) in best] for after in NEXT}


def cheapest_edits(rows: list[tuple[str, str | None]]) -> tuple[int, list[str]]:
    """The cost of the cheapest repair, and the letters of the edits at each
    row and after the last. Rows are (initial of the role, fault)."""
    weights, steps = {"start": 0}, []
    for number, row in enumerate([*rows, _END]):
        place = _ROW_BITS * (ROWS_AT_ONCE - 1 - number % ROWS_AT_ONCE)
        if number and number % ROWS_AT_ONCE == 0:
            letters = {state: weight & (1 << _COST_BIT) - 1 for state, weight in weights.items()}
            order = sorted(letters.values())
            weights = {state: weight - letters[state] + (order.index(letters[state]) << _ORDER_BIT) for state, weight in weights.items()}
        reached = {
            after: min((weights[before] + (cost << _COST_BIT) + (digits << place), before, edits) for before, cost, digits, edits in found if before in weights)
            for after, found in ways(*row).items() if any(before in weights for before, *_ in found)
        }
        weights = {state: weight for state, (weight, _, _) in reached.items()}
        steps.append(reached)
    state = min(weights, key=weights.get)
    cost, found = weights[state] >> _COST_BIT, []
    for reached in reversed(steps):
        _, state, edits = reached[state]
        found.append(edits)
    return cost, found[::-1]


def repair(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """The values of ``RESULT`` after the id, for the rows (role, text) of a conversation in order."""
    seen: set[tuple[str, str]] = set()
    faults = []
    for role, text in rows:
        faults.append(first_fault(role, text, seen))
        seen.add((role, text))
    cost, edits = cheapest_edits([(role[:1], fault) for (role, _), fault in zip(rows, faults, strict=True)])
    state, repaired = "start", []
    for (role, text), letters in zip([*rows, ("", "")], edits, strict=True):
        for letter in letters:
            if letter == KEEP:
                state = NEXT[state][role[:1]]
                repaired.append((role, text))
            elif letter != DELETE:
                state = _next_turn(state)
                repaired.append((state, text if letter == REROLE else ""))
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    count = Counter(faults)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(rows))
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, "".join(edits), repaired


def repair_conversations(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """The cheapest repair of every conversation.

    Rows are taken by turn, those without one first, and rows of the same turn
    by role and text. A row's first fault counts: ``blank`` (no text),
    ``duplicate`` (role and text came before) or ``truncated`` (the text ends
    without ``.``, ``!`` or ``?``). The first two must be deleted. Returns
    these counts, ``gaps`` (missing turn numbers), ``illegal`` (neighbours
    whose roles may not follow each other), ``cost``, ``audit`` (the letters of
    the edits in order) and ``turns``, the repaired conversation.

    Null roles and texts are empty ones, and rows without an id are one
    conversation. Each conversation is one row of the result, so it has to
    fit into a task's memory. An empty table gives no rows.
    """
    chosen = conversations.select(
        F.col(id_column).cast("long").alias("conv_id"), F.col(turn_column).cast("long").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(new) for name, new in ((role_column, "role"), (text_column, "text"))),
    )
    placed = chosen.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    types = {
        "conv_id": pa.int64(), **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()), "audit": pa.string(),
        "turns": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
    }

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * len(types)
            turns = [[{"role": role, "text": text} for role, text in own] for own in columns.pop()]
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip([*columns, turns], types.values(), strict=True)], list(types))

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        found, size = [], 0
        for conv_id, own in groupby(rows, itemgetter(0)):
            own = list(own)
            found.append((conv_id, *repair([row[1] for row in own], [row[2:] for row in own])))
            size += len(own)
            if size >= _ROWS_PER_BATCH:
                yield batch_of(found)
                found, size = [], 0
        yield batch_of(found)

    return placed.mapInArrow(repair_all, RESULT)
