"""Mend conversations whose turns are missing, repeated, empty, cut off or given to the wrong side.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. The cheapest edits that make a
conversation sound are found by weighted interval parsing. The grammar is in
Chomsky normal form: a nonterminal is a pair of points of a dialogue, and a span
of turns derives it if its edited turns lead from the one point to the other. A
cell keeps the least (cost, audit) of each nonterminal, where the audit is the
string of the edits' initials. Cells of single turns are closed under insertion.

Spans are combined bottom-up by length, each from its two halves: since any point
can stand between two parts, every way to bracket a span derives the same. So n
turns take n combinations, however long a conversation is.

A null role or text counts as one space, null turns come first, and equal turns
are ordered by role and text. Rows without conv_id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.order import numbered
from scorewright.llm.stages import written

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added to every edit that leaves a cut-off turn in place.
CUT_OFF = 5
SPACE = " \t\n\x0b\x0c\r"

#: Points of a dialogue: nothing said yet, the system spoke, the user spoke, the assistant answered.
BEGIN, TOLD, ASKED, ANSWERED = POINTS = range(4)
STEPS = {(BEGIN, "s"): TOLD, (BEGIN, "u"): ASKED, (TOLD, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
ENDS = (BEGIN, ANSWERED)

#: Turns as the parser sees them: the role's initial, upper-case if cut off; or one that has to go.
OTHER, GONE = "-", "x"
#: Cells that a worker remembers, of spans up to this length.
REMEMBERED, SHORT = 100_000, 32

Cell = dict[tuple[int, int], tuple[int, str]]

_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_KEPT = "kept array<struct<position: long, at: long, role: string>>"


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (a, b), (cost, audit) in left.items():
        for c in POINTS:
            more = right.get((b, c))
            if more is not None:
                found = cost + more[0], audit + more[1]
                if (a, c) not in cell or found < cell[a, c]:
                    cell[a, c] = found
    return cell


def _insertions() -> Cell:
    """The cell of no turns at all: what insertions alone can do."""
    step: Cell = {(a, a): (0, "") for a in POINTS}
    step |= {(a, b): (COST[INSERT], INSERT) for (a, role), b in STEPS.items() if role != "s"}
    closed = combine(step, step)
    while closed != step:
        step, closed = closed, combine(closed, closed)
    return closed


NOTHING = _insertions()
_cells: dict[str, Cell] = {}


def turn_cell(turn: str) -> Cell:
    """The cell of one turn, with insertions after it."""
    cell: Cell = {(a, a): (COST[DELETE], DELETE) for a in POINTS}
    if turn != GONE:
        extra = CUT_OFF if turn.isupper() or turn == "_" else 0
        for (a, role), b in STEPS.items():
            if role == turn.lower():
                cell[a, b] = COST[KEEP] + extra, KEEP
            elif role != "s":
                cell[a, b] = COST[REROLE] + extra, REROLE
    return combine(cell, NOTHING)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make a conversation sound; of equally cheap ones, the first in ASCII order."""
    if len(_cells) > REMEMBERED:
        _cells.clear()
    spans: list[tuple[str, Cell]] = []
    for turn in turns:
        if turn not in _cells:
            _cells[turn] = turn_cell(turn)
        spans.append((turn, _cells[turn]))
    while len(spans) > 1:
        longer = []
        for (a, left), (b, right) in zip(spans[::2], spans[1::2], strict=False):
            # Only short spans have names: these come up again in other conversations.
            name = a + b if a and b and len(a) + len(b) <= SHORT else ""
            cell = _cells.get(name) if name else None
            if cell is None:
                cell = combine(left, right)
                if name:
                    _cells[name] = cell
            longer.append((name, cell))
        spans = longer + spans[len(spans) - len(spans) % 2 :]
    whole = combine(NOTHING, spans[0][1]) if spans else NOTHING
    return min(whole[BEGIN, b] for b in ENDS if (BEGIN, b) in whole)


def _mended(audit: str, at: list[int]) -> list[tuple[int, int | None, str | None]]:
    """Each turn left: its position, the row it comes from (null if inserted) and its new role (null if unchanged)."""
    total, row, kept = len(audit) - audit.count(DELETE), 0, []
    for edit in audit:
        if edit != DELETE:
            # The last turn is the assistant's, so counting from the end tells whose turn it is.
            role = "assistant" if (total - len(kept)) % 2 else "user"
            kept.append((len(kept), None if edit == INSERT else at[row], None if edit == KEEP else role))
        row += edit != INSERT
    return kept


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, turns in zip(batch["conv_id"], batch["turns"], strict=True):
            at, parsed, faults, numbers, illegal, before = [], [], {"blank": 0, "duplicate": 0, "truncated": 0}, set(), 0, None
            for turn in sorted(turns, key=lambda t: t["at"]):
                n, initial, fault = turn["copies"], turn["initial"], turn["fault"]
                if turn["turn"] is not None:
                    numbers.add(turn["turn"])
                illegal += (before is not None and before + initial not in ("su", "ua", "au")) + n - 1
                before = initial
                # Of equal rows, all but the first are duplicates, unless they are blank.
                repeats = 0 if fault == "blank" else n if fault == "duplicate" else n - 1
                faults["duplicate"] += repeats
                if fault in ("blank", "truncated"):
                    faults[fault] += n - repeats
                known = initial if initial and initial in "sua" else OTHER
                first = known if fault == "" else "_" if known == OTHER else known.upper()
                parsed += [GONE] * n if fault in ("blank", "duplicate") else [first, *[GONE] * (n - 1)]
                at += [turn["at"]] * n
            cost, audit = cheapest_edits("".join(parsed))
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            rows.append((conv_id, gaps, *faults.values(), illegal, cost, audit, _mended(audit, at)))
        names = [x.split()[0].rstrip(":") for x in f"{_REPORT}, kept".split(", ")]
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


def repair_dialogues(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend every conversation of ``turns`` (conv_id, turn, role, text).

    Returns a report and the mended turns. The report has one row for each
    conversation: conv_id, gaps (missing turn numbers), blank, duplicate and
    truncated turns, illegal neighbours, and the edits' cost and audit. The mended
    turns have conv_id, position, role and text; a conversation of which nothing is
    left has none.

    Only a few bytes of each turn are brought together to parse a conversation,
    about as many as its audit needs. Texts are matched to their edits row by row.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    rows = numbered(rows, [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")], "at")

    firsts = rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("text").alias("t")).agg(F.min("at").alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("text") == F.col("t"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(said == "", "blank")
        .when(F.col("at") > F.col("first"), "duplicate")
        .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    seen = rows.join(firsts, same).select("conv_id", "at", "turn", "copies", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    parts = seen.groupBy("conv_id").agg(F.collect_list(F.struct("at", "turn", "copies", "initial", "fault")).alias("turns"))
    repairs = written(parts.mapInPandas(_repaired, f"{_REPORT}, {_KEPT}"), "repairs")

    kept = repairs.select("conv_id", F.explode("kept").alias("k")).select("conv_id", "k.position", F.col("k.at").alias("from"), F.col("k.role").alias("new"))
    sources = rows.select("at", "role", "text")
    mended = kept.join(sources, kept["from"] == sources["at"], "left")
    mended = mended.select("conv_id", "position", F.coalesce("new", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repairs.drop("kept"), mended
