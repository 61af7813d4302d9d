"""Repair of chats whose turns are missing, repeated, cut off or under the wrong role.

A sound chat is an optional system turn followed by user and assistant turns in pairs, or nothing.  Each
row of a chat can be kept, given another role or deleted, and empty turns can be inserted.  The cheapest
way through this lattice of edits is found by Dijkstra's search from both ends at once.

Rows are marked and repaired by Spark; the search sees one letter per row.  Texts are never gathered.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What a chat has come to: nothing yet, or the role of its last turn. It may end at _NOTHING or _ASSISTANT.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
# A row that must go. Other rows are the first letter of their role, in upper case if the text is cut off.
MUST_GO = "-"


def _row_edits(row: str) -> list[tuple[str, int, int, int]]:
    """Edits of one row: letter, cost, and what the chat has come to before and after."""
    edits = [("D", DELETE_COST, at, at) for at in range(4)]
    if row == MUST_GO:
        return edits
    extra = TRUNCATED_COST if row.isupper() else 0
    edits += [("R", REROLE_COST + extra, at, to) for at, to in _NEXT.items()]
    role = {"u": _USER, "a": _ASSISTANT}.get(row.lower())
    edits += [("K", extra, at, to) for at, to in _NEXT.items() if to == role]
    return edits + ([("K", extra, _NOTHING, _SYSTEM)] if row.lower() == "s" else [])


_ROW_EDITS = {row: _row_edits(row) for row in "suaxSUAX" + MUST_GO}


def _moves(rows: str, node: int, backward: bool):
    """(letter, cost, other node) of every edit that leaves a node, or that enters it. Node 4 * i + state lies before row i."""
    i, state = divmod(node, 4)
    for at, to in _NEXT.items():
        if state == (to if backward else at):
            yield "I", INSERT_COST, 4 * i + (at if backward else to)
    if backward and i:
        yield from ((letter, cost, 4 * (i - 1) + at) for letter, cost, at, to in _ROW_EDITS[rows[i - 1]] if to == state)
    elif not backward and i < len(rows):
        yield from ((letter, cost, 4 * (i + 1) + to) for letter, cost, at, to in _ROW_EDITS[rows[i]] if at == state)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(rows: str) -> tuple[int, str]:
    """Least cost and audit of the edits that make ``rows`` a sound chat; of equally cheap audits the least one.

    An audit has one letter per edit: D(elete), I(nsert), K(eep) or R(erole).
    """
    ends = {4 * len(rows) + _NOTHING, 4 * len(rows) + _ASSISTANT}
    reached = ({_NOTHING: 0}, dict.fromkeys(ends, 0))
    settled: tuple[dict[int, int], dict[int, int]] = ({}, {})
    # Of equally cheap nodes the one nearer to its own end comes first, so free edits are followed in order.
    heaps = ([(0, _NOTHING)], [(0, -end) for end in sorted(ends, reverse=True)])
    best = inf if rows else 0
    # Any path not cheaper than both tops together is either found or dearer: this also finishes the ties.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        node = abs(node)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for _, price, other in _moves(rows, node, backward=bool(side)):
            if cost + price < reached[side].get(other, inf):
                reached[side][other] = cost + price
                heappush(heaps[side], (cost + price, -other if side else other))
                best = min(best, cost + price + reached[1 - side].get(other, inf))
    # What is left to pay from each node: known behind the meeting line, carried back over it to the start.
    left = dict.fromkeys(ends, 0) | settled[1]
    for node in reversed(settled[0]):
        if node not in left:
            left[node] = min((price + left.get(other, inf) for _, price, other in _moves(rows, node, backward=False)), default=inf)
    # Each letter leads to one node, so the least audit is read off letter by letter.
    audit, node, paid = [], _NOTHING, 0
    while paid < best or node not in ends:
        letter, price, node = min(m for m in _moves(rows, node, backward=False) if paid + m[1] + left.get(m[2], inf) == best)
        audit.append(letter)
        paid += price
    return int(best), "".join(audit)


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def mark_faults(turns: DataFrame) -> DataFrame:
    """``chat`` (a struct of ``conv_id``), ``turn``, ``role``, ``text``, ``place`` in the chat (from 0) and ``fault`` of every row.

    Rows are taken by turn, NULL first, ties by role and text.  ``fault`` is the first that applies of ``blank``
    (no character but white space), ``duplicate`` (role and text seen earlier) and ``truncated`` (the last such
    character does not end a sentence), else NULL.  NULL roles and texts count as one space.
    """
    plain = turns.select(F.struct("conv_id").alias("chat"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("chat").orderBy("turn", "role", "text")
    placed = plain.withColumn("place", F.row_number().over(in_order) - 1)
    again = F.row_number().over(Window.partitionBy("chat", "role", "text").orderBy("place")) > 1
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), F.lit(1))
    return placed.withColumn("again", again).select(
        "chat", "turn", "role", "text", "place",
        F.when(last == "", "blank").when(F.col("again"), "duplicate").when(~last.isin(".", "!", "?"), "truncated").alias("fault"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """One row per chat: ``gaps`` in its turn numbers, rows per fault, ``illegal`` neighbours, ``cost`` and ``audit`` of its repair."""
    @F.pandas_udf("struct<cost: long, audit: string>")
    def search(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(r) for r in rows], columns=["cost", "audit"])

    initial = _initial(F.col("role"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("chat").orderBy("place")), initial)
    rows = marked.select("chat", "turn", "fault", (~pair.isin("su", "ua", "au")).alias("illegal"),
                         # A place and a letter in one number keep the gathered rows of a chat small.
                         (F.col("place").cast("long") * 128 + F.ascii(letter)).alias("row"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    planned = rows.groupBy("chat").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.sort_array(F.collect_list("row")).alias("rows"))
    letters = F.array_join(F.transform("rows", lambda r: F.char(r % 128)), "")
    return planned.withColumn("plan", search(letters)).select("*", "plan.*").drop("rows", "plan")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every chat after its repair: ``chat``, ``place``, ``nth``, ``role`` and ``text``, in order of ``place`` and ``nth``.

    Turns inserted before a row have its ``place``; those at the end of a chat come after its last row.
    """
    # The edits of one row are the insertions before it and its own; insertions at the end stand alone.
    edits = plans.select("chat", F.posexplode(F.regexp_extract_all("audit", F.lit("(I*+[DKR]|I++$)"), F.lit(1))).alias("place", "edits"), "audit")
    # Roles alternate, so that of a new or changed turn follows from the number of turns up to it.
    turns = F.length(F.replace("edits", F.lit("D")))
    so_far = F.sum(turns).over(Window.partitionBy("chat").orderBy("place")) - turns
    rows = edits.select("chat", "place", "edits", so_far.alias("before")).join(marked.select("chat", "place", "role", "text"), ["chat", "place"], "left")
    leads = F.max(F.when((F.col("before") == 0) & F.col("edits").endswith("K") & (_initial(F.col("role")) == "s"), 1).otherwise(0))
    rows = rows.withColumn("system", leads.over(Window.partitionBy("chat")))
    letters = F.filter(F.split("edits", ""), lambda e: ~e.isin("", "D"))

    def turn(edit: Column, nth: Column) -> Column:
        user = (F.col("before") + nth - F.col("system")) % 2 == 0
        role = F.when(edit == "K", F.col("role")).when(user, "user").otherwise("assistant")
        return F.struct(nth.alias("nth"), role.alias("role"), F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))

    return rows.select("chat", "place", F.inline(F.transform(letters, turn)))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, repair and SHA-256 of the repaired chat for every ``conv_id`` of ``turns``.

    The digest covers ``role:text`` of the repaired turns, joined by newlines; a chat with no turn left has the
    digest of empty text.  An empty table gives no rows; a NULL ``conv_id`` is a chat of its own.
    """
    marked = mark_faults(turns)
    plans = plan_repairs(marked)
    told = F.struct("place", "nth", F.concat_ws(":", "role", "text").alias("line"))
    lines = repaired_turns(marked, plans).groupBy("chat").agg(F.sort_array(F.collect_list(told)).alias("told"))
    digest = F.sha2(F.coalesce(F.array_join("told.line", "\n"), F.lit("")), 256)
    return plans.join(lines, "chat", "left").select("chat.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest.alias("repaired_sha256"))
