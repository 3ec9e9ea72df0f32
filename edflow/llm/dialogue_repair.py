"""Repair of logged conversations whose turns are lost, doubled, cut off or given to the wrong speaker.

A repaired conversation is an optional system turn, then user and assistant in turn, ending with the assistant.  The
cheapest edits that lead there are a shortest path through a lattice: so many turns read, and whose turn was written
last.  Only the turns' roles and faults matter for it, so the path is searched once for each distinct sequence of these.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edflow.llm.frames import stored

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANK_TEXT = r"^[\x20\x09-\x0D]*\z"
FINISHED_TEXT = r"[.!?][\x20\x09-\x0D]*\z"
LEGAL_PAIRS = ("su", "ua", "au")

# What was written last (nothing, system, user, assistant), and which role an edit may write next.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _edits(codes: str, node: tuple[int, str]) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """Edits possible at a lattice node in order of their initials: (initial, cost, next node)."""
    read, last = node
    role = NEXT_ROLE[last]
    if read < len(codes):
        yield "D", DELETE, (read + 1, last)
    yield "I", INSERT, (read, role)
    if read < len(codes) and codes[read] != "-":
        own, late = codes[read].lower(), TRUNCATED if codes[read].isupper() else 0
        if own == role or (own == "s" and last == ""):
            yield "K", late, (read + 1, own)
        yield "R", REROLE + late, (read + 1, role)


def _edits_into(codes: str, node: tuple[int, str]) -> Iterator[tuple[int, tuple[int, str]]]:
    """Edits that lead to a lattice node: (cost, node before)."""
    read, last = node
    for before in NEXT_ROLE:
        for start in (read - 1, read):
            if start >= 0:
                for _, cost, end in _edits(codes, (start, before)):
                    if end == node:
                        yield cost, (start, before)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost and, of all cheapest edits, the initials that come first in ASCII order.

    ``codes`` has a letter a turn: the role's initial (x for any other role), in upper case if the text is cut off, or
    ``-`` for a turn that must go.  Dijkstra's search runs from both ends, always on the side that has come less far.
    It goes on until no crossing of equal cost can be left; then the least initials are read off along the crossings.
    """
    ends = [(len(codes), ""), (len(codes), "a")]
    reached = [{(0, ""): 0}, dict.fromkeys(ends, 0)]
    heaps = [[(0, (0, ""))], [(0, e) for e in ends]]
    settled: list[dict] = [{}, {}]
    best = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost
        best = min(best, cost + reached[1 - side].get(node, float("inf")))
        onward = _edits_into(codes, node) if side else ((c, n) for _, c, n in _edits(codes, node))
        for more, other in onward:
            if cost + more < reached[side].get(other, float("inf")):
                reached[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, other))

    # A node lies on a cheapest path if the rest from it is known to fit, or if an edit leads to such a node.
    def fits(node, so_far):
        return node in rest and so_far + rest[node] == best

    rest = reached[1]
    for node, cost in reversed(settled[0].items()):
        if not fits(node, cost) and any(fits(n, cost + more) for _, more, n in _edits(codes, node)):
            rest[node] = best - cost
    node, cost, audit = (0, ""), 0, []
    while node not in ends or cost < best:
        initial, more, node = next(e for e in _edits(codes, node) if fits(e[2], cost + e[1]))
        cost += more
        audit.append(initial)
    return best, "".join(audit)


def _written(codes: str, audit: str) -> list[dict]:
    """Turns that the edits write: number of the turn read (None: an inserted one) and its new role (None: its own)."""
    out, read, last = [], 0, ""
    for edit in audit:
        role = codes[read].lower() if edit == "K" else NEXT_ROLE[last]
        if edit != "D":
            out.append({"read": None if edit == "I" else read + 1, "role": None if edit == "K" else ROLES[role]})
            last = role
        read += edit != "I"
    return out


REPAIRS = pa.schema([("codes", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                     ("written", pa.list_(pa.struct([("read", pa.int32()), ("role", pa.string())])))])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = []
        for codes in rows.column(0).to_pylist():
            cost, audit = cheapest_edits(codes)
            out.append({"codes": codes, "cost": cost, "audit": audit, "written": _written(codes, audit)})
        yield pa.RecordBatch.from_pylist(out, schema=REPAIRS)


def _in_order(of: Column) -> Column:
    """The second fields of collected pairs, in order of the first."""
    return F.transform(F.array_sort(F.collect_list(of)), lambda pair: pair["value"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and repair them at the least cost.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are read in order of ``turn`` (null
    first; ties by role and text).  A null role or text counts as one space.  A turn is blank without a character other
    than white space, else a duplicate if an earlier turn has its role and text, else truncated if it doesn't end with
    ``.``, ``!`` or ``?``.  Blank and duplicate turns are deleted.  Roles are told apart by their first letter.

    Returns two tables.  The first has a row a conversation: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbouring turns whose speakers can't follow each other), cost, and audit (initials of keep,
    rerole, delete and insert, in order).  The second has the repaired turns: conv_id, place (from 1), role, text.  A
    conversation that is left without turns has no row there.

    A conversation is put in order by one task's sort, which spills to disk; only a letter a turn is ever collected.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("read")
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    placed = filled.withColumn("read", F.row_number().over(order)).withColumn("before", F.lag(F.left("role", F.lit(1))).over(order))
    blank = F.col("text").rlike(BLANK_TEXT)
    fault = F.when(blank, "blank").when(F.row_number().over(same) > 1, "duplicate").when(~F.col("text").rlike(FINISHED_TEXT), "truncated")
    placed = stored(placed.withColumn("fault", fault), "turns")

    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = placed.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if(~F.concat("before", initial).isin(*LEGAL_PAIRS)).alias("illegal"),
        F.array_join(_in_order(F.struct("read", code.alias("value"))), "").alias("codes"),
    )
    found = stored(found, "conversation-faults")
    repairs = found.select("codes").distinct().mapInArrow(_repairs, "codes string, cost long, audit string, written array<struct<read int, role string>>")
    repaired = stored(found.join(repairs, "codes"), "conversation-edits")

    written = repaired.select("conv_id", F.posexplode("written").alias("place", "edit")).select(
        "conv_id", (F.col("place") + 1).alias("place"), F.col("edit.read").alias("read"), F.col("edit.role").alias("new_role")
    )
    kept = written.join(placed.select("conv_id", "read", "role", "text"), ["conv_id", "read"], "left")
    kept = kept.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return repaired.drop("codes", "written"), kept


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks: (conv_id, repaired_sha256)."""
    line = F.concat("role", F.lit(":"), "text")
    text = F.array_join(_in_order(F.struct("place", line.alias("value"))), "\n")
    return turns.groupBy("conv_id").agg(F.sha2(text, 256).alias("repaired_sha256"))
