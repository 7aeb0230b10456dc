"""Repair of conversation structure: turns aligned to an alternating grammar.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  The turns of a conversation are aligned (Wagner-Fischer) to the grammar
string of every length that can still win: the best cost found so far bounds both the
lengths and the diagonal band of the alignment table (Ukkonen).  Each alignment is traced
back to its audit, the string of its edits, and the cheapest, then first, audit wins.

Long conversations are cut into blocks of turns.  A block is aligned from every role it can
start after to every role it can end on, so blocks are worked on side by side, and joining
their results gives the audit of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

from tickflow.params import materialize

BLOCK = 64
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
CUT_SHORT = 3
# Where a conversation stands: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLES = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {"u": "user", "a": "assistant"}
INFINITE = 1 << 60

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def targets(enter: int, length: int) -> Iterator[str]:
    """Grammar strings of ``length`` turns that can follow ``enter``."""
    for first in NEXT_ROLES[enter] if length else ("",):
        rest = length - len(first)
        yield first + ("au" if first == "u" else "ua") * (rest // 2) + ("au" if first == "u" else "ua")[: rest % 2]


def align(turns: str, target: str, last: bool, limit: int) -> tuple[int, str] | None:
    """Cheapest audit that turns ``turns`` into ``target`` for at most ``limit``, of equals the first one.

    A turn is s, u, a or x (another role), in upper case if cut short; d must be deleted.
    Edits are K(eep), R(erole), D(elete) and I(nsert).  Only the last block may end in an insertion.
    """
    n, length = len(turns), len(target)
    free = [0]
    for turn in turns:
        free.append(free[-1] + (turn != "d"))
    spare = limit - DELETE * (n - free[n]) - CUT_SHORT * sum(t.isupper() for t in turns)
    if spare < 0:
        return None
    ahead, behind, skew = spare // INSERT, spare, length - free[n]

    def band(i: int) -> tuple[int, int]:
        low = max(0, free[i] - behind, free[i] + skew - ahead)
        return low, min(length, free[i] + ahead, free[i] + skew + behind)

    costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
    costs[n][length] = 0
    if last:
        for j in range(length - 1, band(n)[0] - 1, -1):
            costs[n][j] = costs[n][j + 1] + INSERT if target[j] != "s" else INFINITE
    for i in range(n - 1, -1, -1):
        turn, here, after = turns[i], costs[i], costs[i + 1]
        role, low_high = turn.lower(), band(i)
        fault = CUT_SHORT if turn != role else 0
        for j in range(low_high[1], low_high[0] - 1, -1):
            cost = after.get(j, INFINITE) + DELETE
            if j < length:
                if turn != "d" and (role == target[j] or target[j] != "s"):
                    cost = min(cost, after.get(j + 1, INFINITE) + fault + (KEEP if role == target[j] else REROLE))
                if target[j] != "s":
                    cost = min(cost, here.get(j + 1, INFINITE) + INSERT)
            here[j] = cost
    total = costs[0].get(0, INFINITE)
    if total > limit:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < length:
        left = costs[i][j]
        if i < n and costs[i + 1].get(j, INFINITE) + DELETE == left:
            audit.append("D")
            i += 1
        elif j < length and target[j] != "s" and costs[i].get(j + 1, INFINITE) + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return total, "".join(audit)


def block_audits(turns: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """(enter, leave, cost, audit) of a block's turns for every way to enter and leave it."""
    kept = sum(t != "d" for t in turns)
    out = []
    for enter in (START,) if first else range(4):
        best: dict[int, tuple[int, str]] = {}
        # Nearest lengths first: their cost bounds the others.
        for off in range(2 * len(turns) + 4):
            for length in {kept + off, kept - off}:
                for target in targets(enter, length) if length >= 0 else ():
                    leave = AFTER[target[-1]] if target else enter
                    if last and leave not in (START, ASSISTANT):
                        continue
                    if "s" in target and "s" not in turns.lower():
                        continue
                    if leave in best:
                        found = align(turns, target, last, best[leave][0])
                    else:
                        limit, most = 4 + DELETE * len(turns), (DELETE + REROLE + CUT_SHORT) * len(turns) + INSERT * length
                        found = align(turns, target, last, limit)
                        while found is None and limit < most:
                            limit *= 2
                            found = align(turns, target, last, limit)
                    if found:
                        best[leave] = min(found, best.get(leave, found))
        out += [(enter, leave, cost, audit) for leave, (cost, audit) in best.items()]
    return out


def join_blocks(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cheapest, then first, audit of a whole conversation."""
    best = {START: (0, "")}
    for block in blocks:
        ways: dict[int, tuple[int, str]] = {}
        for enter, leave, cost, audit in block:
            if enter in best:
                way = best[enter][0] + cost, best[enter][1] + audit
                ways[leave] = min(way, ways.get(leave, way))
        best = ways
    return min(best[s] for s in (START, ASSISTANT) if s in best)


def repaired_order(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The repaired conversation: for each turn its old position (None: inserted) and its new role (None: kept)."""
    at, state, out = 0, START, []
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        role = turns[at].lower() if edit == "K" else "a" if state == USER else "u"
        out.append((None if edit == "I" else at + 1, None if edit == "K" else ROLE_NAMES[role]))
        at, state = at + (edit != "I"), AFTER[role]
    return out


WAY = ("enter", "leave", "cost", "audit")
WAYS = "array<struct<enter:int,leave:int,cost:long,audit:string>>"
REPAIRED = "array<struct<position:int,role:string>>"


def _with_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the ways through each block."""
    kind = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    audits = lru_cache(maxsize=50_000)(block_audits)
    for batch in batches:
        blocks = zip(*(batch.column(n).to_pylist() for n in ("turns", "part", "last")))
        ways = [[dict(zip(WAY, way)) for way in audits(turns, part == 0, last)] for turns, part, last in blocks]
        yield batch.append_column("ways", pa.array(ways, kind))


def _with_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add cost, audit and repaired order of each conversation; its blocks come in order."""
    kind = pa.list_(pa.struct([("position", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        costs, audits, orders = [], [], []
        for parts in batch.column("parts").to_pylist():
            cost, audit = join_blocks([[tuple(way[n] for n in WAY) for way in part["ways"]] for part in parts])
            costs.append(cost)
            audits.append(audit)
            order = repaired_order("".join(part["turns"] for part in parts), audit)
            orders.append([{"position": p, "role": r} for p, r in order])
        batch = batch.drop_columns("parts").append_column("cost", pa.array(costs, pa.int64()))
        yield batch.append_column("audit", pa.array(audits, pa.string())).append_column("repaired", pa.array(orders, kind))


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def checked_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their position from 1, first fault and adjacency.

    Turns are ordered by ``turn``, nulls first; equal numbers by role and text.  A null role
    or text is empty.  ``fault`` is blank (no text but white space), duplicate (role and text
    seen earlier), truncated (ends without . ! or ?) or null.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.sha2("text", 256))
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    told = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(*order)
    end = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    pair = F.concat(F.lag(_initial(F.col("role"))).over(told), _initial(F.col("role")))
    return rows.select(
        "*",
        F.row_number().over(told).alias("position"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(told))).alias("new_number"),
        F.when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
        .alias("fault"),
    ).drop("digest")


def audited_conversations(checked: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """One row per conversation of ``checked_turns``: fault counts, cost, audit and the repaired order.

    ``gaps`` counts the turn numbers missing between the least and the greatest.  ``audit``
    holds the edits in order: K(eep), R(erole), D(elete), I(nsert).  ``repaired`` lists the
    turns after repair: the old position (null: inserted, with empty text) and the new role
    (null: as it was).
    """
    initial = _initial(F.col("role"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    part = F.floor((F.col("position") - 1) / block)
    parts = checked.groupBy("conv_id", part.alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", code.alias("code")))), lambda t: t["code"]), "").alias("turns"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_if("new_number").alias("numbers"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in COUNTS[1:4]],
        F.count_if("illegal").alias("illegal"),
    )
    parts = parts.withColumn("last", F.col("part") == F.max("part").over(Window.partitionBy("conv_id")))
    parts = parts.mapInArrow(_with_ways, StructType([*parts.schema, StructField("ways", DataType.fromDDL(WAYS))]))
    listed = F.array_sort(F.collect_list(F.struct("part", "turns", "ways")))
    found = parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(name).alias(name) for name in COUNTS[1:]],
        listed.alias("parts"),
    )
    added = ("cost", LongType()), ("audit", StringType()), ("repaired", DataType.fromDDL(REPAIRED))
    return found.mapInArrow(_with_audits, StructType([*found.schema.fields[:-1], *[StructField(*f) for f in added]]))


def repaired_turns(checked: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), role, text."""
    places = audited.select("conv_id", F.posexplode("repaired").alias("place", "new"))
    places = places.select("conv_id", "place", F.col("new.position").alias("position"), F.col("new.role").alias("new_role"))
    old = checked.select("conv_id", "position", "role", "text")
    return places.join(old, ["conv_id", "position"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def repair_report(turns: DataFrame, conversations: DataFrame, *, block: int = BLOCK) -> DataFrame:
    """Faults, cheapest repair and its digest for every conv_id of ``conversations``.

    One row per distinct conv_id: the counts, cost, audit, and repaired_sha256 of the
    repaired ``role:text`` lines.  A conversation without turns has zeros, an empty audit
    and the digest of the empty string.
    """
    checked = checked_turns(turns)
    # Written once, as both the report and the repaired turns read it; it holds no text.
    audited = materialize(audited_conversations(checked, block=block))
    lines = repaired_turns(checked, audited).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat_ws(":", "role", "text").alias("line")))).alias("lines")
    )
    digest = F.sha2(F.coalesce(F.array_join(F.col("lines.line"), "\n"), F.lit("")), 256)
    report = conversations.select("conv_id").distinct().join(audited, "conv_id", "left").join(lines, "conv_id", "left")
    return report.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*COUNTS, "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        digest.alias("repaired_sha256"),
    )
