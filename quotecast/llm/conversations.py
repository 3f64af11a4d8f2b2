"""Repairing the structure of conversations at the least cost.

A repaired conversation is empty, or an optional system message followed by
one or more exchanges of user and assistant.  Messages are kept, given another
role, deleted or inserted.  Blank and repeated messages must go, and cut-off
ones cost extra to keep.

Each message is reduced to one symbol for its role and fault.  Going through a
run of equal symbols multiplies its transition, a small matrix over (min, +),
and powers of two of it are cached, so a run of any length takes a few steps.
From the costs behind each run the edits are then read off in order.

Messages are range-sorted, so a long conversation is spread over many tasks;
only its symbols come together, one letter per message like its audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import stored, text_of

WORD_CHARACTER = r"[^\x20\x09-\x0D]"
ENDS_A_SENTENCE = r"[.!?][\x20\x09-\x0D]*\z"

INSERT, REROLE, DELETE, KEEP_TRUNCATED = 3, 3, 4, 3

# Roles and faults of a message make one letter from "a" on: 4 x fault + role.
ROLES = "sua"  # any other role is number 3 and never fits
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)

# What a repaired conversation ends with so far: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)  # where an inserted or changed message leads
KEEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEVER = 1 << 60

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def times(m: Matrix, v: Vector) -> Vector:
    """The (min, +) product: the least cost from each state through ``m`` and then ``v``."""
    return tuple(min(min(a + b for a, b in zip(row, v)), NEVER) for row in m)


def edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """``(initial, cost, state after)`` of what can be done with a message, initials ascending."""
    fault, role = divmod(ord(symbol) - ord("a"), 4)
    found = [("D", DELETE, state)]
    if fault in (FINE, TRUNCATED):
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        after = KEEPS[ROLES[role]].get(state) if role < len(ROLES) else None
        if after is not None:
            found.append(("K", extra, after))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


def _with_inserts(cost: list[int]) -> Vector:
    """Least costs when messages may be inserted first; after three inserts the states repeat."""
    for _ in range(3):
        cost = [min(c, INSERT + cost[NEXT[state]]) for state, c in enumerate(cost)]
    return tuple(cost)


AT_END = _with_inserts([0 if state in COMPLETE else NEVER for state in range(4)])


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> Matrix:
    """The transition of ``2**k`` equal symbols."""
    if k:
        half = power(symbol, k - 1)
        columns = [times(half, column) for column in zip(*half)]
    else:
        columns = []
        for end in range(4):
            columns.append(_with_inserts([min([c for _, c, after in edits(symbol, state) if after == end], default=NEVER)
                                          for state in range(4)]))
    return tuple(zip(*columns))


def before_run(symbol: str, length: int, behind: Vector) -> Vector:
    """Least costs in front of a run from those behind it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            behind = times(power(symbol, k), behind)
    return behind


def inside_run(symbol: str, length: int, behind: Vector) -> Iterator[Vector]:
    """Least costs behind each message of a run, first to last."""
    if length == 1:
        yield behind
        return
    k = (length - 1).bit_length() - 1
    yield from inside_run(symbol, length - (1 << k), times(power(symbol, k), behind))
    yield from inside_run(symbol, 1 << k, behind)


@lru_cache(maxsize=4096)  # short conversations are much alike
def cheapest_repair(symbols: str) -> tuple[int, str, bytes]:
    """Cost, audit and plan of the cheapest repair; of equally cheap ones, the first audit in ASCII order.

    The audit has the initials of all edits.  The plan has four bytes per
    message: the role inserted before it, its own (``k`` for unchanged, ``-``
    for deleted) and up to two inserted behind the last one.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    behind = [AT_END]
    for symbol, length in reversed(runs):
        behind.append(before_run(symbol, length, behind[-1]))
    total = behind.pop()[NOTHING]
    state, audit, plan = NOTHING, [], bytearray()

    def insert() -> int:
        nonlocal state
        state = NEXT[state]
        audit.append("I")
        return ord("-sua"[state])

    for symbol, length in runs:
        for after in inside_run(symbol, length, behind.pop()):
            inserted = ord("-")
            left = times(power(symbol, 0), after)
            while True:
                choices = [(initial, to) for initial, cost, to in edits(symbol, state) if cost + after[to] == left[state]]
                if INSERT + left[NEXT[state]] != left[state] or choices and choices[0][0] < "I":
                    break
                inserted = insert()
            initial, state = choices[0]
            audit.append(initial)
            own = {"D": "-", "K": "k", "R": "-sua"[state]}[initial]
            plan += bytes((inserted, ord(own), ord("-"), ord("-")))
    for at in (-2, -1):
        if AT_END[state]:
            plan[at] = insert()
    return total, "".join(audit), bytes(plan)


_OF_ROLE = str.maketrans({chr(ord("a") + 4 * fault + role): (ROLES + "-")[role] for fault in range(4) for role in range(4)})


def _summary(symbols: str) -> dict:
    """Counts of faults and of neighbours whose roles do not follow each other, and the repair."""
    roles = symbols.translate(_OF_ROLE)
    faults = [sum(symbols.count(chr(ord("a") + 4 * fault + role)) for role in range(4)) for fault in range(4)]
    cost, audit, plan = cheapest_repair(symbols)
    return {"blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[TRUNCATED],
            "illegal": max(0, len(roles) - 1) - sum(map(roles.count, ("su", "ua", "au"))),
            "cost": cost, "audit": audit, "plan": plan}


def _repairs(symbols: Column) -> Column:
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")

    @F.arrow_udf(f"struct<{','.join(c + ':bigint' for c in counts)},audit:string,plan:binary>")
    def repair(texts: pa.Array) -> pa.Array:
        kind = pa.struct([*[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("plan", pa.binary())])
        return pa.array([_summary(t) for t in texts.to_pylist()], kind)

    return repair(symbols)


def in_order(messages: DataFrame) -> DataFrame:
    """The messages by conversation and turn, each with its ``place`` and the ``block`` of its task, stored.

    Null roles and texts become empty.

    Columns: ``conv_id, turn, role, text, block, place``.
    """
    rows = messages.select("conv_id", "turn", text_of("role").alias("role"), text_of("text").alias("text"),
                           F.monotonically_increasing_id().alias("tie"))
    keys = ("conv_id", "turn", "role", "text", "tie")  # the last one spreads repeated rows
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tie")
    return stored(rows.select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("place")))


def _symbols(ordered: DataFrame) -> DataFrame:
    """Each message's letter; a message is a duplicate of an earlier one with the same role and text."""
    text, initial = F.col("text"), F.left("role", F.lit(1))
    role = F.when(initial == "", len(ROLES)).otherwise((F.instr(F.lit(ROLES), initial) + 3) % 4)
    rows = ordered.select("conv_id", "block", "place", role.alias("role_no"), (~text.rlike(WORD_CHARACTER)).alias("blank"),
                          (~text.rlike(ENDS_A_SENTENCE)).alias("truncated"),
                          F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)).alias("content"))
    first = rows.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(F.col("truncated"), TRUNCATED).otherwise(FINE))
    return rows.join(first, "place", "left").select(
        "conv_id", "block", "place", F.char(ord("a") + 4 * fault + F.col("role_no")).alias("symbol"))


def repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`in_order`: its faults and its cheapest repair, stored.

    ``gaps`` counts missing turn numbers between the first and the last one.
    The first fault of a message counts: blank, duplicate, truncated.

    Columns: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, plan, blocks``.
    """
    turns = (ordered.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
             .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    blocks = _symbols(ordered).groupBy("conv_id", "block").agg(
        F.expr("listagg(symbol) WITHIN GROUP (ORDER BY place)").alias("symbols"), F.min("place").alias("place"))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "place", "symbols"))).alias("blocks"))
    found = whole.select("conv_id", F.transform("blocks", lambda b: F.struct(b["block"], b["place"], F.length(b["symbols"]).alias("n"))).alias("blocks"),
                         _repairs(F.array_join("blocks.symbols", "")).alias("r"))
    found = found.withColumnRenamed("conv_id", "of")
    return stored(found.join(turns, F.col("of").eqNullSafe(F.col("conv_id"))).select("conv_id", "gaps", "r.*", "blocks"))


def repaired_messages(ordered: DataFrame, repaired: DataFrame) -> DataFrame:
    """The messages that the repairs leave or insert; ``place`` and ``part`` give their order.

    Inserted messages have an empty text.

    Columns: ``conv_id, place, part, role, text``.
    """
    # Each block of a conversation takes its own stretch of the plan.
    before = F.aggregate(F.slice("blocks", 1, F.col("at")), F.lit(0), lambda n, b: n + b["n"])
    plans = repaired.select(F.col("conv_id").alias("of"), "plan", "blocks", F.posexplode("blocks").alias("at", "b")).select(
        "of", F.col("b.block").alias("in_block"), F.col("b.place").alias("start"),
        F.substring("plan", 4 * before + 1, 4 * F.col("b.n")).alias("plan"))
    rows = ordered.join(plans, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in_block")))
    own = F.substring("plan", (4 * (F.col("place") - F.col("start")) + 1).cast("int"), F.lit(4)).cast("string")
    rows = rows.select("conv_id", "place", "role", "text", F.posexplode(F.split(own, "")).alias("part", "to")).where("to != '-'")
    role = F.when(F.col("to") == "k", F.col("role")).when(F.col("to") == "u", "user").otherwise("assistant")
    return rows.select("conv_id", "place", "part", role.alias("role"), F.when(F.col("part") == 1, F.col("text")).otherwise("").alias("text"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    A digest needs its lines in order, so one task reads a conversation, but line by line.

    Columns: ``conv_id, sha256``.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        now, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv_id != now:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())],
                                             ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    line = F.concat("role", F.lit(":"), "text")
    return (messages.withColumn("line", line).repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
            .select(F.col("conv_id").cast("bigint"), "line").mapInArrow(digests, "conv_id bigint, sha256 string"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of every conversation of ``conv_id, turn, role, text``.

    Messages go by turn, missing turns first, then by role and text.  A null
    text is blank; a null or empty role is none of the three.  A null
    ``conv_id`` is a conversation of its own.  Repeated rows are duplicates.
    An empty table gives no rows, and other columns are ignored.

    Columns: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    """
    ordered = in_order(messages)
    found = repairs(ordered)
    digests = conversation_digests(repaired_messages(ordered, found)).withColumnRenamed("conv_id", "of")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", nothing).alias("repaired_sha256"))
