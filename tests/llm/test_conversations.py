"""Conversation repair against a search through all edits, message by message."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from random import Random

import pytest

from quotecast.llm import conversations
from quotecast.llm.conversations import repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def faults(rows: list[tuple]) -> list[str]:
    """The first fault of each ``(role, text)``."""
    out, seen = [], set()
    for role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple]) -> tuple:
    """``(cost, audit, repaired rows)`` of the cheapest edits, the least audit among equals."""
    found = faults(rows)

    @lru_cache(None)
    def best(at: int, last: str, inserts: int) -> tuple:
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        long = {"u": "user", "a": "assistant"}[NEXT[last]]

        def add(initial, cost, state, step, rest_inserts, *row):
            rest = best(at + step, state, rest_inserts)
            options.append((cost + rest[0], initial + rest[1], row + rest[2]))

        if inserts < 3:
            add("I", 3, NEXT[last], 0, inserts + 1, (long, ""))
        if at < len(rows):
            role, text = rows[at]
            add("D", 4, last, 1, 0)
            if found[at] in ("", "truncated"):
                extra = 3 if found[at] else 0
                if role[:1] == NEXT[last] or role[:1] == "s" and last == "":
                    add("K", extra, role[0], 1, 0, (role, text))
                add("R", 3 + extra, NEXT[last], 1, 0, (long, text))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))

    for at in range(len(rows), 0, -50):  # from the end, so that recursion stays shallow
        for last in NEXT:
            best(at, last, 0)
    return best(0, "", 0)


def expected(rows: list[tuple]) -> tuple:
    """What the operator returns for ``(turn, role, text)`` rows, but for the id."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    said, turns = [r[1:] for r in rows], {r[0] for r in rows} - {None}
    kinds, pairs = faults(said), [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
    cost, audit, left = cheapest(said)
    text = "\n".join(f"{r}:{x}" for r, x in left)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(kinds.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def grouped(rows: list[tuple]) -> dict:
    out = {}
    for conv_id, *row in rows:
        out.setdefault(conv_id, []).append(tuple(row[:3]))
    return {i: expected(r) for i, r in out.items()}


def test_random_conversations(spark):
    """Invented turns with every role and fault, few enough texts that they repeat."""
    pick = Random(5)
    rows = [(i, pick.choice([None, *range(9)]), pick.choice(["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]),
             pick.choice(["Yes.", "No!", "Why?\n", "cut off", " ", None, *(f"Text {n}." for n in range(9))]), "extra")
            for i in range(400) for _ in range(pick.randrange(1, 10))]
    rows += [(None, 1, "user", "No id.", None)] * 3
    got = repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")).collect()
    want = grouped(rows)
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_given_conversations(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/conversations.parquet")
    want = grouped([tuple(r) for r in messages.select("conv_id", "turn", "role", "text").collect()])
    assert {r[0]: tuple(r)[1:] for r in repair_conversations(messages).collect()} == want
    assert repair_conversations(messages.limit(0)).count() == 0


@pytest.mark.parametrize("roles", ["u" * 1000, "a" * 777, "s" * 130 + "u" * 5, "ua" * 300 + "uu"])
def test_long_runs_cost_what_single_steps_do(roles):
    symbols = "".join("abc"["sua".index(r)] for r in roles)
    behind = conversations.AT_END
    for symbol in reversed(symbols):
        behind = conversations.times(conversations.power(symbol, 0), behind)
    cost, audit, plan = conversations.cheapest_repair(symbols)
    assert cost == behind[0] == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R"))
    assert len(plan) == 4 * len(roles) and len(re.sub("I", "", audit)) == len(roles)


def test_one_conversation_over_many_tasks(spark):
    """A made-up conversation that holds nearly all rows, among short ones."""
    rows = [(1, n, "user" if n % 3 else "assistant", f"Line {n % 170}.") for n in range(200)]
    rows += [(i, 0, "user", "Short.") for i in range(2, 20)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = conversations.in_order(messages)
        assert ordered.where("conv_id = 1").select("block").distinct().count() > 4
        got = {r[0]: tuple(r)[1:] for r in repair_conversations(messages).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == grouped(rows)
