"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np

from skyframe.llm import conversation_repair as repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Least cost, first audit and remaining turns, from every sensible sequence of edits of ``(role, text, fault)``."""
    open_ends = {("", 0, "", ())}

    def with_inserts(ends):
        for _ in range(2):
            ends = ends | {(NEXT[q], c + 5, a + "I", o + ((NAMES[NEXT[q]], ""),)) for q, c, a, o in ends}
        return ends

    for role, text, fault in turns:
        after = set()
        for state, cost, audit, out in with_inserts(open_ends):
            after.add((state, cost + 2, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 5 * (fault == "truncated")
            if role[:1] == "s" and state == "" or role[:1] == NEXT[state]:
                after.add((role[:1], cost, audit + "K", out + ((role, text),)))
            after.add((NEXT[state], cost + 1, audit + "R", out + ((NAMES[NEXT[state]], text),)))
        least = min(end[1] for end in after)
        open_ends = {end for end in after if end[1] <= least + 10}
    return min((c, a, o) for q, c, a, o in with_inserts(open_ends) if q in ("", "a"))


def judged(turns):
    """The row that a conversation of ``(turn, role, text)`` should give."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, left = cheapest([(r, x, f) for (_, r, x), f in zip(turns, faults)])
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in left).encode()).hexdigest()
    return (gaps, *[faults.count(k) for k in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def test_repairs_are_the_cheapest(spark):
    # Made-up chat turns, most of them damaged.
    rng = random.Random(5)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Hi.", "So?", "Cut off", "", None, " \n", "Ja! "]
    conversations = {None: [(0, "user", "No id.")], 1: [(None, None, None)] * 3}
    for i in range(2, 150):
        conversations[i] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) ) for _ in range(rng.randint(1, 9))]
    rows = [(i, *turn, "x") for i, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost string")
    ids = table.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {r[0]: tuple(r)[1:] for r in repair.conversation_audits(table, ids).collect()}
    expected = {i: judged(turns) for i, turns in conversations.items()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == expected
    assert repair.conversation_audits(table.filter("false"), ids.filter("false")).count() == 0


def test_long_conversations_cost_what_single_steps_cost():
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 9, (3, 4000))
    tables = repair._tables()
    for line, cost in zip(symbols, repair.plan_edits(symbols)[0]):
        vector, total = 0, 0
        for symbol in line[::-1]:
            total += tables.turn_costs[vector, symbol]
            vector = tables.turns[vector, symbol]
        assert cost == total + tables.vectors[vector, repair.NOTHING]
