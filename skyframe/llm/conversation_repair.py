"""Repairing the turn structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in
turn.  Turns may be kept, given another role, deleted, or inserted.  The least
cost of mending the rest of a conversation depends on what the turn before was:
a vector of four costs.  Less its minimum, such a vector takes only a few
dozen values, so what any block of turns does to each of them is worked out
beforehand (the method of Four Russians), and a conversation is priced with one
lookup per block, from its end to its beginning.  The edits are then read off
in the other direction, expanding the blocks one after the other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.llm.text import stripped
from skyframe.session import ship_package, work_dir
from skyframe.sources.store import write_and_read

#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: What came before: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = np.array([USER, USER, ASSISTANT, USER])

#: Turns per block.
BLOCK = 4

# Symbols: 2 * role + truncated for roles that begin with s, u, a or another letter; then two more.
_MUST_GO, _NO_TURN = 8, 9
_SYMBOLS = 10


def _keeps(state: int, symbol: int) -> bool:
    """Whether a turn's own role may follow ``state``."""
    role = symbol // 2
    return role == 0 and state == NOTHING or role in (1, 2) and _FOLLOWS[state] == (USER, ASSISTANT)[role - 1]


def _with_inserts(costs: np.ndarray) -> np.ndarray:
    for _ in range(2):
        costs = np.minimum(costs, INSERT + costs[_FOLLOWS])
    return costs


def _edits(state: int, symbol: int, after: np.ndarray) -> dict[str, tuple[float, int]]:
    """What each edit of a turn costs, with all that follows it, and the state it leads to."""
    edits = {"D": (DELETE + after[state], state)}
    if symbol != _MUST_GO:
        extra = TRUNCATED * (symbol % 2)
        if _keeps(state, symbol):
            role = symbol // 2 + 1
            edits["K"] = (extra + after[role], role)
        edits["R"] = (extra + REROLE + after[_FOLLOWS[state]], int(_FOLLOWS[state]))
    return edits


@dataclass(frozen=True)
class _Tables:
    """Everything that can happen, by number of the normalised cost vector behind a turn or block."""

    vectors: np.ndarray
    turns: np.ndarray  # [vector, symbol]: the vector before the turn
    turn_costs: np.ndarray
    blocks: np.ndarray  # [vector, block]: the vector before the block
    block_costs: np.ndarray
    inserts: np.ndarray  # [vector, symbol, state]: turns to insert, then the edit and the state after it
    letters: np.ndarray
    states: np.ndarray


@cache
def _tables() -> _Tables:
    end = _with_inserts(np.array([0, np.inf, np.inf, 0]))
    vectors, numbers = [end], {tuple(end): 0}
    moves, costs, actions = [], [], []
    for after in vectors:  # grows until no new vector turns up
        for symbol in range(_SYMBOLS):
            if symbol == _NO_TURN:
                before = after
                actions += [(0, "", state) for state in range(4)]
            else:
                edits = [_edits(state, symbol, after) for state in range(4)]
                before = _with_inserts(np.array([min(cost for cost, _ in e.values()) for e in edits]))
                actions += [_first_edit(state, before, edits) for state in range(4)]
            least = before.min()
            key = tuple(before - least)
            if key not in numbers:
                numbers[key] = len(vectors)
                vectors.append(before - least)
            moves.append(numbers[key])
            costs.append(least)
    turns, turn_costs = (np.array(x).reshape(-1, _SYMBOLS).astype(np.int64) for x in (moves, costs))
    blocks, block_costs = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), np.int64)
    for _ in range(BLOCK):  # each round puts one more turn in front
        block_costs = (block_costs[:, None, :] + turn_costs[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = turns[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    inserts, letters, states = (np.array(x).reshape(-1, _SYMBOLS, 4) for x in zip(*actions))
    return _Tables(np.array(vectors), turns, turn_costs, blocks, block_costs, inserts, letters, states)


def _first_edit(state: int, before: np.ndarray, edits: list[dict]) -> tuple[int, str, int]:
    """The first of the cheapest edits in the order D, I, K, R, with the inserts that come before it."""
    inserted = 0
    while True:
        cheapest = {letter: to for letter, (cost, to) in edits[state].items() if cost == before[state]}
        if INSERT + before[_FOLLOWS[state]] == before[state] and "D" not in cheapest:
            inserted, state = inserted + 1, int(_FOLLOWS[state])
            continue
        letter = min(cheapest)
        return inserted, letter, cheapest[letter]


def plan_edits(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest edits of many conversations, one per row of ``symbols``, filled up in front with ``_NO_TURN``.

    Returns each conversation's cost; per turn the number of turns inserted
    before it, its edit and the state after it; and the turns inserted at the end.
    """
    t = _tables()
    places = _SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    blocks = symbols.reshape(len(symbols), -1, BLOCK) @ places
    behind = np.zeros(blocks.shape, dtype=np.int64)
    vector, cost = np.zeros((2, len(symbols)), dtype=np.int64)
    for i in range(blocks.shape[1] - 1, -1, -1):
        behind[:, i] = vector
        cost += t.block_costs[vector, blocks[:, i]]
        vector = t.blocks[vector, blocks[:, i]]
    cost += t.vectors[vector, NOTHING].astype(np.int64)
    inserts, states = np.zeros((2, *symbols.shape), dtype=np.int8)
    letters = np.zeros(symbols.shape, dtype="U1")
    state = np.full(len(symbols), NOTHING)
    for i in range(blocks.shape[1]):
        own = symbols[:, i * BLOCK : (i + 1) * BLOCK]
        after = [behind[:, i]]  # the vector behind each turn of the block, last turn first
        for j in range(BLOCK - 1, 0, -1):
            after.append(t.turns[after[-1], own[:, j]])
        for j in range(BLOCK):
            at = after[BLOCK - 1 - j], own[:, j], state
            inserts[:, i * BLOCK + j], letters[:, i * BLOCK + j], state = t.inserts[at], t.letters[at], t.states[at]
            states[:, i * BLOCK + j] = state
    return cost, inserts, letters, states, np.array([0, 2, 1, 0])[state]


def _planned(codes: list[np.ndarray], rows: list[np.ndarray]):
    """Per conversation: cost, audit and, for every turn left or inserted, its row, place, edit and new role."""
    results = [None] * len(codes)
    sizes = np.array([-(-len(c) // BLOCK) for c in codes])
    # Conversations of similar length go together, so that little is filled up.
    for size in np.unique(np.ceil(np.log2(sizes))):
        members = np.flatnonzero(np.ceil(np.log2(sizes)) == size)
        width = sizes[members].max() * BLOCK
        symbols = np.full((len(members), width), _NO_TURN)
        for line, m in zip(symbols, members):
            line[width - len(codes[m]) :] = codes[m]
        cost, inserts, letters, states, at_end = plan_edits(symbols)
        for i, m in enumerate(members):
            own = slice(width - len(codes[m]), width)
            turns, audit, state = [], [], NOTHING
            for row, n, letter, after in zip(rows[m].tolist(), inserts[i, own].tolist(), letters[i, own].tolist(), states[i, own].tolist()):
                for place in range(n):
                    state = int(_FOLLOWS[state])
                    turns.append((row, place, "I", state))
                turns.append((row, 2, letter, after if letter == "R" else None))
                audit.append("I" * n + letter)
                state = after
            for place in range(int(at_end[i])):
                state = int(_FOLLOWS[state])
                turns.append((row, 3 + place, "I", state))
            names = {None: None, USER: "user", ASSISTANT: "assistant"}
            turns = [{"row": r, "place": p, "edit": e, "new_role": names[s]} for r, p, e, s in turns]
            results[m] = int(cost[i]), "".join(audit) + "I" * int(at_end[i]), turns
    return results


def examined_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, a ``row`` number that rises within each conversation, and ``fault``.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role or text reads as
    one space.  The fault is ``blank``, ``duplicate`` (same role and text as an
    earlier turn), ``truncated`` (does not end in . ! or ?) or null.
    """
    blank = F.lit(" ")
    read = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    # A global sort deals even a huge conversation to several tasks; row numbers rise in its order.
    ordered = read.orderBy("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id())
    ordered = write_and_read(ordered, work_dir(turns.sparkSession, "ordered_turns"))
    first = F.min("row").over(Window.partitionBy("conv_id", "role", "text"))
    body = stripped(F.col("text"))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("row") != first, "duplicate")
        .when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return ordered.withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An audit of every conversation, and its turns after the cheapest repair.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Blank and duplicate turns must be
    deleted; keeping a truncated one costs extra.  Of equally cheap repairs the
    one whose ``audit`` sorts first is taken: the initials of its edits in order
    (Delete, Insert, Keep, Rerole).

    The audit has ``gaps`` (missing turn numbers), the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``.  The second table has ``conv_id``, ``row`` and
    ``place`` (to sort by), ``edit``, ``role`` and ``text`` of the turns that are left; inserted ones
    have an empty text.  Repeated rows are duplicates, other columns are
    ignored, a null ``conv_id`` is a conversation of its own, and an empty table gives
    two empty ones.  Of a very long conversation, one task holds the row numbers and faults,
    never the texts.
    """
    ship_package(turns.sparkSession)
    examined = examined_turns(turns)
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    code = (role * 4 + F.when(F.col("fault") == "truncated", 1).when(F.col("fault").isNotNull(), 2).otherwise(0)).cast("int")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    grouped = examined.groupBy("conv_id").agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == kind, F.lit(False))).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("row", code.alias("code")))).alias("turns"),
    )
    edit = "struct<row: long, place: int, edit: string, new_role: string>"
    fields = f"conv_id {examined.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long"

    def plan(batches):
        schema = None
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch["turns"].flatten()
            cuts = np.cumsum(batch["turns"].value_lengths().to_numpy())[:-1]
            code, row = (np.split(flat.field(name).to_numpy(), cuts) for name in ("code", "row"))
            symbols = [np.where(c % 4 == 2, _MUST_GO, c // 4 * 2 + c % 4) for c in code]
            legal = [np.isin(4 * (c[:-1] // 4) + c[1:] // 4, (1, 6, 9)) for c in code]  # su, ua, au
            cost, audit, edits = zip(*_planned(symbols, row))
            schema = pa.struct([("row", pa.int64()), ("place", pa.int32()), ("edit", pa.string()), ("new_role", pa.string())])
            columns = {name: batch[name] for name in batch.schema.names if name != "turns"}
            columns |= {"illegal": pa.array([int((~ok).sum()) for ok in legal], pa.int64()), "cost": pa.array(cost, pa.int64())}
            columns |= {"audit": pa.array(audit), "edits": pa.array(edits, pa.list_(schema))}
            yield pa.record_batch(columns)

    planned = write_and_read(
        grouped.mapInArrow(plan, f"{fields}, illegal long, cost long, audit string, edits array<{edit}>"),
        work_dir(turns.sparkSession, "conversation_edits"),
    )
    edits = planned.select(F.inline("edits")).filter("edit != 'D'")
    inserted = F.col("edit") == "I"
    repaired = edits.join(examined.select("conv_id", "row", "role", "text"), "row").select(
        "conv_id",
        "row",
        "place",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    return planned.drop("edits"), repaired


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of each ``conv_id`` of ``conversations``, with a digest of the repaired conversation.

    ``repaired_sha256`` covers ``role:text`` of the turns that are left, one per line.  A
    conversation without turns has counts of 0, an empty audit and the digest of nothing.
    """
    audits, repaired = repair_conversations(turns)
    line = F.concat_ws(":", "role", "text")
    lines = repaired.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("row", "place", line.alias("line")))).alias("lines"))
    text = F.coalesce(F.array_join("lines.line", "\n"), F.lit(""))
    digests = lines.select(F.col("conv_id").alias("_repaired"), F.sha2(text, 256).alias("sha"))
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (
        ids.join(audits, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
        .join(digests, F.col("_id").eqNullSafe(F.col("_repaired")), "left")
        .select(
            F.col("_id").alias("conv_id"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
