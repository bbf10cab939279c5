"""Repair of conversations: the cheapest edits that make roles take turns.

A training conversation is an optional system turn followed by pairs of a user
and an assistant turn, or nothing.  Turns can be kept, given another role,
deleted or inserted, each at a cost.  The cheapest edits are found with block
tables: a turn is one of a few symbols, and the costs of repairing the rest of
a conversation, less their minimum, take few different values.  What a block of
symbols does to them is computed once and looked up; edits are traced from the
front with the costs inside a block, again once for each kind of block.

Texts are never gathered by conversation to find the edits: a conversation
travels as a string with one character a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3

#: How far a conversation has come: nothing yet, or after a turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow; a system turn can only open a conversation.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: What is left to pay when the turns are over: an open conversation needs one or two turns inserted.
AT_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])

#: A symbol is a fault and the first letter of a role, "x" for other roles; one more fills up the last block.
LETTERS, FAULTS = "suax", ("none", "truncated", "blank", "duplicate")
FILLER = len(LETTERS) * len(FAULTS)
SYMBOLS = FILLER + 1
BLOCK = 3
#: A turn's symbol as a character, so that a conversation is a string.
FIRST_CHARACTER = ord("A")
#: At most 2 ** PART_BITS turns are gathered before they become a string.
PART_BITS = 12


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn; nothing is done with the filler."""
    if symbol == FILLER:
        return [("", 0, state)]
    fault, letter = FAULTS[symbol // len(LETTERS)], LETTERS[symbol % len(LETTERS)]
    moves = [(DELETE, DELETE_COST, state)]
    if fault in ("none", "truncated"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        moves.append((REROLE, REROLE_COST + extra, int(NEXT[state])))
        if (letter == "s" and state == START) or letter == " sua"[NEXT[state]]:
            moves.append((KEEP, KEEP_COST + extra, 1 + LETTERS.index(letter)))
    return moves


MOVES = [[_moves(symbol, state) for state in range(4)] for symbol in range(SYMBOLS)]


def _costs_before(symbol: int, after: np.ndarray) -> np.ndarray:
    """The least cost from each state before a turn, given those after it."""
    costs = np.array([min(cost + after[to] for _, cost, to in MOVES[symbol][state]) for state in range(4)])
    for _ in range(2):  # a third insertion would lead back to a state already seen
        costs = np.minimum(costs, INSERT_COST + costs[NEXT])
    return costs


class BlockTables(NamedTuple):
    """Costs by state, less their minimum, are numbered from 0, the costs at the end.

    By the number after a block and by the block: the number before it, and
    the minimum that the block adds.
    """

    costs: list[np.ndarray]
    before: np.ndarray
    added: np.ndarray


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    costs, numbers = [AT_END], {tuple(AT_END): 0}
    before, added = [], []
    for after in costs:  # grows until no symbol leads to new costs
        found = [_costs_before(symbol, after) for symbol in range(SYMBOLS)]
        for row in found:
            if numbers.setdefault(tuple(row - row.min()), len(costs)) == len(costs):
                costs.append(row - row.min())
        before.append([numbers[tuple(row - row.min())] for row in found])
        added.append([row.min() for row in found])
    one, one_added = np.array(before), np.array(added)
    before, added = one, one_added
    for _ in range(BLOCK - 1):  # put one more symbol in front; the first symbol counts most in a block's number
        added = (added[:, None, :] + one_added[before].transpose(0, 2, 1)).reshape(len(costs), -1)
        before = one[before].transpose(0, 2, 1).reshape(len(costs), -1)
    return BlockTables(costs, before, added)


@lru_cache(maxsize=None)  # as many entries as there are costs, blocks and states
def _block_steps(after: int, block: int, state: int) -> tuple[tuple[str, ...], int]:
    """What is done at each turn of a block, and the state that it leads to.

    A step is an edit and the role's letter that it gives, "-" if deleted.  Of
    equally cheap edits the first in the alphabet is taken.
    """
    symbols = [block // SYMBOLS**i % SYMBOLS for i in reversed(range(BLOCK))]
    costs = [block_tables().costs[after]]
    for symbol in reversed(symbols):
        costs.insert(0, _costs_before(symbol, costs[0]))
    steps = []
    for symbol, here, then in zip(symbols, costs, costs[1:]):
        step, edit = "", INSERT
        while edit == INSERT:
            cheapest = [move for move in MOVES[symbol][state] if move[1] + then[move[2]] == here[state]]
            if symbol != FILLER and INSERT_COST + here[NEXT[state]] == here[state]:
                cheapest.append((INSERT, INSERT_COST, int(NEXT[state])))
            edit, _, state = min(cheapest)
            step += edit and edit + ("-" if edit == DELETE else LETTERS[state - 1])
        steps.append(step)
    return tuple(steps), state


def cheapest_steps(symbols: np.ndarray) -> tuple[int, list[str]]:
    """The cost of repairing a conversation, and the steps taken at each of its turns."""
    tables = block_tables()
    filled = np.full(-(-len(symbols) // BLOCK) * BLOCK, FILLER)
    filled[: len(symbols)] = symbols
    blocks = (filled.reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    after, cost = [0], 0
    for block in reversed(blocks):
        cost += int(tables.added[after[-1], block])
        after.append(int(tables.before[after[-1], block]))
    cost += int(tables.costs[after.pop()][START])
    steps, state = [], START
    for block in blocks:
        some, state = _block_steps(after.pop(), block, state)
        steps.extend(some)
    steps = steps[: len(symbols)]
    while AT_END[state] and steps:
        state = int(NEXT[state])
        steps[-1] += INSERT + LETTERS[state - 1]
    return cost, steps


REPAIR = "cost long, illegal long, truncated long, blank long, duplicate long, edits string, steps array<string>"


def _repair(parts: pd.Series) -> pd.DataFrame:
    """Repairs conversations given as strings in parts; ``steps`` has one string a part, its turns' steps comma-joined."""
    rows = []
    for strings in parts:
        symbols = np.frombuffer("".join(strings).encode(), dtype=np.uint8).astype(np.int64) - FIRST_CHARACTER
        cost, steps = cheapest_steps(symbols)
        letters = symbols % len(LETTERS)
        pairs = letters[:-1] * len(LETTERS) + letters[1:]
        legal = [LETTERS.index(a) * len(LETTERS) + LETTERS.index(b) for a, b in ("su", "ua", "au")]
        faults = np.bincount(symbols // len(LETTERS), minlength=len(FAULTS))
        ends = np.cumsum([len(s) for s in strings])
        rows.append((
            cost, int((~np.isin(pairs, legal)).sum()), *faults[1:].tolist(), "".join(steps)[::2],
            [",".join(steps[end - len(s) : end]) for s, end in zip(strings, ends)],
        ))
    return pd.DataFrame(rows, columns=["cost", "illegal", *FAULTS[1:], "edits", "steps"])


def _symbols(turns: DataFrame) -> DataFrame:
    """(conversation, at, symbol) of turns in order; the first of equal turns is no duplicate."""
    text, letter = F.col("text"), F.substring("role", 1, 1)
    blank = ~text.rlike(r"[^ \x09-\x0D]")
    judged = turns.select(
        "conversation", "at", "role", F.md5(text).alias("key"), blank.alias("blank"),
        (~text.rlike(r"[.!?][ \x09-\x0D]*+\z")).alias("truncated"),
        F.coalesce(*[F.when(letter == c, i) for i, c in enumerate(LETTERS[:-1])], F.lit(3)).alias("letter"),
    )
    firsts = judged.groupBy("conversation", "role", "key").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).when(F.col("truncated"), 1).otherwise(0)
    symbol = F.char(fault * len(LETTERS) + F.col("letter") + FIRST_CHARACTER)
    return judged.join(firsts, "at", "left").select("conversation", "at", symbol.alias("symbol"))


def _in_order(entries: str, value: str) -> Column:
    """Gathers ``value`` ordered by ``entries``."""
    return F.transform(F.sort_array(F.collect_list(F.struct(entries, value))), lambda e: e[value])


class RepairedConversations(NamedTuple):
    #: conversation, cost, illegal, truncated, blank, duplicate (turns with that fault), edits (one letter each).
    summary: DataFrame
    #: conversation, at, step (the order of turns), edit, role, text: one row per edit, deleted turns included.
    turns: DataFrame


def repair_conversations(
    rows: DataFrame, order_by: list[Column], id_col: str = "conv_id", role_col: str = "role", text_col: str = "text"
) -> RepairedConversations:
    """Repairs every conversation of ``rows`` at the least cost, its turns taken in the order of ``order_by``.

    Roles go by their first letter.  A turn without text (blank) or with role
    and text of an earlier one (duplicate) must be deleted; one whose text does
    not end in ".", "!" or "?" (truncated) costs extra unless it is deleted.
    Of equally cheap repairs that with the alphabetically first edits is made.
    A null role or text counts as empty, null ids are one conversation, other
    columns are ignored, and an empty table has no conversations.
    """
    named = rows.select(
        F.col(id_col).alias("conversation"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"), *[c.alias(f"order{i}") for i, c in enumerate(order_by)],
    )
    keys = [F.col(f"order{i}").asc_nulls_first() for i in range(len(order_by))]
    # Sorted over all tasks: a long conversation spans several, and its turns get consecutive numbers in each.
    turns = stored(
        named.orderBy(F.col("conversation").asc_nulls_first(), *keys)
        .select("conversation", "role", "text", F.monotonically_increasing_id().alias("at")),
        "conversation-turns",
    )
    parts = _symbols(turns).groupBy("conversation", F.shiftright("at", PART_BITS).alias("part")).agg(
        F.min("at").alias("first"), F.array_join(_in_order("at", "symbol"), "").alias("symbols")
    )
    found = stored(
        parts.groupBy("conversation")
        .agg(_in_order("first", "symbols").alias("parts"), F.sort_array(F.collect_list("first")).alias("firsts"))
        .select("conversation", "firsts", F.pandas_udf(_repair, REPAIR)("parts").alias("found")).select("conversation", "firsts", "found.*"),
        "conversation-edits",
    )
    by_part = found.select(F.inline(F.arrays_zip("firsts", "steps")))
    by_turn = by_part.select("firsts", F.posexplode(F.split("steps", ",")).alias("nth", "steps")).select(
        (F.col("firsts") + F.col("nth")).alias("at"),
        F.posexplode(F.regexp_extract_all("steps", F.lit("(..)"))).alias("step", "done"),
    )
    edit, letter = F.substring("done", 1, 1), F.substring("done", 2, 1)
    new_role = F.when(letter == "u", "user").otherwise("assistant")
    edited = turns.join(by_turn, "at").select(
        "conversation", "at", "step", edit.alias("edit"),
        F.when(edit.isin(KEEP, DELETE), F.col("role")).otherwise(new_role).alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"),
    )
    return RepairedConversations(found.drop("firsts", "steps"), edited)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's ``role:text`` lines, which arrive in order; holds one batch at a time."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch["id"], batch["line"]):
            if digest is None or conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
                digest.update(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["id", "repaired_sha256"], dtype=object)
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["id", "repaired_sha256"], dtype=object)


def conversation_report(rows: DataFrame, conversations: DataFrame, order_by: list[Column]) -> DataFrame:
    """Per ``conv_id`` of ``conversations``: faults of its ``rows``, the cost and edits of the repair, and its result's hash.

    ``gaps`` counts missing turn numbers.  A conversation without rows has no
    faults, no edits and the hash of an empty string.
    """
    repaired = repair_conversations(rows, order_by)
    kept = repaired.turns.where(F.col("edit") != DELETE).select(
        F.to_json(F.struct("conversation")).alias("id"), "at", "step", F.concat_ws(":", "role", "text").alias("line")
    )
    hashes = kept.repartition("id").sortWithinPartitions("id", "at", "step").select("id", "line").mapInPandas(
        _digests, "id string, repaired_sha256 string"
    )
    numbered = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")
    )
    key = F.to_json(F.struct(F.col("conv_id").alias("conversation")))
    parts = [
        conversations.select(key.alias("id"), "conv_id").distinct(),
        numbered.select(key.alias("id"), "gaps"),
        repaired.summary.select(F.to_json(F.struct("conversation")).alias("id"), "*").drop("conversation"),
        hashes,
    ]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part, allowMissingColumns=True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return together.groupBy("id").agg(
        F.max("conv_id").alias("conv_id"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce(F.max("edits"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    ).drop("id")
