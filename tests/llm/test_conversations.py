"""Conversation repair against a search over all edits."""

import heapq
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from flowsieve.llm.conversations import FAULTS, LETTERS, cheapest_steps, conversation_report, repair_conversations


def searched(turns):
    """The cheapest edits, alphabetically first, by uniform-cost search; a turn is (letter, fault)."""
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if (at, roles) in seen:
            continue
        seen.add((at, roles))
        options = [("I", 3, at, roles + role) for role in "ua"]
        if at < len(turns):
            letter, fault = turns[at]
            extra = 3 * (fault == "truncated")
            options.append(("D", 4, at + 1, roles))
            if fault in ("none", "truncated"):
                options += [("R", 3 + extra, at + 1, roles + role) for role in "ua"]
                options.append(("K", extra, at + 1, roles + letter))
        for edit, more, then, grown in options:
            if re.fullmatch("s?(ua)*u?", grown):
                heapq.heappush(queue, (cost + more, edits + edit, then, grown))


def symbol(letter, fault):
    return FAULTS.index(fault) * len(LETTERS) + LETTERS.index(letter)


def test_steps_are_the_cheapest_and_first():
    rng = random.Random(2)
    kinds = list(itertools.product(LETTERS, FAULTS))
    cases = [[], *[[k] for k in kinds], *itertools.product(kinds[::3], repeat=2)]
    cases += [[(rng.choice("suuuaaax"), rng.choice(FAULTS[:1] * 4 + FAULTS)) for _ in range(rng.randint(3, 9))] for _ in range(300)]
    for turns in cases:
        cost, steps = cheapest_steps(np.array([symbol(*t) for t in turns], dtype=np.int64))
        done = "".join(steps)
        assert (cost, done[::2], done[1::2].replace("-", "")) == searched(list(turns))


SCHEMA = "conv_id long, turn long, role string, text string, part string, symbols int"


def test_turns_are_repaired(spark):
    # Made-up turns for the test.
    rows = [
        (1, 2, "assistant", "Hello."), (1, 1, "user", "Hi!"), (1, 4, "user", "Bye."),
        (2, 0, "user", "Same."), (2, 1, "user", "Same."), (2, 2, "assistant", "Well then. "), (2, 3, None, None),
        (3, None, "system", "Be kind."), (None, 5, "assistant", "cut off"), (None, 5, "assistant", "Whole."),
    ]
    table = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    found = repair_conversations(table, [F.col("turn"), F.col("text")])
    turns = {}
    for r in found.turns.orderBy("at", "step").collect():
        turns.setdefault(r.conversation, []).append((r.edit, r.role, r.text))
    assert turns == {
        1: [("K", "user", "Hi!"), ("K", "assistant", "Hello."), ("K", "user", "Bye."), ("I", "assistant", "")],
        2: [("K", "user", "Same."), ("D", "user", "Same."), ("K", "assistant", "Well then. "), ("D", "", "")],
        3: [("D", "system", "Be kind.")],
        None: [("R", "user", "Whole."), ("K", "assistant", "cut off")],
    }
    summary = {r.conversation: (r.cost, r.illegal, r.blank, r.duplicate, r.truncated) for r in found.summary.collect()}
    assert summary[1] == (3, 0, 0, 0, 0) and summary[2] == (8, 2, 1, 1, 0) and summary[3] == (4, 0, 0, 0, 0)
    assert repair_conversations(table.limit(0), [F.col("turn")]).summary.isEmpty()


def test_a_long_conversation_spans_parts(spark):
    turns = spark.range(20_001).select(
        F.lit(9).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"),
    )
    conversations = spark.createDataFrame([(9,), (10,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_report(turns.repartition(5), conversations, [F.col("turn")]).collect()}
    assert found[9].audit == "K" * 20_001 + "I" and found[9].cost == 3 and found[9].gaps == 0
    assert found[10].audit == found[None].audit == "" and found[10].repaired_sha256 == found[None].repaired_sha256
