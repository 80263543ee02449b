"""Conversation repair against a plain recursion over all edits; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from courtlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACES = " \t\n\x0b\x0c\r"
DUE = {"": "ua", "s": "ua", "u": "au", "a": "ua"}


def expected(rows):
    """Report of one conversation; its rows are (turn, role, text)."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    numbers = {turn for turn, *_ in rows if turn is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACES)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))

    @cache
    def best(at, last, inserted=0):
        """Cost, audit and repaired lines from a turn on, after a turn with the initial ``last``."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        role = {"u": "user", "a": "assistant"}[due]
        options = [("I", 3, f"{role}:", at, due, inserted + 1)] if inserted < 2 else []
        if at < len(rows):
            options.append(("D", 4, None, at + 1, last, 0))
            if faults[at] in ("", "truncated"):
                extra, initial = 3 * bool(faults[at]), rows[at][1][:1]
                options.append(("R", 3 + extra, f"{role}:{rows[at][2]}", at + 1, due, 0))
                if initial == due or (initial == "s" and last == ""):
                    options.append(("K", extra, f"{rows[at][1]}:{rows[at][2]}", at + 1, initial, 0))
        for letter, cost, line, *then in options:
            rest = best(*then)
            if rest:
                found.append((cost + rest[0], letter + rest[1], (() if line is None else (line,)) + rest[2]))
        return min(found, default=None)

    cost, audit, lines = best(0, "")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(conversation, length, dice):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \n", None, "é."]
    rows = []
    for turn in range(length):
        role = roles[turn % 2] if dice.random() < 0.6 else dice.choice(roles)
        text = f"Turn {turn}." if dice.random() < 0.6 else dice.choice(texts)
        rows.append((conversation, None if dice.random() < 0.05 else turn + dice.randrange(2), role, text, "x"))
    return rows + [row for row in rows if dice.random() < 0.1]


def check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            groups[conversation].append((turn, role, text))
    found = {row.conv_id: tuple(row)[1:] for row in conversations.reports(table, table).collect()}
    assert found == {conversation: expected(turns) for conversation, turns in groups.items()}


def test_short_conversations(spark):
    dice = random.Random(8)
    check(spark, [row for i in range(300) for row in made_up(i, dice.randrange(1, 9), dice)] + [(None, 1, "user", "Hm.", None)])


@pytest.mark.parametrize("batch", [7, 10_000])
def test_a_conversation_that_spans_many_tasks(spark, batch):
    dice = random.Random(9)
    rows = [row for i in (1, 2, 3) for row in made_up(i, 3 if i != 2 else 250, dice)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        assert conversations.repair(table).where("conv_id = 2").count() > 3
        check(spark, rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair(none).count() == 0
    known = spark.createDataFrame([(7,), (7,)], "conv_id long")
    assert [tuple(row) for row in conversations.reports(none, known).collect()] == [(7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
