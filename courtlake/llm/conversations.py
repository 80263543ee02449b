"""Repair the structure of chat transcripts with as few edits as possible.

A well-formed conversation is an optional system turn and then user and assistant turns in
alternation, the assistant last; or no turn at all. Turns are kept, given the
role that is due, deleted, or inserted with an empty text:

    K keep 0    R change of role 3    D delete 4    I insert 3

Blank turns and repeats of an earlier turn must go; a kept turn whose text breaks off costs 3 more.
The edits of a conversation, as letters in their order, are its audit. Of all cheapest repairs
the one with the least audit (in ASCII order) is made:

1. A pass from the last turn to the first gives the least cost from every node, that is, from
   every turn and every state of the conversation before it. Edits on a cheapest way are its optimal arcs.
2. Arcs are ranked by the first letter of what can follow, then by the first 2, 4, 8 and so on,
   each time from the ranks of half the length, while pointers to the node that far ahead double as well.
3. The ranks select each node's arc, and the doubled pointers mark the nodes on the way from the first one.

Turns are dealt out in their order, so a very long conversation is spread over several tasks
in pieces. Only for such pieces, fewer than two for each task, costs and states at their ends pass through Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.sources.workspace import checkpointed

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"s": 1, "u": 2, "a": 3}  # by initial; also the states after such a turn, 0 being the state before any
NEW_ROLE = {2: "user", 3: "assistant"}
DUE = np.array([2, 2, 3, 2])  # the role that comes next, by state
LETTERS = np.array(["", "D", "I", "K", "R"])
END, DELETE, INSERT, KEEP, RENAME = range(5)
DELETE_COST, INSERT_COST, RENAME_COST, BROKEN_COST = 4, 3, 3, 3
FINE, BLANK, REPEATED, BROKEN = range(4)
NEVER = 1 << 40
AT_THE_END = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])  # cost of completing a conversation, by state

PIECE = (
    "conv_id long, piece int, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def _row_costs() -> np.ndarray:
    """Cost from state to state over one turn, insertions before it included, by role and fault of the turn."""
    steps = np.full((4, 4), NEVER)
    for state in range(4):
        steps[state, DUE[DUE[state]]] = 2 * INSERT_COST
        steps[state, DUE[state]] = INSERT_COST
        steps[state, state] = 0
    costs = np.full((4, 4, 4, 4), NEVER)
    for role in range(4):
        for fault in range(4):
            turn = np.full((4, 4), NEVER)
            for state in range(4):
                turn[state, state] = DELETE_COST
                if fault in (FINE, BROKEN):
                    extra = BROKEN_COST * (fault == BROKEN)
                    turn[state, DUE[state]] = min(turn[state, DUE[state]], RENAME_COST + extra)
                    if role == DUE[state] or (role == 1 and state == 0):
                        turn[state, role] = min(turn[state, role], extra)
            costs[role, fault] = np.minimum((steps[:, :, None] + turn[None]).min(axis=1), NEVER)
    return costs


ROW_COSTS = _row_costs()


def costs_to_go(roles: np.ndarray, faults: np.ndarray, begin: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least cost from every layer of states to the end; layer i of conversation c is number i + c.

    ``begin`` has the first turn of every conversation and, last, the number of turns; ``ends`` (conversation, state, ...)
    the costs from the states after its last turn.
    """
    lengths = np.diff(begin)
    costs = np.full((begin[-1] + len(lengths), *ends.shape[1:]), NEVER)
    last = begin[1:] + np.arange(len(lengths))
    costs[last] = ends
    longest = np.argsort(-lengths, kind="stable")
    still = np.searchsorted(-lengths[longest], -np.arange(1, lengths.max(initial=0) + 1), "right")
    for back, count in enumerate(still.tolist(), 1):
        here = longest[:count]
        turn, layer = begin[here + 1] - back, last[here] - back
        over = ROW_COSTS[roles[turn], faults[turn]]
        after = costs[layer + 1]
        over = over.reshape(over.shape + (1,) * (after.ndim - 2))
        costs[layer] = np.minimum((over + after[:, None]).min(axis=2), NEVER)
    return costs


def least_paths(allowed: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Arc chosen at every node, and the nodes 1, 2, 4, ... arcs further on.

    ``allowed`` (node, letter) marks the optimal arcs and ``targets`` says where they lead; an END arc leads to its own node.
    No two arcs of a node share a letter, so what follows an arc for some length is settled once that length is ranked.
    """
    nodes, never = np.arange(len(targets)), np.iinfo("i8").max
    rank = np.where(allowed, np.arange(len(LETTERS)), never)
    ahead, pointers = targets, []
    while True:
        chosen = rank.argmin(axis=1)
        pointer = ahead[nodes, chosen]
        pointers.append(pointer)
        if (pointer[pointer] == pointer).all():
            return chosen, pointers
        own = rank[nodes, chosen]
        longer = rank[allowed] * (own.max() + 1) + own[ahead[allowed]]
        rank = rank.copy()
        rank[allowed] = np.unique(longer, return_inverse=True)[1]
        ahead = pointer[ahead]


class Solved:
    """Cheapest edits with the least audit for conversations, or pieces of them, that lie one after the other."""

    def __init__(self, roles: np.ndarray, faults: np.ndarray, begin: np.ndarray, ends: np.ndarray, final: np.ndarray):
        """``final`` marks pieces that end their conversation; ``ends`` has the costs from the states after each piece."""
        count = len(begin) - 1
        costs = costs_to_go(roles, faults, begin, ends)
        layers = len(costs)
        self.conversation = np.repeat(np.arange(count), np.diff(begin) + 1)
        self.last = begin[1:] + np.arange(count)
        self.first = begin[:-1] + np.arange(count)
        inner = np.ones(layers, bool)
        inner[self.last] = False
        role, fault = np.zeros(layers, "i8"), np.full(layers, BLANK)
        role[inner], fault[inner] = roles, faults
        state = np.arange(4)[None]
        node = np.arange(layers)[:, None] * 4
        keeps = (role[:, None] == DUE[None]) | ((role[:, None] == 1) & (state == 0))
        stays = (fault == FINE) | (fault == BROKEN)
        extra = np.where(fault == BROKEN, BROKEN_COST, 0)[:, None]
        may_insert = inner.copy()
        may_insert[self.last[final]] = True

        targets = np.empty((layers, 4, len(LETTERS)), "i8")
        price = np.full(targets.shape, NEVER)
        targets[:, :, END] = node + state
        targets[:, :, DELETE] = node + 4 + state
        targets[:, :, INSERT] = node + DUE[None]
        targets[:, :, KEEP] = node + 4 + role[:, None]
        targets[:, :, RENAME] = node + 4 + DUE[None]
        price[inner, :, DELETE] = DELETE_COST
        price[may_insert, :, INSERT] = INSERT_COST
        price[:, :, KEEP] = np.where((inner & stays)[:, None] & keeps, extra, NEVER)
        price[:, :, RENAME] = np.where((inner & stays)[:, None], RENAME_COST + extra, NEVER)
        self.price, self.targets = price.reshape(-1, len(LETTERS)), targets.reshape(-1, len(LETTERS))
        flat = costs.reshape(-1)
        reached = np.append(flat, np.full(4, NEVER))[self.targets]
        allowed = (self.price < NEVER) & (self.price + reached == flat[:, None]) & (flat < NEVER)[:, None]
        allowed[:, END] = ~allowed.any(axis=1)
        self.chosen, self.pointers = least_paths(allowed, np.where(allowed, self.targets, np.arange(len(flat))[:, None]))

    def exits(self) -> np.ndarray:
        """State after each piece, by the state before it."""
        at = self.first[:, None] * 4 + np.arange(4)
        for pointer in [*self.pointers, self.pointers[-1]]:
            at = pointer[at]
        return at % 4

    def path(self, entries: np.ndarray) -> np.ndarray:
        """Nodes at which edits are made, in their order, when every piece is entered in the given state."""
        on = np.zeros(len(self.chosen), bool)
        on[self.first * 4 + entries] = True
        further = np.where(self.chosen != END, 1, 0)
        for pointer in self.pointers:
            further = further + further[pointer]
        for pointer in reversed(self.pointers):
            on[pointer[np.flatnonzero(on)]] = True
        nodes = np.flatnonzero(on & (self.chosen != END))
        return nodes[np.lexsort((-further[nodes], nodes // 4))]


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their faults, dealt out and sorted by conversation and place; equal rows are told apart by ``copy``."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("placed"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    )
    place = ["conv_id", "placed", "turn", "role", "digest"]
    # Counted before they are dealt out, so that not even a row repeated without end fills one task.
    rows = rows.withColumn("digest", F.sha2("text", 256)).groupBy(*place, "text").agg(F.count("*").alias("copies"))
    end = F.rtrim("text", F.lit(BLANKS))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("placed", "turn")).alias("first")).select("conv_id", "role", "digest", "first.*", F.lit(True).alias("new"))
    rows = rows.join(first, place, "left").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    fault = F.when(end == "", BLANK).when(F.col("new").isNull() | (F.col("copy") > 1), REPEATED).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), BROKEN).otherwise(FINE)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
    rows = rows.select(*place, "copy", "text", role.alias("kind"), fault.alias("fault"))
    rows = rows.repartitionByRange(*place, "copy").sortWithinPartitions(*place, "copy")
    return checkpointed(rows.withColumn("piece", F.spark_partition_id()))


def _by_conversation(rows: DataFrame, work: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """``work`` on many whole pieces at a time, with the first row of each; rows are taken as they lie."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            ids = batch["conv_id"].to_numpy()
            if not len(ids):
                continue
            open_ = int(np.searchsorted(ids, ids[-1]))  # the last conversation may go on in the next batch
            if waiting and (open_ or waiting[-1]["conv_id"].iloc[-1] != ids[-1]):
                yield whole(pd.concat([*waiting, batch.iloc[:open_]], ignore_index=True))
                waiting = []
            elif open_:
                yield whole(batch.iloc[:open_].reset_index(drop=True))
            waiting.append(batch.iloc[open_:])
        if waiting:
            yield whole(pd.concat(waiting, ignore_index=True))

    def whole(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["conv_id"].to_numpy()
        return work(part, np.append(np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)), len(ids)))

    return rows.mapInPandas(run, schema)


def _keys(part: pd.DataFrame, begin: np.ndarray) -> list[tuple[int, int]]:
    return list(zip(part["conv_id"].to_numpy()[begin[:-1]].tolist(), part["piece"].to_numpy()[begin[:-1]].tolist()))


def _seams(rows: DataFrame) -> tuple[dict, dict, dict]:
    """For pieces of conversations that lie in several tasks: costs at their end, state at their start, role before them."""
    edges = rows.groupBy("piece").agg(F.min("conv_id").alias("a"), F.max("conv_id").alias("b")).collect()
    seen = defaultdict(set)
    for row in edges:
        seen[row.a].add(row.piece)
        seen[row.b].add(row.piece)
    split = [conversation for conversation, pieces in seen.items() if len(pieces) > 1]
    ends, entries, before = {}, {}, {}
    if not split:
        return ends, entries, before
    parts = rows.select("conv_id", "piece", "kind", "fault").where(F.col("conv_id").isin(split))

    def over(part: pd.DataFrame, begin: np.ndarray) -> pd.DataFrame:
        kinds = part["kind"].to_numpy()
        unit = np.where(np.eye(4, dtype=bool), 0, NEVER)
        costs = costs_to_go(kinds, part["fault"].to_numpy(), begin, np.repeat(unit[None], len(begin) - 1, axis=0))
        first = costs[begin[:-1] + np.arange(len(begin) - 1)]
        conversations, pieces = zip(*_keys(part, begin))
        return pd.DataFrame({"conv_id": conversations, "piece": pieces, "costs": list(first.reshape(-1, 16)), "role": kinds[begin[1:] - 1]})

    found = _by_conversation(parts, over, "conv_id long, piece int, costs array<long>, role int").orderBy("conv_id", F.desc("piece")).collect()
    later = None
    for row in found:
        same = later is not None and later.conv_id == row.conv_id
        if same:
            after = np.array(later.costs).reshape(4, 4) + ends[later.conv_id, later.piece][None]
            before[later.conv_id, later.piece] = row.role
        ends[row.conv_id, row.piece] = np.minimum(after.min(axis=1), NEVER) if same else AT_THE_END
        later = row
    final = _last_pieces(ends)

    def through(part: pd.DataFrame, begin: np.ndarray) -> pd.DataFrame:
        keys = _keys(part, begin)
        solved = Solved(part["kind"].to_numpy(), part["fault"].to_numpy(), begin, np.array([ends[key] for key in keys]), np.array([key in final for key in keys]))
        conversations, pieces = zip(*keys)
        return pd.DataFrame({"conv_id": conversations, "piece": pieces, "exits": list(solved.exits())})

    state, conversation = 0, None
    for row in _by_conversation(parts, through, "conv_id long, piece int, exits array<long>").orderBy("conv_id", "piece").collect():
        state = state if row.conv_id == conversation else 0
        entries[row.conv_id, row.piece] = state
        state, conversation = row.exits[state], row.conv_id
    return ends, entries, before


def _last_pieces(pieces: dict) -> set[tuple[int, int]]:
    last: dict[int, int] = {}
    for conversation, piece in pieces:
        last[conversation] = max(piece, last.get(conversation, piece))
    return set(last.items())


def _repaired(rows: DataFrame) -> DataFrame:
    ends, entries, before = _seams(rows)
    final = _last_pieces(ends)

    def work(part: pd.DataFrame, begin: np.ndarray) -> pd.DataFrame:
        keys = _keys(part, begin)
        kinds, faults = part["kind"].to_numpy(), part["fault"].to_numpy()
        solved = Solved(kinds, faults, begin, np.array([ends.get(key, AT_THE_END) for key in keys]), np.array([key not in ends or key in final for key in keys]))
        path = solved.path(np.array([entries.get(key, 0) for key in keys]))
        edits, owner = solved.chosen[path], solved.conversation[path // 4]
        turn, state = path // 4 - owner, solved.targets[path, edits] % 4
        count = len(keys)
        turns: list[list[dict]] = [[] for _ in range(count)]
        roles, texts = part["role"].to_numpy(), part["text"].to_numpy()
        for edit, conversation, at, after in zip(edits.tolist(), owner.tolist(), turn.tolist(), state.tolist()):
            if edit != DELETE:
                turns[conversation].append({"role": roles[at] if edit == KEEP else NEW_ROLE[after], "text": "" if edit == INSERT else texts[at]})
        earlier = np.append(0, kinds[:-1])
        earlier[begin[:-1]] = [before.get(key, -1) for key in keys]
        fits = (earlier == -1) | ((kinds > 1) & (earlier > 0) & (DUE[earlier] == kinds))
        sums = lambda values: np.add.reduceat(values.astype("i8"), begin[:-1])
        letters = np.split(LETTERS[edits], np.searchsorted(owner, np.arange(1, count)))
        conversations, pieces = zip(*keys)
        return pd.DataFrame(
            {
                "conv_id": conversations,
                "piece": pieces,
                "blank": sums(faults == BLANK),
                "duplicate": sums(faults == REPEATED),
                "truncated": sums(faults == BROKEN),
                "illegal": sums(~fits),
                "cost": np.bincount(owner, solved.price[path, edits], count).astype("i8"),
                "audit": ["".join(edits) for edits in letters],
                "turns": turns,
            }
        )

    return _by_conversation(rows, work, PIECE)


def repair(turns: DataFrame) -> DataFrame:
    """Repaired conversations from ``conv_id, turn, role, text``; other columns are left out.

    One row per conversation, or several numbered by ``piece`` if it is very long, with its faulty turns
    by their first fault, adjacent roles that may not follow each other (``illegal``), the cost of its edits, their
    ``audit`` and the repaired ``turns``.

    Turns come in the order of ``turn``, those without a number first, ties by role and a digest of the text. A role is known by
    its initial. A NULL role or text counts as one blank; rows without ``conv_id`` belong to no conversation. Repeated rows are
    repeated turns. An empty table gives no rows.
    """
    return _repaired(_ordered(turns))


def reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every different ``conv_id`` of ``conversations``, with the SHA-256 of its repaired turns, also if it has none.

    ``gaps`` counts the numbers missing between its lowest and its highest ``turn``. The turns are hashed as lines of
    ``role:text``, piece by piece, so that a long conversation never lies in memory as a whole.
    """
    rows = _ordered(turns)
    numbers = F.when(F.col("placed"), F.col("turn"))
    gaps = rows.groupBy("conv_id").agg(F.coalesce(F.max(numbers) - F.min(numbers) + 1 - F.count_distinct(numbers), F.lit(0)).alias("gaps"))
    names = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums, audit, digest, lines = None, [], [], None, 0
        for batch in batches:
            done = []
            for conversation, piece_audit, turns, *counts in batch[["conv_id", "audit", "turns", *names]].itertuples(index=False, name=None):
                if conversation != current:
                    if current is not None:
                        done.append((current, *sums, "".join(audit), digest.hexdigest()))
                    current, sums, audit, digest, lines = conversation, [0] * len(names), [], hashlib.sha256(), 0
                sums = [a + b for a, b in zip(sums, counts)]
                audit.append(piece_audit)
                for turn in turns:
                    digest.update(f"{chr(10) * (lines > 0)}{turn['role']}:{turn['text']}".encode("utf-8", "replace"))
                    lines += 1
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([(current, *sums, "".join(audit), digest.hexdigest())], columns=columns)

    columns = ["conv_id", *names, "audit", "repaired_sha256"]
    schema = "conv_id long, " + ", ".join(f"{name} long" for name in names) + ", audit string, repaired_sha256 string"
    found = _repaired(rows).repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInPandas(join, schema)
    every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return every.join(gaps, "conv_id", "left").join(found, "conv_id", "left").select(
        "conv_id", zero("gaps"), *map(zero, names), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
