"""Repair of conversation structure: the cheapest edits that make chats alternate properly.

A well-formed chat is an optional system turn and then pairs of a user and an
assistant turn. Finding the cheapest edits is a Viterbi search over the four
states of that pattern. Conversations are sorted over all partitions, so a long
one is searched in chunks, one per shard, at the same time: each chunk starts
from a guessed vector of costs at its end. Costs soon forget where they started,
so that vectors differ only by a constant; the chunks for which that fails run
again with the vector of their neighbour. Texts take no part in the search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessella.llm.shards import sorted_shards

#: States of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may come next in each state, and the state that it leads to.
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ROLES = {"u": "user", "a": "assistant"}
#: What edits cost: deleting, changing the role, inserting an empty turn, and leaving a truncated text.
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Costs from the end of a conversation: one that stops after a user turn needs an insertion, after a system turn two.
AT_END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


class Turn(NamedTuple):
    """What the search knows of a turn: the initial of its role and its fault."""

    role: str
    fault: str | None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def level(costs: Costs) -> Costs:
    """The vector less its smallest entry; vectors that differ only by a constant become equal."""
    least = min(costs)
    return tuple(c - least for c in costs)


def stay(turn: Turn, state: int) -> tuple[int, int] | None:
    """Next state and cost if ``turn`` keeps its role, or None where it can't."""
    if turn.must_go:
        return None
    extra = TRUNCATED * (turn.fault == "truncated")
    if state == START and turn.role == "s":
        return SYSTEM, extra
    return (NEXT[state][1], extra) if turn.role == NEXT[state][0] else None


@lru_cache(maxsize=100_000)
def before(turn: Turn, after: Costs) -> Costs:
    """Least costs from each state on, just before ``turn``, given those just after it."""
    costs = []
    for state in range(4):
        options = [after[state] + DELETE]
        if kept := stay(turn, state):
            options.append(after[kept[0]] + kept[1])
        if not turn.must_go:
            options.append(after[NEXT[state][1]] + REROLE + TRUNCATED * (turn.fault == "truncated"))
        costs.append(min(options))
    for _ in range(3):  # insertions lead from state to state
        costs = [min(cost, costs[NEXT[state][1]] + INSERT) for state, cost in enumerate(costs)]
    return tuple(costs)


def costs_at_start(turns: list[Turn], end: Costs) -> Costs:
    for turn in reversed(turns):
        end = level(before(turn, end))
    return end


def trace(turns: list[Turn], end: Costs, state: int, last: bool) -> tuple[list[tuple[str, int | None, str | None, int]], int]:
    """The cheapest edits from ``state`` on, the least in ASCII order among equals, and the state they end in.

    An edit is its initial, the number of its turn, the new role if any and its cost.
    """
    costs = [end]
    for turn in reversed(turns):
        costs.append(level(before(turn, costs[-1])))
    costs.reverse()
    edits, at = [], 0
    while at < len(turns) or last and state in (SYSTEM, USER):
        role, following = NEXT[state]
        if at == len(turns):
            edits.append(("I", None, ROLES[role], INSERT))
            state = following
            continue
        turn, here, after = turns[at], costs[at][state], costs[at + 1]
        # ``level`` shifted the costs before and after the turn by different constants.
        shift = min(before(turn, after))
        extra = TRUNCATED * (turn.fault == "truncated")
        if after[state] + DELETE == here + shift:
            edits.append(("D", at, None, DELETE))
        elif costs[at][following] + INSERT == here:
            edits.append(("I", None, ROLES[role], INSERT))
            state = following
            continue
        elif (kept := stay(turn, state)) and after[kept[0]] + kept[1] == here + shift:
            edits.append(("K", at, None, kept[1]))
            state = kept[0]
        else:
            edits.append(("R", at, ROLES[role], REROLE + extra))
            state = following
        at += 1
    return edits, state


def faulty_turns(messages: DataFrame) -> DataFrame:
    """Narrow rows, one for each distinct message at a turn: its fault and how often it is repeated there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    shown = F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")
    rows = messages.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.substring(role, 1, 1).alias("initial"),
        F.when(shown == "", "blank").when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"))
    counted = rows.groupBy("conv_id", "turn", "digest", "initial", "fault").agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    return counted.withColumn("fault", F.when((F.coalesce("fault", F.lit("")) != "blank") & earlier, "duplicate").otherwise(F.col("fault")))


def conversations_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[tuple], list[Turn]]]:
    """The conversations of a sorted shard, one at a time: id, ``(turn, digest)`` of each message, and what the search needs."""
    current, keys, turns = None, [], []
    for batch in batches:
        columns = (batch[c].tolist() for c in ("conv_id", "turn", "digest", "initial", "fault", "copies"))
        for conv_id, turn, digest, initial, fault, copies in zip(*columns, strict=True):
            if conv_id != current:
                if keys:
                    yield current, keys, turns
                current, keys, turns = conv_id, [], []
            again = "blank" if fault == "blank" else "duplicate"
            keys += [(None if pd.isna(turn) else int(turn), digest)] * copies
            turns += [Turn(initial, fault), *[Turn(initial, again)] * (copies - 1)]
    if keys:
        yield current, keys, turns


class Border(NamedTuple):
    """What a shard has to know of the others: the costs after its end, and the state in which its first turn is met."""

    goes_on: bool
    end: Costs
    entry: int


def per_shard(shards: DataFrame, work: Callable, borders: dict[int, Border], schema: str) -> DataFrame:
    """Run ``work(conversations, border, shard)`` on each shard; it yields rows."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(batches, None)
        if first is None or first.empty:
            return
        shard = int(first["shard"].iloc[0])

        def everything() -> Iterator[pd.DataFrame]:
            yield first
            yield from batches

        rows = []
        for row in work(conversations_of(everything()), borders[shard], shard):
            rows.append(row)
            if len(rows) == 20_000:
                yield pd.DataFrame(rows, columns=names, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=names, dtype=object)

    return shards.mapInPandas(run, schema)


def with_next(conversations: Iterator) -> Iterator[tuple[int, int, list[tuple], list[Turn], bool]]:
    """Number the conversations of a shard and tell which is the last."""
    held = None
    for number, found in enumerate(conversations):
        if held:
            yield *held, False
        held = (number, *found)
    if held:
        yield *held, True


def settle_borders(shards: DataFrame) -> dict[int, Border]:
    """Search all chunks of conversations that lie in several shards until their costs agree.

    The driver holds a few numbers per shard. Shards whose guess was right but
    for a constant are not searched again.
    """
    ends = shards.groupBy("shard").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last")).orderBy("shard").collect()
    following = {a["shard"]: b["shard"] for a, b in zip(ends, ends[1:], strict=False) if a["last"] == b["first"]}
    borders = {r["shard"]: Border(r["shard"] in following, (0, 0, 0, 0) if r["shard"] in following else AT_END, START) for r in ends}
    if not following:
        return borders

    def head(conversations, border, shard):
        for number, _, _, turns, last in with_next(conversations):
            if not number:
                yield shard, *costs_at_start(turns, border.end if last else AT_END)

    heads, open_shards = {}, sorted(set(following.values()))
    while open_shards:
        found = per_shard(shards.filter(F.col("shard").isin(open_shards)), head, borders, "shard int, c0 int, c1 int, c2 int, c3 int")
        heads |= {r["shard"]: tuple(r)[1:] for r in found.collect()}
        moved = {s for s, after in following.items() if borders[s].end != heads[after]}
        borders |= {s: borders[s]._replace(end=heads[following[s]]) for s in moved}
        open_shards = sorted(moved & set(following.values()))

    def exits(conversations, border, shard):
        for number, _, _, turns, last in with_next(conversations):
            if last:
                states = range(4) if not number else (START,) * 4
                yield shard, *(trace(turns, border.end, state, False)[1] for state in states)

    found = per_shard(shards.filter(F.col("shard").isin(sorted(following))), exits, borders, "shard int, s0 int, s1 int, s2 int, s3 int")
    leaving = {r["shard"]: tuple(r)[1:] for r in found.collect()}
    for shard in sorted(following):
        borders[following[shard]] = borders[following[shard]]._replace(entry=leaving[shard][borders[shard].entry])
    return borders


EDIT_SCHEMA = "conv_id long, shard int, at long, edit string, turn long, digest string, initial string, fault string, new_role string, cost int"


def plan_edits(messages: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in order: one row per message or insertion."""
    ordered = faulty_turns(messages).withColumn("is_set", F.col("turn").isNotNull())
    # False sorts first, so messages without a turn come first.
    shards = sorted_shards(ordered, "conv_id", "is_set", "turn", "digest")
    borders = settle_borders(shards)

    def edits(conversations, border, shard):
        for number, conv_id, keys, turns, last in with_next(conversations):
            goes_on = last and border.goes_on
            found, _ = trace(turns, border.end if last else AT_END, START if number else border.entry, not goes_on)
            for at, (edit, index, role, cost) in enumerate(found):
                turn, digest = keys[index] if index is not None else (None, None)
                initial, fault = turns[index] if index is not None else (None, None)
                yield conv_id, shard, at, edit, turn, digest, initial, fault, role, cost

    return per_shard(shards, edits, borders, EDIT_SCHEMA).checkpoint()


def repair_turns(messages: DataFrame) -> DataFrame:
    """Every message with its edit, and the inserted ones: ``conv_id, shard, at, edit, turn, initial, fault, cost, role, text``.

    ``messages`` has ``conv_id, turn, role, text`` and is read by turn, nulls
    first. ``edit`` is K (kept), R (new role), D (deleted) or I (inserted).
    Messages without any text and repeated ones are always deleted. ``shard, at``
    orders the rows of a conversation.

    A null role or text counts as empty, rows without a ``conv_id`` are left
    out, messages at one turn are ordered by a digest, and other columns are
    ignored. An empty table gives an empty result. Texts of any length are only
    carried, and a conversation of any length is searched in chunks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    texts = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn_key"), role.alias("old_role"), text.alias("text"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    edits = plan_edits(messages).withColumn("turn_key", F.coalesce(F.col("turn").cast("string"), F.lit("")))
    left = edits.filter("edit in ('K', 'R')").join(texts, ["conv_id", "turn_key", "digest"]).dropDuplicates(["conv_id", "shard", "at"])
    names = ["conv_id", "shard", "at", "edit", "turn", "initial", "fault", "cost"]
    return left.select(*names, F.coalesce("new_role", "old_role").alias("role"), "text").union(
        edits.filter("edit in ('D', 'I')").select(*names, "new_role", F.when(F.col("edit") == "I", "")))


SUMMARY_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                  "repaired_sha256 string")


class Summary:
    """Running totals of one conversation, whose messages come in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.first, self.turn, self.turns, self.before = conv_id, None, None, 0, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit, self.digest, self.separator = [], hashlib.sha256(), ""

    def add(self, edit: str, turn: float, initial: str, fault: str | None, cost: int, role: str, text: str) -> None:
        self.audit.append(edit)
        self.counts["cost"] += cost
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if not pd.isna(turn):
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.turn
                self.turn = turn
        if edit != "D":
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.turn - self.first) + 1 - self.turns
        return self.conv_id, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired text of each conversation.

    A digest takes its text in order, so one task reads a conversation, row by row.
    """
    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_one = None
        for batch in batches:
            done = []
            for conv_id, *message in zip(*(batch[c].tolist() for c in columns), strict=True):
                if open_one is None or conv_id != open_one.conv_id:
                    if open_one:
                        done.append(open_one.row())
                    open_one = Summary(conv_id)
                open_one.add(*message)
            yield pd.DataFrame(done, columns=names)
        if open_one:
            yield pd.DataFrame([open_one.row()], columns=names)

    columns = ["conv_id", "edit", "turn", "initial", "fault", "cost", "role", "text"]
    names = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "shard", "at").mapInPandas(summaries, SUMMARY_SCHEMA)
