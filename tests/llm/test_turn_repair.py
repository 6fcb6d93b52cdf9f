import hashlib
import heapq
import random
import re

import pytest

from tessella.llm.turn_repair import repair_turns, summarise_repairs

SCHEMA = "conv_id long, turn int, role string, text string, edit string"


def cheapest(turns):
    """Cost, edits and repaired messages of one chat, by trying edits in order of cost and then of their initials."""
    seen, faults = set(), []
    for role, text in turns:
        faults.append("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                      else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, shape, kept = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", shape):
            return cost, audit, kept, faults
        state = (at, shape[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", shape):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", at, shape + role[0], (*kept, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, shape, kept))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, shape + (role[:1] or "-"), (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, shape + new[0], (*kept, (new, text))))


def made_up(rng, length):
    # Made-up chats with faults: few different texts, so that some repeat, and roles that don't alternate.
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    return [(rng.choice(roles), rng.choice(["", " \t", "Cut", f"Yes {rng.randrange(9)}.", f"No {i}!", f"é {i}? ", f"{i}. ok"]))
            for i in range(length)]


@pytest.mark.parametrize("partitions", [1, 23])
def test_repairs_match_a_search_over_all_edits(spark, partitions):
    rng = random.Random(partitions)
    chats = {c: made_up(rng, rng.randrange(1, 12)) for c in range(150)} | {500: made_up(rng, 600), 501: made_up(rng, 3)}
    rows = [(c, i * 2 if i else None, role, text, "clash") for c, chat in chats.items() for i, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.conv_id: r for r in summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.keys() == chats.keys()
    for c, chat in chats.items():
        cost, audit, kept, faults = cheapest(chat)
        initials = [role[:1] for role, _ in chat]
        assert (got[c].cost, got[c].audit) == (cost, audit)
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[c].gaps == max(0, len(chat) - 2)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, "Hm.", None), (1, 3, "user", "Hi.", None), (1, 3, "user", "Hi.", None), (None, 1, "user", "Hi.", None), (2, None, None, None, None)]
    got = {r.conv_id: r for r in summarise_repairs(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[1].audit, got[1].cost, got[1].duplicate, got[1].gaps) == ("RRD", 4, 1, 0)
    assert (got[2].audit, got[2].blank) == ("D", 1)
    assert summarise_repairs(repair_turns(spark.createDataFrame([], SCHEMA))).count() == 0
