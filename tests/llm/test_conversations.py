import random
from functools import cache
from hashlib import sha256
from itertools import product

import pytest

from tidewater.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string"


def received(rows):
    """Rows in order, with the first fault of each."""
    seen, found = set(), []
    for turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1], r[2])):
        stripped = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def best_repair(rows):
    """Least (cost, edits, lines) over every series of edits, by plain search."""

    @cache
    def rest(k, last, inserted=0):
        found = [(0, "", ())] if k == len(rows) and last in ("", "a") else []
        following = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[following]

        def add(cost, edit, below, *lines):
            if below:
                found.append((cost + below[0], edit + below[1], lines + below[2]))

        if k < len(rows):
            _, role, text, fault = rows[k]
            more = fault == "truncated"
            add(3, "D", rest(k + 1, last))
            if fault in (None, "truncated"):
                if role[:1] == following or (role[:1] == "s" and last == ""):
                    add(more, "K", rest(k + 1, role[:1]), f"{role}:{text}")
                add(2 + more, "R", rest(k + 1, following), f"{name}:{text}")
        if inserted < 3:  # two inserted turns in a row lead back to where they began
            add(2, "I", rest(k, following, inserted + 1), f"{name}:")
        return min(found) if found else None

    return rest(0, "")


def expected(rows):
    rows = received(rows)
    turns = [r[0] for r in rows if r[0] is not None]
    count = [r[3] for r in rows].count
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = best_repair(rows)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_equals_a_search_of_all_edits(spark):
    random.seed(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", "sys", "User"]
    texts = ["Yes.", "No!", "Cut", "", " \n", "Why? ", "Ünd.", "a: b\nc."]
    talks = {k: [(random.choice([None, 1, 2, 3, 5, 9]), random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, 7))] for k in range(150)}
    talks[None] = [(0, "user", "Hi."), (1, "user", "Hi?"), (1, "user", "Hi?")]
    talks[2**60 + 1] = [(2**60 + 1, "user", "Hi."), (2**60 + 4, "assistant", "Hi.")]
    rows = [(k, *turn) for k, talk in talks.items() for turn in talk]
    random.shuffle(rows)
    found = c.summary(c.repair(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(found) == len(talks)
    for row in found:
        assert tuple(row)[1:] == expected(talks[row.conv_id]), talks[row.conv_id]


def test_a_conversation_longer_than_memory(spark):
    # Made-up turns in an order that needs every edit, in many batches, with three bytes held in memory.
    talk = [(k, ("user", "user", "assistant", "assistant", "user")[k % 5], f"Turn {k}" + ".!x"[k % 3]) for k in range(3000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        frame = spark.createDataFrame([(1, *t) for t in talk] + [(2, 0, "user", "Alone.")], SCHEMA)
        found = {r.conv_id: r for r in c.summary(c.repair(frame, held_bytes=3)).collect()}
        turns = c.repair(frame, held_bytes=3).where("conv_id = 1 and repaired_role is not null").orderBy("place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[2].audit == "KI"
    assert [t.repaired_role for t in turns] == ["user", "assistant"] * (len(turns) // 2)
    assert sha256("\n".join(f"{t.repaired_role}:{t.text}" for t in turns).encode()).hexdigest() == found[1].repaired_sha256
    assert found[1].truncated == 1000 and found[1].duplicate == 0


@pytest.mark.parametrize("initials", list(product("sua", repeat=3)))
def test_costs_of_short_conversations(initials):
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(k, names[i], f"{k}.") for k, i in enumerate(initials)]
    costs = c.END_COSTS
    for _, role, _ in reversed(rows):
        costs, edits = c.step_back(costs, role[:1], "")
    assert c.EDITS[edits & 3] == best_repair(received(rows))[1][0]


def test_odd_tables(spark):
    assert c.summary(c.repair(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [("x", None, None, None, 1), ("x", None, None, "Hm.", 2)]
    row = c.summary(c.repair(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, fault int"))).first()
    assert tuple(row)[:8] == ("x", 0, 1, 0, 0, 1, 6, "DD")
