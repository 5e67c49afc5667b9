"""The repair of conversations against an exhaustive search and on odd rows."""

import random
from functools import cache

from riskloom.llm.conversations import lightest_repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, rows int, fault string"


def cheapest(initials, faults):
    """Cost and letters of the best repair, by trying every edit at every place."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(row, last, inserted):
        found = [(0, "")] if row == len(initials) and last in ("", "a") else []

        def add(letter, cost, *rest):
            rest_cost, audit = best(*rest)
            found.append((cost + rest_cost, letter + audit))

        if row < len(initials):
            add("D", 3, row + 1, last, 0)
        for role in follow[last]:
            if row < len(initials) and faults[row] in ".t":
                if role == initials[row]:
                    add("K", faults[row] == "t", row + 1, role, 0)
                if role != "s":
                    add("R", 2 + (faults[row] == "t"), row + 1, role, 0)
            if role != "s" and inserted < 3:
                add("I", 2, row, role, inserted + 1)
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_are_the_cheapest():
    chance = random.Random(1)
    for _ in range(1500):
        n = chance.randrange(9)
        initials, faults = "".join(chance.choices("suua ", k=n)), "".join(chance.choices(".....tbd", k=n))
        assert lightest_repair(initials, faults)[:2] == cheapest(initials, faults)


def test_a_long_conversation_is_repaired_in_time():
    cost, audit, plan = lightest_repair("u" * 20_000, "." * 20_000)
    assert cost == 20_000 and len(plan) == len(audit) - audit.count("D")


def test_conversations_of_odd_rows(spark):
    """The turns are made up for this test."""
    rows = [
        (1, 2, "assistant", "Yes, o"), (1, 0, "user", "Is it?"), (1, 5, "user", "Is it?"),
        (2, None, None, None), (2, 1, "assistant", "Done. \n"),
        (3, 0, "user", "Hi."), (3, 0, "user", "Hi."), (3, 1, "assistant", " Hello! "), (None, 4, "tool", "\t"),
    ]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert {k: tuple(r)[1:-1] for k, r in found.items()} == {
        1: (3, 0, 1, 1, 0, 4, "KKD"), 2: (0, 1, 0, 0, 1, 5, "DIK"), 3: (0, 0, 1, 0, 1, 3, "KDK"), None: (0, 1, 0, 0, 0, 3, "D"),
    }
    assert list(map(tuple, found[2].turns)) == [("user", ""), ("assistant", "Done. \n")] and found[None].turns == []
    assert repair_conversations(table.limit(0)).count() == 0
