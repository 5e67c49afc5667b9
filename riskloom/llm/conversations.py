"""Repairing the turn structure of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. ``repair_conversations`` finds the
cheapest edits that make every conversation well-formed and applies them:

====== ===== ==============================================================
letter cost  edit
====== ===== ==============================================================
K      0     keep a turn; one cut off in mid-sentence adds 1
R      2     give a turn the role user or assistant; adds 1 in the same case
D      3     delete a turn; blank and repeated ones have to go
I      2     insert an empty user or assistant turn
====== ===== ==============================================================

The search is Knuth's lightest derivation. An item ``(row, place)`` stands for
the best repair of the turns from ``row`` on, given the place reached in the
pattern. Each edit deduces an item from the row before it and one that is final
already. An edit never makes a repair cheaper or shorter, so items leave the
agenda in their final form and the search ends when the whole conversation's
does. Of equally cheap repairs the one whose letters come first in ASCII order
wins. An item has one follower per letter, so its first letter decides ties.

Spark sorts the turns and finds their faults; the search sees two characters a
turn and remembers the shapes of conversation it has met. A conversation is
repaired as a whole, so it has to fit into a task's memory.

Turns are ordered by number, unnumbered ones first, then by role and text. Null
role or text counts as one space. Rows without a conversation id form one.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, RENAME, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1

# What may follow at each place of the pattern, by first letter of the role, and the place it leads to.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STEPS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
COMPLETE = (START, AFTER_ASSISTANT)
NEW_ROLES = {"u": "user", "a": "assistant"}

# How a turn's fault is written in a conversation's shape.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".", "b", "d", "t"
FINE_PAIRS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\v\f\r"

REPAIR = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "plan array<struct<row:int,role:string>>"
)


def lightest_repair(initials: str, faults: str) -> tuple[int, str, list[dict]]:
    """Cost, edit letters and resulting turns of the cheapest repair.

    ``initials`` and ``faults`` have a character per turn. A resulting turn is
    the number of its row, -1 for an inserted one, and its new role, if any.
    """
    into = [(place, role, after) for place, steps in STEPS.items() for role, after in steps.items()]
    total = len(initials)
    best = {(total, place): (0, "", None, None) for place in COMPLETE}
    # Of equal costs, items that cover more turns come later: whatever an edit deduces lies behind it.
    agenda = [(0, 0, place) for place in COMPLETE]
    final = set()

    def deduce(item, cost, letter, rest, role=None):
        if item not in final and (item not in best or (cost, letter) < best[item][:2]):
            best[item] = (cost, letter, rest, role)
            heappush(agenda, (cost, total - item[0], item[1]))

    while (0, START) not in final:
        cost, covered, place = heappop(agenda)
        rest = (total - covered, place)
        if rest in final:
            continue
        final.add(rest)
        row = rest[0] - 1
        if row >= 0:
            deduce((row, place), cost + COSTS[DELETE], DELETE, rest)
        for before, role, after in into:
            if after != place:
                continue
            if role in NEW_ROLES:
                deduce((row + 1, before), cost + COSTS[INSERT], INSERT, rest, NEW_ROLES[role])
            if row >= 0 and faults[row] in (SOUND, TRUNCATED):
                kept = cost + (CUT_OFF_COST if faults[row] == TRUNCATED else 0)
                if initials[row] == role:
                    deduce((row, before), kept + COSTS[KEEP], KEEP, rest)
                elif role in NEW_ROLES:
                    deduce((row, before), kept + COSTS[RENAME], RENAME, rest, NEW_ROLES[role])

    item, audit, plan = (0, START), [], []
    while best[item][1]:
        _, letter, rest, role = best[item]
        audit.append(letter)
        if letter != DELETE:
            plan.append({"row": -1 if letter == INSERT else item[0], "role": role})
        item = rest
    return best[0, START][0], "".join(audit), plan


@lru_cache(maxsize=20_000)
def repair_shape(shape: str) -> dict:
    """The repair of a conversation given as the role's first letter and the fault of each turn."""
    initials, faults = shape[::2], shape[1::2]
    cost, audit, plan = lightest_repair(initials, faults)
    return {
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in FINE_PAIRS for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "plan": plan,
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the edits and the repaired turns.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose
    roles do not follow each other, ``blank``, ``duplicate`` and ``truncated``
    the turns with that fault first. ``turns`` holds role and text in order.
    """
    space = F.lit(" ")
    rows = turns.select(
        F.col(key).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text")
    )
    # Both the window and the grouping make do with rows dealt by conversation.
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    ending = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (
        F.when(ending == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    rows = rows.repartition("conversation").withColumn("fault", fault)
    whole = rows.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", F.col("fault") == DUPLICATE, "fault"))).alias("rows")
    )
    shape = F.array_join(F.transform("rows", lambda r: F.concat(F.substring(F.concat(r["role"], space), 1, 1), r["fault"])), "")

    def repair(shapes: pa.Array) -> pa.Array:
        found = [repair_shape(value) for value in shapes.to_pylist()]
        plan = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))
        counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
        return pa.array(found, pa.struct([*[(name, pa.int64()) for name in counts], ("audit", pa.string()), ("plan", plan)]))

    repaired = whole.withColumn("repair", F.arrow_udf(repair, REPAIR)(shape))
    steps = F.transform(
        "repair.plan",
        lambda step: F.struct(
            F.coalesce(step["role"], F.get("rows", step["row"])["role"]).alias("role"),
            F.when(step["row"] >= 0, F.get("rows", step["row"])["text"]).otherwise("").alias("text"),
        ),
    )
    found = [F.col(f"repair.{name}") for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")]
    numbers = F.array_distinct(F.array_compact(F.transform("rows", lambda r: r["turn"])))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    return repaired.select(F.col("conversation").alias(key), gaps.alias("gaps"), *found, steps.alias("turns"))
