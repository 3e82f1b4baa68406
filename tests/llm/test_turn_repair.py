"""Repair of conversations against all possible edits of short ones. The chat turns are made up."""

import hashlib
import random
import re

import pytest

from dimkit.llm.turn_repair import AFTER, Repair, conversation_audits, repair_turns


def cheapest(turns):
    """(cost, edits) of the best way to repair (initial, fault) turns, all ways tried."""
    found = []

    def go_on(i, roles, edits, cost):
        if i == len(turns):
            for k in range(3):
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost + 2 * k, edits + "I" * k))
                roles += AFTER[roles[-1:]][-1]
            return
        initial, fault = turns[i]
        for k in range(3):
            allowed, here, so_far = AFTER[roles[-1:]], edits + "I" * k, cost + 2 * k
            if fault not in ("blank", "duplicate"):
                if initial in allowed:
                    go_on(i + 1, roles + initial, here + "K", so_far + (fault == "truncated"))
                go_on(i + 1, roles + allowed[-1], here + "R", so_far + 2 + (fault == "truncated"))
            go_on(i + 1, roles, here + "D", so_far + 3)
            roles += allowed[-1]

    go_on(0, "", "", 0)
    return min(found)


def test_cheapest_and_first_of_all_edits():
    r = random.Random(5)
    for _ in range(1500):
        turns = [(r.choice("suaat"), r.choice([None, None, "truncated", "blank", "duplicate"])) for _ in range(r.randint(0, 5))]
        repair, steps = Repair(), []
        for turn in turns:
            steps += repair.add(turn, *turn)
        edits = "".join(step.edits for step in [*steps, *repair.end()])
        assert edits == cheapest(turns)[1], turns


@pytest.mark.parametrize("roles", ["ua", "uuaa", "sua", "usaa"])
def test_few_steps_stay_undecided(roles):
    repair, decided = Repair(), 0
    for i in range(3000):
        decided += len(list(repair.add((), roles[i % len(roles)], None)))
        assert i + 1 - decided <= 8


SCHEMA = "conv_id long, turn long, role string, text string, id string, said int, seen string"


def rows(spark, turns):
    return spark.createDataFrame([(*t, "x", 1, "y") for t in turns], SCHEMA)  # the further columns have the operator's own names


def test_faults_and_repaired_turns(spark):
    long = "All good. " * 50_000
    turns = rows(spark, [
        (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "and then"), (1, 6, "user", " \t"),
        (2, None, None, None), (2, 1, "user", long), (2, 2, "assistant", "Hi there."), (2, 3, "user", long), (2, 4, "assistant", "Yes?"),
        (None, 1, "tool", "Result."),
    ])
    got = {r.id: [] for r in turns.select("conv_id").withColumnRenamed("conv_id", "id").distinct().collect()}
    for r in repair_turns(turns, "conv_id", "turn", "role", "text").collect():
        got[r.id].append((r.turn, r.fault, r.follows, r.edit, r.repaired_role, r.cost))
    assert got[1] == [
        (1, None, None, "K", "user", 0), (2, None, True, "K", "assistant", 0), (2, "duplicate", False, "D", None, 3),
        (5, "truncated", True, "D", None, 3), (6, "blank", False, "D", None, 3),
    ]
    assert got[2][:4] == [(None, "blank", None, "D", None, 3), (1, None, False, "K", "user", 0), (2, None, True, "K", "assistant", 0), (3, "duplicate", True, "D", None, 3)]
    assert [e[3:] for e in got[2][4:]] == [("I", "user", 2), ("K", "assistant", 0)]
    assert [e[3] for e in got[None]] == ["D"]


def test_audits_of_every_conversation(spark):
    turns = rows(spark, [(7, 3, "user", "A?"), (7, 6, "assistant", "B."), (8, 1, "assistant", "C.")])
    ids = rows(spark, [(7, 0, "", ""), (7, 1, "", ""), (8, 0, "", ""), (9, 0, "", "")])
    got = {r.conv_id: tuple(r)[1:] for r in conversation_audits(turns, "conv_id", "turn", "role", "text", ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        7: (2, 0, 0, 0, 0, 0, "KK", sha("user:A?\nassistant:B.")),
        8: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:C.")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_empty_table(spark):
    assert conversation_audits(rows(spark, []), "conv_id", "turn", "role", "text").collect() == []
