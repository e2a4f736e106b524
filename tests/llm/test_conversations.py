"""Conversation repair against trying all edits of short conversations. All turns are made up."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from caderno.llm.conversations import FAULTS, NEXT, ROLES, cheapest, joined, plan_repairs, repaired_turns, turn_edits

SCHEMA = "conv_id long, turn long, role string, text string"


def sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return rest == "ua" * (len(rest) // 2) and (rest or not roles)


def try_all(turns, most_inserts=3):
    """Cheapest (cost, letters) over every choice of edits and inserted turns."""
    best = None
    inserts = [""] + ["".join(p) for n in range(1, most_inserts + 1) for p in product("ua", repeat=n)]
    choices = [[(4, "D", "")] for _ in turns]
    for options, (initial, fault) in zip(choices, turns, strict=True):
        if fault not in ("blank", "duplicate"):
            extra = 3 * (fault == "truncated")
            options += [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
    for edits in product(*choices):
        for new in product(inserts, repeat=len(turns) + 1):
            if sum(map(len, new)) > most_inserts:
                continue
            roles, letters = new[0], "I" * len(new[0])
            for (_, letter, role), more in zip(edits, new[1:], strict=True):
                roles, letters = roles + role + more, letters + letter + "I" * len(more)
            if sound(roles):
                found = (sum(c for c, _, _ in edits) + 3 * sum(map(len, new)), letters)
                best = min(best or found, found)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("suuaa?"), rng.choice(["", "", "", *FAULTS])) for _ in range(rng.randint(0, 3))]
        assert cheapest([turn_edits(*t) for t in turns]) == try_all(turns), turns


def test_joined_stretches_give_the_same_as_one():
    rng = random.Random(4)
    turns = [turn_edits(rng.choice("suuaa"), rng.choice(["", "", "truncated", "blank"])) for _ in range(50)]
    whole = joined(turns)
    for cut in (1, 7, 49):
        assert joined([joined(turns[:cut]), joined(turns[cut:])]) == whole
    assert set(whole) == set(NEXT)


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 1, "user", " \t\n"), (2, 2, "assistant", "No end"), (2, 3, "user", "Hi."),
        (3, None, "system", "Rules."), (3, 5, "assistant", "Yes."), (3, 5, "assistant", "Yes."),
        (4, 1, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit("other"))


def test_faults_and_repaired_turns(turns):
    plans = plan_repairs(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 1, 11, "KDKD"), 3: (0, 1, 0, 2, 7, "KIKD"), 4: (1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, "KK"),
    }
    repaired = {}
    for r in repaired_turns(turns, plans).collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert repaired[2] == [("user", "Hi."), ("assistant", "No end")]
    assert repaired[3] == [("system", "Rules."), ("user", ""), ("assistant", "Yes.")]
    assert 4 not in repaired and len(repaired[None]) == 2
    assert plan_repairs(turns.limit(0)).count() == 0


def test_a_conversation_cut_among_tasks(spark):
    rng = random.Random(9)
    rows = [(7, i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice([".", ".", ""])) for i in range(2500)]
    made = spark.createDataFrame(rows, SCHEMA)
    plan = plan_repairs(made).collect()[0]
    # Cost of the cheapest edits so far by last role, one turn after the other.
    costs = {"": 0, "u": 3, "a": 6}
    for _, _, role, text in rows:
        extra = 3 * (not text.endswith("."))
        new = {last: cost + 4 for last, cost in costs.items()}
        for last, cost in costs.items():
            for r in NEXT[last]:
                if r in ROLES:
                    new[r] = min(new.get(r, 1 << 30), cost + extra + 3 * (role[0] != r))
        for a, b in ("ua", "au", "ua"):
            new[b] = min(new[b], new[a] + 3)
        costs = new
    assert plan.cost == min(costs[""], costs["a"])
    assert plan.illegal == sum(a[2] == b[2] for a, b in zip(rows, rows[1:], strict=False))
    roles = "".join(r.role[0] for r in repaired_turns(made, plan_repairs(made)).collect())
    assert sound(roles) and len(roles) > 2000
