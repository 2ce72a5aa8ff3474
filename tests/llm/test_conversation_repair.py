"""Repairs against all possible lists of edits. All chat turns are made up for these tests."""

import hashlib
import itertools
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from supplyledger.llm import conversation_repair as C


def brute_force(turns: list[C.Turn]) -> tuple[int, str]:
    """The cheapest edits of all, the alphabetically least of them, tried one by one."""
    inserts = [[""], ["I"], ["I", "I"]]
    options = [["D"] if t.fault in ("blank", "duplicate") else ["D", "K", "R"] for t in turns]
    best = None
    for choice in itertools.product(*options):
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "".join("I" * g + e for g, e in zip(gaps, [*choice, ""]))
            cost = sum(C.COSTS[e] for e in audit)
            cost += sum(e != "D" and t.fault == "truncated" for t, e in zip(turns, choice))
            if best is not None and (cost, audit) >= best:
                continue
            # Every inserted or renamed turn can be either of two.
            roles, rows = [""], iter(turns)
            for e in audit:
                role = None if e == "I" else next(rows).role[:1]
                if e != "D":
                    roles = [r + x for r in roles for x in (role if e == "K" else "ua")]
            if any(re.fullmatch("(s?(ua)+)?", r) for r in roles):
                best = cost, audit
    return best


def repaired(turns: list[C.Turn], open_edits: int) -> tuple[int, str]:
    repair = C.Repair(open_edits)
    edits = [e for t in turns for e in repair.add(t)]
    rest, cost = repair.finish()
    return cost, "".join(e.letter for e in [*edits, *rest])


TURNS = st.lists(
    st.builds(
        C.Turn,
        st.just(0),
        st.sampled_from(["user", "assistant", "system", " ", "tool"]),
        st.sampled_from(["Fine.", "Fine.", "not ended", " "]),
        st.sampled_from([False, False, False, True]),
    ),
    max_size=4,
)


@settings(max_examples=120, deadline=None)
@given(TURNS, st.sampled_from([1, 5, 2000]))
def test_same_edits_as_brute_force(turns, open_edits):
    assert repaired(turns, open_edits) == brute_force(turns)


def test_long_conversations_keep_few_edits_open():
    pick = random.Random(2)
    for texts, roles in ((["Yes."], ["user"]), ([" "], ["user"]), (["Yes.", "no", ""], ["user", "assistant", "system"])):
        turns = [C.Turn(i, pick.choice(roles), pick.choice(texts), False) for i in range(6000)]
        repair, edits, most = C.Repair(100), [], 0
        for turn in turns:
            edits += repair.add(turn)
            most = max(most, len(repair.lists))
        rest, cost = repair.finish()
        # If the same role always speaks, two ways to pair the turns stay open until the end.
        assert most < 500 or roles == ["user"] and texts == ["Yes."]
        assert repaired(turns, 10**9) == (cost, "".join(e.letter for e in [*edits, *rest]))


def test_equal_hashes_are_verified(monkeypatch):
    """With a hash that says nothing, every beginning looks alike and the edits themselves decide."""
    monkeypatch.setattr(C.EditLists, "PRIME", 1)
    pick = random.Random(7)
    lists = C.EditLists()
    nodes = {"": 0}
    for _ in range(300):
        start = pick.choice(list(nodes))
        letter = pick.choice("DIKR")
        nodes.setdefault(start + letter, lists.extended(nodes[start], letter))
    for a, b in itertools.product(pick.sample(sorted(nodes), 40), repeat=2):
        assert lists.comes_first(nodes[a], nodes[b]) == (a < b)


def test_tables(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."),
        (2, None, None, None), (2, 3, "user", "What is"), (2, 5, "assistant", "It."), (2, 6, "assistant", "It is."),
        (None, 1, "user", "Anyone?"),
        (4, 1, "system", "Only rules."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.selectExpr("*", "1 as place", "'x' as repeated")
    report = {r["conv_id"]: r for r in C.repair_reports(turns).collect()}
    one, two = report[1], report[2]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 0, 1, 0, 1)
    assert (one["cost"], one["audit"]) == (3, "KKDK")
    text = "system:Be brief.\nuser:Hello?\nassistant:Hi."
    assert one["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (two["gaps"], two["blank"], two["truncated"], two["illegal"], two["cost"], two["audit"]) == (1, 1, 1, 2, 6, "DKKIK")
    assert report[None]["audit"] == "KI"
    assert (report[4]["audit"], report[4]["cost"]) == ("D", 3)
    assert report[4]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    edits = C.repair_conversations(turns).where("conv_id = 2").orderBy("place").collect()
    assert [(r["edit"], r["fault"], r["old_role"], r["role"]) for r in edits] == [
        ("D", "blank", " ", None), ("K", "truncated", "user", "user"), ("K", None, "assistant", "assistant"),
        ("I", None, None, "user"), ("K", None, "assistant", "assistant"),
    ]
    assert C.repair_reports(turns.limit(0)).count() == C.repair_conversations(turns.limit(0)).count() == 0
