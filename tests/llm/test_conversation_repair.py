"""Conversation repair against all possible repairs of short conversations.  All chat turns are made up."""

import hashlib
import itertools
import re
import random

from docsync.llm.conversation_repair import CheapestRepair, repair_conversations, repair_report

SPACE = " \t\n\v\f\r"


def faults(messages):
    """The first fault of each ``(role, text)``."""
    out, seen = [], set()
    for role, text in messages:
        rest = text.strip(SPACE)
        out.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(messages):
    """``(cost, edits, repaired)`` by trying every choice of edits."""
    inserts = [tuple(("I", 2, f"{r}:") for r in roles) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    choices = []
    for (role, text), fault in zip(messages, faults(messages)):
        more = fault == "truncated"
        ways = [("D", 3, None)]
        if fault not in ("blank", "duplicate"):
            ways += [("K", more, f"{role}:{text}"), *(("R", 2 + more, f"{r}:{text}") for r in ("user", "assistant"))]
        choices += [inserts, [(w,) for w in ways]]
    best = None
    for picked in itertools.product(*choices, inserts):
        edits = [e for part in picked for e in part]
        lines = [e[2] for e in edits if e[2] is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(x[:1] if x[0] != ":" else "-" for x in lines)):
            found = (sum(e[1] for e in edits), "".join(e[0] for e in edits), "\n".join(lines))
            best = min(best or found, found)
    return best


def test_agrees_with_all_possible_repairs(spark):
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", "user"], ["Hi.", "Yes", " ", "Well?", "No \n"]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(i % 4)] for i in range(160)}
    rows = [(i, t, *m) for i, messages in conversations.items() for t, m in enumerate(messages)]
    rng.shuffle(rows)
    got = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert set(got) == {i for i, m in conversations.items() if m}
    for i, row in got.items():
        cost, audit, repaired = cheapest(conversations[i])
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(repaired.encode()).hexdigest()), conversations[i]
        found = faults(conversations[i])
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(conversations[i]))


def test_long_conversations_leave_memory_as_they_are_resolved():
    repair, held = CheapestRepair(), 0
    for i in range(20_000):
        role = ("user", "assistant")[i % 2] if i % 97 else "user"
        list(repair.add(i, role, None))
        held = max(held, len(repair.unresolved))
    assert held < 400
    assert sum(len(edits) for edits, _, _ in repair.finish()) < 400


def test_ties_that_stay_unresolved_to_the_end():
    """Only user turns: every other one gets a new role, and where the odd one goes is open until the end."""
    for n in (1, 2, 5, 3001):
        repair = CheapestRepair()
        edits = [e for i in range(n) for e in repair.add(i, "user", None)]
        audit = "".join(e for e, _, _ in [*edits, *repair.finish()])
        assert audit == ("KI" if n % 2 else "") + "KR" * (n // 2)


def test_odd_rows(spark):
    rows = [
        (1, None, "user", "Hello."), (1, 4, None, "What?"), (1, 2, "assistant", None), (1, 2, "assistant", "Fine."), (1, 2, "assistant", "Fine."),
        (None, 1, "system", "Be kind."), (3, None, "user", "One."), (3, None, "assistant", "Two."),
    ]
    messages = spark.createDataFrame([(*r, "x", 9) for r in rows], "conv_id long, turn int, role string, text string, edit string, cost int")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in repair_report(repair_conversations(messages)).collect()}
    # By turn, then by role and text: user Hello / assistant (none), Fine, Fine again / no role What.
    assert got[1] == (1, 1, 1, 3, 3 + 3 + 3, "KDKDD")
    assert got[None] == (0, 0, 0, 0, 3, "D")
    assert got[3][0] == 0
    assert repair_conversations(messages.limit(0)).count() == 0
    assert repair_report(repair_conversations(messages.limit(0))).count() == 0
