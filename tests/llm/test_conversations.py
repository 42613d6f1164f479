"""Conversation repair against all possible lists of edits. All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256
from itertools import count

from clickloom.llm import conversations
from clickloom.llm.conversations import cheapest_edits, plan_repairs, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, position string, cost string"
GOOD = re.compile(r"(s?(ua)+)?")


def every_repair(faults, initials):
    """Lists of edits in order of cost, then letters, until one gives a good conversation."""
    waiting, tie = [(0, "", 0, "")], count()
    while True:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(faults) and GOOD.fullmatch(roles):
            return cost, edits
        if roles.count("s") > 1 or len(roles) > len(faults) + 3:
            continue
        steps = [(5, "I", 0, "u"), (5, "I", 0, "a")]
        if at < len(faults):
            steps.append((2, "D", 1, ""))
            if faults[at] not in "bd":
                extra = 5 * (faults[at] == "t")
                steps += [(extra, "K", 1, initials[at]), (1 + extra, "R", 1, "u"), (1 + extra, "R", 1, "a")]
        for more, edit, step, role in steps:
            heapq.heappush(waiting, (cost + more, edits + edit, at + step, roles + role))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randint(0, 5)
        faults = "".join(rng.choices("-bdt", [6, 1, 1, 2], k=n))
        initials = "".join(rng.choices("sua-", [2, 4, 4, 1], k=n))
        assert cheapest_edits(faults, initials) == every_repair(faults, initials), (faults, initials)


def test_pieces_give_the_same_as_one_search(monkeypatch):
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(3, 60)
        faults, initials = ("".join(rng.choices(letters, k=n)) for letters in ("----bdt", "uauas-"))
        whole = cheapest_edits(faults, initials)
        monkeypatch.setattr(conversations, "PIECE_TURNS", 3)
        assert cheapest_edits(faults, initials) == whole
        monkeypatch.undo()


def test_long_conversations_take_time_in_proportion():
    cost, audit = cheapest_edits("-t" * 10_000, "ua" * 10_000)
    assert len(audit) == 20_000 and cost > 0


def rows():
    rng = random.Random(4)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why?", "é."]
    made = [
        (conv, rng.choice([None, *range(6), 3000]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(texts), "x", "y")
        for conv in range(40)
        for _ in range(rng.randint(1, 7))
    ]
    return made + made[:20]


def report(turns):
    """Plain version for one conversation: faults, the edits of :func:`cheapest_edits`, and the repaired text."""
    turns = [(-1 if turn is None else turn, " " if role is None else role, " " if text is None else text) for turn, role, text in turns]
    turns.sort(key=lambda t: (t[0], t[1], sha256(t[2].encode()).digest()))
    faults, seen = "", set()
    for _, role, text in turns:
        words = re.sub(r"[ \t-\r]", "", text)
        faults += "b" if not words else "d" if (role, text) in seen else "t" if words[-1] not in ".!?" else "-"
        seen.add((role, text))
    initials = "".join(role[0] if role[0] in "sua" else "-" for _, role, _ in turns)
    cost, audit = cheapest_edits(faults, initials)
    repaired, at = [], 0
    for edit in audit:
        due = "assistant" if repaired and repaired[-1][0] == "u" else "user"
        if edit == "K":
            repaired.append(":".join(turns[at][1:]))
        elif edit == "R":
            repaired.append(f"{due}:{turns[at][2]}")
        elif edit == "I":
            repaired.append(f"{due}:")
        at += edit != "I"
    numbers = {turn for turn, _, _ in turns if turn >= 0}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, sha256("\n".join(repaired).encode()).hexdigest())


def test_reports_like_the_plain_version(spark):
    made = rows()
    found = repair_report(spark.createDataFrame(made, SCHEMA).repartition(4)).collect()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    expected = {conv: report([row[1:4] for row in made if row[0] == conv]) for conv in range(40)}
    assert {r["conv_id"]: tuple(r[name] for name in names) for r in found} == expected


def test_repaired_turns_are_good_conversations(spark):
    _, turns = plan_repairs(spark.createDataFrame(rows(), SCHEMA))
    roles = {}
    for r in turns.orderBy("conv_id", "position").collect():
        roles[r["conv_id"]] = roles.get(r["conv_id"], "") + r["role"][0]
    assert roles and all(GOOD.fullmatch(found) for found in roles.values())


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
