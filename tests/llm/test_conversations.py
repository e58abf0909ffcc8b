"""The turns below are made up for the tests."""

import heapq
import random
import re

from pixflat.llm import conversations as C


def exhaustive_audit(turns):
    """The cheapest audit by trying every sequence of edits, cheapest and first in ASCII first."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, initials = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, initials + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, initials))
            if turn.fault not in ("blank", "duplicate"):
                left = cost + (3 if turn.fault else 0)
                heapq.heappush(heap, (left, audit + "K", at + 1, initials + turn.role[0]))
                for role in "ua":
                    heapq.heappush(heap, (left + 3, audit + "R", at + 1, initials + role))


def test_audit_is_the_least_of_all():
    draw = random.Random(4)
    for _ in range(400):
        roles = draw.choices(["user", "assistant", "system", " "], [4, 4, 1, 1], k=draw.randint(0, 5))
        turns = [C.Turn(role, "text", draw.choice([None, None, "blank", "duplicate", "truncated"])) for role in roles]
        assert C.cheapest_audit(turns) == exhaustive_audit(turns), turns


def test_long_conversation():
    turns = [C.Turn(("user", "assistant")[i % 2], f"{i}.", None) for i in range(3000)]
    assert C.cheapest_audit(turns) == (0, "K" * 3000)
    assert C.cheapest_audit(turns[:-1]) == (3, "K" * 2999 + "I")


def repaired(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repaired string")
    return {r["conv_id"]: r for r in C.repair_conversations(table).collect()}


def test_faults_gaps_and_repair(spark):
    found = repaired(spark, [
        (1, 0, "system", "Be brief.", ""),
        (1, 1, "user", "Why?", ""),
        (1, 4, "user", "And how?", ""),
        (1, 5, "assistant", "  \n", ""),
        (1, 6, "assistant", "Because", ""),
        (1, 7, "user", "Why?", ""),
        (2, 3, "assistant", "Hello.", ""),
        (None, None, "user", "Hi!", ""),
        (None, None, None, None, ""),
    ])
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    # an answer is inserted or a question given up; the truncated text stays at its price
    assert (one.cost, one.audit) == (4 + 4 + 3 + 3, "KKIKDKD")
    assert [tuple(t) for t in one.repaired] == [
        ("system", "Be brief."), ("user", "Why?"), ("assistant", ""), ("user", "And how?"), ("assistant", "Because"),
    ]
    assert (found[2].cost, found[2].audit, found[2].gaps) == (3, "IK", 0)
    # the null turn comes first: one space as role and text is blank and goes
    assert (found[None].audit, found[None].gaps, found[None].blank) == ("DKI", 0, 1)


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
