"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from edflow.llm.dialogue_repair import cheapest_edits, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, read string, codes int"


def exhaustive(codes):
    """Least (cost, initials) over every sequence of edits up to a length that no cheapest one exceeds."""
    best = (10**9, "")

    def go(read, roles, cost, audit):
        nonlocal best
        if (cost, audit) > best and cost >= best[0]:
            return
        if read == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if len(audit) - read < len(codes) + 2:
            for role in "ua":
                go(read, roles + role, cost + 2, audit + "I")
        if read < len(codes):
            code = codes[read]
            go(read + 1, roles, cost + 3, audit + "D")
            if code != "-":
                go(read + 1, roles + code.lower(), cost + code.isupper(), audit + "K")
                for role in "ua":
                    go(read + 1, roles + role, cost + 2 + code.isupper(), audit + "R")

    best = (3 * len(codes), "D" * len(codes))
    go(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_the_least():
    for size in range(4):
        for codes in itertools.product("suaxUA-", repeat=size):
            assert cheapest_edits("".join(codes)) == exhaustive("".join(codes)), codes
    pick = random.Random(6)
    for _ in range(60):
        codes = "".join(pick.choice("suauaUAx-") for _ in range(pick.randint(4, 5)))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_a_long_conversation_is_repaired_in_one_piece():
    assert cheapest_edits("s" + "ua" * 20_000 + "u") == (2, "K" * 40_002 + "I")


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 2, "assistant", "Hi! "), (1, 2, "assistant", "Hi! "), (1, 5, "user", "Bye."),
        (2, None, "tool", "Lone."), (3, 1, "user", " \t"), (3, None, None, None), (4, 7, "user", "a."), (4, 8, "user", "b?"),
    ]
    return repair_conversations(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))


def test_faults_and_edits(repaired):
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    got = {r["conv_id"]: tuple(r[c] for c in columns) for r in repaired[0].collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 6, "KKKDKI"),
        2: (0, 0, 0, 0, 0, 3, "D"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 2, "KR"),
    }


def test_repaired_turns(repaired):
    got = sorted(tuple(r) for r in repaired[1].select("conv_id", "place", "role", "text").collect())
    assert got == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello there"), (1, 3, "assistant", "Hi! "), (1, 4, "user", "Bye."), (1, 5, "assistant", ""),
        (4, 1, "user", "a."), (4, 2, "assistant", "b?"),
    ]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conversation_digests(repaired[1]).collect()}

    assert set(digests) == {1, 4} and digests[4] == hashlib.sha256(b"user:a.\nassistant:b?").hexdigest()


def test_no_turns_give_no_rows(spark):
    found, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.count() == turns.count() == 0
