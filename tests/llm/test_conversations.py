import hashlib
import itertools
import random

import pytest

from eventide.llm import conversations
from eventide.llm.conversations import Repair

SCHEMA = "conv_id long, turn int, role string, text string, place string, content int"


def brute_force(turns):
    """Tries every list of edits with at most one insertion between turns, on (role, text) pairs."""
    faults, seen = [], set()
    for role, text in turns:
        spoken = text.rstrip(" \t\n\x0b\f\r")
        faults.append("b" if not spoken else "d" if (role, text) in seen else "t" if spoken[-1] not in ".!?" else "-")
        seen.add((role, text))
    best = []
    inserts = ["", "u", "a"]
    for edits in itertools.product("KRrD", repeat=len(turns)):
        if any(edit != "D" and fault in "bd" for edit, fault in zip(edits, faults)):
            continue
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            cost, audit, result = 0, "", []
            for i, new in enumerate(added):
                cost, audit = cost + 5 * len(new), audit + "I" * len(new)
                result += [({"u": "user", "a": "assistant"}[one], "") for one in new]
                if i < len(turns):
                    edit, (role, text) = edits[i], turns[i]
                    audit += edit.upper()
                    cost += {"K": 0, "D": 2}.get(edit, 1) + 5 * (edit != "D" and faults[i] == "t")
                    if edit != "D":
                        result.append((role if edit == "K" else "user" if edit == "R" else "assistant", text))
            initials = "".join(role[:1] or "?" for role, _ in result).removeprefix("s")
            if initials == "ua" * (len(initials) // 2) and (initials or not result):
                best.append((cost, audit, "\n".join(f"{role}:{text}" for role, text in result)))
    cost, audit, text = min(best)
    return [*(faults.count(x) for x in "bdt"), cost, audit, hashlib.sha256(text.encode()).hexdigest()]


def test_the_cheapest_edits_win(spark):
    """The turns are made up for the test."""
    pick = random.Random(5)
    talks = [[(pick.choice(["system", "user", "assistant", "user", "assistant", "tool"]),
               pick.choice(["Hi.", "Yes!", "So?", "and then", " "])) for _ in range(pick.randrange(1, 4))] for _ in range(80)]
    rows = [(i, t, role, text, "x", 1) for i, talk in enumerate(talks) for t, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    found = {r.conv_id: r for r in Repair(spark.createDataFrame(rows, SCHEMA)).report().collect()}
    assert len(found) == len(talks)
    for i, talk in enumerate(talks):
        r = found[i]
        assert [r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256] == brute_force(talk), talk
        pairs = [a[0][0] + b[0][0] for a, b in zip(talk, talk[1:])]
        assert r.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs) and r.gaps == 0


def test_pieces_give_the_same_edits_as_the_whole(spark, monkeypatch):
    """One made-up conversation is far longer than the others, and its turns have gaps."""
    pick = random.Random(6)
    rows = [(7, 3 * t, pick.choice(["user", "assistant"]), f"{pick.randrange(400)}{pick.choice('.!,')}", "x", 1)
            for t in range(500)] + [(8, 0, "user", "Hi.", "x", 1), (8, 1, "assistant", "Hi.", "x", 1)]
    frame = spark.createDataFrame(rows, SCHEMA)
    whole = {r.conv_id: r for r in Repair(frame).report().collect()}
    monkeypatch.setattr(conversations, "PIECE_BITS", 3)
    assert {r.conv_id: r for r in Repair(frame).report().collect()} == whole
    assert whole[7].gaps == 2 * 499 and whole[8].audit == "KK"


def test_repaired_turns(spark):
    rows = [(1, 4, "user", "Thanks.", "x", 1), (1, 0, "system", "Be brief.", "x", 1), (1, 1, "user", "Why?", "x", 1),
            (1, 2, "user", "Because.", "x", 1), (1, 3, "user", "Why?", "x", 1)]
    result = Repair(spark.createDataFrame(rows, SCHEMA)).turns().orderBy("number").collect()
    assert [(r.turn, r.role, r.text) for r in result] == [
        (0, "system", "Be brief."), (2, "user", "Because."), (4, "assistant", "Thanks.")]


@pytest.mark.parametrize("ids", [[1, 2, None], []])
def test_odd_turns(spark, ids):
    rows = [(1, None, None, None, None, None), (1, None, "", "a.", "x", 1), (None, 1, "user", "Hi.", "x", 1),
            (1, 5, "user", "long " * 50_000 + ".", "x", 1), (1, 5, "user", "long " * 50_000 + ".", "x", 1)]
    frame = spark.createDataFrame(rows if ids else [], SCHEMA)
    found = Repair(frame).report(spark.createDataFrame([(i,) for i in ids], "conv_id long")).orderBy("conv_id").collect()
    empty = hashlib.sha256(b"").hexdigest()
    if ids:
        assert [(r.conv_id, r.gaps, r.blank, r.duplicate) for r in found] == [(1, 0, 1, 1), (2, 0, 0, 0)]
        assert found[0].audit == "RDRD" and found[1][1:] == (0, 0, 0, 0, 0, 0, "", empty)
    else:
        assert found == []
