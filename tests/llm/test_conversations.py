"""Repair of conversations against a search over all edit lists. The turns are made up, most of them faulty on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from wagerlens.llm import conversations as C


def expected(rows):
    """Cost, letters, and repaired lines by trying lists of edits in order of cost, then letters."""
    seen, faults = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    todo, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, read, roles, lines = heapq.heappop(todo)
        if read == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines), faults
        # Lists that stand at the same row with the same last role go on alike; the first popped is the best.
        key = read, roles[-1:]
        if key in done:
            continue
        done.add(key)

        def push(more, letter, step, role, text):
            if role is None or re.fullmatch("s?(ua)*u?", roles + role[:1]) and role:
                heapq.heappush(todo, (cost + more, letters + letter, read + step, roles + (role or "")[:1],
                                      lines if role is None else (*lines, f"{role}:{text}")))
        for role in ("user", "assistant"):
            push(5, "I", 0, role, "")
        if read < len(rows):
            push(2, "D", 1, None, "")
            if faults[read] not in ("blank", "duplicate"):
                more = 5 * (faults[read] == "truncated")
                push(more, "K", 1, rows[read][0], rows[read][1])
                for role in ("user", "assistant"):
                    push(1 + more, "R", 1, role, rows[read][1])


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(9)
    made = {}
    for i, size in enumerate([0, 1, 1, 1, 2, 2, 3, 3] * 10 + [5, 8, 12] * 15 + [150, 300]):
        made[i] = [(rng.choice(["user", "assistant"] * 4 + ["system", "tool", ""]),
                    rng.choice(["Yes.", "No!", "So it is? \n", "", " \t", "and", "a. b"]) if rng.random() < .4 else f"{rng.random()}.")
                   for _ in range(size)]
    made[999] = [("system", "Be kind.")] + [(r, f"{i}.") for i in range(40) for r in ("user", "assistant")]
    return made


@pytest.mark.parametrize("stretch", [64, 3])
def test_cheapest_and_first_edits(spark, talks, monkeypatch, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    rows = [(i, 2 * n, role, text, "x") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in C.repaired_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")).collect()}
    assert set(got) == {i for i, talk in talks.items() if talk}
    for i, r in got.items():
        cost, letters, lines, faults = expected(talks[i])
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, letters, hashlib.sha256(lines.encode()).hexdigest())
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(talks[i], talks[i][1:], strict=False)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs)
        assert r.gaps == len(talks[i]) - 1


def test_nulls_ties_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "system", "Hi."), (1, 7, "user", "Hi."), (1, 7, "user", "Hi."), (1, 9, "assistant", "Yes."),
            (None, None, None, None), (2, None, "user", None)]
    got = {r.conv_id: r for r in C.repaired_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].duplicate) == ("KKDK", 2, 1, 1)
    assert (got[2].audit, got[2].gaps, got[2].blank) == ("D", 0, 1) and got[None].audit == "D"
    assert C.repaired_conversations(spark.createDataFrame([], schema)).count() == 0


def test_time_grows_with_length():
    assert C.cheapest_edits(bytes([C.USER] * 50_000))[0] == 50_000 // 2
    assert C.cheapest_edits(b"") == (0, "")
