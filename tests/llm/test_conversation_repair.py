"""Cheapest repairs compared with a search over all edits; the turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from sharelens.llm import conversation_repair
from sharelens.llm.conversation_repair import Repairs, repair_conversations

EMPTY = hashlib.sha256(b"").hexdigest()


def search_all(turns):
    """The first repair by cost, then letters, found by trying them in that order."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, place, state, said = heapq.heappop(heap)
        if place == len(turns) and state in ("", "a"):
            return cost, letters, hashlib.sha256("\n".join(said).encode()).hexdigest()
        if (place, state) in seen:
            continue
        seen.add((place, state))
        due = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 3, letters + "I", place, due[0], (*said, f"{due}:")))
        if place < len(turns):
            role, text, fault = turns[place]
            heapq.heappush(heap, (cost + 4, letters + "D", place + 1, state, said))
            if fault not in ("blank", "duplicate"):
                stays = cost + 3 * (fault == "truncated")
                heapq.heappush(heap, (stays + 3, letters + "R", place + 1, due[0], (*said, f"{due}:{text}")))
                if role[:1] == due[0] or not state and role[:1] == "s":
                    heapq.heappush(heap, (stays, letters + "K", place + 1, role[:1], (*said, f"{role}:{text}")))


@pytest.mark.parametrize("block", [1, 3, 100])
def test_repairs_are_the_cheapest_and_first(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    draw = random.Random(block)
    for _ in range(1_000):
        roles = draw.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""]])
        faults = ["blank", "duplicate", "truncated", None, None, None]
        turns = [(draw.choice(roles), str(i), draw.choice(faults)) for i in range(draw.randint(0, 9))]
        repairs = Repairs()
        for turn in turns:
            repairs.add(*turn)
        assert repairs.result() == search_all(turns)


def test_faults_and_repairs_of_whole_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi. "),
        (2, 4, "user", "Is it?"), (2, 1, "user", "Is it?"), (2, 2, "assistant", "It is"),
        (3, None, None, None),
        (4, None, "user", " \n"), (4, 7, None, "Odd."),
        (None, 1, "user", "Ends "), (5, 1, "user", "Twice."), (5, 1, "user", "Twice."),
        *[(6, i, "user" if i % 2 else "assistant", f"{i} " + "long " * 500 + ".") for i in range(1, 1_001)],
    ]
    schema = "conv_id bigint, turn int, role string, text string, cost string"
    rows = repair_conversations(spark.createDataFrame([(*t, "x") for t in turns], schema)).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(rows) == 7
    said = "system:Be brief.\nuser:Hello!\nassistant:Hi. "
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", hashlib.sha256(said.encode()).hexdigest())
    assert found[2][:7] == (1, 0, 1, 1, 0, 7, "KKD")
    assert found[3] == (0, 0, 0, 0, 0, 0, "", EMPTY)
    assert found[4][:7] == (0, 1, 0, 0, 1, 8, "DD")
    assert found[None][:7] == (0, 0, 0, 1, 0, 4, "D")
    assert found[5][:7] == (0, 0, 1, 0, 1, 7, "KDI")
    assert found[6][:7] == (0, 0, 0, 0, 0, 0, "K" * 1_000)
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
