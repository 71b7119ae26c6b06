"""The repair of conversations, against a search over all repairs in order of cost and letters."""

import heapq
import random

import pytest
from pyspark.sql import functions as F

from mailpulse.llm import conversation_repair

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def by_search(turns):
    """Letters of the least repair of (initial, fault) turns."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return letters
        options = [(2, "I", at, FOLLOWS[last][r]) for r in "ua" if r in FOLLOWS[last]]
        if at < len(turns):
            initial, fault = turns[at]
            options.append((3, "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                late = int(fault == "truncated")
                options += [(2 + late, "R", at + 1, r) for r in "ua" if r in FOLLOWS[last]]
                options += [(late, "K", at + 1, initial)] if initial in FOLLOWS[last] else []
        for more, letter, to, role in options:
            heapq.heappush(heap, (cost + more, letters + letter, to, role))


@pytest.mark.parametrize("window", [5, 1 << 16])
def test_letters_equal_the_search(monkeypatch, window):
    monkeypatch.setattr(conversation_repair, "_WINDOW", window)
    rng = random.Random(window)
    conversations = ["".join(rng.choice("suaoSUAOwxyz") for _ in range(rng.randint(0, 20))) for _ in range(150)]
    must_go = conversation_repair._MUST_GO
    for turns, edits in zip(conversations, conversation_repair.repair_turns(conversations), strict=True):
        faults = [(must_go.get(c, c.lower()), "blank" if c in must_go else "truncated" if c.isupper() else None) for c in turns]
        assert "".join(letter for _, letter, _ in edits) == by_search(faults)


def test_repaired_rows(spark):
    # Made-up chat turns: a sound pair, a repeated turn, a blank one, and one that is cut off.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 2, "user", "Hi."), (1, 3, "user", "And then"),
            (2, None, "assistant", "No question?"), (2, 4, None, " \n"), (None, 0, "system", "Be kind."), (None, 2, "user", "Why?")]
    repaired = conversation_repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    kept = repaired.where("edit != 'D'").orderBy("place", "step").collect()
    assert [(r.role, r.text) for r in kept if r.conv_id == 1] == [("user", "Hi."), ("assistant", "Hello!")]
    reports = {r.conv_id: tuple(r)[1:8] for r in conversation_repair.report(repaired).collect()}
    assert reports == {1: (0, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 1, 0, 0, 1, 5, "IKD"), None: (1, 0, 0, 0, 0, 2, "KKI")}


def test_odd_tables(spark):
    schema = "conv_id string, turn long, role string, text string, place string, edit string"
    assert conversation_repair.report(conversation_repair.repair(spark.createDataFrame([], schema))).count() == 0
    rows = [("c", 1, "user", "x " * 50_000, "p", "e")] * 5
    repaired = conversation_repair.repair(spark.createDataFrame(rows, schema))
    assert repaired.groupBy("fault").count().where(F.col("fault") == "duplicate").first()["count"] == 4
