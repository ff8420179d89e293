"""Conversation repairs against a plain search of all edits in order of cost."""

import hashlib
import heapq
import random

from riskweave.llm import conversation_repair
from riskweave.llm.conversation_repair import cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string, cost string"
LETTERS = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def by_cost(turns):
    """Cheapest edits of ``turns``, found by trying all edits by cost and then by their letters."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        needed = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, needed))
        if i < len(turns):
            turn, price = turns[i].lower(), 5 * turns[i].isupper()
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last))
            if turn != "-":
                heapq.heappush(queue, (cost + price + 1, edits + "R", i + 1, needed))
                if (last, turn) in follows:
                    heapq.heappush(queue, (cost + price, edits + "K", i + 1, turn))


def test_edits_are_the_cheapest_and_first():
    r = random.Random(3)
    for _ in range(1500):
        turns = "".join(r.choice("uauauasxUASX-") for _ in range(r.randint(0, 11)))
        assert cheapest_edits(turns) == by_cost(turns), turns


def conversation(conv_id, letters):
    """Made-up turns for the letters of the search; each has a text of its own."""
    for i, letter in enumerate(letters):
        text = "" if letter == "-" else f"turn {i}" if letter.isupper() else f"turn {i}. "
        yield conv_id, i, LETTERS.get(letter.lower(), "user"), text


def repaired_text(letters, edits):
    lines, given, last = [], conversation(0, letters), ""
    for edit in edits:
        _, _, role, text = (0, 0, "", "") if edit == "I" else next(given)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            last = role[0]
            lines.append(f"{role}:{text}")
    return "\n".join(lines)


def test_conversations_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", 5)
    r = random.Random(8)
    all_turns = {i: "".join(r.choice("uauauauasxUA-") for _ in range(r.choice([1, 4, 5, 6, 30, 120]))) for i in range(150)}
    all_turns |= {1000: "-" * 40, 1001: "s" + "-" * 20, 1002: "-" * 11 + "sua", 1003: "ua" * 50, 1004: "s" * 30}
    rows = [(*turn, "other") for i, letters in all_turns.items() for turn in conversation(i, letters)]
    found = repair_conversations(spark.createDataFrame(r.sample(rows, len(rows)), TURNS)).collect()
    assert len(found) == len(all_turns)
    for row in found:
        letters = all_turns[row.conv_id]
        assert (row.cost, row.audit) == by_cost(letters), letters
        assert row.repaired_sha256 == hashlib.sha256(repaired_text(letters, row.audit).encode()).hexdigest()


def test_faults(spark):
    # Made-up turns: a gap, a repeated row, a NULL turn, text and role, a cut text, and a blank of a repeated text.
    rows = [
        (1, 0, "user", "Hello?"),
        (1, 3, "assistant", "Hello"),
        (1, 3, "assistant", "Hello"),
        (1, None, "user", "\t\n"),
        (1, 4, "user", "\t\n"),
        (1, 5, None, None),
        (2, None, None, "Yes."),
        (None, 7, "user", "Anyone?"),
    ]
    found = {row.conv_id: row for row in repair_conversations(spark.createDataFrame([(*row, None) for row in rows], TURNS)).collect()}
    assert found[1][1:8] == (2, 3, 1, 1, 3, *by_cost("-uA---"))
    assert found[2][1:8] == (0, 0, 0, 0, 0, *by_cost("x"))
    assert found[None][1:8] == (0, 0, 0, 0, 0, *by_cost("u"))


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
