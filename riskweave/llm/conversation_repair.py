"""Repairs the structure of conversations by the cheapest edits of their turns.

A repaired conversation is empty, or consists of pairs of a user's and an
assistant's turn, after at most one turn of the system. The edits are found by
iterative-deepening A*: a depth-first search that tries the edits in the order of
their letters, under a bound on the cost that grows until a conversation is
accepted. States that failed under a bound are remembered, so they are searched again
only with more to spend. The first accepted edits are the cheapest, and of equally
cheap ones the first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import map_batches

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# Longer conversations are searched in parts of this many turns, for every state in which a part can begin and end.
PART_TURNS = 32

# A state that costs this much more than another can't be part of the cheapest repair: two turns can be inserted instead.
_WORSE = 2 * INSERT_COST

# What a conversation has so far: nothing, a system turn, an open user turn, or whole pairs. For each, the states that
# a kept turn leads to by its role's first letter, and the role that the next turn needs if it is made to fit.
_NOTHING, _SYSTEM, _OPEN, _WHOLE = range(4)
_AFTER = ({"s": _SYSTEM, "u": _OPEN}, {"u": _OPEN}, {"a": _WHOLE}, {"u": _OPEN})
_NEEDED = ("user", "user", "assistant", "user")
_ACCEPTED = (_NOTHING, _WHOLE)
_ANY = (_NOTHING, _SYSTEM, _OPEN, _WHOLE)

# Turns are written as a letter for the search: the role's first letter, x for other roles, in upper case if the text
# is truncated; a dash stands for a turn that must go.
_MUST_GO = "-"

# Short stretches of turns whose cheapest edits set the least cost of longer ones.
_STRETCH = 4

SCHEMA = (
    "conv_id {key}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


@lru_cache(1 << 16)
def _least_cost(turns: str) -> int:
    """Least cost of a few turns in the middle of a conversation, whatever surrounds them."""
    return min(cheapest_edits(turns, start, _ANY)[0] for start in _ANY)


def _turn_cost(turn: str) -> int:
    """Least cost of one turn, whatever its neighbours."""
    return DELETE_COST if turn == _MUST_GO or turn.isupper() else REROLE_COST if turn == "x" else 0


def _least_costs(turns: str) -> list[int]:
    """Least cost of the turns from each position on, without regard to what comes before."""
    out = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        out[i] = out[i + 1] + _turn_cost(turns[i])
        if len(turns) > _STRETCH and i + _STRETCH <= len(turns):
            out[i] = max(out[i], out[i + _STRETCH] + _least_cost(turns[i : i + _STRETCH]))
    return out


@lru_cache(1 << 16)
def cheapest_edits(turns: str, start: int = _NOTHING, ends: tuple[int, ...] = _ACCEPTED, most: int | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` that lead from state ``start`` to one of ``ends``.

    None if all edits cost more than ``most``.
    """
    least, failed, n = _least_costs(turns), {}, len(turns)

    def search(i: int, state: int, left: int) -> str | None:
        if i == n and state in ends:
            return ""
        if left < least[i] or failed.get((i, state), -1) >= left:
            return None
        steps = [(INSERT, INSERT_COST, i, _AFTER[state][_NEEDED[state][0]])]
        if i < n:
            turn = turns[i]
            steps.insert(0, (DELETE, DELETE_COST, i + 1, state))
            if turn != _MUST_GO:
                price = TRUNCATED_COST if turn.isupper() else 0
                if turn.lower() in _AFTER[state]:
                    steps.append((KEEP, price, i + 1, _AFTER[state][turn.lower()]))
                steps.append((REROLE, price + REROLE_COST, i + 1, steps[1][3]))
        for letter, cost, after, then in steps:
            if cost <= left and (rest := search(after, then, left - cost)) is not None:
                return letter + rest
        failed[i, state] = left
        return None

    bound = least[0]
    while most is None or bound <= most:
        found = search(0, start, bound)
        if found is not None:
            return bound, found
        bound += 1
    return None


@dataclass
class _Way:
    """The cheapest edits that lead to one state: their cost, letters, and the digest of the repaired turns."""

    cost: int = 0
    letters: list[str] = field(default_factory=list)
    digest: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    is_empty: bool = True

    def then(self, start: int, cost: int, letters: str, turns: list[tuple[str, str]]) -> _Way:
        digest, is_empty = self.digest.copy(), self.is_empty
        for turn in repaired(turns, letters, start):
            digest.update(("" if is_empty else "\n").encode() + ":".join(turn).encode())
            is_empty = False
        return _Way(self.cost + cost, [*self.letters, letters], digest, is_empty)


def repaired(turns: list[tuple[str, str]], letters: str, state: int = _NOTHING) -> Iterator[tuple[str, str]]:
    """Role and text of the turns that the edits ``letters`` make of ``turns`` (role, text)."""
    given = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(given)
        if letter == DELETE:
            continue
        role = role if letter == KEEP else _NEEDED[state]
        state = _AFTER[state][role[0]]
        yield role, text


class _Conversation:
    """Reads the turns of one conversation in order and finds its repair; holds ``PART_TURNS`` turns at a time."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.n_numbers = 0
        self.first = self.last = self.initial = None
        self.ways = {_NOTHING: _Way()}
        self.committed: list[str] = []
        self.turns: list[tuple[str, str]] = []
        self.letters: list[str] = []

    def add(self, number: int | None, role: str, text: str, is_repeat: bool) -> None:
        if number is not None and number != self.last:
            self.first, self.last, self.n_numbers = number if self.first is None else self.first, number, self.n_numbers + 1
        initial, ending = role[:1], text.rstrip(" \t\n\v\f\r")[-1:]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        fault = "blank" if not ending else "duplicate" if is_repeat else "truncated" if ending not in ".!?" else None
        if fault:
            self.faults[fault] += 1
        letter = initial if initial and initial in "sua" else "x"
        if len(self.turns) == PART_TURNS:
            self._search(_ANY)
        self.turns.append((role, text))
        self.letters.append(_MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)

    def _search(self, ends) -> None:
        """Extend the cheapest ways by the turns held, to each of ``ends``."""
        turns, found = "".join(self.letters), {}
        least = None
        for end in sorted(ends, reverse=True):
            for start, way in self.ways.items():
                most = None if least is None else least + _WORSE - way.cost
                edits = cheapest_edits(turns, start, (end,), most) if most is None or most >= 0 else None
                if edits is None:
                    continue
                cost = way.cost + edits[0]
                least = cost if least is None else min(least, cost)
                key = (cost, "".join([*way.letters, edits[1]]))
                if end not in found or key < found[end][0]:
                    found[end] = (key, start, edits)
        self.ways = {end: self.ways[start].then(start, *edits, self.turns) for end, (_, start, edits) in found.items()}
        self.turns, self.letters = [], []
        # All ways soon begin with the same edits, which no longer need comparing.
        while all(way.letters for way in self.ways.values()) and len({way.letters[0] for way in self.ways.values()}) == 1:
            self.committed.append(next(iter(self.ways.values())).letters[0])
            for way in self.ways.values():
                del way.letters[0]

    def result(self) -> list:
        if self.ways.keys() == {_NOTHING} and not self.committed and not self.ways[_NOTHING].letters:
            cost, letters = cheapest_edits("".join(self.letters))
            way = _Way().then(_NOTHING, cost, letters, self.turns)
        else:
            self._search(_ACCEPTED)
            way = min(self.ways.values(), key=lambda way: (way.cost, "".join(way.letters)))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.n_numbers
        return [gaps, *self.faults.values(), self.illegal, way.cost, "".join([*self.committed, *way.letters]), way.digest.hexdigest()]


def with_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``is_repeat``, which marks turns whose role and text the conversation has already."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *columns).withColumn("is_repeat", earlier > 1)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    gaps counts the missing turn numbers, illegal the neighbours whose roles can't
    follow each other. blank, duplicate and truncated count turns by their first
    fault: no visible character, a role and text seen before, no closing mark at the
    end. Blank and duplicate turns must go. audit has a letter for each edit: D
    deletes a turn, I inserts an empty one, K keeps a turn and R gives it the role
    that fits. repaired_sha256 is the digest of the repaired turns, as lines of
    ``role:text``.

    Turns are read in the order of their number, NULL first, then by role and text.
    A NULL role or text is a blank; turns with a NULL conv_id form one
    conversation; repeated rows are duplicates. An empty table gives no rows. A
    conversation is read as a stream, so it may be longer than the memory.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = SCHEMA.format(key=key)
    names = [column.split()[0] for column in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation, done = None, None, []
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, number, role, text, is_repeat in zip(*(column.to_pylist() for column in batch.columns)):
                if conversation is None or conv != current:
                    if conversation:
                        done.append([current, *conversation.result()])
                    current, conversation = conv, _Conversation()
                conversation.add(number, role, text, is_repeat)
            if done:
                yield _rows(done, names, kind)
                done = []
        if conversation:
            yield _rows([[current, *conversation.result()]], names, kind)

    ordered = with_order(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return map_batches(ordered, repair, schema)


def _rows(done: list[list], names: list[str], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds, strict=True)], names)
