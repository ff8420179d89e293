"""Byte-level BPE encoding by speculation and verification, and decoding.

Exact merging replays the merge list on a word, which is slow. Instead, a greedy
longest match proposes the tokens of each new word. The proposal is what merging
gives if and only if merging two neighbouring tokens' text leaves exactly these
two tokens, for every pair of neighbours. That test runs on all pairs of a batch
at once. Only the words that fail it are merged exactly.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from riskweave.llm.frames import add_columns
from riskweave.llm.word_ids import byte_characters

SCHEMA = "ids array<int>, decoded string"

# How byte-level vocabularies cut a text before merging: contractions, letters, digits and marks, each
# with the space before it, and white space.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# The commonest units: Latin letters, then ASCII marks without the apostrophe. Two words by the pattern above.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# White space that splitting at single spaces and line feeds does not treat as the pattern above does.
_UNUSUAL = re.compile(r"[\x00-\x09\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u206f\u3000\ufeff]|[ \n]{2}|[ \n]\Z")

# Units and words remembered by a worker, and how long they may be; each memory is emptied when it is full.
REMEMBERED, REMEMBERED_CHARS = 400_000, 100

# Characters of text that are cut into words at once, and bytes from which a word is merged with a queue.
SLICE_CHARS = 2_000_000
_LONG_WORD = 60

_NEVER = 1 << 40


class ByteBpe:
    """Vocabulary, merges and word memory of a byte-level tokenizer, built once per Python worker."""

    def __init__(self, content: str):
        self.content = content

    def __getstate__(self):
        return {"content": self.content}

    @cached_property
    def _tables(self) -> "_Tables":
        return _Tables(json.loads(self.content))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; none for NULL."""
        return self._tables.encode([text or "" for text in texts])

    def decode(self, ids: np.ndarray) -> str:
        """Text of ``ids``, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self._tables.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


class _Tables:
    def __init__(self, tokenizer: dict):
        vocab = tokenizer["model"]["vocab"]
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._plain_units = not any(_PLAIN.fullmatch(token) for token in self.special)
        self.byte_ids = [vocab[c] for c in byte_characters()]

        self.merges: dict[tuple[int, int], int] = {}
        self._merged: list[int] = []
        self._made = np.full(size, -1, np.int64)
        self._left, self._right = np.zeros((2, size), np.int64)
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            left, right, new = vocab[a], vocab[b], vocab[a + b]
            self.merges[left, right] = rank
            self._merged.append(new)
            if self._made[new] < 0:
                self._made[new], self._left[new], self._right[new] = rank, left, right
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([*self.merges.values()], np.int64)[order], _NEVER)

        # Tokens that merging can reach, and -1 for their other prefixes.
        self._prefixes: dict[bytes, int] = {}
        for i in {*self.byte_ids, *self._merged}:
            token = self.token_bytes[i]
            if len(token) == 1 or self.merge(token) == [i]:
                self._prefixes[token] = i
                for end in range(len(token) - 1, 0, -1):
                    if self._prefixes.setdefault(token[:end], -1) >= 0:
                        break
        self._units: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        gc.freeze()  # these dictionaries hold no cycles, and searching them for some takes long

    def encode(self, texts: list[str]) -> list[bytes]:
        units = [self._cut(text) for text in texts]
        if len(self._units) >= REMEMBERED:
            self._units.clear()
        new = set(chain.from_iterable(units)).difference(self._units)
        if new:
            self._learn(new)
        encoded = [b"".join(map(self._units.__getitem__, each)) for each in units]
        _forget_long(self._units, new)
        return encoded

    def _cut(self, text: str) -> list[str]:
        """Units that are encoded independently: each starts at a space or line feed after a visible character.

        The space before a unit is left out, and the start of the text and units
        of texts with unusual white space are marked with a form feed instead.
        """
        if _UNUSUAL.search(text):
            return ["\f" + text]
        return ("\f" + text).replace("\n", " \n").split(" ")

    def _learn(self, units: set[str]) -> None:
        """Encode ``units`` and remember them; special strings in them become their own token."""
        pieces = {unit: self._pieces(unit[1:] if unit[0] == "\f" else unit if unit[0] == "\n" else " " + unit) for unit in units}
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        new = list({word for each in pieces.values() for word in each if isinstance(word, str) and word not in self._words})
        self._words.update(zip(new, self._encode_words([word.encode() for word in new]), strict=True))
        for unit, each in pieces.items():
            self._units[unit] = b"".join(self._words[x] if isinstance(x, str) else x for x in each)
        _forget_long(self._words, new)

    def _pieces(self, unit: str) -> list[str | bytes]:
        if self._plain_units and (plain := _PLAIN.fullmatch(unit)):
            return [part for part in plain.groups() if part]
        out, start = [], 0
        for found in self._special.finditer(unit):
            out += [*_WORD.findall(unit[start : found.start()]), self.special[found[0]].to_bytes(4, "little")]
            start = found.end()
        return out + _WORD.findall(unit[start:] if start else unit)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Propose tokens for every word, test all neighbours at once, merge the failing words exactly."""
        if not words:
            return []
        proposals = [self._longest_matches(word) for word in words]
        tokens = np.array([t for p in proposals for t in p], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(p) for p in proposals])
        inside = owner[1:] == owner[:-1]
        failed = np.unique(owner[1:][inside][~self.compatible(tokens[:-1][inside], tokens[1:][inside])])
        for i in failed.tolist():
            proposals[i] = self.merge(words[i])
        return [np.array(p, "<u4").tobytes() for p in proposals]

    def _longest_matches(self, word: bytes) -> list[int]:
        known, out, start, size = self._prefixes, [], 0, len(word)
        while start < size:
            best, best_end, end = -1, start, start + 1
            while end <= size and (found := known.get(word[start:end])) is not None:
                if found >= 0:
                    best, best_end = found, end
                end += 1
            out.append(best)
            start = best_end
        return out

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging their joined text gives the same two tokens.

        Both tokens are taken apart again in the reverse order of their merges.
        At each step, the parts that meet at the border existed at the same
        time. If these could merge before either was used up, the border would
        have gone. Equal merges run from left to right.
        """
        good = np.ones(len(left), bool)
        at, x, y = np.arange(len(left)), left, right
        x_until = y_until = np.full(len(left), _NEVER)
        while len(at):
            key = x * len(self._made) + y
            place = np.searchsorted(self._keys, key)
            rank = np.where(self._keys[place] == key, self._ranks[place], _NEVER)
            clash = (rank < x_until) & (rank <= y_until) & (rank < _NEVER)
            good[at[clash]] = False
            made_x, made_y = self._made[x], self._made[y]
            go = ~clash & ((made_x >= 0) | (made_y >= 0))
            split_x = (made_x > made_y)[go]
            at, x, y, x_until, y_until, made_x, made_y = (v[go] for v in (at, x, y, x_until, y_until, made_x, made_y))
            x, x_until = np.where(split_x, self._right[x], x), np.where(split_x, made_x, x_until)
            y, y_until = np.where(split_x, y, self._left[y]), np.where(split_x, y_until, made_y)
        return good

    def merge(self, word: bytes) -> list[int]:
        """Exact tokens of ``word``: always apply the earliest merge in the list, leftmost first."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > _LONG_WORD:
            return self._merge_long(ids)
        find = self.merges.get
        ranks = [find(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < _NEVER:
            i = ranks.index(rank)
            ids[i : i + 2] = [self._merged[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), _NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """``merge`` with a queue of the possible merges, so that the time hardly grows faster than the word."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (rank := self.merges.get((ids[i], ids[j]))) is not None:
                heapq.heappush(queue, (rank, i))

        for i, j in enumerate(after):
            offer(i, j)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j < 0 or self.merges.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self._merged[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i >= 0]


def _forget_long(memory: dict[str, bytes], new: Iterable[str]) -> None:
    """Drop those of the ``new`` entries that are too long to be remembered."""
    for text in new:
        if len(text) > REMEMBERED_CHARS:
            del memory[text]


def slices(texts: Iterable[str | None], n_chars: int = SLICE_CHARS) -> Iterator[list[str | None]]:
    """``texts`` in groups of about ``n_chars`` characters, which bounds what is split into words at once."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= n_chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_and_decode(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``docs`` with the token ids of each whole text and the text decoded from these ids.

    ``tokenizer`` is the content of a byte-level vocabulary file; its special
    strings inside a text become their special token, and decode to the same
    string. NULL and empty texts give no ids and an empty text. Repeated rows are
    each encoded; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokenizer))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared.value
        for batch in batches:
            for texts in slices(text.as_py() for text in batch):
                encoded = bpe.encode(texts)
                decoded = pa.array([bpe.decode(np.frombuffer(ids, "<u4")) for ids in encoded], pa.string())
                yield pa.StructArray.from_arrays([id_lists(encoded), decoded], ["ids", "decoded"])

    return add_columns(docs, run, SCHEMA, column)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of integers from the bytes of little-endian 32-bit integers."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)]).astype(np.int32)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends), values)
