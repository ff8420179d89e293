"""Token ids of whole texts, looked up word by word, for tokenizers that ignore white space.

A tokenizer that drops white space treats the words of a text independently, so
a text's ids are those of its words in order. Words repeat, so each Python
worker remembers the ids of the words it has seen and asks the tokenizers
library for new words only.
"""

from __future__ import annotations

import gc
import os
import re
from functools import cached_property

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Latin letters, then ASCII punctuation without the apostrophe, which can start a contraction. Both parts are
# encoded on their own, so words that differ in case or punctuation share their letters' ids.
_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# Words remembered by a worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 500_000

# Letter groups and runs of marks remembered by a worker.
_REMEMBERED_PARTS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a vocabulary file in ``folder``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Maps a word to its token ids, as the bytes of little-endian 32-bit integers."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_str(content)
        self._model = self._tokenizer.model
        self._characters = byte_characters()
        self._parts: dict[str, bytes] = {"": b""}
        gc.freeze()  # these dictionaries hold no cycles, and searching them for some takes long

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        simple = _LETTERS_THEN_MARKS.fullmatch(word)
        if simple:
            ids = self._part(simple[1].lower()) + self._part(simple[2])
        else:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= _REMEMBERED_PARTS:
                self._parts.clear()
                self._parts[""] = b""
            text = part if part.isascii() else "".join(self._characters[b] for b in part.encode())
            ids = b"".join(t.id.to_bytes(4, "little") for t in self._model.tokenize(text))
            if len(part) < 100:
                self._parts[part] = ids
        return ids


class WordEncoder:
    """Encodes texts with a white-space-free tokenizer; its word memory lives as long as the Python worker."""

    def __init__(self, content: str):
        self.content = content

    def __getstate__(self):
        return {"content": self.content}

    @cached_property
    def words(self) -> WordIds:
        return WordIds(self.content)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` without added special tokens, as little-endian 32-bit integers; none for NULL."""
        return b"".join(map(self.words.__getitem__, split_words(text))) if text else b""


def split_words(text: str) -> list[str]:
    """Pieces of ``text`` between spaces and line feeds; other white space stays inside a piece."""
    return text.replace("\n", " ").split(" ")


def shared_encoder(spark: SparkSession, content: str) -> Broadcast:
    """A ``WordEncoder`` for the workers; a vocabulary file has a fixed size of a few megabytes."""
    return spark.sparkContext.broadcast(WordEncoder(content))
