"""Statistics of a document's form that tell prose from junk in any language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.frames import add_columns

WINDOW_WORDS = 3
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Shares and means that do not depend on the length of the text, and the length itself.
MEASURES = (
    "log_words",
    "chars_per_word",
    "symbols_per_word",
    "dup_line_share",
    "repeat_word_share",
    "distinct_word_share",
    "same_neighbour_share",
    "upper_share",
    "digit_share",
    "marks_per_word",
    "words_per_line",
)

SCHEMA = ", ".join([f"{name} bigint" for name in COUNTS] + [f"{name} double" for name in MEASURES])


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``MEASURES`` of ``text``; all are zero for NULL and for texts without a word.

    Words end at ASCII white space. word_chars counts the characters in words,
    n_symbols those in ``SYMBOLS``. n_dup_lines counts lines with a word that
    equal an earlier line. n_repeat_words counts the words in windows of three
    words that occur at least twice in the text, the first occurrence included.
    """
    data = (text or "").encode()
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_symbols = int(by_byte[list(SYMBOLS)].sum())
    words = data.split()
    n = len(words)
    if not n:
        return [0, 0, n_symbols, 0, 0], [0.0] * len(MEASURES)
    word_chars = len(text) - int(by_byte[list(_SPACES)].sum())
    lines = [line for line in data.split(b"\n") if not line.isspace() and line]
    n_dup_lines = len(lines) - len(set(lines))

    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    n_repeat_words = _words_in_repeated_windows(ids, len(numbers))
    upper, lower = int(by_byte[65:91].sum()), int(by_byte[97:123].sum())
    marks = int(by_byte[33:48].sum() + by_byte[58:65].sum() + by_byte[91:97].sum() + by_byte[123:127].sum())
    measures = [
        float(np.log(n)),
        word_chars / n,
        n_symbols / n,
        n_dup_lines / len(lines),
        n_repeat_words / n,
        len(numbers) / n,
        float((ids[1:] == ids[:-1]).sum()) / n,
        upper / max(1, upper + lower),
        int(by_byte[48:58].sum()) / word_chars,
        marks / n,
        n / len(lines),
    ]
    return [n, word_chars, n_symbols, n_dup_lines, n_repeat_words], measures


def _words_in_repeated_windows(ids: np.ndarray, n_distinct: int) -> int:
    if len(ids) <= WINDOW_WORDS:
        return 0
    pairs = ids[:-2] * n_distinct + ids[1:-1]
    if n_distinct > 2_000_000:  # three numbers no longer fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * n_distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(len(ids), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]
    return int(covered.sum())


def measures_of(texts: list[str | None]) -> np.ndarray:
    """``MEASURES`` of each text as one row."""
    return np.array([text_statistics(text)[1] for text in texts], np.float64).reshape(-1, len(MEASURES))


def with_statistics(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` and ``MEASURES`` of each whole text."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [text_statistics(text.as_py()) for text in batch]
            counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
            measures = np.array([m for _, m in found], np.float64).reshape(-1, len(MEASURES))
            columns = [pa.array(c) for c in (*counts.T.copy(), *measures.T.copy())]
            yield pa.StructArray.from_arrays(columns, [*COUNTS, *MEASURES])

    return add_columns(docs, run, SCHEMA, column)
