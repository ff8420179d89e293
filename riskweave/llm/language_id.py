"""Language identification by the nearest centroid.

A text becomes a TF-IDF vector of its letter pairs and triples. Each language is
described by several centroids, clustered from training texts, since a language
may appear in different styles. The text takes the language of the centroid with
the highest cosine. It is rejected if even this one is much farther than texts of
its length are from their own centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import add_columns, share_of, struct_array

UNDETERMINED = "und"

# Texts used for training, shared evenly by the languages; with fewer texts of a language, all are used.
TRAINING_DOCUMENTS = 4_000

_BUCKETS = 4096
_CLUSTERS = 4

# Texts are compared with training texts in the same class of length, in letters.
_LENGTHS = np.array([20, 60, 200, 1000])

# A class with fewer training texts is filled up with the beginnings of longer ones.
_CLASS_TEXTS = 20

# Longer texts whose beginnings are used, and the characters kept of each.
_STARTS, _START_CHARS = 500, 2000

SCHEMA = "lang_pred string, score double, rejected boolean"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def letter_groups(text: str | None) -> tuple[np.ndarray, int]:
    """Hashed counts of the letter pairs and triples of ``text``, and its number of letters.

    Case is ignored, and anything between letters counts as one kind of gap.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    is_letter = _letters()[codes]
    codes = np.where(is_letter, codes, 0).astype(np.uint32)
    codes = np.concatenate([[0], codes[(codes > 0) | np.r_[True, is_letter[:-1]]] if len(codes) else codes, [0]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - 12)
    counts = np.bincount(pairs * np.uint32(0x165667B1) >> shift, minlength=_BUCKETS)
    counts += np.bincount(triples * np.uint32(0x165667B1) >> shift, minlength=_BUCKETS)
    return counts.astype(np.float32), int(is_letter.sum())


def _unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class CentroidModel:
    """IDF weights, unit centroids with their languages, and the lowest accepted cosine for each class of length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    lowest: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit_rows(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine and rejection of each text; texts without a letter are undetermined and rejected."""
        names, scores, rejected = [], [], []
        for at in range(0, len(texts), 256):
            found = [letter_groups(text) for text in texts[at : at + 256]]
            sizes = np.array([n for _, n in found])
            if not self.languages:
                best, nearest = np.zeros(len(found)), None
            else:
                cosines = self.vectors(np.stack([counts for counts, _ in found])) @ self.centroids.T
                nearest, best = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
            known = (sizes > 0) & (nearest is not None)
            names += [self.languages[nearest[i]] if ok else UNDETERMINED for i, ok in enumerate(known)]
            scores += np.where(known, best, 0.0).astype(float).tolist()
            rejected += (~known | (best < self.lowest[np.searchsorted(_LENGTHS, sizes)])).tolist()
        return names, scores, rejected


def _clusters(rows: np.ndarray, n: int) -> np.ndarray:
    """Unit centroids of ``rows`` by k-means on the cosine, started from rows far from each other."""
    centroids = _unit_rows(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(n, len(rows)):
        centroids = np.vstack([centroids, rows[(rows @ centroids.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit_rows(np.stack([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)]))
    return centroids


def _beginnings(starts: list[str], shortest: int, longest: int) -> np.ndarray:
    """Letter groups of ``starts``, cut to lengths spread from ``shortest`` to ``longest`` letters."""
    found = []
    for i, start in enumerate(starts):
        ends = np.flatnonzero([c.isalpha() for c in start])
        n = shortest + i % (longest - shortest + 1)
        if len(ends) >= n:
            found.append(letter_groups(start[: ends[n - 1] + 1])[0])
    return np.array(found, np.float32).reshape(-1, _BUCKETS)


def fit_centroids(counts: np.ndarray, sizes: np.ndarray, languages: np.ndarray, starts: np.ndarray) -> CentroidModel:
    """Model from the letter groups, the letters, the language and the first characters of training texts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = CentroidModel(idf, np.zeros((0, _BUCKETS), np.float32), [], np.zeros(len(_LENGTHS) + 1))
    if not len(counts):
        return model
    rows = model.vectors(counts)
    for language in np.unique(languages):
        found = _clusters(rows[languages == language], _CLUSTERS)
        model.centroids = np.vstack([model.centroids, found])
        model.languages += [str(language)] * len(found)
    own = (rows @ model.centroids.T).max(axis=1)
    classes = np.searchsorted(_LENGTHS, sizes)
    for i in range(len(_LENGTHS) + 1):
        near = own[classes == i]
        if len(near) < _CLASS_TEXTS and i < len(_LENGTHS):
            longer = starts[classes > i]
            cut = _beginnings(longer[:: len(longer) // _STARTS + 1].tolist(), int(_LENGTHS[i - 1]) + 1 if i else 1, int(_LENGTHS[i]))
            near = np.concatenate([near, (model.vectors(cut) @ model.centroids.T).max(axis=1)])
        # Half of what nearly all training texts of this length reach; shorter classes never ask for more.
        # Longer texts are nearer to their centroid, so a class without enough texts can ask for what the one before does.
        if len(near) >= _CLASS_TEXTS or i == 0:
            model.lowest[i] = np.quantile(near if len(near) else own, 0.01) / 2
        else:
            model.lowest[i] = model.lowest[i - 1]
    model.lowest = np.minimum.accumulate(model.lowest[::-1])[::-1]
    return model


def train(docs: DataFrame, key: str = "doc_id", column: str = "text", language: str = "lang") -> CentroidModel:
    """Fit centroids to ``docs`` with a language; rows without one, or without a letter, are left out.

    A hash of ``key`` picks the sample of each language.
    """
    known = docs.filter(F.col(language).isNotNull() & F.col(column).isNotNull())
    totals = {row[0]: row[1] for row in known.groupBy(language).count().collect()}
    share = F.lit(0.0)
    for name, n in totals.items():
        share = F.when(F.col(language) == name, min(1.0, TRAINING_DOCUMENTS / len(totals) / n)).otherwise(share)
    sample = known.filter(share_of(key, share)).select(column, F.col(language).alias("_language"))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [letter_groups(text.as_py()) for text in batch]
            counts = pa.array([counts.tobytes() for counts, _ in found], pa.binary())
            starts = pa.array([(text.as_py() or "")[:_START_CHARS] for text in batch], pa.string())
            yield pa.StructArray.from_arrays([counts, pa.array([n for _, n in found], pa.int64()), starts], ["counts", "letters", "start"])

    found = add_columns(sample, run, "counts binary, letters bigint, start string", column).filter("letters > 0")
    table = found.select("_language", "letters", "counts", "start").toPandas().sort_values(["_language", "letters", "counts", "start"])
    counts = np.frombuffer(b"".join(table["counts"]), np.float32).reshape(-1, _BUCKETS)
    return fit_centroids(counts, table["letters"].to_numpy(np.int64), table["_language"].to_numpy(str), table["start"].to_numpy(object))


def with_languages(docs: DataFrame, model: CentroidModel, column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected`` for each whole text.

    NULL texts and texts without a letter are undetermined, score 0 and are
    rejected. Equally near centroids are decided by the language's name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield struct_array(SCHEMA, list(shared.value.predict(batch.to_pylist())))

    return add_columns(docs, run, SCHEMA, column)
