"""Token counts of whole texts by a map-side lookup in two tiers.

One pass over the corpus finds its most frequent words with a mergeable sketch,
so no word is shuffled. Their token counts, encoded once, are broadcast as a
compact table. A second pass adds up the counts of each text's words; words that
are not in the table are encoded by the worker that meets them and remembered
there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import add_columns, struct_array
from riskweave.llm.word_ids import WordEncoder, shared_encoder, split_words

# Words in the broadcast table, and words that the sketch follows to find them.
FREQUENT_WORDS = 10_000
TRACKED_WORDS = 50_000
_SKETCH_GROUPS = 64

_SCHEMA = "n_bytes bigint, n_tokens bigint"


def frequent_words(docs: DataFrame, column: str = "text", size: int = FREQUENT_WORDS) -> list[str]:
    """The ``size`` most frequent space-separated words of all texts, as far as the sketch can tell them apart."""
    tracked = max(size, TRACKED_WORDS)
    words = docs.select(F.explode(F.split(F.col(f"`{column}`").cast("string"), "[ \n]")).alias("word"))
    # Merging in two steps keeps the last one at a fixed number of sketches.
    by_group = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(_SKETCH_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch")
    )
    top = F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {size})")
    found = by_group.groupBy(F.lit("all")).agg(top.alias("top")).first()  # grouped, since no sketch cannot be combined
    return [row["item"] for row in found["top"] if row["item"]] if found else []


class _CountedWords(dict):
    """Token counts of the frequent words; other words are counted through the worker's memory."""

    def __init__(self, counts: dict[str, int], encoder: WordEncoder):
        super().__init__(counts)
        self._ids = encoder.words

    def __missing__(self, word: str) -> int:
        return len(self._ids[word]) // 4


def _counter(encoder: Broadcast, frequent: Broadcast):
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _CountedWords(frequent.value, encoder.value)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in (value.as_py() for value in batch):
                n_bytes.append(len((text or "").encode()))
                n_tokens.append(sum(map(lengths.__getitem__, split_words(text))) if text else 0)
            yield struct_array(_SCHEMA, [n_bytes, n_tokens])

    return count


def token_counts(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens of each whole text.

    ``tokenizer`` is the content of a vocabulary file that ignores white space.
    Special strings inside a text count as the tokenizers library takes them by
    default. A NULL or empty text has no bytes and no tokens; repeated rows are
    each counted; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    encoder = WordEncoder(tokenizer)
    lengths = {word: len(encoder.words[word]) // 4 for word in frequent_words(docs, column)}
    return add_columns(docs, _counter(shared_encoder(spark, tokenizer), spark.sparkContext.broadcast(lengths)), _SCHEMA, column)
