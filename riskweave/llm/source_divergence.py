"""Reports how far the sources of a language differ in the terms they use.

Each task builds an index of its documents in memory, from a term to the sources
that use it. When the index is full, it leaves the task as a run in order of the
terms. Spark spreads the runs over shards by a hash of the term and merges them in
order, so the frequencies of a term are added up in one pass with one term in
memory. The distance of two sources starts from what it would be if neither used any
term; the terms that they do use stream past as corrections.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.frames import map_batches, written

MIN_DOCUMENTS = 30
TOP_TERMS = 50

# Probabilities are whole numbers of billionths, after every count is raised by this much.
SCALE, SMOOTHING = 1_000_000_000, 5

# Memory for the terms of one index before it leaves the task, in bytes, and what a term takes besides its text.
INDEX_BYTES, _ENTRY_BYTES = 64 << 20, 250

# Numbers in one matrix of terms and sources, and in the sums of pairs that a task holds.
_MATRIX = 1 << 22

_RUNS = "lang string, term string, source string, count bigint, docs bigint"

# Terms consist of ASCII letters and characters outside ASCII; everything else separates them.
_TO_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, with ASCII letters in lower case."""
    return text.lower().translate(_TO_SPACES).split()


def _run(index: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The index as rows of ``_RUNS`` in order of language and term."""
    parts = []
    for (lang, source), (counts, docs) in index.items():
        n = len(counts)
        texts = pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64()), pa.array(map(docs.get, counts), pa.int64())
        parts.append(pa.table([pa.repeat(lang, n), texts[0], pa.repeat(source, n), *texts[1:]], ["lang", "term", "source", "count", "docs"]))
    if parts:
        ordered = pa.concat_tables(parts).combine_chunks().sort_by([("lang", "ascending"), ("term", "ascending")])
        yield from ordered.to_batches(max_chunksize=50_000)


def term_runs(docs: DataFrame, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Sorted runs of the indexes of ``docs`` (lang, source, text, none NULL); a term can be in many runs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                counts, docs = index.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                words = terms(text.as_py())
                distinct = set(words)
                new = [word for word in distinct if word not in counts]
                size += sum(map(len, new)) + _ENTRY_BYTES * len(new)
                counts.update(words)
                docs.update(distinct)
                if size >= index_bytes:
                    yield from _run(index)
                    index, size = {}, 0
        yield from _run(index)

    return map_batches(docs.select("lang", "source", F.col("text").cast("binary")), build, _RUNS.replace("term string", "term binary"))


def frequencies(runs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per language, each term in at least ``min_documents`` documents: lang, term, sources that use it, and their counts."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_term = None  # the last term may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            merged = _added_up(pa.concat_tables([open_term, rows]) if open_term else rows)
            n = len(merged)
            last = int(_starts(merged, "lang", "term")[-1])
            open_term = merged.slice(last, n - last)
            yield from _frequent(merged.slice(0, last), min_documents).to_batches()
        if open_term:
            yield from _frequent(open_term, min_documents).to_batches()

    # Spark's sort merges the runs of each shard.
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    merged = map_batches(shards, merge, _RUNS.replace("term string", "term binary"))
    by_source = F.array_sort(F.collect_list(F.struct("source", "count"))).alias("_found")
    found = merged.groupBy("lang", F.col("term").cast("string").alias("term")).agg(by_source)
    return found.select("lang", "term", F.col("_found.source").alias("sources"), F.col("_found.count").alias("counts"))


def _starts(rows: pa.Table, *columns: str) -> np.ndarray:
    """First row of each run of rows that are equal in ``columns``."""
    changed = np.zeros(len(rows) - 1, bool)
    for c in columns:
        changed |= pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy()
    return np.flatnonzero(np.r_[True, changed])


def _added_up(rows: pa.Table) -> pa.Table:
    """One row for each term and source of ordered ``rows``."""
    starts = _starts(rows, "term", "source", "lang")
    sums = [pa.array(np.add.reduceat(rows[c].to_numpy(), starts)) for c in ("count", "docs")]
    return pa.table([*rows.select(["lang", "term", "source"]).take(starts).columns, *sums], rows.column_names)


def _frequent(rows: pa.Table, min_documents: int) -> pa.Table:
    if not len(rows):
        return rows
    starts = _starts(rows, "lang", "term")
    in_docs = np.add.reduceat(rows["docs"].to_numpy(), starts)
    return rows.filter(pa.array(np.repeat(in_docs >= min_documents, np.diff(np.r_[starts, len(rows)]))))


def _probability(count: Column, total: Column) -> Column:
    """Smoothed share of ``count`` in ``total`` in billionths, by whole numbers of any size."""
    wide = (count.cast("decimal(20,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, total.cast("decimal(20,0)")) + 1


def probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``_probability`` of arrays: long division by steps that fit 64 bits for totals below 9e15."""
    rest, out = counts.astype(np.int64) + SMOOTHING, 0
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + rest // totals
        rest = rest % totals
    return out + 1


def _groups(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Every group (lang, source) with its number in the language and the smoothed totals of both."""
    by_source = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("_p"))
    totals = by_source.groupBy("lang", F.col("_p.sources").alias("source")).agg(F.sum("_p.counts").alias("_n"))
    n_terms = kept.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
    in_lang, smoothing = Window.partitionBy("lang"), F.col("n_terms") * SMOOTHING
    return groups.fillna(0, ["_n", "n_terms"]).select(
        "lang",
        "source",
        "n_terms",
        (F.row_number().over(in_lang.orderBy("source")) - 1).alias("number"),
        (F.col("_n") + smoothing).alias("total"),
        (F.sum("_n").over(in_lang) + smoothing).alias("lang_total"),
    )


def _overused_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """Per group, the ``top`` terms whose share exceeds that in the whole language by most."""
    in_lang = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    used = kept.select("lang", F.col("term").alias("item"), in_lang.alias("_all"), F.explode(F.arrays_zip("sources", "counts")).alias("_p"))
    used = used.select("lang", "item", "_all", F.col("_p.sources").alias("source"), F.col("_p.counts").alias("_n"))
    above = _probability(F.col("_n"), F.col("total")) - _probability(F.col("_all"), F.col("lang_total"))
    found = used.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), "item", above.alias("value"))
    return _ranked(found.filter(F.col("value") > 0)).filter(F.col("rank") <= top)


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return found.withColumn("rank", F.row_number().over(order))


class _Corrections:
    """What the terms of each source change in its distances from the others, for blocks of terms of one language."""

    def __init__(self, sources: dict[str, list[tuple[str, int]]]):
        self.numbers = {lang: {source: i for i, (source, _) in enumerate(each)} for lang, each in sources.items()}
        self.totals = {lang: np.array([max(1, total) for _, total in each], np.int64) for lang, each in sources.items()}

    def add(self, sums: dict[tuple[str, int], np.ndarray], lang: str, postings: list[tuple[list[str], list[int]]]) -> None:
        """Add the corrections of some terms to ``sums``; for a term of two sources, only those of the first."""
        numbers, totals = self.numbers[lang], self.totals[lang]
        unused, order = probabilities(np.zeros(len(totals)), totals), np.arange(len(totals))
        step = max(1, _MATRIX // len(totals))
        for at in range(0, len(postings), step):
            block = postings[at : at + step]
            counts = np.zeros((len(block), len(totals)), np.int64)
            for row, (sources, found) in zip(counts, block):
                row[[numbers[source] for source in sources]] = found
            shares = probabilities(counts, totals)
            for i in np.flatnonzero(counts.any(axis=0)).tolist():
                uses = counts[:, i] > 0
                change = np.abs(shares[uses, i, None] - shares[uses]) - np.abs(unused[i] - unused)
                change[(counts[uses] > 0) & (order < i)] = 0
                sums[lang, i] = sums.get((lang, i), 0) + change.sum(axis=0)


def _pair_corrections(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Per pair of sources of a language, by their numbers a < b: the sum of all corrections of their distance."""
    # The report has a row for each pair of sources, so the list of sources is small beside it.
    sources: dict[str, list[tuple[str, int]]] = {}
    for lang, source, total in groups.orderBy("lang", "number").select("lang", "source", "total").toLocalIterator():
        sources.setdefault(lang, []).append((source, total))
    shared = kept.sparkSession.sparkContext.broadcast(_Corrections(sources))

    def rows(sums: dict[tuple[str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, i), changes in sums.items():
            others = np.flatnonzero(changes)
            columns = [pa.array([lang] * len(others), pa.string()), np.minimum(i, others), np.maximum(i, others), changes[others]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "a", "b", "change"])

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list] = {}
            for lang, *posting in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang.setdefault(lang, []).append(posting)
            for lang, postings in by_lang.items():
                shared.value.add(sums, lang, postings)
                if sum(map(len, sums.values())) > _MATRIX:
                    yield from rows(sums)
                    sums = {}
        yield from rows(sums)

    changes = map_batches(kept.select("lang", "sources", "counts"), correct, "lang string, a bigint, b bigint, change bigint")
    return changes.groupBy("lang", "a", "b").agg(F.sum("change").alias("change"))


def _distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group, its distance from every other source of the language."""
    unused = _probability(F.lit(0), F.greatest("total", F.lit(1)))
    left = groups.select("lang", "source", "n_terms", F.col("number").alias("_i"), unused.alias("_p"))
    right = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("_j"), unused.alias("_q"))
    pairs = left.join(right, "lang").filter(F.col("_i") != F.col("_j"))
    pairs = pairs.withColumns({"a": F.least("_i", "_j").cast("bigint"), "b": F.greatest("_i", "_j").cast("bigint")})
    value = F.col("n_terms") * F.abs(F.col("_p") - F.col("_q")) + F.coalesce("change", F.lit(0))
    found = pairs.join(_pair_corrections(kept, groups), ["lang", "a", "b"], "left")
    return _ranked(found.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value")))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart from its language.

    ``docs`` has the columns lang, source and text, and may have others. A row of
    the result belongs to a language and source. In part ``pair``, item is another
    source of the language and value the distance of their term shares, summed
    over all terms of the language. In part ``term``, item is a term that the
    source uses more than the language as a whole, and value by how much; only the
    ``top_terms`` first are listed. rank counts from 1 in each part, by value and
    then by item. Terms in fewer than ``min_documents`` documents of the language
    don't count.

    NULL counts as an empty text, language or source. Repeated rows count as often
    as they occur. A language without terms has distances of 0 and no terms; an
    empty table gives an empty report.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept, _ = written(frequencies(term_runs(docs), min_documents), "source-terms")
    groups = _groups(docs, kept)
    return _distances(kept, groups).unionByName(_overused_terms(kept, groups, top_terms)).select(
        "lang", "source", "part", "item", "value", "rank"
    )


# Reference SQL (DuckDB) over a table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
uses AS (SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM uses GROUP BY lang, term HAVING count(DISTINCT d) >= 30),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT g.lang, g.source, k.term, count(u.term)::HUGEINT AS n FROM groups g JOIN kept k USING (lang)
    LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = k.term GROUP BY ALL),
shares AS (SELECT *, 1 + (1000000000 * (n + 5)) // (sum(n) OVER s + 5 * count(*) OVER s)::HUGEINT AS p
    FROM counts WINDOW s AS (PARTITION BY lang, source)),
langs AS (SELECT lang, term, 1 + (1000000000 * (sum(n)::HUGEINT + 5)) //
    (sum(sum(n)) OVER (PARTITION BY lang) + 5 * count(*) OVER (PARTITION BY lang))::HUGEINT AS q FROM counts GROUP BY lang, term),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        (SELECT coalesce(sum(abs(x.p - y.p)), 0) FROM shares x JOIN shares y USING (lang, term)
            WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares JOIN langs USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""
