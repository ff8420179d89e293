"""Distances between sources and the terms that set them apart, against reference SQL."""

import os

import duckdb
import numpy as np
import pytest

from riskweave.llm import source_divergence
from riskweave.llm.jobs import source_divergence as report
from tests.conftest import assert_same_rows

DATA = os.environ["TEST_DATA_DIR"]


def by_sql(documents):
    con = duckdb.connect()
    con.register("documents", documents) if not isinstance(documents, str) else con.execute(f"CREATE VIEW documents AS SELECT * FROM '{documents}'")
    return con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, folder):
    assert_same_rows(map(tuple, report(spark, f"{DATA}/{folder}").collect()), by_sql(f"{DATA}/{folder}/documents.parquet"), folder)


def test_odd_documents_and_small_memories(spark, monkeypatch):
    # Made-up texts: marks inside words, letters outside ASCII, a long text, missing values, a language without frequent terms.
    rows = [("en", f"s{i % 3}", "It's É é ÉTÉ x9y\x7fz " + "rare " * (i % 2) + "long" * i, i) for i in range(70)]
    rows += [("en", "s0", "the " * 20_000, 0), ("en", "silent", None, 1), (None, None, "alone", 2), ("fr", "a", "un", 3), ("fr", "b", "", 4)]
    rows += [(None, "x", "alone again", 5)] * 40
    docs = spark.createDataFrame(rows, "lang string, source string, text string, count int").repartition(5)
    expected = by_sql(docs.toPandas())
    assert {row[2] for row in expected} == {"pair", "term"}
    assert_same_rows(map(tuple, source_divergence.source_divergence(docs).collect()), expected)
    monkeypatch.setattr(source_divergence, "_MATRIX", 2)
    runs = source_divergence.term_runs(docs.fillna("").select("lang", "source", "text"), index_bytes=1000)
    assert runs.count() > 300
    monkeypatch.setattr(source_divergence, "term_runs", lambda _: runs)
    assert_same_rows(map(tuple, source_divergence.source_divergence(docs).collect()), expected)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_probabilities_are_exact_for_large_counts():
    counts, totals = [0, 7, 10**12, 8 * 10**15], [5, 10**6 + 7, 3 * 10**12 + 1, 8 * 10**15 + 5]
    expected = [1 + 10**9 * (n + 5) // total for n, total in zip(counts, totals)]
    assert source_divergence.probabilities(np.array(counts), np.array(totals)).tolist() == expected
