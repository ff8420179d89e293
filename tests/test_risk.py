"""Risk scores, their reports, token lines, key spellings, dictionary files and the jobs between catalog tables."""

from __future__ import annotations

import math
import tempfile
from collections import Counter

import pytest

from riskweave.operators import risk
from riskweave.operators.keys import key_crosswalk
from riskweave.operators.reasons import first_occurrence, top_reasons
from riskweave.plans import jobs
from riskweave.sources.dictionaries import read_dictionary_files

from .conftest import assert_same_rows, data_root, duck

SF = "sf0.01"


def test_later_unpaid_lines_score_higher(spark):
    data = f"{data_root()}/sf0.1"
    t = jobs.Tables(spark, data)
    scores = jobs.sentence_risk_score(spark, data).cache()
    late = risk.dated_tokens(t.reason_lines).filter("score_date >= '2024-01-01'").select("doc_id")
    rows = sorted((r.risk_score, r.overdue) for r in risk.with_known_outcome(late, t.line_outcomes).join(scores, "doc_id").collect())
    unpaid = [i for i, (_, overdue) in enumerate(rows) if overdue]
    auc = (sum(unpaid) - len(unpaid) * (len(unpaid) - 1) / 2) / (len(unpaid) * (len(rows) - len(unpaid)))
    assert auc > 0.7
    assert scores.filter("risk_score between 0 and 1").count() == t.reason_lines.count()

    bands = risk.score_bands(scores, t.reason_lines, t.line_outcomes).orderBy("band").collect()
    sizes = [b.n_lines for b in bands]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert sum(b.n_overdue for b in bands) == len(unpaid) and bands[-1].caught_share == 1
    assert all(a.min_score >= b.max_score for a, b in zip(bands, bands[1:]))


def test_no_model_without_both_outcomes(spark):
    lines = spark.createDataFrame([(1, "a_b s 2023-01-01"), (2, "s 2024-01-01")], "doc_id long, sentence string")
    outcomes = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, overdue int")
    path = risk.train_risk_model(lines, outcomes)
    assert path is None and [r.risk_score for r in risk.risk_scores(lines, path).collect()] == [0.5, 0.5]
    assert risk.score_bands(risk.risk_scores(lines, path), lines, outcomes).count() == 0


def test_token_drift_equals_the_definition(spark):
    for size in (SF, "odd"):
        data = f"{data_root()}/{size}"
        expected = duck(data).execute(risk.TOKEN_DRIFT_SQL).fetchall()
        rounded = lambda rows: [tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows]
        assert_same_rows(rounded(jobs.token_drift(spark, data).collect()), rounded(expected), "token_drift")


def test_token_risk_weights(spark):
    data = f"{data_root()}/{SF}"
    t = jobs.Tables(spark, data)
    known = risk.with_known_outcome(risk.dated_tokens(t.reason_lines), t.line_outcomes).collect()
    count = {k: Counter(token for r in known if r.overdue == k for token in set(r.tokens)) for k in (0, 1)}
    total = Counter(r.overdue for r in known)
    rows = jobs.token_risk_weights(spark, data).collect()
    assert {r.token for r in rows} == {*count[0], *count[1]}
    for r in rows:
        assert (r.n_unpaid, r.n_repaid) == (count[1][r.token], count[0][r.token])
        assert math.isclose(r.weight, math.log((r.n_unpaid + 0.5) / (total[1] + 1) / ((r.n_repaid + 0.5) / (total[0] + 1))), abs_tol=1e-12)


def test_key_spellings(spark):
    # Made-up identity numbers and phones in several spellings.
    apps = spark.createDataFrame([("12345678901234567x", "+86138 0000-0000", None), (None, "１３８00000000", None)], "value string, mobile string, test_date string")
    event = [{"idnumber": "12345678901234567X", "accountmobile": ""}]
    ids = spark.createDataFrame([("short", event), ("no events", None)], "id string, id_value array<map<string,string>>")
    phones = spark.createDataFrame([("+86+8613800000000", [])], "mobile string, mobile_value array<map<string,string>>")
    found = {(r.kind, r.raw): r.canonical for r in key_crosswalk(apps, ids, phones).collect()}
    identity, phone = "12345678901234567X", "13800000000"
    assert found == {
        ("id", "12345678901234567x"): identity,
        ("id", identity): identity,
        ("id", "short"): None,
        ("id", "no events"): None,
        ("mobile", "+86138 0000-0000"): phone,
        ("mobile", "１３８00000000"): phone,
        ("mobile", "+86+8613800000000"): None,
        ("mobile", ""): None,
    }


def test_unpacked_links_equal_the_ranked_ones(spark):
    data = f"{data_root()}/{SF}"
    expected = jobs.top_links(spark, data).select("id", "apply_dt", "neighbour", "link_rank")
    found = jobs.unpack_links(spark, data)
    assert_same_rows(found.filter("link_rank IS NOT NULL").collect(), expected.collect(), "unpack_links")
    assert found.filter("link_rank IS NULL AND neighbour IS NULL").count() == jobs.entity_links(spark, data).filter("n_links = 0").count()


def test_dictionary_files_keep_every_line(spark):
    folder = tempfile.mkdtemp()
    files = {"a": "x,1\r\n\n x,2 \nlast", "b": "one\n", "c": "", "d": "\n"}
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    found = read_dictionary_files(spark, {name: f"{folder}/{name}" for name in files})
    expected = [("a", 1, "x,1\r"), ("a", 2, ""), ("a", 3, " x,2 "), ("a", 4, "last"), ("b", 1, "one"), ("d", 1, "")]
    assert sorted(map(tuple, found.collect())) == expected


def test_reasons_follow_the_rank_of_their_tokens(spark):
    lines = spark.createDataFrame([(1, "mon1_loan_1 id_2 mob_1 mon1_loan_2 x 2024-01-01"), (2, "x 2024-01-01")], "doc_id long, sentence string")
    norms = spark.createDataFrame([(1, "mob_1,nan"), (2, "id_2,5"), (3, "mon1_loan_1,7"), (4, "mon1_loan_2,1")], "line_no long, line string")
    labels = spark.createDataFrame([("event", 1, "loan"), ("event_map", 1, "loan,借款")], "dict_file string, line_no long, line string")
    month, phone, identity = "最近1个月借款次数", "手机号关联账号数", "ID关联账号数"
    found = {r.doc_id: r.reasons for r in first_occurrence(lines, norms, labels).collect()}
    assert found == {1: [phone, month, identity], 2: []}
    assert {r.doc_id: r.reasons for r in top_reasons(lines, norms, labels).collect()} == {1: f"{phone}|{month}|{identity}|", 2: "|||"}
