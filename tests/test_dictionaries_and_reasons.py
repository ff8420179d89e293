"""Dictionary loading and reason decoding on small made-up lines."""

from __future__ import annotations

from riskweave.operators.reasons import decode_reasons, reason_slot_table, top_reasons
from riskweave.sources.dictionaries import dictionary_rejects, event_labels, numeric_dictionary

LABELS = [
    ("event", 1, "loan"),
    ("event", 2, "login"),
    ("event_map", 1, "loan,LOAN"),
    ("event_map", 2, "login,LOGIN"),
    ("timewindow", 1, "night,NIGHT"),
]


def _labels(spark, rows=LABELS):
    return spark.createDataFrame(rows, "dict_file string, line_no bigint, line string")


def _norms(spark, rows):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(rows)], "line_no bigint, line string")


def test_numeric_dictionary_last_usable_line_wins(spark):
    norms = _norms(spark, ["a,1", "b,2,3", "", "a,4", "c,x", " d , 1e2 \r", "e,inf", "f,1.5d"])
    got = {r.token: r.norm for r in numeric_dictionary(norms).collect()}
    assert got == {"a": 4.0, "d ": 100.0, "e": float("inf")}
    rejects = {(r.line_no, r.reason) for r in dictionary_rejects(norms, _labels(spark)).collect()}
    assert {(1, "superseded"), (2, "fields"), (3, "fields"), (5, "number"), (8, "number")} <= rejects


def test_event_labels_through_lower_case(spark):
    labels = _labels(spark, [("event", 1, "Loan"), ("event", 2, "pay"), ("event_map", 1, "loan,LOAN")])
    got = {r.event_type: r.label for r in event_labels(labels).collect()}
    assert got == {"Loan": "LOAN", "loan": "LOAN", "pay": "其他"}


def test_decoding_rules(spark):
    expected = {
        "id_2": "ID关联账号数",
        "android": "ID关联账号数",
        "mob_id": "ID关联账号数",
        "mob_3": "手机号关联账号数",
        "mon0_loan_1": "当月LOAN次数",
        "mon3_loan_2": "最近3个月LOAN次数",
        "mon3_xyz_2": "最近3个月xyz次数",
        "night_login_0": "NIGHT时间LOGIN次数",
        "99999_loan_1": "用户历史LOAN总数",
        "web_1": "",
        "loan_1": "",
        "mon3_loan_0": "",
        "99999_xyz_1": "",
        "9999_loan_1": "",
        "tlen_loan_1": "",
        "id_a_b_c": "",
    }
    line = " ".join(expected) + " X 2024-01-02"
    lines = spark.createDataFrame([(1, line)], "doc_id bigint, sentence string")
    got = {r.token: r.reason for r in decode_reasons(lines, _labels(spark)).collect()}
    assert got == expected


def test_reasons_by_norm_and_by_weight(spark):
    norms = _norms(spark, ["web_1,0.9", "mon3_loan_2,0.8", "mon3_loan_5,0.7", "night_login_1,0.6", "id_2,0.5"])
    lines = spark.createDataFrame(
        [
            (1, "mon3_loan_2 mon3_loan_5 id_2 id_2 id_2 id_2 web_1 null night_login_1 oov X 2024-01-02,extra"),
            (2, "X 2024-01-02"),
        ],
        "doc_id bigint, sentence string",
    )
    by_norm = {r.doc_id: r.reasons for r in top_reasons(lines, norms, _labels(spark)).collect()}
    assert by_norm == {1: "最近3个月LOAN次数|NIGHT时间LOGIN次数|ID关联账号数|", 2: "|||"}
    by_weight = {r.doc_id: r.reasons for r in top_reasons(lines, norms, _labels(spark), rank_by="weight").collect()}
    assert by_weight == {1: "ID关联账号数|最近3个月LOAN次数|NIGHT时间LOGIN次数|", 2: "|||"}
    slots = reason_slot_table(lines, norms, _labels(spark)).filter("doc_id = 2").collect()[0]
    assert (slots.slot_1, slots.slot_2, slots.slot_3, slots.slot_4) == ("", "", "", "")
