"""Readable reasons from weighted feature tokens.

A token line is ``tok tok ... extra date[,field,...]``: the feature tokens are the
space-separated pieces of its first comma field, less the last two (an ignored
token and the scoring date). Stop tokens are dropped, each distinct token gets
its frequency ``tf``, its dictionary norm (0 when unknown) and the weight
``sqrt(tf) * norm``, both rounded to 8 places. The 20 tokens with the highest
norm are decoded into labels; repeated labels keep their first position, empty
labels are dropped, and the first four fill four ``|``-separated slots.

Per-line work stays inside the row: frequencies come from sorting the token
array and counting runs, so no shuffle is needed until the one grouping by
``doc_id`` that ranks a line's tokens. Dictionaries are broadcast after a size
check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.text import is_integer_text
from riskweave.session import sized_broadcast
from riskweave.sources.dictionaries import (
    EVENT_LABELS_SQL,
    LABEL_DICTIONARY_SQL,
    NUMERIC_DICTIONARY_SQL,
    event_labels,
    label_dictionary,
    numeric_dictionary,
)

# Tokens removed before counting: empty, semicolon, the text null and a lone newline.
STOP_TOKENS = ("", ";", "null", "\n")

TOP_TOKENS = 20
REASON_SLOTS = 4
NORM_DECIMALS = 8

# Label texts of the decoding rules, in rule order:
# accounts linked to the ID; accounts linked to the phone;
# count of E this month ("当月" E "次数"); count of E in the last N months ("最近" N "个月" E "次数");
# count of E during time window T (T "时间" E "次数"); the user's all-time total of E ("用户历史" E "总数").
LABEL_ID_LINKS = "ID关联账号数"
LABEL_PHONE_LINKS = "手机号关联账号数"
LABEL_THIS_MONTH = ("当月", "次数")
LABEL_LAST_MONTHS = ("最近", "个月", "次数")
LABEL_TIME_WINDOW = ("时间", "次数")
LABEL_ALL_TIME = ("用户历史", "总数")


def sentence_pieces(sentence: Column) -> Column:
    """Pieces of the first comma field split on every single space, empty pieces kept."""
    return F.split(F.substring_index(sentence, ",", 1), " ", -1)


def sentence_tokens(lines: DataFrame) -> DataFrame:
    """Per line: the feature tokens (all pieces but the last two) and the scoring date (the last piece)."""
    pieces = sentence_pieces(F.col("sentence"))
    return lines.select(
        "doc_id",
        F.slice(pieces, 1, F.greatest(F.size(pieces) - 2, F.lit(0))).alias("tokens"),
        F.element_at(pieces, -1).alias("score_date"),
    )


def drop_stop_tokens(tokens: Column) -> Column:
    """Tokens without the stop tokens, order and repeats kept; the test is exact and case-sensitive."""
    return F.filter(tokens, lambda t: ~t.isin(*STOP_TOKENS))


def feature_tokens(lines: DataFrame) -> DataFrame:
    """Per line: doc_id and its feature tokens after stop tokens are removed."""
    return sentence_tokens(lines).select("doc_id", drop_stop_tokens(F.col("tokens")).alias("tokens"))


def token_counts(tokens: Column) -> Column:
    """Distinct tokens with their number of occurrences, as array<struct<token, tf>> sorted by token.

    The array is sorted once and each run of equal tokens becomes one entry.
    Every lambda reads only its own arguments: the previous token and the next
    run start are lined up beforehand with shifted slices and ``zip_with``, so
    the cost is one sort and a few linear passes per line.
    """
    s = F.array_sort(tokens)
    n = F.size(s)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(s, 1, F.greatest(n - 1, F.lit(0))))
    paired = F.zip_with(s, prev, lambda cur, before: F.struct(cur.alias("cur"), before.alias("prev")))
    numbered = F.transform(paired, lambda x, i: F.struct(x["cur"].alias("cur"), x["prev"].alias("prev"), (i + 1).alias("pos")))
    starts = F.filter(numbered, lambda x: x["prev"].isNull() | (x["cur"] != x["prev"]))
    positions = F.transform(starts, lambda x: x["pos"])
    following = F.concat(F.slice(positions, 2, F.greatest(F.size(positions) - 1, F.lit(0))), F.array(n + 1))
    runs = F.zip_with(
        starts,
        following,
        lambda a, b: F.struct(a["cur"].alias("token"), (b - a["pos"]).cast("bigint").alias("tf")),
    )
    return F.when(n > 0, runs).otherwise(F.array().cast("array<struct<token:string,tf:bigint>>"))


def with_token_counts(df: DataFrame, tokens: str = "tokens", out: str = "_counts") -> DataFrame:
    """Add ``out``: the distinct tokens of array column ``tokens`` with their occurrences."""
    return df.withColumn(out, token_counts(F.col(tokens)))


def term_frequency(lines: DataFrame) -> DataFrame:
    """One row per (doc_id, distinct feature token) with its frequency tf."""
    toks = with_token_counts(feature_tokens(lines))
    return toks.select("doc_id", F.explode("_counts").alias("_t")).select("doc_id", "_t.token", "_t.tf")


def _norms(norm_lines: DataFrame) -> DataFrame:
    return sized_broadcast(numeric_dictionary(norm_lines))


def _weighted(tf_rows: DataFrame, norms: DataFrame) -> DataFrame:
    joined = tf_rows.join(norms, "token", "left")
    norm = F.round(F.coalesce(F.col("norm"), F.lit(0.0)).cast("double"), NORM_DECIMALS)
    return joined.withColumn("norm", norm).withColumn(
        "weight", F.round(F.sqrt(F.col("tf").cast("double")) * F.col("norm"), NORM_DECIMALS)
    )


def token_weights(lines: DataFrame, norm_lines: DataFrame) -> DataFrame:
    """Per (doc_id, token): tf, norm (0 when unknown) and weight = sqrt(tf) * norm, rounded to 8 places."""
    return _weighted(term_frequency(lines), _norms(norm_lines)).select("doc_id", "token", "tf", "norm", "weight")


def unknown_tokens(lines: DataFrame, norm_lines: DataFrame) -> DataFrame:
    """Feature tokens with no norm, with the number of lines using them and their total uses."""
    tf = term_frequency(lines)
    missing = tf.join(_norms(norm_lines).select("token"), "token", "left_anti")
    return missing.groupBy("token").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"), F.sum("tf").cast("bigint").alias("n_uses")
    )


def decode_token(token: Column, window_label: Column, event_label: Column) -> Column:
    """Label of a token by the decoding rules, or empty text.

    ``window_label`` is the time-window label of the token's first part and
    ``event_label`` the event label of its second part (NULL when unknown). The
    first matching rule wins and all tests are case-sensitive.
    """
    parts = F.split(token, "_", -1)
    n = F.size(parts)
    w0 = F.get(parts, 0)
    w1 = F.get(parts, 1)
    w2 = F.get(parts, 2)
    e = F.coalesce(event_label, w1)
    short = (
        F.when(token.contains("id"), F.lit(LABEL_ID_LINKS))
        .when(token.contains("mob"), F.lit(LABEL_PHONE_LINKS))
        .otherwise(F.lit(""))
    )
    month = F.when(
        w0 == "mon0", F.concat(F.lit(LABEL_THIS_MONTH[0]), e, F.lit(LABEL_THIS_MONTH[1]))
    ).otherwise(
        F.concat(
            F.lit(LABEL_LAST_MONTHS[0]), F.substring(w0, 4, 1 << 30), F.lit(LABEL_LAST_MONTHS[1]), e,
            F.lit(LABEL_LAST_MONTHS[2]),
        )
    )
    three = (
        F.when(w0.startswith("mon") & (w2 != "0"), month)
        .when(window_label.isNotNull(), F.concat(window_label, F.lit(LABEL_TIME_WINDOW[0]), e, F.lit(LABEL_TIME_WINDOW[1])))
        .when(
            (F.length(w0) == 5) & is_integer_text(w0) & event_label.isNotNull(),
            F.concat(F.lit(LABEL_ALL_TIME[0]), e, F.lit(LABEL_ALL_TIME[1])),
        )
        .otherwise(F.lit(""))
    )
    return F.when(n <= 2, short).when(n == 3, three).otherwise(F.lit(""))


def _label_tables(label_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    windows = label_dictionary(label_lines).filter(F.col("dict_file") == "timewindow").select(
        F.col("key").alias("_w0"), F.col("label").alias("_window_label")
    )
    events = event_labels(label_lines).select(
        F.col("event_type").alias("_w1"), F.col("label").alias("_event_label")
    )
    return sized_broadcast(windows), sized_broadcast(events)


def _decode_with(rows: DataFrame, windows: DataFrame, events: DataFrame) -> DataFrame:
    parts = F.split(F.col("token"), "_", -1)
    keyed = rows.withColumn("_w0", F.get(parts, 0)).withColumn("_w1", F.get(parts, 1))
    joined = keyed.join(windows, "_w0", "left").join(events, "_w1", "left")
    out = joined.withColumn(
        "reason", decode_token(F.col("token"), F.col("_window_label"), F.col("_event_label"))
    )
    return out.drop("_w0", "_w1", "_window_label", "_event_label")


def with_reason(rows: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Add the decoded ``reason`` of column ``token`` through broadcast joins to the label tables."""
    windows, events = _label_tables(label_lines)
    return _decode_with(rows, windows, events)


def decode_reasons(lines: DataFrame, label_lines: DataFrame) -> DataFrame:
    """One row per distinct feature token with its reason label (possibly empty)."""
    tokens = feature_tokens(lines).select(F.explode("tokens").alias("token")).distinct()
    return with_reason(tokens, label_lines).select("token", "reason")


@dataclass(frozen=True)
class ReasonDictionaries:
    """The dictionaries the reasons need, prepared once: norms, time-window labels and event labels."""

    norms: DataFrame
    windows: DataFrame
    events: DataFrame


def reason_dictionaries(norm_lines: DataFrame, label_lines: DataFrame) -> ReasonDictionaries:
    """Load the norm, time-window and event-label dictionaries from their lines (size-checked broadcasts)."""
    windows, events = _label_tables(label_lines)
    return ReasonDictionaries(_norms(norm_lines), windows, events)


def _leading_tokens(weighted: DataFrame, rank_by: str, candidates: int) -> DataFrame:
    """The ``candidates`` first tokens of each line by ``rank_by`` descending, then token, with their rank."""
    w = Window.partitionBy("doc_id").orderBy(F.col(rank_by).desc(), F.col("token").asc())
    return weighted.withColumn("token_rank", F.row_number().over(w).cast("int")).filter(F.col("token_rank") <= candidates)


def _ranked_reasons(lines: DataFrame, dicts: ReasonDictionaries, rank_by: str, candidates: int) -> DataFrame:
    """Per line, the reasons of its leading tokens in rank order, as one array.

    Only the leading tokens are decoded, and grouping them keeps the
    partitioning of the ranking. Lines without tokens keep a row with an empty
    array.
    """
    toks = with_token_counts(feature_tokens(lines)).select(
        "doc_id", F.explode_outer("_counts").alias("_t")
    ).select("doc_id", "_t.token", "_t.tf")
    leading = _leading_tokens(_weighted(toks, dicts.norms), rank_by, candidates)
    decoded = _decode_with(leading, dicts.windows, dicts.events)
    item = F.when(F.col("token").isNotNull(), F.struct("token_rank", "reason"))
    grouped = decoded.groupBy("doc_id").agg(F.sort_array(F.collect_list(item)).alias("_ranked"))
    return grouped.select("doc_id", F.col("_ranked.reason").alias("_reasons"))


def top_tokens(lines: DataFrame, norm_lines: DataFrame, rank_by: str = "norm", candidates: int = TOP_TOKENS) -> DataFrame:
    """Per line, the ``candidates`` tokens with the highest norm (ties by token), with their rank."""
    toks = term_frequency(lines)
    weighted = _weighted(toks, _norms(norm_lines))
    return _leading_tokens(weighted, rank_by, candidates).select("doc_id", "token", "norm", "token_rank")


def reason_slots(labels: Column, slots: int = REASON_SLOTS) -> Column:
    """First ``slots`` non-empty labels, padded with empty strings to exactly ``slots`` entries."""
    non_blank = F.filter(labels, lambda x: x != "")
    padded = F.concat(non_blank, F.array_repeat(F.lit(""), slots))
    return F.slice(padded, 1, slots)


def first_occurrence(
    lines: DataFrame, norm_lines: DataFrame, label_lines: DataFrame, candidates: int = TOP_TOKENS
) -> DataFrame:
    """Per line: decoded labels of its top tokens in rank order, each label once at its first position."""
    ranked = _ranked_reasons(lines, reason_dictionaries(norm_lines, label_lines), "norm", candidates)
    return ranked.select("doc_id", F.array_distinct("_reasons").alias("reasons"))


def reason_slot_table(
    lines: DataFrame,
    norm_lines: DataFrame,
    label_lines: DataFrame,
    rank_by: str = "norm",
    candidates: int = TOP_TOKENS,
    slots: int = REASON_SLOTS,
) -> DataFrame:
    """Per line: the joined reasons and the separate slots slot_1 .. slot_n."""
    return slots_from_dictionaries(lines, reason_dictionaries(norm_lines, label_lines), rank_by, candidates, slots)


def slots_from_dictionaries(
    lines: DataFrame,
    dicts: ReasonDictionaries,
    rank_by: str = "norm",
    candidates: int = TOP_TOKENS,
    slots: int = REASON_SLOTS,
) -> DataFrame:
    """Reason slots of ``lines`` with dictionaries prepared beforehand (for example once per stream)."""
    ranked = _ranked_reasons(lines, dicts, rank_by, candidates)
    filled = ranked.select("doc_id", reason_slots(F.array_distinct("_reasons"), slots).alias("_s"))
    return filled.select(
        "doc_id",
        F.array_join("_s", "|").alias("reasons"),
        *[F.get(F.col("_s"), i).alias(f"slot_{i + 1}") for i in range(slots)],
    )


def top_reasons(
    lines: DataFrame,
    norm_lines: DataFrame,
    label_lines: DataFrame,
    rank_by: str = "norm",
    candidates: int = TOP_TOKENS,
    slots: int = REASON_SLOTS,
) -> DataFrame:
    """Per line: the leading reasons joined by ``|`` (``rank_by`` is ``norm`` or ``weight``)."""
    return reason_slot_table(lines, norm_lines, label_lines, rank_by, candidates, slots).select("doc_id", "reasons")


# Reference SQL (DuckDB).
_PIECES_SQL = "string_split(split_part(sentence, ',', 1), ' ')"

SENTENCE_TOKENS_SQL = (
    f"SELECT doc_id, list_slice(p, 1, greatest(len(p) - 2, 0)) AS tokens, p[-1] AS score_date"
    f" FROM (SELECT doc_id, {_PIECES_SQL} AS p FROM reason_lines)"
)

DROP_STOP_TOKENS_SQL = (
    "SELECT doc_id, list_filter(tokens, lambda t: t NOT IN ('', ';', 'null', chr(10))) AS tokens"
    f" FROM ({SENTENCE_TOKENS_SQL})"
)

TERM_FREQUENCY_SQL = (
    f"SELECT doc_id, token, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS token FROM ({DROP_STOP_TOKENS_SQL}))"
    " GROUP BY doc_id, token"
)

TOKEN_WEIGHTS_SQL = (
    "SELECT doc_id, token, tf, norm, round(sqrt(tf) * norm, 8) AS weight FROM (SELECT t.doc_id, t.token, t.tf,"
    f" round(coalesce(n.norm, 0), 8) AS norm FROM ({TERM_FREQUENCY_SQL}) t LEFT JOIN ({NUMERIC_DICTIONARY_SQL}) n"
    " ON t.token = n.token)"
)

TOP_TOKENS_SQL = (
    "SELECT doc_id, token, norm, token_rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY doc_id"
    f" ORDER BY norm DESC, token) AS INTEGER) AS token_rank FROM ({TOKEN_WEIGHTS_SQL})) WHERE token_rank <= 20"
)

UNKNOWN_TOKENS_SQL = (
    f"SELECT token, count(*) AS n_lines, sum(tf) AS n_uses FROM ({TERM_FREQUENCY_SQL})"
    f" WHERE token NOT IN (SELECT token FROM ({NUMERIC_DICTIONARY_SQL})) GROUP BY token"
)

# Label of a token from its parts p, time-window label tw and event label ev.
_DECODE_SQL = (
    f"CASE WHEN len(p) <= 2 THEN CASE WHEN contains(token, 'id') THEN '{LABEL_ID_LINKS}'"
    f" WHEN contains(token, 'mob') THEN '{LABEL_PHONE_LINKS}' ELSE '' END"
    " WHEN len(p) = 3 THEN CASE WHEN starts_with(p[1], 'mon') AND p[3] <> '0' THEN CASE WHEN p[1] = 'mon0'"
    f" THEN '{LABEL_THIS_MONTH[0]}' || coalesce(ev, p[2]) || '{LABEL_THIS_MONTH[1]}'"
    f" ELSE '{LABEL_LAST_MONTHS[0]}' || substr(p[1], 4) || '{LABEL_LAST_MONTHS[1]}' || coalesce(ev, p[2])"
    f" || '{LABEL_LAST_MONTHS[2]}' END"
    f" WHEN tw IS NOT NULL THEN tw || '{LABEL_TIME_WINDOW[0]}' || coalesce(ev, p[2]) || '{LABEL_TIME_WINDOW[1]}'"
    " WHEN length(p[1]) = 5 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND ev IS NOT NULL"
    f" THEN '{LABEL_ALL_TIME[0]}' || ev || '{LABEL_ALL_TIME[1]}' ELSE '' END ELSE '' END"
)

# Decoded rows of a query {rows} with a token column.
_WITH_REASON_SQL = (
    "SELECT r.*, " + _DECODE_SQL + " AS reason FROM (SELECT *, string_split(token, '_') AS p FROM ({rows})) r"
    f" LEFT JOIN (SELECT key AS w0, label AS tw FROM ({LABEL_DICTIONARY_SQL}) WHERE dict_file = 'timewindow') w"
    " ON r.p[1] = w.w0"
    f" LEFT JOIN (SELECT event_type AS w1, label AS ev FROM ({EVENT_LABELS_SQL})) e ON r.p[2] = e.w1"
)

DECODE_REASONS_SQL = (
    "SELECT token, reason FROM ("
    + _WITH_REASON_SQL.format(rows=f"SELECT DISTINCT unnest(tokens) AS token FROM ({DROP_STOP_TOKENS_SQL})")
    + ")"
)

# Four reason slots per line, tokens ranked by {rank} descending then token.
_TOP_REASONS_SQL = (
    "WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY {rank} DESC, token) AS rk"
    f" FROM ({TOKEN_WEIGHTS_SQL})),"
    " top AS (SELECT * FROM ranked WHERE rk <= 20),"
    " dec AS ({decoded}),"
    " firsts AS (SELECT doc_id, reason, min(rk) AS first_rk FROM dec GROUP BY doc_id, reason),"
    " labels AS (SELECT doc_id, list(reason ORDER BY first_rk) FILTER (WHERE reason <> '') AS l FROM firsts"
    " GROUP BY doc_id)"
    " SELECT r.doc_id, array_to_string(list_slice(list_concat(coalesce(labels.l, []), ['', '', '', '']), 1, 4), '|')"
    " AS reasons FROM reason_lines r LEFT JOIN labels ON r.doc_id = labels.doc_id"
)

TOP_REASONS_SQL = _TOP_REASONS_SQL.format(rank="norm", decoded=_WITH_REASON_SQL.format(rows="SELECT * FROM top"))
TOP_REASONS_BY_WEIGHT_SQL = _TOP_REASONS_SQL.format(
    rank="weight", decoded=_WITH_REASON_SQL.format(rows="SELECT * FROM top")
)
