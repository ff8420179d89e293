"""Risk scores of token lines, learned from how loans ended, and reports on score and tokens.

Lines scored before ``FIRST_VALIDATION_DATE`` teach the model; later lines with a
known outcome show how good it is. An outcome is known if overdue is 1 (unpaid)
or 0 (repaid).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.reasons import drop_stop_tokens, sentence_tokens, with_reason
from riskweave.session import cut_lineage, scratch_path

FIRST_VALIDATION_DATE = "2024-01-01"
SCORE_BANDS = 10

_TOKEN_BUCKETS = 1 << 16


def dated_tokens(lines: DataFrame) -> DataFrame:
    """Per line: doc_id, score_date and the feature tokens without stop tokens."""
    return sentence_tokens(lines).select("doc_id", "score_date", drop_stop_tokens(F.col("tokens")).alias("tokens"))


def with_known_outcome(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``rows`` whose loan ended, with overdue (1 unpaid, 0 repaid)."""
    return rows.join(outcomes.filter(F.col("overdue").isin(0, 1)).select("doc_id", "overdue"), "doc_id")


def train_risk_model(lines: DataFrame, outcomes: DataFrame) -> str | None:
    """Fit a logistic regression on the tokens of early lines and store it; return its path.

    None if the early lines do not show both outcomes.
    """
    early = with_known_outcome(dated_tokens(lines).filter(F.col("score_date") < FIRST_VALIDATION_DATE), outcomes)
    training = early.select("tokens", F.col("overdue").cast("double").alias("label")).persist()
    try:
        if training.select("label").distinct().count() < 2:
            return None
        steps = [
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=_TOKEN_BUCKETS, binary=True),
            LogisticRegression(regParam=0.01, maxIter=50),
        ]
        model = Pipeline(stages=steps).fit(training)
    finally:
        training.unpersist()
    path = scratch_path(lines.sparkSession, "risk-model")
    model.save(path)
    return path


def risk_scores(lines: DataFrame, model_path: str | None) -> DataFrame:
    """Per line: risk_score, from 0 to 1, by its tokens only; 0.5 for every line without a model."""
    tokens = dated_tokens(lines).select("doc_id", "tokens")
    if model_path is None:
        return tokens.select("doc_id", F.lit(0.5).alias("risk_score"))
    scored = PipelineModel.load(model_path).transform(tokens)
    return scored.select("doc_id", vector_to_array("probability")[1].alias("risk_score"))


def _with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with ``rank``, their 0-based place in ``order``, without gathering them in one task.

    Rows are range-partitioned by the order; a row's rank is its place in its
    partition plus the sizes of the partitions before it.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_place"),
    )
    placed = cut_lineage(placed)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")
    starts = sizes.select("_part", before.alias("_before"))
    return placed.join(starts, "_part").withColumn("rank", F.col("_before") + F.col("_place")).drop("_part", "_place", "_before")


def score_bands(scores: DataFrame, lines: DataFrame, outcomes: DataFrame, bands: int = SCORE_BANDS) -> DataFrame:
    """Unpaid loans in each band of the score over the later lines with a known outcome, riskiest first.

    Bands differ in size by at most one line, larger ones first; ties in the
    score are ordered by doc_id.
    """
    late = dated_tokens(lines).filter(F.col("score_date") >= FIRST_VALIDATION_DATE).select("doc_id")
    ranked = _with_rank(with_known_outcome(late, outcomes).join(scores, "doc_id"), [F.desc("risk_score"), F.asc("doc_id")])
    n = ranked.count()
    small, larger = n // bands, n % bands
    in_larger = larger * (small + 1)
    band = F.when(F.col("rank") < in_larger, F.floor(F.col("rank") / (small + 1))).otherwise(
        larger + F.floor((F.col("rank") - in_larger) / max(small, 1))
    )
    found = ranked.groupBy((band + 1).cast("int").alias("band")).agg(
        F.count("*").alias("n_lines"),
        F.sum("overdue").cast("bigint").alias("n_overdue"),
        F.min("risk_score").alias("min_score"),
        F.max("risk_score").alias("max_score"),
    )
    everything = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    caught = F.sum("n_overdue").over(Window.orderBy("band")) / F.nullif(F.sum("n_overdue").over(everything), F.lit(0))
    return found.select(
        "band",
        "n_lines",
        "n_overdue",
        (F.col("n_overdue") / F.col("n_lines")).alias("overdue_rate"),
        caught.alias("caught_share"),
        "min_score",
        "max_score",
    )


def token_risk_weights(lines: DataFrame, outcomes: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Per token and its reason: the unpaid and repaid lines with it, and the logarithm of their smoothed ratio."""
    known = with_known_outcome(dated_tokens(lines), outcomes)
    totals = known.agg(F.count_if(F.col("overdue") == 1).alias("unpaid"), F.count_if(F.col("overdue") == 0).alias("repaid"))
    tokens = known.select("overdue", F.explode(F.array_distinct("tokens")).alias("token"))
    counted = tokens.groupBy("token").agg(
        F.count_if(F.col("overdue") == 1).alias("n_unpaid"), F.count_if(F.col("overdue") == 0).alias("n_repaid")
    )
    unpaid = (F.col("n_unpaid") + 0.5) / (totals.select("unpaid").scalar() + 1)
    repaid = (F.col("n_repaid") + 0.5) / (totals.select("repaid").scalar() + 1)
    weighted = counted.withColumn("weight", F.log(unpaid / repaid))
    return with_reason(weighted, label_lines).select("token", "reason", "n_unpaid", "n_repaid", "weight")


def token_drift(lines: DataFrame) -> DataFrame:
    """Per month: how far the use of tokens has moved from that of the lines before ``FIRST_VALIDATION_DATE``.

    psi is the population stability index over the tokens of the base or the
    month, each use count raised by a half. Tokens that a month lacks enter
    through sums over the whole base, so base tokens are never paired with
    months. Lines whose date does not start with a month are left out.
    """
    dated = dated_tokens(lines)
    early = F.col("score_date") < FIRST_VALIDATION_DATE
    base = dated.filter(early).select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("base_uses"))
    late = dated.filter(~early & F.col("score_date").rlike("^[0-9]{4}-[0-9]{2}")).withColumn("month", F.substring("score_date", 1, 7))
    used = late.select("month", F.explode("tokens").alias("token")).groupBy("month", "token").agg(F.count("*").alias("uses"))

    x, y = F.col("uses") + 0.5, F.coalesce("base_uses", F.lit(0)) + 0.5
    absent = F.log(F.lit(0.5)) - F.log(y)
    known = F.col("base_uses").isNotNull()
    month = used.join(base, "token", "left").groupBy("month").agg(
        F.sum("uses").alias("n_uses"),
        F.sum(F.when(~known, F.col("uses")).otherwise(0)).alias("unseen"),
        F.count_if(~known).alias("new_tokens"),
        F.sum(x * (F.log(x) - F.log(y)) - F.when(known, 0.5 * absent).otherwise(0.0)).alias("by_month"),
        F.sum(y * (F.log(x) - F.log(y)) - F.when(known, y * absent).otherwise(0.0)).alias("by_base"),
    )
    of_base = lambda value: F.coalesce(base.agg(value.alias("v")).scalar(), F.lit(0.0))
    n_lines = late.groupBy("month").agg(F.count("*").alias("n_lines"))
    found = n_lines.join(month, "month", "left").fillna(0, ["n_uses", "unseen", "new_tokens", "by_month", "by_base"])
    half_tokens = 0.5 * (of_base(F.count("*").cast("double")) + F.col("new_tokens"))
    of_month = (F.col("by_month") + of_base(F.sum(0.5 * absent))) / F.nullif(F.col("n_uses") + half_tokens, F.lit(0.0))
    of_early = (F.col("by_base") + of_base(F.sum(y * absent))) / F.nullif(of_base(F.sum("base_uses").cast("double")) + half_tokens, F.lit(0.0))
    return found.select(
        "month",
        "n_lines",
        F.col("n_uses").cast("bigint").alias("n_uses"),
        (F.col("unseen") / F.nullif(F.col("n_uses"), F.lit(0))).alias("unseen_share"),
        F.greatest(F.coalesce(of_month - of_early, F.lit(0.0)), F.lit(0.0)).alias("psi"),
    )


# Reference SQL (DuckDB) for the reports that do not depend on a model.
_DATED_SQL = (
    "SELECT doc_id, p[-1] AS score_date, list_filter(list_slice(p, 1, greatest(len(p) - 2, 0)),"
    " lambda t: t NOT IN ('', ';', 'null', chr(10))) AS tokens"
    " FROM (SELECT doc_id, string_split(split_part(sentence, ',', 1), ' ') AS p FROM reason_lines)"
)

TOKEN_DRIFT_SQL = (
    f"WITH d AS ({_DATED_SQL}),"
    " b AS (SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM d WHERE score_date < '2024-01-01') GROUP BY token),"
    " late AS (SELECT *, score_date[1:7] AS month FROM d WHERE score_date >= '2024-01-01' AND regexp_matches(score_date, '^[0-9]{4}-[0-9]{2}')),"
    " m AS (SELECT month, token, count(*) AS n FROM (SELECT month, unnest(tokens) AS token FROM late) GROUP BY month, token),"
    " months AS (SELECT month, count(*) AS n_lines, sum(len(tokens)) AS n_uses FROM late GROUP BY month),"
    " pairs AS (SELECT month, token FROM months, b UNION SELECT month, token FROM m),"
    " u AS (SELECT p.month, p.token, coalesce(m.n, 0) AS mn, coalesce(b.n, 0) AS bn, count(*) OVER (PARTITION BY p.month) AS t,"
    " (SELECT sum(n) FROM b) AS bu FROM pairs p LEFT JOIN m ON m.month = p.month AND m.token = p.token LEFT JOIN b ON b.token = p.token),"
    " r AS (SELECT u.month, (mn + 0.5) / (n_uses + 0.5 * t) AS p, (bn + 0.5) / (bu + 0.5 * t) AS q, CASE WHEN bn = 0 THEN mn ELSE 0 END AS unseen"
    " FROM u JOIN months ON u.month = months.month)"
    " SELECT months.month, any_value(n_lines) AS n_lines, CAST(any_value(n_uses) AS BIGINT) AS n_uses,"
    " sum(unseen) / nullif(any_value(n_uses), 0) AS unseen_share, coalesce(sum((p - q) * ln(p / q)), 0) AS psi"
    " FROM months LEFT JOIN r ON months.month = r.month GROUP BY months.month"
)
