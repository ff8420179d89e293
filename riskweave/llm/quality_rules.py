"""Readable quality rules, learned from labelled documents.

Sequential covering finds one rule after the other. A rule is a conjunction of
thresholds on document statistics that picks out poor documents. It grows on one
part of the labelled documents and is pruned on the other; the poor documents it
finds are then set aside. The rules become one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.quality_model import training_sample
from riskweave.llm.statistics import MEASURES, with_statistics

# Texts with fewer words, or in which repeated windows hold a larger share of the words, fail in any case.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# A rule is kept if at least this share of the documents it matches in the pruning part is poor.
MIN_PRECISION = 0.9
MAX_CONDITIONS = 4


@dataclass(frozen=True)
class Condition:
    """A threshold on one measure; ``above`` says on which side of it a value fits."""

    measure: str
    above: bool
    threshold: float

    def fits(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.measure] > self.threshold if self.above else rows[self.measure] <= self.threshold

    def column(self) -> Column:
        return F.col(self.measure) > self.threshold if self.above else F.col(self.measure) <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _fits(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    fits = np.ones(len(next(iter(rows.values()))), bool)
    for condition in rule:
        fits &= condition.fits(rows)
    return fits


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the condition that gains most information about poor documents until only these are left."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < MAX_CONDITIONS and (~poor[inside]).any():
        before = np.log2(poor[inside].mean())
        best_gain, best = 1e-9, None
        for measure, values in rows.items():
            for threshold in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    condition = Condition(measure, above, float(threshold))
                    fits = inside & condition.fits(rows)
                    hits = int(poor[fits].sum())
                    if hits and (gain := hits * (np.log2(hits / fits.sum()) - before)) > best_gain:
                        best_gain, best = gain, condition
        if best is None:
            break
        rule += (best,)
        inside &= best.fits(rows)
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """The leading conditions of ``rule`` that tell poor documents best on documents it was not grown on."""

    def worth(size: int) -> float:
        fits = _fits(rule[:size], rows)
        return (int(poor[fits].sum()) - int((~poor[fits]).sum())) / max(1, int(fits.sum()))

    return rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))] if rule else rule


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, max_rules: int = 12) -> list[Rule]:
    """Ordered rules for poor documents; none if there are no poor or no other documents."""
    rules: list[Rule] = []
    order = np.random.default_rng(7).permutation(len(poor))
    while len(rules) < max_rules:
        grow, check = order[: 2 * len(order) // 3], order[2 * len(order) // 3 :]
        if not poor[grow].any() or poor[grow].all():
            break
        part = lambda at: ({m: v[at] for m, v in rows.items()}, poor[at])
        rule = _prune(_grow(*part(grow)), *part(check))
        if not rule:
            break
        fits = _fits(rule, {m: v[check] for m, v in rows.items()})
        if not fits.any() or poor[check][fits].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        order = order[~_fits(rule, {m: v[order] for m, v in rows.items()})]
    return rules


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", column: str = "text") -> list[Rule]:
    """Learn rules from the labelled ``docs``; ``labels`` holds ``key`` and quality (1 good, 0 poor)."""
    sample = training_sample(docs.select(key, column), labels, key)
    found = with_statistics(sample, column).select("_label", *MEASURES).toPandas()
    found = found.sort_values(list(found.columns))  # the order of rows must not change the rules
    return learn_rules({m: found[m].to_numpy(float) for m in MEASURES}, found["_label"].to_numpy() == 0)


def first_rule(rules: list[Rule]) -> Column:
    """Text of the first rule that a document fits, from its statistics; NULL if it fits none."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        fits = rule[0].column()
        for condition in rule[1:]:
            fits = fits & condition.column()
        verdict = F.when(fits, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def with_verdicts(docs: DataFrame, rules: list[Rule], column: str = "text") -> DataFrame:
    """``docs`` with their statistics, ``base_failed``, ``failed_rule`` and ``kept``.

    A document fails the base test if it has fewer than ``MIN_WORDS`` words or if
    over ``MAX_REPEAT_PERCENT`` percent of them lie in repeated windows. It is
    kept if it passes and fits no rule. NULL and empty texts have no words and
    fail; repeated rows are each judged.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = with_statistics(docs, column).withColumns({"base_failed": failed, "failed_rule": first_rule(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
