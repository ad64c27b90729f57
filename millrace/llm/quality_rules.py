"""Quality rules learned as a decision list by sequential covering (after Cohen, ICML 1995).

Each rule is grown one threshold at a time on two thirds of the labelled documents and pruned on the
rest. The documents it covers are then removed before the next rule is learned. Each step is one
aggregation over the labelled statistics, and the result is a plain ``CASE WHEN`` expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.llm.labels import join_labels
from millrace.storage.scratch import materialize, scratch_scope

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Features available to rules, as SQL over the document statistics. Values are never negative or null.
FEATURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "non_letter_share": "(word_chars - n_letters) / greatest(word_chars, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}

# Candidate thresholds lie between log-scale bins about 2 percent apart, which limits each feature's
# histogram to a few hundred rows regardless of the number of documents.
_BINS_PER_DOUBLING = 32
_MIN_BIN_VALUE = 1e-3


@dataclass(frozen=True)
class Threshold:
    feature: str
    operator: str
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {self.operator} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that flags junk, with counts of the labelled documents it is first to match."""

    thresholds: tuple[Threshold, ...]
    junk: int
    good: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A document is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...]
    features: Mapping[str, str]

    def first_rule(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the first matching rule's description, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        first, *rest = (
            (_meets_all_thresholds(rule.thresholds, self.features), str(rule))
            for rule in self.rules
        )
        case_expr = F.when(*first)
        for branch in rest:
            case_expr = case_expr.when(*branch)
        return case_expr

    def apply(self, statistics: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``kept`` and ``rejected_by`` to the output of ``with_statistics``.

        Null and empty texts fail the base rule. ``rejected_by`` is null unless a document passes the base rule
        and matches a learned rule. Every row is evaluated, including duplicates, and existing columns with
        these names are overwritten.
        """
        failed, rule = base_failed(), self.first_rule()
        return statistics.withColumns(
            {
                "base_failed": failed,
                "kept": ~failed & rule.isNull(),
                "rejected_by": F.when(~failed, rule),
            }
        )


def base_failed() -> Column:
    """Flag documents with too few words or too many words in repeated runs, regardless of learned rules."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Mapping[str, str] = FEATURES,
    max_rules: int = 12,
    max_thresholds: int = 4,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn a decision list from all labelled documents (0 is junk) that pass the base rule.

    Training stops at the first rule whose smoothed precision is below ``min_precision``. The list is empty
    if there are no labels or no junk examples. Ties are broken by feature name, then by the lower
    threshold and the shorter rule. Rows are not deduplicated.
    """
    rules: list[Rule] = []
    with scratch_scope(statistics.sparkSession):
        uncovered = materialize(
            join_labels(statistics.where(~base_failed()), labels).select(
                *(
                    F.expr(sql).cast("double").alias(name)
                    for name, sql in features.items()
                ),
                (F.col("label") == 0).alias("is_junk"),
                (F.xxhash64("doc_id") % 3 != 0).alias("grows"),
            )
        )
        while len(rules) < max_rules:
            thresholds = _grow(uncovered.where("grows"), list(features), max_thresholds)
            rule = _prune_rule(uncovered, thresholds) if thresholds else None
            if (
                rule is None
                or _smoothed_precision(rule.junk, rule.good) < min_precision
            ):
                break
            rules.append(rule)
            uncovered = uncovered.where(~_meets_all_thresholds(rule.thresholds))
    return DecisionList(tuple(rules), dict(features))


def _grow(
    examples: DataFrame, features: Sequence[str], max_thresholds: int
) -> list[Threshold]:
    """Grow a rule by greedily adding the threshold with the highest information gain.

    Stops when no good document is covered, no threshold has positive gain, or ``max_thresholds`` is reached.
    """
    thresholds: list[Threshold] = []
    while len(thresholds) < max_thresholds:
        histogram = _collect_histogram(
            examples.where(_meets_all_thresholds(thresholds)), features
        )
        by_feature = groupby(histogram, lambda row: row.feature)
        candidates = (
            candidate
            for _, bins in by_feature
            for candidate in _iter_candidate_thresholds(list(bins))
        )
        gain, n_good, threshold = max(
            candidates, key=lambda candidate: candidate[0], default=(0, 0, None)
        )
        if gain <= 0:
            break
        thresholds.append(threshold)
        if not n_good:
            break
    return thresholds


def _collect_histogram(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    bin_index = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("value") + _MIN_BIN_VALUE))
    return sorted(
        examples.unpivot("is_junk", list(features), "feature", "value")
        .groupBy("feature", bin_index)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if("is_junk").alias("junk"),
            F.count_if(~F.col("is_junk")).alias("good"),
        )
        .collect()
    )


def _iter_candidate_thresholds(
    bins: Sequence[Row],
) -> Iterator[tuple[float, int, Threshold]]:
    """Yield (gain, good documents covered, threshold) for both sides of each split between adjacent bins."""
    total_junk = sum(row.junk for row in bins)
    total_good = sum(row.good for row in bins)
    junk_below = good_below = 0
    for lower, upper in pairwise(bins):
        junk_below = junk_below + lower.junk
        good_below = good_below + lower.good
        sides = ("<=", junk_below, good_below), (
            ">",
            total_junk - junk_below,
            total_good - good_below,
        )
        for operator, n_junk, n_good in sides:
            if n_junk:
                gain = n_junk * math.log2(
                    n_junk
                    * (total_junk + total_good)
                    / ((n_junk + n_good) * total_junk)
                )
                yield gain, n_good, Threshold(
                    lower.feature, operator, (lower.high + upper.low) / 2
                )


def _prune_rule(examples: DataFrame, thresholds: Sequence[Threshold]) -> Rule:
    """Prune a rule to the prefix of ``thresholds`` with the highest smoothed precision on the pruning set."""
    prefixes = [tuple(thresholds[:length]) for length in range(1, len(thresholds) + 1)]
    depth = sum(_meets_all_thresholds(prefix).cast("int") for prefix in prefixes)
    all_counts = (
        examples.groupBy(depth.alias("depth"), "grows", "is_junk").count().collect()
    )

    def count_covered(
        prefix: Sequence[Threshold], counts: Sequence[Row]
    ) -> tuple[int, int]:
        covered_rows = [row for row in counts if row.depth >= len(prefix)]
        n_junk = sum(row["count"] for row in covered_rows if row.is_junk)
        return n_junk, sum(row["count"] for row in covered_rows) - n_junk

    pruning_counts = [row for row in all_counts if not row.grows]
    best_prefix = max(
        prefixes,
        key=lambda prefix: _smoothed_precision(*count_covered(prefix, pruning_counts)),
    )
    return Rule(best_prefix, *count_covered(best_prefix, all_counts))


def _smoothed_precision(n_junk: int, n_good: int) -> float:
    return (n_junk + 1) / (n_junk + n_good + 2)


def _meets_all_thresholds(
    thresholds: Sequence[Threshold], feature_exprs: Mapping[str, str] | None = None
) -> Column:
    condition = F.lit(True)
    for threshold in thresholds:
        value = (
            F.expr(feature_exprs[threshold.feature])
            if feature_exprs
            else F.col(threshold.feature)
        )
        condition &= (
            value > threshold.value
            if threshold.operator == ">"
            else value <= threshold.value
        )
    return condition
