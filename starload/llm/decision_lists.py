"""Learn ordered threshold rules by sequential covering, with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {">": operator.gt, "<=": operator.le}
_SPLITS = 3


@dataclass(frozen=True)
class Condition:
    """A predicate that compares a named statistic with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return _COMPARISONS[self.comparison](statistics[self.statistic], self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping):
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def _best_condition(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the split between adjacent values with the highest FOIL gain, breaking ties by the widest gap."""
    best = None
    best_score = (1e-9, 0.0)
    n_rows = mask.sum()
    n_pos = labels[mask].sum()
    for name, column in statistics.items():
        values, inverse = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        pos_below = np.bincount(inverse, labels[mask]).cumsum()[:-1]
        rows_below = np.bincount(inverse).cumsum()[:-1]
        gaps = np.diff(values) / (values[-1] - values[0])
        sides = {
            "<=": (pos_below, rows_below),
            ">": (n_pos - pos_below, n_rows - rows_below),
        }
        for comparison, (true_pos, covered) in sides.items():
            gains = true_pos * np.log(
                np.maximum(true_pos, 1) / covered * n_rows / max(n_pos, 1)
            )
            split = np.lexsort((gaps, gains))[-1]
            if (score := (gains[split], gaps[split])) > best_score:
                best = Condition(
                    name, comparison, float(values[split : split + 2].mean())
                )
                best_score = score
    return best


def _grow_and_prune_rule(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    grow_mask: np.ndarray,
    prune_mask: np.ndarray,
):
    """Grow a rule until no condition improves it, then return the prefix that scores best on the pruning set."""
    conditions, prefixes = {}, []
    while condition := _best_condition(statistics, labels, grow_mask):
        # A later bound on the same side of a statistic is tighter, so it replaces the earlier one.
        conditions[condition.statistic, condition.comparison] = condition
        prefixes.append(Rule(tuple(conditions.values())))
        grow_mask = grow_mask & condition.holds(statistics)

    def score_rule(rule: Rule) -> int:
        return np.where(labels, 1, -1)[prune_mask & rule.holds(statistics)].sum()

    return max(
        (rule for rule in reversed(prefixes) if score_rule(rule) > 0),
        key=score_rule,
        default=None,
    )


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> tuple[Rule, ...]:
    """Learn rules that predict the positive `labels`, fitting each on the rows not covered by earlier rules.

    Rows must be in random order, because every third row is held out for pruning. Learning stops when none
    of the three folds yields a rule with enough support and precision.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    fold = np.arange(len(labels)) % _SPLITS
    failures = 0
    while failures < _SPLITS:
        rule = _grow_and_prune_rule(
            statistics,
            labels,
            uncovered & (fold != failures),
            uncovered & (fold == failures),
        )
        covered_labels = (
            labels[uncovered & rule.holds(statistics)] if rule else labels[:0]
        )
        if covered_labels.sum() >= max(
            min_support, min_precision * len(covered_labels), 1
        ):
            rules.append(rule)
            uncovered = uncovered & ~rule.holds(statistics)
            failures = 0
        else:
            failures += 1
    return tuple(rules)
