"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene, 1979).

A rule votes 1 for good, -1 for bad, or 0 to abstain. It has separate accuracies on good and bad
documents, and abstentions carry no evidence. Expectation-maximisation needs only the frequency of
each vote pattern, which Spark counts over all rows. There are at most ``3 ** n_rules`` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

_PRIOR_ACCURACY = 0.7
# The prior is weighted as a fraction of the rows, so its influence is independent of dataset size.
_PRIOR_WEIGHT = 0.002
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100_000

VotePatterns = Mapping[tuple[int, ...], float]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> LabelModel:
        """Estimate the model from the ``votes`` on all rows of ``df``."""
        if len(votes) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can vote")
        pattern_counts = df.groupBy(array(*votes)).count().collect()
        n_rows = sum(count for _, count in pattern_counts)
        pattern_freqs = {
            tuple(pattern): count / n_rows for pattern, count in sorted(pattern_counts)
        }
        # Initialise any pattern with a BAD vote as bad, since rules detect different defects.
        posteriors = {pattern: float(BAD not in pattern) for pattern in pattern_freqs}
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(pattern_freqs, posteriors, len(votes))
            previous, posteriors = posteriors, {
                pattern: model.belief(pattern) for pattern in pattern_freqs
            }
            if all(
                abs(posteriors[pattern] - previous[pattern]) < _TOLERANCE
                for pattern in pattern_freqs
            ):
                return model
        raise RuntimeError("the accuracies of the rules did not converge")

    def belief(self, pattern: Sequence[int]) -> float:
        """Return the posterior probability that a document with this vote pattern is good."""
        log_likelihood_ratio = sum(
            self._evidence(rule, vote) for rule, vote in enumerate(pattern) if vote
        )
        return 1 / (
            1
            + math.exp(-log_likelihood_ratio) * (1 - self.good_share) / self.good_share
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the same probability as `belief`, as a column expression."""
        log_likelihood_ratio = sum(
            lit([self._evidence(rule, BAD), 0.0, self._evidence(rule, GOOD)])[
                vote - BAD
            ]
            for rule, vote in enumerate(votes)
        )
        return 1 / (
            1 + exp(-log_likelihood_ratio) * (1 - self.good_share) / self.good_share
        )

    def _evidence(self, rule: int, vote: int) -> float:
        """Return a vote's log-likelihood ratio, or 0 if the rule is no better than chance."""
        sensitivity = self.accuracy_on_good[rule]
        specificity = self.accuracy_on_bad[rule]
        if sensitivity + specificity <= 1:
            return 0.0
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    @classmethod
    def _most_likely(
        cls, pattern_freqs: VotePatterns, posteriors: VotePatterns, n_rules: int
    ) -> LabelModel:
        def estimate_accuracy(
            weights: VotePatterns, rule: int, true_label: int
        ) -> float:
            correct_weight = sum(
                weight
                for pattern, weight in weights.items()
                if pattern[rule] == true_label
            )
            voted_weight = sum(
                weight
                for pattern, weight in weights.items()
                if pattern[rule] != ABSTAIN
            )
            return _smoothed_rate(correct_weight, voted_weight)

        good_weights = {
            pattern: freq * posteriors[pattern]
            for pattern, freq in pattern_freqs.items()
        }
        bad_weights = {
            pattern: freq - good_weights[pattern]
            for pattern, freq in pattern_freqs.items()
        }
        return cls(
            _smoothed_rate(sum(good_weights.values()), sum(pattern_freqs.values())),
            tuple(
                estimate_accuracy(good_weights, rule, GOOD) for rule in range(n_rules)
            ),
            tuple(estimate_accuracy(bad_weights, rule, BAD) for rule in range(n_rules)),
        )


def _smoothed_rate(numerator: float, denominator: float) -> float:
    return (numerator + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (denominator + _PRIOR_WEIGHT)
