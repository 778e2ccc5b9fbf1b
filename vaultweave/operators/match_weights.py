"""Unsupervised estimation of Fellegi-Sunter (1969) match weights.

Each record pair has an agreement pattern: per field, an agreement level (0 for no agreement) and the frequency of
the shared value. The frequency is added to the level's u probability, so common values get lower weights.
Spark counts the pairs per pattern, and expectation maximization (EM) runs on this small set of counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pseudo-count for the prior on the m probabilities. The prior dominates where the data is inconclusive.
_PRIOR_PAIR_COUNT = 10
_EM_ITERATIONS = 300
_MIN_PROBABILITY = 1e-30

# One (agreement level, value frequency) tuple per field.
AgreementPattern = tuple[tuple[int, float], ...]


@dataclass(frozen=True)
class FieldComparison:
    """A field's prior m probabilities (``among_duplicates``) and rare-value u probabilities (``by_chance``) per level.

    ``by_chance`` starts at level 1. Its values are fixed for the levels in ``measured``; the rest are initial
    estimates.
    """

    among_duplicates: Sequence[float]
    by_chance: Sequence[float]
    measured: Sequence[int] = ()


@dataclass(frozen=True)
class MatchWeights:
    """The prior base-2 log odds that a pair is a duplicate, and each field's m and u probabilities per level."""

    prior: float
    among_duplicates: Mapping[str, Sequence[float]]
    by_chance: Mapping[str, Sequence[float]]

    def field_weight(self, field: str, level: Column, frequency: Column) -> Column:
        """Return the field's contribution to the log odds, given the agreement ``level`` and value ``frequency``."""
        m, u = (
            F.get(F.lit(list(probs[field])), level)
            for probs in (self.among_duplicates, self.by_chance)
        )
        return F.log2(m / (u + frequency))

    def weight(self) -> Column:
        """Compute a pair's log odds from its ``<field>_level`` and ``<field>_frequency`` columns."""
        field_weights = (
            self.field_weight(name, F.col(f"{name}_level"), F.col(f"{name}_frequency"))
            for name in self.by_chance
        )
        return sum(field_weights, F.lit(self.prior))

    def confidence(self) -> Column:
        """Return the probability that the pair is a duplicate."""
        return 1 / (1 + F.pow(2, -self.weight()))


def fit_match_weights(
    pair_counts: Mapping[AgreementPattern, float], fields: Mapping[str, FieldComparison]
) -> MatchWeights:
    """Fit match weights to the pair counts per pattern using EM. Pattern entries must follow the order of ``fields``."""
    patterns = np.array(sorted(pair_counts))
    levels = dict(zip(fields, patterns[:, :, 0].T.astype(int), strict=True))
    frequencies = dict(zip(fields, patterns[:, :, 1].T, strict=True))
    counts = np.array([count for _, count in sorted(pair_counts.items())], dtype=float)
    # Standard notation: m is the probability of each level among matches, and u among non-matches.
    m = {name: np.array(field.among_duplicates) for name, field in fields.items()}
    u = {
        name: _with_level_zero(np.array(field.by_chance))
        for name, field in fields.items()
    }
    prior_odds = 1 / np.sqrt(2 * counts.sum() + 1)
    for _ in range(_EM_ITERATIONS):
        adjusted_u = {
            name: u[name][level] + frequencies[name] for name, level in levels.items()
        }
        pattern_odds = prior_odds * np.prod(
            [m[name][level] / adjusted_u[name] for name, level in levels.items()],
            axis=0,
        )
        matches = counts * pattern_odds / (1 + pattern_odds)
        non_matches = counts / (1 + pattern_odds)
        prior_odds = max(matches.sum(), _MIN_PROBABILITY) / (non_matches.sum() + 1)
        for name, field in fields.items():
            match_counts = np.bincount(levels[name], matches, len(m[name]))
            m[name] = (
                match_counts + _PRIOR_PAIR_COUNT * np.array(field.among_duplicates)
            ) / (match_counts.sum() + _PRIOR_PAIR_COUNT)
            baseline_non_matches = (
                non_matches * u[name][levels[name]] / adjusted_u[name]
            )
            estimated_u = np.bincount(levels[name], baseline_non_matches, len(m[name]))[
                1:
            ] / (non_matches.sum() + 1)
            is_measured = np.isin(np.arange(1, len(m[name])), field.measured)
            u[name] = _with_level_zero(
                np.where(is_measured, field.by_chance, estimated_u)
            )
    return MatchWeights(
        float(np.log2(prior_odds)),
        *({name: probs[name].tolist() for name in fields} for probs in (m, u)),
    )


def _with_level_zero(probs: np.ndarray) -> np.ndarray:
    return np.maximum(np.concatenate([[1 - probs.sum()], probs]), _MIN_PROBABILITY)
