"""Gibbs sampling steps for Pitman-Yor Chinese restaurant processes.

Predictions depend on a seating arrangement only through the table count of each dish. Given one
auxiliary Gamma variable per restaurant, those counts are conditionally independent (Teh, 2006),
so all dishes of all restaurants can be resampled in parallel, on any machine.
"""

from typing import NamedTuple

import numpy as np

from stayframe.llm.arrays import iter_group_indices

# Table counts are sampled exactly up to this many customers per dish, and asymptotically above it.
MAX_EXACT_CUSTOMERS = 256


class Prior(NamedTuple):
    """Pitman-Yor parameters shared by all restaurants of one level. The discount is in (0, 1)."""

    discount: float
    strength: float

    def draw_openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary Gamma variable, its weight for opening new tables."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish, given its probability in the parent."""
        new_table_weight = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample the table count of each dish.

        A dish's weight is its restaurant's auxiliary Gamma variable times its parent probability.
        The probability of ``t`` tables is proportional to ``weight ** t`` times a generalised
        Stirling number.
        """
        tables = np.minimum(customers, 1)
        exact_indices = np.flatnonzero(
            (customers > 1) & (customers <= MAX_EXACT_CUSTOMERS)
        )
        log_stirling = log_stirling_numbers(
            int(customers[exact_indices].max(initial=1)), self.discount
        )
        for _, bucket_indices in iter_group_indices(
            np.ceil(np.log2(customers[exact_indices])).astype(np.int64)
        ):
            dishes = exact_indices[bucket_indices]
            max_customers = customers[dishes].max()
            log_probs = log_stirling[customers[dishes], 1 : max_customers + 1]
            log_probs += np.log(weights[dishes, None]) * np.arange(max_customers)
            cum_weights = np.exp(
                log_probs - log_probs.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] += (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)

        approx_indices = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        if len(approx_indices):
            tables[approx_indices] += _sample_additional_tables(
                customers[approx_indices], weights[approx_indices], self.discount, rng
            )
        return tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute the generalised Stirling numbers in log space.

    Entry ``[c, t]`` is the log total weight of all ways to seat ``c`` customers at ``t`` tables.
    """
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for num_seated in range(max_customers):
        table_counts = np.arange(1, num_seated + 1)
        log_join_weights = log_stirling[num_seated, table_counts] + np.log(
            num_seated - discount * table_counts
        )
        log_stirling[num_seated + 1, 1:] = log_stirling[num_seated, :-1]
        log_stirling[num_seated + 1, table_counts] = np.logaddexp(
            log_stirling[num_seated + 1, table_counts], log_join_weights
        )
    return log_stirling


def _sample_additional_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using a saddle-point approximation.

    These tables form a Poisson process once their sizes are exponentially tilted by ``z ** size``.
    Bisection finds the ``z`` at which the expected customer count equals the observed count. The
    sample is a shifted Poisson with the mean and conditional variance at that ``z``, skewed away
    from the nearer bound.
    """
    log_odds = np.zeros(len(customers))
    for step in 32 * 0.5 ** np.arange(40):
        z = 1 / (1 + np.exp(-log_odds))
        one_minus_z = 1 / (1 + np.exp(log_odds))
        expected_at_first = z * (1 - discount) / one_minus_z
        expected_at_others = weights * z * one_minus_z ** (discount - 1)
        log_odds += np.where(
            1 + expected_at_first + expected_at_others < customers, step, -step
        )
    mean = -weights / discount * np.expm1(-discount * np.logaddexp(0, log_odds))
    variance = mean - expected_at_others**2 / (
        expected_at_others * (1 + expected_at_first) + expected_at_first / one_minus_z
    )
    variance = np.maximum(variance, 0)
    skew = np.where(2 * mean < customers, 1, -1)
    samples = (
        mean + skew * (rng.poisson(variance) - variance) + rng.random(len(customers))
    )
    return np.clip(np.floor(samples).astype(np.int64), 0, customers - 1)
