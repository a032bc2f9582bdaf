"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Summed over all seating arrangements, `c` customers occupy `t` tables with weight `S(c, t) * rate**t`. `S` is the
generalised Stirling number for the discount (Teh, 2006, appendix A), and `rate` is the weight of opening a new table
for the dish. Sampling `t` updates all of a dish's customers at once, since predictions depend only on the counts.
"""

from __future__ import annotations

import math

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, split_by_size, concat_ranges

_WEIGHTS_PER_BATCH = 1 << 18


class TableSampler:
    """Sample table counts exactly for up to `exact_up_to` customers, and by saddle-point approximation above that."""

    def __init__(self, discount: float, exact_up_to: int = 512) -> None:
        self._discount = discount
        self._log_stirling = np.full((exact_up_to + 1, exact_up_to + 1), -np.inf)
        self._log_stirling[1, 1] = 0
        for n in range(1, exact_up_to):
            current_row = self._log_stirling[n, 1 : n + 1]
            next_row = self._log_stirling[n + 1]
            next_row[2 : n + 2] = current_row
            existing_table_term = current_row + np.log(
                n - discount * np.arange(1, n + 1)
            )
            next_row[1 : n + 1] = np.logaddexp(next_row[1 : n + 1], existing_table_term)

    def draw(
        self, customers: np.ndarray, rate: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        rate = np.broadcast_to(
            np.maximum(rate, 1e-300, dtype=np.float64), customers.shape
        )
        tables = np.minimum(customers, 1)
        is_large = customers >= len(self._log_stirling)
        tables[is_large] = self._approximate(customers[is_large], rate[is_large], rng)
        exact_idx = np.flatnonzero((customers > 1) & ~is_large)
        for chunk in split_by_size(customers[exact_idx], _WEIGHTS_PER_BATCH):
            tables[exact_idx[chunk]] = self._exact(
                customers[exact_idx[chunk]], rate[exact_idx[chunk]], rng
            )
        return tables

    def _exact(
        self, customers: np.ndarray, rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts exactly using the Gumbel-max trick."""
        tables = concat_ranges(1, customers)
        starts = lengths_to_offsets(customers)[:-1]
        log_weights = self._log_stirling[np.repeat(customers, customers), tables]
        log_weights += tables * np.repeat(np.log(rate), customers) - np.log(
            rng.standard_exponential(len(tables))
        )
        is_max = log_weights == np.repeat(
            np.maximum.reduceat(log_weights, starts), customers
        )
        return np.maximum.reduceat(tables * is_max, starts)

    def _approximate(
        self, customers: np.ndarray, rate: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts as one plus a binomial, using the saddle-point mean and variance.

        Table sizes have the generating function `f(x) = (1 - (1 - x)**d) / d`. The saddle point solves
        `rate * x * f'(x) = customers`, and is found by bisection on its logit.
        """
        discount = self._discount
        low = np.full(len(rate), -100.0)
        high = np.full(len(rate), 1e4)
        for _ in range(60):
            logit = (low + high) / 2
            log_x = -np.logaddexp(0, -logit)
            log_one_minus_x = -np.logaddexp(0, logit)
            is_above = np.log(rate) + log_x + (discount - 1) * log_one_minus_x > np.log(
                customers
            )
            low = np.where(is_above, low, logit)
            high = np.where(is_above, logit, high)
        mean = -rate * np.expm1(discount * log_one_minus_x) / discount
        one_minus_x = np.exp(log_one_minus_x)
        success_prob = np.clip(
            customers
            * one_minus_x
            / (one_minus_x + (1 - discount) * np.exp(log_x))
            / mean,
            1e-6,
            1,
        )
        binomial_mean = np.maximum(mean - success_prob, 0)
        trials = np.maximum(np.rint(binomial_mean / success_prob), 1)
        return np.minimum(
            1
            + rng.binomial(
                trials.astype(np.int64), np.minimum(binomial_mean / trials, 1)
            ),
            customers,
        )


def strength_log_likelihood(
    customers: np.ndarray, tables: np.ndarray, discount: float, strengths: np.ndarray
) -> np.ndarray:
    """Return each strength's log likelihood, up to a constant, given per-restaurant customer and table counts."""
    return _sum_log_rising_factorials(
        strengths / discount, tables
    ) - _sum_log_rising_factorials(strengths, customers)


def _sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each base, sum the log rising factorials of the given lengths."""
    lengths, counts = np.unique(lengths, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (log_gamma(bases[:, None] + lengths) - log_gamma(bases)[:, None]) @ counts
