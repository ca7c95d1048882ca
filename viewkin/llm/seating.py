"""Gibbs sampling of per-dish table counts in the Chinese restaurant representation of a Pitman-Yor process.

Marginalised over all seating arrangements, c customers occupy t tables with probability proportional to
S(c, t) * weight^t. S are the generalised Stirling numbers for the discount (Teh, 2006), and the weight
of a new table depends on the rest of the restaurant and on the dish's probability in the parent restaurant.
"""

from functools import lru_cache

import numpy as np

# Table counts are sampled from the exact distribution for up to this many customers.
MAX_EXACT_CUSTOMERS = 256

_MAX_WEIGHTS_PER_BATCH = 1 << 17


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Return a matrix with log S(c, t) at index `[c - 1, t - 1]`."""
    log_stirling = np.full((max_customers, max_customers), -np.inf)
    log_stirling[0, 0] = 0.0
    for n in range(1, max_customers):
        previous_row = log_stirling[n - 1, :n]
        log_stirling[n, :n] = previous_row + np.log(n - discount * np.arange(1, n + 1))
        log_stirling[n, 1 : n + 1] = np.logaddexp(
            log_stirling[n, 1 : n + 1], previous_row
        )
    return log_stirling


@lru_cache(maxsize=4)
def _transposed_log_stirling(discount: float) -> np.ndarray:
    return log_stirling_numbers(discount, MAX_EXACT_CUSTOMERS).T.copy()


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a new table count for each dish, resampling all of its customers jointly."""
    table_counts = np.ones(len(customer_counts), np.int64)
    log_stirling = _transposed_log_stirling(discount)
    pending = np.flatnonzero(customer_counts > 1)
    for max_customers in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        in_bucket = customer_counts.take(pending) <= max_customers
        bucket = pending.compress(in_bucket)
        pending = pending.compress(~in_bucket)
        for batch in np.array_split(
            bucket, len(bucket) * max_customers // _MAX_WEIGHTS_PER_BATCH + 1
        ):
            logits = log_stirling[:max_customers].take(
                customer_counts[batch] - 1, axis=1
            )
            logits += np.outer(
                np.arange(max_customers, dtype=float), np.log(weights[batch])
            )
            logits -= logits.max(axis=0)
            cumulative = np.exp(logits, out=logits)
            # Adding whole rows is much faster than a `cumsum` down each short column.
            for previous_row, row in zip(cumulative, cumulative[1:]):
                row += previous_row
            table_counts[batch] += (
                cumulative < cumulative[-1] * rng.random(len(batch))
            ).sum(axis=0)
    is_large = customer_counts > MAX_EXACT_CUSTOMERS
    table_counts[is_large] += _approximate_extra_tables(
        customer_counts[is_large] - 1, weights[is_large], discount, rng
    )
    return table_counts


def _approximate_extra_tables(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial whose mean and variance come from the saddle point z of the generating function.

    z solves weight * z * (1 - z)^(discount - 1) = customer count, and is found by bisection on its log-odds.
    """
    log_odds = np.zeros(len(customer_counts))
    step = 256.0
    while step > 1e-9:
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_odds += np.where(
            log_z + (discount - 1) * log_one_minus_z
            < np.log(customer_counts / weights),
            step,
            -step,
        )
        step /= 2
    mean = -np.expm1(discount * log_one_minus_z) * weights / discount
    success_prob = np.clip(
        customer_counts / (1 + (1 - discount) * np.exp(log_odds)) / mean, 1e-6, 1.0
    )
    return np.minimum(
        rng.binomial(np.rint(mean / success_prob).astype(np.int64), success_prob),
        customer_counts,
    )
