"""Samplers for a Pitman-Yor Chinese restaurant process, vectorised over dishes.

Every sample is a deterministic function of a 64-bit key. Tasks that share a restaurant therefore
draw the same values without coordination, and task retries produce identical results.
"""

from itertools import count

import numpy as np

from shelfpulse.llm.arrays import combine

# Up to this many customers, table counts are sampled using exact Stirling numbers.
MAX_TABULATED_CUSTOMERS = 256


def uniform(keys: np.ndarray, counter: int = 0) -> np.ndarray:
    """Return one uniform sample in the open interval (0, 1) per key."""
    return ((combine(keys, np.uint64(counter)) >> np.uint64(12)) + 0.5) / 2.0**52


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sample from unit-scale gamma distributions (Marsaglia and Tsang, 2000)."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    for counter in count(1, 3):
        if not len(pending):
            break
        pending_keys = keys[pending]
        shifted_shapes = shapes[pending] + 2 / 3
        radius = np.sqrt(-2 * np.log(uniform(pending_keys, counter)))
        normal = radius * np.cos(2 * np.pi * uniform(pending_keys, counter + 1))
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shapes), 1e-100) ** 3
        log_accept_prob = normal**2 / 2 + shifted_shapes * (1 - cube + np.log(cube))
        samples[pending] = shifted_shapes * cube
        pending = pending[np.log(uniform(pending_keys, counter + 2)) >= log_accept_prob]
    # The rejection sampler requires shape >= 1, so it samples at shape + 1. Correct for that here.
    return np.maximum(samples * uniform(keys) ** (1 / shapes), 1e-100)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a matrix of log generalised Stirling numbers.

    Entry (c, t) is the log of the total weight of all seatings of c customers at t tables.
    """
    stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    stirling[0, 0] = stirling[1, 1] = 0
    for c in range(1, max_customers):
        stirling[c + 1, 1 : c + 1] = stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        stirling[c + 1, 2 : c + 2] = np.logaddexp(
            stirling[c + 1, 2 : c + 2], stirling[c, 1 : c + 1]
        )
    return stirling


def sample_table_counts(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Resample the number of tables for each dish, given its customer count.

    The probability of t tables for c customers is proportional to ``weight ** t`` times the
    Stirling number of (c, t).
    """
    table_counts = np.minimum(customer_counts, 1)
    stirling = log_stirling(
        min(customer_counts.max(initial=1), MAX_TABULATED_CUSTOMERS), discount
    )
    for power in range(MAX_TABULATED_CUSTOMERS.bit_length() - 1):
        indices = np.flatnonzero(
            (customer_counts > 1 << power) & (customer_counts <= 2 << power)
        )
        log_probs = stirling[customer_counts[indices], 1 : (2 << power) + 1]
        log_probs += np.outer(np.log(weights[indices]), np.arange(log_probs.shape[1]))
        cdf = np.cumsum(
            np.exp(log_probs - log_probs.max(axis=1, keepdims=True)), axis=1
        )
        table_counts[indices] += (
            cdf < (uniform(keys[indices]) * cdf[:, -1])[:, None]
        ).sum(axis=1)
    indices = np.flatnonzero(customer_counts > MAX_TABULATED_CUSTOMERS)
    table_counts[indices] += _sample_extra_tables(
        customer_counts[indices] - 1, weights[indices], discount, keys[indices]
    )
    return table_counts


def _sample_extra_tables(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables beyond the first for dishes with many customers.

    Uses a binomial approximation matched to the distribution's saddle-point moments.
    """
    log_odds = np.zeros(len(customer_counts))
    for step in 300 * 0.5 ** np.arange(50):
        log_z = -np.logaddexp(0, -log_odds)
        log_one_minus_z = -np.logaddexp(0, log_odds)
        log_expected_customers = (
            np.log(weights) + log_z + (discount - 1) * log_one_minus_z
        )
        log_odds += np.where(
            log_expected_customers < np.log(customer_counts), step, -step
        )
    means = np.minimum(
        weights * -np.expm1(discount * log_one_minus_z) / discount, customer_counts
    )
    explained_var = customer_counts / (1 + (1 - discount) * np.exp(log_odds))
    trials = np.ceil(means * np.clip(means / explained_var, 1, 1e6))
    samples = map(
        lambda key, n, mean: np.random.default_rng(key).binomial(n, mean / n),
        keys,
        trials,
        means,
    )
    return np.minimum(
        np.fromiter(samples, np.int64, len(customer_counts)), customer_counts
    )
