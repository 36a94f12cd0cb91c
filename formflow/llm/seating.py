"""Sample the table count of each dish in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through this count. Given a new-table weight lambda, the c
customers of a dish occupy t tables with probability proportional to S(c, t) * lambda^t, where the generalised
Stirling number S sums the weights of all such arrangements. Sampling from this distribution reseats all c customers
in a single blocked Gibbs step.
"""

from __future__ import annotations

import math

import numpy as np

# Tabulate the distribution up to this many customers. Above it, exact rejection sampling avoids the lookup table.
MAX_TABULATED_CUSTOMERS = 256

_TABLES_PER_BATCH = 1 << 18


def sample_tables(
    customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count, given its number of ``customers`` and its new-table ``weight``."""
    tables = np.minimum(customers, 1)
    small_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    small_idx = small_idx[
        np.argsort(customers[small_idx].astype(np.int16), kind="stable")
    ]
    counts, starts = np.unique(customers[small_idx], return_index=True)
    stirling = log_stirling(counts.max(initial=1), discount)
    for count, dishes in zip(counts, np.split(small_idx, starts[1:])):
        support = np.arange(1, count + 1)[:, None]
        log_weights = stirling[count, support] + support * np.log(weight[dishes])
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max(axis=0)), axis=0)
        tables[dishes] = 1 + (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)

    large_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    tables[large_idx] = _rejection_sample_tables(
        customers[large_idx], weight[large_idx], discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c and t up to ``max_customers``.

    In the recurrence, each new customer either opens a table or joins one of the t existing tables.
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for n_seated in range(max_customers):
        tables = np.arange(1, n_seated + 1)
        log_s[n_seated + 1, tables] = log_s[n_seated, tables] + np.log(
            n_seated - discount * tables
        )
        log_s[n_seated + 1, 1:] = np.logaddexp(
            log_s[n_seated + 1, 1:], log_s[n_seated, :-1]
        )
    return log_s


def _rejection_sample_tables(
    customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Rejection-sample table counts, using an independent Chinese restaurant process per dish as the proposal.

    With j tables open, the proposal gives a new table weight theta + j * d instead of lambda. It is accepted with
    probability proportional to the product of lambda / (theta + j * d) over its tables. Any theta gives the correct
    distribution, but few trials are needed when the product peaks at the likely table count.
    """
    extra_tables = _estimate_additional_tables(customers - 1, weight, discount)
    log_headroom = discount * np.log(customers) - np.log1p(extra_tables)
    strength = np.maximum(weight - discount * extra_tables, 0) + discount * (
        1 / np.maximum(log_headroom, 1) - 1
    )
    peak = np.clip(np.floor((weight - strength) / discount), 0, customers - 1)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    first_factor = strength / discount + 1
    max_log_ratio = (
        peak * np.log(weight / discount)
        - log_gamma(first_factor + peak)
        + log_gamma(first_factor)
    )

    tables = np.zeros(len(customers), np.int64)
    n_trials = 1
    while len(pending := np.flatnonzero(tables == 0)):
        dishes = np.repeat(pending, n_trials)
        log_threshold = max_log_ratio[dishes] - rng.standard_exponential(len(dishes))
        samples = _simulate_seating(
            customers[dishes],
            weight[dishes],
            strength[dishes],
            log_threshold,
            discount,
            rng,
        )
        accepted, first_idx = np.unique(dishes[samples > 0], return_index=True)
        tables[accepted], n_trials = samples[samples > 0][first_idx], min(
            n_trials + (n_trials + 1) // 2, 64
        )
    return tables


def _simulate_seating(
    customers: np.ndarray,
    weight: np.ndarray,
    strength: np.ndarray,
    log_threshold: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each trial's table count, or 0 if its log acceptance ratio is below ``log_threshold``.

    Given the remaining stick-breaking mass, the waiting time until the next new table is geometric. The cost
    therefore scales with the number of tables rather than the number of customers.
    """
    tables = np.zeros(len(customers), np.int64)
    active = np.arange(len(customers))
    n_opened = 1
    mass = np.ones(len(active))
    n_seated = np.ones(len(active))
    log_ratio = np.zeros(len(active))
    while len(active):
        batch_size = max(min(_TABLES_PER_BATCH // len(active), 8 + n_opened // 2), 1)
        proposal_weights = strength[active, None] + discount * np.arange(
            n_opened, n_opened + batch_size
        )
        masses = mass[:, None] * np.cumprod(
            rng.beta(proposal_weights, 1 - discount), axis=1
        )
        with np.errstate(divide="ignore", over="ignore"):
            wait_times = 1 + np.floor(
                rng.standard_exponential(proposal_weights.shape) / -np.log1p(-masses)
            )
            arrivals = n_seated[:, None] + np.cumsum(wait_times, axis=1)
        is_occupied = arrivals <= customers[active, None]
        log_ratio = log_ratio + (
            np.log(weight[active, None] / proposal_weights) * is_occupied
        ).sum(axis=1)
        meets_threshold = log_ratio >= log_threshold[active]
        tables[active] = (n_opened + is_occupied.sum(axis=1)) * meets_threshold
        keep = is_occupied[:, -1] & (
            meets_threshold | (proposal_weights[:, -1] < weight[active])
        )
        active = active[keep]
        mass = masses[keep, -1]
        n_seated = arrivals[keep, -1]
        log_ratio = log_ratio[keep]
        n_opened += batch_size
    return tables


def _estimate_additional_tables(
    customers: np.ndarray, weight: np.ndarray, discount: float
) -> np.ndarray:
    """Estimate the number of additional tables as lambda * (1 - y^d) / d.

    Solves c = lambda * (1 - y) * y^(d - 1) for y by bisection on -log y.
    """
    low = np.zeros(len(customers))
    high = np.log1p(customers / weight) / (1 - discount)
    for _ in range(40):
        mid = (low + high) / 2
        above_root = np.log(-np.expm1(-mid)) + (1 - discount) * mid > np.log(
            customers / weight
        )
        low = np.where(above_root, low, mid)
        high = np.where(above_root, mid, high)
    return np.minimum(-weight * np.expm1(-discount * low) / discount, customers)
