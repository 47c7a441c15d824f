"""Gibbs sampling steps for the Chinese restaurant process of a hierarchical Pitman-Yor model.

Prediction depends on a seating arrangement only through the table count of each dish (word type). Two auxiliary
variables make these counts conditionally independent, so they can be resampled in parallel on any machine:

- a restaurant's *rate*, d * Gamma(concentration / d + its table count), where d is the discount;
- the parent's *weight* for the dish, drawn from the parent's posterior.

Given both, c customers occupy t tables with probability proportional to S(c, t) * (rate * weight) ** t, where
the generalised Stirling number S sums the weights of all seating arrangements with t tables (Teh, 2006).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pairsmith.llm.words import lengths_to_offsets, segment_sums

# Up to this discount, the total error in the table count probabilities is within 1e-6.
MAX_DISCOUNT = 0.9

# Stirling numbers are computed by recurrence up to this customer count. Larger counts use a contour integral,
# which avoids the quadratic cost and gives the same distribution.
_MAX_TABULATED_CUSTOMERS = 256
_CELLS_PER_BATCH = 2**17
# Quadrature nodes on the upper half of the contour, in units of the integrand's width.
_QUADRATURE_NODES = np.arange(0, 16, 0.3)
# Margin between the contour and the integrand's singularities, in units of the exponent.
_CLEARANCE = 3


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters for one level: 0 < `discount` <= `MAX_DISCOUNT`, and `concentration` > 0."""

    discount: float
    concentration: float

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability from its counts, the restaurant totals and its parent probability."""
        backoff_mass = (self.concentration + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + backoff_mass) / (
            self.concentration + total_customers
        )

    def draw_appetites(self, total_tables, rng: np.random.Generator):
        return self.discount * rng.gamma(
            self.concentration / self.discount + total_tables
        )


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate log S(c, t) for c and t up to `max_customers`.

    In the recurrence, each customer opens a new table or joins an existing one with weight (size - discount).
    """
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, max_customers):
        log_s[c + 1, 1 : c + 1] = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    return log_s


def _estimate_table_moments(
    customers: np.ndarray, weighted_rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and standard deviation of the table counts from the saddle point x of their total weight.

    x lies in (0, 1) and satisfies customers = weighted_rates * x * (1 - x) ** (discount - 1), solved in logit space.
    """
    target = np.log((customers - 1) / weighted_rates)
    logit = np.maximum(target, target / (1 - discount))
    for _ in range(20):
        log_x = -np.logaddexp(0, -logit)
        log_one_minus_x = -np.logaddexp(0, logit)
        logit -= (log_x + (discount - 1) * log_one_minus_x - target) / (
            1 - discount * np.exp(log_x)
        )
    extra_tables = -weighted_rates / discount * np.expm1(discount * log_one_minus_x)
    variance = extra_tables - (customers - 1) * np.exp(log_one_minus_x) / (
        1 - discount * np.exp(log_x)
    )
    return 1 + extra_tables, np.sqrt(np.maximum(variance, 0))


def _log_complement(z: np.ndarray, one_minus_z: np.ndarray) -> np.ndarray:
    """Compute log(1 - z) for complex z, without loss of precision when z is near zero."""
    small_z = np.where(abs(z) < 0.5, z, 0)
    log_modulus = np.where(
        abs(z) < 0.5,
        np.log1p(abs(small_z) ** 2 - 2 * small_z.real) / 2,
        np.log(abs(one_minus_z)),
    )
    return log_modulus + 1j * np.angle(one_minus_z)


def _compute_contour(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return log u, where u = 1 - (1 - z) ** d, and the log quadrature weight for each dish and node z.

    S(c, t) * d ** t * (t - 1)! is proportional to the integral of u ** (t - 1) * (1 - z) ** (d - 1) / z ** c around 0.
    The contour is a parabola along the steepest descent from the saddle point for t near `tables`, which limits
    cancellation and makes the trapezoidal rule converge exponentially.
    """

    def compute_slope(z: np.ndarray, one_minus_z: np.ndarray) -> np.ndarray:
        log_u_slope = (
            discount / one_minus_z / np.expm1(discount * np.log1p(z / one_minus_z))
        )
        return (
            (tables - 1) * log_u_slope
            + _CLEARANCE / one_minus_z
            - (customers + _CLEARANCE) / z
        )

    logit = np.zeros(len(customers))
    for step in 32 * 0.5 ** np.arange(40):
        z, one_minus_z = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(logit))
        logit -= step * np.sign(compute_slope(z, one_minus_z))
    dz = 0.01 * z * one_minus_z
    left, middle, right = (
        compute_slope(z + shift, one_minus_z - shift) for shift in (-dz, 0, dz)
    )
    second_deriv = (right - left) / (2 * dz)
    third_deriv = (right - 2 * middle + left) / dz**2
    width = second_deriv[:, None] ** -0.5
    curvature = (third_deriv / (6 * second_deriv**2))[:, None]
    offsets = (1j * width + curvature * _QUADRATURE_NODES) * _QUADRATURE_NODES
    z, one_minus_z = z[:, None] + offsets, one_minus_z[:, None] - offsets
    log_one_minus_z = _log_complement(z, one_minus_z)
    log_u = _log_complement(
        np.exp(discount * log_one_minus_z), -np.expm1(discount * log_one_minus_z)
    )
    directions = (width - 2j * curvature * _QUADRATURE_NODES) * np.where(
        _QUADRATURE_NODES > 0, 2, 1
    )
    return log_u, (discount - 1) * log_one_minus_z - customers[
        :, None
    ] * _log_complement(one_minus_z, z) + np.log(directions)


def iter_table_count_odds(
    customers: np.ndarray, weighted_rates: np.ndarray, discount: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (dish indices, candidate table counts, unnormalised probabilities) for high-count dishes.

    Each dish's row of candidates spans enough standard deviations that the truncated tails are below rounding error.
    """
    mean, stddev = _estimate_table_moments(customers, weighted_rates, discount)
    min_tables, max_tables = (
        np.clip(mean + sign * (9 * stddev + 20), 1, customers).astype(np.int64)
        for sign in (-1, 1)
    )
    log_u, log_weights = _compute_contour(customers, mean, discount)
    widths = np.ceil(
        1.25 ** np.ceil(np.log(max_tables - min_tables + 1) / np.log(1.25))
    ).astype(np.int64)
    for width in np.unique(widths):
        group_idx = np.flatnonzero(widths == width)
        batch_size = _CELLS_PER_BATCH // (width * len(_QUADRATURE_NODES)) + 1
        for batch_idx in np.split(
            group_idx, range(batch_size, len(group_idx), batch_size)
        ):
            tables = min_tables[batch_idx, None] + np.arange(width)
            log_scale = log_u[batch_idx, :1].real
            log_first_term = (
                log_weights[batch_idx] + (tables[:, :1] - 1) * log_u[batch_idx]
            )
            terms = np.repeat(
                np.exp(log_u[batch_idx] - log_scale)[:, :, None], width, axis=2
            )
            terms[:, :, 0] = np.exp(log_first_term - log_first_term[:, :1].real)
            log_coeffs = np.cumsum(
                np.log(
                    weighted_rates[batch_idx, None]
                    / discount
                    / np.maximum(tables - 1, 1)
                )
                + log_scale,
                axis=1,
            )
            log_coeffs[tables > customers[batch_idx, None]] = -np.inf
            integrals = np.cumprod(terms, axis=2, out=terms).real.sum(axis=1)
            yield batch_idx, tables, np.exp(
                log_coeffs - log_coeffs.max(axis=1, keepdims=True)
            ) * np.maximum(integrals, 0)


def sample_table_counts(
    customers: np.ndarray,
    weighted_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count given its `customers`. `weighted_rates` is restaurant rate times parent weight."""
    tables = np.minimum(customers, 1)
    weighted_rates = np.maximum(weighted_rates, 1e-100)
    small_idx = np.flatnonzero(
        (customers > 1) & (customers <= _MAX_TABULATED_CUSTOMERS)
    )
    small_idx = small_idx[np.argsort(customers[small_idx], kind="stable")]
    customer_counts, group_starts = np.unique(customers[small_idx], return_index=True)
    log_s = log_stirling(int(customer_counts.max(initial=1)), discount)
    for n_customers, group_idx in zip(
        customer_counts, np.split(small_idx, group_starts[1:])
    ):
        for batch_idx in np.array_split(
            group_idx, len(group_idx) * n_customers // _CELLS_PER_BATCH + 1
        ):
            log_probs = log_s[n_customers, 1 : n_customers + 1, None] + np.outer(
                np.arange(n_customers), np.log(weighted_rates[batch_idx])
            )
            cumulative = np.exp(log_probs - log_probs.max(axis=0)).cumsum(axis=0)
            tables[batch_idx] = 1 + (
                cumulative < cumulative[-1] * rng.random(len(batch_idx))
            ).sum(axis=0)
    large_idx = np.flatnonzero(customers > _MAX_TABULATED_CUSTOMERS)
    for batch_idx, candidates, odds in iter_table_count_odds(
        customers[large_idx], weighted_rates[large_idx], discount
    ):
        cumulative = odds.cumsum(axis=1).T
        tables[large_idx[batch_idx]] = candidates[:, 0] + (
            cumulative < cumulative[-1] * rng.random(len(batch_idx))
        ).sum(axis=0)
    return tables


def _sample_tilted_stable(
    n: int, mass: float, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Draw `n` samples with Laplace exponent mass * ((1 + s) ** discount - 1), by Kanter's formula and rejection."""
    n_terms = int(np.ceil(mass))
    terms = np.empty(n * n_terms)
    pending = np.arange(n * n_terms)
    while len(pending):
        angle = rng.uniform(1e-9, np.pi, len(pending))
        ratio = np.sin((1 - discount) * angle) / rng.exponential(size=len(pending))
        scale = mass / n_terms * ratio ** (1 - discount) / np.sin(angle)
        terms[pending] = np.sin(discount * angle) * scale ** (1 / discount)
        pending = pending[terms[pending] > rng.exponential(size=len(pending))]
    return segment_sums(terms, lengths_to_offsets(np.full(n, n_terms)))


def sample_root_weights(
    customers: np.ndarray,
    tables: np.ndarray,
    weighted_rate: float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's unnormalised root weight: the combined mass of its occupied and unoccupied tables."""
    return rng.gamma(customers - discount * tables) + _sample_tilted_stable(
        len(tables), weighted_rate / discount, discount, rng
    )
