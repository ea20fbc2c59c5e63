"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so those counts
are the sampler state (Teh, 2006; Buntine and Hutter, 2010). Given one auxiliary gamma variable per
restaurant and the parent's dish probabilities, the dishes are independent: ``c`` customers occupy
``t`` tables with probability proportional to ``S(c, t) * weight ** t``, where ``S`` is a
generalized Stirling number. Each dish's table count can therefore be resampled in a single draw,
regardless of how the dishes are partitioned.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

_STIRLING_TABLE_SIZE = 1024
_CELLS_PER_BATCH = 1 << 17
_BISECTION_STEPS = 48


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie in (0, 1), and the strength must be positive"
            )

    def draw_openness(
        self, table_counts: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its table count.

        Multiplying it by a dish's parent probability gives the weight of a new table for that dish.
        """
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + table_counts
        )

    def draw_tables(
        self, customer_counts: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count given its customer count.

        Sampling is exact up to 1,024 customers. Larger counts use a saddle-point approximation of
        the same distribution, whose mean is accurate to about one table.
        """
        table_counts = np.minimum(customer_counts, 1)
        log_weights = np.log(np.maximum(weights.astype(np.float64), 1e-300))
        for power in range(1, _STIRLING_TABLE_SIZE.bit_length()):
            max_count = 1 << power
            dish_indices = np.flatnonzero(
                (customer_counts > max_count // 2) & (customer_counts <= max_count)
            )
            for start in range(0, len(dish_indices), _CELLS_PER_BATCH // max_count):
                batch = dish_indices[start : start + _CELLS_PER_BATCH // max_count]
                scores = _build_log_stirling_table(self.discount)[
                    customer_counts[batch], 1 : max_count + 1
                ]
                scores += log_weights[batch, None] * np.arange(max_count)
                scores = np.exp(scores - scores.max(axis=1, keepdims=True)).cumsum(
                    axis=1
                )
                table_counts[batch] += (
                    scores < rng.random((len(batch), 1)) * scores[:, -1:]
                ).sum(axis=1)
        is_large = customer_counts > _STIRLING_TABLE_SIZE
        table_counts[is_large] = self._draw_limit(
            customer_counts[is_large], log_weights[is_large], rng
        )
        return table_counts

    def draw_masses(
        self,
        customer_counts: np.ndarray,
        table_counts: np.ndarray,
        unoccupied_mass: float,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample a restaurant's unnormalized dish probabilities given its seating arrangement.

        ``unoccupied_mass`` is a dish's expected share of the unoccupied tables. That component is
        sampled from a gamma distribution with matching mean and variance.
        """
        scale = 1 - self.discount
        occupied_mass = rng.standard_gamma(
            customer_counts - self.discount * table_counts
        )
        return occupied_mass + rng.gamma(
            unoccupied_mass / scale, scale, len(customer_counts)
        )

    def predict(
        self, customer_counts, table_counts, total_customers, total_tables, parent_prob
    ):
        """Return a dish's predictive probability given its probability under the parent."""
        backoff_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customer_counts - self.discount * table_counts + backoff_mass) / (
            self.strength + total_customers
        )

    def _draw_limit(
        self,
        customer_counts: np.ndarray,
        log_weights: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Sample table counts from the saddle-point approximation.

        Tables follow a Poisson process tilted by ``z``, which is chosen to match the customer count.
        """
        d = self.discount
        low, high = np.full((2, len(customer_counts)), [[-700.0], [700.0]])
        for _ in range(_BISECTION_STEPS):
            logit = (low + high) / 2
            log_z = -np.logaddexp(0, -logit)
            log_one_minus_z = -np.logaddexp(0, logit)
            exceeds_count = log_weights + log_z + (d - 1) * log_one_minus_z > np.log(
                customer_counts
            )
            low = np.where(exceeds_count, low, logit)
            high = np.where(exceeds_count, logit, high)
        mean = -np.exp(log_weights) * np.expm1(d * log_one_minus_z) / d
        # Conditioning on the customer count reduces the Poisson variance by this fraction.
        variance_reduction = (
            customer_counts * np.exp(log_one_minus_z) / (1 - d * np.exp(log_z)) / mean
        )
        trials = np.ceil(mean / np.clip(variance_reduction, 1e-6, 1))
        return np.minimum(
            1 + rng.binomial(trials.astype(np.int64), mean / trials), customer_counts
        )


@lru_cache(maxsize=2)
def _build_log_stirling_table(discount: float) -> np.ndarray:
    """Tabulate log generalized Stirling numbers, indexed by ``[customer count, table count]``."""
    log_stirling = np.full(
        (_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1), -np.inf
    )
    log_stirling[1, 1] = 0
    for n in range(1, _STIRLING_TABLE_SIZE):
        row = log_stirling[n, 1 : n + 1]
        next_row = log_stirling[n + 1, 1 : n + 2]
        next_row[:-1] = row + np.log(n - discount * np.arange(1, n + 1))
        next_row[1:] = np.logaddexp(next_row[1:], row)
    return log_stirling
