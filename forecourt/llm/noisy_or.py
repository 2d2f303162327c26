"""Noisy-OR multiple-instance learning: a bag is positive if any of its instances is positive.

An instance's probability is a logistic function of its feature weights, shifted to zero when it has
no features, so a large bag of negative instances stays negative. Probabilities are represented as
hazards, -log(1 - p), which reduces the noisy-OR to a sum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Fixed intercept: an instance's log-odds before its feature weights are added.
BASE_LOGIT = -1.0
STEPS, STEP_SIZE = 200, 0.2

# Maps (weights, leak) to the `Bags.slope` gradient summed over all bags, local or distributed.
GradientFn = Callable[[np.ndarray, float], np.ndarray]


@dataclass(frozen=True)
class Bags:
    """Labeled bags stored as flat arrays. Instances without features may be omitted."""

    labels: np.ndarray
    bag_of_instance: np.ndarray
    # One entry for each occurrence of a feature in an instance.
    instances: np.ndarray
    features: np.ndarray

    def slope(self, weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the loss gradient for these bags with respect to each weight, followed by the leak."""
        scores = np.bincount(
            self.instances, weights[self.features], len(self.bag_of_instance)
        )
        bag_hazards = leak + np.bincount(
            self.bag_of_instance, hazards(scores), len(self.labels)
        )
        bag_grad = 1 - self.labels / hazard_to_probability(bag_hazards)
        instance_grad = bag_grad[self.bag_of_instance] / (
            1 + np.exp(-BASE_LOGIT - scores)
        )
        return np.append(
            np.bincount(self.features, instance_grad[self.instances], len(weights)),
            bag_grad.sum(),
        )


def hazards(scores: np.ndarray) -> np.ndarray:
    """Convert instance scores (sums of feature weights) to hazards."""
    return np.logaddexp(0, BASE_LOGIT + scores) - np.logaddexp(0, BASE_LOGIT)


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


def fit(gradient_fn: GradientFn, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit and return non-negative feature weights and the leak, the baseline hazard of every bag.

    Maximizes the label likelihood using Adam, with an elastic net term of w + w^2/2 scaled by each
    feature's penalty. The L1 term keeps uninformative weights at zero, and the L2 term spreads weight
    across co-occurring features so that each is also detected on its own.
    """
    params = np.append(np.zeros(len(penalties)), np.log(0.05))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, STEPS + 1):
        grad = _loss_gradient(gradient_fn, params[:-1], np.exp(params[-1]), penalties)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += max(0.05, 1 / step) * (grad**2 - second_moment)
        params -= (
            STEP_SIZE
            * min(1, 4 * (1 - step / STEPS))
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(np.exp(params[-1]))


def _loss_gradient(
    gradient_fn: GradientFn, weights: np.ndarray, leak: float, penalties: np.ndarray
) -> np.ndarray:
    """Return the regularized loss gradient with respect to each weight, followed by log(leak)."""
    grad = gradient_fn(weights, leak)
    # Pseudocounts of 0.1 positive and 1 negative featureless bags keep the leak positive and finite.
    return np.append(
        penalties * (1 + weights) + grad[:-1],
        leak * (grad[-1] + 1.1 - 0.1 / hazard_to_probability(leak)),
    )
