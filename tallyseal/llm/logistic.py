"""Logistic regression for the small, bounded tables of features that the classifiers are fitted on."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr

_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Logistic:
    weights: tuple[float, ...]
    bias: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        return features @ np.array(self.weights) + self.bias

    def logit_column(self, features: str) -> Column:
        """The same as :meth:`logits`, for an array column."""
        terms = (
            f"{weight!r}D * {features}[{place}]"
            for place, weight in enumerate(self.weights)
        )
        return expr(
            f"aggregate(array({', '.join(terms)}), {self.bias!r}D, (total, term) -> total + term)"
        )

    def then(self, calibration: "Logistic") -> "Logistic":
        """This model followed by one that takes its logit as the only feature."""
        (slope,) = calibration.weights
        return Logistic(
            tuple(slope * weight for weight in self.weights),
            slope * self.bias + calibration.bias,
        )

    def refitted(
        self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> "Logistic":
        """The model that fits the examples best, drawn towards this one by an L2 penalty.

        So the fit is defined without examples, with one class only, and where the classes separate perfectly.
        """
        design = np.column_stack(
            [features.reshape(len(labels), len(self.weights)), np.ones(len(labels))]
        )
        prior = np.array([*self.weights, self.bias])

        def loss(candidate: np.ndarray) -> float:
            logits = design @ candidate
            return np.sum(
                np.logaddexp(0, logits) - labels * logits
            ) + penalty / 2 * np.sum((candidate - prior) ** 2)

        best = prior
        for _ in range(_NEWTON_STEPS):
            chances = sigmoid(design @ best)
            gradient = design.T @ (chances - labels) + penalty * (best - prior)
            curvature = (
                design.T * (chances * (1 - chances))
            ) @ design + penalty * np.eye(len(best))
            step = np.linalg.solve(curvature, gradient)
            present = loss(best)
            if gradient @ step < 1e-6:
                break
            while loss(best - step) > present:
                step /= 2
            best = best - step
        return Logistic(tuple(best[:-1].tolist()), float(best[-1]))
