"""Loss functions for gradient boosting. Each defines an initial margin, per-row derivatives and a validation metric."""

from dataclasses import dataclass

import numpy as np

from patronage.models.histograms import ValueHistogram


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


class SquaredError:
    """Squared error loss for predicting the mean. Also provides the defaults that the other losses override."""

    largest_step = np.inf

    def start(self, labels: ValueHistogram) -> float:
        """Return the optimal constant margin for a group's training labels."""
        return labels.mean

    def typical_curvature(self, base_margin: float) -> float:
        return 1.0

    def derivatives(
        self, labels: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | float | None]:
        """Return the negative gradient and the Hessian. A constant Hessian is a scalar, or None if it is 1."""
        return labels - margin, None

    def error(self, labels: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return (labels - margin) ** 2


class LeastSquares(SquaredError):
    """Squared error loss with absolute error as the validation metric."""

    def error(self, labels, margin):
        return np.abs(labels - margin)


class Tweedie(SquaredError):
    """Tweedie loss with a log link for zero-inflated, heavy-tailed amounts, validated with absolute error.

    This is the compound Poisson deviance of power 1.5. Gradients use the unclipped amounts, yet each step is bounded.
    """

    def start(self, labels):
        return np.log(max(super().start(labels), 1e-6))

    def typical_curvature(self, base_margin):
        return np.exp(base_margin / 2)

    def derivatives(self, labels, margin):
        sqrt_mean = np.exp(margin / 2)
        return labels / sqrt_mean - sqrt_mean, (labels / sqrt_mean + sqrt_mean) / 2

    def error(self, labels, margin):
        return np.abs(labels - np.exp(margin))


class LogLoss(SquaredError):
    """Logistic loss for predicting the log-odds of a 0/1 label."""

    largest_step = 4.0

    def start(self, labels):
        probability = np.clip(super().start(labels), 1e-6, 1 - 1e-6)
        return np.log(probability / (1 - probability))

    def typical_curvature(self, base_margin):
        return 0.25

    def derivatives(self, labels, margin):
        probability = sigmoid(margin)
        return labels - probability, probability * (1 - probability)

    def error(self, labels, margin):
        return np.logaddexp(0, margin) - labels * margin


@dataclass(frozen=True)
class PinballLoss(SquaredError):
    """Quantile loss for a log-scale label. The gradient is smoothed to avoid oscillation when many labels are tied."""

    level: float
    bandwidth: float = 0.15
    largest_step = 2.0

    def start(self, labels):
        return labels.quantile(self.level)

    def typical_curvature(self, base_margin):
        return self.level * (1 - self.level)

    def derivatives(self, labels, margin):
        negative_gradient = self.level - sigmoid((margin - labels) / self.bandwidth)
        return negative_gradient, self.level * (1 - self.level)

    def error(self, labels, margin):
        return (labels - margin) * (self.level - (labels < margin))
