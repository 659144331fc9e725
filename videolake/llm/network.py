"""A two-layer neural network for binary classification, calibrated with temperature scaling.

See Guo et al., "On calibration of modern neural networks", 2017.
"""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 400
_LEARNING_RATE = 0.02
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999
_PRIOR_PRECISION = 0.1
_VECTOR_LENGTH = 2.0
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


class Network(NamedTuple):
    """Binary classifier that standardises its inputs and applies a ReLU layer, a linear layer and temperature scaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of the positive class for one example or a batch."""
        return _forward((features - self.centre) / self.scale, self.weights)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, vector_size: int = 0
) -> Network:
    """Train on a stratified 80% split and fit the temperature on the holdout. With no examples, the model predicts 0.5.

    The first `vector_size` features are scaled jointly, as one vector, so they do not dominate the other features.
    """
    is_holdout = np.zeros(len(labels), bool)
    for class_mask in (labels < 0.5, labels >= 0.5):
        is_holdout[
            np.flatnonzero(class_mask)[_CALIBRATION_FOLDS - 1 :: _CALIBRATION_FOLDS]
        ] = True
    scaling_data = features if len(labels) else np.zeros((1, features.shape[1]))
    centre = scaling_data.mean(axis=0)
    scale = scaling_data.std(axis=0) + 1e-3
    scale[:vector_size] = np.linalg.norm(scale[:vector_size]) / _VECTOR_LENGTH
    network = Network(
        centre,
        scale,
        _train_with_adam((features[~is_holdout] - centre) / scale, labels[~is_holdout]),
    )
    return network._replace(
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss of `logits`, or 1 if either class is missing.

    Label smoothing adds about half a misclassified example, so a small error-free sample does not cause overconfidence.
    """
    if not (labels < 0.5).any() or not (labels >= 0.5).any():
        return 1.0
    smoothing = 0.5 / (len(labels) + 1)
    targets = labels * (1 - 2 * smoothing) + smoothing
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _forward(
    inputs: np.ndarray, weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train_with_adam(inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Minimise the L2-regularised log loss with full-batch Adam (Kingma and Ba, 2015)."""
    hidden_weights = np.random.default_rng(0).normal(
        0, inputs.shape[1] ** -0.5, (inputs.shape[1], _HIDDEN_UNITS)
    )
    weights = [
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(()),
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        hidden, logits = _forward(inputs, weights)
        errors = _sigmoid(logits) - labels
        hidden_errors = np.outer(errors, weights[2]) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors + _PRIOR_PRECISION * weights[0],
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _PRIOR_PRECISION * weights[2],
            errors.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_MEMORY**step)
            / (1 - _MOMENTUM**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
