"""A two-layer NumPy MLP for binary classification, with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1200
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
_CALIBRATION_FOLDS = 4
_TEMPERATURES = np.geomspace(0.1, 10, 101)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with standardized inputs, one ReLU hidden layer, and a logit divided by `temperature`."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean log loss plus weight decay, in the same order as `weights`."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    output_error = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_error = np.outer(output_error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        output_error @ hidden + _WEIGHT_DECAY * output_weights,
        output_error.sum(keepdims=True),
    ]


def _train(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> MlpClassifier:
    """Train with mini-batch Adam. With single-class or empty labels, the model predicts the smoothed class prior."""
    num_features = features.shape[1]
    prior_logit = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
    weights = [
        rng.normal(0, 0.1 / num_features**0.5, (num_features, _HIDDEN_UNITS)),
        *np.zeros((2, _HIDDEN_UNITS)),
        prior_logit,
    ]
    if len(set(labels)) < 2:
        return MlpClassifier(np.zeros(num_features), np.ones(num_features), *weights)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = (features - mean) / scale
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - _SQUARE_MOMENTUM**step) ** 0.5
            / (1 - _MOMENTUM**step)
        )
        gradients = _gradients(weights, inputs[batch_indices], labels[batch_indices])
        for weight, first_moment, second_moment, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MlpClassifier(mean, scale, *weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out logits.

    Labels are smoothed as in Platt scaling, so that perfectly separable logits do not drive the temperature to zero.
    """
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    smoothed_labels = labels * (num_positive + 1) / (num_positive + 2) + (
        1 - labels
    ) / (num_negative + 2)
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: np.sum(
                np.logaddexp(0, logits / t) - smoothed_labels * logits / t
            ),
        )
    )


def fit_network(
    features: np.ndarray, labels: np.ndarray, seed: int = 0
) -> MlpClassifier:
    """Train on all rows, then calibrate the temperature on out-of-fold logits."""
    rng = np.random.default_rng(seed)
    network = _train(features, labels, rng)
    if min(labels.sum(), (1 - labels).sum()) < _CALIBRATION_FOLDS:
        return network
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    out_of_fold_logits = np.zeros(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        is_held_out = fold_ids == fold
        out_of_fold_logits[is_held_out] = _train(
            features[~is_held_out], labels[~is_held_out], rng
        ).logits(features[is_held_out])
    return replace(network, temperature=fit_temperature(out_of_fold_logits, labels))
