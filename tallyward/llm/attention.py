"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each bag of instances has one label. An instance is encoded as ``h`` and has the attention logit
``w . (tanh(V h) * sigmoid(U h))``. A bag is scored on the softmax-weighted sum of its encodings.
``offsets`` delimits the rows of ``features`` that belong to each bag. Bags must be non-empty.
"""

from typing import NamedTuple

import numpy as np

from tallyward.llm.arrays import lengths_to_offsets, concat_ranges

_HIDDEN, _GATES = 24, 12
_BAGS_PER_STEP = 128
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


class GatedAttention(NamedTuple):
    """Parameters of the gated attention network."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        *_, weights, _, scores = self._forward(features, offsets)
        return scores, weights

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "GatedAttention":
        """Compute the gradient of the mean cross-entropy loss over the bags."""
        hidden, signal, gate, weights, pooled, scores = self._forward(features, offsets)
        bag_ids = np.repeat(np.arange(len(labels)), np.diff(offsets))
        errors = (scores - labels) / len(labels)
        weighted_errors = weights * errors[bag_ids]
        d_logits = weighted_errors * ((hidden - pooled[bag_ids]) @ self.output)
        d_gated = np.outer(d_logits, self.attention)
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_hidden = (
            np.outer(weighted_errors, self.output)
            + d_signal @ self.signal.T
            + d_gate @ self.gate.T
        )
        d_encoded = d_hidden * (1 - hidden**2)
        return GatedAttention(
            encoder=features.T @ d_encoded,
            encoder_bias=d_encoded.sum(axis=0),
            signal=hidden.T @ d_signal,
            gate=hidden.T @ d_gate,
            attention=d_logits @ (signal * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts, bag_sizes = offsets[:-1], np.diff(offsets)
        hidden = np.tanh(features @ self.encoder + self.encoder_bias)
        signal = np.tanh(hidden @ self.signal)
        gate = _sigmoid(hidden @ self.gate)
        logits = (signal * gate) @ self.attention
        weights = np.exp(
            logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes)
        )
        weights /= np.repeat(np.add.reduceat(weights, starts), bag_sizes)
        pooled = np.add.reduceat(weights[:, None] * hidden, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return hidden, signal, gate, weights, pooled, scores


def fit_attention(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int = 0,
) -> GatedAttention:
    """Train with Adam on mini-batches of bags. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    model = GatedAttention(
        encoder=rng.normal(0, 0.3, (features.shape[1], _HIDDEN)),
        encoder_bias=np.zeros(_HIDDEN),
        signal=rng.normal(0, 0.2, (_HIDDEN, _GATES)),
        gate=rng.normal(0, 0.2, (_HIDDEN, _GATES)),
        attention=rng.normal(0, 0.2, _GATES),
        output=np.zeros(_HIDDEN),
        output_bias=np.zeros(1),
    )
    moments = [np.zeros((2, *param.shape)) for param in model]
    bag_sizes = np.diff(offsets)
    for step in range(1, steps + 1) if len(labels) else ():
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = features[
            concat_ranges(offsets[bag_ids], bag_sizes[bag_ids])
        ], lengths_to_offsets(bag_sizes[bag_ids])
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        grads = model.gradient(*batch, labels[bag_ids])
        for param, grad, (mean, mean_sq) in zip(model, grads, moments):
            grad += _WEIGHT_DECAY * param
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
