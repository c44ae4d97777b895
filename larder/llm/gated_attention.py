"""A gated attention network for multiple-instance learning (Ilse, Tomczak and Welling, 2018).

A *bag* of instances has one label. Each instance is encoded, the encodings are pooled with learnt attention
weights, and a logistic layer scores the pooled encoding.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from larder.llm.arrays import start_offsets

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_BAGS_PER_STEP = 32
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class AttentionNetwork(NamedTuple):
    """The network's parameters. Also used to hold their gradients, which have the same shapes."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def random(cls, n_features: int, rng: np.random.Generator) -> Self:
        """Return a randomly initialised network that predicts 0.5 for every bag."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)

        return cls(
            encoder=init_weights(n_features, _ENCODING_WIDTH),
            encoder_bias=np.zeros(_ENCODING_WIDTH),
            content=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            gate=init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
            attention=init_weights(_ATTENTION_WIDTH),
            head=np.zeros(_ENCODING_WIDTH),
            head_bias=np.zeros(1),
        )

    def attend(self, instances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each instance's encoding and its attention weight before per-bag normalisation."""
        encodings, _, _, weights = self._layers(instances)
        return encodings, weights

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each bag's attention-weighted mean encoding."""
        return _sigmoid(pooled @ self.head + self.head_bias)

    def gradient(self, bags: Sequence[np.ndarray], labels: np.ndarray) -> Self:
        """Compute the gradient of the mean cross-entropy loss over the given bags."""
        sizes = np.array([len(bag) for bag in bags])
        instances = np.concatenate(bags)
        offsets = start_offsets(sizes)
        bag_ids = np.repeat(np.arange(len(bags)), sizes)
        encodings, content, gate, weights = self._layers(instances)
        weights /= np.add.reduceat(weights, offsets)[bag_ids]
        pooled = np.add.reduceat(weights[:, None] * encodings, offsets)

        d_logits = (self.probability(pooled) - labels) / len(bags)
        weighted_d_logits = weights * d_logits[bag_ids]
        d_attention = weighted_d_logits * ((encodings - pooled[bag_ids]) @ self.head)
        d_gated = np.outer(d_attention, self.attention)
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encodings = (
            np.outer(weighted_d_logits, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_encodings *= 1 - encodings**2
        return self._replace(
            encoder=instances.T @ d_encodings,
            encoder_bias=d_encodings.sum(axis=0),
            content=encodings.T @ d_content,
            gate=encodings.T @ d_gate,
            attention=(content * gate).T @ d_attention,
            head=pooled.T @ d_logits,
            head_bias=d_logits.sum(keepdims=True),
        )

    def _layers(self, instances: np.ndarray) -> tuple[np.ndarray, ...]:
        encodings = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encodings @ self.content)
        gate = _sigmoid(encodings @ self.gate)
        return encodings, content, gate, np.exp((content * gate) @ self.attention)


def train(
    network: AttentionNetwork,
    bags: Sequence[np.ndarray],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train the network in place with Adam, sampling bags in proportion to ``sample_weights``."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(
        len(bags), (n_steps, _BAGS_PER_STEP), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches, start=1):
        step_size = (
            _LEARNING_RATE
            * (1 - step / (n_steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        grads = network.gradient([bags[index] for index in batch], labels[batch])
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
