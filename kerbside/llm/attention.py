"""Gated attention pooling for multiple instance learning (Ilse, Tomczak and Welling, 2018).

The instances of all bags are stacked as the rows of one array, and ``offsets`` gives the start of
each bag. Bags must be non-empty.
"""

from dataclasses import dataclass, replace

import numpy as np

from kerbside.llm.texts import offsets_to_span_ids

Weights = dict[str, np.ndarray]

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16


@dataclass(frozen=True)
class GatedAttention:
    """Bag classifier that encodes instances, pools them with attention and scores the result."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, centre: np.ndarray, scale: np.ndarray, prior: float
    ) -> "GatedAttention":
        """Create a network with the given input scaling that predicts ``prior`` for every bag."""
        return cls(
            centre,
            scale,
            _initial_weights(np.random.default_rng(0), len(centre), prior),
        )

    def with_weights(self, values: np.ndarray) -> "GatedAttention":
        """Return a copy with new weights, given as a vector in ``flatten_weights`` order."""
        parts = np.split(
            values, np.cumsum([weight.size for weight in self.weights.values()])
        )
        pairs = zip(self.weights.items(), parts)
        return replace(
            self, weights={name: new.reshape(old.shape) for (name, old), new in pairs}
        )

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each instance's attention weight."""
        activations = self._forward(instances, offsets)
        return activations["probability"], activations["attention"]

    def loss(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the cross-entropy summed over all bags and its gradient for each weight."""
        weights = self.weights
        cache = self._forward(instances, offsets)
        bag_ids = offsets_to_span_ids(offsets)
        encoded = cache["encoded"]
        content = cache["content"]
        gate = cache["gate"]

        grad_logit = cache["probability"] - labels
        grad_pooled = np.outer(grad_logit, weights["output"])[bag_ids]
        centred_grad = ((encoded - cache["pooled"][bag_ids]) * grad_pooled).sum(axis=1)
        grad_relevance = cache["attention"] * centred_grad
        grad_gated = np.outer(grad_relevance, weights["relevance"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = cache["attention"][:, None] * grad_pooled
        grad_encoded += (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return (np.logaddexp(0, cache["logit"]) - labels * cache["logit"]).sum(), {
            "encoder": cache["input"].T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": (content * gate).T @ grad_relevance,
            "output": cache["pooled"].T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _forward(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        weights = self.weights
        starts = offsets[:-1]
        bag_ids = offsets_to_span_ids(offsets)
        scaled = (instances.astype(np.float64) - self.centre) / self.scale
        encoded = np.tanh(scaled @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        relevance = (content * gate) @ weights["relevance"]
        exp_relevance = np.exp(
            relevance - np.maximum.reduceat(relevance, starts)[bag_ids]
        )
        attention = exp_relevance / np.add.reduceat(exp_relevance, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        logit = pooled @ weights["output"] + weights["output_bias"]
        return {
            "input": scaled,
            "encoded": encoded,
            "content": content,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "logit": logit,
            "probability": _sigmoid(logit),
        }


def flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([weight.ravel() for weight in weights.values()])


def _initial_weights(rng: np.random.Generator, width: int, prior: float) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": sample_normal(width, _ENCODING_WIDTH),
        "encoder_bias": np.zeros(_ENCODING_WIDTH),
        "content": sample_normal(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": sample_normal(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "relevance": sample_normal(_ATTENTION_WIDTH),
        "output": np.zeros(_ENCODING_WIDTH),
        "output_bias": np.array([np.log(prior / (1 - prior))]),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
