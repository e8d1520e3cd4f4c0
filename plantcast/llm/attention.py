"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Each document is a bag whose instances are its passages. Bags are represented as a single passage feature matrix plus
the row offsets of each bag. Bags must be non-empty.
"""

from dataclasses import dataclass

import numpy as np

from plantcast.llm.arrays import sizes_to_offsets, expand_group_indices


@dataclass(frozen=True)
class AttentionModel:
    """Feature standardization parameters and weights for the encoder, attention and output layers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def predict(
        self, passages: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's positive-class probability and each passage's attention weight within its bag."""
        *_, attention, _, scores = self._forward(passages, offsets)
        return scores, attention

    def gradients(
        self, passages: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        w = self.weights
        bag_idx = expand_group_indices(np.diff(offsets))[0]
        inputs, encoded, content, gate, attention, pooled, scores = self._forward(
            passages, offsets
        )
        d_logit = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logit, w["output"])[bag_idx]
        d_attention_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_attention_logits, w["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        d_hidden = d_encoded * (1 - encoded**2)
        return {
            "encoder": inputs.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attend": d_attention_logits @ (content * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(
        self, passages: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        w = self.weights
        bag_idx = expand_group_indices(np.diff(offsets))[0]
        bag_starts = offsets[:-1]
        inputs = (passages - self.mean) / self.scale
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        attention_logits = (content * gate) @ w["attend"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
        )
        attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
        return (
            inputs,
            encoded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ w["output"] + w["output_bias"]),
        )


def fit_attention(
    passages: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    width: int = 24,
    steps: int = 1000,
    batch_size: int = 32,
    learning_rate: float = 0.01,
    l2_penalty: float = 1e-3,
) -> AttentionModel:
    """Train the model with Adam using only bag-level labels. With no training bags, it always predicts 0.5."""
    rng = np.random.default_rng(0)
    n_features = passages.shape[1]
    shapes = {
        "encoder": (n_features, width),
        "content": (width, width // 2),
        "gate": (width, width // 2),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    sizes = {
        "encoder_bias": width,
        "attend": width // 2,
        "output": width,
        "output_bias": 1,
    }
    weights |= {name: np.zeros(size) for name, size in sizes.items()}
    if not len(labels):
        return AttentionModel(np.zeros(n_features), np.ones(n_features), weights)

    # Floor the standard deviation so features with low training variance cannot dominate when they do vary.
    model = AttentionModel(
        passages.mean(axis=0, dtype=np.float64),
        np.maximum(passages.std(axis=0), 0.2),
        weights,
    )
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1):
        bags = rng.integers(len(labels), size=batch_size)
        bag_idx, positions = expand_group_indices(
            lengths := offsets[bags + 1] - offsets[bags]
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - step / steps))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = model.gradients(
            passages[offsets[bags][bag_idx] + positions],
            sizes_to_offsets(lengths),
            labels[bags],
        )
        for name, grad in grads.items():
            if name in ("encoder", "output"):
                grad = grad + l2_penalty * weights[name]
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
