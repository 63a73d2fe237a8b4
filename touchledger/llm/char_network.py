"""A small character-level CNN that classifies a text span using its surrounding context."""

import string
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchledger.llm.calibration import sigmoid

# Characters per frame for the left context, the span itself, and the right context.
BEFORE, INSIDE, AFTER = 28, 56, 12
FRAME_SIZE = BEFORE + INSIDE + AFTER

# A token id is the ASCII code (127 for non-ASCII characters), plus 128 inside the span.
_VOCAB_SIZE = 256
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
)
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 24
_TRAIN_BATCH_SIZE = 32
_INFERENCE_BATCH_SIZE = 256


def extract_frames(text: str, start: int, end: int) -> Iterator[np.ndarray]:
    """Yield fixed-size frames covering ``text[start:end]``, each with its surrounding context."""
    for chunk_start in range(start, end, INSIDE):
        low = max(chunk_start - BEFORE, 0)
        high = min(chunk_start + INSIDE, end) + AFTER
        token_ids = np.minimum(
            np.frombuffer(text[low:high].encode("utf-32-le"), np.uint32), 127
        )
        token_ids[max(start - low, 0) : end - low] += 128
        frame = np.zeros(FRAME_SIZE, np.uint8)
        frame[BEFORE - (chunk_start - low) :][: len(token_ids)] = token_ids
        yield frame


class CharNetwork:
    """Embedding, convolution, ReLU, max and mean pooling, one hidden layer and a logit."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._traits = _build_char_features()
        self.weights = {
            "embedding": self._noise(self._traits.shape[1], _EMBEDDING, fan_in=16),
            "filters": self._noise(_KERNEL * _EMBEDDING, _FILTERS),
            "filter_bias": np.zeros(_FILTERS, np.float32),
            "hidden": self._noise(2 * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": self._noise(_HIDDEN, 1),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, frames: np.ndarray) -> np.ndarray:
        """Return the raw score of each frame."""
        starts = range(0, len(frames), _INFERENCE_BATCH_SIZE)
        outputs = [
            self._forward(frames[start : start + _INFERENCE_BATCH_SIZE])[0]
            for start in starts
        ]
        return np.concatenate([np.empty(0), *outputs])

    def fit(
        self, frames: np.ndarray, labels: np.ndarray, steps: int, lr: float = 0.01
    ) -> None:
        """Minimise the cross-entropy with Adam on class-balanced mini-batches."""
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [
                    self._random.choice(idx, _TRAIN_BATCH_SIZE // 2)
                    for idx in class_indices
                ]
            )
            step_size = (
                lr
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(frames[batch], labels[batch]).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )

    def gradients(
        self, frames: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of the ``weights``."""
        logits, windows, conv, pooled, hidden = self._forward(frames)
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)[
            :, None
        ]
        d_hidden = d_logits @ self.weights["output"].T * (hidden > 0)
        d_max, d_mean = np.split(
            (d_hidden @ self.weights["hidden"].T)[:, None], 2, axis=2
        )
        d_conv = np.zeros_like(conv)
        np.put_along_axis(d_conv, conv.argmax(axis=1, keepdims=True), d_max, axis=1)
        d_conv = ((d_conv + d_mean / conv.shape[1]) * (conv > 0)).reshape(-1, _FILTERS)
        d_windows = (d_conv @ self.weights["filters"].T).reshape(
            *conv.shape[:2], _KERNEL, -1
        )
        d_embedded = np.zeros((*frames.shape, _EMBEDDING), logits.dtype)
        for tap in range(_KERNEL):
            d_embedded[:, tap : tap + conv.shape[1]] += d_windows[:, :, tap]
        by_dimension = d_embedded.reshape(-1, _EMBEDDING).T
        d_tokens = [
            np.bincount(frames.ravel(), values, _VOCAB_SIZE) for values in by_dimension
        ]
        return {
            "embedding": self._traits.T
            @ np.column_stack(d_tokens).astype(logits.dtype),
            "filters": windows.T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "hidden": pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _forward(self, frames: np.ndarray):
        weights = self.weights
        embedded = (self._traits @ weights["embedding"])[frames].reshape(
            len(frames), -1
        )
        windows = sliding_window_view(embedded, _KERNEL * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        windows = windows.reshape(-1, _KERNEL * _EMBEDDING)
        conv = np.maximum(windows @ weights["filters"] + weights["filter_bias"], 0)
        conv = conv.reshape(len(frames), -1, _FILTERS)
        pooled = np.hstack([conv.max(axis=1), conv.mean(axis=1)])
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits = hidden @ weights["output"] + weights["output_bias"]
        return logits[:, 0], windows, conv, pooled, hidden

    def _noise(self, rows: int, columns: int, fan_in: int | None = None) -> np.ndarray:
        stddev = (2 / (fan_in or rows)) ** 0.5
        return self._random.normal(0, stddev, (rows, columns)).astype(np.float32)


def _build_char_features() -> np.ndarray:
    """Encode each token's id and character class, so that learning generalises within a class."""
    class_flags = [
        [chr(code) in chars for chars in _CHAR_CLASSES] for code in range(128)
    ]
    return np.hstack([np.eye(_VOCAB_SIZE) / 2, np.kron(np.eye(2), class_flags)]).astype(
        np.float32
    )
