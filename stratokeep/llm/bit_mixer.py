"""Bit predictors, gated mixer and adaptive probability map for the context-mixing model.

A *window* is a byte and the five preceding bytes, packed into an integer with the latest byte most
significant. It is the only input the model uses to predict that byte's eight bits.
"""

from typing import NamedTuple

import numpy as np

from stratokeep.llm.arrays import lengths_to_offsets

CONTEXT_BYTES = 5
ORDERS = range(CONTEXT_BYTES + 1)

_PRIOR = np.float32(0.3)
_EVIDENCE_LEVELS = 12
_NUM_GATES = 8 * _EVIDENCE_LEVELS * 2
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_WEIGHTS = len(ORDERS) * _NUM_GATES


def extract_contexts(windows: np.ndarray) -> np.ndarray:
    """Return the context per order and window, packed as ``order`` preceding bytes, then order."""
    history = windows % (1 << 8 * CONTEXT_BYTES)
    return np.stack(
        [history >> 8 * (CONTEXT_BYTES - order) << 8 | order for order in ORDERS]
    )


class ContextCounts:
    """Next-byte frequencies for each context, keyed by ``256 * context + byte``."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        sort_indices = np.argsort(keys)
        self._keys = keys[sort_indices]
        self._before = lengths_to_offsets(counts[sort_indices])

    def of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return zero and one counts per order, window and bit, given the byte's preceding bits."""
        keys, inverse = np.unique_inverse(
            extract_contexts(windows) << 8 | windows >> 8 * CONTEXT_BYTES
        )
        zeros, ones = np.empty((2, len(keys), 8), np.int64)
        # Bytes that share a bit prefix form a contiguous key range, which the next bit bisects.
        low = self._below(keys >> 8 << 8)
        high = self._below((keys | 255) + 1)
        for bit_idx, shift in enumerate(range(7, -1, -1)):
            middle = self._below((keys >> shift | 1) << shift)
            zeros[:, bit_idx], ones[:, bit_idx] = middle - low, high - middle
            is_one = keys >> shift & 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return zeros[inverse], ones[inverse]

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self._keys, keys)]


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by zero offsets for the adaptive probability map."""
    weights = np.full(_NUM_WEIGHTS, 1 / len(ORDERS), np.float32)
    return np.append(weights, np.zeros(256 * _NUM_KNOTS, np.float32))


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    weight_places: np.ndarray
    mixed: np.ndarray
    knot_places: np.ndarray
    knot_shares: np.ndarray
    refined: np.ndarray


class BitMixer:
    """Predicts each bit from the zero and one ``counts`` of its contexts.

    The predictors' logits are mixed using a weight set gated on the bit position and the
    observation counts of the highest-order contexts. An adaptive probability map then refines the
    mixed logit, conditioned on the byte's preceding bits.
    """

    def __init__(self, counts: ContextCounts, parameters: np.ndarray):
        self.counts, self.parameters = counts, parameters

    def cost(self, windows: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each window's last byte."""
        prediction = self._predict(windows, counted=False)
        error_logits = np.where(
            prediction.bits, -prediction.refined, prediction.refined
        )
        return np.log1p(np.exp(error_logits)).sum(axis=1) / np.log(np.float32(2))

    def learn(
        self,
        windows: np.ndarray,
        sample_weights: np.ndarray,
        lr: float = 0.08,
        batch_size: int = 256,
    ) -> np.ndarray:
        """Train online with AdaGrad on mini-batches of ``batch_size`` windows.

        Windows are weighted by ``sample_weights``. Returns each parameter's weighted usage count.
        """
        size = len(self.parameters)
        grad_sq_sum = np.full(size, 4.0)
        usage = np.zeros(size)
        for start in range(0, len(windows), batch_size):
            prediction = self._predict(
                windows[start : start + batch_size], counted=True
            )
            weights = sample_weights[start : start + batch_size, None]
            grad_terms = [
                (prediction.bits - _sigmoid(prediction.mixed)) * prediction.inputs,
                (prediction.bits - _sigmoid(prediction.refined))
                * prediction.knot_shares,
            ]
            grad_terms = np.concatenate(grad_terms) * weights
            indices = np.append(prediction.weight_places, prediction.knot_places)
            gradient = np.bincount(indices, grad_terms.ravel(), size)
            usage += np.bincount(
                indices, np.broadcast_to(weights, grad_terms.shape).ravel(), size
            )
            grad_sq_sum += gradient**2
            self.parameters += lr * gradient / np.sqrt(grad_sq_sum)
        return usage

    def _predict(self, windows: np.ndarray, counted: bool) -> _Prediction:
        byte = (windows >> 8 * CONTEXT_BYTES).astype(np.int32)[:, None]
        bit_prefixes = (byte | 256) >> np.arange(8, 0, -1, dtype=np.int32)
        bits = byte >> np.arange(7, -1, -1, dtype=np.int32) & 1
        zeros, ones = self.counts.of(windows)
        if counted:
            # Use leave-one-out counts so the mixer does not overfit to contexts seen only once.
            zeros, ones = zeros - (1 - bits), ones - bits
        zeros = zeros.astype(np.float32)
        ones = ones.astype(np.float32)
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))

        level = np.minimum(
            np.log2(zeros[-1] + ones[-1] + 1), _EVIDENCE_LEVELS - 1
        ).astype(int)
        gates = (2 * level + (zeros[-2] + ones[-2] > 2)) * 8 + np.arange(8)
        weight_indices = gates + _NUM_GATES * np.array(ORDERS)[:, None, None]
        mixed = (self.parameters.take(weight_indices) * inputs).sum(axis=0)
        mixed = mixed.clip(-_MAX_LOGIT, _MAX_LOGIT)

        frac, knot = np.modf(mixed + _MAX_LOGIT)
        lower = _NUM_WEIGHTS + bit_prefixes * _NUM_KNOTS + knot.astype(int)
        knot_indices = np.stack([lower, lower + 1])
        knot_weights = np.stack([1 - frac, frac])
        refined = mixed + (self.parameters.take(knot_indices) * knot_weights).sum(
            axis=0
        )
        return _Prediction(
            bits, inputs, weight_indices, mixed, knot_indices, knot_weights, refined
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
