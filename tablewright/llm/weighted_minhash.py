"""Weighted MinHash for estimating weighted Jaccard similarity, via improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

import numpy as np

from tablewright.runtime.ragged import splitmix64

# Number of elements sampled per batch, chosen to keep the working arrays in the CPU cache.
ELEMENT_BATCH_SIZE = 128


class WeightedMinHashSampler:
    """Draws MinHash samples whose collision probability for two sets equals their weighted Jaccard similarity."""

    def __init__(self, n_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(0, 1 << 32, (2, 5, n_samples, 1), np.uint32) | 1
        self._samples = np.arange(n_samples)

    def _uniforms(self, elements: np.ndarray) -> np.ndarray:
        """Generate five uniform values in (0, 1) per sample and element, determined only by the element and seed."""
        bits = self._factors[0] * elements.astype(np.uint32)
        bits ^= self._factors[1] * (elements >> 32).astype(np.uint32)
        bits >>= 8
        bits |= 1
        return np.multiply(bits.view(np.int32), 2.0**-24, dtype=np.float32)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: one hash per sampled (element, weight level) pair. `elements` are 64-bit hashes."""
        min_cost = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(elements), ELEMENT_BATCH_SIZE):
            batch = slice(start, start + ELEMENT_BATCH_SIZE)
            u1, u2, u3, u4, offset = self._uniforms(elements[batch])
            step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(log_weights[batch] / step + offset)
            cost = np.log(scale) - step * (level - offset + 1)
            min_idx = cost.argmin(axis=1)
            batch_min_cost = cost[self._samples, min_idx]
            selected_levels = (
                level[self._samples, min_idx].astype(np.int64).view(np.uint64)
            )
            signature = np.where(
                batch_min_cost < min_cost,
                elements[start + min_idx] + selected_levels,
                signature,
            )
            min_cost = np.minimum(batch_min_cost, min_cost)
        return splitmix64(signature)


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit key per LSH band. Samples are salted by position so keys do not match across bands."""
    salted_hashes = splitmix64(signature + np.arange(len(signature), dtype=np.uint64))
    return salted_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def weighted_jaccard(
    overlap: np.ndarray, left_total: np.ndarray, right_total: np.ndarray
) -> np.ndarray:
    """Compute sum(min weights) / sum(max weights) from `overlap`, the numerator, and each set's total weight."""
    return overlap / (left_total + right_total - overlap)


def select_rarest_prefix(
    elements: np.ndarray, weights: np.ndarray, frequencies: np.ndarray, threshold: float
) -> tuple[np.ndarray, int]:
    """Return a sorted set's probing prefix and its indexing prefix length, for prefix filtering (Xiao et al., 2008).

    The prefix holds the rarest elements that also occur in other sets. The overlap of two sets is bounded by their
    remaining weight from their rarest common element onward. If they meet the threshold, that element is therefore in
    both probing prefixes, and in the indexing prefix of the set with the lower total weight.
    """
    order = np.argsort(frequencies, kind="stable")
    suffix_weights = np.cumsum(weights[order][::-1], dtype=float)[::-1]
    suffix_fractions = suffix_weights / suffix_weights[0] * (frequencies[order] > 1)
    return elements[order[suffix_fractions >= threshold]], int(
        (suffix_fractions >= 2 * threshold / (1 + threshold)).sum()
    )
