"""A support vector machine on the gap-weighted subsequence kernel (Lodhi et al., 2002), with Nyström landmarks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipehouse.llm.arrays import (
    to_list_array,
    flatten_code_points,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
    split_by_budget,
)

_CODE_BITS = 22
_STRING_BATCH_SIZE = 256
_NEWTON_STEPS = 20


def _to_dense_matrix(
    rows: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    code_mask: np.ndarray,
) -> np.ndarray:
    """Sum the weights into a dense matrix with one column per hash code selected by ``code_mask``."""
    num_cols = int(code_mask.sum())
    selected = code_mask[codes]
    matrix = np.zeros(num_rows * num_cols, np.float32)
    np.add.at(
        matrix,
        rows[selected] * num_cols + (np.cumsum(code_mask) - 1)[codes[selected]],
        weights[selected].astype(np.float32),
    )
    return matrix.reshape(num_rows, num_cols)


def concat_parts(parts: pa.Array, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Concatenate ``parts[start : start + count]`` into one string for each start and count."""
    return pc.binary_join(
        to_list_array(
            lengths_to_offsets(counts), parts.take(concat_ranges(starts, counts))
        ),
        "",
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    """String similarity based on shared subsequences of ``length`` characters, which need not be contiguous.

    Each skipped character, up to ``max_gaps``, multiplies an occurrence's weight by ``decay``. The start and end of a
    string count as characters. Weights are normalised so that a string without repeats has a self-similarity of 1.
    """

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.7

    def _patterns(self) -> tuple[list[tuple[int, ...]], list[np.float32]]:
        """Return the gap patterns, as offsets from a subsequence's first character, and their weights."""
        patterns = [
            (0, *rest)
            for rest in combinations(
                range(1, self.length + self.max_gaps), self.length - 1
            )
        ]
        return patterns, [
            np.float32(self.decay ** (pattern[-1] + 1 - self.length))
            for pattern in patterns
        ]

    def _marks(self, code_points: np.ndarray) -> list[np.ndarray]:
        """Hash each character once per subsequence position. A subsequence's hash code is the XOR of these hashes."""
        code_points = code_points.astype(np.uint64)
        return [
            (mix64(code_points << 8 | position) >> (64 - _CODE_BITS)).astype(np.int32)
            for position in range(self.length)
        ]

    def _scales(self, lengths: np.ndarray) -> np.ndarray:
        patterns, weights = self._patterns()
        squared_norms = np.square(weights) @ np.maximum(
            lengths - np.array(patterns)[:, [-1]], 0
        )
        return 1 / np.sqrt(np.maximum(squared_norms, 1))

    def _shapes(
        self, strings: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return each position's string index, each string's scale, and per gap pattern each position's code and weight."""
        offsets, code_points = flatten_code_points(
            pc.binary_join_element_wise("", strings.cast(pa.string()), "", " ")
        )
        lengths = np.diff(offsets)
        max_span = self.length + self.max_gaps
        remaining = np.minimum(
            np.repeat(offsets[1:], lengths) - np.arange(len(code_points)), max_span
        ).astype(np.uint8)
        char_hashes, (patterns, weights) = (
            self._marks(np.pad(code_points, (0, max_span))),
            self._patterns(),
        )

        def iter_occurrences() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for pattern, weight in zip(patterns, weights, strict=True):
                codes = np.zeros(len(code_points), np.int32)
                for hashes, offset in zip(char_hashes, pattern, strict=True):
                    codes ^= hashes[offset : offset + len(code_points)]
                yield codes, (remaining > pattern[-1]) * weight

        return (
            lengths_to_segment_ids(lengths),
            self._scales(lengths),
            iter_occurrences(),
        )

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string index, hash code and weight of every subsequence occurrence."""
        string_ids, scales, occurrences = self._shapes(strings)
        nonzero = [
            (string_ids[weights > 0], codes[weights > 0], weights[weights > 0])
            for codes, weights in occurrences
        ]
        string_ids, codes, weights = map(np.concatenate, zip(*nonzero, strict=True))
        return string_ids, codes, weights * scales[string_ids]

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the string-by-landmark kernel matrix in batches, using only the hash codes both sides share."""
        columns, codes, landmark_weights = self.features(landmarks)
        unique_codes, landmark_codes = np.unique_inverse(codes)
        code_to_index = np.full(1 << _CODE_BITS, len(unique_codes), np.int32)
        code_to_index[unique_codes] = np.arange(len(unique_codes))
        blocks = []
        for start in range(0, len(strings), _STRING_BATCH_SIZE):
            batch = strings[start : start + _STRING_BATCH_SIZE]
            rows, codes, weights = self.features(batch)
            is_shared = (
                np.bincount(code_to_index[codes], minlength=len(unique_codes) + 1) > 0
            )
            is_shared[-1] = False
            batch_features = _to_dense_matrix(
                rows, code_to_index[codes], weights, len(batch), is_shared
            )
            blocks.append(
                batch_features
                @ _to_dense_matrix(
                    columns, landmark_codes, landmark_weights, len(landmarks), is_shared
                ).T
            )
        return np.vstack(blocks).astype(np.float64)

    def project(self, strings: pa.Array, weight_table: np.ndarray) -> np.ndarray:
        """Return each string's inner product with ``weight_table``, which has one value per hashed subsequence."""
        string_ids, scales, occurrences = self._shapes(strings)
        position_scores = np.zeros(len(string_ids), np.float32)
        for codes, weights in occurrences:
            position_scores += weight_table.take(codes) * weights
        return np.bincount(string_ids, position_scores, len(scales)) * scales

    def project_joins(
        self,
        parts: pa.Array,
        starts: np.ndarray,
        counts: np.ndarray,
        weight_table: np.ndarray,
    ) -> np.ndarray:
        """Compute ``project`` for the ``concat_parts`` strings, at a cost nearly independent of how much they overlap.

        Interior subsequences are scored as a difference of prefix sums, and those that include the start or end depend
        only on that boundary. A string is materialized only if it is short enough for one subsequence to include both.
        """
        (offsets, code_points), max_span = (
            flatten_code_points(parts),
            self.length + self.max_gaps,
        )
        boundaries = offsets + max_span
        size = len(code_points) + max_span
        char_hashes = self._marks(np.pad(code_points, max_span))
        boundary_hashes = self._marks(np.array([ord(" ")]))
        start_xor = char_hashes[0][boundaries - 1] ^ boundary_hashes[0]
        end_xor = char_hashes[-1][boundaries] ^ boundary_hashes[-1]
        start_scores = np.zeros(len(boundaries))
        end_scores = np.zeros(len(boundaries))
        span_scores = np.zeros((max_span, size), np.float32)
        for pattern, weight in zip(*self._patterns(), strict=True):
            codes = reduce(
                np.bitwise_xor,
                (
                    hashes[offset : offset + size]
                    for hashes, offset in zip(char_hashes, pattern, strict=True)
                ),
            )
            span_scores[pattern[-1]] += weight_table.take(codes) * weight
            start_scores += (
                weight_table.take(codes[boundaries - 1] ^ start_xor) * weight
            )
            end_scores += (
                weight_table.take(codes[boundaries - pattern[-1]] ^ end_xor) * weight
            )
        for span in range(self.length - 1, max_span):
            prefix_sums = np.cumulative_sum(
                span_scores[span], dtype=np.float64, include_initial=True
            )
            start_scores -= prefix_sums[boundaries]
            end_scores += prefix_sums[boundaries - span]
        ends = starts + counts
        lengths = offsets[ends] - offsets[starts]
        products = (start_scores[starts] + end_scores[ends]) * self._scales(
            np.arange(lengths.max(initial=0) + 1) + 2
        )[lengths]
        short_indices = np.flatnonzero(lengths < max_span - 1)
        if len(short_indices):
            products[short_indices] = self.project(
                concat_parts(parts, starts[short_indices], counts[short_indices]),
                weight_table,
            )
        return products


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Run Newton's method in the primal (Chapelle, 2007). The loss is quadratic for a fixed set of support vectors."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (features @ weights) < 1
        sqrt_sample_weights = np.sqrt(sample_weights[is_support])
        scaled = features[is_support] * sqrt_sample_weights[:, None]
        solution = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)),
            scaled.T @ (labels[is_support] * sqrt_sample_weights),
        )
        previous_loss, weights = loss(weights), min(
            (weights + (solution - weights) / 2**halvings for halvings in range(6)),
            key=loss,
        )
        if loss(weights) > previous_loss * (1 - 1e-4):
            break
    return weights


@dataclass(frozen=True)
class KernelMachine:
    """The decision function ``bias + sum(coefficient * kernel(string, landmark))``.

    ``cut`` flags strings that were written in several parts. This counts as one extra gap in each of their subsequences.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = 0.0

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        strings: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        cut: np.ndarray,
    ) -> KernelMachine:
        """Fit in the span of the landmarks (Williams and Seeger, 2001). ``sample_weights`` scale each string's loss."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
            eigenvalues[eigenvalues > 1e-3]
        )
        features = np.pad(
            kernel.matrix(strings, landmarks) @ whitening,
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        features[cut, :-1] *= kernel.decay
        weights = _minimise_squared_hinge(features, labels, sample_weights)
        return cls(
            kernel,
            tuple(landmarks.to_pylist()),
            tuple((whitening @ weights[:-1]).tolist()),
            float(weights[-1]),
        )

    @cached_property
    def _by_subsequence(self) -> np.ndarray:
        """A lookup table of weights summed over landmarks, so scoring cost is independent of the landmark count."""
        landmark_ids, codes, weights = self.kernel.features(
            pa.array(self.landmarks, pa.string())
        )
        weight_table = np.zeros(1 << _CODE_BITS, np.float32)
        np.add.at(
            weight_table,
            codes,
            (weights * np.array(self.coefficients)[landmark_ids]).astype(np.float32),
        )
        return weight_table

    def margins(self, strings: pa.Array, cut: np.ndarray | bool = False) -> np.ndarray:
        batch_slices = split_by_budget(
            pc.binary_length(strings).to_numpy() + 2, 1 << 17
        )
        products = [
            self.kernel.project(strings[batch_slice], self._by_subsequence)
            for batch_slice in batch_slices
        ]
        return self.bias + np.where(cut, self.kernel.decay, 1) * np.concatenate(
            [[], *products]
        )

    def join_margins(
        self, parts: pa.Array, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the ``margins`` of the ``concat_parts`` strings with ``cut=True``, up to rounding error."""
        return self.bias + self.kernel.decay * self.kernel.project_joins(
            parts, starts, counts, self._by_subsequence
        )
