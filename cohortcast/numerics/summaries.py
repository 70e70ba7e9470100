"""Mergeable summaries of ``[features, labels]`` rows, used as moment aggregation state.

The count, means and centred cross-products are sufficient statistics for least-squares models.
They merge exactly (Chan, Golub and LeVeque, 1983), so Spark can compute them per partition and
combine them in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

STRIP_CELLS = 500_000
MAX_PENDING_CELLS = 8_000_000


@dataclass(frozen=True)
class Summary:
    """A row count, column means and a ``matrix`` computed from the centred rows.

    The means are stored as a reference row (``origin``) plus an ``offset``. This gives constant
    columns deviations of exactly 0 and avoids precision loss when a mean is very large.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, n_labels: int) -> Self:
        """Summarise one or more rows, whose last ``n_labels`` columns are labels."""
        deviations = np.subtract(rows, rows[0], order="C")
        offset = deviations.mean(axis=0)
        deviations -= offset
        return cls(
            len(rows), rows[0].copy(), offset, cls._condense(deviations, n_labels)
        )

    @classmethod
    def merge(cls, parts: Sequence[Self]) -> Self:
        """Merge partial summaries into one summary of all their rows."""
        first = parts[0]
        if len(parts) == 1:
            return first
        counts = np.array([part.count for part in parts])
        deltas = np.array([part.distance_from(first) for part in parts])
        mean_delta = counts @ deltas / counts.sum()
        matrix = cls._combine(parts, deltas - mean_delta)
        return cls(int(counts.sum()), first.origin, first.offset + mean_delta, matrix)

    @classmethod
    def from_bytes(cls, count: int, data: bytes, width: int) -> Self:
        """Deserialize the output of :meth:`to_bytes`."""
        stacked = np.frombuffer(data).reshape(-1, width)
        return cls(count, stacked[0], stacked[1], stacked[2:])

    def to_bytes(self) -> bytes:
        """Serialize every field except the count, for storage in a binary column."""
        return np.vstack([self.origin, self.offset, self.matrix]).tobytes()

    @property
    def mean(self) -> np.ndarray:
        """The mean of each column."""
        return self.origin + self.offset

    def distance_from(self, other: Summary) -> np.ndarray:
        """Return ``self.mean - other.mean``, avoiding catastrophic cancellation."""
        return (self.origin - other.origin) + (self.offset - other.offset)

    @staticmethod
    def _condense(deviations: np.ndarray, n_labels: int) -> np.ndarray:
        """Compute ``matrix`` from centred rows."""
        raise NotImplementedError

    @classmethod
    def _combine(cls, parts: Sequence[Self], shifts: np.ndarray) -> np.ndarray:
        """Compute the merged ``matrix``; ``shifts`` holds each part's mean minus the pooled mean."""
        raise NotImplementedError


class Moments(Summary):
    """All centred cross-products, in at most width x width values regardless of row count.

    With fewer rows than columns, the cross-product matrix is low-rank and is stored in factored
    form, as the smaller matrix of deviations.
    """

    @classmethod
    def from_bytes(cls, count: int, data: bytes, width: int) -> Self:
        """Deserialize the output of :meth:`to_bytes`."""
        if 2 * count <= width:
            return super().from_bytes(count, data, width)
        origin, offset, triangle = np.split(np.frombuffer(data), [width, 2 * width])
        products = np.empty((width, width))
        lower_mask = np.tri(width, dtype=bool)
        products[lower_mask] = products.T[lower_mask] = triangle
        return cls(count, origin.copy(), offset.copy(), products)

    def to_bytes(self) -> bytes:
        """Serialize the means and the smaller of the factor or the cross-product lower triangle."""
        width = len(self.origin)
        if 2 * self.count <= width:
            return super().to_bytes()
        products = self.matrix.T @ self.matrix if self.is_factored else self.matrix
        triangle = products[np.tri(width, dtype=bool)]
        return np.concatenate([self.origin, self.offset, triangle]).tobytes()

    @property
    def is_factored(self) -> bool:
        """Whether ``matrix`` is the factor rather than the cross-products themselves."""
        return len(self.matrix) < len(self.origin)

    @cached_property
    def squares(self) -> np.ndarray:
        """Each column's sum of squared deviations; exactly 0 for a constant column."""
        if self.is_factored:
            return np.einsum("ij,ij->j", self.matrix, self.matrix)
        return self.matrix.diagonal()

    def products(self, columns: np.ndarray) -> np.ndarray:
        """Return the cross-products of ``columns`` with every column."""
        if self.is_factored:
            return self.matrix.take(columns, axis=1).T @ self.matrix
        return self.matrix[columns]

    def margins(self, n_labels: int) -> MarginalMoments:
        """Extract the sums of squares and label cross-products as :class:`MarginalMoments`."""
        matrix = np.vstack([self.squares, self.products(np.arange(-n_labels, 0))])
        return MarginalMoments(self.count, self.origin, self.offset, matrix)

    def strips(self) -> Iterator[MomentStrip]:
        """Yield the lower triangle of the cross-products, split at :func:`strip_boundaries`."""
        for start, stop in pairwise(strip_boundaries(len(self.origin))):
            if self.is_factored:
                products = self.matrix[:, start:stop].T @ self.matrix[:, :stop]
            else:
                products = self.matrix[start:stop, :stop]
            yield MomentStrip(
                self.count, self.origin[:stop], self.offset[:stop], products
            )

    def sum_of_squares(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the centred sum of squares of each linear combination of ``columns``.

        Each row of ``weights`` defines one combination.
        """
        if self.is_factored:
            return np.square(weights @ self.matrix.take(columns, axis=1).T).sum(axis=1)
        gram = self.matrix[np.ix_(columns, columns)]
        return np.maximum(((weights @ gram) * weights).sum(axis=1), 0.0)

    @staticmethod
    def _condense(deviations, n_labels):
        n_rows, width = deviations.shape
        return deviations if n_rows < width else deviations.T @ deviations

    @classmethod
    def _combine(cls, parts, shifts):
        factor = np.vstack(
            [
                part.matrix + shift if part.is_factored else np.sqrt(part.count) * shift
                for part, shift in zip(parts, shifts)
            ]
        )
        if len(factor) < factor.shape[1] and all(part.is_factored for part in parts):
            return factor
        total = factor.T @ factor
        for part in parts:
            if not part.is_factored:
                total += part.matrix
        return total


class MarginalMoments(Summary):
    """Per-column sums of squares and label cross-products only, so size is linear in the width."""

    @property
    def squares(self) -> np.ndarray:
        """Each column's sum of squared deviations; exactly 0 for a constant column."""
        return self.matrix[0]

    @cached_property
    def slopes(self) -> np.ndarray:
        """Label-feature covariances over the feature's standard deviation; 0 if it is constant."""
        n_features = len(self.origin) - len(self.matrix[1:])
        squares = self.squares[:n_features]
        products = self.matrix[1:, :n_features]
        return products / np.sqrt(np.where(squares, squares, np.inf) * self.count)

    @staticmethod
    def _condense(deviations, n_labels):
        squares = np.einsum("ij,ij->j", deviations, deviations)
        return np.vstack([squares, deviations[:, -n_labels:].T @ deviations])

    @classmethod
    def _combine(cls, parts, shifts):
        weighted_shifts = shifts * np.sqrt([[part.count] for part in parts])
        n_labels = len(parts[0].matrix) - 1
        return sum(
            (part.matrix for part in parts), cls._condense(weighted_shifts, n_labels)
        )


class MomentStrip(Summary):
    """A row block of the lower triangle: cross-products of its last columns with all its columns."""

    def copy_into(self, products: np.ndarray) -> None:
        """Write this strip and its transpose into the full cross-product matrix."""
        stop = len(self.origin)
        start = stop - len(self.matrix)
        off_diag_block, diag_block = np.hsplit(self.matrix, [start])
        products[start:stop, :start], products[:start, start:stop] = (
            off_diag_block,
            off_diag_block.T,
        )
        products[start:stop, start:stop] = (
            np.tril(diag_block) + np.tril(diag_block, -1).T
        )

    @classmethod
    def _combine(cls, parts, shifts):
        weighted_shifts = shifts * np.sqrt([[part.count] for part in parts])
        strip_shifts = weighted_shifts[:, -len(parts[0].matrix) :]
        return sum((part.matrix for part in parts), strip_shifts.T @ weighted_shifts)


def strip_boundaries(width: int) -> list[int]:
    """Return row boundaries, 0 to ``width``, for triangle strips of about ``STRIP_CELLS`` cells."""
    fractions = np.linspace(0, 1, 1 + math.ceil(width**2 / 2 / STRIP_CELLS))
    return np.unique(np.ceil(width * np.sqrt(fractions)).astype(int)).tolist()


class SummaryAccumulator:
    """Buffers summaries, merging them once their size doubles or grows by ``MAX_PENDING_CELLS``."""

    def __init__(self, start: Summary | None = None) -> None:
        self._parts = [start] if start else []
        self.cells = start.matrix.size if start else 0

    def add(self, part: Summary) -> None:
        """Add a partial summary, merging the buffer if it exceeds the size threshold."""
        self._parts.append(part)
        self.cells += part.matrix.size
        merged_cells = self._parts[0].matrix.size
        if self.cells > merged_cells + min(merged_cells, MAX_PENDING_CELLS):
            self.total()

    def total(self) -> Summary | None:
        """Merge the buffered summaries and return the result, or ``None`` if there are none."""
        if not self._parts:
            return None
        merged = self._parts[0].merge(self._parts)
        self._parts, self.cells = [merged], merged.matrix.size
        return merged
