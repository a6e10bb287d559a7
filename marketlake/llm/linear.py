"""Shared utilities for the linear classifiers: a sparse feature matrix and an optimizer."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

from marketlake.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows in coordinate (COO) format. Duplicate entries are summed."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)


def stack_rows(blocks: Iterable[SparseRows]) -> SparseRows:
    blocks = list(blocks)
    offsets = lengths_to_offsets(np.array([block.count for block in blocks]))
    entries = zip(
        *(
            (block.rows + int(offset), block.columns, block.values)
            for block, offset in zip(blocks, offsets)
        )
    )
    return SparseRows(int(offsets[-1]), *map(np.concatenate, entries))


def adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    least: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and ``least`` as the parameters' lower bound."""
    params = initial_params
    momentum = np.zeros_like(initial_params)
    variance = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rate * (1 - (step - 1) / steps) * direction, least
        )
    return params
