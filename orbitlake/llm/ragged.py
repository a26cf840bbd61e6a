"""Numpy helpers for rows of different lengths kept in one flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def ends_of(lengths: np.ndarray) -> np.ndarray:
    """End of every row in the flat array that holds the rows one after another."""
    return np.cumsum(lengths, dtype=np.int64)


def take_rows(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked rows of a flat array; returns the values and each row's length."""
    size = lengths[picks]
    before = ends_of(size) - size
    index = np.repeat(starts[picks] - before, size)
    index += np.arange(len(index))
    return flat[index], size


def blocks(texts: Sequence[str], chars: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of whole texts of about ``chars`` characters each.

    A text longer than that forms a run of its own; no text is ever cut.
    """
    start, held = 0, 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)
