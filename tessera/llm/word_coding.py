"""Simple-8b coding of integers: a 4-bit selector and as many equal-width values as fit into 60 bits."""

from __future__ import annotations

import numpy as np

# Selector n (from 1) packs COUNTS[n - 1] values of WIDTHS[n - 1] bits. Selector 15 points to an escaped value.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = 15
PAYLOAD = np.uint64(60)


def encode_words(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, escaped)`` for unsigned 64-bit ``values``; those of more than 60 bits go to ``escaped``.

    For every position the densest selector is found on whole arrays; only the walk from word to
    word is sequential. A last word that is not full is padded with zeros.
    """
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if n == 0:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    padded = np.concatenate((values, np.zeros(COUNTS[0], np.uint64)))
    selector = np.full(n, ESCAPE, np.uint8)
    for s in range(len(COUNTS), 0, -1):
        too_wide = np.concatenate(([0], np.cumsum(padded >> np.uint64(WIDTHS[s - 1]) != 0)))
        selector[too_wide[COUNTS[s - 1] : n + COUNTS[s - 1]] == too_wide[:n]] = s
    steps = np.array((0, *COUNTS, 1))[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << PAYLOAD
    for s in np.unique(chosen[chosen != ESCAPE]).tolist():
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s - 1]):
            words[rows] |= padded[starts[rows] + k] << np.uint64(k * WIDTHS[s - 1])
    escapes = np.flatnonzero(chosen == ESCAPE)
    words[escapes] |= np.arange(len(escapes), dtype=np.uint64)
    return words, values[starts[escapes]]


def decode_words(words: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that :func:`encode_words` coded."""
    chosen = (words >> PAYLOAD).astype(np.int64)
    counts = np.array((0, *COUNTS, 1))[chosen]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(chosen[chosen != ESCAPE]).tolist():
        rows = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << WIDTHS[s - 1]) - 1)
        for k in range(COUNTS[s - 1]):
            values[starts[rows] + k] = words[rows] >> np.uint64(k * WIDTHS[s - 1]) & mask
    escapes = np.flatnonzero(chosen == ESCAPE)
    values[starts[escapes]] = escaped[(words[escapes] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return values[:n]
