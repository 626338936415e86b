"""Sparse suffix arrays and longest previous factors (Crochemore and Ilie, 2008), in NumPy."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Every suffix must be at least that long.

    Returns the sort order and the length of each suffix's longest common prefix (LCP) with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    depth: int,
    shortest: int = 1,
) -> np.ndarray:
    """Return each suffix's maximum LCP length with any suffix at an earlier position, capped at `depth` bytes.

    The best match is always the previous or next smaller position in suffix order, so only those two are checked.
    Matches of fewer than `shortest` bytes are reported as 0.
    """
    order, lcp = sort_suffixes(data, starts, depth)
    ordered_positions = positions[order]
    previous_lcp = _previous_smaller_lcp(ordered_positions, lcp, shortest)
    next_lcp = _previous_smaller_lcp(
        ordered_positions[::-1], np.roll(lcp[::-1], 1), shortest
    )[::-1]
    factors = np.empty(len(order), np.int64)
    factors[order] = np.maximum(previous_lcp, next_lcp)
    return factors


def _previous_smaller_lcp(
    positions: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    nearest = np.arange(len(positions)) - 1
    match_len = lcp.copy()
    active = np.flatnonzero(match_len >= shortest)
    while len(active := active[positions[nearest[active]] > positions[active]]):
        skipped = nearest[active]
        match_len[active], nearest[active] = (
            np.minimum(match_len[active], match_len[skipped]),
            nearest[skipped],
        )
        active = active[match_len[active] >= shortest]
    return np.where(match_len >= shortest, match_len, 0)
