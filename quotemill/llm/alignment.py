"""Banded edit distance (Ukkonen, 1985)."""

import numpy as np

_UNREACHED = -(2**40)


def banded_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> int | None:
    """Return the edit distance of two non-negative sequences, or None if over ``max_distance``.

    An alignment within that limit stays in a band of ``max_distance + 1`` diagonals. Only the
    furthest-reaching cell of each is stored, so memory scales with the band width and matching
    runs are skipped.
    """
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    length_diff = len(a) - len(b)
    if length_diff > max_distance:
        return None
    band_margin = (max_distance - length_diff) // 2
    diagonals = np.arange(-band_margin, length_diff + band_margin + 1)
    diagonal_ends = np.minimum(len(b), len(a) - diagonals)
    a, b = np.append(a, -1), np.append(b, -2)

    # furthest[1 + d] is the furthest position in b on diagonal d; both ends are out-of-band padding.
    furthest = np.full(len(diagonals) + 2, _UNREACHED)
    furthest[1 + band_margin] = -1
    for n_edits in range(max_distance + 1):
        low = max(0, band_margin - n_edits)
        high = min(len(diagonals), band_margin + n_edits + 1)
        advanced = (
            np.maximum(furthest[low + 1 : high + 1], furthest[low + 2 : high + 2]) + 1
        )
        b_pos = np.minimum(
            np.maximum(advanced, furthest[low:high]), diagonal_ends[low:high]
        )
        a_pos = b_pos + diagonals[low:high]
        for d in (a[a_pos] == b[b_pos]).nonzero()[0].tolist():
            b_pos[d] += _common_prefix_length(a[a_pos[d] :], b[b_pos[d] :])
        furthest[low + 1 : high + 1] = b_pos
        if furthest[1 + band_margin + length_diff] == len(b) - 1:
            return n_edits
    return None


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the index of the first mismatch. Distinct end sentinels guarantee there is one."""
    window_size = 64
    while True:
        window_size = min(window_size, len(a), len(b))
        is_mismatch = a[:window_size] != b[:window_size]
        first_mismatch = is_mismatch.argmax()
        if is_mismatch[first_mismatch]:
            return first_mismatch
        window_size *= 8
