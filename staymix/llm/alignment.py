"""Edit distance threshold checks using banded sequence alignment."""

from __future__ import annotations

from collections.abc import Sequence

_COLUMNS_PER_BLOCK = 256
_FIRST_SLACK = 32


def banded_edit_distance(
    longer: Sequence[int], shorter: Sequence[int], slack: int
) -> int:
    """Return an upper bound on the edit distance, exact if an optimal alignment lies within the band.

    The band extends ``slack`` beyond the two main diagonals. Each column of the DP matrix is stored, for the band's
    rows only, as bit vectors of positive and negative vertical deltas, ``vp`` and ``vn`` (Myers, "A Fast Bit-Vector
    Algorithm for Approximate String Matching", 1999).
    """
    top = bottom = top_score = vp = vn = 0
    for start in range(0, len(shorter), _COLUMNS_PER_BLOCK):
        columns = shorter[start : start + _COLUMNS_PER_BLOCK]
        rows_dropped = max(0, start - slack) - top
        rows_added = (
            min(len(longer), start + len(columns) + len(longer) - len(shorter) + slack)
            - bottom
        )
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        top_score += (vp & ((1 << rows_dropped) - 1)).bit_count() - (
            vn & ((1 << rows_dropped) - 1)
        ).bit_count()
        vp = vp >> rows_dropped
        vn = vn >> rows_dropped
        top = top + rows_dropped
        bottom = bottom + rows_added

        band_mask = (1 << (bottom - top)) - 1
        match_masks = dict.fromkeys(columns, 0)
        for row, symbol in enumerate(longer[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for symbol in columns:
            match_or_vn = match_masks[symbol] | vn
            diagonal_zero = (((match_or_vn & vp) + vp) ^ vp | match_or_vn) & band_mask
            hp = (vn | band_mask ^ (diagonal_zero | vp)) << 1 | 1
            vp = (
                (diagonal_zero & vp) << 1 | band_mask ^ (diagonal_zero | hp)
            ) & band_mask
            vn = hp & diagonal_zero
        top_score += len(columns)
    return top_score + vp.bit_count() - vn.bit_count() + len(longer) - bottom


def is_within_edit_distance(
    left: Sequence[int], right: Sequence[int], max_distance: int
) -> bool:
    """Check whether the Levenshtein distance is at most ``max_distance``, widening the band until conclusive."""
    shorter, longer = sorted((left, right), key=len)
    # Each step away from the main diagonals costs two edits: one to leave and one to return.
    max_slack = (max_distance - (len(longer) - len(shorter))) // 2
    slack = min(_FIRST_SLACK, max_slack)
    while slack >= 0:
        if banded_edit_distance(longer, shorter, slack) <= max_distance:
            return True
        slack = min(4 * slack, max_slack) if slack < max_slack else -1
    return False
