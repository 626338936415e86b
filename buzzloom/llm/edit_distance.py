"""Bounded Levenshtein distance using Hyyrö's banded variant of Myers' bit-parallel algorithm (2003)."""

from os.path import commonprefix


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether two strings differ by at most `max_edits` code point insertions, deletions and substitutions.

    Only the 2 * max_edits + 1 reachable diagonals are tracked, as bit vectors, so the running time is linear in the
    string length. Exits early once the distance on the final cell's diagonal exceeds `max_edits`.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    for _ in range(2):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)

    # In column `j`, bit `b` is the cell for longer[j - max_edits + b]. Rows above the matrix have negative deltas.
    band_mask = (1 << 2 * max_edits + 1) - 1
    top_bit = 1 << 2 * max_edits
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask ^ vert_neg
    distance = len(longer) - len(shorter)
    final_diagonal_bit = 1 << max_edits + distance

    # Map each character to its position bitmask when it last entered the band, and the column where that happened.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            mask, last_column = char_masks.get(longer[column + max_edits], (0, column))
            char_masks[longer[column + max_edits]] = (
                mask >> column - last_column | top_bit,
                column,
            )
        if column < 0:
            continue
        mask, last_column = char_masks.get(shorter[column], (0, column))
        matches = mask >> column - last_column
        diag_zero = (
            ((matches & vert_pos) + vert_pos) ^ vert_pos | matches | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal_bit:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
