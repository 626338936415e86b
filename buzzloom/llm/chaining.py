"""Collinear chaining of seed matches and chain alignment for two word sequences."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from operator import add
from typing import NamedTuple

# Gap penalty per word between two chained matches, in either sequence.
GAP_COST = 0.1
# Stop extending once the score drops below the best score by the cost of this many edits.
_X_DROP_EDITS = 6
# With at most this many words remaining, searching for a shared run is cheaper than attempting an extension.
_SHORT_REMAINDER_WORDS = 100
# Extensions are first tried on a window of this many words. Periodic text repeats windows, so results are cached.
_EXTENSION_WINDOW = 256
_EXTENSION_CACHE_SIZE = 256
# An `lru_cache` function would be pickled by reference, and executors may not have this package installed.
_extension_cache: dict[tuple, tuple] = {}


class SeedMatch(NamedTuple):
    """Seeds on one diagonal: the first seed's start in each sequence, the offset to the last seed, and a score."""

    target: int
    source: int
    reach: int
    score: float


class Passage(NamedTuple):
    """Aligned word ranges in the target and source, with their edit count."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int):
        self._tree = [(float("-inf"), -1)] * (size + 1)

    def offer(self, place: int, value: tuple[float, int]) -> None:
        tree, place = self._tree, place + 1
        while place < len(tree) and tree[place] < value:
            tree[place] = value
            place += place & -place

    def best(self, places: int) -> tuple[float, int]:
        tree, prefix_max = self._tree, self._tree[0]
        while places:
            if tree[places] > prefix_max:
                prefix_max = tree[places]
            places &= places - 1
        return prefix_max


def compute_chain_scores(matches: Sequence[SeedMatch]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and each match's predecessor index (-1 if none).

    A predecessor must end before the match starts in both sequences. The gap cost separates into one term per match,
    so a sweep over the target with a Fenwick tree over the source finds the best predecessor in logarithmic time
    (Abouelhoda and Ohlebusch, 2005).
    """
    if not matches:
        return [], []
    targets, sources, spans, scores = map(list, zip(*matches))
    target_ends = list(map(add, targets, spans))
    source_ends = list(map(add, sources, spans))
    # Most matches of a repeated word overlap and can have no predecessor or no successor, so prune those events.
    min_end = min(target_ends)
    min_source_end = min(source_ends)
    max_start = max(targets)
    max_source_start = max(sources)
    start_events = [
        (t, False, i, s)
        for i, t, s in zip(count(), targets, sources)
        if t > min_end and s > min_source_end
    ]
    end_events = [
        (t, True, i, s)
        for i, t, s in zip(count(), target_ends, source_ends)
        if t < max_start and s < max_source_start
    ]
    source_coords = sorted({event[-1] for event in end_events})
    tree = _MaxFenwickTree(len(source_coords))
    predecessors = [-1] * len(matches)
    for target, is_end, i, source in sorted(start_events + end_events):
        if is_end:
            tree.offer(
                bisect_left(source_coords, source),
                (scores[i] + GAP_COST * (target + source), i),
            )
        else:
            value, predecessor = tree.best(bisect_left(source_coords, source))
            if (gain := value - GAP_COST * (target + source)) > 0:
                scores[i], predecessors[i] = scores[i] + gain, predecessor
    return scores, predecessors


def build_chains(
    matches: Sequence[SeedMatch], max_gap: int
) -> Iterator[list[SeedMatch]]:
    """Partition matches into chains, highest score first, splitting at gaps of more than `max_gap` words."""
    scores, predecessors = compute_chain_scores(matches)
    unassigned = set(range(len(matches)))
    for i in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain: list[SeedMatch] = []
        while i in unassigned and not (
            chain and _match_gap(matches[i], chain[-1]) > max_gap
        ):
            unassigned.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align_chain(
    target: list[int],
    source: list[int],
    anchors: list[tuple[int, int]],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield aligned passages of at least `min_words` along a chain of `anchors` (positions of matching words).

    Gaps between anchors are aligned exactly, and both ends are extended while they maintain `min_identity`. A chain
    that needs too many edits is split at the gap with the largest edit distance.
    """
    edit_cost = 1 / max(1 - min_identity, 1e-9) - 1e-9
    # An extension fails unless it finds matching words within this distance.
    lookahead = int(_X_DROP_EDITS * edit_cost / max(edit_cost - 1, 1e-9)) + 3
    gap_edits = [
        word_edit_distance(target[t0:t1], source[s0:s1])
        for (t0, s0), (t1, s1) in pairwise(anchors)
    ]
    segments = [(0, len(gap_edits))]
    while segments:
        first, last = segments.pop()
        (start, source_start), (end, source_end), edits = (
            anchors[first],
            anchors[last],
            sum(gap_edits[first:last]),
        )
        if edit_cost * edits > end - start:
            split_idx = max(range(first, last), key=gap_edits.__getitem__)
            segments += [(first, split_idx), (split_idx + 1, last)]
            continue
        left, right = (0, 0, 0), (1, 1, 0)
        if set(target[max(start - lookahead, 0) : start]).intersection(
            source[max(source_start - lookahead, 0) : source_start]
        ):
            left = _extend_alignment(target, source, start, source_start, -1, edit_cost)
        if set(target[end + 1 : end + lookahead]).intersection(
            source[source_end + 1 : source_end + lookahead]
        ):
            right = _extend_alignment(target, source, end, source_end, 1, edit_cost)
        if left[0] + end - start + right[0] >= min_words:
            edits += left[2] + right[2]
            yield Passage(
                start - left[0],
                end + right[0],
                source_start - left[1],
                source_end + right[1],
                edits,
            )


def max_extension_gap(seed_words: int, edit_cost: float) -> int:
    """Return the maximum distance, in either sequence, between consecutive seed starts that an extension can span."""
    return (
        int(_X_DROP_EDITS * edit_cost / max(edit_cost - seed_words, 1e-6)) + 2
    ) * seed_words


def word_edit_distance(one: list[int], other: list[int]) -> int:
    """Compute the edit distance between two sequences in O(length * distance) time (Ukkonen, 1985)."""
    if one == other:
        return 0
    prefix_len = _extend_diagonal(one, other, 0, 0)
    if set(one[prefix_len:]).isdisjoint(other[prefix_len:]):
        return max(len(one), len(other)) - prefix_len
    wavefront, edits = {0: prefix_len}, 0
    while wavefront.get(len(other) - len(one), -1) < len(one):
        wavefront = _advance_wavefront(one, other, wavefront)
        edits = edits + 1
    return edits


def _match_gap(earlier: SeedMatch, later: SeedMatch) -> int:
    return (
        max(later.target - earlier.target, later.source - earlier.source)
        - earlier.reach
    )


def _extend_alignment(
    target: list[int],
    source: list[int],
    target_pos: int,
    source_pos: int,
    step: int,
    edit_cost: float,
) -> tuple[int, int, int]:
    """Run `_extend` forward or backward from the given positions, retrying on all words if the window is too small."""

    def get_window(words: list[int], place: int, size: int) -> list[int]:
        return (
            words[place : place + size]
            if step > 0
            else words[max(place - size, 0) : place][::-1]
        )

    one = get_window(target, target_pos, _EXTENSION_WINDOW)
    other = get_window(source, source_pos, _EXTENSION_WINDOW)
    best, lookahead = _extend_window(tuple(one), tuple(other), edit_cost)
    if lookahead < _EXTENSION_WINDOW or max(len(one), len(other)) < _EXTENSION_WINDOW:
        return best
    return _extend(
        get_window(target, target_pos, len(target)),
        get_window(source, source_pos, len(source)),
        edit_cost,
    )[0]


def _extend_window(
    one: tuple, other: tuple, edit_cost: float
) -> tuple[tuple[int, int, int], float]:
    if (result := _extension_cache.get((one, other, edit_cost))) is None:
        if len(_extension_cache) >= _EXTENSION_CACHE_SIZE:
            _extension_cache.clear()
        result = _extension_cache[one, other, edit_cost] = _extend(
            one, other, edit_cost
        )
    return result


def _extend(
    one: Sequence[int], other: Sequence[int], edit_cost: float
) -> tuple[tuple[int, int, int], float]:
    """Run an X-drop extension and return the lengths and edit count of the best-scoring prefixes.

    The score is the prefix length in `one` minus the cost of the edits. Also returns a lookahead bound: words beyond
    it, in either sequence, did not affect the result.
    """
    prefix_len = _extend_diagonal(one, other, 0, 0)
    wavefront, edits, best, best_score = (
        {0: prefix_len},
        0,
        (prefix_len, prefix_len, 0),
        prefix_len,
    )
    # An edit only helps if a matching run offsets its cost, so the score cannot improve past the last such run.
    max_offset = len(one)
    if len(one) + len(other) - 2 * prefix_len <= _SHORT_REMAINDER_WORDS:
        max_offset = prefix_len + _last_shared_run_end(
            one[prefix_len:], other[prefix_len:], max(1, int(min(edit_cost, len(one))))
        )
    while wavefront and max_offset - edit_cost * (edits + 1) > best_score:
        edits += 1
        cutoff = best_score + edit_cost * (edits - _X_DROP_EDITS)
        wavefront = {
            diagonal: offset
            for diagonal, offset in _advance_wavefront(one, other, wavefront).items()
            if offset > cutoff
        }
        for diagonal, offset in wavefront.items():
            if offset - edit_cost * edits > best_score:
                best = (offset, offset + diagonal, edits)
                best_score = offset - edit_cost * edits
    return best, max(
        best_score + (edit_cost + 1) * (edits + 1), prefix_len + _SHORT_REMAINDER_WORDS
    )


def _last_shared_run_end(one: Sequence[int], other: Sequence[int], size: int) -> int:
    """Return the end offset of the last `size`-word n-gram in `one` that also occurs in `other`, or 0 if none does."""

    def iter_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
        return zip(*[words[i:] for i in range(size)])

    if set(one).isdisjoint(other):
        return 0
    ngram_ends = dict(zip(iter_ngrams(one), count(size)))
    return max(map(ngram_ends.get, ngram_ends.keys() & iter_ngrams(other)), default=0)


def _advance_wavefront(
    one: Sequence[int], other: Sequence[int], wavefront: dict[int, int]
) -> dict[int, int]:
    """Return the furthest offset in `one` that each diagonal reaches with one more edit."""
    next_wavefront = {}
    size = len(one)
    other_size = len(other)
    min_diagonal = max(min(wavefront) - 1, -size)
    current = -2
    above = wavefront.get(min_diagonal, -2)
    # This loop dominates alignment time, so `max`, `min` and `_extend_diagonal` are inlined.
    for diagonal in range(min_diagonal, min(max(wavefront) + 1, other_size) + 1):
        below = current
        current = above
        above = wavefront.get(diagonal + 1, -2)
        offset = (current if current > above else above) + 1
        offset = below if below > offset else offset
        if offset >= 0:
            end = size if size + diagonal < other_size else other_size - diagonal
            while offset < end and one[offset] == other[offset + diagonal]:
                offset += 1
            next_wavefront[diagonal] = offset if offset < end else end
    return next_wavefront


def _extend_diagonal(
    one: Sequence[int], other: Sequence[int], offset: int, diagonal: int
) -> int:
    end = min(len(one), len(other) - diagonal)
    while offset < end and one[offset] == other[offset + diagonal]:
        offset += 1
    return min(offset, end)
