"""Vectorized byte-pair encoding using speculative tokenization followed by verification.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore proposes tokens by greedy longest match, validates all
adjacent pairs, and falls back to iterative merging only for words with an invalid pair.
"""

import heapq

import numpy as np
import pandas as pd

from buzzloom.llm import arrays

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Longer words are merged with a heap, because merging in rounds is quadratic in the word length.
_MAX_BYTES_IN_ROUNDS = 64


class MergeTable:
    """Lookup tables for BPE merge rules. Symbols 0 to 255 are raw bytes, and merge `r` produces symbol 256 + r."""

    def __init__(self, tables: dict[str, np.ndarray]):
        self._left = tables["left"]
        self._right = tables["right"]
        self._node_symbol = tables["node_symbol"]
        self._pairs = pd.Index(self._left[256:] << 32 | self._right[256:])
        self._edges = pd.Index(tables["edges"])

    def encode(self, words: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning the concatenated symbols and the symbol count per word."""
        symbol_at = self.propose(words)
        positions = np.flatnonzero(symbol_at >= 0)
        word_ids = arrays.group_indices(np.searchsorted(positions, words.bounds))
        symbols = symbol_at[positions]
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        pair_codes, pairs = pd.factorize(
            symbols[pair_starts] << 32 | symbols[pair_starts + 1]
        )
        invalid_words = pd.unique(
            word_ids[
                pair_starts[
                    ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[pair_codes]
                ]
            ]
        )

        starts = words.bounds[invalid_words]
        sizes = np.diff(words.bounds)[invalid_words]
        is_short = sizes <= _MAX_BYTES_IN_ROUNDS
        self._merge_in_rounds(words.data, starts[is_short], sizes[is_short], symbol_at)
        for start, size in zip(starts[~is_short], sizes[~is_short]):
            symbol_at[start : start + size] = self._merge_with_heap(
                words.data[start : start + size].tolist()
            )
        return symbol_at[symbol_at >= 0], arrays.sums(symbol_at >= 0, words.bounds)

    def propose(self, words: arrays.Texts) -> np.ndarray:
        """Return the greedy longest-match symbol starting at each byte, or -1, using a vectorized trie traversal."""
        symbol_at = np.full(len(words.data), -1)
        starts, ends = words.bounds[:-1], words.bounds[1:]
        while len(starts):
            match_ends = starts.copy()
            active = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            cursors = starts
            while len(active):
                nodes = self._edges.get_indexer(nodes << 8 | words.data[cursors]) + 1
                symbols = self._node_symbol[nodes]
                cursors = cursors + 1
                matched = np.flatnonzero(symbols >= 0)
                symbol_at[starts[active[matched]]], match_ends[active[matched]] = (
                    symbols[matched],
                    cursors[matched],
                )
                remaining = np.flatnonzero((nodes > 0) & (cursors < ends[active]))
                active = active[remaining]
                nodes = nodes[remaining]
                cursors = cursors[remaining]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
            # Split long remainders in half and match both halves at once. A wrong split just fails verification.
            is_long = ends - starts > _MAX_BYTES_IN_ROUNDS
            midpoints = np.where(is_long, (starts + ends) // 2, ends)
            starts = np.append(starts, midpoints[is_long])
            ends = np.append(midpoints, ends[is_long])
        return symbol_at

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check whether BPE builds both symbols with no merge below `rank_limit` crossing their boundary.

        Undoes their merges in reverse order and looks up the boundary pair at each step.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._merged(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            remaining = ~crosses_boundary & (np.maximum(left, right) >= 256)
            pending = pending[remaining]
            left = left[remaining]
            right = right[remaining]
            # On a rank tie, the left merge is applied first.
            undo_left = left > right
            rank_limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks + 256)

    def _merge_in_rounds(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        symbol_at: np.ndarray,
    ) -> None:
        """Run exact BPE in place on `symbol_at`. Each round applies every unfinished word's lowest-rank merge."""
        positions = arrays.ranges(starts, sizes)
        symbol_at[positions] = data[positions]
        while len(sizes):
            bounds = arrays.counts_to_bounds(sizes)
            symbols = symbol_at[positions]
            merged = self._merged(symbols, np.roll(symbols, -1))
            merged[bounds[1:] - 1] = _NO_MERGE_RANK
            best_merges = np.minimum.reduceat(
                merged << 32 | np.arange(len(merged)), bounds[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE_RANK
            merge_idx = best_merges[has_merge] & 0xFFFFFFFF
            symbol_at[positions[merge_idx]], symbol_at[positions[merge_idx + 1]] = (
                merged[merge_idx],
                -1,
            )
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            sizes = sizes[has_merge] - 1

    def _merge_with_heap(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one long word and return the symbol starting at each byte, or -1."""
        size = len(symbols)
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        initial_merges = self._merged(
            np.array(symbols[:-1]), np.array(symbols[1:])
        ).tolist()
        heap = sorted(
            (merged, pos)
            for pos, merged in enumerate(initial_merges)
            if merged < _NO_MERGE_RANK
        )
        while heap:
            merged, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                right_pos == size
                or symbols[pos] != self._left[merged]
                or symbols[right_pos] != self._right[merged]
            ):
                continue
            symbols[pos], symbols[right_pos] = merged, -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (
                    left >= 0
                    and right < size
                    and (pair := symbols[left] << 32 | symbols[right]) in self._pairs
                ):
                    heapq.heappush(heap, (256 + self._pairs.get_loc(pair), left))
        return symbols


def build_merge_tables(
    merges: list[tuple[bytes, bytes]],
) -> tuple[dict[str, np.ndarray], list[bytes]]:
    """Return the lookup arrays for `MergeTable` and the bytes of each symbol."""
    symbol_bytes = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    bytes_to_symbol = {token: symbol for symbol, token in enumerate(symbol_bytes)}
    children = [(0, 0)] * 256 + [
        (
            bytes_to_symbol.get(left, _NO_MERGE_RANK),
            bytes_to_symbol.get(right, _NO_MERGE_RANK),
        )
        for left, right in merges
    ]
    left, right = np.array(children).T.copy()
    merged = np.arange(256, len(symbol_bytes))
    if (
        len(bytes_to_symbol) < len(symbol_bytes)
        or (np.maximum(left, right)[merged] >= merged).any()
    ):
        raise ValueError(
            "each merge must make a new token from bytes or from the tokens of earlier merges"
        )

    # Edge `i` of the trie leads to node `i + 1`; node 0 is the root.
    trie: dict[int, int] = {}
    terminal_nodes = []
    for token in symbol_bytes:
        node = 0
        for byte in token:
            node = trie.setdefault(node << 8 | byte, len(trie) + 1)
        terminal_nodes.append(node)
    tables = {
        "left": left,
        "right": right,
        "edges": np.array(list(trie)),
        "node_symbol": np.full(len(trie) + 1, -1),
    }

    # A token may be proposed only if encoding its bytes produces that same token.
    is_valid = [True] * 256 + MergeTable(tables).compatible(
        left[merged], right[merged], merged
    ).tolist()
    for symbol, (left_child, right_child) in enumerate(children):
        is_valid[symbol] = (
            is_valid[symbol] and is_valid[left_child] and is_valid[right_child]
        )
    tables["node_symbol"][np.array(terminal_nodes)[is_valid]] = np.flatnonzero(is_valid)
    return tables, symbol_bytes
