"""NumPy views of Arrow text columns, for vectorized tokenization and hashing on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Process text in chunks of about this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Texts packed into a contiguous UTF-8 buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pack_texts(column: pa.Array) -> Texts:
    """Pack a string or binary column into a byte buffer with offsets, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def binary_array(texts: Texts) -> pa.Array:
    """Convert packed texts to an Arrow binary array; the inverse of `pack_texts`."""
    buffers = [
        None,
        pa.py_buffer(texts.bounds.astype(np.int32)),
        pa.py_buffer(texts.data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) chunks of about `chunk_bytes` bytes, without splitting any text."""
    data, bounds = pack_texts(column)
    chunk_starts = run_starts((bounds[:-1] + np.arange(len(column))) // chunk_bytes)
    for start, end in pairwise([*chunk_starts.tolist(), len(column)]):
        yield slice(start, end), Texts(
            data[bounds[start] : bounds[end]], bounds[start : end + 1] - bounds[start]
        )


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the integer sum of each group, with 0 for empty groups."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    non_empty = bounds[1:] > bounds[:-1]
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(changes(*columns))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the end of the last run."""
    return np.append(run_starts(*columns), len(columns[0]))


def sort_groups(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each group in place and return a mask of each value's first occurrence within its group."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    return changes(values, group_indices(bounds))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including `len(data)`, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges may have any length."""
    uint64_view = sliding_uint64(data)
    lengths = ends - starts
    hashes = (
        splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_indices] - 1) // 8
    block_offsets = 8 * ranges(1, block_counts)
    remaining_bytes = np.repeat(lengths[long_indices], block_counts) - block_offsets
    blocks = (
        uint64_view[np.repeat(starts[long_indices], block_counts) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_indices] += np.add.reduceat(
        splitmix64(blocks + block_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
        counts_to_bounds(block_counts)[:-1],
    )
    return splitmix64(hashes)


def hash_windows(values: np.ndarray, width: int, step: int = 1) -> np.ndarray:
    """Hash the window of `width` values, `step` apart, starting at each position, zero-padding past the end."""
    hashes = values.astype(np.uint64)
    for shift in range(step, width * step, step):
        hashes *= _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
        hashes[:-shift] += values[shift:]
    return splitmix64(hashes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of all `width`-element windows that fit within a group, and their per-group bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return ranges(bounds[:-1], counts), counts_to_bounds(counts)


def window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimizer (smallest hash) in the window of `width` hashes starting at each position.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so equal windows select the same minimizer.
    """
    min_keys = (hashes & ~_LOW_BYTE_MASKS[4]) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        min_keys[:-shift] = np.minimum(min_keys[:-shift], min_keys[shift:])
        current_width += shift
    return (min_keys & _LOW_BYTE_MASKS[4]).view(np.int64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def is_uppercase(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("A")) < 26


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def to_lowercase(texts: Texts) -> Texts:
    """Lowercase the ASCII letters in each text."""
    return Texts(
        texts.data + is_uppercase(texts.data).view(np.uint8) * np.uint8(32),
        texts.bounds,
    )


def find_words(texts: Texts) -> WordSpans:
    """Return the byte ranges of whitespace-delimited words."""
    space_mask = is_space(texts.data)
    is_boundary = np.zeros(len(space_mask) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] != space_mask[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
    ends = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def find_lines(texts: Texts) -> WordSpans:
    """Return the byte ranges of lines, including empty ones. A text with n line feeds has n + 1 lines."""
    newlines = np.flatnonzero(texts.data == 10)
    newline_bounds = np.searchsorted(newlines, texts.bounds)
    starts = np.insert(newlines + 1, newline_bounds[:-1], texts.bounds[:-1])
    return WordSpans(
        starts,
        np.insert(newlines, newline_bounds[1:], texts.bounds[1:]),
        newline_bounds + np.arange(len(newline_bounds)),
    )


def merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    starts = np.sort(text_idx << 32 | starts)
    ends = np.sort(text_idx << 32 | ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_run_start] >> 32,
        starts[is_run_start] & 0xFFFFFFFF,
        ends[np.roll(is_run_start, -1)] & 0xFFFFFFFF,
    )


def remove_spans(
    texts: Texts, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Texts:
    """Remove byte ranges from the texts. Ranges must be sorted, disjoint and relative to the start of their text."""
    edges = (np.column_stack([starts, ends]) + texts.bounds[text_idx, None]).ravel()
    keep_mask = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0,
        np.diff(edges, prepend=0, append=len(texts.data)),
    )
    removed_bytes = counts_to_bounds(ends - starts)[
        np.searchsorted(text_idx, np.arange(len(texts.bounds)))
    ]
    return Texts(texts.data[keep_mask], texts.bounds - removed_bytes)
