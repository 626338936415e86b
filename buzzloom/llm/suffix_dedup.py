"""Exact substring deduplication using suffix arrays and longest-previous-factor arrays.

A single suffix array would be many times the size of the corpus, so it is built in independent partitions:

1. Each window of `min_bytes` is anchored on its minimizer, the substring with the smallest hash. Equal windows have
   equal anchors. Adjacent windows usually share an anchor, and such a run forms a fragment.
2. A fragment whose anchor is unique in the corpus contains no duplicates. Only the others are shuffled, by anchor.
3. Each task sorts its fragments' suffixes. A window is removed if its longest previous factor covers all of it.
4. Hot anchors are salted across partitions. Windows that are not duplicates within their partition are reprocessed
   with a longer anchor, eventually the whole window.

Hashes are used only for partitioning. Window equality is checked byte by byte.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import Corpus, stage, staged, with_struct_fields
from buzzloom.llm.grouping import (
    find_exact_duplicates,
    map_groups,
    max_partition_size,
    find_repeated_features,
)
from buzzloom.llm.suffix_array import longest_previous_factors
from buzzloom.operators.joins import look_up

# Maximum number of fragments per anchor that are sorted together.
PART_FRAGMENTS = 4096

_BATCH_FRAGMENTS = 256
_FRAGMENTS_SCHEMA = "key BIGINT, start INT, windows INT, hash BIGINT, data BINARY"
_RESULT_SCHEMA = "removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, n_removed BIGINT, kept_bytes BINARY"


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also starts earlier, in any document.

    The first occurrence is kept. Substrings are matched on the input, may overlap, and never span documents. Adds:

    - `removed_spans`: the merged removed ranges, as offsets into the UTF-8 text, and `n_removed`, their total bytes.
    - `kept_bytes`: the remaining bytes, empty for null text. `text` is decoded from these, dropping partial characters.

    Duplicate rows are treated as one document, so they are not deduplicated against each other.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    corpus = Corpus(docs)
    rows, matches = corpus.joined(
        _find_duplicate_spans(
            corpus.texts.filter(F.octet_length("text") >= min_bytes), min_bytes
        )
    )
    deduped = with_struct_fields(rows, _remove_spans(F.col("text"), matches["spans"]))
    return corpus.finished(
        deduped.withColumn(
            "text", F.when(F.isnotnull("text"), _decode_complete_chars("kept_bytes"))
        )
    )


@staged
def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the byte `spans` to remove for each `key`. Spans may overlap or extend past the end of the text."""
    # Exact duplicates are removed entirely and can skip matching, since the original contains the same substrings.
    duplicate_keys = find_exact_duplicates(texts).select("key")
    fragments = find_repeated_features(
        texts, partial(_extract_fragments, width, 1), "start INT, windows INT"
    )
    repeats = _find_repeated_windows(
        texts, stage(fragments.join(duplicate_keys, "key", "left_anti")), width
    )
    spans = repeats.selectExpr("key", "start", f"start + windows + {width - 1}L AS end")
    spans = spans.union(duplicate_keys.selectExpr("key", "0", f"{2**62}"))
    return spans.groupBy("key").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _extract_fragments(
    width: int, level: int, texts: arrays.Texts
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Split texts into runs of windows that share an anchor. The anchor grows by a third of a window per level."""
    anchor_len = min(max(8, level * (width + 2) // 3), width)
    packed = np.ascontiguousarray(arrays.sliding_uint64(texts.data))
    hashes = arrays.splitmix64(
        arrays.hash_windows(packed, anchor_len // 8, step=8)
        + np.roll(packed, 8 - anchor_len)
    )
    windows, bounds = arrays.window_starts(texts.bounds, width)
    minimizers = arrays.window_minimizers(hashes, width - anchor_len + 1)[windows]
    run_starts = arrays.run_starts(minimizers)
    text_idx = np.searchsorted(bounds, run_starts, "right") - 1
    anchors = hashes[minimizers[run_starts]]

    # Periodic text yields the same anchor repeatedly. After the first run, merge runs within one window length.
    is_new_anchor = arrays.changes(text_idx, anchors)
    keep_mask = (
        is_new_anchor
        | np.roll(is_new_anchor, 1)
        | arrays.changes(minimizers[run_starts] // width)
    )
    run_starts = run_starts[keep_mask]
    text_idx = text_idx[keep_mask]
    locations = {
        "start": run_starts - bounds[text_idx],
        "windows": np.diff(run_starts, append=len(minimizers)),
    }
    return (
        text_idx,
        anchors[keep_mask],
        {name: values.astype(np.int32) for name, values in locations.items()},
    )


def _find_repeated_windows(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return runs (`key`, `start`, `windows`) of windows that have an earlier occurrence."""
    locations = (
        _partition_fragments(candidates)
        .groupBy("key")
        .agg(F.expr("collect_list(struct(start, windows, hash, parts, part))"))
    )
    joined = texts.join(stage(locations.toDF("key", "wanted")), "key")
    fragments = joined.mapInArrow(
        partial(_attach_fragment_bytes, width),
        f"{_FRAGMENTS_SCHEMA}, parts BIGINT, part BIGINT",
    )

    repeats = []
    for level in count(1):
        sort_fn = partial(_sort_fragments, width, level)
        results = stage(
            map_groups(
                fragments,
                ["hash", "part"],
                sort_fn,
                _FRAGMENTS_SCHEMA,
                _BATCH_FRAGMENTS,
            )
        )
        repeats.append(results.filter("hash IS NULL").select("key", "start", "windows"))
        if (unresolved := results.filter("hash IS NOT NULL")).isEmpty():
            return reduce(DataFrame.union, repeats)
        fragments = _partition_fragments(unresolved)


def _partition_fragments(fragments: DataFrame) -> DataFrame:
    """Filter staged fragments to those with a shared anchor, and salt each into one `part` of the anchor's `parts`."""
    anchor_counts = fragments.groupBy("hash").count().filter("count > 1")
    limit = max_partition_size(fragments, least=32, most=PART_FRAGMENTS)
    parts = anchor_counts.select("hash", F.ceil(F.col("count") / limit).alias("parts"))
    return look_up(fragments, parts, ["hash"], "inner").withColumn(
        "part", F.expr("pmod(xxhash64(key, start), parts)")
    )


def _attach_fragment_bytes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in arrays.iter_chunks(batch["text"]):
            text_idx = batch["wanted"][rows].value_parent_indices().to_numpy()
            locations = pa.RecordBatch.from_struct_array(
                batch["wanted"][rows].flatten()
            )
            starts = texts.bounds[text_idx] + locations["start"].to_numpy()
            sizes = locations["windows"].to_numpy() + width - 1
            data = arrays.binary_array(_gather_slices(texts.data, starts, sizes))
            yield locations.add_column(
                0, "key", batch["key"][rows].take(text_idx)
            ).add_column(4, "data", data)


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> arrays.Texts:
    return arrays.Texts(
        data[arrays.ranges(starts, sizes)], arrays.counts_to_bounds(sizes)
    )


def _sort_fragments(
    width: int, level: int, fragments: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows with a null hash, then the remaining windows of salted anchors, re-anchored."""
    key, start, counts, parts = (
        fragments[name].to_numpy() for name in ("key", "start", "windows", "parts")
    )
    data, bounds = arrays.pack_texts(fragments["data"])
    fragment_idx = arrays.group_indices(arrays.counts_to_bounds(counts))
    offset = arrays.ranges(0, counts)
    suffixes = bounds[fragment_idx] + offset
    positions = np.lexsort([start, key]).argsort()[fragment_idx] << 32 | offset
    is_duplicate = (
        longest_previous_factors(data, suffixes, positions, width, shortest=width) > 0
    )

    def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = np.flatnonzero(mask)
        run_bounds = arrays.run_bounds(suffixes[windows] - np.arange(len(windows)))
        return windows[run_bounds[:-1]], np.diff(run_bounds)

    def build_batch(
        run_starts: np.ndarray, sizes: np.ndarray, hashes: pa.Array, content: pa.Array
    ) -> pa.RecordBatch:
        starts = (start[fragment_idx[run_starts]] + offset[run_starts]).astype(np.int32)
        columns = [
            key[fragment_idx[run_starts]],
            starts,
            sizes.astype(np.int32),
            hashes,
            content,
        ]
        return pa.record_batch(columns, ["key", "start", "windows", "hash", "data"])

    run_starts, sizes = find_runs(is_duplicate)
    yield build_batch(
        run_starts,
        sizes,
        pa.nulls(len(run_starts), pa.int64()),
        pa.nulls(len(run_starts), pa.binary()),
    )

    run_starts, sizes = find_runs(~is_duplicate & (parts[fragment_idx] > 1))
    if len(run_starts):
        run_idx, hashes, locations = _extract_fragments(
            width,
            level + 1,
            _gather_slices(data, suffixes[run_starts], sizes + width - 1),
        )
        run_starts, sizes = (
            run_starts[run_idx] + locations["start"],
            locations["windows"],
        )
        content = arrays.binary_array(
            _gather_slices(data, suffixes[run_starts], sizes + width - 1)
        )
        yield build_batch(run_starts, sizes, pa.array(hashes.view(np.int64)), content)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Merge and remove each text's spans, which may overlap or extend past the end of the text."""

    def process_chunk(texts: arrays.Texts, span_lists: pa.Array) -> pa.Array:
        text_idx = span_lists.value_parent_indices().to_numpy()
        starts, ends = (field.to_numpy() for field in span_lists.flatten().flatten())
        text_idx, starts, ends = arrays.merge_spans(
            text_idx, starts, np.minimum(ends, np.diff(texts.bounds)[text_idx])
        )
        span_bounds = np.searchsorted(text_idx, np.arange(len(texts.bounds)))
        remaining = arrays.remove_spans(texts, text_idx, starts, ends)
        return arrays.struct_array(
            removed_spans=arrays.list_array(
                arrays.struct_array(start=starts, end=ends), span_bounds
            ),
            n_removed=np.diff(texts.bounds) - np.diff(remaining.bounds),
            kept_bytes=arrays.binary_array(remaining),
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(texts, span_lists[rows])
                for rows, texts in arrays.iter_chunks(column)
            ]
        )

    return remove_spans_udf(text, spans)


def _decode_complete_chars(data: str) -> Column:
    @F.arrow_udf("string")
    def decode_utf8(column: pa.Array) -> pa.Array:
        return pa.array(
            (value.as_py().decode(errors="ignore") for value in column), pa.string()
        )

    return decode_utf8(data)
