"""Exact and fuzzy line deduplication using a segment-partition similarity join.

If a line is split into k + 1 segments, any line within k edits contains one of those segments unchanged at nearly the
same offset (Li et al., "Pass-Join", VLDB 2011). Lines of similar length form a length class with a shared segment
layout. Each line indexes its own segments, and probes with the few substrings that could match a segment of its own
class or a shorter one. This step shuffles only hashes. Candidate lines are then fetched, exact duplicates are reduced
to their first occurrence, and the rest are verified with a banded edit distance. A line too short to allow any edits
is a single segment.

Hot buckets, where many distinct lines share a segment (e.g. templated text), are split further by applying the
pigeonhole principle to a partition of the alphabet. Buckets that are still too large are compared in tiles.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import Corpus, stage, staged
from buzzloom.llm.edit_distance import is_within_edit_distance
from buzzloom.llm.grouping import (
    assign_tiles,
    map_groups,
    max_partition_size,
    find_repeated_features,
)
from buzzloom.operators.joins import look_up

# Maximum block size when comparing distinct lines that share a segment.
BLOCK_LINES = 2048

_POSITION_COLUMNS = ["key", "line"]
_BATCH_LINES = 8192
_HISTOGRAM_BINS = 32


class LineMatchRule(NamedTuple):
    """Edit distance thresholds for duplicate lines. Lines under `segment_chars` code points must match exactly.

    Longer lines may differ by one edit, by two starting at three times that length, and so on up to `max_edits`.
    """

    max_edits: int = 3
    segment_chars: int = 16

    def edits(self, min_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed between two lines, given the length of the shorter one."""
        length_class = min_length // self.segment_chars
        return np.minimum(
            np.maximum(length_class - 1, length_class > 0), self.max_edits
        )

    def similar(self, line: str, other: str) -> bool:
        return is_within_edit_distance(
            line, other, int(self.edits(min(len(line), len(other))))
        )


def remove_repeated_lines(
    docs: DataFrame, rule: LineMatchRule = LineMatchRule()
) -> DataFrame:
    """Remove every line of `text` that is similar to an earlier line in the same or another document.

    Lines are split on line feeds. Blank lines shorter than `segment_chars` are kept as paragraph separators. Adds
    `removed_lines` (zero-based line numbers) and `n_removed_lines`. Null texts stay null, and a text becomes empty if
    all its lines are removed. Duplicate rows count as one document, so they are not deduplicated against each other.
    """
    if not 0 <= rule.max_edits < rule.segment_chars:
        raise ValueError("max_edits must be at least 0 and less than segment_chars")
    corpus = Corpus(docs)
    rows, duplicates = corpus.joined(_find_duplicate_lines(corpus.texts, rule))
    rows = rows.withColumn("removed_lines", F.coalesce(duplicates["lines"], F.array()))
    new_columns = {
        "text": _remove_lines("text", "removed_lines"),
        "n_removed_lines": F.size("removed_lines").cast("long"),
    }
    return corpus.finished(rows.withColumns(new_columns))


@staged
def _find_duplicate_lines(texts: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return the line numbers to remove (`lines`) for each `key`."""
    entries = find_repeated_features(
        texts, partial(_extract_segments, rule), "line INT, indexed BOOLEAN"
    )
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "content")
    )
    candidates = stage(
        lines.join(
            entries.select(*_POSITION_COLUMNS).distinct(),
            _POSITION_COLUMNS,
            "left_semi",
        )
    )
    distinct_lines = stage(
        candidates.groupBy("content")
        .agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("at"))
        .select("at.*", "content")
    )
    retained = distinct_lines.select(*_POSITION_COLUMNS).join(
        _find_near_duplicates(distinct_lines, entries, rule),
        _POSITION_COLUMNS,
        "left_anti",
    )
    duplicates = candidates.select(*_POSITION_COLUMNS).join(
        retained, _POSITION_COLUMNS, "left_anti"
    )
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )


def _extract_segments(
    rule: LineMatchRule, texts: arrays.Texts
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the index entries and probes for all lines, hashed with their length class and segment number."""
    lines = arrays.find_lines(texts)
    byte_offsets = np.append(
        np.flatnonzero(arrays.is_code_point_start(texts.data)), len(texts.data)
    )
    char_starts = np.searchsorted(byte_offsets, lines.starts)
    lengths = np.searchsorted(byte_offsets, lines.ends) - char_starts
    short_lines = np.flatnonzero(lengths < rule.segment_chars)
    byte_lengths = (lines.ends - lines.starts)[short_lines]
    is_eligible = np.ones(len(lengths), bool)
    is_non_space = ~arrays.is_space(
        texts.data[arrays.ranges(lines.starts[short_lines], byte_lengths)]
    )
    is_eligible[short_lines] = (
        arrays.sums(is_non_space, arrays.counts_to_bounds(byte_lengths)) > 0
    )

    line, offset, size, tag, is_indexed = map(
        np.concatenate, zip(*_segment_layout(rule, lengths, is_eligible))
    )
    hashes = arrays.hash_slices(
        texts.data,
        byte_offsets[char_starts[line] + offset],
        byte_offsets[char_starts[line] + offset + size],
    )
    text_indices = arrays.group_indices(lines.bounds)[line]
    extra_columns = {
        "line": (line - lines.bounds[text_indices]).astype(np.int32),
        "indexed": is_indexed,
    }
    return text_indices, hashes + arrays.splitmix64(tag.view(np.uint64)), extra_columns


def _segment_layout(
    rule: LineMatchRule, lengths: np.ndarray, is_eligible: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield line indices, offsets, sizes, class/segment tags and indexed flags per edit limit, segment and shift.

    At least one unchanged segment has no more edits than segments on each side of it. The first half of the segments
    is therefore anchored to the start of the line and the second half to its end, and each shifts by at most the
    number of segments between it and its anchor.
    """
    line_classes = lengths // rule.segment_chars
    probes_shorter_class = lengths % rule.segment_chars < rule.edits(
        lengths - rule.segment_chars
    )
    lines = np.concatenate(
        [np.flatnonzero(is_eligible), np.flatnonzero(probes_shorter_class)]
    )
    is_own_class = np.arange(len(lines)) < np.count_nonzero(is_eligible)
    target_classes = line_classes[lines] - ~is_own_class
    edit_limits = rule.edits(target_classes * rule.segment_chars)
    for edits in range(rule.max_edits + 1):
        line, is_indexable, length_class = (
            values[edit_limits == edits]
            for values in (lines, is_own_class, target_classes)
        )
        size = (
            length_class * rule.segment_chars // (edits + 1) if edits else lengths[line]
        )
        for segment in range(edits + 1):
            max_shift = min(segment, edits - segment)
            offset = (
                segment * size
                if segment == max_shift
                else lengths[line] - (max_shift + 1) * size
            )
            for shift in range(-max_shift, max_shift + 1):
                yield line, offset + shift, size, length_class << 16 | segment, is_indexable & (
                    shift == 0
                )


def _find_near_duplicates(
    distinct_lines: DataFrame, entries: DataFrame, rule: LineMatchRule
) -> DataFrame:
    """Return the positions of distinct lines that are similar to an earlier line."""
    members = stage(
        _with_bucket_stats(
            stage(entries.join(distinct_lines, _POSITION_COLUMNS, "left_semi"))
        ).join(distinct_lines, _POSITION_COLUMNS)
    )
    block_lines = max_partition_size(members, least=256, most=BLOCK_LINES)
    is_hot = F.col("size") > block_lines
    single_tile_columns = {"tile": F.lit(0), "settled": F.lit(False)}
    task_inputs = [members.filter(~is_hot).withColumns(single_tile_columns)]
    duplicates = []

    if not (hot_buckets := members.filter(is_hot).drop("size", "first")).isEmpty():
        projected = hot_buckets.withColumn(
            "projection", F.explode(_projection_hashes("content", rule))
        )
        rebucketed = stage(
            _with_bucket_stats(
                stage(projected.withColumn("hash", F.xxhash64("hash", "projection")))
            )
        )
        hot_buckets = stage(_mark_settled_lines(rebucketed.filter(is_hot), rule))
        block_counts = hot_buckets.groupBy("hash").agg(
            F.ceil(F.count_if(~F.col("settled")) / block_lines).alias("open_blocks"),
            F.ceil(F.count_if("settled") / block_lines).alias("settled_blocks"),
        )
        tiling_columns = map(F.col, ("settled", "open_blocks", "settled_blocks"))
        task_inputs.append(
            assign_tiles(
                look_up(hot_buckets, block_counts, ["hash"]),
                F.xxhash64(*_POSITION_COLUMNS),
                *tiling_columns,
            )
        )
        task_inputs.append(rebucketed.filter(~is_hot).withColumns(single_tile_columns))
        duplicates.append(hot_buckets.filter("settled").select(*_POSITION_COLUMNS))

    columns = ["hash", "tile", *_POSITION_COLUMNS, "indexed", "settled", "content"]
    candidates = reduce(DataFrame.union, (df.select(columns) for df in task_inputs))
    verified = map_groups(
        candidates,
        ["hash", "tile"],
        partial(_verify_candidates, rule),
        "key BIGINT, line INT",
        _BATCH_LINES,
        _POSITION_COLUMNS,
    )
    return stage(reduce(DataFrame.union, duplicates, verified))


def _with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add each `hash` bucket's `size` and `first` position to the already materialized entries.

    Only buckets with multiple entries, at least one of them indexed, are kept.
    """
    buckets = entries.groupBy("hash").agg(
        F.count("*").alias("size"),
        F.bool_or("indexed").alias("has_index"),
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
    )
    return look_up(
        entries,
        buckets.filter("size > 1 AND has_index").drop("has_index"),
        ["hash"],
        "inner",
    )


def _projection_hashes(content_col: str, rule: LineMatchRule) -> Column:
    """Hash the line's projection onto each partition of the alphabet. Similar lines share at least one hash.

    An edit affects at most two characters, and there is one more partition than the edits can affect.
    """
    num_parts = 2 * rule.max_edits + 1

    def hash_projections(line: str) -> list[int]:
        code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        return [
            crc32(code_points[code_points % num_parts == part], part)
            for part in range(num_parts)
        ]

    @F.arrow_udf("ARRAY<BIGINT>")
    def hash_projections_udf(column: pa.Array) -> pa.Array:
        return pa.array(map(hash_projections, column.to_pylist()), pa.list_(pa.int64()))

    return hash_projections_udf(content_col)


def _mark_settled_lines(hot_buckets: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Mark lines similar to their bucket's earliest line as `settled`. These need not be compared with each other."""

    @F.arrow_udf("boolean")
    def is_similar(lines: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(
            map(rule.similar, lines.to_pylist(), other.to_pylist()), pa.bool_()
        )

    earliest_lines = (
        hot_buckets.filter("struct(key, line) = first")
        .selectExpr("hash", "content AS earliest")
        .distinct()
    )
    is_settled = F.expr("content != earliest") & is_similar("content", "earliest")
    return (
        look_up(hot_buckets, earliest_lines, ["hash"])
        .withColumn("settled", is_settled)
        .drop("earliest")
    )


def _verify_candidates(
    rule: LineMatchRule, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield lines similar to an earlier line in their bucket, scanning in order and stopping at the first match."""
    contents = batch["content"].to_pylist()
    histograms = np.concatenate(
        [_char_histograms(chunk) for _, chunk in arrays.iter_chunks(batch["content"])]
    )
    lengths = histograms.sum(axis=1)
    is_indexed, is_settled = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("indexed", "settled")
    )
    line_rank = np.cumsum(
        arrays.changes(*(batch[name].to_numpy() for name in _POSITION_COLUMNS))
    )

    bounds = arrays.run_bounds(batch["hash"].to_numpy(), batch["tile"].to_numpy())
    is_duplicate = np.zeros(len(batch), bool)
    later = np.flatnonzero(~is_settled)
    earlier = np.repeat(bounds[:-1], np.diff(bounds))[later]
    while (
        is_active := (line_rank[earlier] < line_rank[later]) & ~is_duplicate[later]
    ).any():
        later = later[is_active]
        earlier = earlier[is_active]
        # Prefilter: each edit changes the length by at most 1 and the histogram by at most 2 in L1 distance.
        edit_limits = rule.edits(np.minimum(lengths[later], lengths[earlier]))
        either_indexed = is_indexed[later] | is_indexed[earlier]
        candidates = np.flatnonzero(
            either_indexed & (np.abs(lengths[later] - lengths[earlier]) <= edit_limits)
        )
        candidates = candidates[
            np.abs(histograms[later[candidates]] - histograms[earlier[candidates]]).sum(
                axis=1
            )
            <= 2 * edit_limits[candidates]
        ]
        for i, j, limit in zip(
            later[candidates].tolist(),
            earlier[candidates].tolist(),
            edit_limits[candidates].tolist(),
        ):
            is_duplicate[i] = is_within_edit_distance(contents[i], contents[j], limit)
        earlier = earlier + 1
    yield batch.select(_POSITION_COLUMNS).filter(is_duplicate)


def _char_histograms(texts: arrays.Texts) -> np.ndarray:
    """Return a character histogram for each text, binning characters by their first byte."""
    bins = (
        arrays.group_indices(texts.bounds) * _HISTOGRAM_BINS
        + texts.data % _HISTOGRAM_BINS
    )
    counts = np.bincount(
        bins[arrays.is_code_point_start(texts.data)],
        minlength=(len(texts.bounds) - 1) * _HISTOGRAM_BINS,
    )
    return counts.astype(np.int32).reshape(-1, _HISTOGRAM_BINS)


def _remove_lines(text: str, line_numbers: str) -> Column:
    """Remove the given lines from the text, in time linear in its length."""
    lines_expr = f"split({text}, '\\n')"
    retained_expr = f"array_except(sequence(0, size(parts) - 1), {line_numbers})"
    return F.expr(
        f"IF(size({line_numbers}) = 0, {text}, "
        f"transform(array({lines_expr}), parts -> array_join(transform({retained_expr}, at -> parts[at]), '\\n'))[0])"
    )
