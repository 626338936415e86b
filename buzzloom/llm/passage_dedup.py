"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Use every word n-gram as a seed. Seeds are short enough that a passage starts and ends with one found in its source.
2. Reduce each text to the segments where shared seeds are dense enough to form a passage. Deduplicate identical
   source segments, keeping the earliest.
3. Join each seed to its earliest source, which resolves most of a duplicate cluster without generating all its pairs.
   Then join every seed that still has an uncovered word to all its earlier sources. Frequent seeds are skipped only
   if they cannot form a passage on their own, since any passage containing them also contains a rarer seed.
   A seed made of one repeated word is dense on its own, so it is joined on signatures of the context a passage needs.
   A high-frequency seed that must be joined only matches sources where the surrounding seeds are also dense.
4. Fetch the candidate segment pairs, even those joined on a single seed. Chain all their matches with a gap penalty
   (`chaining`), then align the chains.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, product
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.chaining import (
    SeedMatch,
    Passage,
    align_chain,
    build_chains,
    max_extension_gap,
)
from buzzloom.llm.corpus import (
    Corpus,
    broadcast_if_small,
    stage,
    staged,
    with_struct_fields,
    word_count,
)
from buzzloom.llm.grouping import (
    PACKED_BUCKETS_SCHEMA,
    find_exact_duplicates,
    pack_buckets,
    map_buckets,
)
from buzzloom.operators.joins import look_up

# Maximum seed length in words. Seeds are shorter when the identity threshold allows more closely spaced edits.
SEED_WORDS = 5

# Approximate amount of text whose seeds are sorted together.
_BUCKET_BYTES = 4 << 20
# Above this frequency, a seed is joined to all its sources only if no rarer seed can be used instead.
_LOW_DOC_FREQUENCY = 2
# Above this frequency, it is worth prefiltering a seed's sources to those where it can be part of the passage.
_HIGH_DOC_FREQUENCY = 32
# Maximum combinations per word to try when pruning sources. Above this limit, all of them are aligned.
_TRIES_PER_WORD = 8

_WORD_DTYPE = np.dtype("<u4")
# A seed's position, and whether it also occurs in an earlier document (`follows`) or a later one (`leads`).
_SEED_DTYPE = np.dtype(
    [("hash", "<u8"), ("key", "<i8"), ("at", "<i4"), ("follows", "?"), ("leads", "?")]
)
# A segment is identified by its document key and the offset of its first word in that document.
_SEGMENT_KEYS = ["key", "base"]
_SOURCE_KEYS = ["source", "source_base"]
_PAIR_KEYS = [*_SEGMENT_KEYS, *_SOURCE_KEYS]
_RUNS = "key BIGINT, base BIGINT, first BIGINT, last BIGINT, hash BIGINT, is_long BOOLEAN, signs ARRAY<BIGINT>"
_RUN_COLUMNS = [field.split()[0] for field in _RUNS.split(", ")]
_PASSAGE_COLUMNS = [*_SEGMENT_KEYS, "source_id", *Passage._fields]
_PASSAGES_SCHEMA = ", ".join(f"{name} BIGINT" for name in _PASSAGE_COLUMNS)

_SeedSelector = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], np.ndarray
]
"""Maps (segments, seed hashes, uncovered mask, per-segment seed bounds) to a role for each seed, or 0 to skip it."""
# Seed roles: joined to any source, high-frequency, or only context that a high-frequency seed requires in a source.
_JOINED, _CROWDED, _COMPANY = 1, 2, 3


class _PassageMatchRule(NamedTuple):
    min_words: int
    min_identity: float

    @property
    def min_source_words(self) -> int:
        return int(self.min_words * self.min_identity)

    @property
    def words_per_edit(self) -> float:
        return 1 / max(1 - self.min_identity, 1e-6) - 1e-6

    @property
    def seed_words(self) -> int:
        """Seed length, capped at the number of matching words required before a passage's first edit."""
        return max(1, min(SEED_WORDS, ceil(self.words_per_edit) - 1))

    def min_seeds(self, words: int) -> int:
        """Return the minimum number of shared seeds `_find_dense_ranges` needs to find a range of this length."""
        seed_len = self.seed_words
        return max(
            1,
            ceil(
                words
                - seed_len
                + 1
                - (words - 1) * seed_len / self.words_per_edit
                - 1e-6
            ),
        )


class _Runs(NamedTuple):
    """The concatenated words from one side of a batch of segment pairs, with the word range of each run of equal seeds.

    Each word stores its pair index in the upper 32 bits. The array ends with a sentinel that belongs to no pair.
    """

    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, rule: _PassageMatchRule) -> "_Runs":
        encoded = arrays.pack_texts(column)
        bounds = encoded.bounds // _WORD_DTYPE.itemsize
        words = np.append(
            arrays.group_indices(bounds) << 32 | encoded.data.view(_WORD_DTYPE), -1
        )
        starts, _ = arrays.window_starts(bounds, rule.seed_words)
        seeds = arrays.hash_windows(words.view(np.uint64), rule.seed_words)[starts]
        runs = arrays.run_bounds(seeds)
        return cls(
            words,
            bounds,
            seeds[runs[:-1]],
            starts[runs[:-1]],
            starts[runs[1:] - 1] + rule.seed_words,
        )

    def shared(
        self, other: "_Runs", starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the words in each range that also occur on the other side of its pair."""
        runs = arrays.run_bounds(self.words)
        is_shared = np.asarray(
            pc.is_in(
                self.words[runs[:-1]],
                pa.array(other.words[arrays.changes(other.words)]),
            )
        )
        prefix_sums = arrays.counts_to_bounds(np.repeat(is_shared, np.diff(runs)))
        return prefix_sums[ends] - prefix_sums[starts]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove passages of at least `min_words` words from `text` if they align with an earlier document.

    Words are split on whitespace and compared after ASCII lowercasing. A passage may have at most `1 - min_identity`
    edits per word, and is not padded to the minimum length with ends that fall below that identity. Adds:

    - `passages`: each passage's word range (`start`, `end`), `source_id`, source range and `edits`. Passages
      contained in others are omitted.
    - `n_words` (the input word count) and `n_removed_words`.

    Null text stays null. A document never matches itself, so repeated rows do not match each other.
    """
    if min_words < SEED_WORDS or not 0 < min_identity <= 1:
        raise ValueError(
            f"min_words must be at least {SEED_WORDS}, and min_identity in (0, 1]"
        )
    corpus = Corpus(docs)
    passages = corpus.with_ids(
        _find_passages(corpus.texts, min_words, min_identity), "source_id"
    )
    passage = F.struct(
        "start", "end", "source_id", "source_start", "source_end", "edits"
    )
    df, doc_passages = corpus.joined(
        passages.groupBy("key").agg(
            F.sort_array(F.collect_list(passage)).alias("passages")
        )
    )
    df = df.withColumn("passages", F.coalesce(doc_passages["passages"], F.array()))
    return corpus.finished(
        with_struct_fields(df, _remove_passages(F.col("text"), F.col("passages")))
    )


@staged
def _find_passages(texts: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    rule = _PassageMatchRule(min_words, min_identity)
    # An exact duplicate is a single passage, and its original makes it redundant as a source.
    copies = find_exact_duplicates(texts)
    candidates = _find_dense_spans(texts, copies, rule).unionByName(
        copies, allowMissingColumns=True
    )
    is_copy = F.isnotnull("original")
    word_cols = _encode_words(F.when(~is_copy, F.col("text"))), F.when(
        is_copy, word_count()
    ).alias("size")
    encoded_docs = stage(
        texts.join(candidates.hint("shuffle_hash"), "key").select(
            *candidates.columns, *word_cols
        )
    )

    targets = stage(_extract_segments(encoded_docs, "targets"))
    earliest = (
        _extract_segments(encoded_docs, "sources")
        .groupBy("words")
        .agg(F.min(F.struct(*_SEGMENT_KEYS)).alias("first"))
    )
    sources = stage(earliest.select("first.*", "words"))

    index = _build_source_index(sources, rule).drop("source_before")
    first = F.min(F.struct(*index.drop("hash").columns)).alias("first")
    first_sources = stage(
        index.groupBy("hash")
        .agg(first, F.count("*").alias("holders"))
        .select("first.*", "hash", "holders")
    )

    passages = texts.sparkSession.createDataFrame([], _PASSAGES_SCHEMA).limit(0)
    for all_holders, min_matches in ((False, min_words // 2), (False, 1), (True, 1)):
        passages = _add_uncovered_passages(
            passages, targets, sources, first_sources, rule, all_holders, min_matches
        )
    duplicate_docs = encoded_docs.filter(F.col("size") >= min_words)
    return passages.drop("base").union(
        duplicate_docs.selectExpr("key", "original", "0", "size", "0", "size", "0")
    )


@staged
def _find_dense_spans(
    texts: DataFrame, copies: DataFrame, rule: _PassageMatchRule
) -> DataFrame:
    """Find the word ranges of each `key` that may contain a passage (`targets`) or a passage's source (`sources`)."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hash_buckets = max(
        text_bytes // _BUCKET_BYTES,
        4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Each hash bucket emits a packed row per key bucket, so use only as many key buckets as memory and cores require.
    key_buckets = max(
        text_bytes // _BUCKET_BYTES, texts.sparkSession.sparkContext.defaultParallelism
    )

    def bucket_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in arrays.iter_chunks(batch["text"], _BUCKET_BYTES):
                seeds = _mark_shared_seeds(_extract_seeds(batch[rows], rule))
                # Seeds with both flags set need no further comparison, so spread them over all buckets to avoid skew.
                is_resolved = seeds["follows"] & seeds["leads"]
                bucket = (
                    np.where(
                        is_resolved,
                        np.arange(len(seeds), dtype=np.uint64),
                        seeds["hash"] >> 40,
                    )
                    % hash_buckets
                )
                seeds["hash"] &= (1 << 40) - 1
                yield pack_buckets(seeds, bucket)

    def bucket_by_key(seeds: np.ndarray) -> pa.RecordBatch:
        seeds = _mark_shared_seeds(seeds)
        shared = seeds.take(np.flatnonzero(seeds["follows"] | seeds["leads"]))
        shared["hash"] = 0
        return pack_buckets(
            shared, arrays.splitmix64(shared["key"].astype(np.uint64)) % key_buckets
        )

    def find_spans(shared: np.ndarray) -> pa.RecordBatch:
        keys = pa.array(shared["key"]).dictionary_encode()
        packed = keys.indices.to_numpy().astype(np.int64) << 32 | shared["at"]

        def find_ranges(flag: str, least: int) -> pa.Array:
            ordered = np.sort(packed[shared[flag]])
            positions = ordered & 0xFFFFFFFF
            bounds = np.searchsorted(ordered, np.arange(len(keys.dictionary) + 1) << 32)
            ranges = [[]] * len(keys.dictionary)
            for doc_idx in _find_dense_candidates(ordered, least, rule).tolist():
                ranges[doc_idx] = _find_dense_ranges(
                    positions[bounds[doc_idx] : bounds[doc_idx + 1]], least, rule
                )
            return pa.array(ranges, pa.list_(pa.list_(pa.int64())))

        targets = find_ranges("follows", rule.min_words)
        sources = find_ranges("leads", rule.min_source_words)
        return pa.record_batch(
            {"key": keys.dictionary, "targets": targets, "sources": sources}
        )

    # Sort so that a task retried after executor loss produces the same batches, and therefore the same packed buckets.
    originals = texts.join(
        broadcast_if_small(copies), "key", "left_anti"
    ).sortWithinPartitions("key")
    shared = map_buckets(
        originals.mapInArrow(bucket_by_hash, PACKED_BUCKETS_SCHEMA),
        _SEED_DTYPE,
        bucket_by_key,
        PACKED_BUCKETS_SCHEMA,
    )
    spans = map_buckets(
        shared,
        _SEED_DTYPE,
        find_spans,
        "key BIGINT, targets ARRAY<ARRAY<BIGINT>>, sources ARRAY<ARRAY<BIGINT>>",
    )
    return spans.filter("size(targets) + size(sources) > 0")


def _mark_shared_seeds(seeds: np.ndarray) -> np.ndarray:
    """Flag, in place, the seeds that also occur in an earlier or a later document within this array."""
    # Sorting the low hash bits packed with their indices is much cheaper than `argsort`, and filters out most seeds.
    index_bits = len(seeds).bit_length()
    packed = np.sort(
        seeds["hash"] << index_bits | np.arange(len(seeds), dtype=np.uint64)
    )
    is_new = arrays.changes(packed >> index_bits)
    order = (packed[~(is_new & np.roll(is_new, -1))] & (1 << index_bits) - 1).view(
        np.int64
    )
    order = order[np.argsort(seeds["hash"][order])]
    keys = seeds["key"][order]
    runs = arrays.run_bounds(seeds["hash"][order])
    seeds["follows"][order] |= (
        np.repeat(np.minimum.reduceat(keys, runs[:-1]), np.diff(runs)) < keys
    )
    seeds["leads"][order] |= (
        np.repeat(np.maximum.reduceat(keys, runs[:-1]), np.diff(runs)) > keys
    )
    return seeds


def _find_dense_ranges(
    places: np.ndarray, least: int, rule: _PassageMatchRule
) -> list[list[int]]:
    """Return merged ranges of `least` or more words whose shared seeds may meet the identity threshold from both ends.

    An edit breaks at most `seed_words` seeds, so the missing seeds give a lower bound on the edits. The score is the
    word count minus the penalty for those edits. An edit can be up to `slack` words past the start of a seed it breaks.
    """
    seed_len = rule.seed_words
    slack = rule.seed_words - 1
    if len(places) < rule.min_seeds(least) or places[-1] + seed_len - places[0] < least:
        return []
    missing = places - np.arange(len(places))
    scores = places - missing * (rule.words_per_edit / seed_len)
    runs = arrays.run_bounds(missing)
    starts = places[runs[:-1]].tolist()
    ends = (places[runs[1:] - 1] + seed_len).tolist()
    start_scores = scores[runs[:-1]].tolist()
    end_scores = scores[runs[1:] - 1].tolist()
    # Most runs are isolated seeds, where the score drops before there are enough seeds to form a range.
    can_start = (
        scores[np.minimum(runs[:-1] + rule.min_seeds(least), len(places)) - 1] + slack
        >= scores[runs[:-1]]
    )

    spans: list[list[int]] = []
    for first in np.flatnonzero(can_start).tolist():
        start = starts[first]
        end = starts[first]
        best_score = end_scores[first]
        for last in range(first, len(starts)):
            if start_scores[last] + slack < start_scores[first]:
                break
            if end_scores[last] + slack >= best_score:
                end = ends[last]
                best_score = max(best_score, end_scores[last])
        if end - start >= least:
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
            if end == ends[-1]:
                break
    return spans


def _find_dense_candidates(
    packed: np.ndarray, least: int, rule: _PassageMatchRule
) -> np.ndarray:
    """Return the indices of the texts in a batch where `_find_dense_ranges` may find a range of `least` words.

    `packed` holds the sorted positions of the shared seeds, with the text index in the upper 32 bits.
    """
    firsts = arrays.run_starts(packed - np.arange(len(packed)))
    lasts = np.maximum(
        np.searchsorted(packed, packed[firsts] + least - rule.seed_words), firsts
    )
    firsts = firsts[lasts < len(packed)]
    lasts = lasts[lasts < len(packed)]
    doc_idx = packed[firsts] >> 32
    distances = packed[lasts] - packed[firsts]
    scores = distances - (distances - lasts + firsts) * (
        rule.words_per_edit / rule.seed_words
    )
    return np.unique(
        doc_idx[(doc_idx == packed[lasts] >> 32) & (scores + rule.seed_words > 0)]
    )


def _extract_segments(encoded_docs: DataFrame, spans_col: str) -> DataFrame:
    """Explode the ranges in `spans_col` into rows of `key`, `base` and `words`."""
    words_sql = f"substring(words, span[0] * {_WORD_DTYPE.itemsize} + 1, (span[1] - span[0]) * {_WORD_DTYPE.itemsize})"
    return encoded_docs.selectExpr(
        "key",
        f"inline(transform({spans_col}, span -> struct(span[0] AS base, {words_sql} AS words)))",
    )


@staged
def _add_uncovered_passages(
    found: DataFrame,
    targets: DataFrame,
    sources: DataFrame,
    firsts: DataFrame,
    rule: _PassageMatchRule,
    all_holders: bool,
    min_matches: int,
) -> DataFrame:
    """Add passages containing seeds not covered by `found`, from segment pairs sharing at least `min_matches` of them."""
    known = found.groupBy(_SEGMENT_KEYS).agg(
        F.collect_list(F.struct("start", "end")).alias("known")
    )
    targets = targets.join(known.hint("shuffle_hash"), _SEGMENT_KEYS, "left")
    if all_holders:
        pairs = _find_all_pairs(
            _select_probes(targets, firsts, rule), targets, sources, rule
        )
    else:
        seeds = _extract_distinct_seeds(
            targets, rule, lambda segments, hashes, is_uncovered, bounds: is_uncovered
        )
        # `firsts` is materialized, so skewed seeds are split without `look_up`. A single join key sorts much faster.
        pairs = _pairs(
            seeds.join(firsts.hint("merge"), "hash").filter("source < key"), rule
        )
    # Materialize the pairs to free the disk space used by the seeds before fetching the words.
    pairs = stage(pairs.filter(F.col("matches") >= min_matches))
    source_slice = F.expr(
        f"substring(words, offset * {_WORD_DTYPE.itemsize} + 1, (until - offset) * {_WORD_DTYPE.itemsize})"
    )
    candidate = F.struct(
        "source",
        F.expr("source_base + offset AS offset"),
        "matches",
        source_slice.alias("part"),
    )
    paired_sources = (
        sources.toDF(*_SOURCE_KEYS, "words").hint("merge").join(pairs, _SOURCE_KEYS)
    )
    # Alignment is CPU-heavy on little data, so set the partition count explicitly to prevent size-based coalescing.
    num_partitions = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = paired_sources.select(
        *_SEGMENT_KEYS, candidate.alias("partner")
    ).repartition(num_partitions, *_SEGMENT_KEYS)
    candidates = partitioned.groupBy(_SEGMENT_KEYS).agg(
        F.collect_list("partner").alias("partners")
    )
    paired_targets = targets.join(candidates.hint("merge"), _SEGMENT_KEYS)
    new_passages = stage(
        paired_targets.mapInArrow(
            partial(_align_passages, rule, all_holders), _PASSAGES_SCHEMA
        )
    )

    new_spans = new_passages.selectExpr(
        "key AS outer_key", "start AS outer_start", "end AS outer_end"
    )
    is_contained = F.expr(
        "key = outer_key AND outer_start <= start AND end <= outer_end"
    )
    return found.join(new_spans.hint("shuffle_hash"), is_contained, "left_anti").union(
        new_passages
    )


def _join_earlier_sources(seeds: DataFrame, source_index: DataFrame) -> DataFrame:
    return look_up(seeds, source_index.hint("merge"), ["hash"], "inner").filter(
        "source < key"
    )


def _find_match_starts(seeds: DataFrame, source_index: DataFrame) -> DataFrame:
    """Join seeds to earlier sources, dropping matches that just extend the previous one and so give the same pair."""
    return _join_earlier_sources(seeds, source_index).filter(
        "(before = source_before) IS NOT TRUE"
    )


def _pairs(matches: DataFrame, rule: _PassageMatchRule) -> DataFrame:
    """Aggregate seed matches into segment pairs, with a `matches` count and the range of source words to fetch."""
    # Fetch only the source words that an alignment through a match can reach with the maximum number of edits.
    max_edits = F.ceil(F.col("size") / rule.words_per_edit)
    return matches.groupBy(_PAIR_KEYS).agg(
        F.count("*").alias("matches"),
        F.greatest(F.min(F.expr("source_first - last") - max_edits), F.lit(0)).alias(
            "offset"
        ),
        F.max(F.expr("source_last - first + size") + max_edits).alias("until"),
    )


def _find_all_pairs(
    probes: DataFrame, targets: DataFrame, sources: DataFrame, rule: _PassageMatchRule
) -> DataFrame:
    """Pair the probes with all earlier sources, except where a shared line or word run cannot form a passage."""
    pairs = _find_seed_pairs(
        probes.filter(f"NOT is_run OR role = {_COMPANY}"), sources, rule
    )
    probes = probes.filter(f"is_run AND role = {_JOINED}")
    if probes.isEmpty():
        return pairs

    source_runs = stage(
        _find_word_runs(sources, rule, True).toDF(
            *_SOURCE_KEYS, "source_first", "source_last", *_RUN_COLUMNS[4:]
        )
    )
    target_runs = _find_word_runs(targets, rule, False).join(
        probes.hint("shuffle_hash"), [*_SEGMENT_KEYS, "hash"], "left_semi"
    )
    signatures_sql = (
        "inline(transform(signs, (sign, at) -> (sign, get(signs, at - 1))))"
    )
    target_runs = target_runs.selectExpr(
        *_SEGMENT_KEYS, f"{signatures_sql} AS (hash, before)"
    )
    signature_matches = _find_match_starts(
        target_runs,
        source_runs.selectExpr(
            *_SOURCE_KEYS, f"{signatures_sql} AS (hash, source_before)"
        ),
    )
    earliest = (
        source_runs.filter("is_long")
        .groupBy("hash")
        .agg(F.min(F.struct(*_SOURCE_KEYS)).alias("earliest"))
    )
    long_run_matches = _join_earlier_sources(
        probes, earliest.select("earliest.*", "hash")
    )
    candidates = (
        signature_matches.select(_PAIR_KEYS)
        .union(long_run_matches.select(_PAIR_KEYS))
        .union(pairs.select(_PAIR_KEYS))
        .distinct()
    )

    by_target = probes.groupBy(_SEGMENT_KEYS).agg(
        F.collect_list(F.struct("hash", "size", "first", "last")).alias("own")
    )
    positions = F.collect_list(
        F.struct("hash", F.struct("source_first", "source_last"))
    )
    by_source = source_runs.groupBy(_SOURCE_KEYS).agg(
        F.map_from_entries(positions).alias("other")
    )
    joined = candidates.join(by_target.hint("shuffle_hash"), _SEGMENT_KEYS).join(
        by_source.hint("shuffle_hash"), _SOURCE_KEYS
    )
    # Count all runs in a pair as one match spanning their lowest to highest diagonal.
    min_diagonal = "array_min(transform(own, run -> other[run.hash].source_first - run.last)) AS source_first"
    max_diagonal = "array_max(transform(own, run -> other[run.hash].source_last - run.first)) AS source_last"
    run_matches = joined.selectExpr(
        *_PAIR_KEYS,
        "own[0].size AS size",
        "0 AS first",
        "0 AS last",
        min_diagonal,
        max_diagonal,
    ).dropna()
    aggregates = (
        F.sum("matches").alias("matches"),
        F.min("offset").alias("offset"),
        F.max("until").alias("until"),
    )
    return pairs.union(_pairs(run_matches, rule)).groupBy(_PAIR_KEYS).agg(*aggregates)


@staged
def _find_seed_pairs(
    probes: DataFrame, sources: DataFrame, rule: _PassageMatchRule
) -> DataFrame:
    """Pair the probes with the earlier sources that their roles require.

    A passage with no `_JOINED` seed shares only high-frequency and context seeds, so those must be dense in its source.
    This avoids joining a boilerplate line to the many sources where it appears in isolation.
    """

    def select_dense(
        segments: pa.RecordBatch,
        hashes: np.ndarray,
        is_uncovered: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        selected = np.zeros(len(hashes), bool)
        for context_hashes, (start, end) in zip(
            segments["company"], pairwise(bounds.tolist())
        ):
            positions = start + np.flatnonzero(
                np.isin(hashes[start:end], context_hashes.values.to_numpy())
            )
            for first, last in _find_dense_ranges(
                positions, rule.min_source_words, rule
            ):
                selected[
                    positions[slice(*np.searchsorted(positions, [first, last]))]
                ] = True
        return selected

    probe_hashes = stage(
        probes.groupBy("hash").agg(F.max(F.col("role") != _JOINED).alias("is_company"))
    )
    source_seeds = stage(
        _build_source_index(sources, rule).join(
            probe_hashes.hint("shuffle_hash"), "hash"
        )
    )
    span_length = (
        F.max("source_last") + rule.seed_words - F.min("source_first")
    ).alias("reach")
    context = (
        source_seeds.filter("is_company")
        .groupBy(_SOURCE_KEYS)
        .agg(F.collect_list("hash"), span_length)
    )
    context = (
        context.filter(F.col("reach") >= rule.min_source_words)
        .drop("reach")
        .toDF(*_SEGMENT_KEYS, "company")
    )
    dense_seeds = _build_source_index(
        sources.join(context.hint("shuffle_hash"), _SEGMENT_KEYS), rule, select_dense
    )

    # High-frequency seeds use the complement of their hash as the join key, so one join handles both roles.
    inverted_hash = F.bitwise_not("hash")
    source_index = source_seeds.drop("is_company").unionByName(
        dense_seeds.withColumn("hash", inverted_hash)
    )
    seeds = probes.withColumn(
        "hash",
        F.when(F.col("role") == _CROWDED, inverted_hash).otherwise(F.col("hash")),
    )
    return _pairs(
        _find_match_starts(seeds.filter(F.col("role") != _COMPANY), source_index), rule
    )


def _find_word_runs(
    segments: DataFrame, rule: _PassageMatchRule, is_source: bool
) -> DataFrame:
    """Return each segment's distinct repeated-word seeds with their positions, passage-length flag and signatures."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, encoded in arrays.iter_chunks(batch["words"]):
                words, bounds = (
                    encoded.data.view(_WORD_DTYPE),
                    encoded.bounds // _WORD_DTYPE.itemsize,
                )
                starts, seed_bounds = arrays.window_starts(bounds, rule.seed_words)
                keys, bases = (batch[name][rows].to_pylist() for name in _SEGMENT_KEYS)
                records = [
                    (keys[row], bases[row], *run)
                    for row in np.flatnonzero(
                        arrays.sums(_word_run_mask(words, starts, rule), seed_bounds)
                    )
                    for run in _iter_run_signatures(
                        words[bounds[row] : bounds[row + 1]], rule, is_source
                    )
                ]
                if records:
                    yield pa.record_batch(
                        list(map(pa.array, zip(*records))), _RUN_COLUMNS
                    )

    return segments.select(*_SEGMENT_KEYS, "words").mapInArrow(extract_runs, _RUNS)


def _word_run_mask(
    words: np.ndarray, starts: np.ndarray, rule: _PassageMatchRule
) -> np.ndarray:
    """Return a mask of the seeds at `starts` that consist of one repeated word."""
    is_run = np.full(len(starts), rule.seed_words > 1)
    for step in range(1, rule.seed_words):
        is_run &= words[starts] == words[starts + step]
    return is_run


def _iter_run_signatures(
    words: np.ndarray, rule: _PassageMatchRule, is_source: bool
) -> Iterator[tuple]:
    """Yield one segment's `_find_word_runs` rows. A passage through a run shares a signature with its source.

    - If both extend to another seed, that seed is near the run and on the same side of it.
    - If one is contained in the run, the other has runs of that word separated by few other words.
    - If both are contained in runs, both runs are long. The earliest long run covers all later ones, so it needs no
      signature. Another source is tried before it only if it shares a second seed.
    """
    seeds = _hash_seeds(words, rule)
    bounds = arrays.run_bounds(seeds)
    seeds, firsts, lasts = seeds[bounds[:-1]], bounds[:-1], bounds[1:] - 1
    lengths = lasts - firsts + rule.seed_words
    distinct = np.unique(seeds)
    max_gap = max(
        rule.min_words, max_extension_gap(rule.seed_words, rule.words_per_edit)
    )
    lows = np.searchsorted(lasts, firsts - max_gap)
    highs = np.searchsorted(firsts, lasts + max_gap, "right")
    # A segment with too many long runs skips second-seed signatures and matches all long runs of those words instead.
    use_second_seeds = len(np.unique(seeds[lengths >= rule.min_words])) * len(
        distinct
    ) <= _TRIES_PER_WORD * len(words)
    packed = np.sort(
        words.astype(np.uint64) << 32 | np.arange(len(words), dtype=np.uint64)
    )
    runs = np.flatnonzero(_word_run_mask(words, firsts, rule))
    runs = runs[np.argsort(seeds[runs], kind="stable")]

    for seed_runs in np.split(runs, arrays.run_starts(seeds[runs])[1:]):
        seed, max_length = seeds[seed_runs[:1]], int(lengths[seed_runs].max())
        positions = np.concatenate([[0], firsts[seed_runs], [len(words)]]).astype(
            np.uint64
        )
        ranks = np.searchsorted(
            packed, np.uint64(words[firsts[seed_runs[0]]]) << 32 | positions
        )
        occurrences = ranks[-1] - ranks[0]
        gaps = np.diff(firsts[seed_runs] - ranks[1:-1])
        is_fragmented = (
            occurrences >= rule.min_source_words
            and (gaps * (rule.words_per_edit - 1) <= occurrences).any()
        )
        is_long = max_length >= rule.min_words
        if is_source:
            flags = [
                max_length >= rule.min_source_words,
                is_fragmented or (is_long and not use_second_seeds),
                is_long,
            ]
        else:
            flags = [is_fragmented, is_long, is_long and not use_second_seeds]
        features = [
            np.concatenate([seeds[lows[run] : run] for run in seed_runs]),
            np.concatenate([seeds[run + 1 : highs[run]] for run in seed_runs]),
            distinct[distinct != seed] if is_long and use_second_seeds else seed[:0],
            np.flatnonzero(flags).astype(np.uint64),
        ]
        signatures = np.concatenate(
            [
                values + arrays.splitmix64(seed + kind)
                for kind, values in enumerate(features)
            ]
        )
        first = int(firsts[seed_runs[0]])
        last = int(lasts[seed_runs[-1]])
        yield first, last, seed.view(np.int64).item(), is_long, pc.unique(
            signatures.view(np.int64)
        ).to_numpy()


def _hash_words(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.find_words(texts)
    return (
        arrays.hash_slices(arrays.to_lowercase(texts).data, words.starts, words.ends),
        words.bounds,
    )


def _encode_words(text: Column) -> Column:
    """Encode each word as a four-byte hash so the text can be sliced by word position."""

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        hashed = (_hash_words(texts) for _, texts in arrays.iter_chunks(column))
        encoded = (
            arrays.Texts(
                codes.astype(_WORD_DTYPE).view(np.uint8), bounds * _WORD_DTYPE.itemsize
            )
            for codes, bounds in hashed
        )
        return pa.concat_arrays(list(map(arrays.binary_array, encoded)))

    return encode(text).alias("words")


def _extract_seeds(texts: pa.RecordBatch, rule: _PassageMatchRule) -> np.ndarray:
    seed_chunks = []
    for rows, chunk in arrays.iter_chunks(texts["text"]):
        words, bounds = _hash_words(chunk)
        starts, seed_bounds = arrays.window_starts(bounds, rule.seed_words)
        doc_idx = arrays.group_indices(seed_bounds)
        seeds = np.zeros(len(starts), _SEED_DTYPE)
        seeds["hash"] = arrays.hash_windows(words, rule.seed_words)[starts]
        seeds["key"], seeds["at"] = (
            texts["key"][rows].to_numpy()[doc_idx],
            starts - bounds[doc_idx],
        )
        seed_chunks.append(seeds.view(np.uint8))
    return np.concatenate(seed_chunks).view(_SEED_DTYPE)


def _build_source_index(
    sources: DataFrame, rule: _PassageMatchRule, selector: _SeedSelector | None = None
) -> DataFrame:
    seeds = _extract_distinct_seeds(sources, rule, selector).select(
        *_SEGMENT_KEYS, "first", "last", "hash", "before"
    )
    return seeds.toDF(
        *_SOURCE_KEYS, "source_first", "source_last", "hash", "source_before"
    )


@staged
def _select_probes(
    targets: DataFrame, firsts: DataFrame, rule: _PassageMatchRule
) -> DataFrame:
    """Select rare seeds so that every passage with an uncovered seed contains one, along with their context seeds."""

    def select_unresolved(
        segments: pa.RecordBatch,
        hashes: np.ndarray,
        is_uncovered: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        return np.repeat(arrays.sums(is_uncovered, bounds) > 0, np.diff(bounds))

    def select_rarest(
        segments: pa.RecordBatch,
        hashes: np.ndarray,
        is_uncovered: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        roles = is_uncovered * _JOINED
        encoded = arrays.pack_texts(segments["words"])
        starts, _ = arrays.window_starts(
            encoded.bounds // _WORD_DTYPE.itemsize, rule.seed_words
        )
        is_run = _word_run_mask(encoded.data.view(_WORD_DTYPE), starts, rule)
        for seed_counts, (start, end) in zip(
            segments["crowds"], pairwise(bounds.tolist())
        ):
            if seed_counts.is_valid:
                frequent_hashes, counts = (
                    field.to_numpy() for field in seed_counts.values.flatten()
                )
                idx = np.searchsorted(frequent_hashes, hashes[start:end]) % len(
                    frequent_hashes
                )
                # Treat word runs as rare, since they only match sources that share a signature.
                doc_freqs = np.where(
                    (frequent_hashes[idx] == hashes[start:end]) & ~is_run[start:end],
                    counts[idx],
                    1,
                )
                roles[start:end] = _assign_seed_roles(
                    doc_freqs,
                    _select_rarest_seeds(doc_freqs, is_uncovered[start:end], rule),
                    rule,
                )
        return roles

    frequent_seeds = firsts.filter(F.col("holders") > _LOW_DOC_FREQUENCY).select(
        "hash", "holders"
    )
    target_seeds = _extract_distinct_seeds(targets, rule, select_unresolved).join(
        frequent_seeds.hint("shuffle_hash"), "hash"
    )
    frequencies = target_seeds.groupBy(_SEGMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("hash", "holders"))).alias("crowds")
    )
    return _extract_distinct_seeds(
        targets.join(frequencies.hint("shuffle_hash"), _SEGMENT_KEYS, "left"),
        rule,
        select_rarest,
    )


def _select_rarest_seeds(
    doc_freqs: np.ndarray, is_uncovered: np.ndarray, rule: _PassageMatchRule
) -> np.ndarray:
    """Select a segment's seeds, rarest first, until the rest form no dense range around an uncovered seed."""
    selected = is_uncovered & (doc_freqs <= _LOW_DOC_FREQUENCY)
    changed = True
    while changed and (pending := is_uncovered & ~selected).any():
        changed = False
        for start, end in _find_dense_ranges(
            np.flatnonzero(~selected), rule.min_words, rule
        ):
            remaining = start + np.flatnonzero(
                ~selected[start : end - rule.seed_words + 1]
            )
            uncovered = remaining[pending[remaining]]
            covered = remaining[~pending[remaining]]
            if len(uncovered):
                rarest = uncovered[
                    doc_freqs[uncovered] <= 1.5 * doc_freqs[uncovered].min()
                ]
                selected[
                    (
                        covered
                        if 0 < doc_freqs[covered].sum() < doc_freqs[rarest].sum()
                        else rarest
                    )
                ] = changed = True
    return selected


def _assign_seed_roles(
    doc_freqs: np.ndarray, selected: np.ndarray, rule: _PassageMatchRule
) -> np.ndarray:
    """Assign a segment's seed roles. Context seeds can form a passage with a `_CROWDED` seed and no `_JOINED` one."""
    roles = np.where(doc_freqs > _HIGH_DOC_FREQUENCY, _CROWDED, _JOINED) * selected
    if _CROWDED in roles:
        for start, end in _find_dense_ranges(
            np.flatnonzero(roles != _JOINED), rule.min_words, rule
        ):
            span_roles = roles[start : end - rule.seed_words + 1]
            if _CROWDED in span_roles:
                span_roles[span_roles == 0] = _COMPANY
    return roles


def _extract_distinct_seeds(
    segments: DataFrame, rule: _PassageMatchRule, selector: _SeedSelector | None = None
) -> DataFrame:
    """Return one row per segment, seed and `role`, with its `first` and `last` position and the segment's `size`.

    If given, `selector` filters the seeds. `is_run` marks a seed made of one repeated word. `before` is the preceding
    seed's hash, set only if it has the same role, is not a run, and its first and last positions are one word earlier.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, encoded in arrays.iter_chunks(batch["words"]):
                words = encoded.data.view(_WORD_DTYPE)
                bounds = encoded.bounds // _WORD_DTYPE.itemsize
                starts, seed_bounds = arrays.window_starts(bounds, rule.seed_words)
                hashes = arrays.hash_windows(words, rule.seed_words).view(np.int64)
                roles = np.full(len(starts), _JOINED, np.int8)
                if selector:
                    is_uncovered = _uncovered_seed_mask(
                        _covered_word_mask(batch[rows], bounds), rule
                    )[starts]
                    roles[:] = selector(
                        batch[rows], hashes[starts], is_uncovered, seed_bounds
                    )
                    starts, roles = starts[roles > 0], roles[roles > 0]
                segment_idx, hashes = (
                    np.searchsorted(bounds, starts, "right") - 1,
                    hashes[starts],
                )
                order = np.argsort(dedup_keys := hashes + roles, kind="stable")
                positions, runs = (starts - bounds[segment_idx])[
                    order
                ], arrays.run_bounds(dedup_keys[order], segment_idx[order])
                segment_idx, hashes, roles = (
                    column[order[runs[:-1]]] for column in (segment_idx, hashes, roles)
                )
                first = positions[runs[:-1]]
                last = positions[runs[1:] - 1]
                seed_cols = {
                    "size": np.diff(bounds)[segment_idx],
                    "first": first,
                    "last": last,
                    "hash": hashes,
                }
                key_cols = {
                    name: batch[name][rows].take(segment_idx) for name in _SEGMENT_KEYS
                }
                starts = bounds[segment_idx] + first
                seed_at = np.full(len(words), -1)
                seed_at[starts] = np.arange(len(starts))
                is_run = _word_run_mask(words, starts, rule)
                previous = seed_at[starts - 1]
                is_continuation = (
                    (first > 0)
                    & (previous >= 0)
                    & (last[previous] + 1 == last)
                    & (roles[previous] == roles)
                )
                prev_hashes = pa.array(
                    hashes[previous], mask=~is_continuation | is_run[previous]
                )
                yield pa.record_batch(
                    {
                        **key_cols,
                        **seed_cols,
                        "is_run": is_run,
                        "role": roles,
                        "before": prev_hashes,
                    }
                )

    columns = (
        "key BIGINT, base BIGINT, size BIGINT, first BIGINT, last BIGINT, hash BIGINT"
    )
    return segments.mapInArrow(
        extract_seeds, f"{columns}, is_run BOOLEAN, role TINYINT, before BIGINT"
    )


def _covered_word_mask(segments: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the concatenated segment words covered by `known` passages. Source segments have none."""
    covered = np.zeros(bounds[-1], bool)
    if "known" in segments.column_names:
        segment_idx = segments["known"].value_parent_indices().to_numpy()
        known = segments["known"].flatten()
        starts = known.field("start").to_numpy()
        ends = known.field("end").to_numpy()
        covered[
            arrays.ranges(
                bounds[segment_idx] + starts - segments["base"].to_numpy()[segment_idx],
                ends - starts,
            )
        ] = True
    return covered


def _uncovered_seed_mask(covered: np.ndarray, rule: _PassageMatchRule) -> np.ndarray:
    """Return a mask of the seeds with at least one uncovered word."""
    prefix_sums = arrays.counts_to_bounds(covered)
    return (
        prefix_sums[rule.seed_words :] - prefix_sums[: -rule.seed_words]
        < rule.seed_words
    )


def _align_passages(
    rule: _PassageMatchRule, recount: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for rows, encoded in arrays.iter_chunks(batch["words"]):
            words = encoded.data.view(_WORD_DTYPE)
            bounds = encoded.bounds // _WORD_DTYPE.itemsize
            keys, bases = (batch[name][rows].to_pylist() for name in _SEGMENT_KEYS)
            covered = _covered_word_mask(batch[rows], bounds)
            source_lists = batch["partners"][rows]
            target_idx = source_lists.value_parent_indices().to_numpy()
            sources = source_lists.flatten()
            for prefilter in (_has_enough_words, _may_be_dense):
                selected = np.zeros(len(target_idx), bool)
                for chunk_rows, parts in arrays.iter_chunks(
                    sources.field("part"), 4 * arrays.CHUNK_BYTES
                ):
                    selected[chunk_rows] = prefilter(
                        encoded, parts, target_idx[chunk_rows], rule
                    )
                target_idx = target_idx[selected]
                sources = sources.filter(selected)
            selected, ranges = _find_uncovered_ranges(
                encoded, covered, sources.field("part"), target_idx, rule
            )
            fields = zip(sources.type.names, sources.take(selected).flatten())
            target_idx = target_idx[selected]
            sources = pa.record_batch({**dict(fields), "ranges": ranges}).to_pylist()
            for start, end in pairwise(arrays.run_bounds(target_idx).tolist()):
                row, candidates = target_idx[start], sources[start:end]
                segment = slice(bounds[row], bounds[row + 1])
                if recount:
                    candidates = _with_uncovered_matches(
                        words[segment], covered[segment], candidates, rule
                    )
                passages = _align_stretch(
                    words[segment],
                    bytearray(covered[segment]),
                    bases[row],
                    candidates,
                    rule,
                )
                records += [(keys[row], bases[row], *passage) for passage in passages]
        yield pa.record_batch(
            list(np.array(records, np.int64).reshape(-1, len(_PASSAGE_COLUMNS)).T),
            _PASSAGE_COLUMNS,
        )


def _has_enough_words(
    documents: arrays.Texts,
    parts: arrays.Texts,
    owner: np.ndarray,
    rule: _PassageMatchRule,
) -> np.ndarray:
    """Check whether each source slice has a range with enough words from its target (`owner`) and few enough others.

    Each word missing from the target counts as an edit. A run of one word is looked up once, regardless of its length.
    """

    def encode_runs(
        encoded: arrays.Texts, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = encoded.data.view(_WORD_DTYPE)
        bounds = encoded.bounds // _WORD_DTYPE.itemsize
        is_edge = np.append(arrays.changes(words), True)
        is_edge[bounds] = True
        edges = np.flatnonzero(is_edge)
        bounds = np.searchsorted(edges, bounds)
        return (
            (words[edges[:-1]] + np.repeat(doc_idx, np.diff(bounds)))
            & (len(bitmap) - 1),
            np.diff(edges),
            bounds,
        )

    bitmap = np.zeros(4 << len(documents.data).bit_length(), bool)
    bitmap[encode_runs(documents, np.arange(len(documents.bounds) - 1))[0]] = True
    slots, lengths, bounds = encode_runs(parts, owner)
    shared = np.flatnonzero(bitmap[slots])
    ends, lengths, bounds = (
        np.cumsum(lengths)[shared],
        lengths[shared],
        np.searchsorted(shared, bounds),
    )
    cum_shared = np.cumsum(lengths)
    part_idx = arrays.group_indices(bounds)
    # Each slice starts below all scores of the previous one, so the running minimum resets at slice boundaries.
    scores = (
        cum_shared
        - (ends - cum_shared) * (rule.words_per_edit - 1)
        - np.append(0, cum_shared)[bounds[:-1]][part_idx]
    )
    running_min = np.minimum.accumulate(scores - lengths)
    latest_start = (
        np.searchsorted(
            cum_shared - lengths, cum_shared - rule.min_source_words, "right"
        )
        - 1
    )
    return (
        arrays.sums(
            (latest_start >= bounds[part_idx]) & (scores >= running_min[latest_start]),
            bounds,
        )
        > 0
    )


def _may_be_dense(
    documents: arrays.Texts,
    parts: arrays.Texts,
    owner: np.ndarray,
    rule: _PassageMatchRule,
) -> np.ndarray:
    """Check whether the seeds each slice shares with its target (`owner`) may be dense enough for a source."""

    def hash_salted_seeds(encoded: arrays.Texts, doc_idx: np.ndarray) -> np.ndarray:
        salt = np.repeat(
            doc_idx.astype(np.uint64), np.diff(encoded.bounds) // _WORD_DTYPE.itemsize
        )
        return (
            arrays.hash_windows(encoded.data.view(_WORD_DTYPE), rule.seed_words) + salt
        )

    target_seeds = pa.array(
        hash_salted_seeds(documents, np.arange(len(documents.bounds) - 1))
    )
    positions = np.flatnonzero(pc.is_in(hash_salted_seeds(parts, owner), target_seeds))
    packed = (
        arrays.group_indices(
            np.searchsorted(positions, parts.bounds // _WORD_DTYPE.itemsize)
        )
        << 32
        | positions
    )
    return (
        np.bincount(
            _find_dense_candidates(packed, rule.min_source_words, rule),
            minlength=len(owner),
        )
        > 0
    )


def _find_uncovered_ranges(
    documents: arrays.Texts,
    covered: np.ndarray,
    parts: pa.Array,
    owner: np.ndarray,
    rule: _PassageMatchRule,
) -> tuple[np.ndarray, pa.Array]:
    """Find the source slices that may yield a passage with an uncovered word, and its possible ranges in the target.

    Only targets with repeated-word runs are checked, since they match on so many diagonals that alignment is expensive.
    """
    words = documents.data.view(_WORD_DTYPE)
    bounds = documents.bounds // _WORD_DTYPE.itemsize
    lengths = np.diff(arrays.run_bounds(words))
    has_runs = arrays.sums(np.repeat(lengths > rule.seed_words, lengths), bounds) > 0
    unchecked = np.flatnonzero(~has_runs[owner])
    to_check = np.flatnonzero(has_runs[owner])
    spans = [
        np.stack(
            [unchecked, np.zeros_like(unchecked), np.diff(bounds)[owner[unchecked]]]
        )
    ]
    targets = arrays.binary_array(documents)
    cum_uncovered = arrays.counts_to_bounds(~covered)
    sizes = np.diff(documents.bounds)[owner] + pc.binary_length(parts).to_numpy()
    for first, end in pairwise(
        arrays.run_bounds(np.cumsum(sizes[to_check]) // arrays.CHUNK_BYTES).tolist()
    ):
        rows = to_check[first:end]
        target, source = (
            _Runs.of(column, rule)
            for column in (targets.take(owner[rows]), parts.take(rows))
        )
        pair, starts, ends = _find_candidate_ranges(target, source, rule)
        starts = starts - target.bounds[pair]
        ends = ends - target.bounds[pair]
        offsets = bounds[owner[rows[pair]]]
        spans.append(
            np.stack([rows[pair], starts, ends])[
                :, cum_uncovered[starts + offsets] < cum_uncovered[ends + offsets]
            ]
        )
    part_idx, starts, ends = arrays.merge_spans(*np.hstack(spans))
    ranges = pa.FixedSizeListArray.from_arrays(
        np.column_stack([starts, ends]).ravel(), 2
    )
    return part_idx[arrays.changes(part_idx)], arrays.list_array(
        ranges, arrays.run_bounds(part_idx)
    )


def _find_candidate_ranges(
    target: _Runs, source: _Runs, rule: _PassageMatchRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return target ranges as (pair indices, starts, ends), such that every passage is contained in one of them.

    Two runs of the same seed form a block that represents all its diagonals. A passage starts and ends in a block, with
    an edit for each word in between that the other side lacks. Within one block, it stays on a single diagonal.
    """
    order = np.argsort(source.seeds)
    lows, highs = (
        np.searchsorted(source.seeds[order], target.seeds, side)
        for side in ("left", "right")
    )
    pair, max_tries = target.words[target.starts] >> 32, _TRIES_PER_WORD * np.diff(
        target.bounds + source.bounds
    )
    exceeds_limit = np.bincount(pair, highs - lows, len(max_tries)) > max_tries
    counts = np.where(exceeds_limit[pair], 0, highs - lows)
    target_runs = np.repeat(np.arange(len(pair)), counts)
    source_runs = order[arrays.ranges(lows, counts)]
    pair = pair[target_runs]
    starts = np.stack([target.starts[target_runs], source.starts[source_runs]])
    ends = np.stack([target.ends[target_runs], source.ends[source_runs]])

    def find_boundary_blocks(adjacent: np.ndarray) -> np.ndarray:
        """Return the blocks where a match may stop short of the words at the `adjacent` positions."""
        target_word = target.words[adjacent[0]]
        source_word = source.words[adjacent[1]]
        is_wide = (ends - starts > rule.seed_words).any(axis=0)
        return np.flatnonzero(
            is_wide | (target_word != source_word) | (target_word >> 32 != pair)
        )

    firsts = find_boundary_blocks(starts - 1)
    lasts = find_boundary_blocks(ends)
    counts = np.bincount(pair[lasts], minlength=len(max_tries))
    exceeds_limit |= (
        counts * np.bincount(pair[firsts], minlength=len(max_tries)) > max_tries
    )
    firsts = firsts[~exceeds_limit[pair[firsts]]]
    lows = arrays.counts_to_bounds(counts)[pair[firsts]]
    counts = counts[pair[firsts]]
    first = np.repeat(firsts, counts)
    last = lasts[arrays.ranges(lows, counts)]

    start, end = starts[:, first], ends[:, last]
    shared = np.stack(
        [
            target.shared(source, start[0], end[0]),
            source.shared(target, start[1], end[1]),
        ]
    )
    max_matched = shared.min(axis=0)
    min_edits = (end - start - shared).max(axis=0)
    min_length = (starts[:, last] - ends[:, first]).max(axis=0) + 2 * rule.seed_words
    is_feasible = (
        np.maximum(min_edits, min_length - max_matched) * (rule.words_per_edit - 1)
        <= max_matched
    )
    is_feasible &= end[0] - start[0] >= rule.min_words
    is_feasible &= max_matched >= np.where(
        first == last, rule.min_words, rule.min_source_words
    )
    unpruned = np.flatnonzero(exceeds_limit)
    ranges = (pair[first[is_feasible]], start[0, is_feasible], end[0, is_feasible])
    return tuple(
        map(
            np.append,
            ranges,
            (unpruned, target.bounds[unpruned], target.bounds[unpruned + 1]),
        )
    )


def _with_uncovered_matches(
    words: np.ndarray,
    covered: np.ndarray,
    partners: list[dict],
    rule: _PassageMatchRule,
) -> list[dict]:
    """Keep candidates that contain uncovered seeds and set `matches` to their count, including seeds not joined on."""
    uncovered_seeds = set(
        _hash_seeds(words, rule)[_uncovered_seed_mask(covered, rule)].tolist()
    )
    counts = []
    for _, parts in arrays.iter_chunks(
        pa.array([candidate["part"] for candidate in partners], pa.large_binary())
    ):
        seeds = _hash_seeds(parts.data.view(_WORD_DTYPE), rule).tolist()
        for start, end in pairwise((parts.bounds // _WORD_DTYPE.itemsize).tolist()):
            counts.append(
                len(
                    uncovered_seeds.intersection(
                        seeds[start : end - rule.seed_words + 1]
                    )
                )
            )
    return [
        candidate | {"matches": count}
        for candidate, count in zip(partners, counts)
        if count
    ]


def _align_stretch(
    words: np.ndarray,
    covered: bytearray,
    base: int,
    partners: list[dict],
    rule: _PassageMatchRule,
) -> Iterator[tuple]:
    """Yield the source and passage for each alignment that covers new words in a segment.

    Sources with the most matches are tried first, starting with their mostly uncovered chains. Chains inside known
    passages are skipped, since an extension would have to end in a seed outside them, which has its own chain.
    A source is also skipped once its candidate `ranges` are fully covered.
    """
    target = words.tolist()
    seeds = _hash_seeds(words, rule)
    distinct, seed_ids = np.unique(seeds, return_inverse=True)
    for candidate in sorted(
        partners, key=lambda x: (-x["matches"], x["source"], x["offset"])
    ):
        ranges = [
            span
            for span in candidate.get("ranges", [(0, len(target))])
            if covered.find(0, *span) >= 0
        ]
        if not ranges:
            continue
        source_words = np.frombuffer(candidate["part"], _WORD_DTYPE)
        offset = candidate["offset"]
        source_seeds = _hash_seeds(source_words, rule)
        source_seed_ids = np.searchsorted(distinct, source_seeds) % len(distinct)
        is_shared = distinct[source_seed_ids] == source_seeds
        in_source = np.zeros(len(distinct), bool)
        in_source[source_seed_ids[is_shared]] = True
        spans = _find_dense_ranges(
            np.flatnonzero(in_source[seed_ids]), rule.min_words, rule
        )
        spans = [span for span in spans if covered.find(0, *span) >= 0]
        if not spans or not _find_dense_ranges(
            np.flatnonzero(is_shared), rule.min_source_words, rule
        ):
            continue
        source, source_seed_ids = source_words.tolist(), np.where(
            is_shared, source_seed_ids, len(distinct)
        )
        matches = [
            match
            for span in spans
            for match in _find_maximal_matches(seed_ids, source_seed_ids, *span, rule)
        ]
        aligned = set()
        chains = _find_uncovered_chains(matches, covered, ranges, rule)
        for min_uncovered_ratio, (chain_idx, (first, last, chain)) in product(
            (0.5, 0), enumerate(chains)
        ):
            if chain_idx in aligned or covered.count(
                0, first, last + 1
            ) <= min_uncovered_ratio * (last - first):
                continue
            aligned.add(chain_idx)
            for start, end, source_start, source_end, edits in align_chain(
                target, source, _get_chain_anchors(chain, rule), *rule
            ):
                if covered.find(0, start, end) >= 0:
                    covered[start:end] = b"\1" * (end - start)
                    yield candidate[
                        "source"
                    ], base + start, base + end, offset + source_start, offset + source_end, edits


def _find_uncovered_chains(
    matches: list[SeedMatch], covered: bytearray, ranges: list, rule: _PassageMatchRule
) -> Iterator[tuple[int, int, list[SeedMatch]]]:
    """Yield (first position, last position, chain) for each chain that has an uncovered word and overlaps `ranges`."""
    in_range = bytearray(len(covered))
    seed_len = rule.seed_words
    for start, end in ranges:
        in_range[start:end] = b"\1" * (end - start)
    for chain in build_chains(matches, rule.min_words):
        first = chain[0].target
        end = chain[-1].target + chain[-1].reach + seed_len
        if covered.find(0, first, end) >= 0 and in_range.find(1, first, end) >= 0:
            yield first, end - 1, chain


def _hash_seeds(words: np.ndarray, rule: _PassageMatchRule) -> np.ndarray:
    return arrays.hash_windows(words, rule.seed_words)[
        : len(words) - rule.seed_words + 1
    ]


def _find_maximal_matches(
    target: np.ndarray,
    source: np.ndarray,
    start: int,
    end: int,
    rule: _PassageMatchRule,
) -> Iterator[SeedMatch]:
    """Find the maximal runs of seed IDs shared by the source and the target's words from `start` to `end`.

    When many seeds are equal, as in periodic text, only the run endpoints are paired.
    """

    def find_run_starts(
        left: np.ndarray, other: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching seeds whose preceding seeds differ."""
        left_keys = left << 32 | np.append(0, left[:-1] + 2)
        other_keys = other << 32 | np.append(1, other[:-1] + 2)
        order = np.argsort(other_keys)
        lows = np.searchsorted(
            other_keys[order], np.concatenate([left << 32, left_keys + 1])
        )
        counts = (
            np.searchsorted(
                other_keys[order], np.concatenate([left_keys, (left + 1) << 32])
            )
            - lows
        )
        return (
            np.repeat(np.arange(len(lows)) % len(left), counts),
            order[arrays.ranges(lows, counts)],
        )

    window = target[start : end - rule.seed_words + 1]
    order = source.argsort()
    lows, highs = source[order].searchsorted([window, window + 1])
    if (counts := highs - lows).sum() <= _TRIES_PER_WORD * len(window):
        target_pos = np.arange(len(window)).repeat(counts)
        cells = np.sort(
            order[arrays.ranges(lows, counts)] - target_pos << 32 | target_pos
        )
        runs = arrays.run_bounds(cells - np.arange(len(cells)))
        target_pos = cells[runs[:-1]] & 0xFFFFFFFF
        reach = runs[1:] - runs[:-1] - 1
        source_pos = target_pos + (cells[runs[:-1]] >> 32)
    else:
        target_pos, source_pos = find_run_starts(window, source)
        target_rev, source_rev = find_run_starts(window[::-1], source[::-1])
        firsts = np.lexsort([target_pos, source_pos - target_pos])
        lasts = np.lexsort([-target_rev, target_rev - source_rev])
        target_pos, source_pos, reach = (
            target_pos[firsts],
            source_pos[firsts],
            len(window) - 1 - target_rev[lasts] - target_pos[firsts],
        )
    columns = (start + target_pos, source_pos, reach, reach + rule.seed_words)
    return map(SeedMatch, *(column.tolist() for column in columns))


def _get_chain_anchors(
    chain: list[SeedMatch], rule: _PassageMatchRule
) -> list[tuple[int, int]]:
    """Return the (target, source) positions of each match's first and last seed, and of the chain's last word."""
    anchors = [(match, step) for match in chain for step in sorted({0, match.reach})]
    anchors.append((chain[-1], chain[-1].reach + rule.seed_words - 1))
    return [(match.target + step, match.source + step) for match, step in anchors]


def _remove_passages(text: Column, passages: Column) -> Column:
    """Remove the passages from each text, along with their trailing whitespace."""

    def remove_from_chunk(
        texts: arrays.Texts, passage_lists: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = arrays.find_words(texts)
        spans = passage_lists.flatten()
        doc_idx, starts, ends = arrays.merge_spans(
            passage_lists.value_parent_indices().to_numpy(),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )
        byte_offsets = np.append(words.starts, len(texts.data))
        first_word = words.bounds[doc_idx]
        base = texts.bounds[doc_idx]
        byte_ends = np.minimum(
            byte_offsets[first_word + ends], texts.bounds[doc_idx + 1]
        )
        cleaned = arrays.remove_spans(
            texts, doc_idx, byte_offsets[first_word + starts] - base, byte_ends - base
        )
        removed_counts = np.bincount(doc_idx, ends - starts, len(passage_lists)).astype(
            np.int64
        )
        return (
            arrays.binary_array(cleaned).cast(pa.string()),
            np.diff(words.bounds),
            removed_counts,
        )

    @F.arrow_udf("text STRING, n_words BIGINT, n_removed_words BIGINT")
    def remove_from_batch(column: pa.Array, passage_lists: pa.Array) -> pa.Array:
        chunks = (
            remove_from_chunk(texts, passage_lists[rows])
            for rows, texts in arrays.iter_chunks(column)
        )
        names = ["text", "n_words", "n_removed_words"]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(chunk, names) for chunk in chunks]
        )

    result = remove_from_batch(text, passages)
    return result.withField("text", F.when(text.isNotNull(), result["text"]))
