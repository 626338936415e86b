"""Word shingle sets and exact candidate filtering for the similarity join.

Unrelated texts are all at Jaccard distance 1, so pivots cannot separate them. The initial join regions therefore come
from prefix filtering (Chaudhuri et al., ICDE 2006): under any fixed global shingle order, the prefixes of two similar
sets overlap. The first document containing a shingle is the pivot for all documents that have it in their prefix.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import stage
from buzzloom.llm.grouping import find_repeated_features
from buzzloom.operators.joins import look_up

# A shingle above this document frequency is hot: it forms a region only after a search for rarer shingles.
CROWD = 64
# Extra fraction of shingles counted beyond what the prefixes require, so that frequent ones can be skipped.
_SPARE_SHARE = 0.06


class ShingleSimilarity(NamedTuple):
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of `percent` or more."""

    words: int = 5
    percent: int = 80

    def sets(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text bounds.

        ASCII letters are lowercased. A text shorter than one shingle yields one, and a text with no words yields none.
        """
        texts = arrays.to_lowercase(texts)
        words = arrays.find_words(texts)
        sizes = np.diff(words.bounds)
        padded_bounds = arrays.counts_to_bounds(
            np.where(sizes > 0, np.maximum(sizes, self.words), 0)
        )
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[arrays.ranges(padded_bounds[:-1], sizes)] = arrays.hash_slices(
            texts.data, words.starts, words.ends
        )
        starts, bounds = arrays.window_starts(padded_bounds, self.words)
        shingles = arrays.hash_windows(padded, self.words)[starts]
        is_distinct = arrays.sort_groups(shingles, bounds)
        return shingles[is_distinct], arrays.counts_to_bounds(
            arrays.sums(is_distinct, bounds)
        )

    def set_size(self, text: Column | str) -> Column:
        @F.arrow_udf("long")
        def count_shingles(column: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        np.diff(self.sets(texts)[1])
                        for _, texts in arrays.iter_chunks(column)
                    ]
                )
            )

        return count_shingles(text)


def assign_initial_regions(
    texts: DataFrame, copies: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return `key`, `text` and `regions` for near-duplicate candidates, excluding the exact duplicates in `copies`.

    Any two similar texts share a region. Counting every shingle would shuffle several times the corpus size, so the
    global order starts with a fixed fraction of the hashes, rarest first. Texts that still have a hot shingle in their
    prefix are then filtered against each other in a second pass that counts all their shingles.
    """
    share = min(1.0, 1 - similarity.percent / 100 + _SPARE_SHARE)
    shared = find_repeated_features(
        texts, partial(_extract_prefix_candidates, similarity, share), "spare INT"
    )
    assignments = _filter_to_prefix(
        stage(shared.join(copies, "key", "left_anti"))
    ).groupBy("key")
    assignments = assignments.agg(
        F.collect_set(F.when(F.col("holders") <= CROWD, F.col("pivot"))).alias(
            "regions"
        ),
        (F.max("holders") > CROWD).alias("crowded"),
    )
    candidates = stage(texts.join(assignments, "key"))

    shared = find_repeated_features(
        candidates.filter("crowded"),
        partial(_extract_prefix_candidates, similarity, 1.0),
        "spare INT",
    )
    extra_regions = (
        _filter_to_prefix(shared)
        .groupBy("key")
        .agg(F.collect_set("pivot").alias("more"))
    )
    regions = F.expr("array_union(regions, coalesce(more, array())) AS regions")
    return candidates.join(extra_regions, "key", "left").select("key", "text", regions)


def _extract_prefix_candidates(
    similarity: ShingleSimilarity, share: float, texts: arrays.Texts
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Select each set's hashes in the lowest `share` of the range, at least a full prefix; `spare` is the surplus."""
    shingles, bounds = similarity.sets(texts)
    sizes = np.diff(bounds)
    prefix_len = np.minimum(sizes * (100 - similarity.percent) // 100 + 1, sizes)
    counts = np.maximum(
        arrays.sums(shingles <= np.uint64(int(share * 2**64) - 1), bounds), prefix_len
    )
    text_idx = arrays.group_indices(arrays.counts_to_bounds(counts))
    return (
        text_idx,
        shingles[arrays.ranges(bounds[:-1], counts)],
        {"spare": (counts - prefix_len).astype(np.int32)[text_idx]},
    )


def _filter_to_prefix(shingles: DataFrame) -> DataFrame:
    """Add document frequency (`holders`) and `pivot` to shared shingles, then drop each set's `spare` most frequent."""
    frequencies = shingles.groupBy("hash").agg(
        F.count("*").alias("holders"), F.min("key").alias("pivot")
    )
    with_frequency = look_up(
        shingles, frequencies.filter("holders > 1"), ["hash"], "inner"
    )
    frequency_window = Window.partitionBy("key").orderBy(
        F.desc("holders"), F.desc("hash")
    )
    return with_frequency.withColumn(
        "rank", F.row_number().over(frequency_window)
    ).filter("rank > spare")
