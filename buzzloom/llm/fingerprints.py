"""Order MinHash fingerprints (Marçais et al., Bioinformatics 2019), a locality-sensitive hash for edit distance.

Standard MinHash only considers the set of k-mers in a text. Order MinHash numbers repeated k-mers to capture their
frequency, and each signature slot hashes its lowest-ranked k-mers in text order to capture reordered
passages. Fingerprinting runs in a single pass without a shuffle.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays

_HEX_DIGITS_PER_SLOT = 8
# Maximum number of hash values held in memory at once, unless a single text has more k-mers.
_BLOCK_VALUES = 1 << 17


def fingerprint_documents(
    docs: DataFrame, slots: int = 64, kmer_bytes: int = 8, picks: int = 2
) -> DataFrame:
    """Add a `fingerprint` column (see `order_minhash`). Identical texts, including duplicate rows, share a value."""
    return docs.withColumn(
        "fingerprint", order_minhash("text", slots, kmer_bytes, picks)
    )


def order_minhash(
    text: Column | str, slots: int = 64, kmer_bytes: int = 8, picks: int = 2
) -> Column:
    """Compute the Order MinHash signature of a text, encoded as eight hexadecimal digits per slot.

    Each slot applies its own random permutation to the occurrence-numbered UTF-8 byte k-mers and hashes the `picks`
    smallest. A text shorter than `kmer_bytes` is treated as a single k-mer, and null as an empty string.
    """
    if min(slots, kmer_bytes, picks) < 1:
        raise ValueError("slots, kmer_bytes and picks must be positive")
    multipliers = arrays.splitmix64(np.arange(1, slots + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)

    @F.arrow_udf("string")
    def signature_udf(batch: pa.Array) -> pa.Array:
        signatures = []
        for _, texts in arrays.iter_chunks(batch):
            kmers, bounds = _hash_kmers(texts, kmer_bytes)
            signatures += [
                _compute_signature(kmers[start:end], multipliers, picks)
                for start, end in pairwise(bounds.tolist())
            ]
        return pa.array(signatures, pa.string())

    return signature_udf(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints: 1 for identical texts, near 0 for unrelated ones."""
    slots = (
        F.regexp_extract_all(fingerprint, F.lit("." * _HEX_DIGITS_PER_SLOT), 0)
        for fingerprint in (left, right)
    )
    matching_slots = F.filter(
        F.zip_with(*slots, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.size(matching_slots) * _HEX_DIGITS_PER_SLOT / F.length(left)


def _hash_kmers(texts: arrays.Texts, kmer_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-mer hashes in text order, and the offsets delimiting each text's hashes."""
    sizes = np.diff(texts.bounds)
    counts = np.maximum(sizes - kmer_bytes + 1, 1)
    starts = arrays.ranges(texts.bounds[:-1], counts)
    ends = starts + np.repeat(np.minimum(sizes, kmer_bytes), counts)
    return arrays.hash_slices(texts.data, starts, ends), arrays.counts_to_bounds(counts)


def _compute_signature(kmers: np.ndarray, multipliers: np.ndarray, picks: int) -> str:
    # A single sort by (k-mer, position) groups the occurrences of each k-mer in text order.
    indices = np.arange(len(kmers), dtype=np.uint64)
    position_mask = np.uint64((1 << len(kmers).bit_length()) - 1)
    entries = np.sort((kmers & ~position_mask) | indices)
    positions = (entries & position_mask).view(np.int64)
    occurrences = indices - np.maximum.accumulate(
        indices * arrays.changes(entries & ~position_mask)
    )
    occurrence_hashes = arrays.splitmix64(kmers[positions] + occurrences).astype(
        np.uint32
    )

    block_size = max(1, _BLOCK_VALUES // len(kmers))
    bottom_k = [
        _bottom_k_indices(occurrence_hashes, multipliers[i : i + block_size], picks)
        for i in range(0, len(multipliers), block_size)
    ]
    signature = multipliers.astype(np.uint64)
    for selected in np.sort(positions[np.concatenate(bottom_k, axis=1)], axis=0):
        signature = arrays.splitmix64(signature + kmers[selected])
    return signature.astype(">u4").tobytes().hex()


def _bottom_k_indices(
    values: np.ndarray, multipliers: np.ndarray, picks: int
) -> np.ndarray:
    """Return the indices of the `picks` smallest values (rows) under each odd multiplier's permutation (columns)."""
    ranks = multipliers[:, None] * values
    bottom_k = np.empty((min(picks, len(values)), len(multipliers)), np.int64)
    for min_indices in bottom_k:
        ranks.argmin(axis=1, out=min_indices)
        ranks[np.arange(len(multipliers)), min_indices] = 0xFFFFFFFF
    return bottom_k
