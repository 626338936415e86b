from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buzzloom.llm import arrays, fingerprints
from buzzloom.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, edge_case_rows, generate_text, with_typos


def compute_similarities(spark, pairs, n_slots=512):
    pairs_df = spark.createDataFrame(pairs, "one STRING, other STRING").coalesce(1)
    signatures_df = pairs_df.select(
        *(order_minhash(F.col(name), n_slots).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in signatures_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.integers(1, 3))
def test_signature_matches_reference_order_minhash(text, kmers_per_slot):
    multipliers = np.array([0x9E3779B1, 0x85EBCA6B, 1], np.uint32)
    kmers, _ = fingerprints._hash_kmers(arrays.pack_texts(pa.array([text])), 3)
    kmer_counts = Counter()
    occurrence_hashes = []
    expected = ""
    for i in range(len(kmers)):
        occurrence_hashes.append(
            int(
                arrays.splitmix64(
                    kmers[i : i + 1] + np.uint64(kmer_counts[text[i : i + 3]])
                )[0]
            )
        )
        kmer_counts[text[i : i + 3]] += 1
    for multiplier in multipliers.tolist():
        slot_hash = np.array([multiplier], np.uint64)
        for i in sorted(
            sorted(
                range(len(kmers)),
                key=lambda i: occurrence_hashes[i] * multiplier % 2**32,
            )[:kmers_per_slot]
        ):
            slot_hash = arrays.splitmix64(slot_hash + kmers[i])
        expected += f"{int(slot_hash[0]) % 2**32:08x}"
    assert (
        fingerprints._compute_signature(kmers, multipliers, kmers_per_slot) == expected
    )


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(0, 400)
    candidates = [
        *(with_typos(text, n_edits, 1) for n_edits in (0, 5, 40, 200)),
        generate_text(1, 400),
    ]
    similarities = compute_similarities(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.9 and similarities[-1] < 0.02


def test_similarity_is_sensitive_to_order_repetition_and_long_text_suffix(spark):
    left = generate_text(1, 200)
    right = generate_text(2, 200)
    prefix = generate_text(3, 40_000)
    swapped, doubled, different_suffix = compute_similarities(
        spark,
        [
            (left + right, right + left),
            (left, left + left),
            (prefix + generate_text(4, 9000), prefix + generate_text(5, 9000)),
        ],
    )
    assert (
        0.4 < swapped < 0.6 and 0.15 < doubled < 0.35 and 0.3 < different_suffix < 0.8
    )


def test_handles_edge_case_rows(apply):
    result_rows = apply(
        fingerprint_documents, edge_case_rows(), replaced=["fingerprint"]
    )
    pairs = {(row["text"] or "", row["fingerprint"]) for row in result_rows}
    assert len(pairs) == len(dict(pairs))
    distinct_texts = set(EDGE_CASE_TEXTS) - {None}
    assert len({dict(pairs)[text] for text in distinct_texts}) == len(distinct_texts)
    assert {len(fingerprint) for _, fingerprint in pairs} == {64 * 8}


def test_handles_empty_input(apply):
    apply(fingerprint_documents, [])
