from hashlib import sha256
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzloom.llm import suffix_dedup
from buzzloom.llm.queries import suffix_array_dedup
from buzzloom.llm.suffix_array import longest_previous_factors
from buzzloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import edge_case_rows, in_corpus_order, generate_text, with_typos


def brute_force_dedup(rows, width=100):
    """Return each document's removed spans and kept bytes by tracking every byte window seen so far."""
    seen, results = set(), {}
    for doc_id, text in in_corpus_order(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed[start : start + width] = True
            seen.add(window)
        boundaries = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results[doc_id, text] = spans, np.frombuffer(data, np.uint8)[~removed].tobytes()
    return results


def run_and_verify(apply, rows, width=100):
    expected = brute_force_dedup(rows, width)
    actual = apply(
        lambda docs: remove_repeated_bytes(docs, width),
        rows,
        replaced=["n_removed", "kept_bytes"],
    )
    for row in actual:
        spans, kept_bytes = expected[row["doc_id"], row["original"]]
        assert (row["removed_spans"], row["kept_bytes"]) == (spans, kept_bytes)
        assert row["n_removed"] == len((row["original"] or "").encode()) - len(
            kept_bytes
        )
        assert row["text"] == (
            None if row["original"] is None else kept_bytes.decode(errors="ignore")
        )
    return {row["doc_id"]: row["n_removed"] for row in actual}


@settings(deadline=None)
@given(st.text("ab\x00", min_size=6, max_size=60), st.randoms(), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, rng, min_length):
    starts = range(len(text) - 5)
    positions = rng.sample(starts, len(starts))
    data = np.frombuffer(text.encode(), np.uint8)
    actual = longest_previous_factors(
        data, np.array(starts), np.array(positions), 6, min_length
    )
    for i in starts:
        earlier_suffixes = (
            text[j : j + 6] for j in starts if positions[j] < positions[i]
        )
        longest = max(
            (
                len(commonprefix([text[i : i + 6], suffix]))
                for suffix in earlier_suffixes
            ),
            default=0,
        )
        assert actual[i] == (longest if longest >= min_length else 0)


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir, sample_rows):
    expected = {
        doc_id: (text, *result)
        for (doc_id, text), result in brute_force_dedup(sample_rows).items()
    }
    actual = suffix_array_dedup(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        text, spans, kept_bytes = expected[row.doc_id]
        assert row[1:5] == (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )


def test_duplicate_must_span_full_width_within_one_document(apply):
    text = generate_text(1, 200, list("abcdefgh"))
    removed = run_and_verify(
        apply,
        [
            text[:300],
            text[300:600],
            f"<{text[10:109]}>",
            f"[{text[10:110]}]",
            text[250:350],
        ],
    )
    assert removed == {0: 0, 1: 0, 2: 0, 3: 100, 4: 0}


def test_skewed_anchors_match_brute_force(apply, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PART_FRAGMENTS", 3)
    monkeypatch.setattr(suffix_dedup, "_BATCH_FRAGMENTS", 1)
    passage = generate_text(0, 30)
    rows = [
        f"{generate_text(n % 7 + 1, 9)} {with_typos(passage, n % 3, n)} {generate_text(n + 9, 12)}"
        for n in range(40)
    ]
    run_and_verify(apply, [*rows, "xy" * 400, "x" * 300, "x" * 310], width=40)


def test_periodic_texts_keep_one_period(apply):
    assert run_and_verify(apply, ["a" * 1_000_000, "b" * 101, "word " * 21]) == {
        0: 999_999,
        1: 100,
        2: 100,
    }


def test_edge_case_rows(apply):
    removed = run_and_verify(apply, edge_case_rows())
    assert removed[5] == 0 and removed[8] >= 900


def test_empty_input(apply):
    run_and_verify(apply, [])
