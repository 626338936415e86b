from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzloom.llm import arrays, line_dedup
from buzzloom.llm.edit_distance import is_within_edit_distance
from buzzloom.llm.line_dedup import LineMatchRule, remove_repeated_lines
from buzzloom.llm.queries import segment_line_dedup
from tests.llm.corpora import (
    edge_case_rows,
    in_corpus_order,
    levenshtein,
    generate_text,
    with_typos,
)


def brute_force_duplicate_lines(rows, rule=LineMatchRule()):
    """Return, for each document, the indices of lines similar to any earlier line in the corpus."""
    seen_by_length, removed = {}, {}
    for doc_id, text in in_corpus_order(rows):
        removed[doc_id, text] = []
        for index, line in enumerate((text or "").split("\n")):
            if len(line) >= rule.segment_chars or line.encode().strip():
                words, lengths = set(line.split()), range(
                    len(line) - rule.max_edits, len(line) + rule.max_edits + 1
                )
                candidates = (
                    item
                    for length in lengths
                    for item in seen_by_length.get(length, {}).items()
                )
                # Prefilter by word overlap: one edit changes at most two words.
                if any(
                    len(words - seen_words) <= 2 * rule.max_edits
                    and rule.similar(line, seen_line)
                    for seen_line, seen_words in candidates
                ):
                    removed[doc_id, text].append(index)
                seen_by_length.setdefault(len(line), {})[line] = words
    return removed


def check_row(row, original, removed):
    removed_indices = removed[row["doc_id"], original]
    assert (row["removed_lines"], row["n_removed_lines"]) == (
        removed_indices,
        len(removed_indices),
    )
    remaining_lines = (
        line
        for index, line in enumerate((original or "").split("\n"))
        if index not in removed_indices
    )
    assert row["text"] == (None if original is None else "\n".join(remaining_lines))


def run_and_verify(apply, rows, rule=LineMatchRule()):
    removed = brute_force_duplicate_lines(rows, rule)
    result = apply(
        partial(remove_repeated_lines, rule=rule), rows, replaced=["removed_lines"]
    )
    for row in result:
        check_row(row, row["original"], removed)
    return {row["doc_id"]: row["removed_lines"] for row in result}


def make_line_variants():
    """Generate texts with lines of every length class, with up to five typos, and lines that share only a prefix."""
    lines = [
        generate_text(size, 30)[:size]
        for size in (15, 17, 31, 33, 47, 49, 63, 65, 80, 130)
    ]
    variants = [
        [with_typos(line, (n + i) % 6, 100 * n + i) for i, line in enumerate(lines)]
        for n in range(40)
    ]
    templated = (
        f"{lines[-2]} {with_typos(generate_text(n // 2, 9)[:24], n % 5, n)}"
        for n in range(40)
    )
    return [
        "\n".join([*doc_lines, last_line])
        for doc_lines, last_line in zip(variants, templated)
    ]


@settings(deadline=None, max_examples=2000)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, limit):
    assert is_within_edit_distance(left, right, limit) == (
        levenshtein(left, right) <= limit
    )


@settings(deadline=None, max_examples=500)
@given(st.integers(8, 90), st.integers(0, 5), st.integers(), st.integers(0, 5))
def test_similar_lines_share_an_indexed_segment(size, typos, seed, max_edits):
    rule = LineMatchRule(max_edits, 8)
    line = generate_text(seed, 30)[:size]
    variant = with_typos(line, typos, seed)
    if levenshtein(line, variant) <= rule.edits(min(len(line), len(variant))):
        line_ids, hashes, extra_columns = line_dedup._extract_segments(
            rule, arrays.pack_texts(pa.array([line, variant]))
        )
        assert any(
            set(hashes[(line_ids == side) & extra_columns["indexed"]])
            & set(hashes[line_ids != side])
            for side in (0, 1)
        )


def test_job_matches_brute_force(spark, sample_dir, sample_rows):
    texts = dict(row[:2] for row in sample_rows)
    removed = brute_force_duplicate_lines(sample_rows)
    result = segment_line_dedup(spark, sample_dir).toArrow().to_pylist()
    assert len(result) == len(texts) and any(removed.values())
    for row in result:
        check_row(row, texts[row["doc_id"]], removed)


def test_longer_lines_allow_more_edits(apply):
    long = "0123456789" * 7
    short = "a line of twenty-six signs"
    rows = [
        f"ok\n{short}\n{long}\nok\n{short}",
        f"{short}!\né{long[1:30]}é{long[31:]}é",
        f"{long[:-4]}____",
    ]
    assert run_and_verify(apply, rows) == {0: [3, 4], 1: [0, 1], 2: []}


def test_deduplicates_short_lines_and_preserves_blank_lines(apply):
    # Synthetic menus and footers.
    rows = [
        "Home\n\n \t\n語\nCopyright 2023 Example Inc",
        "Home\n\n \t\n語\nCopyright 2024 Example Inc\nDome",
    ]
    assert run_and_verify(apply, rows) == {0: [], 1: [0, 3, 4]}


@pytest.mark.parametrize(
    ("rule", "block_lines"),
    [(LineMatchRule(), 2048), (LineMatchRule(), 5), (LineMatchRule(2, 6), 8)],
)
def test_variants_match_brute_force_across_block_sizes(
    apply, monkeypatch, rule, block_lines
):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", block_lines)
    run_and_verify(apply, make_line_variants(), rule)


def test_edge_case_rows(apply):
    assert run_and_verify(apply, edge_case_rows())[5] == []


def test_empty_input(apply):
    run_and_verify(apply, [])
