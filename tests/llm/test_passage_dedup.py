import subprocess
import sys
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from buzzloom.llm import arrays, chaining, passage_dedup
from buzzloom.llm.chaining import (
    GAP_COST,
    SeedMatch,
    align_chain,
    compute_chain_scores,
    build_chains,
    word_edit_distance,
)
from buzzloom.llm.corpus import stage
from buzzloom.llm.passage_dedup import remove_repeated_passages
from buzzloom.llm.queries import chained_passage_dedup
from buzzloom.operators.joins import look_up
from tests.llm.corpora import (
    edge_case_rows,
    in_corpus_order,
    levenshtein,
    generate_text,
    with_word_edits,
    split_words,
)

MATCHES = st.lists(
    st.builds(
        SeedMatch,
        st.integers(0, 90),
        st.integers(0, 90),
        st.integers(0, 9),
        st.integers(1, 9),
    )
)


def in_runs(runs):
    """Decode run-length encoded (code, count) pairs into an array of word codes."""
    return np.repeat(*zip(*runs)).astype("<u4")


RUN = st.tuples(st.integers(0, 4), st.integers(1, 5) | st.integers(1, 60))
RUNS = st.lists(RUN, min_size=5, max_size=9).map(in_runs)


def find_exact_repeats(rows):
    """Return, for each document, the word positions covered by a 50-gram that occurs in an earlier document."""
    seen, repeated = set(), {}
    for doc_id, text in in_corpus_order(rows):
        words = [word.lower() for word in split_words(text)]
        ngram_hashes = [
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        ]
        repeated[doc_id, text] = {
            pos + offset
            for pos, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for offset in range(50)
        }
        seen.update(ngram_hashes)
    return repeated


def check_row(row, original, repeated):
    covered = {
        pos
        for passage in row["passages"]
        for pos in range(passage["start"], passage["end"])
    }
    assert covered >= repeated[row["doc_id"], original]
    assert (row["n_words"], row["n_removed_words"]) == (
        len(split_words(original)),
        len(covered),
    )
    assert split_words(row["text"]) == [
        word for pos, word in enumerate(split_words(original)) if pos not in covered
    ]
    assert covered or row["text"] == original


def run_and_verify(apply, rows):
    repeated = find_exact_repeats(rows)
    result = apply(remove_repeated_passages, rows, replaced=["passages", "n_words"])
    for row in result:
        check_row(row, row["original"], repeated)
    return {row["doc_id"]: row for row in result}


@settings(deadline=None)
@given(MATCHES)
def test_fenwick_sweep_finds_optimal_chains(matches):
    @cache
    def best_score(match):
        gaps = {
            m: (match.target - m.target - m.reach, match.source - m.source - m.reach)
            for m in matches
        }
        return match.score + max(
            [
                0,
                *(
                    best_score(m) - GAP_COST * sum(gap)
                    for m, gap in gaps.items()
                    if min(gap) > 0
                ),
            ]
        )

    assert compute_chain_scores(matches)[0] == pytest.approx(
        list(map(best_score, matches))
    )
    assert sorted(
        match for chain in build_chains(matches, 20) for match in chain
    ) == sorted(matches)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=14), st.lists(st.integers(0, 2), max_size=14)
)
def test_word_edit_distance_matches_levenshtein(left, right):
    assert word_edit_distance(left, right) == levenshtein(left, right)


def test_job_covers_all_exact_repeats_without_false_positives(
    spark, sample_dir, sample_rows
):
    texts = dict(row[:2] for row in sample_rows)
    repeated = find_exact_repeats(sample_rows)
    result = chained_passage_dedup(spark, sample_dir).toArrow().to_pylist()
    assert len(result) == len(texts) and any(repeated.values())
    for row in result:
        check_row(row, texts[row["doc_id"]], repeated)
        for passage in row["passages"]:
            target, source = (
                texts[doc_id].encode().lower().split()
                for doc_id in (row["doc_id"], passage["source_id"])
            )
            target = target[passage["start"] : passage["end"]]
            source = source[passage["source_start"] : passage["source_end"]]
            assert passage["source_id"] < row["doc_id"] and len(target) >= 50
            assert (
                word_edit_distance(target, source)
                <= passage["edits"]
                <= len(target) / 5
            )


def test_detects_edited_passages_and_ignores_short_or_dissimilar_ones(apply):
    passage = generate_text(0, 120)
    variants = [passage, *(with_word_edits(passage, 10, seed) for seed in range(1, 9))]
    variants += [" ".join(passage.split()[:45]), with_word_edits(passage, 90, 9)]
    result = run_and_verify(
        apply,
        [
            f"{generate_text(n + 1, 60)} {text} {generate_text(n + 50, 60)}"
            for n, text in enumerate(variants)
        ],
    )
    assert all(100 <= result[n]["n_removed_words"] <= 130 for n in range(1, 9))
    assert [result[n]["n_removed_words"] for n in (0, 9, 10)] == [0, 0, 0]


def test_detects_exact_repeat_when_all_seeds_are_frequent(apply):
    words = generate_text(0, 50).split()
    fragments = [
        f"{generate_text(100 + pos + n, 9)} {' '.join(words[pos : pos + 25])}"
        for pos in range(0, 40, 10)
        for n in range(6)
    ]
    result = run_and_verify(
        apply,
        [
            *fragments,
            f"first {' '.join(words)} here",
            f"second {' '.join(words)} there",
        ],
    )
    assert [
        (row["doc_id"], p["source_id"])
        for row in result.values()
        for p in row["passages"]
    ] == [(25, 24)]


def changed(words, positions):
    return " ".join(
        f"changed{pos}" if pos in positions else word for pos, word in enumerate(words)
    )


def test_detects_edited_passage_when_all_seeds_are_frequent(apply):
    words = generate_text(0, 90).split()
    fragments = [
        f"{generate_text(100 + pos + n, 9)} {' '.join(words[pos : pos + 25])}"
        for pos in range(0, 80, 10)
        for n in range(6)
    ]
    result = run_and_verify(
        apply,
        [
            *fragments,
            f"first {' '.join(words)} here",
            f"second {changed(words, [45])} there",
        ],
    )
    assert [
        (row["doc_id"], p["source_id"])
        for row in result.values()
        for p in row["passages"]
    ] == [(49, 48)]
    assert result[49]["text"] == "second there"


def test_frequent_line_does_not_cause_quadratic_candidate_pairs(apply, monkeypatch):
    def spy_look_up(*args):
        joined_df = look_up(*args)
        if "source" in joined_df.columns:
            pair_counts.append(
                joined_df.filter("source < key")
                .select("key", "source")
                .distinct()
                .count()
            )
        return joined_df

    monkeypatch.setattr(passage_dedup, "look_up", spy_look_up)
    footer, pair_counts = generate_text(0, 20), []
    result = run_and_verify(
        apply,
        [f"opening{n} {generate_text(1 + n // 2, 40)} {footer}" for n in range(120)],
    )
    assert [result[doc_id]["n_removed_words"] for doc_id in range(120)] == [0, 60] * 60
    fragments = [
        f"{generate_text(1 + n // 2, 15)} {generate_text(200 + n, 20)} {footer}"
        for n in range(120)
    ]
    assert not any(row["passages"] for row in run_and_verify(apply, fragments).values())
    assert max(pair_counts) <= 2 * 120


def test_single_word_run_does_not_cause_quadratic_candidate_pairs(apply, monkeypatch):
    def spy_stage(df):
        staged_df = stage(df)
        if "matches" in staged_df.columns:
            pair_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(passage_dedup, "stage", spy_stage)
    # Synthetic degenerate texts: runs below the minimum length, long runs, and the same line at both ends.
    line, pair_counts = generate_text(0, 13), []
    rows = [f"own{n // 2} " * 8 + "the " * 48 + f"end{n}" for n in range(60)]
    rows += ["of " * (50 + n) for n in range(40)]
    rows += [f"opening{n} {generate_text(1 + n // 2, 40)} {line}" for n in range(40)]
    rows += [f"{line} {generate_text(100, 40)} {line}"]
    result = run_and_verify(apply, rows)
    expected = [0, 56] * 30 + [0, *range(51, 90)] + [0, 53] * 20 + [0]
    assert [
        result[doc_id]["n_removed_words"] for doc_id in range(len(rows))
    ] == expected
    assert max(pair_counts) <= len(rows)


def test_frequent_line_only_pairs_documents_that_could_share_a_passage(
    apply, monkeypatch
):
    def spy_stage(df):
        staged_df = stage(df)
        if "matches" in staged_df.columns:
            pair_counts.append(
                staged_df.filter("key >= 80 AND source BETWEEN 2 AND 79").count()
            )
        return staged_df

    monkeypatch.setattr(passage_dedup, "stage", spy_stage)
    line = generate_text(0, 13)
    middle = generate_text(100, 30).split()
    pair_counts = []
    rows = [
        f"opening{n} {generate_text(1 + n // 2, 40)} last{n // 2} {line}"
        for n in range(80)
    ]
    # Synthetic degenerate texts: the shared line follows a single-word run.
    rows += [f"{'again ' * 60}own{n} {line}" for n in range(5)]
    # The only 4-grams these two documents have in common come from the shared line.
    rows += [
        f"{line} {' '.join(middle)} {line}",
        f"{line} {changed(middle, [*range(0, 30, 4), 29])} {line}",
    ]
    result = run_and_verify(apply, rows)
    assert [result[doc_id]["n_removed_words"] for doc_id in range(80, 87)] == [
        0,
        74,
        74,
        74,
        74,
        0,
        56,
    ]
    assert max(pair_counts) == 0


def test_shared_line_is_joined_once_and_yields_same_pairs(spark):
    # Synthetic word codes: a shared line, in some texts preceded by a single-word run or partially repeated.
    texts = [
        np.r_[50:60, 1:14],
        np.r_[1:14, 60:99],
        np.r_[[1] * 9, 2:14],
        np.r_[[1] * 6, 2:14, 100:200, 8:14],
    ]
    rows = [(key, 0, words.astype("<u4").tobytes()) for key, words in enumerate(texts)]
    spans_df = spark.createDataFrame(rows, "key BIGINT, base BIGINT, words BINARY")
    rule = passage_dedup._PassageMatchRule(50, 0.8)
    join_inputs = passage_dedup._extract_distinct_seeds(spans_df, rule).filter(
        "NOT is_run"
    ), passage_dedup._build_source_index(spans_df, rule)
    match_starts_df = passage_dedup._find_match_starts(*join_inputs)
    all_matches_df = passage_dedup._join_earlier_sources(*join_inputs)
    assert [
        joined_df.filter("key = 1").count()
        for joined_df in (match_starts_df, all_matches_df)
    ] == [1, 10]
    pairs = [
        sorted(passage_dedup._pairs(joined_df, rule).drop("matches").collect())
        for joined_df in (match_starts_df, all_matches_df)
    ]
    assert pairs[0] == pairs[1] and len(pairs[0]) == 6


def test_periodic_text_avoids_redundant_extensions(monkeypatch):
    def spy_extend(*args):
        extend_calls.append(1)
        return extend(*args)

    extend, extend_calls = chaining._extend, []
    monkeypatch.setattr(chaining, "_extend", spy_extend)
    target = list(range(30)) * 200
    source = [-word if word > 3 and word % 2 else word for word in target]
    assert not list(
        align_chain(target, source, [(pos, pos) for pos in range(0, 6000, 30)], 50, 0.8)
    )
    assert len(extend_calls) < 30


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(3, 9),
    st.integers(0, 700),
    st.sampled_from([-1, 1]),
)
def test_windowed_extension_matches_full_extension(pos, period, prefix_end, direction):
    target = list(range(700))
    source = [
        -word if word > prefix_end and word % period == 0 else word for word in target
    ]
    remainders = (
        words[pos:] if direction > 0 else words[:pos][::-1]
        for words in (target, source)
    )
    assert (
        chaining._extend_alignment(target, source, pos, pos, direction, 5)
        == chaining._extend(*remainders, 5)[0]
    )


def test_detects_passages_of_runs_despite_shorter_runs_in_earlier_documents(apply):
    # Synthetic degenerate texts. The first documents contain a run of each word, but too short to form a passage.
    rows = [
        f"{word} " * 9 + f"{generate_text(n, 50)} end{copy}"
        for n, word in enumerate("abcd")
        for copy in range(2)
    ]
    rows += [
        "a " * 30 + "x " + "b " * 30,
        "a " * 30 + "y " + "b " * 30,
        "c " * 55,
        "c " * 70,
    ]
    rows += ["d " * 30 + "z " + "d " * 30, "d " * 61]
    result = run_and_verify(apply, rows)
    assert [result[doc_id]["n_removed_words"] for doc_id in range(8, 14)] == [
        0,
        61,
        0,
        70,
        0,
        61,
    ]


@settings(deadline=None, max_examples=300)
@given(RUNS, RUNS, st.sampled_from([(50, 0.8), (20, 0.8), (30, 0.9), (20, 0.7)]))
def test_candidate_ranges_cover_all_passages_of_runs(target, source, thresholds):
    rule = passage_dedup._PassageMatchRule(*thresholds)
    candidate = {"source": 0, "offset": 0, "matches": 1, "part": source.tobytes()}
    encoded_runs = (
        passage_dedup._Runs.of(pa.array([words.tobytes()]), rule)
        for words in (target, source)
    )
    _, starts, ends = passage_dedup._find_candidate_ranges(*encoded_runs, rule)
    for _, start, end, *_ in passage_dedup._align_stretch(
        target, bytearray(len(target)), 0, [candidate], rule
    ):
        assert ((starts <= start) & (end <= ends)).any()


@settings(deadline=None, max_examples=300)
@given(
    RUNS,
    st.lists(RUNS, min_size=1, max_size=3),
    st.sampled_from([(50, 0.8), (20, 0.7), (30, 0.9), (5, 1.0)]),
)
def test_vectorized_prefilters_have_no_false_negatives(target, sources, thresholds):
    rule = passage_dedup._PassageMatchRule(*thresholds)
    target_indices = np.zeros(len(sources), np.int64)
    packed_texts = [
        arrays.pack_texts(pa.array([words.tobytes() for words in side]))
        for side in ([target], sources)
    ]
    candidate_mask = passage_dedup._has_enough_words(
        *packed_texts, target_indices, rule
    ) & passage_dedup._may_be_dense(*packed_texts, target_indices, rule)
    for source, is_candidate in zip(sources, candidate_mask):
        candidate = {"source": 0, "offset": 0, "matches": 1, "part": source.tobytes()}
        assert is_candidate or not list(
            passage_dedup._align_stretch(
                target, bytearray(len(target)), 0, [candidate], rule
            )
        )


def test_source_sharing_only_two_distant_lines_is_pruned_before_alignment(monkeypatch):
    monkeypatch.setattr(
        passage_dedup,
        "_align_stretch",
        lambda *args: pytest.fail("a source was examined"),
    )
    texts = [
        np.r_[1:14, 1000 * n : 1000 * n + 200, 1:14].astype("<u4").tobytes()
        for n in range(1, 22)
    ]
    candidates = [
        {"source": n, "offset": 0, "matches": 1, "part": span}
        for n, span in enumerate(texts[1:])
    ]
    batch = pa.record_batch(
        {"key": [21], "base": [0], "words": texts[:1], "partners": [candidates]}
    )
    assert [
        len(result)
        for result in passage_dedup._align_passages(
            passage_dedup._PassageMatchRule(50, 0.8), True, [batch]
        )
    ] == [0]


@settings(deadline=None)
@given(
    RUNS | st.lists(st.integers(0, 5), min_size=2),
    RUNS | st.lists(st.integers(0, 5), min_size=1),
)
def test_matches_are_maximal_runs_of_equal_seeds(target, source):
    position_pairs = product(range(1, len(target)), range(len(source)))
    matching_pairs = {
        (target_pos, source_pos)
        for target_pos, source_pos in position_pairs
        if target[target_pos] == source[source_pos]
    }
    seed_arrays = (np.array(side, np.int64) for side in (target, source))
    matches = list(
        passage_dedup._find_maximal_matches(
            *seed_arrays, 1, len(target) + 3, passage_dedup._PassageMatchRule(50, 0.8)
        )
    )
    assert sorted(
        (m.target + offset, m.source + offset)
        for m in matches
        for offset in range(m.reach + 1)
    ) == sorted(matching_pairs)
    assert not matching_pairs.intersection(
        (m.target - 1, m.source - 1) for m in matches
    )


def test_align_passages_unpickles_without_package_installed(folder):
    script = "import pickle, sys; sys.modules['buzzloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(passage_dedup._align_passages),
        cwd=folder,
        check=True,
    )


def test_short_or_widely_separated_runs_are_not_aligned(monkeypatch):
    def spy_align_chain(*args):
        aligned_sources.append(args[1])
        return align_chain(*args)

    monkeypatch.setattr(passage_dedup, "align_chain", spy_align_chain)
    spans = [in_runs([(1, 45), (2 + n, 45), (1, 45)]) for n in range(20)] + [
        in_runs([(1, 70)])
    ]
    aligned_sources = []
    candidates = [
        {"source": n, "offset": 0, "matches": 1, "part": span.tobytes()}
        for n, span in enumerate(spans)
    ]
    known_passages = pa.array(
        [None], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    columns = {
        "key": [21],
        "base": [0],
        "words": [spans[-1].tobytes()],
        "known": known_passages,
        "partners": [candidates],
    }
    (result,) = passage_dedup._align_passages(
        passage_dedup._PassageMatchRule(50, 0.8), True, [pa.record_batch(columns)]
    )
    assert [
        (row["source_id"], row["start"], row["end"]) for row in result.to_pylist()
    ] == [(20, 0, 70)]
    assert aligned_sources == [spans[-1].tolist()]


def test_detects_short_passages_with_evenly_spaced_edits(apply):
    rows, expected = [], []
    for seed, (size, step) in enumerate(
        [(50, 5), (54, 5), (50, 6), (60, 6), (50, 7), (60, 7), (50, 8), (60, 8)] * 10
    ):
        words = generate_text(seed, size).split()
        rows += [
            f"first {' '.join(words)} here",
            f"second {changed(words, range(4, size - 4, step))} there",
        ]
        expected += [0, size]
    result = run_and_verify(apply, rows)
    assert [
        result[doc_id]["n_removed_words"] for doc_id in range(len(rows))
    ] == expected


def test_match_extends_past_known_passage_when_next_word_is_edited(apply):
    rows = []
    for seed in range(10):
        prefix = generate_text(100 + seed, 60)
        words = generate_text(seed, 72).split()
        rows += [
            f"{prefix} {' '.join(words[:60])}",
            " ".join(words),
            f"{prefix} {changed(words, [60, 66])}",
        ]
    result = run_and_verify(apply, rows)
    assert [result[doc_id]["text"] for doc_id in range(2, len(rows), 3)] == [""] * 10


def test_detects_reordered_passages(apply):
    passage_a = generate_text(1, 70)
    passage_b = generate_text(2, 70)
    result = run_and_verify(
        apply,
        [
            f"{passage_a} {passage_b}",
            f"{passage_b} {generate_text(3, 60)} {passage_a} {passage_a}",
        ],
    )
    assert split_words(result[1]["text"]) == split_words(generate_text(3, 60))


def test_long_periodic_texts(apply):
    result = run_and_verify(
        apply,
        [
            "again " * 60,
            "again " * 50_000,
            f"{generate_text(0, 7)} " * 9,
            f"{generate_text(0, 7)} " * 2000,
        ],
    )
    assert [result[doc_id]["n_removed_words"] for doc_id in range(4)] == [
        0,
        50_000,
        0,
        14_000,
    ]


def test_edge_case_rows(apply):
    result = run_and_verify(apply, edge_case_rows())
    assert result[5]["passages"] == [] and [
        passage["source_id"] for passage in result[8]["passages"]
    ] == [7]


def test_empty_input(apply):
    run_and_verify(apply, [])
