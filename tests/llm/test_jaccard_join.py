import random
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from buzzloom.llm import arrays, jaccard_join, shingles
from buzzloom.llm.definitions import SHINGLE_COMPONENTS
from buzzloom.llm.jaccard_join import drop_near_duplicates, similarity_components
from buzzloom.llm.queries import metric_jaccard_join
from buzzloom.llm.shingles import ShingleSimilarity
from buzzloom.llm.voronoi import NUM_PIVOTS, JaccardSpace
from tests.comparing import assert_results_equal
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    in_corpus_order,
    generate_text,
    with_word_edits,
    split_words,
)


def brute_force_components(rows, similarity=ShingleSimilarity()):
    """Return each document's shingle count, component ID and link count by comparing all pairs."""
    docs, shingle_sets = in_corpus_order(rows), []
    for _, text in docs:
        words = [word.lower() for word in split_words(text)]
        starts = range(max(len(words) - similarity.words + 1, 1))
        shingle_sets.append(
            {
                tuple(words[start : start + similarity.words])
                for start in starts
                if words
            }
        )
    component, links = list(range(len(docs))), [0] * len(docs)
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            links[i], links[j] = links[i] + 1, links[j] + 1
            min_label, max_label = sorted((component[i], component[j]))
            component = [
                min_label if label == max_label else label for label in component
            ]
    return {
        doc: (len(shingle_sets[i]), docs[component[i]][0], links[i])
        for i, doc in enumerate(docs)
    }


def run_and_verify(apply, rows, count_links=True, similarity=ShingleSimilarity()):
    expected = brute_force_components(rows, similarity)
    operator = partial(
        similarity_components, similarity=similarity, count_links=count_links
    )
    result = apply(operator, rows, replaced=["component_id", "n_shingles"])
    for row in result:
        n_shingles, component, links = expected[row["doc_id"], row["text"]]
        assert (row["n_shingles"], row["component_id"]) == (n_shingles, component)
        assert row.get("n_links") == (links if count_links else None)
    return {row["doc_id"]: row["component_id"] for row in result}


def make_near_duplicates():
    """Generate texts near the threshold, tight clusters sharing most of a passage, a long chain, and exact duplicates."""
    passage = generate_text(1, 160)
    chain_words = generate_text(2, 400).split()
    texts = [with_word_edits(generate_text(0, 120), n % 5, n) for n in range(70)]
    texts += [
        with_word_edits(
            f"{passage} {generate_text(10 + n % 6, 30 + n % 6 * 20)}", n % 2, n
        )
        for n in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)]
    random.Random(0).shuffle(texts)
    return texts


def test_pivot_pruning_reduces_comparisons_and_preserves_links(monkeypatch):
    space = JaccardSpace(
        *ShingleSimilarity().sets(arrays.pack_texts(pa.array(make_near_duplicates()))),
        80,
    )
    indices = np.arange(len(space.sizes))
    expected = space.compare(indices, indices)[1]
    compare = space.compare
    comparison_counts = []
    monkeypatch.setattr(
        space,
        "compare",
        lambda a, b: comparison_counts.append(len(a) * len(b)) or compare(a, b),
    )
    assert np.array_equal(space.links(), expected & ~np.eye(len(indices), dtype=bool))
    assert sum(comparison_counts) < expected.size / 2


def test_job_matches_sql(spark, sample_dir, on_sample):
    assert_results_equal(
        metric_jaccard_join(spark, sample_dir), on_sample(SHINGLE_COMPONENTS)
    )


def test_similarity_threshold_is_inclusive(apply):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    assert run_and_verify(
        apply, list(map(" ".join, [words_a, words_a[:84], words_b, words_b[:83]]))
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("count_links", [False, True])
def test_splitting_and_tiling_large_regions_preserves_results(
    apply, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 20_000)
    monkeypatch.setattr(shingles, "CROWD", 6)
    run_and_verify(apply, make_near_duplicates(), count_links)


def test_region_with_dissimilar_clusters_is_partitioned_by_pivots(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 150_000)
    single_region_exprs = (
        "0L AS region",
        "doc_id AS key",
        "text",
        "1L AS weight",
        "CAST(array() AS ARRAY<BIGINT>) AS before",
    )
    forest = jaccard_join._join_regions(
        documents(spark, make_near_duplicates()).selectExpr(*single_region_exprs),
        ShingleSimilarity(),
        True,
    )
    expected = {
        doc_id: links
        for (doc_id, _), (_, _, links) in brute_force_components(
            make_near_duplicates()
        ).items()
        if links
    }
    assert dict(forest.groupBy("key").sum("links").collect()) == expected


def test_replication_is_bounded_for_texts_longer_than_a_block(apply, monkeypatch):
    texts = [with_word_edits(generate_text(0, 1500), 6 * (n % 5), n) for n in range(24)]
    map_groups = jaccard_join.map_groups
    replica_counts = []

    def spy_map_groups(df, *args, **kwargs):
        replica_counts.extend(
            row["count"] for row in df.groupBy("region", "key").count().collect()
        )
        return map_groups(df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 2000)
    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    run_and_verify(apply, texts)
    assert 1 < max(replica_counts) <= len(texts) / NUM_PIVOTS


def test_custom_shingle_size_and_threshold(apply):
    run_and_verify(
        apply, make_near_duplicates(), similarity=ShingleSimilarity(words=3, percent=55)
    )


def test_edge_case_rows(apply):
    run_and_verify(apply, edge_case_rows())


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(0, 100)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper().replace("É", "é").replace("Ö", "ö")),
        (3, None),
        (4, None),
        (5, "x"),
    ]
    assert sorted(
        row.doc_id for row in drop_near_duplicates(documents(spark, rows)).collect()
    ) == [1, 3, 4, 5]


def test_empty_input(apply):
    run_and_verify(apply, [])
