"""Check that approximate and iterative jobs match exact results within their documented error bounds."""

import math
from collections import Counter
from datetime import UTC, timedelta

import numpy as np
import pytest

from tests.by_hand import group_rows, page_rank, phrases, unit_vector


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def pair_with_exact_rows(rows, exact_rows, *columns):
    """Pair each result row with the exact rows of its group, asserting one result row per group."""
    results = group_rows(rows, *columns)
    groups = group_rows(exact_rows, *columns)
    assert results.keys() == groups.keys()
    return [(row, groups[key]) for key, (row,) in results.items()]


def assert_quantile(estimate, values, quantile, error):
    min_rank = math.floor((quantile - error) * len(values))
    max_rank = math.ceil((quantile + error) * len(values))
    assert estimate in sorted(values)[max(min_rank - 1, 0) : max_rank]


def vectors_by_technology(collection):
    embeddings = {
        row["word"]: row["embedding"] for row in collection.input("word_vectors")
    }
    vectors = {"kilnworks": {}, "hailstone": {}}
    for post in collection.defined("current_posts"):
        if (
            post["lang"] == "en"
            and (vector := unit_vector(post["text"], embeddings)) is not None
        ):
            vectors[post["twitter_query"]][post["pk_id"]] = vector
    return vectors


@pytest.mark.parametrize("job", ["distinct_authors_approx"])
def test_distinct_authors_are_within_five_percent(collection, job):
    posts = drop_null_rows(collection.defined("newest_posts"), "author_id", "day")
    for row, group in pair_with_exact_rows(
        collection.rows(job), posts, "twitter_query", "day"
    ):
        assert row["posts"] == len(group)
        posts_to_date = [
            p
            for p in posts
            if p["twitter_query"] == row["twitter_query"] and p["day"] <= row["day"]
        ]
        for column, days in (
            ("authors_day", 1),
            ("authors_week", 7),
            ("authors_to_date", math.inf),
        ):
            authors = {
                post["author_id"]
                for post in posts_to_date
                if (row["day"] - post["day"]).days < days
            }
            assert row[column] == pytest.approx(len(authors), rel=0.05, abs=2)


@pytest.mark.parametrize("job", ["impression_quantiles_approx"])
def test_impression_quantiles_are_within_half_percent_rank_error(collection, job):
    posts = drop_null_rows(
        collection.defined("newest_posts"), "impression_count", "week_start"
    )
    for row, group in pair_with_exact_rows(
        collection.rows(job), posts, "twitter_query", "week_start"
    ):
        values = [post["impression_count"] for post in group]
        assert (row["posts"], row["max_impressions"]) == (len(values), max(values))
        assert row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"], values, percentile / 100, error=0.005
            )


@pytest.mark.parametrize("job", ["landing_delay_approx"])
def test_landing_delay_uses_earliest_landing_per_post(collection, job):
    landings = group_rows(collection.input("raw_posts"), "query_name", "id").values()
    first_landings = drop_null_rows(
        (min(rows, key=lambda row: row["landed_at"]) for rows in landings), "created_at"
    )
    landings_with_day = [
        row | {"day": row["landed_at"].astimezone(UTC).date()} for row in first_landings
    ]
    for row, group in pair_with_exact_rows(
        collection.rows(job), landings_with_day, "query_name", "day"
    ):
        delays = [
            (post["landed_at"] - post["created_at"]) // timedelta(seconds=1)
            for post in group
        ]
        assert (row["posts"], row["max_delay"]) == (len(delays), max(delays))
        assert row["late_posts"] == sum(delay > 3600 for delay in delays)
        assert_quantile(row["p50_delay"], delays, 0.5, error=0.01)
        assert_quantile(row["p95_delay"], delays, 0.95, error=0.01)


@pytest.mark.parametrize("job", ["frequent_phrases_approx"])
def test_finds_all_frequent_phrases_and_excludes_rare_ones(collection, job):
    posts = [
        post
        for post in drop_null_rows(collection.defined("current_posts"), "text")
        if post["lang"] == "en"
    ]
    results = group_rows(collection.rows(job), "twitter_query")
    groups = group_rows(posts, "twitter_query")
    assert results.keys() == groups.keys()
    for technology, group in groups.items():
        counts = Counter(phrase for post in group for phrase in phrases(post["text"]))
        frequent = {
            phrase for phrase, count in counts.items() if count >= 0.01 * len(group)
        }
        assert frequent <= {row["phrase"] for row in results[technology]}
        for row in results[technology]:
            assert row["total_posts"] == len(group)
            assert counts[row["phrase"]] >= 0.008 * len(group)
            assert abs(row["posts"] - counts[row["phrase"]]) <= 0.002 * len(group)


@pytest.mark.parametrize("job", ["author_influence_rank"])
def test_influence_matches_converged_page_rank_within_tolerance(collection, job):
    replies = drop_null_rows(
        collection.defined("current_posts"), "author_id", "in_reply_to_user_id"
    )
    expected = []
    for (technology,), group in group_rows(replies, "twitter_query").items():
        reply_pairs = (
            (post["author_id"], post["in_reply_to_user_id"]) for post in group
        )
        edges = Counter(
            (source, target) for source, target in reply_pairs if source != target
        )
        replies_received = Counter(target for _, target in edges.elements())
        for user, rank in page_rank(edges).items():
            expected.append(
                (
                    technology,
                    user,
                    replies_received[user],
                    pytest.approx(rank, rel=0.001),
                )
            )
    assert sorted(tuple(row.values()) for row in collection.rows(job)) == sorted(
        expected
    )


@pytest.mark.parametrize("job", ["similar_posts_approx"])
def test_similar_posts_meet_recall_target_and_report_exact_cosine_similarity(
    collection, job
):
    left, right = vectors_by_technology(collection).values()
    matches_by_post = group_rows(
        sorted(collection.rows(job), key=lambda row: row["rank"]), "pk_id"
    )
    hits = expected_count = 0
    for queries, candidates in ((left, right), (right, left)):
        matrix = np.array(list(candidates.values()))
        for pk_id, vector in queries.items():
            top_similarities, matches = np.sort(matrix @ vector)[
                -5:
            ], matches_by_post.pop((pk_id,), [])
            similarities = [match["similarity"] for match in matches]
            assert [match["rank"] for match in matches] == list(range(1, 6))[
                : len(matches)
            ]
            assert len({match["match_pk_id"] for match in matches}) == len(matches)
            assert similarities == sorted(similarities, reverse=True)
            assert similarities == pytest.approx(
                [candidates[match["match_pk_id"]] @ vector for match in matches],
                abs=1e-9,
            )
            hits += sum(
                similarity >= top_similarities[0] - 1e-6 for similarity in similarities
            )
            expected_count += len(top_similarities)
    assert not matches_by_post
    assert hits >= 0.8 * expected_count


@pytest.mark.parametrize("job", ["post_clusters"])
def test_clusters_are_compact_and_most_posts_are_assigned_to_nearest_centroid(
    collection, job
):
    results = group_rows(collection.rows(job), "twitter_query")
    for technology, vectors in vectors_by_technology(collection).items():
        rows = results.get((technology,), [])
        assert sorted(row["pk_id"] for row in rows) == sorted(vectors)
        if not rows:
            continue
        matrix = np.array([vectors[row["pk_id"]] for row in rows])
        cluster_ids, assignments = np.unique(
            [row["cluster"] for row in rows], return_inverse=True
        )
        centroids = np.array(
            [matrix[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
        )
        distances = np.square(matrix[:, None] - centroids).sum(axis=2)
        assigned_distances = distances[np.arange(len(rows)), assignments]
        assert set(cluster_ids) <= set(range(11))
        assert [row["distance"] for row in rows] == pytest.approx(
            assigned_distances, abs=1e-9
        )
        assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
        assert (
            assigned_distances.sum()
            <= 0.75 * np.square(matrix - matrix.mean(axis=0)).sum()
        )
