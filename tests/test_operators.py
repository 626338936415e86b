"""Tests for operators on skewed data, with thresholds lowered to trigger splitting of hot keys."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from buzzloom.operators import neighbours, ordered
from buzzloom.operators.graph import connected_components, find_roots
from buzzloom.operators.kmeans import cluster_groups
from buzzloom.operators.ordered import (
    as_of_join,
    with_window_columns,
    max_before,
    next_row,
    position,
    previous_row,
)
from buzzloom.operators.page_rank import page_rank
from buzzloom.operators.ranking import top_k_with_total
from tests import by_hand
from tests.building import at, make_df, settings
from tests.comparing import assert_results_equal, sorted_rows


@pytest.fixture
def dice():
    return random.Random(0)


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_RANGE", 20)


def unit_vectors(count):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 8))[rng.integers(12, size=count)] + rng.normal(
        scale=0.3, size=(count, 8)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_range_partitioned_windows_match_native_windows(spark, dice, small_ranges):
    keys = ["hot"] * 20 + [None] * 5 + list("abcdefghijklmnop")
    rows = [
        (
            dice.choice(keys),
            at(microseconds=n),
            dice.choice([None, dice.randrange(n + 1)]),
        )
        for n in range(2000)
    ]
    df = make_df(
        spark, "key STRING, time TIMESTAMP, value INT", [*rows, ("hot", None, 1)]
    ).repartition(3)
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        F.row_number().over(window).cast("long").alias("place"),
        F.lag(F.struct("value")).over(window).alias("before"),
        F.lead(F.struct("value")).over(window).alias("after"),
        F.max("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("record"),
    )
    window_columns = dict(
        place=position(),
        before=previous_row("value"),
        after=next_row("value"),
        record=max_before("value"),
    )
    assert_results_equal(
        with_window_columns(df, ["key"], ["time"], **window_columns), expected_df
    )


def test_single_group_is_balanced_across_partitions_at_max_range_boundaries(
    spark, small_ranges
):
    row_count = 25 * ordered.MAX_RANGE_BOUNDARIES
    df = spark.range(1, row_count + 1).selectExpr("string(id < 0) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_window_columns(df, ["key"], ["id"], place=position()).filter(
            "place = id"
        )
        partition_sizes = [
            size
            for _, size in sorted_rows(
                numbered_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == row_count and max(partition_sizes) < row_count / 6


def test_as_of_join_matches_latest_row_at_or_before_timestamp(
    spark, dice, small_ranges
):
    def make_random_rows():
        return [
            (dice.choice([1, 1, 1, 2, 3, None]), dice.choice([None, *range(40)]), n)
            for n in range(400)
        ]

    def find_latest_match(key, time):
        candidates = (
            row[1:]
            for row in right_rows
            if None not in (*row, time) and row[0] == key and row[1] <= time
        )
        return max(candidates, default=(None, None))

    left_rows = make_random_rows()
    right_rows = make_random_rows()
    joined_df = as_of_join(
        make_df(spark, "key INT, asked INT, probe INT", left_rows),
        make_df(spark, "key INT, known INT, turn INT", right_rows),
        "key",
        "asked",
        "known",
        ties=["turn"],
    )
    assert Counter(sorted_rows(joined_df)) == Counter(
        (*row, *find_latest_match(*row[:2])) for row in left_rows
    )


def test_top_k_total_includes_rows_outside_top_k(spark):
    df = spark.range(30_000).selectExpr("id % 3 = 0 AS key", "id")
    expected = [(False, 29999, 300_000_000, 1), (True, 29997, 149_985_000, 1)]
    assert (
        sorted_rows(top_k_with_total(df, ["key"], [F.desc("id")], 1, "id")) == expected
    )


def test_find_roots_handles_deep_trees_and_high_fan_out(spark):
    edges = [(node, node - 1) for node in range(1, 700)] + [
        (node, 1000) for node in range(1001, 1500)
    ]
    expected = [
        (node, parent, 0, node) if node < 700 else (node, parent, 1000, 1)
        for node, parent in edges
    ]
    assert (
        sorted(
            sorted_rows(find_roots(make_df(spark, "node BIGINT, parent BIGINT", edges)))
        )
        == expected
    )


def test_connected_components_span_long_paths_and_hubs(spark, dice):
    path = dice.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (600, 601),
        (601, 602),
        (600, 602),
    ]
    components_df = connected_components(
        make_df(
            spark, "high BIGINT, low BIGINT", [(max(edge), min(edge)) for edge in edges]
        )
    )
    expected = {
        node: 0 if node < 100 else 200 if node <= 500 else 600
        for edge in edges
        for node in edge
    }
    assert sorted(sorted_rows(components_df)) == sorted(expected.items())


def test_page_rank_converges_with_cycles_hubs_and_dangling_nodes(spark):
    edges = Counter(
        {(n, (n + 1) % 7): 1 for n in range(7)}
        | {(n, 0): 3 for n in range(10, 90)}
        | {(10, 99): 1}
    )
    edges_df = make_df(
        spark,
        "graph STRING, source INT, target INT, weight INT",
        [("g", *e, w) for e, w in edges.items()],
    )
    ranks = {node: rank for _, node, rank in sorted_rows(page_rank(edges_df, "graph"))}
    assert ranks == pytest.approx(by_hand.page_rank(edges), rel=0.001)


@pytest.mark.parametrize("tile", [20, 8192])
def test_nearest_neighbour_recall_across_cells_tiles_and_duplicates(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(neighbours, "TILE", tile)
    vectors = unit_vectors(1500)
    vectors[1000:] = vectors[0]
    points = [
        (str(n), "ab"[n % 2], "ba"[n % 2], vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    schema = "id STRING, group STRING, wanted_group STRING, vector ARRAY<DOUBLE>"
    matches = sorted_rows(
        neighbours.nearest_neighbours(make_df(spark, schema, points), 5)
    )

    similarities, hits = vectors @ vectors.T, 0
    for query_id, neighbour_id, similarity, _ in matches:
        query_id = int(query_id)
        neighbour_id = int(neighbour_id)
        assert query_id % 2 != neighbour_id % 2 and similarity == pytest.approx(
            similarities[query_id, neighbour_id]
        )
        hits += (
            similarity
            >= np.sort(similarities[query_id, neighbour_id % 2 :: 2])[-5] - 1e-6
        )
    assert len({row[:2] for row in matches}) == len(matches)
    assert hits >= 0.9 * 5 * len(points)


def test_clusters_do_not_depend_on_partitioning(spark):
    points = [
        (n, "ab"[n % 2], vector.tolist()) for n, vector in enumerate(unit_vectors(3000))
    ]
    points_df = make_df(spark, "id INT, side STRING, vector ARRAY<DOUBLE>", points)
    coalesced_result, repartitioned_result = (
        sorted_rows(cluster_groups(df, "side", "id", 5))
        for df in (points_df.coalesce(1), points_df.repartition(7))
    )
    assert coalesced_result == repartitioned_result
