"""Tests for the data shuffled between tasks during the similar-post search."""

import numpy as np
import pytest

from buzzloom.functions.vectors import to_matrix
from buzzloom.models.encoder import Encoder
from buzzloom.operators import neighbours
from tests.building import WORD_VECTORS, make_df
from tests.comparing import sorted_rows


@pytest.mark.parametrize("max_bytes", [0, 1 << 20])
def test_packed_vectors_round_trip_exactly(spark, max_bytes):
    encoder = Encoder(
        make_df(spark, "word_vectors", list(WORD_VECTORS.items())), max_bytes
    )
    texts_df = make_df(
        spark,
        "text STRING",
        [("kiln fire kiln 42",), ("up down",), (None,), ("unknown",), ("Hail, ice",)],
    )
    plain, packed = (
        encode(texts_df).toArrow().sort_by("text")["vector"].combine_chunks()
        for encode in (encoder.with_vector, encoder.with_packed_vector)
    )
    assert packed.is_null() == plain.is_null() and packed.null_count == 3
    assert np.array_equal(
        encoder.unpack(packed.drop_null()), to_matrix(plain.drop_null())
    )


def test_probing_all_cells_is_exact_without_duplicate_tile_assignments(
    spark, monkeypatch
):
    def spy_in_tiles(*args):
        tile_assignments.append(original_in_tiles(*args))
        return tile_assignments[-1]

    original_in_tiles = neighbours._in_tiles
    tile_assignments = []
    monkeypatch.setattr(neighbours, "_in_tiles", spy_in_tiles)
    vectors = np.random.default_rng(0).normal(size=(2000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = [
        (str(n), "ab"[n % 2], "ba"[n % 2], vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    points_df = make_df(
        spark,
        "id STRING, group STRING, wanted_group STRING, vector ARRAY<DOUBLE>",
        points,
    )
    matches = sorted_rows(neighbours.nearest_neighbours(points_df, 1, effort=100))

    groups = np.arange(len(vectors)) % 2
    expected_ids = np.where(groups[:, None] == groups, -1, vectors @ vectors.T).argmax(
        axis=1
    )
    assert sorted(
        (int(query_id), int(match_id)) for query_id, match_id, *_ in matches
    ) == list(enumerate(expected_ids))
    assert (
        tile_assignments[0].groupBy("id", "tile").count().filter("count > 1").isEmpty()
    )
