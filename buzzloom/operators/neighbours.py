"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

K-means over all points divides the space into cells of roughly equal size. Each point is indexed in its nearest cell
and probes its nearest few. The cell count grows with the square root of the point count, and the probe count with its
logarithm. Nearby cells are grouped into tiles, one per task, so a vector is shuffled once per probed tile rather than
once per cell. Tasks score candidates by matrix multiplication and emit only each point's top matches in the tile;
candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.functions.vectors import VectorUnpacker, matrix_to_list_array, to_matrix
from buzzloom.operators.joins import broadcast_if_small, look_up
from buzzloom.operators.kmeans import (
    fit_centroids,
    split_into_blocks,
    nearest_centroids,
    row_indices_by_group,
    pop_top_scores,
)
from buzzloom.operators.ranking import top_k
from buzzloom.storage.workspace import materialize, materialize_with_metrics

# Limits the size of the centroid broadcast.
MAX_CELLS = 1 << 16
# Approximate maximum number of indexed points per task. Query points are streamed through in batches.
TILE = 1 << 19
_KMEANS_ITERATIONS = 3

_TILE_ASSIGNMENT_SCHEMA = "tile INT, home INT, cells ARRAY<INT>"
_MATCHES_SCHEMA = (
    "id STRING, matches ARRAY<STRUCT<match_id: STRING, similarity: DOUBLE>>"
)


def nearest_neighbours(
    points: DataFrame, k: int, effort: float = 1.5, unpack: VectorUnpacker = to_matrix
) -> DataFrame:
    """Find up to `k` neighbours for each point (`id`, `group`, `wanted_group`, `vector`) in its `wanted_group`.

    Returns `id`, `match_id`, their exact cosine `similarity`, and a 1-based `rank`. Each point probes `effort` more
    cells for every doubling of the cell count, so higher values improve recall. IDs must be unique. Packed vectors
    stay packed during shuffles and are decoded in each task with `unpack`.
    """
    # Duplicate vectors share one query. At most k of them can appear in any point's top k.
    points, point_metrics = materialize_with_metrics(
        points.select("id", "group", "wanted_group", "vector"), count=F.count("*")
    )
    duplicates_df = _find_duplicate_points(points, k, unpack)
    duplicates_df, duplicate_metrics = materialize_with_metrics(
        duplicates_df, count=F.count("*"), spare=F.count_if("is_spare")
    )
    duplicates_df = broadcast_if_small(duplicates_df, duplicate_metrics["count"])
    pruned_df = points.join(duplicates_df, "id", "left").filter("is_spare IS NOT TRUE")
    pruned_df = pruned_df.select(
        *points.columns, F.isnull("original").alias("searches")
    )

    assignments_df = _in_tiles(
        pruned_df, point_metrics["count"] - duplicate_metrics["spare"], effort, unpack
    )
    # The join below implies this filter. Adding it gives both uses of `top_df` the same plan, so the search runs once.
    candidates_df = (
        assignments_df.mapInArrow(partial(_search_tile, k, unpack), _MATCHES_SCHEMA)
        .filter("id IS NOT NULL")
        .repartition("id")
    )
    top_df = top_k(
        candidates_df.select("id", F.inline("matches")),
        ["id"],
        [F.desc("similarity"), "match_id"],
        k,
    )
    duplicate_matches_df = look_up(
        duplicates_df, top_df.withColumnRenamed("id", "original"), ["original"], "inner"
    )
    return top_df.union(duplicate_matches_df.select(top_df.columns))


def _find_duplicate_points(
    points: DataFrame, k: int, unpack: VectorUnpacker
) -> DataFrame:
    """Return each duplicate's `id`, its `original`, and whether at least `k` copies have a lower ID (`is_spare`)."""

    def unpack_vectors(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(unpack(vectors))

    dedup_cols = ("group", "wanted_group", "vector")
    points = points.withColumn(
        "vector", F.arrow_udf(unpack_vectors, "ARRAY<DOUBLE>")("vector")
    )
    hashed_df = materialize(
        points.select(
            "id", F.struct(F.xxhash64(*dedup_cols), F.hash(*dedup_cols)).alias("copy")
        )
    )
    groups_df = hashed_df.groupBy("copy").agg(
        F.min("id").alias("original"), F.count("*").alias("size")
    )
    duplicates_df = materialize(
        look_up(hashed_df, groups_df.filter("size > 1"), ["copy"], "inner").filter(
            "id != original"
        )
    )
    ranked_df = top_k(duplicates_df, ["original"], ["id"], k).select("id", "rank")
    return duplicates_df.join(ranked_df, "id", "left").selectExpr(
        "id", "original", f"coalesce(rank, {k}) = {k} AS is_spare"
    )


def _in_tiles(
    points: DataFrame, count: int, effort: float, unpack: VectorUnpacker
) -> DataFrame:
    """Repartition the points into one partition per tile, with the tile's indexed points first.

    A point gets one row for each tile it probes or is indexed in. The row lists the `cells` it probes there, and its
    `home` cell if it is indexed there.
    """
    sc = points.sparkSession.sparkContext
    point_schema = points.drop("searches").schema
    num_cells = min(math.isqrt(count) // 2 + 1, MAX_CELLS)
    num_probes = 1 + math.ceil(effort * math.log2(num_cells))
    num_tiles = max(math.ceil(count / TILE), min(sc.defaultParallelism, num_cells))
    centroids = sc.broadcast(
        fit_centroids(points, "id", num_cells, _KMEANS_ITERATIONS, unpack)
    )

    @F.arrow_udf("BIGINT")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(nearest_centroids(unpack(vectors), centroids.value)[:, 0])

    cell_sizes = dict(points.groupBy(find_nearest_cell("vector")).count().collect())
    tile_ranges = sc.broadcast(
        _tile_ranges(centroids.value, cell_sizes, num_tiles) if cell_sizes else None
    )

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = nearest_centroids(
                unpack(batch["vector"]), centroids.value, num_probes
            )
            yield _build_tile_assignments(
                batch, cells.astype(np.int32), *tile_ranges.value
            )

    salted_df = points.withColumn("draw", F.xxhash64("id"))
    tiled_df = salted_df.mapInArrow(
        assign_tiles, f"{point_schema.toNullable().toDDL()}, {_TILE_ASSIGNMENT_SCHEMA}"
    ).repartitionById(num_tiles, "tile")
    return tiled_df.sortWithinPartitions(F.isnull("home"))


def _tile_ranges(
    centroids: np.ndarray, cell_sizes: dict[int, int], num_tiles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's first tile and tile count. Only oversized cells span more than one tile.

    Recursively bisects the cells by point count along the first principal component of their centroids.
    """
    weights = np.array([cell_sizes.get(cell, 0) + 1 for cell in range(len(centroids))])
    first_tiles, tile_counts = np.zeros((2, len(centroids)), np.int64)
    pending = [(np.arange(len(centroids)), 0, num_tiles)]
    while pending:
        cells, first_tile, tile_count = pending.pop()
        if tile_count == 1 or len(cells) == 1:
            first_tiles[cells], tile_counts[cells] = first_tile, tile_count
            continue
        centred = centroids[cells] - centroids[cells].mean(axis=0)
        cells = cells[
            np.argsort(
                centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            )
        ]
        cumulative_tiles = (
            np.cumsum(weights[cells[:-1]]) * tile_count / weights[cells].sum()
        )
        split = np.abs(cumulative_tiles - tile_count // 2).argmin()
        left_count = min(max(round(cumulative_tiles[split]), 1), tile_count - 1)
        pending += [
            (cells[: split + 1], first_tile, left_count),
            (cells[split + 1 :], first_tile + left_count, tile_count - left_count),
        ]
    return first_tiles, tile_counts


def _build_tile_assignments(
    points: pa.RecordBatch,
    cells: np.ndarray,
    first_tiles: np.ndarray,
    tile_counts: np.ndarray,
) -> pa.RecordBatch:
    """Build the rows for `_in_tiles`. In a multi-tile cell, a point is indexed in one tile and queries probe all."""
    home_cells = cells[:, 0]
    is_query = points["searches"].to_numpy(zero_copy_only=False)
    home_tiles = (
        first_tiles[home_cells] + points["draw"].to_numpy() % tile_counts[home_cells]
    )
    probe_indices = np.repeat(np.arange(cells.size), tile_counts[cells.ravel()])
    rows = probe_indices // cells.shape[1]
    cell_ids = cells.ravel()[probe_indices]
    tile_ids = first_tiles[cell_ids] + _positions_within_group(probe_indices)

    order = np.lexsort((tile_ids, rows))
    rows = rows[order]
    cell_ids = cell_ids[order]
    tile_ids = tile_ids[order]
    offsets = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(tile_ids, prepend=-1))
    rows, tile_ids = rows[offsets], tile_ids[offsets]
    is_home = tile_ids == home_tiles[rows]
    cell_lists = pa.ListArray.from_arrays(
        np.append(offsets, len(cell_ids)), cell_ids, mask=pa.array(~is_query[rows])
    )
    assignments = (
        points.drop_columns(["searches", "draw"])
        .take(rows)
        .append_column("tile", pa.array(tile_ids, pa.int32()))
    )
    assignments = assignments.append_column(
        "home", pa.array(home_cells[rows], mask=~is_home)
    ).append_column("cells", cell_lists)
    return assignments.filter(is_home | is_query[rows])


def _search_tile(
    k: int, unpack: VectorUnpacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` `matches` within one tile for each point that probes it."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["home"].null_count:
            break
    if not buffered_batches:
        return
    ids, index = _build_cell_index(pa.Table.from_batches(buffered_batches), unpack)

    for batch in chain(buffered_batches, batches):
        queries = unpack(batch["vector"])
        query_indices = batch["cells"].value_parent_indices().to_numpy()
        candidates = []
        for cell, probes in _row_indices_by_cell(
            batch["wanted_group"].take(query_indices), batch["cells"].flatten()
        ):
            if cell in index:
                id_indices, vectors = index[cell]
                blocks = split_into_blocks(
                    queries[query_indices[probes]], len(id_indices)
                )
                columns, similarities = map(
                    np.concatenate,
                    zip(*(pop_top_scores(block @ vectors.T, k) for block in blocks)),
                )
                candidates.append(
                    (
                        np.repeat(query_indices[probes], columns.shape[1]),
                        id_indices[columns.ravel()],
                        similarities.ravel(),
                    )
                )
        if candidates:
            rows, id_indices, similarities = map(np.concatenate, zip(*candidates))
            order = np.lexsort((id_indices, -similarities, rows))
            top_indices = order[_positions_within_group(rows[order]) < k]
            query_rows, offsets = np.unique(rows[top_indices], return_index=True)
            matches = pa.StructArray.from_arrays(
                [ids.take(id_indices[top_indices]), similarities[top_indices]],
                ["match_id", "similarity"],
            )
            match_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(top_indices)), matches
            )
            yield pa.record_batch(
                {"id": batch["id"].take(query_rows), "matches": match_lists}
            )


def _build_cell_index(
    assignments: pa.Table, unpack: VectorUnpacker
) -> tuple[pa.Array, dict[tuple, tuple[np.ndarray, np.ndarray]]]:
    """Return the indexed points' sorted IDs and a mapping from (group, cell) to (indices into those IDs, vectors)."""
    indexed_points = assignments.filter(assignments["home"].is_valid()).sort_by("id")
    ids, groups, home_cells, vectors = (
        indexed_points[name].combine_chunks()
        for name in ("id", "group", "home", "vector")
    )
    return ids, {
        cell: (rows, unpack(vectors.take(rows)))
        for cell, rows in _row_indices_by_cell(groups, home_cells)
    }


def _row_indices_by_cell(
    groups: pa.Array, cells: pa.Array
) -> Iterator[tuple[tuple, np.ndarray]]:
    for group, group_rows in row_indices_by_group(groups):
        for cell, rows in row_indices_by_group(cells.take(group_rows)):
            yield (group, cell), group_rows[rows]


def _positions_within_group(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
