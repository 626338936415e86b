"""K-means for a few groups of unit vectors at once, with the same result however the rows are partitioned.

Every pass reads all points, also those that choose the starting centres. Only the centres leave the cluster.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.functions.vectors import (
    VectorUnpacker,
    row_dot_products,
    matrix_to_list_array,
    to_matrix,
)
from buzzloom.operators.ranking import top_k

_SCORES_PER_BLOCK = 250_000
# Coordinates are summed as whole multiples of this, because integer sums do not depend on their order.
_QUANTIZATION_STEP = 2.0**-40

_Centroids = dict[str, np.ndarray]


def cluster_groups(
    points: DataFrame, group: str, key: str, k: int, misplaced_share: float = 0.02
) -> DataFrame:
    """Add each point's `cluster` within its group, and its squared `distance` to that cluster's mean.

    `points` has a `vector`, and is read once per pass. Passes go on until at most `misplaced_share` of
    each group lies nearer to another cluster's mean than to its own.
    """
    centres = _init_centroids(points, group, key, k)
    means = _lloyd_iteration(points, group, centres, centres)[0]
    while True:
        next_means, misplaced = _lloyd_iteration(points, group, means, centres)
        if misplaced <= misplaced_share:
            break
        centres, means = means, next_means

    def place(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        clusters = np.zeros(len(matrix), dtype=np.int32)
        distances = np.zeros(len(matrix))
        for name, rows in row_indices_by_group(groups):
            clusters[rows] = nearest_centroids(matrix[rows], centres[name])[:, 0]
            offsets = matrix[rows] - means[name][clusters[rows]]
            distances[rows] = row_dot_products(offsets, offsets)
        return pa.StructArray.from_arrays(
            [clusters, distances], ["cluster", "distance"]
        )

    placed = F.arrow_udf(place, "cluster INT, distance DOUBLE")(group, "vector")
    return points.withColumn("_placed", placed).select(*points.columns, "_placed.*")


def fit_centroids(
    points: DataFrame, key: str, k: int, passes: int, unpack: VectorUnpacker = to_matrix
) -> np.ndarray | None:
    """Up to `k` centres with about equal numbers of points around them; None without points."""
    together = points.withColumn("_group", F.lit(""))
    # A limit is applied inside every task however large it is; a window's rank only up to a thousand.
    drawn = (
        points.orderBy(F.desc(_uniform_hash(key, 0)), key)
        .select("vector")
        .limit(k)
        .toArrow()
    )
    centres = (
        {"": np.unique(unpack(drawn["vector"].combine_chunks()), axis=0)}
        if drawn.num_rows
        else {}
    )
    for _ in range(passes):
        centres = _lloyd_iteration(together, "_group", centres, centres, unpack)[0]
    return centres.get("")


def nearest_centroids(
    matrix: np.ndarray, centres: np.ndarray, count: int = 1
) -> np.ndarray:
    """The numbers of each row's `count` nearest centres, nearest first."""
    offsets = row_dot_products(centres, centres) / 2
    blocks = split_into_blocks(matrix, len(centres))
    return np.concatenate(
        [pop_top_scores(rows @ centres.T - offsets, count)[0] for rows in blocks]
    )


def split_into_blocks(matrix: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    """The rows in blocks whose scores take little memory."""
    rows = _SCORES_PER_BLOCK // scores_per_row + 1
    return np.split(matrix, range(rows, len(matrix), rows))


def pop_top_scores(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The columns and values of each row's few greatest scores, greatest first. Overwrites `scores`."""
    rows = np.arange(len(scores))
    columns = []
    values = []
    for _ in range(min(count, scores.shape[1])):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1), np.stack(values, axis=1)


def row_indices_by_group(groups: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Each distinct value with the numbers of the rows that hold it."""
    numbered = groups.dictionary_encode()
    for number, name in enumerate(numbered.dictionary.to_pylist()):
        yield name, np.flatnonzero(numbered.indices.to_numpy() == number)


def _init_centroids(points: DataFrame, group: str, key: str, k: int) -> _Centroids:
    """Up to `k` distinct points of each group, drawn in rounds that double their number (after k-means||).

    A point's chance is in proportion to its squared distance from those drawn before. The draw is a ranking by
    hashes, so it needs no random state.
    """
    centres: _Centroids = {}

    def gaps(groups: pa.Array, vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).copy()
        for name, rows in row_indices_by_group(groups):
            matrix[rows] -= centres[name][
                nearest_centroids(matrix[rows], centres[name])[:, 0]
            ]
        return pa.array(row_dot_products(matrix, matrix).round(9))

    drawn = 0
    while drawn < k:
        wanted = min(drawn or 1, k - drawn)
        gap = F.arrow_udf(gaps, "DOUBLE")(group, "vector") if centres else F.lit(1.0)
        ranked = points.select(
            group,
            key,
            "vector",
            (gap / -F.log(_uniform_hash(key, drawn))).alias("merit"),
        )
        chosen = top_k(ranked, [group], [F.desc("merit"), key], wanted).toArrow()
        for name, rows in row_indices_by_group(chosen[group].combine_chunks()):
            vectors = to_matrix(chosen["vector"])[rows]
            centres[name] = np.unique(
                np.vstack([vectors, centres.get(name, vectors)]), axis=0
            )
        drawn += wanted
    return centres


def _uniform_hash(key: str, drawn: int) -> Column:
    """A number between 0 and 1 for each key, which is another in each round of a draw."""
    return (F.pmod(F.xxhash64(key, F.lit(drawn)), 2**50) + 0.5) / 2**50


def _lloyd_iteration(
    points: DataFrame,
    group: str,
    centres: _Centroids,
    before: _Centroids,
    unpack: VectorUnpacker = to_matrix,
) -> tuple[_Centroids, float]:
    """The means of the points nearest to each centre, and the largest share of a group that changed cluster."""
    if not centres:
        return {}, 0.0

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, rows in row_indices_by_group(batch[group]):
                matrix = unpack(batch["vector"])[rows]
                k = len(centres[name])
                clusters = nearest_centroids(matrix, centres[name])[:, 0]
                earlier = (
                    clusters
                    if before is centres
                    else nearest_centroids(matrix, before[name])[:, 0]
                )
                moved = np.bincount(clusters[clusters != earlier], minlength=k)
                sums, sizes = _sums_by_cluster(
                    np.rint(matrix / _QUANTIZATION_STEP).astype(np.int64), clusters, k
                )
                yield pa.record_batch(
                    {
                        "name": [name] * k,
                        "cluster": np.arange(k),
                        "size": sizes,
                        "moved": moved,
                        "sums": matrix_to_list_array(sums),
                    }
                ).filter(sizes > 0)

    dimensions = range(next(iter(centres.values())).shape[1])
    sums = ", ".join(
        f"double(sum(CAST(sums[{at}] AS DECIMAL(28))))" for at in dimensions
    )
    totals = (
        points.select(group, "vector")
        .mapInArrow(
            partial_sums,
            "name STRING, cluster BIGINT, size BIGINT, moved BIGINT, sums ARRAY<BIGINT>",
        )
        .groupBy("name", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            F.expr(f"array({sums}) AS sums"),
        )
        .toArrow()
        .to_pandas()
    )
    means = {name: matrix.copy() for name, matrix in centres.items()}
    for total in totals.itertuples():
        means[total.name][total.cluster] = total.sums * _QUANTIZATION_STEP / total.size
    per_group = totals.groupby("name")[["moved", "size"]].sum()
    return means, (per_group["moved"] / per_group["size"]).max()


def _sums_by_cluster(
    matrix: np.ndarray, clusters: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = np.zeros((k, matrix.shape[1]), dtype=matrix.dtype)
    np.add.at(sums, clusters, matrix)
    return sums, np.bincount(clusters, minlength=k)
