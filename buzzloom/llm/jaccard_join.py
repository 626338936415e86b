"""Exact Jaccard similarity join on word shingles, implemented as a recursive metric-space join.

Documents are first grouped into regions by shared rare shingles (see `shingles`). If a region is too large for one
task, pivots are sampled and Spark partitions its documents into Voronoi cells, replicating those near a boundary.
This repeats until every region fits, and each task then applies the same partitioning locally (see `voronoi`).
A large region that pivots cannot split is a dense cluster of near-duplicates. Documents linked to its best pivot are
marked as settled, and the rest are compared with all others in tiles. Tasks return spanning forests instead of all
matching pairs, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buzzloom.llm import arrays
from buzzloom.llm.corpus import Corpus, broadcast_if_small, stage, staged
from buzzloom.llm.grouping import (
    find_exact_duplicates,
    assign_tiles,
    map_groups,
    max_partition_size,
)
from buzzloom.llm.shingles import ShingleSimilarity, assign_initial_regions
from buzzloom.llm.voronoi import (
    NUM_PIVOTS,
    JaccardSpace,
    find_component_roots,
    should_split,
)
from buzzloom.operators.graph import connected_components
from buzzloom.operators.joins import look_up
from buzzloom.operators.ranking import top_k

# Maximum load of a region or block, measured as text bytes plus an overhead of 1000 per text. Smaller blocks are
# used when this limit would leave tasks idle.
BLOCK_LOAD = 2 << 20

_MIN_BLOCK_LOAD = 256 << 10
_LOAD_EXPR = "octet_length(text) + 1000"
# `weight` is the number of documents with this text. `before` lists the earlier regions that also contain it, so that
# a link is counted only in the first region containing both documents.
_MEMBER_COLUMNS = ("region", "key", "text", "weight", "before")
_FOREST_SCHEMA = "key BIGINT, root BIGINT, links BIGINT"


def similarity_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    count_links: bool = False,
) -> DataFrame:
    """Add `n_shingles` (shingle set size) and `component_id` (earliest document in the connected component).

    Null texts and texts without words have no shingles and no links. With `count_links`, also add `n_links`, the
    number of other documents similar to this one. This requires comparing every pair in a near-duplicate cluster.
    """
    corpus = Corpus(docs.withColumn("n_shingles", similarity.set_size("text")))
    components = corpus.with_ids(
        _classes(corpus.texts, similarity, count_links), "component"
    )
    rows, result = corpus.joined(components)
    new_columns = {
        "component_id": F.when(result.isNull(), F.col("doc_id")).otherwise(
            result["component"]
        )
    }
    if count_links:
        new_columns["n_links"] = F.coalesce(result["links"], F.lit(0))
    return corpus.finished(rows.withColumns(new_columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep one row for the earliest document in each component. Documents without words are always kept."""
    corpus = Corpus(docs)
    duplicate_keys = (
        _classes(corpus.texts, similarity, False)
        .filter("key != component")
        .select(F.col("key").alias(corpus.key))
    )
    return corpus.finished(
        corpus.once_each(corpus.rows.join(duplicate_keys, corpus.key, "left_anti"))
    )


@staged
def _classes(
    texts: DataFrame, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    """Return the `component` of each linked `key`, and its number of `links` if `count_links` is set."""
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            f"{similarity} needs at least one word and a percentage above 0"
        )
    texts = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    duplicates = find_exact_duplicates(texts)
    weights = duplicates.groupBy(F.col("original").alias("key")).agg(
        (F.count("*") + 1).alias("weight")
    )
    members = (
        assign_initial_regions(texts, duplicates, similarity)
        .join(weights, "key", "left")
        .fillna({"weight": 1})
        .withColumn("region", F.explode("regions"))
        .withColumn("before", F.expr("filter(regions, other -> other < region)"))
    )
    forest = stage(
        _join_regions(members.select(*_MEMBER_COLUMNS), similarity, count_links)
    )
    components = connected_components(
        forest.filter("key != root").selectExpr("key AS high", "root AS low")
    )

    link_counts = forest.groupBy("key").agg(F.sum("links").alias("links"))
    originals = (
        components.toDF("key", "component")
        .join(weights, "key", "full")
        .join(link_counts, "key", "left")
    )
    total_links_expr = "coalesce(links, 0) + coalesce(weight, 1) - 1 AS links"
    # Materialize first, so the join with the duplicates is a plain join whose skewed keys Spark can split.
    originals = stage(
        originals.selectExpr(
            "key", "coalesce(component, key) AS component", total_links_expr
        )
    )
    duplicate_components = look_up(
        duplicates, originals.withColumnRenamed("key", "original"), ["original"]
    )
    return originals.unionByName(duplicate_components.drop("original"))


def _join_regions(
    members: DataFrame, similarity: ShingleSimilarity, count_links: bool
) -> DataFrame:
    """Build a spanning forest of the links within regions, splitting oversized regions until none remain."""
    task_inputs, forests, block_load = [], [], None
    while True:
        members = stage(members)
        sizes = stage(_sizes(members, "region"))
        block_load = block_load or max_partition_size(
            sizes, _MIN_BLOCK_LOAD, BLOCK_LOAD, weight="load"
        )
        large = broadcast_if_small(
            sizes.withColumn("blocks", _num_blocks("size", "load", block_load)).filter(
                "blocks > 1"
            )
        )
        small_region_members = members.join(large, "region", "left_anti")
        task_inputs.append(
            small_region_members.selectExpr(
                *_MEMBER_COLUMNS, "0L AS block", "0L AS tile", "true AS diagonal"
            )
        )
        if large.isEmpty():
            break

        assignments = stage(_place(members, large, similarity))
        assignments = assignments.join(
            broadcast_if_small(
                stage(_plan_splits(assignments, large, block_load, count_links))
            ),
            "region",
        )
        dense_members = assignments.filter("NOT split")
        is_settled = F.coalesce(
            F.expr("array_contains(linked_pivots, centre)"), F.lit(False)
        )
        tiled = assign_tiles(
            dense_members,
            F.xxhash64("key"),
            is_settled,
            F.col("open_blocks"),
            F.col("settled_blocks"),
        )
        task_inputs.append(tiled.select(*_MEMBER_COLUMNS, "block", "tile", "diagonal"))
        forests.append(
            dense_members.filter(is_settled).selectExpr(
                "greatest(key, centre)", "least(key, centre)", "0L"
            )
        )
        members = (
            assignments.filter("split")
            .withColumn(
                "children", F.expr("transform(cells, cell -> xxhash64(region, cell))")
            )
            .withColumn("region", F.explode("children"))
            .withColumn(
                "before", F.expr("before || filter(children, other -> other < region)")
            )
            .select(*_MEMBER_COLUMNS)
        )

    join_tiles = partial(_join_tiles, similarity, count_links)
    tile_forest = map_groups(
        reduce(DataFrame.union, task_inputs),
        ["region", "tile"],
        join_tiles,
        _FOREST_SCHEMA,
        64,
        order=["key"],
    )
    return reduce(DataFrame.union, forests, tile_forest)


def _sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        F.count("*").alias("size"), F.expr(f"sum({_LOAD_EXPR}) AS load")
    )


def _num_blocks(size: str, load: str, block_load: int) -> Column:
    """Return the number of blocks needed for `size` texts with the given total `load`.

    The pivots are replicated to every block, and each extra block replicates a dense cluster once more. The count is
    therefore capped so that a block has about as many texts as there are pivots, however long the texts are.
    """
    return F.ceil(F.least(F.expr(load) / block_load, F.expr(size) / NUM_PIVOTS))


def _place(
    members: DataFrame, large: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Add Voronoi `cells` and `linked_pivots`, both arrays of pivot keys, to the members of large regions."""
    large_region_members = members.join(large, "region")
    pivots = top_k(
        large_region_members,
        ["region"],
        [F.xxhash64("region", "key"), "key"],
        NUM_PIVOTS,
    )
    pivots = pivots.selectExpr(
        *_MEMBER_COLUMNS, "explode(sequence(0, blocks - 1)) AS block", "rank"
    )
    blocks = large_region_members.selectExpr(
        *_MEMBER_COLUMNS,
        "pmod(xxhash64(key), blocks) AS block",
        f"{NUM_PIVOTS + 1} AS rank",
    )

    def assign_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank").select(_MEMBER_COLUMNS)
        pivot_keys = block["key"].to_numpy()[:NUM_PIVOTS]
        space = _build_set_space(block["text"].combine_chunks(), similarity)
        distances, linked = space.compare(
            np.arange(NUM_PIVOTS, len(block)), np.arange(NUM_PIVOTS)
        )
        assignments = block[NUM_PIVOTS:]
        for name, mask in (
            ("cells", space.regions(distances)),
            ("linked_pivots", linked),
        ):
            pivot_lists = arrays.list_array(
                pivot_keys[np.nonzero(mask)[1]],
                arrays.counts_to_bounds(mask.sum(axis=1)),
            )
            assignments = assignments.append_column(name, pivot_lists)
        return assignments

    schema = (
        f"{members.schema.toDDL()}, cells ARRAY<BIGINT>, linked_pivots ARRAY<BIGINT>"
    )
    return (
        blocks.union(pivots)
        .groupBy("region", "block")
        .applyInArrow(assign_cells, schema)
    )


def _plan_splits(
    assignments: DataFrame, large: DataFrame, block_load: int, count_links: bool
) -> DataFrame:
    """Decide whether to `split` each large region, and compute the best pivot (`centre`) and block counts used if not."""
    cell_sizes = (
        assignments.select("region", F.explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
    )
    split_costs = cell_sizes.groupBy("region").agg(
        F.sum(F.pow("count", 2)).alias("work")
    )
    pivot_links = assignments.filter(F.lit(not count_links)).withColumn(
        "pivot", F.explode("linked_pivots")
    )
    pivot_coverage = _sizes(pivot_links, "region", "pivot")
    best_pivots = pivot_coverage.groupBy("region").agg(
        F.max(F.struct("load", "pivot", "size")).alias("best")
    )
    settled_size = "coalesce(best.size, 0)"
    settled_load = "coalesce(best.load, 0)"
    return (
        large.join(split_costs, "region")
        .join(best_pivots, "region", "left")
        .select(
            "region",
            should_split(F.col("work"), F.col("size")).alias("split"),
            F.col("best.pivot").alias("centre"),
            _num_blocks(
                f"size - {settled_size}", f"load - {settled_load}", block_load
            ).alias("open_blocks"),
            _num_blocks(settled_size, settled_load, block_load).alias("settled_blocks"),
        )
    )


def _build_set_space(texts: pa.Array, similarity: ShingleSimilarity) -> JaccardSpace:
    return JaccardSpace(*similarity.sets(arrays.pack_texts(texts)), similarity.percent)


def _join_tiles(
    similarity: ShingleSimilarity, count_links: bool, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each member's `root` (the earliest key connected to it in its tile) and its link count for that tile."""
    shingles, bounds = similarity.sets(arrays.pack_texts(batch["text"]))
    keys = batch["key"].to_numpy()
    roots = keys.copy()
    link_counts = np.zeros(len(keys), np.int64)
    for start, end in pairwise(
        arrays.run_bounds(batch["region"].to_numpy(), batch["tile"].to_numpy()).tolist()
    ):
        if end - start > 1:
            tile_bounds = bounds[start : end + 1]
            adjacency = JaccardSpace(
                shingles[tile_bounds[0] : tile_bounds[-1]],
                tile_bounds - tile_bounds[0],
                similarity.percent,
            ).links()
            roots[start:end] = keys[start + find_component_roots(adjacency)]
            if count_links:
                link_counts[start:end] = _count_links(batch[start:end], adjacency)
    yield pa.record_batch({"key": keys, "root": roots, "links": link_counts}).filter(
        (roots != keys) | (link_counts > 0)
    )


def _count_links(tile: pa.RecordBatch, adjacency: np.ndarray) -> np.ndarray:
    """Count each member's linked documents, excluding pairs counted in an earlier region or a separate diagonal tile."""
    regions, region_indices = np.unique(
        tile["before"].flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(tile), len(regions)), np.float32)
    membership[tile["before"].value_parent_indices().to_numpy(), region_indices] = 1
    block_ids = tile["block"].to_numpy()
    should_count = (
        adjacency
        & (membership @ membership.T == 0)
        & (tile["diagonal"][0].as_py() | (block_ids[:, None] != block_ids))
    )
    return should_count @ tile["weight"].to_numpy()
