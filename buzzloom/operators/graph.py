"""Tree roots and connected components using iterative joins. Each iteration is materialized to truncate lineage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buzzloom.operators.joins import look_up
from buzzloom.storage.workspace import materialize, materialize_with_metrics

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Add `root` and `depth` to the edges (`node`, `parent`) of a forest.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth. Nodes whose root is
    resolved are not written again.
    """
    pending_df = materialize(
        edges.selectExpr(
            "node", "parent", "parent AS root", "1L AS depth", "false AS arrived"
        )
    )
    resolved_dfs = []
    while True:
        nodes_df = reduce(DataFrame.union, resolved_dfs, pending_df)
        ancestors_df = nodes_df.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS up"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending_df = look_up(pending_df, ancestors_df, ["root"]).selectExpr(
                "node",
                "parent",
                "coalesce(up.root, root) AS root",
                "depth + coalesce(up.depth, 0) AS depth",
                "coalesce(up.arrived, true) AS arrived",
            )
        updated_df, metrics = materialize_with_metrics(
            pending_df, left=F.expr("count_if(NOT arrived)")
        )
        resolved_dfs.append(updated_df.filter("arrived"))
        if not metrics["left"]:
            return reduce(DataFrame.union, resolved_dfs).drop("arrived")
        pending_df = updated_df.filter("NOT arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its component, given undirected edges with `high` > `low`.

    Alternates large-star and small-star (Kiveris et al., SoCC 2014) until every component is a star. The
    number of edges never grows, and neighbourhoods are only ever aggregated, not collected.
    """

    def get_min_neighbour(df: DataFrame, node_col: str) -> DataFrame:
        return df.groupBy(F.col("high").alias(node_col)).agg(
            F.min("low").alias("least")
        )

    edges, changed = edges.select("high", "low"), True
    while changed:
        large_star_df = look_up(
            edges, get_min_neighbour(edges, "low"), ["low"]
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star_df = look_up(
            large_star_df, get_min_neighbour(large_star_df, "high"), ["high"]
        ).selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            deduplicated_df, moved=F.count_if("moved")
        )
        edges = edges.drop("moved")
        changed = metrics["moved"]

    roots_df = (
        edges.select("low").distinct().selectExpr("low AS node", "low AS component")
    )
    return roots_df.union(edges)
