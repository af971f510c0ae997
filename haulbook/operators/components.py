"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and even a long chain converges in a number of iterations logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from haulbook.operators.joins import lookup_join
from haulbook.operators.scratch import materialize


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, output_col: str
) -> DataFrame:
    """Add the minimum node id of each row's connected component, which may be the row's own id.

    `links` has the columns `node` and `link`; nodes that share a link are connected. Each node gets an
    edge only to the link's minimum node, which avoids generating all pairs for a widely shared link.
    """
    min_nodes = links.groupBy("link").agg(F.min("node").alias("low"))
    edges = lookup_join(links, min_nodes, "link", "inner").select(
        col("node").alias("high"), "low"
    )
    return with_component_root(df, node_col, contract_to_stars(edges), output_col)


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `high`-to-`low` edges until each node points only to the minimum id in its component."""
    edges = materialize(_simplify_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_component_root(
    df: DataFrame, node_col: str, star_edges: DataFrame, output_col: str
) -> DataFrame:
    """Add each row's component root from `star_edges`. An isolated node is its own root."""
    roots = star_edges.select(col("high").alias(node_col), col("low").alias(output_col))
    return df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return edges.where(col("high") != col("low")).distinct()


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum of its neighbourhood, including itself."""
    joined = lookup_join(
        edges, _lowest_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _lowest_neighbours(edges), "high", "inner")
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _simplify_edges(
        joined.select(leaf.alias("high"), col("lowest").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star's root or a leaf attached to exactly one root."""
    endpoints = edges.select(
        posexplode(array("high", "low")).alias("is_centre", "node")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum(1 - col("is_centre")) + F.max("is_centre")).alias("roles")
    )
    return role_counts.where(col("roles") > 1).isEmpty()
