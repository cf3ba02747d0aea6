"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a path of n vertices converges in about log n iterations, versus n for label propagation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.graph.membership import GROUP, MembershipGraph
from nestflow.operators.skew import SaltedKey
from nestflow.scratch import materialize, materialize_with_metrics


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _star_contraction_step(edges: DataFrame, edge_count: int) -> DataFrame:
    """Rewire edges towards their component's minimum vertex, flagging changes in ``moved``."""
    by_low = SaltedKey.from_rows(edges, "low", at_most=edge_count)
    by_high = SaltedKey.from_rows(edges, "high", at_most=edge_count)

    # Large-star: replace each edge's lower endpoint with its smallest lower neighbour, if any.
    large_star = by_low.join(edges, _min_neighbours(edges, "low"), "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )
    # Small-star: connect each vertex and its other lower neighbours to its minimum neighbour.
    is_rewired = F.col("low") != F.col("least")
    small_star = by_high.join(large_star, _min_neighbours(large_star, "high")).select(
        F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | is_rewired).alias("moved"),
    )
    return small_star.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))


def connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Map each vertex to its component's minimum vertex, given edges with ``high`` > ``low``.

    The minimum vertex has no row of its own. ``edge_count`` is an upper bound on the input size.
    """
    while True:
        edges, metrics = materialize_with_metrics(
            _star_contraction_step(edges, edge_count),
            count=F.count("*"),
            moved=F.count_if("moved"),
        )
        edges = edges.drop("moved")
        edge_count = metrics["count"]
        if metrics["moved"] == 0:
            return edges


def components(graph: MembershipGraph) -> DataFrame:
    """Label each group with its component's size and ``component_id`` (its minimum group id)."""
    # Connect a member's groups through its ``home`` group: one edge per group, not one per pair.
    non_home_edges = graph.bridges.filter(F.col(GROUP) != F.col("home"))
    edges = non_home_edges.select(
        F.col(GROUP).alias("high"), F.col("home").alias("low")
    )
    roots = connected_components(edges, graph.edge_count).withColumnRenamed(
        "high", GROUP
    )

    # Count each member once, under its ``home`` group.
    group_rows = (
        graph.edges.select(GROUP)
        .unionByName(roots, allowMissingColumns=True)
        .unionByName(graph.members.select(F.col("home").alias(GROUP), "home"), True)
    )
    labelled = materialize(
        group_rows.groupBy(GROUP).agg(
            F.coalesce(F.min("low"), F.col(GROUP)).alias("component_id"),
            F.count("home").alias("at_home"),
        )
    )
    sizes = labelled.groupBy("component_id").agg(
        F.count("*").alias("aglomeracoes"), F.sum("at_home").alias("municipios")
    )
    by_component = SaltedKey.from_counts(
        sizes, "component_id", "aglomeracoes", graph.edge_count
    )
    groups_with_sizes = by_component.join(labelled, sizes)
    return groups_with_sizes.select(GROUP, "component_id", "aglomeracoes", "municipios")
