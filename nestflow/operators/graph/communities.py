"""Community detection by greedy modularity maximization.

Each group starts as its own community, and each member is initially assigned to its smallest group
(the ``seat`` column). Merging two communities increases modularity if they share more edges than
expected by chance given their volumes. Each level applies many merges, then contracts the graph
for the next level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.operators.graph.membership import (
    GROUP,
    MEMBER_COLUMN,
    MembershipGraph,
    union_vertices,
)
from nestflow.operators.ordering import max_row_per_key
from nestflow.operators.skew import SaltedKey
from nestflow.scratch import (
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _assign_shared_members(graph: MembershipGraph) -> DataFrame:
    """Return the edges of shared members, with each member's smallest group as ``seat``."""
    bridges = graph.bridges.select(GROUP, MEMBER_COLUMN)
    smallest_group = F.min_by(GROUP, F.struct("group_degree", GROUP))
    assignments = (
        graph.by_group.join(bridges, graph.groups)
        .groupBy(MEMBER_COLUMN)
        .agg(smallest_group.alias("seat"))
    )
    return materialize(graph.by_member.join(bridges, assignments))


def _single_group_edges(graph: MembershipGraph) -> DataFrame:
    """Return the edges of members that belong to exactly one group."""
    return graph.members.filter("member_degree = 1").select(
        MEMBER_COLUMN, F.col("home").alias(GROUP)
    )


def _initial_weights(graph: MembershipGraph, shared_edges: DataFrame) -> DataFrame:
    """Compute symmetric edge weights between initial communities. Internal edges count twice."""
    directed_edges = (
        _single_group_edges(graph)
        .select(GROUP, GROUP, F.lit(2))
        .toDF("source", "target", "weight")
        .union(shared_edges.select(GROUP, "seat", F.lit(1)))
        .union(shared_edges.select("seat", GROUP, F.lit(1)))
    )
    return _sum_edge_weights(directed_edges)


def _find_merges(
    edges: DataFrame, salted_key: SaltedKey, null_model_scale: float
) -> DataFrame:
    """Select communities (``source``) to merge into larger neighbours (``target``), with ``gain``.

    The expected edge count between two communities is ``null_model_scale`` times the product of
    their volumes.
    """
    candidates = edges.filter(F.col("source") != F.col("target"))
    volumes = edges.groupBy("source").agg(F.sum("weight"))
    for endpoint in ("source", "target"):
        candidates = salted_key.named(endpoint).join(
            candidates, volumes.toDF(endpoint, f"{endpoint}_volume")
        )

    def sort_key(endpoint: str) -> Column:
        # Break ties by hash so a chain of equal-volume communities does not all point one way.
        return F.struct(
            F.col(f"{endpoint}_volume").alias("volume"),
            F.xxhash64(endpoint).alias("draw"),
            F.col(endpoint).alias("id"),
        )

    def compute_gain(target_volume: Column) -> Column:
        return (
            F.col("weight") - null_model_scale * F.col("source_volume") * target_volume
        )

    scored = candidates.withColumn("gain", compute_gain(F.col("target_volume")))
    scored = scored.filter(
        (sort_key("source") < sort_key("target")) & (F.col("gain") > 0)
    )
    proposals = materialize(max_row_per_key(scored, ["source"], ["gain", "target"]))
    # A proposed merge target cannot also be a merge source at the same level.
    eligible = proposals.join(
        proposals.select(F.col("target").alias("source")).distinct(), "source", "anti"
    )

    # The gain must stay positive after accounting for other merges into the same target.
    # The best proposal for each target is always accepted.
    eligible = eligible.withColumn("merit", F.struct("gain", "source"))
    target_stats = eligible.groupBy("target").agg(
        F.sum("source_volume").alias("crowd"), F.max("merit").alias("best")
    )
    adjusted_gain = compute_gain(
        F.col("target_volume") + F.col("crowd") - F.col("source_volume")
    )
    is_accepted = (adjusted_gain > 0) | (F.col("merit") == F.col("best"))
    merges = salted_key.named("target").join(eligible, target_stats).filter(is_accepted)
    return merges.select("source", "target", "gain")


def _relabel(df: DataFrame, key: SaltedKey, merges: DataFrame) -> DataFrame:
    """Replace each community id in the key column with its merge target, if any."""
    joined = key.join(
        df, merges.select("source", "target").toDF(key.column, "joined"), "left"
    )
    return joined.withColumn(key.column, F.coalesce("joined", key.column)).drop(
        "joined"
    )


def _refine_member_communities(
    graph: MembershipGraph, shared_edges: DataFrame, groups: DataFrame
) -> DataFrame:
    """Assign each member to its initial group's community, or to one where it has more edges.

    A member with multiple edges in its current community is never moved, since that could
    disconnect the community.
    """
    candidates = (
        graph.by_group.join(shared_edges, groups)
        .groupBy(MEMBER_COLUMN, "community_id")
        .agg(
            F.count("*").alias("edges"),
            F.bool_or(F.col(GROUP) == F.col("seat")).alias("sits"),
        )
        .withColumn("stays", F.col("sits") & (F.col("edges") > 1))
    )
    shared = max_row_per_key(
        candidates, [MEMBER_COLUMN], ["stays", "edges", "sits", "community_id"]
    )
    unshared = graph.by_group.join(_single_group_edges(graph), groups)
    return shared.unionByName(unshared, allowMissingColumns=True)


def detect_communities(
    graph: MembershipGraph, resolution: float = 1.0, tolerance: float = 0.001
) -> DataFrame:
    """Label each vertex (``kind, id``) with a ``community_id``, the id of a group in its community.

    Communities are always connected. A higher ``resolution`` produces smaller ones, which is needed
    on very large graphs, where even a single edge exceeds the expected count. Merging stops after
    the first level that improves modularity by at most ``tolerance``. The result does not depend
    on partitioning.
    """
    null_model_scale = resolution / max(1, 2 * graph.edge_count)
    shared_edges = _assign_shared_members(graph)
    next_edges = _initial_weights(graph, shared_edges)
    group_count = graph.edge_count
    groups = graph.groups.select(GROUP, F.col(GROUP).alias("community_id"))
    while True:
        edges, edge_count = materialize_and_count(next_edges)
        by_source = SaltedKey.from_rows(edges, "source", at_most=edge_count)
        merges, metrics = materialize_with_metrics(
            _find_merges(edges, by_source, null_model_scale), gain=F.sum("gain")
        )
        by_community = SaltedKey.from_rows(groups, "community_id", at_most=group_count)
        groups, group_count = materialize_and_count(
            _relabel(groups, by_community, merges)
        )
        if (metrics["gain"] or 0) <= tolerance * graph.edge_count:
            return union_vertices(
                groups,
                _refine_member_communities(graph, shared_edges, groups),
                "community_id",
            )
        relabelled = _relabel(edges, by_source, merges)
        next_edges = _sum_edge_weights(
            _relabel(relabelled, by_source.named("target"), merges)
        )
