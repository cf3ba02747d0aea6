"""PageRank on the undirected membership graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.operators.graph.membership import (
    GROUP,
    MEMBER_COLUMN,
    MembershipGraph,
    union_vertices,
)
from nestflow.operators.skew import SaltedKey
from nestflow.scratch import materialize, materialize_and_count

# Materialize scores at this interval. The iterations in between form one query plan, which shuffles
# the edges only once.
ITERATIONS_PER_PLAN = 5


# Iterations use a single integer join key: even for groups and odd for members.
def _group_vertex_id() -> Column:
    return F.col("group_number") * 2


def _member_vertex_id() -> Column:
    return F.col(MEMBER_COLUMN).cast("long") * 2 + 1


def _is_collapsible_member() -> Column:
    """Check whether ``home`` and ``last_group`` cover all of a member's groups."""
    return F.col("member_degree") <= 2


def _collapse_equivalent_members(graph: MembershipGraph) -> DataFrame:
    """Collapse members of the same one or two groups into a representative and a member count.

    Equivalent members always have the same score, so the result is exact. Nearly every municipality
    is collapsible, which shrinks the graph to about the number of agglomerations.
    """
    grouped = graph.members.filter(_is_collapsible_member()).groupBy(
        "home", "last_group", "member_degree"
    )
    return materialize(
        grouped.agg(
            F.min(MEMBER_COLUMN).alias(MEMBER_COLUMN), F.count("*").alias("size")
        )
    )


def _build_weighted_edges(
    graph: MembershipGraph, representatives: DataFrame
) -> DataFrame:
    """Build ``vertex`` to ``target`` edges, weighted by the ``share`` of score they propagate."""
    collapsed_edges = representatives.select(
        F.explode(F.array_distinct(F.array("home", "last_group"))).alias(GROUP),
        MEMBER_COLUMN,
        (F.col("size") / F.col("member_degree")).alias("back"),
    )
    uncollapsed_edges = graph.by_member.join(
        graph.edges, graph.members.filter(~_is_collapsible_member())
    ).select(GROUP, MEMBER_COLUMN, (1 / F.col("member_degree")).alias("back"))

    def build_edge(source: Column, target: Column, weight: Column) -> Column:
        return F.struct(
            source.alias("vertex"), target.alias("target"), weight.alias("share")
        )

    group_to_member = build_edge(
        _group_vertex_id(), _member_vertex_id(), 1 / F.col("group_degree")
    )
    member_to_group = build_edge(_member_vertex_id(), _group_vertex_id(), F.col("back"))
    undirected_edges = graph.by_group.join(
        collapsed_edges.unionByName(uncollapsed_edges), graph.groups
    )
    return undirected_edges.select(F.inline(F.array(group_to_member, member_to_group)))


def pagerank(
    graph: MembershipGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each vertex (``kind, id``) with its ``degree`` and ``score``. Scores sum to 1."""
    vertex_count = max(1, graph.groups.select().union(graph.members.select()).count())
    representatives = _collapse_equivalent_members(graph)
    edges, edge_count = materialize_and_count(
        _build_weighted_edges(graph, representatives)
    )
    by_vertex = SaltedKey.from_rows(edges, "vertex", at_most=edge_count)
    updated_score = (1 - damping) / vertex_count + damping * F.sum(
        F.col("share") * F.col("score")
    )

    scores = (
        edges.select("vertex").distinct().withColumn("score", F.lit(1 / vertex_count))
    )
    for iteration in range(1, iterations + 1):
        contributions = by_vertex.join(edges, scores)
        scores = contributions.groupBy(F.col("target").alias("vertex")).agg(
            updated_score.alias("score")
        )
        if iteration % ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            scores = materialize(scores)

    def join_scores(df: DataFrame, vertex_id: Column) -> DataFrame:
        return df.withColumn("vertex", vertex_id).join(scores, "vertex").drop("vertex")

    group_pair = F.to_json(F.array("home", "last_group")).alias("ends")
    by_group_pair = SaltedKey.from_counts(
        representatives.select(group_pair, "size"), "ends", "size", graph.edge_count
    )
    collapsed_members = by_group_pair.join(
        graph.members.filter(_is_collapsible_member()).select("*", group_pair),
        join_scores(representatives, _member_vertex_id()).select(group_pair, "score"),
    )
    uncollapsed_members = join_scores(
        graph.members.filter(~_is_collapsible_member()), _member_vertex_id()
    )
    return union_vertices(
        join_scores(graph.groups, _group_vertex_id()).withColumnRenamed(
            "group_degree", "degree"
        ),
        uncollapsed_members.unionByName(
            collapsed_members.drop("ends")
        ).withColumnRenamed("member_degree", "degree"),
        "degree",
        "score",
    )
