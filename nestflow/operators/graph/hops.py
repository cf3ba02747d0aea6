"""Hop distances between groups, where groups that share a member are one hop apart."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.graph.membership import GROUP, MEMBER_COLUMN, MembershipGraph
from nestflow.scratch import materialize, new_folder
from nestflow.storage import locate


def get_largest_group(graph: MembershipGraph) -> DataFrame:
    """Return the group with the most members, breaking ties by lowest ID."""
    return graph.groups.orderBy(F.desc("group_degree"), GROUP).limit(1).select(GROUP)


def compute_hop_distances(graph: MembershipGraph, start_groups: DataFrame) -> DataFrame:
    """Return each group's minimum ``hops`` from any of ``start_groups``, or null if unreachable.

    Runs a breadth-first search until no new groups are reached, carrying forward only unvisited
    edges. Each iteration writes them partitioned by whether their group was just reached, so the
    next iteration does not rescan visited edges.
    """
    spark = start_groups.sparkSession
    sources = materialize(start_groups.select(GROUP).distinct())
    levels_dir = new_folder(spark, "levels")
    unvisited, frontier = graph.bridges.select(GROUP, MEMBER_COLUMN), sources
    for hops in count():
        flagged_edges = graph.by_group.join(
            unvisited, frontier.withColumn("hops", F.lit(hops)), "left"
        )
        flagged_edges = flagged_edges.withColumn("reached", F.isnotnull("hops"))
        hop_dir = f"{levels_dir}/{hops}"
        flagged_edges.write.partitionBy("reached").parquet(hop_dir)
        partitions = locate(spark, hop_dir).visible_names()
        if len(partitions) < 2:
            break
        unvisited, visited = (
            spark.read.schema(unvisited.schema).parquet(f"{hop_dir}/{partition}")
            for partition in partitions
        )
        members = visited.select(MEMBER_COLUMN).distinct()
        frontier = graph.by_member.join(unvisited, members).select(GROUP).distinct()

    distances = sources.withColumn("hops", F.lit(0))
    if hops or partitions == ["reached=true"]:
        reader = spark.read.schema(distances.schema).option("recursiveFileLookup", True)
        distances = distances.unionByName(
            reader.parquet(f"{levels_dir}/*/reached=true")
        ).distinct()
    return graph.groups.select(GROUP).join(distances, GROUP, "left")
