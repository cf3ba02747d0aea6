"""The bipartite graph of agglomerations (*groups*) and their municipalities (*members*).

Algorithms run directly on the bipartite graph. A group-to-group projection would produce a
quadratic number of edges for a member that belongs to many groups.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.skew import SaltedKey
from nestflow.operators.territory import memberships
from nestflow.scratch import materialize, materialize_and_count

GROUP = "aglomeracao_id"
MEMBER_COLUMN = "municipio_id"


class MembershipGraph:
    """Distinct membership edges from serving rows, and the tables derived from them.

    Derived tables are materialized on first use, so several algorithms can share one graph.
    """

    def __init__(self, serving_df: DataFrame):
        self.edges, self.edge_count = materialize_and_count(memberships(serving_df))

    @cached_property
    def groups(self) -> DataFrame:
        """One row per group, with its ``group_degree`` and an arbitrary unique ``group_number``."""
        degrees = self.edges.groupBy(GROUP).agg(F.count("*").alias("group_degree"))
        return materialize(
            degrees.withColumn("group_number", F.monotonically_increasing_id())
        )

    @cached_property
    def members(self) -> DataFrame:
        """Each member's ``member_degree`` and min (``home``) and max (``last_group``) group IDs."""
        member_stats = self.edges.groupBy(MEMBER_COLUMN).agg(
            F.count("*").alias("member_degree"),
            F.min(GROUP).alias("home"),
            F.max(GROUP).alias("last_group"),
        )
        return materialize(member_stats)

    @cached_property
    def bridges(self) -> DataFrame:
        """The edges of members that belong to multiple groups, with those members' attributes.

        Only these edges connect groups, and they are usually a small fraction of the graph.
        """
        shared_members = self.members.filter(F.col("member_degree") > 1).drop(
            "last_group"
        )
        return materialize(self.by_member.join(self.edges, shared_members))

    @cached_property
    def by_group(self) -> SaltedKey:
        """The salted key for joining edges on group ID."""
        return SaltedKey.from_counts(
            self.groups, GROUP, "group_degree", self.edge_count
        )

    @cached_property
    def by_member(self) -> SaltedKey:
        """The salted key for joining edges on member ID."""
        return SaltedKey.from_counts(
            self.members, MEMBER_COLUMN, "member_degree", self.edge_count
        )


def union_vertices(groups: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Union groups and members into rows of ``kind``, a string ``id``, and the given columns."""

    def to_vertices(df: DataFrame, kind: str, id_column: str) -> DataFrame:
        vertex_id = F.col(id_column).cast("string")
        return df.select(F.lit(kind).alias("kind"), vertex_id.alias("id"), *columns)

    return to_vertices(groups, "aglomeracao", GROUP).unionByName(
        to_vertices(members, "municipio", MEMBER_COLUMN)
    )
