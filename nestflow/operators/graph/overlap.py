"""Count the members shared by each pair of groups.

A member of n groups contributes n(n-1)/2 pairs to the result, so quadratic work is unavoidable. The
work is split into block pairs of bounded size that can be distributed across tasks, and members of
the same groups share their block pairs. If you only need connectivity, use connected components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.graph.membership import GROUP, MEMBER_COLUMN, MembershipGraph

GROUPS_PER_BLOCK = 64


def _build_block_pairs(bridges: DataFrame, groups_per_block: int) -> DataFrame:
    """Return pairs of group ID blocks (``these``, ``those``) with their ``shared`` member count."""
    block_count = F.ceil(F.col("member_degree") / groups_per_block)
    blocks = bridges.groupBy(
        MEMBER_COLUMN,
        block_count.alias("blocks"),
        F.pmod(F.xxhash64(GROUP), block_count).alias("block"),
    ).agg(F.sort_array(F.collect_list(GROUP)).alias("ids"))

    self_pairs = blocks.select(F.col("ids").alias("these"), F.col("ids").alias("those"))
    replicated_blocks = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    left_blocks = replicated_blocks.filter("block < partner").selectExpr(
        MEMBER_COLUMN, "block AS low", "partner AS high", "ids AS these"
    )
    right_blocks = replicated_blocks.filter("block > partner").selectExpr(
        MEMBER_COLUMN, "partner AS low", "block AS high", "ids AS those"
    )
    cross_pairs = left_blocks.join(right_blocks, [MEMBER_COLUMN, "low", "high"]).select(
        "these", "those"
    )
    return (
        self_pairs.unionByName(cross_pairs)
        .groupBy("these", "those")
        .agg(F.count("*").alias("shared"))
    )


def compute_group_overlap(
    graph: MembershipGraph, groups_per_block: int = GROUPS_PER_BLOCK
) -> DataFrame:
    """Return the ``shared`` member count and ``jaccard`` similarity of overlapping groups.

    Each pair appears once, with ``first_id`` < ``second_id``.
    """
    pairs = (
        _build_block_pairs(graph.bridges, groups_per_block)
        .withColumn("is_across", F.col("these") != F.col("those"))
        .withColumn("this", F.explode("these"))
        .withColumn("that", F.explode("those"))
        .filter(F.col("is_across") | (F.col("this") < F.col("that")))
        .groupBy(
            F.least("this", "that").alias("first_id"),
            F.greatest("this", "that").alias("second_id"),
        )
        .agg(F.sum("shared").alias("shared"))
    )
    for side in ("first", "second"):
        group_sizes = graph.groups.select(
            F.col(GROUP).alias(f"{side}_id"),
            F.col("group_degree").alias(f"{side}_size"),
        )
        pairs = graph.by_group.named(f"{side}_id").join(pairs, group_sizes)
    union_size = F.col("first_size") + F.col("second_size") - F.col("shared")
    return pairs.select(
        "first_id",
        "second_id",
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )
