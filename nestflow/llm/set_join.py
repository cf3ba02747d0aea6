"""Exact, size-aware Jaccard similarity self-join that returns pairs or connected components.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
elements sorted by ascending frequency, two similar sets share two elements in their prefixes. Light
(small) sets are joined on the two-element subsets of their prefixes. Heavy (large) sets would
generate too many subsets, so they scan the inverted list of each prefix element instead.

Throughout, ``rest`` is the length of a set's suffix starting at a given element. It is an upper
bound on the overlap with any set whose first match is that element.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestflow.functions.columns import with_column_once
from nestflow.llm.frames import (
    ROW_COST,
    MaterializedFrame,
    salt_count_for,
    salted_bucket_join,
    store,
    materialize_for_join,
)
from nestflow.llm.shingles import SKETCH_WORDS
from nestflow.operators.graph.components import connected_components


def _meets_min_overlap(overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * F.col("size")


def _meets_jaccard_threshold(overlap: Column, percent: int) -> Column:
    """Check whether sets ``a`` and ``b`` meet the threshold given ``overlap`` shared elements."""
    return 100 * overlap >= percent * (F.col("a.size") + F.col("b.size") - overlap)


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix that must hold each set's first two matches, excluding unshared elements."""
    postings = sets.select("set_id", "size", F.explode("shingles").alias("element"))
    frequencies = postings.groupBy("element").agg(F.count("*").alias("frequency"))
    shared_postings = postings.join(
        materialize_for_join(frequencies.filter("frequency > 1")).rows, "element"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("frequency"), "element"
    )
    ranked = shared_postings.withColumn(
        "rest", F.row_number().over(frequency_window).cast("long")
    )
    return store(ranked.filter(_meets_min_overlap(F.col("rest") + 1, percent))).rows


def choose_size_boundary(prefixes: DataFrame, set_count: int) -> int:
    """Return the lowest-cost maximum size for light sets: zero or a power of two.

    A heavy set costs one row and one inverted list scan per element. A light set costs one row per
    subset, plus a scan of the sets expected to contain both of its elements by chance.
    """
    frequency = F.col("frequency").cast("double")
    prefix_length = F.count("*")
    scan_cost = F.sum(frequency)
    expected_collisions = (scan_cost**2 - F.sum(frequency**2)) / (2 * max(set_count, 1))
    costs = prefixes.groupBy("set_id", F.ceil(F.log2("size")).alias("power")).agg(
        (
            ROW_COST * prefix_length * (prefix_length - 1) / 2 + expected_collisions
        ).alias("light"),
        (ROW_COST * prefix_length + scan_cost).alias("heavy"),
    )
    cost_deltas = (
        costs.groupBy("power").agg(F.sum(F.col("light") - F.col("heavy"))).collect()
    )
    candidates = [(0.0, 0)]
    for power, cost_delta in sorted(cost_deltas):
        candidates.append((candidates[-1][0] + cost_delta, 2**power))
    return min(candidates)[1]


def _bucket_entries(
    sets: MaterializedFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Return one row per set and ``bucket``, the join key of a subset or an inverted list."""
    prefixes = _build_prefixes(sets.rows, percent)
    if boundary is None:
        boundary = choose_size_boundary(prefixes, sets.count)
    is_light = F.col("size") <= boundary
    first, second = (
        prefixes.filter(is_light).alias(name) for name in ("first", "second")
    )
    subsets = (
        first.join(second, ["set_id", "size"])
        .filter("first.rest > second.rest")
        .select(
            F.xxhash64("first.element", "second.element").alias("bucket"),
            "set_id",
            "size",
            (F.col("second.rest") + 1).alias("rest"),
        )
    )
    # The inverted lists also include light sets large enough to be similar to a heavy set.
    postings = prefixes.filter(100 * F.col("size") > percent * boundary)
    postings = postings.filter(_meets_min_overlap(F.col("rest"), percent))
    postings = postings.selectExpr("element bucket", "set_id", "size", "rest")
    return store(subsets.unionByName(postings)).rows


def _to_distinct_pairs(joined: DataFrame) -> DataFrame:
    id_cols = ("a.set_id", "b.set_id")
    return joined.select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    ).distinct()


def _pivot_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pair each bucket's members with its pivot, the set with the lowest ratio of rarer elements."""
    pivot_key = F.struct(F.col("rest") / F.col("size"), "set_id", "size", "rest")
    buckets = entries.groupBy("bucket").agg(
        F.max(pivot_key).alias("b"), F.count("*").alias("sets")
    )
    pivots = materialize_for_join(buckets.filter("sets > 1").select("bucket", "b")).rows
    joined = entries.alias("a").join(pivots, "bucket").filter("a.set_id != b.set_id")
    return _to_distinct_pairs(
        joined.filter(_meets_jaccard_threshold(F.least("a.rest", "b.rest"), percent))
    )


def _cross_component_candidate_pairs(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return all potentially similar pairs that share a bucket but not yet a ``component``."""
    component_counts = entries.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        salt_count_for(F.sum("count")).alias("lanes"),
        F.count("*").alias("components"),
    )
    members = entries.join(
        materialize_for_join(bucket_stats.filter("components > 1")).rows, "bucket"
    )
    members = store(members.join(sets.select("set_id", "sketch"), "set_id")).rows

    a, b = F.col("a.sketch"), F.col("b.sketch")
    sketch_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in range(SKETCH_WORDS)
    )
    max_overlap = F.shiftright(F.col("a.size") + F.col("b.size") - sketch_distance, 1)
    is_candidate = (
        F.expr("b.component = b.largest OR a.component < b.component")
        & _meets_jaccard_threshold(F.least("a.rest", "b.rest"), percent)
        & _meets_jaccard_threshold(max_overlap, percent)
    )
    # Every candidate pair has a set outside the bucket's largest component, so only those probe.
    probe_side = members.filter("component != largest")
    return _to_distinct_pairs(
        salted_bucket_join(probe_side, members, "set_id", is_candidate)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> MaterializedFrame:
    """Return the pairs whose full sets meet the threshold, with their ``jaccard`` similarity."""
    candidates = store(pairs)
    if not candidates.count:
        return MaterializedFrame(candidates.rows.withColumn("jaccard", F.lit(1.0)), 0)
    set_ids = candidates.rows.select(
        F.explode(F.array("high", "low")).alias("set_id")
    ).distinct()
    candidate_sets = sets.select("set_id", "size", "shingles").join(
        materialize_for_join(set_ids).rows, "set_id"
    )
    joined = candidates.rows.join(
        candidate_sets.alias("a"), F.expr("high = a.set_id")
    ).join(candidate_sets.alias("b"), F.expr("low = b.set_id"))
    overlap = F.size(F.array_intersect("a.shingles", "b.shingles")).cast("long")
    similar = with_column_once(joined, "shared", overlap)
    similar = similar.filter(_meets_jaccard_threshold(F.col("shared"), percent))
    return store(
        similar.selectExpr("high", "low", "shared / (a.size + b.size - shared) jaccard")
    )


def _with_component(df: DataFrame, component_map: DataFrame) -> DataFrame:
    labels = materialize_for_join(
        component_map.withColumnRenamed("high", "set_id")
    ).rows
    joined = df.join(labels, "set_id", "left")
    return joined.withColumn("component", F.coalesce("low", "set_id")).drop("low")


def similar_pairs(
    sets: MaterializedFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Return all similar pairs ``high`` > ``low``. See :func:`similar_components` for the input."""
    entries = _bucket_entries(sets, percent, boundary).withColumn(
        "component", F.col("set_id")
    )
    return _verified(
        _cross_component_candidate_pairs(entries, sets.rows, percent),
        sets.rows,
        percent,
    ).rows


def similar_components(
    sets: MaterializedFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Add ``component`` to distinct sets (``set_id``, ``size``, ``shingles``, ``sketch``).

    The first pass compares sets with one pivot per bucket, which clusters near-duplicates with one
    comparison per member. The second checks every remaining pair that could merge two components.
    This yields the exact components of the full similarity graph without generating most pairs.
    """
    entries = _bucket_entries(sets, percent, boundary)
    pivot_edges = _verified(
        _pivot_candidate_pairs(entries, percent), sets.rows, percent
    )
    component_map = connected_components(*pivot_edges)
    remaining_pairs = _cross_component_candidate_pairs(
        _with_component(entries, component_map), sets.rows, percent
    )
    cross_edges = _verified(remaining_pairs, sets.rows, percent)
    if cross_edges.count:
        merged_edges = component_map.unionByName(cross_edges.rows.drop("jaccard"))
        component_map = connected_components(
            merged_edges, pivot_edges.count + cross_edges.count
        )
    return _with_component(sets.rows, component_map)
