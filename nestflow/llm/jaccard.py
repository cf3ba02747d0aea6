"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.llm.frames import (
    ROW_KEY,
    MaterializedFrame,
    join_null_safe,
    wrap_rows,
    row_key,
    store,
    materialize_for_join,
    unwrap_rows,
)
from nestflow.llm.set_join import similar_components, similar_pairs
from nestflow.llm.shingles import size_and_probes, shingle_set_struct
from nestflow.scratch import temporary_stages

# Sampling rate, as a multiple of the largest fraction of unique shingles that still allows a match.
PROBE_MARGIN = 1.6


def _compute_shingle_stats(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's ``n_shingles`` and flag match candidates with ``may_link``.

    A document cannot match if too many of its shingles are unique to it. Counting one hash range
    across the corpus rules out most documents; the rest go through the full similarity join.
    """
    probes = size_and_probes("text", width, PROBE_MARGIN * (100 - percent) / 100)
    probed = texts.select(*ROW_KEY, probes).withColumn(
        "number", F.monotonically_increasing_id()
    )
    size = F.col("n_shingles")
    may_link = (size > 0) & (100 * (size - F.zeroifnull("own")) >= percent * size)
    with temporary_stages(texts.sparkSession) as result:
        probed = store(probed).rows
        unique_shingle_counts = (
            probed.select("number", F.explode("probes").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("number").alias("number"))
            .filter("holders = 1")
            .groupBy("number")
            .agg(F.count("*").alias("own"))
        )
        stats = probed.drop("probes").join(unique_shingle_counts, "number", "left")
        return store(
            stats.select(*ROW_KEY, size, may_link.alias("may_link")), result
        ).rows


def _deduplicate_shingle_sets(
    documents: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame, MaterializedFrame]:
    """Return known singletons, candidate rows with their set ``digest``, and the distinct sets."""
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be 51 to 100 percent"
        )
    texts = documents.select(*row_key("doc_id", "text"), "text")
    stats = _compute_shingle_stats(texts, width, percent)
    candidates = materialize_for_join(stats.filter("may_link").select(*ROW_KEY)).rows
    members = join_null_safe(texts, candidates, "semi").select(
        *ROW_KEY, shingle_set_struct("text", width)
    )
    members = store(
        members.withColumn("n_shingles", F.size("shingles").cast("long"))
    ).rows

    # Partial aggregation collapses any number of duplicate sets before the shuffle.
    sets = members.groupBy("digest", F.col("n_shingles").alias("size")).agg(
        F.min(F.struct(F.isnull("row_id").alias("unnamed"), *ROW_KEY)).alias(
            "first_row"
        ),
        F.first("shingles").alias("shingles"),
        F.first("sketch").alias("sketch"),
    )
    sets = store(sets.withColumn("set_id", F.monotonically_increasing_id()))
    return stats.filter("NOT may_link"), members, sets


def _with_representatives(members: DataFrame, representatives: DataFrame) -> DataFrame:
    joined = members.join(
        materialize_for_join(representatives.select("digest", "leader")).rows, "digest"
    )
    return joined.select(*ROW_KEY, "n_shingles", "leader")


def _cluster_documents(
    documents: DataFrame, width: int, percent: int, boundary: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return known singletons, and the other rows with their cluster representative, ``leader``."""
    singletons, members, sets = _deduplicate_shingle_sets(documents, width, percent)
    components = similar_components(sets, percent, boundary)
    representatives = components.groupBy("component").agg(
        F.min("first_row").alias("leader")
    )
    return singletons, _with_representatives(
        members,
        components.join(materialize_for_join(representatives).rows, "component"),
    )


def _union_group_assignments(
    singletons: DataFrame, clustered: DataFrame, group_col: str
) -> DataFrame:
    return singletons.selectExpr(
        "row_id doc_id", "n_shingles", f"row_id {group_col}"
    ).unionByName(
        clustered.selectExpr(
            "row_id doc_id", "n_shingles", f"leader.row_id {group_col}"
        )
    )


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` per document (``doc_id``, ``text``).

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``width`` words, or the
    whole text if it is shorter. Two documents are linked if their Jaccard similarity is at least
    ``percent``, and ``component_id`` is the smallest id in the connected component. ``boundary`` is
    the maximum set size for the subset join; it only affects performance and defaults to a
    cost-based choice.

    Null or blank text has no shingles and no links. Every row counts as a document, including
    duplicates and rows with a null id. A component with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input returns no rows.
    """
    with temporary_stages(documents.sparkSession) as result:
        singletons, clustered = _cluster_documents(documents, width, percent, boundary)
        return store(
            _union_group_assignments(singletons, clustered, "component_id"), result
        ).rows


def jaccard_links(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return the similarity graph as two DataFrames, using the rules of :func:`jaccard_components`.

    The first maps each document to its ``class_id``, the smallest id with an identical shingle set.
    The second has ``class_a``, ``class_b`` and ``jaccard`` for each linked pair of classes, so it
    grows quadratically with the size of a near-duplicate cluster.
    """
    singletons, members, sets = _deduplicate_shingle_sets(documents, width, percent)
    classes = sets.rows.withColumnRenamed("first_row", "leader")
    links = similar_pairs(sets, percent)
    for join_key, class_col in (("low", "class_a"), ("high", "class_b")):
        links = links.join(
            classes.selectExpr(f"set_id {join_key}", f"leader.row_id {class_col}"),
            join_key,
        )
    membership = _union_group_assignments(
        singletons, _with_representatives(members, classes), "class_id"
    )
    return membership, links.select("class_a", "class_b", "jaccard")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, from each component of :func:`jaccard_components`.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Rows with no words are always kept.
    """
    is_representative = F.expr(
        "row_id <=> leader.row_id AND row_hash = leader.row_hash"
    ).alias("leads")
    with temporary_stages(documents.sparkSession) as result:
        _, clustered = _cluster_documents(documents, width, percent, None)
        key_counts = clustered.groupBy(*ROW_KEY, is_representative).count()
        duplicate_keys = materialize_for_join(
            key_counts.filter("NOT leads OR count > 1"), result
        ).rows
    rows = wrap_rows(documents)
    deduped = join_null_safe(rows, duplicate_keys, "anti")
    if not (repeated_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduped = deduped.unionByName(
            join_null_safe(rows, repeated_representatives, "semi").dropDuplicates(
                list(ROW_KEY)
            )
        )
    return unwrap_rows(deduped)
