"""DataFrame helpers shared by the corpus operators: materialization, row keys and salted joins."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.functions.columns import all_of, quoted
from nestflow.operators.joins import broadcast_if_small, estimate_row_bytes
from nestflow.scratch import materialize_with_metrics
from nestflow.session import session_settings

# IDs can be null or duplicated, so per-document results are keyed by both ID and content hash.
ROW_KEY = ("row_id", "row_hash")

# A stage's shuffle files are no longer needed once its output is materialized.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Target bucket members per salt value. A task buffers these while comparing probes against them.
LANE_ROWS = 500

# Shuffling a row into a bucket costs about as much as this many comparisons within one.
ROW_COST = 10


class MaterializedFrame(NamedTuple):
    """A DataFrame materialized to shared storage, and its row count."""

    rows: DataFrame
    count: int


def _materialize(
    df: DataFrame, path: str | None, **aggregates: Column
) -> tuple[DataFrame, dict]:
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize_with_metrics(df, path, count=F.count("*"), **aggregates)


def store(df: DataFrame, path: str | None = None) -> MaterializedFrame:
    """Materialize a DataFrame to shared storage so that it survives executor loss."""
    materialized_df, metrics = _materialize(df, path)
    return MaterializedFrame(materialized_df, metrics["count"])


def materialize_for_join(df: DataFrame, path: str | None = None) -> MaterializedFrame:
    """Materialize like :func:`store`, and broadcast the result if its measured size allows it.

    Larger results are shuffled. Because they come from a plain scan, Spark can split skewed keys.
    """
    materialized_df, metrics = _materialize(
        df, path, size=F.sum(estimate_row_bytes("*"))
    )
    return MaterializedFrame(
        broadcast_if_small(materialized_df, metrics["size"]), metrics["count"]
    )


def row_key(id_column: str, *content: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from an ID column and a hash of the ``content`` columns."""
    return [F.col(id_column).alias("row_id"), F.xxhash64(*content).alias("row_hash")]


def wrap_rows(documents: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and ``text``, nesting the input columns in ``row`` to avoid collisions."""
    return documents.select(
        *row_key("doc_id", "text"), "text", F.struct("*").alias("row")
    )


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add ``results``, replacing any columns of the same name."""
    passthrough_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    # In a single select, a result could resolve to an input column instead of the operator's own.
    results_df = df.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    return results_df.select(
        *(F.col(f"row.{quoted(name)}") for name in passthrough_cols), *results
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    how: str = "left",
    keys: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Join two DataFrames on ``keys`` using null-safe equality."""
    right_keys = {key: f"found_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())


def salt_count_for(bucket_size: Column) -> Column:
    """Return how many salt values :func:`salted_bucket_join` needs for a bucket of this size."""
    return F.ceil(bucket_size / LANE_ROWS)


def salted_bucket_join(
    probes: DataFrame, members: DataFrame, id_column: str, match: Column
) -> DataFrame:
    """Join probes (alias ``a``) to members (alias ``b``) on ``bucket`` and the ``match`` condition.

    Members are hashed across their bucket's ``lanes`` salt values and probes are replicated to all
    of them, spreading a skewed bucket over many tasks. Non-matching pairs are never materialized.
    """
    probes = probes.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    members = members.withColumn("lane", F.pmod(F.xxhash64(id_column), "lanes"))
    same_salted_key = (F.col("a.bucket") == F.col("b.bucket")) & (
        F.col("a.lane") == F.col("b.lane")
    )
    return probes.alias("a").join(members.alias("b"), same_salted_key & match)
