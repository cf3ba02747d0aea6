"""Idempotent upserts into stored tables. Each is safe to rerun, even after a partial failure."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import set_table_property, table_properties
from nestflow.operators.counts import count_by
from nestflow.operators.messages import VALID, decode
from nestflow.operators.nested import serving_rows
from nestflow.operators.ordering import max_row_per_key
from nestflow.operators.versions import (
    get_latest_documents,
    get_latest_municipio_attributes,
)
from nestflow.schemas import READING_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS
from nestflow.scratch import materialize
from nestflow.sinks.keyed import KeyedTable
from nestflow.sinks.tables import (
    create_sharded_table,
    overwrite_table,
    rewrite_shards,
    choose_shard_count,
)
from nestflow.storage import locate

# Sort order for the versions of a reading. The highest-ranked version is the current one.
READING_VERSION_ORDER = (
    "received_at",
    "amount",
    "observed_at",
    "municipio_id",
    "indicator_id",
    "station_id",
)

_DEDUPLICATED_PROPERTY = "nestflow.oneVersionPerReading"


def create_history_table(readings: DataFrame, table: str) -> None:
    """Create the history table for :func:`merge_messages`, range-sharded by ``reading_id``.

    IDs increase over time, so a daily merge only needs to rewrite a few shards.
    """
    row_count = readings.count()
    num_shards = choose_shard_count(row_count)
    ids_per_shard = max(1, math.ceil(row_count / num_shards))
    create_sharded_table(readings, table, f"reading_id DIV {ids_per_shard}", num_shards)


def upsert_documents(documents: DataFrame, table: KeyedTable) -> None:
    """Replace each agglomeration's rows with the flattened rows of its latest document.

    New IDs are inserted. An agglomeration is deleted if its latest document has no members.
    """
    latest_df = get_latest_documents(documents)
    table.upsert(
        latest_df.select(F.col("id").alias("aglomeracao_id")), serving_rows(latest_df)
    )


def merge_registry(documents: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert the municipalities found in ``documents`` into the registry. Nothing is deleted.

    Existing rows take the latest ``nome`` and ``uf_id`` where those are not null. Returns the
    ``municipio_id`` and ``outcome`` ('inserted' or 'updated') of the rows that changed.
    """
    registry_df = table.read()
    tracked_cols = ["nome", "uf_id"]
    source_df = get_latest_municipio_attributes(documents).select(
        "municipio_id", F.struct(*tracked_cols).alias("seen")
    )
    joined_df = source_df.join(
        registry_df.withColumn("known", F.lit(True)), "municipio_id", "left"
    )
    merged_cols = {
        name: F.coalesce(F.col("seen")[name], F.col(name)) for name in tracked_cols
    }
    has_changed = ~F.struct(*merged_cols.values()).eqNullSafe(F.struct(*tracked_cols))
    outcome = F.when(F.col("known").isNull(), "inserted").when(has_changed, "updated")
    changes_df = materialize(
        joined_df.withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .withColumns(merged_cols)
        .select(*registry_df.columns, "outcome")
    )
    table.upsert(changes_df, changes_df.drop("outcome"))
    return changes_df.select("municipio_id", "outcome")


def _append_new_rejects(rejected_df: DataFrame, path: str) -> None:
    """Append rejected messages not already in ``path``, deduplicated by partition and offset."""
    spark = rejected_df.sparkSession
    key_cols = ["msg_partition", "msg_offset"]
    locate(spark, path).make_folder()
    existing_df = spark.read.schema(rejected_df.schema).parquet(path)
    rejected_df.dropDuplicates(key_cols).join(existing_df, key_cols, "anti").write.mode(
        "append"
    ).parquet(path)


def merge_messages(messages: DataFrame, table: str, rejects_path: str) -> None:
    """Merge topic messages into the history table, keeping the latest version of each reading.

    On an exact tie the stored version wins, since it may have columns that messages lack. Invalid
    messages are written once to ``rejects_path`` with their ``verdict``. The first merge rewrites
    the whole table to deduplicate the initial load; later merges rewrite only affected shards.
    """
    spark = messages.sparkSession
    is_valid = F.col("verdict") == VALID
    decoded_df = materialize(
        decode(messages, READING_PAYLOAD_SCHEMA, READING_REQUIRED_FIELDS).withColumn(
            "msg_value", F.when(~is_valid, F.col("msg_value"))
        )
    )
    _append_new_rejects(
        decoded_df.filter(~is_valid).select(*messages.columns, "verdict"), rejects_path
    )
    updates_df = decoded_df.filter(is_valid).select(
        *READING_PAYLOAD_SCHEMA.names, F.col("msg_time").alias("received_at")
    )

    def merge_updates(history_df: DataFrame) -> DataFrame:
        versions_df = history_df.withColumn("stored", F.lit(True))
        versions_df = versions_df.unionByName(updates_df, allowMissingColumns=True)
        order_cols = [*READING_VERSION_ORDER, "stored"]
        return max_row_per_key(versions_df, ["reading_id"], order_cols).drop("stored")

    is_first_merge = _DEDUPLICATED_PROPERTY not in table_properties(spark, table)
    rewrite_shards(table, updates_df, merge_updates, all_shards=is_first_merge)
    set_table_property(spark, table, _DEDUPLICATED_PROPERTY, "true")


def deduplicate_table(
    spark: SparkSession, table: str, path: str | None = None
) -> DataFrame:
    """Rewrite a table without duplicate rows, optionally at ``path``.

    Returns the distinct rows with their original occurrence counts in ``copies``.
    """
    df = spark.table(table)
    counts_df = materialize(count_by(df, df.columns, "copies"))
    overwrite_table(counts_df.drop("copies"), table, path)
    return counts_df
