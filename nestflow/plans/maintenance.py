"""Table maintenance plans. Each plan works on its own copy and does not modify the input."""

from pyspark.sql import DataFrame, SparkSession

from nestflow.catalog import ensure_table, qualify_with_new_database
from nestflow.jobs import merges
from nestflow.operators import versions
from nestflow.schemas import READING_PAYLOAD_SCHEMA, SERVING_ROW_SCHEMA
from nestflow.scratch import new_folder
from nestflow.sinks.keyed import KeyedTable
from nestflow.sinks.tables import read_sharded_table
from nestflow.sources.dataset import read_for_parsing, read_table, table_path


def upsert_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each agglomeration's serving rows with those from its latest document."""
    serving_df = read_table(spark, data_dir, "served_rows")
    table = KeyedTable.create(
        serving_df, qualify_with_new_database(spark, "served_rows"), "aglomeracao_id"
    )
    merges.upsert_documents(read_table(spark, data_dir, "aglomeracao_docs"), table)
    return table.read()


def municipio_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert municipalities from the documents into the registry and report each row's outcome."""
    municipios_df = read_table(spark, data_dir, "municipios")
    table = KeyedTable.create(
        municipios_df, qualify_with_new_database(spark, "municipios"), "municipio_id"
    )
    changes_df = merges.merge_registry(
        read_table(spark, data_dir, "aglomeracao_docs"), table
    )
    registry_df = table.read().select("municipio_id", "nome", "uf_id", "populacao")
    return registry_df.join(changes_df, "municipio_id", "left").fillna(
        {"outcome": "unchanged"}
    )


def live_to_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live topic messages into the history table, keeping each reading's latest version."""
    table_name = qualify_with_new_database(spark, "readings")
    merges.create_history_table(read_table(spark, data_dir, "readings"), table_name)
    messages_df = read_for_parsing(spark, data_dir, "topic_messages")
    merges.merge_messages(messages_df, table_name, new_folder(spark, "rejects"))
    return read_sharded_table(spark, table_name).select(
        *READING_PAYLOAD_SCHEMA.names, "received_at"
    )


def served_rows_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the serving table and return each distinct row's original occurrence count."""
    table_name = qualify_with_new_database(spark, "served_rows")
    ensure_table(
        spark,
        table_name,
        SERVING_ROW_SCHEMA,
        location=table_path(data_dir, "served_rows"),
    )
    return merges.deduplicate_table(spark, table_name, new_folder(spark, "served_rows"))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List municipalities that joined or left each agglomeration between successive extractions."""
    return versions.detect_membership_changes(
        read_table(spark, data_dir, "aglomeracao_docs")
    )


def membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each municipality's agglomeration memberships."""
    return versions.build_membership_periods(
        read_table(spark, data_dir, "aglomeracao_docs")
    )
