"""Pre-load and post-load data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nestflow.operators import messages, quality
from nestflow.operators.nested import serving_rows
from nestflow.schemas import DOCUMENT_SCHEMA, LENGTH_LIMITS, READING_PAYLOAD_SCHEMA
from nestflow.scratch import new_folder
from nestflow.sinks.files import write_split
from nestflow.sources.dataset import read_for_parsing, read_table
from nestflow.sources.rest import is_successful_response

# Entity type of the objects at each JSON path in an API response.
SCOPES_BY_JSON_PATH = {
    "$[]": "document",
    "$[].municipios[]": "municipio",
    "$[].municipios[].UF": "uf",
    "$[].municipios[].UF.regiao": "regiao",
}


def string_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document values that exceed their column's length limit."""
    documents_df = read_table(spark, data_dir, "aglomeracao_docs")
    flattened_df = serving_rows(documents_df, keep=["record_id"], position="member_no")
    return quality.length_violations(flattened_df, LENGTH_LIMITS).select(
        "record_id", "member_no", "column_name", "char_count", "max_chars"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown and missing keys in API responses, which parsing would silently ignore."""
    responses_df = read_for_parsing(spark, data_dir, "api_responses").filter(
        is_successful_response()
    )
    drift_df = quality.schema_drift(
        responses_df, "response_id", "body", ArrayType(DOCUMENT_SCHEMA)
    )
    drift_by_scope_df = drift_df.replace(SCOPES_BY_JSON_PATH, subset="path")
    return drift_by_scope_df.withColumnsRenamed({"path": "scope", "texts": "responses"})


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile serving table members with the latest documents to detect silent load failures."""
    return quality.reconcile_members(
        read_table(spark, data_dir, "served_rows"),
        read_table(spark, data_dir, "aglomeracao_docs"),
    )


def registry_mismatch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate serving rows against the municipality registry and count findings per state."""
    return quality.registry_findings(
        read_table(spark, data_dir, "served_rows"),
        read_table(spark, data_dir, "municipios"),
    )


def schema_checked_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages against their registered schemas and write rejects to a separate output."""
    payload_cols = ["reading_id", "observed_at", "station_id", "amount"]
    decoded_df = messages.decode_with_registry(
        messages.deduplicate_messages(read_table(spark, data_dir, "topic_messages")),
        read_table(spark, data_dir, "schema_versions"),
        READING_PAYLOAD_SCHEMA,
    )
    is_valid = F.col("verdict") == messages.VALID
    decoded_df = decoded_df.withColumn(
        "msg_value", F.when(~is_valid, F.col("msg_value"))
    )
    valid_df, rejected_df = write_split(
        decoded_df, new_folder(spark, "decoded"), is_valid
    )
    return valid_df.unionByName(rejected_df).select(
        *messages.POSITION_COLUMNS, "verdict", "bad_field", *payload_cols
    )


def schema_upgrade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per schema version that the latest schema would accept or reject."""
    return messages.check_latest_schema_compatibility(
        messages.deduplicate_messages(read_table(spark, data_dir, "topic_messages")),
        read_table(spark, data_dir, "schema_versions"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous offset ranges per partition to detect lost and redelivered messages."""
    return messages.find_contiguous_offset_ranges(
        read_table(spark, data_dir, "topic_messages")
    )
