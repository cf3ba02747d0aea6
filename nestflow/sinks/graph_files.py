"""Export vertices and edges as CSV files for bulk import into a graph database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# RFC 4180: a quote inside a quoted field is doubled, and backslash and NUL are literal characters.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

# Header names that identify each column's role to the importer.
NODE_HEADER = (":ID", ":LABEL", "id", "nome")
RELATIONSHIP_HEADER = (":START_ID", ":END_ID", ":TYPE")

# Preserve whitespace. Nulls are written as empty fields, and empty strings as quoted empty fields.
_CSV_WRITE_OPTIONS = CSV_DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _node_key(kind_column: str, id_column: str) -> Column:
    """Prefix the id with its kind: ids repeat across kinds, but the importer needs unique keys."""
    return F.concat_ws(":", kind_column, id_column)


def write_import_files(
    vertices_df: DataFrame, edges_df: DataFrame, import_dir: str
) -> None:
    """Write the ``nodes`` and ``relationships`` directories. An edge to a 'uf' has type IN_UF."""
    nodes_df = vertices_df.select(
        _node_key("kind", "id"), F.initcap("kind"), "id", "nome"
    )
    relationships_df = edges_df.select(
        _node_key("kind", "id"),
        _node_key("to_kind", "to_id"),
        F.concat(F.lit("IN_"), F.upper("to_kind")),
    )
    nodes_df.toDF(*NODE_HEADER).write.options(**_CSV_WRITE_OPTIONS).csv(
        f"{import_dir}/nodes"
    )
    relationships_df.toDF(*RELATIONSHIP_HEADER).write.options(**_CSV_WRITE_OPTIONS).csv(
        f"{import_dir}/relationships"
    )


def count_import_records(spark: SparkSession, import_dir: str) -> DataFrame:
    """Count the CSV records per ``element`` and ``label``, for reconciling an import."""

    def read_labels(
        element: str, header: tuple[str, ...], label_column: str
    ) -> DataFrame:
        reader = spark.read.schema(", ".join(f"`{name}` string" for name in header))
        records_df = reader.options(**_CSV_WRITE_OPTIONS).csv(
            f"{import_dir}/{element}", multiLine=True, lineSep="\n"
        )
        return records_df.select(
            F.lit(element).alias("element"), F.col(label_column).alias("label")
        )

    node_labels_df = read_labels("nodes", NODE_HEADER, ":LABEL")
    all_labels_df = node_labels_df.unionByName(
        read_labels("relationships", RELATIONSHIP_HEADER, ":TYPE")
    )
    return all_labels_df.groupBy("element", "label").agg(F.count("*").alias("records"))
