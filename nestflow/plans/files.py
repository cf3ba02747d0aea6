"""File ingestion and export plans for JSON, CSV, the data lake and bucketed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table, qualify_with_new_database
from nestflow.jobs.ingest import ingest_csv, ingest_ndjson
from nestflow.jobs.lake import compact_lake, write_daily_batches
from nestflow.operators.counts import rank_groups
from nestflow.operators.nested import paged_documents, serving_rows
from nestflow.schemas import DOCUMENT_SCHEMA, SERVING_ROW_SCHEMA
from nestflow.scratch import new_folder
from nestflow.sinks.files import write_batch_per_key, write_lake, write_ndjson
from nestflow.sinks.tables import read_without_bucketing, write_bucketed
from nestflow.sources.dataset import read_table
from nestflow.sources.files import read_documents, read_lines
from nestflow.sources.inference import profile_columns
from nestflow.sources.replay import (
    RESTORED_CSV_OPTIONS,
    filter_csv_records,
    filter_ndjson_lines,
    restore_files,
)


def document_files_to_region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through JSON files, flatten them, and rank regions by row count."""
    output_dir = new_folder(spark, "documents")
    write_ndjson(
        read_table(spark, data_dir, "aglomeracao_docs").select(*DOCUMENT_SCHEMA.names),
        output_dir,
    )
    return rank_groups(
        serving_rows(read_documents(spark, output_dir, DOCUMENT_SCHEMA)),
        ["regiao_nome"],
    )


def csv_folder_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming CSV files into a new serving table, quarantining invalid lines."""
    table_name = qualify_with_new_database(spark, "served_rows")
    ensure_table(spark, table_name, SERVING_ROW_SCHEMA)
    input_dir = restore_files(
        filter_csv_records(read_table(spark, data_dir, "drop_lines"))
    )
    ingest_csv(
        spark,
        input_dir,
        table_name,
        new_folder(spark, "rejects"),
        **RESTORED_CSV_OPTIONS,
    )
    return spark.table(table_name)


def ndjson_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming NDJSON files to a copy of the serving table, quarantining invalid lines."""
    table_name = qualify_with_new_database(spark, "served_rows")
    read_table(spark, data_dir, "served_rows").write.format("parquet").saveAsTable(
        table_name
    )
    input_dir = restore_files(
        filter_ndjson_lines(read_table(spark, data_dir, "drop_lines"))
    )
    ingest_ndjson(spark, input_dir, table_name, new_folder(spark, "rejects"))
    return spark.table(table_name)


def inferred_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of incoming NDJSON files and profile their columns."""
    input_dir = restore_files(
        filter_ndjson_lines(read_table(spark, data_dir, "drop_lines"))
    )
    return profile_columns(read_lines(spark, input_dir))


def ndjson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving table as NDJSON and return each output line's values and key count."""
    output_dir = new_folder(spark, "export")
    write_ndjson(read_table(spark, data_dir, "served_rows"), output_dir)
    entries = F.from_json("value", "map<string, string>")
    exported_df = read_lines(spark, output_dir).select(entries.alias("entries"))
    columns = [
        F.col("entries")[f.name].cast(f.dataType).alias(f.name)
        for f in SERVING_ROW_SCHEMA
    ]
    return exported_df.select(*columns, F.size("entries").alias("key_count"))


def served_rows_to_documents(
    spark: SparkSession, data_dir: str, members_per_page: int = 100
) -> DataFrame:
    """Export the serving table in the source API's nested format and summarize each page."""
    output_dir = new_folder(spark, "documents")
    pages_df = paged_documents(
        read_table(spark, data_dir, "served_rows"), members_per_page
    )
    write_ndjson(pages_df, output_dir)
    return read_documents(spark, output_dir, pages_df.schema).select(
        "id",
        "nome",
        "page_no",
        F.array_size("municipios").alias("members"),
        F.array_min("municipios.id").alias("first_municipio"),
        F.array_max("municipios.id").alias("last_municipio"),
    )


def lake_partitioned_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings to the data lake partitioned by day, then query it for daily totals."""
    readings_df = read_table(spark, data_dir, "readings")
    with_day_df = readings_df.withColumn("observed_day", F.to_date("observed_at"))
    lake_df = write_lake(with_day_df, new_folder(spark, "lake"), ["observed_day"])
    return lake_df.groupBy("observed_day").agg(
        F.count("*").alias("row_count"),
        F.sum("amount").alias("amount_sum"),
        F.max("received_at").alias("last_received"),
    )


def lake_compaction(
    spark: SparkSession, data_dir: str, max_rows: int = 250_000
) -> DataFrame:
    """Write readings in daily batches, compact each day partition, and return daily totals."""
    table_name = qualify_with_new_database(spark, "lake")
    write_daily_batches(read_table(spark, data_dir, "readings"), table_name)
    compact_lake(spark, table_name, "observed_day", max_rows)
    return (
        spark.table(table_name)
        .groupBy("observed_day")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.count_distinct(F.to_date("received_at")).alias("deliveries"),
            F.count_distinct("_metadata.file_path").alias("file_count"),
        )
    )


def skip_empty_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each region's rows to a separate directory, warning about empty regions."""
    serving_df, regions_df = (
        read_table(spark, data_dir, name) for name in ("served_rows", "regioes")
    )
    return write_batch_per_key(
        serving_df, regions_df, "regiao_id", new_folder(spark, "regions")
    )


def bucketed_sorted_table(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Write the serving table bucketed and sorted by agglomeration ID, and count rows per key."""
    table_name = qualify_with_new_database(spark, "served_rows")
    bucket_cols = ["aglomeracao_id"]
    write_bucketed(
        read_table(spark, data_dir, "served_rows"), table_name, bucket_cols, buckets
    )
    return (
        read_without_bucketing(spark, table_name)
        .groupBy(*bucket_cols)
        .agg(
            F.count("*").alias("total"),
            F.count_distinct("municipio_id").alias("municipios"),
        )
    )
