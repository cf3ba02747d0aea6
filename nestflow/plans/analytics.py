"""Analytics on readings by indicator and territory: joins, summaries, sketches and the hybrid table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nestflow.catalog import qualify_with_new_database
from nestflow.database import get_configured_database
from nestflow.functions.times import time_literal
from nestflow.jobs.mart import publish_daily_figures
from nestflow.jobs.summaries import SummaryTable
from nestflow.jobs.typed_columns import append_with_typed_columns
from nestflow.operators import joins, sketches
from nestflow.operators.binding import with_json_paths
from nestflow.operators.hybrid import create_hybrid_view
from nestflow.operators.joins import Dimension
from nestflow.operators.messages import decode_live_readings
from nestflow.operators.summary import (
    ROW_COUNT,
    Measure,
    add_counts,
    average_from_partials,
    count_measure,
    cube,
    select_cuboid,
    roll_up,
    sum_measure,
    summarize,
)
from nestflow.operators.territory import memberships, with_state
from nestflow.operators.trends import compute_daily_trends
from nestflow.schemas import INT, TEXT
from nestflow.scratch import unique_name
from nestflow.sources.dataset import read_for_parsing, read_table
from nestflow.sources.jdbc import read_sql_table

HYBRID_VIEW = "hybrid_readings"
HYBRID_BOUNDARY = datetime(2025, 3, 25)

READING_ATTRIBUTES = {
    "channel": ("$.channel", TEXT),
    "model": ("$.device.model", TEXT),
    "battery": ("$.device.battery", INT),
    "tags": ("$.tags", ArrayType(TEXT)),
}

TOTAL_MEASURES = (ROW_COUNT, sum_measure("amount"))
AVERAGE_MEASURES = (ROW_COUNT, count_measure("amount"), sum_measure("amount"))

# At municipality grain each row contributes 1, so rolling up gives a distinct municipality count.
MUNICIPIO_COUNT = Measure("municipios", "max(1L)", add_counts)
TOTAL_MEASURES_WITH_MUNICIPIOS = (ROW_COUNT, MUNICIPIO_COUNT, sum_measure("amount"))

MUNICIPIO_GROUP_KEYS = ("municipio_id", "indicator_id")
DAILY_GROUP_KEYS = ("observed_day", "indicator_id")
CUBE_DIMENSIONS = ("observed_day", "indicator_id", "uf_id")


def _with_observed_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("observed_day", F.to_date("observed_at"))


def _new_daily_summary(spark: SparkSession, *measures: Measure) -> SummaryTable:
    return SummaryTable(
        spark,
        qualify_with_new_database(spark, "daily_summary"),
        DAILY_GROUP_KEYS,
        measures,
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with their indicator's code, theme and unit, keeping unmatched readings."""
    indicator_dim = Dimension(read_table(spark, data_dir, "indicators"), "indicator_id")
    return joins.lookup(read_table(spark, data_dir, "readings"), indicator_dim).select(
        "reading_id", "received_at", "indicator_id", "amount", "code", "theme", "unit"
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator totals by the zone and terrain of the reporting municipality."""
    facts = summarize(
        read_table(spark, data_dir, "readings"), MUNICIPIO_GROUP_KEYS, TOTAL_MEASURES
    )
    dimensions = [
        Dimension(read_table(spark, data_dir, "municipios"), "municipio_id"),
        Dimension(read_table(spark, data_dir, "indicators"), "indicator_id"),
    ]
    group_by = ["indicator_id", "zona", "relevo", "code", "unit"]
    return roll_up(joins.star_join(facts, dimensions), group_by, TOTAL_MEASURES)


def snowflake_schema_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator totals by state, joining the municipality, state and region dimensions."""
    readings, municipios, ufs, regioes = (
        read_table(spark, data_dir, name)
        for name in ("readings", "municipios", "ufs", "regioes")
    )
    dimensions = [
        Dimension(municipios.select("municipio_id", "uf_id"), "municipio_id"),
        Dimension(ufs.selectExpr("uf_id", "sigla AS uf_sigla", "regiao_id"), "uf_id"),
        Dimension(regioes.selectExpr("regiao_id", "nome AS regiao_nome"), "regiao_id"),
    ]
    joined_df = joins.snowflake_join(
        summarize(readings, MUNICIPIO_GROUP_KEYS, TOTAL_MEASURES_WITH_MUNICIPIOS),
        dimensions,
    )
    group_by = ["uf_id", "indicator_id", "uf_sigla", "regiao_nome"]
    return roll_up(joined_df, group_by, TOTAL_MEASURES_WITH_MUNICIPIOS)


def agglomeration_indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator totals per agglomeration, counting each of its municipalities once."""
    readings = read_table(spark, data_dir, "readings")
    facts = summarize(readings, MUNICIPIO_GROUP_KEYS, TOTAL_MEASURES_WITH_MUNICIPIOS)
    joined_df = memberships(read_table(spark, data_dir, "served_rows")).join(
        facts, "municipio_id"
    )
    return roll_up(
        joined_df, ["aglomeracao_id", "indicator_id"], TOTAL_MEASURES_WITH_MUNICIPIOS
    )


def preaggregated_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of counts and sums over day, indicator and state."""
    readings = _with_observed_day(read_table(spark, data_dir, "readings"))
    facts = summarize(
        readings, ["observed_day", *MUNICIPIO_GROUP_KEYS], AVERAGE_MEASURES
    )
    state_lookup_df = read_table(spark, data_dir, "municipios").select(
        "municipio_id", "uf_id"
    )
    cube_df = cube(
        facts.join(state_lookup_df, "municipio_id", "left"),
        CUBE_DIMENSIONS,
        AVERAGE_MEASURES,
    )
    table = qualify_with_new_database(spark, "readings_cube")
    cube_df.sortWithinPartitions("rolled_up").write.format("parquet").saveAsTable(table)
    return spark.table(table)


def cube_state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each indicator's average per state from the matching cuboid."""
    group_by = ["uf_id", "indicator_id"]
    cuboid_df = select_cuboid(
        preaggregated_cube(spark, data_dir), CUBE_DIMENSIONS, group_by
    )
    return cuboid_df.select(*group_by, "row_count", average_from_partials("amount"))


def summary_query(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Materialize a daily summary and query it for counts, sums and averages over a date range."""
    summary = _new_daily_summary(spark, *AVERAGE_MEASURES)
    summary.add_rows(
        _with_observed_day(read_table(spark, data_dir, "readings")), batch_id=0
    )
    totals_df = summary.answer(
        ["indicator_id"], F.col("observed_day").between(first_day, last_day)
    )
    return totals_df.select(
        "indicator_id", "row_count", "amount_sum", average_from_partials("amount")
    )


def summary_incremental_refresh(
    spark: SparkSession, data_dir: str, last_refresh: datetime = datetime(2025, 3, 20)
) -> DataFrame:
    """Merge the readings received since the last refresh into a summary, and report what changed."""
    readings = _with_observed_day(read_table(spark, data_dir, "readings"))
    is_new = F.col("received_at") >= time_literal(last_refresh)
    summary = _new_daily_summary(spark, *AVERAGE_MEASURES)
    summary.add_rows(readings.filter(~is_new), batch_id=0)
    summary.add_rows(readings.filter(is_new), batch_id=1)
    outcome = (
        F.when(F.col("last_batch") == 0, "unchanged")
        .when(F.col("first_batch") == 1, "inserted")
        .otherwise("updated")
    )
    return (
        summary.read().withColumn("outcome", outcome).drop("first_batch", "last_batch")
    )


def hybrid_table(
    spark: SparkSession, data_dir: str, boundary: datetime = HYBRID_BOUNDARY
) -> DataFrame:
    """Combine historical readings before a time boundary and live readings after it in one view."""
    history_view = f"{HYBRID_VIEW}_history"
    live_view = f"{HYBRID_VIEW}_live"
    messages = read_for_parsing(spark, data_dir, "topic_messages")
    read_table(spark, data_dir, "readings").createOrReplaceTempView(history_view)
    decode_live_readings(messages).drop("received_at").createOrReplaceTempView(
        live_view
    )
    return create_hybrid_view(
        spark, HYBRID_VIEW, history_view, live_view, "observed_at", boundary
    )


def hybrid_state_dashboard(
    spark: SparkSession, data_dir: str, boundary: datetime = HYBRID_BOUNDARY
) -> DataFrame:
    """Compute daily metrics per state and indicator across historical and live data."""
    measures = (
        *AVERAGE_MEASURES,
        Measure("live_rows", "count_if(side = 'live')", add_counts),
    )
    readings = _with_observed_day(hybrid_table(spark, data_dir, boundary))
    facts = summarize(readings, ["observed_day", *MUNICIPIO_GROUP_KEYS], measures)
    municipios, ufs = (
        read_table(spark, data_dir, name) for name in ("municipios", "ufs")
    )
    group_by = ["observed_day", "uf_sigla", "indicator_id"]
    totals_df = roll_up(with_state(facts, municipios, ufs), group_by, measures)
    return totals_df.select(
        *group_by, "row_count", "live_rows", average_from_partials("amount")
    )


def json_path_query(
    spark: SparkSession, data_dir: str, battery_below: int = 20
) -> DataFrame:
    """Count readings from low-battery devices, grouped by attributes extracted from JSON."""
    paths = {
        "channel": ("$.channel", TEXT),
        "model": ("$.device.model", TEXT),
        "first_tag": ("$.tags[0]", TEXT),
        "battery": ("$.device.battery", INT),
    }
    return (
        with_json_paths(
            read_for_parsing(spark, data_dir, "readings"), F.col("attrs"), paths
        )
        .filter(F.col("battery") < battery_below)
        .groupBy("channel", "model", "first_tag")
        .agg(F.count("*").alias("row_count"), F.min("battery").alias("battery_min"))
    )


def approx_distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts, per indicator and overall, from stored daily sketches."""
    summary = _new_daily_summary(
        spark, ROW_COUNT, sketches.distinct_sketch_measure("station_id")
    )
    summary.add_rows(
        _with_observed_day(read_table(spark, data_dir, "readings")), batch_id=0
    )
    per_indicator_df = summary.answer(["indicator_id"]).withColumn(
        "grain", F.lit("indicator")
    )
    overall_df = summary.answer([]).withColumn("grain", F.lit("all"))
    station_count = sketches.estimate_distinct_count("station_id").alias("stations")
    combined_df = per_indicator_df.unionByName(overall_df, allowMissingColumns=True)
    return combined_df.select("grain", "indicator_id", "row_count", station_count)


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of each indicator's amounts."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    readings = read_table(spark, data_dir, "readings")
    return sketches.estimate_percentiles(
        readings, ["indicator_id"], "amount", quantiles
    )


def approx_heavy_municipios(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the municipalities that account for at least a given share of all readings."""
    readings = read_table(spark, data_dir, "readings")
    return sketches.find_heavy_hitters(
        readings, "municipio_id", share, tolerance=share / 10
    )


def json_to_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings with JSON attributes as typed columns, and query them without reparsing."""
    readings = read_for_parsing(spark, data_dir, "readings")
    table = qualify_with_new_database(spark, "readings")
    append_with_typed_columns(readings, table, "attrs", READING_ATTRIBUTES)
    return spark.table(table).select(
        *("reading_id", "received_at", "amount", "channel", "model", "battery"),
        F.array_size("tags").alias("tag_count"),
        F.array_join("tags", ",").alias("tag_list"),
    )


def indicator_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals, weekly trends and running sums per municipality and indicator."""
    readings = read_table(spark, data_dir, "readings")
    return compute_daily_trends(readings, ["municipio_id", "indicator_id"])


def lake_to_sql_mart(
    spark: SparkSession,
    data_dir: str,
    lake: str = "",
    table: str = "",
    buckets: int = 1,
) -> DataFrame:
    """Publish corrected daily per-state and per-capita metrics to a SQL table, and read it back.

    ``lake`` is an optional Parquet path to load the readings from instead of ``data_dir``.
    """
    readings = (
        spark.read.parquet(lake) if lake else read_table(spark, data_dir, "readings")
    )
    municipios = read_table(spark, data_dir, "municipios")
    database = get_configured_database(spark)
    table = table or f"{unique_name('mart')}.daily_figures"
    published = publish_daily_figures(readings, municipios, database, table, buckets)
    return read_sql_table(spark, database, table).select(*published.schema.names)
