"""Common reporting queries on the serving table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table, create_unique_database, run_sql
from nestflow.operators import counts
from nestflow.schemas import SERVING_ROW_SCHEMA
from nestflow.sources.dataset import read_table, table_path

STATEMENTS = {
    "all": "SELECT CAST(NULL AS STRING) AS label, count(*) AS total FROM {table}",
    "by_region": "SELECT regiao_nome AS label, count(*) AS total FROM {table} GROUP BY 1",
    "one_state": (
        "SELECT aglomeracao_nome AS label, count(*) AS total FROM {table}"
        " WHERE uf_sigla = :state GROUP BY 1"
    ),
}


def preview_limit(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to ``rows`` rows of the serving table, in no particular order."""
    return read_table(spark, data_dir, "served_rows").limit(rows)


def filter_equals_limit(
    spark: SparkSession, data_dir: str, state: str = "SP", rows: int = 20
) -> DataFrame:
    """Return up to ``rows`` municipalities in a state, with their agglomerations."""
    serving_df = read_table(spark, data_dir, "served_rows")
    filtered_df = counts.filter_equals(serving_df, {"uf_sigla": state})
    return filtered_df.select("municipio_nome", "aglomeracao_nome").limit(rows)


def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the serving table's rows, to check a load."""
    return counts.count_by(read_table(spark, data_dir, "served_rows"))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by region name."""
    return counts.count_by(read_table(spark, data_dir, "served_rows"), ["regiao_nome"])


def count_by_group_limit(
    spark: SparkSession, data_dir: str, groups: int = 10
) -> DataFrame:
    """Count rows by region name over the whole table and return up to ``groups`` groups."""
    return count_by_group(spark, data_dir).limit(groups)


def count_by_group_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all region names by row count."""
    return counts.rank_groups(
        read_table(spark, data_dir, "served_rows"), ["regiao_nome"]
    )


def top_k_groups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` agglomeration names by row count."""
    serving_df = read_table(spark, data_dir, "served_rows")
    return counts.top_groups(serving_df, ["aglomeracao_nome"], k, "qtd_municipios")


def top_groups_per_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` agglomeration names by row count within each state."""
    serving_df = read_table(spark, data_dir, "served_rows")
    return counts.top_groups_within(
        serving_df, ["uf_sigla"], ["aglomeracao_nome"], k, "qtd_municipios"
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct municipalities overall and per region, state and agglomeration."""
    levels = {"regiao": "regiao_id", "uf": "uf_id", "aglomeracao": "aglomeracao_id"}
    serving_df = read_table(spark, data_dir, "served_rows")
    return counts.drill_down(serving_df, levels, "municipio_id", "municipios")


def sql_over_catalog(
    spark: SparkSession, data_dir: str, state: str = "SP"
) -> DataFrame:
    """Register the serving table in the catalog and query it by qualified and unqualified name."""
    database = create_unique_database(spark)
    table = f"{database}.served_rows"
    ensure_table(
        spark, table, SERVING_ROW_SCHEMA, location=table_path(data_dir, "served_rows")
    )
    table_refs = {"qualified": (table, None), "bare": ("served_rows", database)}
    result_dfs = [
        run_sql(
            spark, template.format(table=table_name), current_database, {"state": state}
        ).select(
            F.lit(ref_style).alias("naming"),
            F.lit(statement_name).alias("statement"),
            "*",
        )
        for ref_style, (table_name, current_database) in table_refs.items()
        for statement_name, template in STATEMENTS.items()
    ]
    return reduce(DataFrame.unionByName, result_dfs)
