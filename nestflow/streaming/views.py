"""Incrementally maintained views whose per-batch cost scales with the number of changed keys.

Each batch appends one row per changed key to the changelog table ``<view>_changes``, and the view
merges each key's rows into one. A replayed batch appends duplicate rows, which the merge ignores.
The changelog is compacted periodically to keep reads cheap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table
from nestflow.functions.columns import quoted
from nestflow.sinks.claims import claim_table
from nestflow.sinks.tables import BATCH_COLUMN, append_by_name, overwrite_table
from nestflow.streaming.job import StreamJob
from nestflow.streaming.sinks import for_each_batch

COMPACT_EVERY_BATCHES = 50

# Maps a micro-batch to one row per changed key.
BatchTransform = Callable[[DataFrame], DataFrame]


def _format_columns(names: Sequence[str], template: str = "{0}") -> str:
    return ", ".join(template.format(quoted(name)) for name in names)


def _build_latest_sql(changes: str, keys: Sequence[str], values: Sequence[str]) -> str:
    latest_expr = f"max_by(struct({_format_columns([*keys, *values, BATCH_COLUMN])}), {BATCH_COLUMN}) AS newest"
    return f"SELECT newest.* FROM (SELECT {latest_expr} FROM {changes} GROUP BY {_format_columns(keys)})"


def _build_sums_sql(changes: str, keys: Sequence[str], values: Sequence[str]) -> str:
    return (
        f"SELECT {_format_columns(keys)}, {_format_columns(values, 'sum({0}) AS {0}')}, max({BATCH_COLUMN}) AS {BATCH_COLUMN}"
        f" FROM (SELECT DISTINCT * FROM {changes}) GROUP BY {_format_columns(keys)}"
    )


def _maintain_view(
    stream: DataFrame,
    compute_changes: BatchTransform,
    build_merge_sql: Callable[[str, Sequence[str], Sequence[str]], str],
    keys: Sequence[str],
    view: str,
    checkpoint: str,
    where: str,
    compact_every: int,
) -> StreamJob:
    spark = stream.sparkSession
    table = f"{view}_changes"

    def build_changelog(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return compute_changes(batch_df).withColumn(
            BATCH_COLUMN, F.lit(batch_id).cast("long")
        )

    schema = build_changelog(stream, 0).schema
    values = [name for name in schema.names if name not in (*keys, BATCH_COLUMN)]
    ensure_table(spark, table, schema)
    claim_table(spark, table, checkpoint)
    view_sql = f"SELECT {_format_columns([*keys, *values])} FROM ({build_merge_sql(table, keys, values)}) WHERE {where}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {view_sql}")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The stream runs in a cloned session, and each session caches the table's location.
        batch_df.sparkSession.catalog.refreshTable(table)
        append_by_name(build_changelog(batch_df, batch_id), table)
        spark.catalog.refreshTable(table)
        if (batch_id + 1) % compact_every == 0:
            # Leave the current batch uncompacted so that a replay of it can still be deduplicated.
            compaction_sql = build_merge_sql(
                f"(SELECT * FROM {table} WHERE {BATCH_COLUMN} < {batch_id:d})",
                keys,
                values,
            )
            current_df = spark.table(table).filter(F.col(BATCH_COLUMN) == batch_id)
            overwrite_table(spark.sql(compaction_sql).unionByName(current_df), table)

    return for_each_batch(stream, append_batch, checkpoint, output_mode="update")


def maintain_latest_view(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    view: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY_BATCHES,
) -> StreamJob:
    """Upsert a streaming aggregate so that ``view`` always shows the latest row per key."""
    return _maintain_view(
        aggregated_df,
        lambda df: df,
        _build_latest_sql,
        keys,
        view,
        checkpoint,
        "true",
        compact_every,
    )


def maintain_totals_view(
    stream: DataFrame,
    compute_sums: BatchTransform,
    keys: Sequence[str],
    view: str,
    checkpoint: str,
    where: str = "true",
    compact_every: int = COMPACT_EVERY_BATCHES,
) -> StreamJob:
    """Maintain running totals per key in ``view`` by summing each batch's ``compute_sums`` output.

    Unlike a streaming aggregation, this is stateless, so it can be chained after one.
    Keys are filtered out of the view while their totals do not satisfy ``where``.
    """
    return _maintain_view(
        stream,
        compute_sums,
        _build_sums_sql,
        keys,
        view,
        checkpoint,
        where,
        compact_every,
    )
