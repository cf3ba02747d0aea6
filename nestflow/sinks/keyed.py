"""A merge-on-read table whose upsert cost scales with the number of changed keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import default_location, ensure_table
from nestflow.functions.columns import quoted
from nestflow.sinks.tables import (
    BATCH_COLUMN,
    append_batch_if_absent,
    partition_numbers,
    overwrite_batch,
)

COMPACT_AFTER_BATCHES = 16

BASE_BATCH = 0
_TOMBSTONE_COLUMN = "_retires_key"


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table, exposed as the view ``name`` over the table ``<name>_batches``.

    Batch 0 holds the base rows. An upsert atomically appends one batch with the new rows and a
    tombstone for each changed key. The view hides rows whose key has a tombstone in a later batch.
    """

    spark: SparkSession
    name: str
    key: str

    @property
    def batches_table(self) -> str:
        """Name of the view's backing table."""
        return f"{self.name}_batches"

    @classmethod
    def create(cls, df: DataFrame, name: str, key: str) -> "KeyedTable":
        """Create the table from ``df``. Keys need not be unique, and null-key rows never change."""
        spark = df.sparkSession
        table = cls(spark, name, key)
        batches_table = table.batches_table
        base_df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        # Use an external table so the catalog never deletes files that a reader is still using.
        schema = base_df.withColumn(BATCH_COLUMN, F.lit(BASE_BATCH).cast("long")).schema
        ensure_table(
            spark,
            batches_table,
            schema,
            None,
            [BATCH_COLUMN],
            default_location(spark, batches_table),
        )
        append_batch_if_absent(base_df, batches_table, BASE_BATCH)
        spark.sql(f"""CREATE VIEW {name} AS
            SELECT {", ".join(map(quoted, df.columns))} FROM {batches_table} AS stored
            ANTI JOIN (SELECT * FROM {batches_table} WHERE {BATCH_COLUMN} > {BASE_BATCH} AND {_TOMBSTONE_COLUMN}) AS mark
            ON stored.{quoted(key)} = mark.{quoted(key)} AND stored.{BATCH_COLUMN} < mark.{BATCH_COLUMN}
            WHERE NOT {_TOMBSTONE_COLUMN}""")
        return table

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.spark.table(self.name)

    def upsert(
        self,
        keys_df: DataFrame,
        updates_df: DataFrame,
        compact_after: int = COMPACT_AFTER_BATCHES,
    ) -> None:
        """Atomically replace all rows whose key is in ``keys_df`` with ``updates_df``."""
        tombstones_df = keys_df.select(self.key, F.lit(True).alias(_TOMBSTONE_COLUMN))
        batch_df = updates_df.withColumn(_TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        existing_batch_ids = partition_numbers(self.spark, self.batches_table)
        append_batch_if_absent(batch_df, self.batches_table, existing_batch_ids[-1] + 1)
        if len(existing_batch_ids) >= compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge all batches into the base batch, so reads become a plain scan again.

        The other batches are then dropped oldest first, so any left after an interruption only
        reapply changes that are already in the base.
        """
        current_df = self.read().withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        overwrite_batch(current_df, self.batches_table, BASE_BATCH)
        for batch_id in partition_numbers(self.spark, self.batches_table)[1:]:
            self.spark.sql(
                f"ALTER TABLE {self.batches_table} DROP PARTITION ({BATCH_COLUMN} = {batch_id})"
            )
