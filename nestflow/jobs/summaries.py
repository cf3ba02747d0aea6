"""A pre-aggregated table that supports queries and incremental updates without the raw history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.catalog import ensure_table
from nestflow.operators.summary import Measure, roll_up, summarize
from nestflow.sinks.claims import claim_table
from nestflow.sinks.tables import overwrite_table

# The range of batch IDs merged into each group. Storing it in columns commits it atomically with
# the aggregates, so a failure cannot leave a batch applied but unrecorded.
_BATCH_RANGE = (
    Measure("first_batch", "min(batch_id)", F.min),
    Measure("last_batch", "max(batch_id)", F.max),
)


@dataclass(frozen=True)
class SummaryTable:
    """A catalog table of ``measures`` aggregated by ``dimensions``."""

    spark: SparkSession
    name: str
    dimensions: Sequence[str]
    measures: Sequence[Measure]

    def _numbered(self, summary_df: DataFrame, batch_id: int) -> DataFrame:
        return summary_df.select(
            *self.dimensions,
            *(measure.name for measure in self.measures),
            *(
                F.lit(batch_id).cast("long").alias(measure.name)
                for measure in _BATCH_RANGE
            ),
        )

    def claim(self, summary_df: DataFrame, checkpoint: str) -> None:
        """Create the table if needed and claim it for this stream, rejecting any other stream."""
        ensure_table(self.spark, self.name, self._numbered(summary_df, 0).schema)
        claim_table(self.spark, self.name, checkpoint)

    def add_rows(self, df: DataFrame, batch_id: int) -> bool:
        """Aggregate raw rows and merge them into the table; see :meth:`add_summary`."""
        return self.add_summary(summarize(df, self.dimensions, self.measures), batch_id)

    def add_summary(self, summary_df: DataFrame, batch_id: int) -> bool:
        """Merge a batch that is already aggregated at this table's grain or a finer one.

        Batch IDs must increase. A batch at or below the highest stored ID is treated as a replay
        and skipped. Returns whether the batch was applied.
        """
        batch_df = self._numbered(summary_df, batch_id)
        table_existed = self.spark.catalog.tableExists(self.name)
        ensure_table(self.spark, self.name, batch_df.schema)
        existing_df = self.spark.table(self.name)
        if (
            table_existed
            and not existing_df.filter(F.col("last_batch") >= batch_id).isEmpty()
        ):
            return False
        merged_df = roll_up(
            existing_df.unionByName(batch_df),
            self.dimensions,
            [*self.measures, *_BATCH_RANGE],
        )
        overwrite_table(merged_df, self.name)
        return True

    def read(self) -> DataFrame:
        """Return all groups, each with the ``first_batch`` and ``last_batch`` that updated it."""
        return self.spark.table(self.name)

    def answer(self, group_by: Sequence[str], where: Column | None = None) -> DataFrame:
        """Roll up the measures to ``group_by``, after an optional filter on the dimensions."""
        groups_df = self.read() if where is None else self.read().filter(where)
        return roll_up(groups_df, group_by, self.measures)
