"""Salted joins for keys with too many rows for one task.

Spark splits a skewed join automatically only if both sides come directly from a shuffle. That
excludes the common case of joining rows back to their own aggregate, such as edges to degrees or
postings to document counts. For those joins, hot keys are detected first and then salted.
"""

import math
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.session import get_shuffle_partitions

# A key with more rows than this is hot regardless of table size.
HOT_KEY_ROWS_SETTING = "spark.nestflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000

# A smaller key is hot if it exceeds both half an average shuffle partition and this minimum.
MIN_HOT_KEY_ROWS = 50_000

# A key outside the top 1,000 accounts for less than 0.1 percent of the rows. It is joined
# unsalted, so this limit only affects performance.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 10_000


def get_hot_key_threshold(spark: SparkSession, total_rows: int | None = None) -> int:
    """Return the row count above which a key is spread over several tasks."""
    max_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if total_rows is None:
        return max_threshold
    return min(
        max_threshold,
        max(MIN_HOT_KEY_ROWS, total_rows // (2 * get_shuffle_partitions(spark))),
    )


@dataclass(frozen=True)
class SaltedKey:
    """A join key, its hot values and the number of salt buckets (``lanes``) per hot value."""

    column: str
    hot: tuple[Any, ...] = ()
    lanes: int = 1

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, column: str, count: str, at_most: int | None = None
    ) -> "SaltedKey":
        """Detect hot keys from precomputed row counts per key.

        ``at_most`` is an upper bound on total rows; if it rules out hot keys, the scan is skipped.
        """
        threshold = get_hot_key_threshold(counts_df.sparkSession, at_most)
        if at_most is not None and at_most <= threshold:
            return cls(column)
        hot_keys_df = counts_df.filter(F.col(count) > threshold).dropna(subset=column)
        top_keys = (
            hot_keys_df.select(column, count).orderBy(F.desc(count)).take(MAX_HOT_KEYS)
        )
        if not top_keys:
            return cls(column)
        num_buckets = min(MAX_SALT_BUCKETS, math.ceil(top_keys[0][count] / threshold))
        return cls(column, tuple(row[column] for row in top_keys), num_buckets)

    @classmethod
    def from_rows(
        cls, df: DataFrame, column: str, at_most: int | None = None
    ) -> "SaltedKey":
        """Detect hot keys by counting the rows per key."""
        counts_df = df.groupBy(column).agg(F.count("*").alias("_rows"))
        return cls.from_counts(counts_df, column, "_rows", at_most)

    def named(self, column: str) -> "SaltedKey":
        """Return a copy of this key with a different column name."""
        return replace(self, column=column)

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join of distinct rows to a table with few rows per key.

        The salt is a hash of the row's values, so it is deterministic across task retries. Lookup
        rows for hot keys are replicated to every salt bucket.
        """
        if not self.hot:
            return skewed_df.join(lookup_df, self.column, how)
        num_buckets = (
            F.when(F.col(self.column).isin(*self.hot), self.lanes)
            .otherwise(1)
            .cast("long")
        )
        skewed_df = skewed_df.withColumn(
            "_lane", F.pmod(F.xxhash64(*skewed_df.columns), num_buckets)
        )
        lookup_df = lookup_df.withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return skewed_df.join(lookup_df, [self.column, "_lane"], how).drop("_lane")
