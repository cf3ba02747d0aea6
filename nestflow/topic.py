"""Read and write Kafka topics. Requires Spark's Kafka connector on the classpath.

Producers that use a schema registry frame each payload with a zero magic byte and a four-byte
schema ID. JSON never starts with a zero byte, so framed and unframed payloads can share a topic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.json_values import row_as_json
from nestflow.functions.times import instant_in_utc
from nestflow.storage import locate

MAGIC_BYTE = b"\x00"
SCHEMA_ID_BYTES = 4

# The partition and offset that identify a message in its source topic.
ORIGIN_COLUMNS = ("msg_partition", "msg_offset")

HEADERS_TYPE = "array<struct<key: string, value: binary>>"
RECORD_SCHEMA = f"key binary, value binary, headers {HEADERS_TYPE}, partition int, offset long, timestamp timestamp"


class Topic(Protocol):
    """Interface for a topic that accepts records with ``key``, ``value`` and ``headers``."""

    def publish(self, records: DataFrame) -> None:
        """Publish records with at-least-once delivery."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all records published so far, with the columns of ``RECORD_SCHEMA``."""


@dataclass(frozen=True)
class BrokerTopic(Topic):
    """A topic on Kafka brokers. Task retries can publish duplicate records."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _settings(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    def publish(self, records: DataFrame) -> None:
        records.write.save(
            format="kafka", mode="append", **self._settings(topic=self.name)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        settings = self._settings(subscribe=self.name, includeHeaders="true")
        return spark.read.load(format="kafka", **settings)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic emulated by a Parquet folder. Partitions, offsets and timestamps are not assigned."""

    path: str

    def publish(self, records: DataFrame) -> None:
        records.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        locate(spark, self.path).make_folder()
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)


def _cast_to_binary(name: str) -> Column:
    return F.col(name).cast("string").cast("binary")


def _build_headers(names: Sequence[str]) -> Column:
    entries = (
        F.struct(F.lit(name), _cast_to_binary(name).alias("value")) for name in names
    )
    return F.array(*entries).cast(HEADERS_TYPE).alias("headers")


def header(name: str) -> Column:
    """Return the value of the named header as a string, or null if it is missing."""
    matches = F.filter("headers", lambda entry: entry["key"] == name)
    return F.get(matches, 0)["value"].cast("string")


def to_records(
    df: DataFrame, key: str, schema_id: int | None = None, headers: Sequence[str] = ()
) -> DataFrame:
    """Serialize rows as Kafka records.

    The ``key`` and ``headers`` columns are encoded as strings. All non-header columns form the
    JSON payload.
    """
    prefix = (
        b"" if schema_id is None else MAGIC_BYTE + schema_id.to_bytes(SCHEMA_ID_BYTES)
    )
    payload = row_as_json(*(name for name in df.columns if name not in headers))
    value = F.concat(F.lit(prefix), payload.cast("binary"))
    return df.select(
        _cast_to_binary(key).alias("key"), value.alias("value"), _build_headers(headers)
    )


def to_passthrough_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, leaving the key and value bytes unchanged.

    The source partition, offset and schema ID are added as headers.
    """
    raw_columns = (F.col(f"msg_{name}").alias(name) for name in ("key", "value"))
    return messages.select(*raw_columns, _build_headers([*ORIGIN_COLUMNS, "schema_id"]))


def from_records(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Map Kafka source records to the platform's message columns, plus any ``extra_columns``."""
    value = F.col("value")
    prefix_length = len(MAGIC_BYTE) + SCHEMA_ID_BYTES
    is_framed = (F.length(value) >= prefix_length) & (
        F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)
    )
    schema_id = F.conv(F.hex(F.substring(value, 2, SCHEMA_ID_BYTES)), 16, 10).cast(
        "long"
    )
    payload = F.when(is_framed, F.substr(value, F.lit(prefix_length + 1))).otherwise(
        value
    )
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        instant_in_utc(F.col("timestamp")).alias("msg_time"),
        F.when(is_framed, schema_id).alias("schema_id"),
        F.col("key").alias("msg_key"),
        payload.alias("msg_value"),
        *extra_columns,
    )


def read_topic(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a topic's messages from the earliest offset."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.options(subscribe=topic, startingOffsets="earliest").options(
        **options
    )
    return from_records(reader.load())
