"""Extract JSON paths into typed columns at load time, so that queries need not parse JSON."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from nestflow.catalog import ensure_table
from nestflow.operators.binding import with_json_paths
from nestflow.sinks.tables import append_by_name


def append_with_typed_columns(
    df: DataFrame,
    table: str,
    json_column: str,
    paths: Mapping[str, tuple[str, DataType]],
) -> None:
    """Append rows with a typed column for each ``name: (path, type)``, keeping the raw JSON.

    The table is created if it does not exist. Only the new rows are parsed.
    """
    typed_df = with_json_paths(df, F.col(json_column), paths)
    ensure_table(df.sparkSession, table, typed_df.schema)
    append_by_name(typed_df, table)
