"""The territorial hierarchy, mapping municipalities to states and agglomerations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.operators.joins import Dimension, snowflake_join


def build_state_dimension(ufs: DataFrame) -> Dimension:
    """Build the state dimension, mapping ``uf_id`` to ``uf_sigla``."""
    return Dimension(ufs.select("uf_id", F.col("sigla").alias("uf_sigla")), "uf_id")


def with_state(facts: DataFrame, municipios: DataFrame, ufs: DataFrame) -> DataFrame:
    """Add ``uf_id`` and ``uf_sigla`` by ``municipio_id``, null where a lookup has no match."""
    municipio_dim = Dimension(
        municipios.select("municipio_id", "uf_id"), "municipio_id"
    )
    return snowflake_join(facts, [municipio_dim, build_state_dimension(ufs)], "left")


def memberships(serving_df: DataFrame) -> DataFrame:
    """Return the non-null (agglomeration, municipality) pairs, deduplicated across loads."""
    has_both_keys = (
        F.col("aglomeracao_id").isNotNull() & F.col("municipio_id").isNotNull()
    )
    return (
        serving_df.filter(has_both_keys)
        .select("aglomeracao_id", "municipio_id")
        .distinct()
    )
