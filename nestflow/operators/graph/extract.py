"""Extract vertex and edge tables from flat rows.

IDs are not unique across vertex kinds, so vertices are keyed by (kind, id).
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Entity(NamedTuple):
    """The source ID and name columns for one kind of vertex."""

    id: str
    nome: str


TERRITORY_ENTITIES = {
    "aglomeracao": Entity("aglomeracao_id", "aglomeracao_nome"),
    "municipio": Entity("municipio_id", "municipio_nome"),
    "uf": Entity("uf_id", "uf_nome"),
    "regiao": Entity("regiao_id", "regiao_nome"),
}
TERRITORY_RELATIONS = (
    ("municipio", "aglomeracao"),
    ("municipio", "uf"),
    ("uf", "regiao"),
)


def _vertex_columns(kind: str, entity: Entity, prefix: str = "") -> list[Column]:
    vertex_id = F.col(entity.id).cast("string")
    return [F.lit(kind).alias(f"{prefix}kind"), vertex_id.alias(f"{prefix}id")]


def vertices(df: DataFrame, entities: Mapping[str, Entity]) -> DataFrame:
    """Return each distinct ``kind, id`` with its most frequent non-null ``nome``.

    Ties go to the name that sorts first. Each kind scans only its own columns and aggregates
    duplicates before casting IDs to strings.
    """
    name_order = F.struct(F.col("nome").isNull(), -F.col("count"), "nome")

    def count_names(kind: str, entity: Entity) -> DataFrame:
        counts = df.dropna(subset=entity.id).groupBy(*entity).count()
        return counts.select(
            *_vertex_columns(kind, entity), F.col(entity.nome).alias("nome"), "count"
        )

    name_counts = reduce(DataFrame.unionByName, starmap(count_names, entities.items()))
    return name_counts.groupBy("kind", "id").agg(
        F.min_by("nome", name_order).alias("nome")
    )


def edges(
    df: DataFrame, entities: Mapping[str, Entity], relations: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return distinct ``kind, id, to_kind, to_id`` edges from rows where both IDs are non-null."""

    def extract_relation_edges(source_kind: str, target_kind: str) -> DataFrame:
        source = entities[source_kind]
        target = entities[target_kind]
        pairs = df.select(source.id, target.id).dropna().distinct()
        return pairs.select(
            *_vertex_columns(source_kind, source),
            *_vertex_columns(target_kind, target, "to_"),
        )

    return reduce(DataFrame.unionByName, starmap(extract_relation_edges, relations))


def join_outgoing_edges(vertices_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Left join vertices to their outgoing edges; vertices with none get a null target.

    Implemented as an inner join plus an anti join, because Spark can split the skewed edge
    partitions of a high-degree vertex only in an inner join.
    """
    join_keys = ["kind", "id"]
    sink_vertices = vertices_df.join(
        edges_df.select(*join_keys).distinct(), join_keys, "anti"
    )
    return vertices_df.join(edges_df, join_keys).unionByName(
        sink_vertices, allowMissingColumns=True
    )
