"""Graph export and analytics plans built on the serving table."""

from pyspark.sql import DataFrame, SparkSession

from nestflow.catalog import create_unique_database
from nestflow.operators.graph import extract
from nestflow.operators.graph.communities import detect_communities
from nestflow.operators.graph.components import components
from nestflow.operators.graph.hops import compute_hop_distances, get_largest_group
from nestflow.operators.graph.membership import MembershipGraph
from nestflow.operators.graph.overlap import compute_group_overlap
from nestflow.operators.graph.pagerank import pagerank
from nestflow.scratch import new_folder
from nestflow.sinks.graph_files import count_import_records, write_import_files
from nestflow.sources.dataset import read_table


def _load_membership_graph(spark: SparkSession, data_dir: str) -> MembershipGraph:
    return MembershipGraph(read_table(spark, data_dir, "served_rows"))


def _load_vertices_and_edges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    serving_df = read_table(spark, data_dir, "served_rows")
    entities = extract.TERRITORY_ENTITIES
    edges_df = extract.edges(serving_df, entities, extract.TERRITORY_RELATIONS)
    return extract.vertices(serving_df, entities), edges_df


def hierarchy_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vertex and edge tables for a graph store, and join vertices to their outgoing edges."""
    database = create_unique_database(spark)
    table_names = [f"{database}.vertices", f"{database}.edges"]
    for df, table_name in zip(_load_vertices_and_edges(spark, data_dir), table_names):
        df.write.format("parquet").saveAsTable(table_name)
    return extract.join_outgoing_edges(*map(spark.table, table_names))


def graph_import_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as CSV files for a bulk importer, and count their records by label."""
    output_dir = new_folder(spark, "graph")
    write_import_files(*_load_vertices_and_edges(spark, data_dir), output_dir)
    return count_import_records(spark, output_dir)


def graph_shared_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of agglomerations that share municipalities, with their Jaccard similarity."""
    return compute_group_overlap(_load_membership_graph(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agglomerations into connected components (urban systems) by shared municipalities."""
    return components(_load_membership_graph(spark, data_dir))


def graph_shortest_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from the largest agglomeration via shared municipalities."""
    graph = _load_membership_graph(spark, data_dir)
    return compute_hop_distances(graph, get_largest_group(graph))


def graph_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute PageRank centrality for each agglomeration and municipality."""
    return pagerank(_load_membership_graph(spark, data_dir), iterations)


def graph_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect densely connected communities in the membership graph."""
    return detect_communities(_load_membership_graph(spark, data_dir), resolution)
