"""Communities in user-product data, as PySpark DataFrame operators and jobs.

The names here cover the way from rating files to communities. Further analyses are in
:mod:`cograph.operators`, :mod:`cograph.jobs`, :mod:`cograph.streaming` and :mod:`cograph.learning`.
"""

from cograph.graph import Graph, canonical_edges
from cograph.jobs.text_jobs import betweenness_job, clustering_job, latest_output
from cograph.operators.centrality import edge_betweenness, rank_edges, top_edges
from cograph.operators.communities import detect_communities
from cograph.operators.components import cluster_members, connected_components
from cograph.operators.overlap import pair_overlap
from cograph.operators.paths import (
    bfs_levels,
    dag_degrees,
    edge_credits,
    path_counts,
    shortest_path_dag,
    vertex_credits,
)
from cograph.operators.projection import (
    build_graph,
    threshold_edges,
    user_item_sets,
    vertices,
)
from cograph.operators.quality import cluster_modularity, internal_edges, modularity
from cograph.operators.structure import adjacency, degrees, edge_count, remove_edges
from cograph.operators.sweep import modularity_sweep
from cograph.session import build_session
from cograph.sources.graph_tables import load_graph, save_graph
from cograph.sources.rating_text import read_interactions
from cograph.sources.result_text import write_betweenness, write_communities

__all__ = [
    "Graph",
    "adjacency",
    "betweenness_job",
    "bfs_levels",
    "build_graph",
    "build_session",
    "canonical_edges",
    "cluster_members",
    "cluster_modularity",
    "clustering_job",
    "connected_components",
    "dag_degrees",
    "degrees",
    "detect_communities",
    "edge_betweenness",
    "edge_count",
    "edge_credits",
    "internal_edges",
    "latest_output",
    "load_graph",
    "modularity",
    "modularity_sweep",
    "pair_overlap",
    "path_counts",
    "rank_edges",
    "read_interactions",
    "remove_edges",
    "save_graph",
    "shortest_path_dag",
    "threshold_edges",
    "top_edges",
    "user_item_sets",
    "vertex_credits",
    "vertices",
    "write_betweenness",
    "write_communities",
]
