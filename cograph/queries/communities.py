"""Community detection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cograph.operators import (
    communities,
    louvain,
    placement,
    propagation,
    sharding,
    significance,
    stability,
    triangles,
)
from cograph.operators.components import cluster_members
from cograph.operators.thresholds import strongest_pairs_graph
from cograph.plans.scratch import new_scratch_path
from cograph.queries import inputs, sql
from cograph.sources import result_text
from cograph.sources.tables import read_table

# Customers are linked using the highest shared-part threshold that yields at least this many pairs.
PURCHASE_PAIRS = 300


def detect_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each cluster after removing the link graph's 50 highest-betweenness edges."""
    return cluster_members(
        communities.detect_communities(inputs.load_link_graph(spark, data_dir))
    )


DETECT_COMMUNITIES_SQL = sql.build_query(
    sql.LINK_GRAPH, sql.AFTER_TOP_CUT, sql.SELECT_MEMBERS
)


def rating_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ratings table end to end: link users, score the edges, remove the top 50 and list the members."""
    return cluster_members(
        communities.detect_communities(inputs.load_rating_graph(spark, data_dir))
    )


RATING_COMMUNITIES_SQL = sql.build_query(
    sql.RATING_GRAPH, sql.AFTER_TOP_CUT, sql.SELECT_MEMBERS
)


def write_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link graph's communities as sorted text, then read them back."""
    output_dir = new_scratch_path(spark, "communities")
    result_text.write_communities(detect_communities(spark, data_dir), output_dir)
    return result_text.read_communities(spark, output_dir)


WRITE_COMMUNITIES_SQL = f"SELECT cluster_id, size, '[' || members || ']' AS line FROM ({DETECT_COMMUNITIES_SQL})"


def purchase_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers in the warehouse tables by shared part purchases, using a threshold derived from the data."""
    orders = read_table(spark, data_dir, "orders")
    line_items = read_table(spark, data_dir, "lineitem")
    purchases = line_items.join(orders, line_items.l_orderkey == orders.o_orderkey)
    purchases = purchases.selectExpr("o_custkey AS user_id", "l_partkey AS product_id")
    graph, min_shared = strongest_pairs_graph(purchases, PURCHASE_PAIRS)
    clusters = cluster_members(communities.detect_communities(graph))
    return clusters.select(
        "cluster_id",
        "size",
        "members",
        F.lit(min_shared).cast("long").alias("min_shared"),
    )


PURCHASE_COMMUNITIES_SQL = sql.build_query(
    """held AS (
        SELECT DISTINCT o_custkey AS user_id, l_partkey AS product_id
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey
        WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL)""",
    sql.pairs(),
    """threshold AS (
        SELECT coalesce((SELECT shared FROM pairs ORDER BY shared DESC LIMIT 1 OFFSET 299), 1) AS min_shared)""",
    "edges AS MATERIALIZED (SELECT src, dst FROM pairs WHERE shared >= (FROM threshold))",
    sql.arcs(),
    "vertices AS (SELECT DISTINCT user_id AS id FROM held)",
    sql.AFTER_TOP_CUT,
    f"SELECT cluster_id, size, members, (FROM threshold) AS min_shared FROM ({sql.SELECT_MEMBERS})",
)


def best_cut_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the link graph, choosing the number of edges to remove that maximizes modularity."""
    return communities.best_cut_communities(inputs.load_link_graph(spark, data_dir))


def proportional_cut_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the co-rating graph by removing each component's top 5% of edges by betweenness."""
    return communities.proportional_cut_communities(
        inputs.load_rating_graph(spark, data_dir)
    )


PROPORTIONAL_CUT_COMMUNITIES_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.SCORES,
    sql.components("uncut"),
    f"""kept AS (
        SELECT src, dst FROM scores JOIN uncut ON id = src
        QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY {sql.REMOVAL_ORDER})
            > count(*) OVER (PARTITION BY cluster_id) // 20)""",
    sql.components(edges="kept"),
    "SELECT id, uncut.cluster_id AS component, labels.cluster_id FROM uncut JOIN labels USING (id)",
)


def rescored_cut_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect link graph communities with five rounds of rescoring and removing each large component's top edge."""
    return communities.rescored_cut_communities(inputs.load_link_graph(spark, data_dir))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the link graph with ten iterations of label propagation."""
    return propagation.label_propagation(inputs.load_link_graph(spark, data_dir))


LABEL_PROPAGATION_SQL = sql.build_query(
    sql.LINK_GRAPH,
    "voters AS MATERIALIZED (FROM arcs UNION ALL SELECT id, id FROM vertices)",
    """labels(step, id, cluster_id) AS (
        SELECT 0, id, id FROM vertices
        UNION ALL
        SELECT step + 1, neighbor, first(cluster_id ORDER BY votes DESC, cluster_id)
        FROM (SELECT step, neighbor, cluster_id, count(*) AS votes FROM labels JOIN voters USING (id) GROUP BY ALL)
        WHERE step < 10 GROUP BY step, neighbor)""",
    "SELECT id, cluster_id FROM labels WHERE step = 10",
)


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the link graph by maximizing standard modularity."""
    return louvain.modularity_communities(inputs.load_link_graph(spark, data_dir))


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the link graph hierarchically, from connected components down to small communities."""
    return louvain.cluster_hierarchy(inputs.load_link_graph(spark, data_dir))


def overlapping_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overlapping communities in the link graph by merging triangles that share an edge (clique percolation)."""
    return triangles.overlapping_communities(inputs.load_link_graph(spark, data_dir))


OVERLAPPING_COMMUNITIES_SQL = sql.build_query(
    sql.LINK_GRAPH,
    """ties AS (
        SELECT [ab.src, ab.dst] AS src, unnest([[bc.src, bc.dst], [ac.src, ac.dst]]) AS dst
        FROM edges ab JOIN edges bc ON bc.src = ab.dst JOIN edges ac ON ac.src = ab.src AND ac.dst = bc.dst)""",
    sql.components(edges="ties", vertices="labels_arcs"),
    "members AS (SELECT DISTINCT cluster_id, unnest(id) AS id FROM labels)",
    """SELECT cluster_id[1] AS cluster_src, cluster_id[2] AS cluster_dst, id,
        count(*) OVER (PARTITION BY cluster_id) AS size
    FROM members""",
)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each co-rating cluster by holding out each of ten product folds in turn."""
    return stability.cluster_stability(inputs.ratings(spark, data_dir))


def lone_user_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each user in a singleton cluster to the cluster whose rated products are most similar to theirs."""
    assignment = communities.detect_communities(
        inputs.load_rating_graph(spark, data_dir)
    )
    return placement.assign_singleton_users(inputs.ratings(spark, data_dir), assignment)


LONE_USER_PLACEMENT_SQL = sql.build_query(
    sql.RATING_GRAPH,
    sql.AFTER_TOP_CUT,
    "sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels)",
    """raters AS (
        SELECT cluster_id, product_id, count(*) AS n, sqrt(sum(count(*) ** 2) OVER (PARTITION BY cluster_id)) AS length
        FROM held JOIN sized ON id = user_id WHERE size > 1 GROUP BY 1, 2)""",
    """lone AS (
        SELECT id, product_id, count(*) OVER (PARTITION BY id) AS products
        FROM held JOIN sized ON id = user_id WHERE size = 1)""",
    """SELECT id, cluster_id, sum(n) / min(length) / sqrt(min(products)) AS fit
    FROM lone LEFT JOIN raters USING (product_id) GROUP BY id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(fit, 9) DESC NULLS LAST, cluster_id) = 1""",
)


def cluster_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the link graph's top-50 cut with those of 19 random rewirings to get a p-value for its modularity."""
    return significance.cluster_significance(inputs.load_link_graph(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the users of the low-threshold co-rating graph into 16 balanced shards with few cross-shard edges."""
    return sharding.balanced_shards(
        inputs.ratings(spark, data_dir), inputs.LOOSE_MIN_SHARED
    )
