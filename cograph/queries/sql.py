"""Reusable DuckDB common table expressions (CTEs) for the queries' SQL definitions."""

REMOVAL_ORDER = "round(betweenness, 6) DESC, src, dst"


def build_query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` query; the last part is the main statement and the others are its CTEs."""
    return "WITH RECURSIVE\n" + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def pairs(name: str = "pairs", user_products: str = "held") -> str:
    """Build the CTE ``name(src, dst, shared)`` from deduplicated ``user_products(user_id, product_id)``."""
    return f"""{name} AS (
        SELECT a.user_id AS src, b.user_id AS dst, count(*) AS shared
        FROM {user_products} a JOIN {user_products} b ON a.product_id = b.product_id AND a.user_id < b.user_id
        GROUP BY ALL)"""


def arcs(name: str = "arcs", edges: str = "edges") -> str:
    """Build the CTE ``name(id, neighbor)`` with both directions of each edge."""
    return f"{name}(id, neighbor) AS MATERIALIZED (SELECT src, dst FROM {edges} UNION ALL SELECT dst, src FROM {edges})"


def components(
    name: str = "labels", edges: str = "edges", vertices: str = "vertices"
) -> str:
    """Build the CTEs ``name_arcs`` and ``name(id, cluster_id)``, labeling each component by its minimum id."""
    return f"""{arcs(f"{name}_arcs", edges)},
    {name}(id, cluster_id) USING KEY (id) AS (
        SELECT DISTINCT id, id FROM {vertices}
        UNION ALL
        SELECT a.neighbor, min(changed.cluster_id)
        FROM {name} changed JOIN {name}_arcs a USING (id) JOIN recurring.{name} known ON known.id = a.neighbor
        WHERE changed.cluster_id < known.cluster_id
        GROUP BY a.neighbor)"""


def cut_modularity(name: str, labels: str) -> str:
    """Build the CTE ``name(cluster_id, modularity)``, summed pairwise over a pruned graph's component ``labels``."""
    return f"""{name}_degrees AS (
        SELECT id, cluster_id, count(*) AS k FROM {labels}_arcs JOIN {labels} USING (id) GROUP BY ALL),
    {name} AS (
        SELECT i.cluster_id, fsum(((a.id IS NOT NULL)::INT - i.k * j.k / ends) / ends) AS modularity
        FROM {name}_degrees i
        JOIN {name}_degrees j ON i.cluster_id = j.cluster_id AND i.id <> j.id
        LEFT JOIN arcs a ON a.id = i.id AND a.neighbor = j.id,
        (SELECT count(*) AS ends FROM arcs)
        GROUP BY ALL)"""


USER_PRODUCTS = "held AS (SELECT DISTINCT user_id, product_id FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL)"

LINK_EDGES = """edges AS MATERIALIZED (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM user_links WHERE src <> dst)"""

# Each graph fragment defines the CTEs edges(src, dst), arcs(id, neighbor) and vertices(id).
GRAPH_FROM_USER_PRODUCTS = f"""{pairs()},
    edges AS MATERIALIZED (SELECT src, dst FROM pairs WHERE shared >= 7),
    {arcs()},
    vertices AS (SELECT DISTINCT user_id AS id FROM held)"""

RATING_GRAPH = f"{USER_PRODUCTS},\n{GRAPH_FROM_USER_PRODUCTS}"

LINK_GRAPH = f"""{LINK_EDGES},
    {arcs()},
    vertices AS (SELECT DISTINCT id FROM arcs)"""

AFTER_REMOVALS = """kept AS (
    SELECT src, dst FROM edges EXCEPT SELECT src, dst FROM link_removals EXCEPT SELECT dst, src FROM link_removals)"""

SELECTED_ROOTS = "roots AS (SELECT DISTINCT user_id AS root FROM root_users WHERE user_id IS NOT NULL)"

ALL_ROOTS = "roots AS (SELECT DISTINCT id AS root FROM arcs)"

REACHED = """reached(root, id, depth, paths) USING KEY (root, id) AS (
    SELECT root, root, 0::BIGINT, 1::DOUBLE FROM roots
    UNION ALL
    SELECT frontier.root, a.neighbor, min(frontier.depth) + 1, sum(frontier.paths)
    FROM reached frontier JOIN arcs a USING (id)
    ANTI JOIN recurring.reached seen ON seen.root = frontier.root AND seen.id = a.neighbor
    GROUP BY frontier.root, a.neighbor)"""

DAG = f"""{REACHED},
    dag AS MATERIALIZED (
        SELECT p.root, p.id AS parent, c.id AS child, c.depth, p.paths
        FROM reached p JOIN arcs a USING (id)
        JOIN reached c ON c.root = p.root AND c.id = a.neighbor AND c.depth = p.depth + 1)"""

# Each target propagates 1 / (its path count) back along each shortest path; per_path is the sum at a vertex.
FLOW = f"""{DAG},
    climbing(root, id, share) AS (
        SELECT root, id, 1 / paths FROM reached
        UNION ALL
        SELECT d.root, d.parent, sum(c.share) FROM climbing c JOIN dag d ON d.root = c.root AND d.child = c.id
        GROUP BY ALL),
    flow AS MATERIALIZED (SELECT root, id, sum(share) AS per_path FROM climbing GROUP BY ALL),
    credits AS (
        SELECT d.root, parent, child, d.paths * per_path AS credit
        FROM dag d JOIN flow f ON f.root = d.root AND f.id = d.child)"""

SCORES = f"""{ALL_ROOTS},
    {FLOW},
    scores AS MATERIALIZED (
        SELECT least(parent, child) AS src, greatest(parent, child) AS dst, fsum(credit) / 2 AS betweenness
        FROM credits GROUP BY ALL)"""

AFTER_TOP_CUT = f"""{SCORES},
    kept AS (SELECT src, dst FROM scores ORDER BY {REMOVAL_ORDER} OFFSET 50),
    {components(edges="kept")}"""

SELECT_MEMBERS = "SELECT cluster_id, string_agg(id, ',' ORDER BY id) AS members, count(*) AS size FROM labels GROUP BY ALL"

PARSED_LINES = """parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS product_id,
        user_id IS NOT NULL AND product_id IS NOT NULL AS is_readable
    FROM (SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ')) AS f FROM rating_lines))"""

LATEST_CHANGES = """deciding AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY change_id DESC) = 1)"""

USER_PRODUCTS_AFTER_CHANGES = f"""{LATEST_CHANGES},
    held_after AS (
        SELECT user_id, product_id FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL
        UNION SELECT user_id, product_id FROM deciding
        EXCEPT SELECT user_id, product_id FROM deciding WHERE op = 'delete')"""
