"""DuckDB reference queries for the user graph and its metrics, written directly from their definitions."""

from patronage.queries.inputs_sql import DELIVERED_VISITS, VISITS


def _graph_ctes(visits: str = VISITS, min_shared: int = 7) -> str:
    """Build a ``WITH`` clause defining the graph's edges, arcs, shortest paths and connected components."""
    return f"""
        WITH RECURSIVE
        visits AS {visits},
        edges AS (
            SELECT one.user_id AS src, two.user_id AS dst, count(*) AS shared
            FROM visits AS one JOIN visits AS two USING (business_id)
            WHERE one.user_id < two.user_id GROUP BY ALL HAVING count(*) >= {min_shared}),
        arcs AS (SELECT src AS id, dst AS neighbour FROM edges UNION ALL SELECT dst, src FROM edges),
        reach(root, id, dist, paths) USING KEY (root, id) AS (
            SELECT DISTINCT id, id, 0, 1::DOUBLE FROM arcs
            UNION ALL
            SELECT reach.root, neighbour, max(dist) + 1, sum(paths) FROM reach JOIN arcs USING (id)
            WHERE NOT EXISTS (FROM recurring.reach AS seen WHERE seen.root = reach.root AND seen.id = neighbour)
            GROUP BY reach.root, neighbour),
        components AS (
            SELECT id AS user_id, min(root) AS component, count(*) AS component_size FROM reach GROUP BY id)"""


_RANKED_EDGES = """
    SELECT *, row_number() OVER (ORDER BY round(betweenness, 9) DESC, src, dst) AS rank
    FROM (SELECT src, dst, fsum(near.paths * far.paths / whole.paths) AS betweenness
          FROM edges JOIN reach AS near ON near.id = src JOIN reach AS far ON far.id = dst
          JOIN reach AS whole ON whole.root = near.root AND whole.id = far.root
          WHERE near.dist + 1 + far.dist = whole.dist GROUP BY src, dst)"""

DELIVERED_EDGE_BETWEENNESS = f"{_graph_ctes(DELIVERED_VISITS)} {_RANKED_EDGES}"

EDGES_WITHOUT_THE_TOP_ONE = (
    f"{_graph_ctes()} SELECT src, dst FROM ({_RANKED_EDGES}) WHERE rank > 1"
)

EDGES = f"{_graph_ctes()} SELECT * FROM edges"

VERTICES = f"{_graph_ctes()} SELECT DISTINCT id AS user_id FROM arcs"

DEGREES = (
    f"{_graph_ctes()} SELECT id AS user_id, count(*) AS degree FROM arcs GROUP BY id"
)

ADJACENCY = f"""{_graph_ctes()}
    SELECT id AS user_id, list_sort(list(neighbour)) AS neighbours, count(*)::INTEGER AS degree FROM arcs GROUP BY id"""

SHORTEST_PATH_COUNTS = (
    f"{_graph_ctes()} SELECT root, id AS user_id, dist, paths FROM reach"
)

COMPONENTS = f"{_graph_ctes()} SELECT * FROM components"

HOME_STATE_MODULARITY = f"""{_graph_ctes()},
    favoured AS (
        SELECT user_id AS id, state
        FROM visits
        JOIN (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL) USING (business_id)
        GROUP BY user_id, state QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, state) = 1),
    homes AS (SELECT DISTINCT id, coalesce(state, '') AS state FROM arcs LEFT JOIN favoured USING (id)),
    states AS (
        SELECT own.state AS home_state, count(DISTINCT own.id) AS n_users,
               count(*) FILTER (own.state = other.state AND own.id < other.id) AS inner_edges, count(*) AS degree_sum
        FROM arcs JOIN homes AS own ON own.id = arcs.id JOIN homes AS other ON other.id = neighbour GROUP BY own.state)
    SELECT states.*, sum(inner_edges / m - pow(degree_sum / (2 * m), 2)) OVER () AS modularity
    FROM states, (SELECT count(*) AS m FROM edges)"""

VERTEX_CENTRALITY = f"""{_graph_ctes()},
    brokered AS (
        SELECT near.id, fsum(near.paths * far.paths / whole.paths) AS score
        FROM reach AS near JOIN reach AS far ON near.id = far.id AND near.root < far.root
        JOIN reach AS whole ON whole.root = near.root AND whole.id = far.root
        WHERE near.dist > 0 AND far.dist > 0 AND near.dist + far.dist = whole.dist GROUP BY near.id)
    SELECT id AS user_id, coalesce(max(score), 0) AS betweenness, (count(*) - 1) / sum(dist) AS closeness,
           max(dist) AS eccentricity
    FROM reach LEFT JOIN brokered USING (id) GROUP BY id"""

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT * FROM ({_graph_ctes(min_shared=min_shared)}
        SELECT {min_shared} AS min_shared, count(*) AS n_users, (SELECT count(*) FROM edges) AS n_edges,
               count(DISTINCT component) AS n_components, coalesce(max(component_size), 0) AS largest_component
        FROM components)""" for min_shared in range(5, 11))

COMPONENT_FAVOURITES = f"""{_graph_ctes()}
    SELECT component, (row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, business_id))::INTEGER AS rank,
           business_id, count(*) AS n_members, count(*) / max(component_size) AS member_share
    FROM components JOIN visits USING (user_id) GROUP BY component, business_id QUALIFY rank <= 5"""

PROPAGATED_LABELS = f"""{_graph_ctes()},
    voters AS (SELECT * FROM arcs UNION SELECT id, id FROM arcs),
    labelled(step, id, community) AS (
        SELECT DISTINCT 0, id, id FROM arcs
        UNION ALL
        SELECT step + 1, id, first(community ORDER BY votes DESC, community)
        FROM (SELECT step, voters.id, community, count(*) AS votes
              FROM voters JOIN labelled ON labelled.id = neighbour WHERE step < 10 GROUP BY ALL)
        GROUP BY step, id)
    SELECT id AS user_id, community, count(*) OVER (PARTITION BY community) AS community_size
    FROM labelled WHERE step = 10"""
