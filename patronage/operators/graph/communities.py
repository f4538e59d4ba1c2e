"""Score, list and describe graph communities. A membership is a table with columns ``id, community``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.build import to_directed_edges
from patronage.operators.graph.twins import MULTIPLICITY_COLUMNS, with_multiplicities
from patronage.operators.prepare import distinct_keys
from patronage.plans.joins import lookup_join
from patronage.plans.lineage import materialize, materialize_measured
from patronage.plans.ranking import top_k

_STEPS_PER_CHECKPOINT = 4


def modularity(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Return ``community, n_members, inner_edges, degree_sum``, with the overall ``modularity`` on every row."""
    membership = materialize(membership.select("id", "community"))
    community_stats = (
        to_directed_edges(edges)
        .join(membership, "id")
        .join(membership.toDF("neighbour", "theirs"), "neighbour")
        .groupBy("community")
        .agg(
            F.expr("count(DISTINCT id) AS n_members"),
            F.expr("count_if(community = theirs) div 2 AS inner_edges"),
            F.expr("count(*) AS degree_sum"),
        )
    )
    return with_modularity(community_stats)


def with_modularity(community_stats: DataFrame) -> DataFrame:
    """Add the overall ``modularity``, computed from each community's ``inner_edges`` and ``degree_sum``."""
    modularity_expr = "2 * sum(inner_edges) / sum(degree_sum) - sum(pow(degree_sum, 2)) / pow(sum(degree_sum), 2)"
    community_stats, score = materialize_measured(community_stats, modularity_expr)
    return community_stats.withColumn("modularity", F.lit(score).cast("double"))


def list_communities(membership: DataFrame) -> DataFrame:
    """Return one row per community with its sorted ``members`` and ``size``. Other columns are preserved."""
    group_columns = [column for column in membership.columns if column != "id"]
    members = F.expr("sort_array(collect_list(id)) AS members")
    return membership.groupBy(group_columns).agg(
        members, F.expr("int(count(*)) AS size")
    )


def propagate_labels(edges: DataFrame, steps: int = 10) -> DataFrame:
    """Return ``id, community, size`` after synchronous label propagation (Raghavan, Albert and Kumara, 2007).

    In each step, every vertex takes the most frequent label among itself and its neighbours, with ties broken
    by the smallest label. Votes are pre-aggregated before the shuffle, so a hub costs one row per label.
    In a contracted graph (:mod:`patronage.operators.graph.twins`), a twin class's row applies to all its vertices.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1.")
    edges = materialize(
        with_multiplicities(edges).select("src", "dst", *MULTIPLICITY_COLUMNS)
    )
    directed_edges = edges.selectExpr(
        "stack(2, src, dst, dst_copies, dst, src, src_copies) AS (id, neighbour, copies)"
    )
    self_loops = directed_edges.select("neighbour", "neighbour", "copies").distinct()
    neighbourhoods = materialize(
        directed_edges.where("id <> neighbour").union(self_loops)
    )
    twin_classes = neighbourhoods.where("id = neighbour")
    labels = twin_classes.select("id", "neighbour")
    for step in range(1, steps + 1):
        # Twins start with distinct labels, of which only the smallest can win. After step 1 they share a label.
        vote_count = F.expr(
            "count(*) AS count" if step == 1 else "sum(copies) AS count"
        )
        votes = (
            lookup_join(
                neighbourhoods, labels.toDF("neighbour", "community"), "neighbour"
            )
            .groupBy("id", "community")
            .agg(vote_count)
        )
        labels = votes.groupBy("id").agg(
            F.expr("min(struct(-count, community)).community AS community")
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            labels = materialize(labels)
    sizes = (
        labels.join(twin_classes, "id")
        .groupBy("community")
        .agg(F.expr("sum(copies) AS size"))
    )
    return lookup_join(labels, sizes, "community").select("id", "community", "size")


def assign_home_states(
    users: DataFrame, visits: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return a membership assigning each of ``users`` (``id``) to the state where they visited the most businesses.

    Ties are broken alphabetically by state. Users with no matching state get an empty string.
    """
    user_businesses = lookup_join(
        distinct_keys(visits, "user_id", "business_id").toDF("id", "business_id"),
        users,
        "id",
    )
    user_states = user_businesses.join(
        distinct_keys(businesses, "business_id", "state"), "business_id"
    )
    home_states = (
        user_states.groupBy("id", "state")
        .count()
        .groupBy("id")
        .agg(F.expr("min(struct(-count, state)).state AS state"))
    )
    return users.join(home_states, "id", "left").selectExpr(
        "id", "nvl(state, '') AS community"
    )


def top_businesses_by_community(
    membership: DataFrame, visits: DataFrame, k: int = 5
) -> DataFrame:
    """Return ``community, rank, business_id, n_members, member_share`` for the top ``k`` businesses by visiting members."""
    membership = materialize(membership.select("id", "community"))
    member_visits = (
        distinct_keys(visits, "user_id", "business_id")
        .toDF("id", "business_id")
        .join(membership, "id")
    )
    counts = member_visits.groupBy("community", "business_id").agg(
        F.expr("count(*) AS n_members")
    )
    top_businesses = top_k(
        counts, ["community"], [F.desc("n_members"), "business_id"], k
    )
    return top_businesses.join(
        membership.groupBy("community").count(), "community"
    ).selectExpr(
        "community",
        "rank",
        "business_id",
        "n_members",
        "n_members / count AS member_share",
    )
