"""Incrementally refresh stored results, recomputing only what new visits can affect.

Each result is stored under its own path, next to the distinct visits already processed, and must always
be refreshed with the same parameters. The first call builds it. The result is written before the visits
are recorded, so retrying a failed call or repeating a successful one ends in the same state as a single
complete run.

The visit history is bucketed both by user and by business, and is only ever looked up by one of those
keys. A small batch therefore reads only the few files in the buckets of its own ids.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.graph.build import cooccurrence_edges, vertices
from patronage.operators.graph.centrality import edge_betweenness
from patronage.operators.itemsets import frequent_business_sets, itemsets_raised_by
from patronage.operators.jaccard import similar_sets
from patronage.operators.prepare import PAIR_KEY, distinct_keys
from patronage.operators.support import normalise_watched_sets, with_support
from patronage.plans.joins import semi_join
from patronage.plans.lineage import materialize, materialize_measured, union_all
from patronage.sources.store import AppendTable, KeyedTable

# Compaction rewrites the whole visit history, so defer it until listing the writes becomes expensive.
_MAX_HISTORY_WRITES = 256

# Once a batch adds this fraction of the stored visits, key lookups are no cheaper than a full scan.
_LARGE_BATCH_RATIO = 0.05


class _VisitLookup(NamedTuple):
    """Lookups over the stored and new (``fresh``) visits. For a large batch, every lookup returns all visits."""

    history: AppendTable
    fresh: DataFrame
    is_large: bool

    def to_businesses(self, businesses: DataFrame) -> DataFrame:
        """Return a superset of the visits to ``businesses``."""
        return (
            self._all() if self.is_large else self._matching(businesses, "business_id")
        )

    def to_overlapping_businesses(self, businesses: DataFrame) -> DataFrame:
        """Return a superset of the visits to businesses that share a visitor with any of ``businesses``.

        The result is backed by materialized tables.
        """
        if self.is_large:
            return self._all()
        return materialize(
            self._to_businesses_of(materialize(self.to_businesses(businesses)))
        )

    def around_fresh(self) -> DataFrame:
        """Return a superset of the visits in the neighbourhood of the new visits.

        A visit qualifies if its user has visited a business with a new visit, and its business has been
        visited by a user with a new visit.
        """
        if self.is_large:
            return self._all()
        visitors = materialize(
            self.to_businesses(self.fresh).select("user_id").distinct()
        )
        return self._to_businesses_of(self.fresh).join(visitors, "user_id", "left_semi")

    def _to_businesses_of(self, users: DataFrame) -> DataFrame:
        return self.to_businesses(
            materialize(
                self._matching(users, "user_id").select("business_id").distinct()
            )
        )

    def _matching(self, keys: DataFrame, column: str) -> DataFrame:
        return self.history.find(keys, column).unionByName(
            semi_join(self.fresh, keys, column)
        )

    def _all(self) -> DataFrame:
        return self.history.read().unionByName(self.fresh)


def frequent_set_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`update_frequent_sets`."""
    return KeyedTable(
        spark, f"{path}/result", "items array<string>, support bigint", ["items"]
    )


def similar_pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`update_similar_businesses`."""
    schema = "business_id_1 string, business_id_2 string, similarity double"
    key_columns = ["business_id_1", "business_id_2"]
    return KeyedTable(
        spark, f"{path}/result", schema, key_columns, found_by=key_columns
    )


def edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`update_user_graph`."""
    return KeyedTable(
        spark, f"{path}/result", "src string, dst string, shared bigint", ["src", "dst"]
    )


def support_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`update_watched_support`."""
    return KeyedTable(
        spark, f"{path}/result", "set_id bigint, support bigint", ["set_id"]
    )


def betweenness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of :func:`edge_betweenness` scores maintained by :func:`expire_edges`."""
    schema = "component string, src string, dst string, betweenness double"
    return KeyedTable(spark, f"{path}/result", schema, ["src", "dst"])


def expire_edges(remaining_visits: DataFrame, path: str, min_shared: int) -> DataFrame:
    """Delete stored edges that the remaining visits no longer support, and rescore only the affected components.

    Returns ``src, dst, outcome``, where ``outcome`` is ``deleted`` or ``rescored``. All changes are
    committed in a single write, and repeating the call is a no-op.
    """
    table = betweenness_table(remaining_visits.sparkSession, path)
    stored = table.read().drop("betweenness")
    edges = cooccurrence_edges(
        semi_join(remaining_visits, vertices(stored).toDF("user_id"), "user_id"),
        min_shared,
    )
    expired, n_expired = materialize_measured(
        stored.join(edges, table.key, "left_anti")
    )
    changes = expired.selectExpr("*", "'deleted' AS outcome")
    if n_expired:
        affected_edges = (
            semi_join(stored, expired, "component")
            .join(expired, table.key, "left_anti")
            .select(table.key)
        )
        rescored = edge_betweenness(affected_edges).selectExpr(
            "*", "'rescored' AS outcome"
        )
        changes = materialize(union_all([changes, rescored], pad=True))
        table.upsert(changes, delete_if="outcome = 'deleted'")
    return changes.select("src", "dst", "outcome")


def update_frequent_sets(visits: DataFrame, path: str, support: float) -> None:
    """Insert newly frequent itemsets and update the support counts that increased.

    An itemset's support can only increase through a new visit to one of its businesses by a user who
    has visited all of them.
    """
    table = frequent_set_table(visits.sparkSession, path)

    def update(new_visits: DataFrame, lookup: _VisitLookup) -> None:
        if table.version() < 0:
            table.upsert(frequent_business_sets(new_visits, support))
        else:
            table.upsert(
                itemsets_raised_by(
                    _to_baskets(new_visits), _to_baskets(lookup.around_fresh()), support
                )
            )

    _apply_new_visits(visits, path, update)


def update_similar_businesses(
    visits: DataFrame, path: str, threshold: float = 0.5
) -> None:
    """Insert, update and delete the similar pairs that involve a business with a new visitor."""
    table = similar_pair_table(visits.sparkSession, path)

    def find_similar_pairs(
        candidate_visits: DataFrame, target_ids: DataFrame | None = None
    ) -> DataFrame:
        memberships = candidate_visits.selectExpr(
            "business_id AS set_id", "user_id AS element"
        )
        return (
            similar_sets(memberships, threshold, target_ids)
            .drop("n_shared")
            .toDF(*table.columns)
        )

    def update(new_visits: DataFrame, lookup: _VisitLookup) -> None:
        if table.version() < 0:
            table.upsert(materialize(find_similar_pairs(new_visits)))
            return
        affected_ids = materialize(new_visits.select("business_id").distinct())
        current = find_similar_pairs(
            lookup.to_overlapping_businesses(affected_ids), affected_ids
        )
        stored = union_all(
            table.find(affected_ids.toDF(key_column), key_column)
            for key_column in table.key
        ).distinct()
        joined = current.join(
            stored.withColumnRenamed("similarity", "stored"), table.key, "full"
        )
        changes = materialize(joined.where("NOT similarity <=> stored"))
        table.upsert(changes, delete_if="similarity IS NULL")

    _apply_new_visits(visits, path, update)


def update_user_graph(visits: DataFrame, path: str, min_shared: int) -> None:
    """Upsert the weighted edges between users with a new visit and the visitors of newly visited businesses."""
    table = edge_table(visits.sparkSession, path)

    def update(new_visits: DataFrame, lookup: _VisitLookup) -> None:
        table.upsert(
            cooccurrence_edges(
                lookup.around_fresh(), min_shared, new_visits.select("user_id")
            )
        )

    _apply_new_visits(visits, path, update)


def update_watched_support(
    visits: DataFrame, path: str, watched_sets: DataFrame
) -> None:
    """Recompute support for the ``watched_sets`` (``set_id, business_ids``) containing a business with a new visitor."""
    table = support_table(visits.sparkSession, path)
    watched = normalise_watched_sets(watched_sets)
    memberships = watched.selectExpr(
        "xxhash64(items) AS items_hash", "explode(items) AS business_id"
    )

    def update(new_visits: DataFrame, lookup: _VisitLookup) -> None:
        hashes = (
            semi_join(memberships, new_visits, "business_id")
            .select("items_hash")
            .distinct()
            .hint("rebalance")
        )
        affected_sets = materialize(
            watched.join(
                hashes, F.expr("xxhash64(items) = items_hash"), "left_semi"
            ).distinct()
        )
        relevant_visits = lookup.to_businesses(
            affected_sets.selectExpr("explode(items) AS business_id")
        )
        table.upsert(with_support(affected_sets, _to_baskets(relevant_visits)))

    _apply_new_visits(visits, path, update)


def _apply_new_visits(
    visits: DataFrame, path: str, update: Callable[[DataFrame, _VisitLookup], None]
) -> None:
    """Call ``update`` with any new user-business pairs and a lookup over all pairs, then append them to the history."""
    history = AppendTable(
        visits.sparkSession,
        f"{path}/visits",
        "user_id string, business_id string",
        found_by=PAIR_KEY,
    )
    incoming = distinct_keys(visits, *PAIR_KEY)
    large_batch_threshold = _LARGE_BATCH_RATIO * history.capacity()
    if history.version() < 0 or visits.count() >= large_batch_threshold:
        existing = history.read()
    else:
        existing = history.find(incoming, "user_id").join(
            incoming, PAIR_KEY, "left_semi"
        )
    new_visits, n_new = materialize_measured(
        incoming.join(existing, PAIR_KEY, "left_anti")
    )
    if n_new:
        update(
            new_visits,
            _VisitLookup(history, new_visits, is_large=n_new >= large_batch_threshold),
        )
        history.append(new_visits, n_new)
        history.compact(_MAX_HISTORY_WRITES)


def _to_baskets(visits: DataFrame) -> DataFrame:
    return visits.selectExpr("user_id AS basket", "business_id AS item")
