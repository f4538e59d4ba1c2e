"""Represent the user graph as a quotient graph of twin users plus residual edges, without expanding cliques.

Only hot businesses (those with many visitors) produce too many user pairs to enumerate. Users who visit
the same hot businesses are *twins* and form one equivalence class, regardless of their other visits. If two
classes share enough businesses, every user in one is adjacent to every user in the other, and a single *link*
represents those edges. Every other edge involves a non-hot business, so there are few enough to enumerate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.graph.build import to_directed_edges
from patronage.operators.graph.communities import with_modularity
from patronage.operators.graph.components import connected_components
from patronage.operators.graph.twins import (
    ContractedGraph,
    with_supernode_sizes,
    with_multiplicities,
)
from patronage.operators.jaccard import deduplicate_sets, group_duplicate_sets
from patronage.operators.overlap import (
    to_memberships,
    overlapping_pairs,
    find_non_hot_overlaps,
)
from patronage.plans.joins import lookup_join, spread_join
from patronage.plans.lineage import materialize, union_all

# Number of edges between two groups of twins, or within a single group.
_N_EDGES_EXPR = "if(src = dst, n_src * (n_src - 1) DIV 2, n_src * n_dst) AS n_edges"


@dataclass(frozen=True)
class QuotientGraph:
    """The graph of users with at least ``min_shared`` businesses in common.

    ``twins`` has ``id, twin_class``, each class labelled with its smallest user id. ``links`` has class pairs
    ``src <= dst`` with their ``shared`` hot business count and their sizes ``n_src`` and ``n_dst``.
    ``pairs`` has adjacent users ``src < dst`` who share a non-hot business, with the total count ``shared``
    and the hot count ``crowded_shared``. If the latter reaches ``min_shared``, a link also covers the pair.
    """

    twins: DataFrame
    links: DataFrame
    pairs: DataFrame
    min_shared: int

    @classmethod
    def of(cls, visits: DataFrame, min_shared: int) -> "QuotientGraph":
        """Build the graph from the distinct ``user_id, business_id`` pairs without nulls."""
        pairs, hot_memberships = find_non_hot_overlaps(
            to_memberships(visits, "user_id", "business_id"), min_shared
        )
        pairs = materialize(pairs.toDF("src", "dst", "shared", "crowded_shared"))
        if hot_memberships is None:
            empty_links = pairs.selectExpr(
                "src", "dst", "shared", "0L AS n_src", "0L AS n_dst"
            ).limit(0)
            return cls(
                empty_links.selectExpr("src AS id", "dst AS twin_class"),
                empty_links,
                pairs,
                min_shared,
            )

        set_mapping, distinct_sets = deduplicate_sets(hot_memberships)
        self_loops = (
            distinct_sets.groupBy("set_id").count().select("set_id", "set_id", "count")
        )
        links = (
            overlapping_pairs(distinct_sets, min_shared)
            .union(self_loops)
            .toDF("src", "dst", "shared")
        )
        for end in ("src", "dst"):
            links = links.join(
                set_mapping.selectExpr(f"set_id AS {end}", f"n_copies AS n_{end}"), end
            )
        links = materialize(links.where("src <> dst OR n_src > 1"))
        return cls(
            set_mapping.selectExpr("set_id AS id", "original AS twin_class"),
            links,
            pairs,
            min_shared,
        )

    def skeleton(self) -> DataFrame:
        """Return a ``src, dst, shared`` subgraph that preserves vertices and components at this or any higher threshold.

        Twins connect to their class representative (the smallest user id), and links connect only representatives.
        ``shared`` may be an underestimate, and an edge may appear twice.
        """
        self_loops = self.links.where("src = dst").selectExpr("src", "shared")
        star_edges = (
            self.twins.where("id <> twin_class")
            .toDF("dst", "src")
            .join(self_loops, "src")
        )
        parts = self.pairs, self.links.where("src <> dst"), star_edges
        return union_all(part.select("src", "dst", "shared") for part in parts)

    def contracted(self) -> ContractedGraph:
        """Return the full graph, merging users of a class with identical (or no) residual edges into one supernode.

        Links are expanded only between supernodes, so the cost depends on how many users differ in residual edges.
        """
        residual = self._edges_outside_links()
        if self.links.isEmpty():
            empty_members = residual.selectExpr(
                "src AS id", "dst AS cell", "1L AS size"
            ).limit(0)
            return ContractedGraph(with_multiplicities(residual), empty_members)
        neighbours = (
            to_directed_edges(residual)
            .join(self.twins, "id", "left_semi")
            .selectExpr("id", "concat('user ', neighbour)")
        )
        signatures = self.twins.selectExpr(
            "id AS set_id", "concat('class ', twin_class) AS element"
        ).union(neighbours)
        members = materialize(
            group_duplicate_sets(signatures)
            .toDF("id", "cell", "size")
            .where("size > 1")
        )
        merged_ids = members.where("id <> cell").select("id")

        supernodes = materialize(self.twins.join(merged_ids, "id", "left_anti"))
        link_edges = spread_join(
            self.links.select("src", "dst"), supernodes.toDF("a", "src"), ["src"]
        )
        link_edges = spread_join(
            link_edges, supernodes.toDF("b", "dst"), ["dst"]
        ).where("src <> dst OR a < b")
        for end in ("src", "dst"):
            residual = lookup_join(residual, merged_ids.toDF(end), end, "left_anti")
        self_loops = members.where("id = cell").selectExpr("id AS src", "id AS dst")
        edges = union_all(
            [
                link_edges.selectExpr("least(a, b) AS src", "greatest(a, b) AS dst"),
                residual,
                self_loops,
            ]
        )
        return ContractedGraph(with_supernode_sizes(edges, members), members)

    def degrees(self) -> DataFrame:
        """Return ``id, degree`` for every user with at least one edge."""
        endpoints_expr = (
            "stack(2, src, n_dst, dst, if(src = dst, -1, n_src)) AS (twin_class, n)"
        )
        class_degrees = (
            self.links.selectExpr(endpoints_expr)
            .groupBy("twin_class")
            .agg(F.expr("sum(n) AS n"))
        )
        link_degrees = lookup_join(self.twins, class_degrees, "twin_class").select(
            "id", "n"
        )
        residual_degrees = to_directed_edges(self._edges_outside_links()).selectExpr(
            "id", "1L AS n"
        )
        return (
            link_degrees.union(residual_degrees)
            .groupBy("id")
            .agg(F.expr("sum(n) AS degree"))
        )

    def modularity(self, membership: DataFrame) -> DataFrame:
        """Return the same rows as ``communities.modularity`` for an ``id, community`` membership of all vertices."""
        membership = materialize(membership.select("id", "community"))
        group_sizes = (
            self.twins.join(membership, "id").groupBy("twin_class", "community").count()
        )
        links = self.links.select("src", "dst").join(
            group_sizes.toDF("src", "community", "n_src"), "src"
        )
        links = links.join(
            group_sizes.toDF("dst", "community", "n_dst"), ["dst", "community"]
        )
        residual = self._edges_outside_links().join(
            membership.toDF("src", "community"), "src"
        )
        residual = residual.join(
            membership.toDF("dst", "community"), ["dst", "community"]
        )
        inner_edges = links.selectExpr("community", _N_EDGES_EXPR).union(
            residual.selectExpr("community", "1L")
        )
        by_community = union_all(
            [inner_edges, self.degrees().join(membership, "id")], pad=True
        ).groupBy("community")
        agg_exprs = (
            "count(id) AS n_members",
            "nvl(sum(n_edges), 0) AS inner_edges",
            "sum(degree) AS degree_sum",
        )
        return with_modularity(by_community.agg(*map(F.expr, agg_exprs)))

    def threshold_sweep(self, thresholds: Sequence[int]) -> DataFrame:
        """Return user, edge and component counts and the largest component size for each ``min_shared`` threshold.

        The skeletons of all thresholds form a disjoint union, so connected components runs only once.
        """
        if min(thresholds) < self.min_shared:
            raise ValueError(
                f"The graph holds no pairs that share fewer than {self.min_shared} businesses."
            )
        thresholds_expr = (
            f"explode(array({', '.join(map(str, thresholds))})) AS min_shared"
        )
        edges = (
            self.skeleton()
            .selectExpr("*", thresholds_expr)
            .where("shared >= min_shared")
        )
        edges = edges.selectExpr(
            "concat(min_shared, ' ', src) AS src", "concat(min_shared, ' ', dst) AS dst"
        )
        components = connected_components(edges).where("id = component")
        edge_counts = self.links.selectExpr(
            "0L AS crowded_shared", "shared", _N_EDGES_EXPR
        )
        edge_counts = edge_counts.union(
            self.pairs.selectExpr("crowded_shared", "shared", "1L")
        )
        parts = [
            components.selectExpr(
                "int(substring_index(id, ' ', 1)) AS min_shared", "size"
            ),
            edge_counts.selectExpr("*", thresholds_expr).where(
                "crowded_shared < min_shared AND min_shared <= shared"
            ),
            self.pairs.sparkSession.sql(f"SELECT {thresholds_expr}"),
        ]
        return (
            union_all(parts, pad=True)
            .groupBy("min_shared")
            .agg(
                F.expr("nvl(sum(size), 0) AS n_users"),
                F.expr("nvl(sum(n_edges), 0) AS n_edges"),
                F.expr("count(size) AS n_components"),
                F.expr("nvl(max(size), 0) AS largest_component"),
            )
        )

    def _edges_outside_links(self) -> DataFrame:
        return self.pairs.where(f"crowded_shared < {self.min_shared}").select(
            "src", "dst"
        )
