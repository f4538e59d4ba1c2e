"""Compare queries with pure-Python reference implementations on synthetic tables that cover boundary conditions."""

import math
import statistics
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest

from patronage.queries.catalogue import all_queries
from patronage.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_rows_equal, create_df


def make_visit_rows() -> list[tuple]:
    # Exactly 8 of x's 10 users visit y, and exactly 6 of w's 12 users visit x. y and z have identical user sets.
    users_by_business = {
        "x": range(10),
        "y": range(2, 11),
        "z": range(2, 11),
        "w": range(4, 16),
        "five": range(5),
    }
    dates = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 12, 31), None]
    rows = [
        (f"u{n}", business, dates[n % 4])
        for business, users in users_by_business.items()
        for n in users
    ]
    # User graph: a 4-cycle with tied labels and scores, a cycle with a tail, and edge weights of 6 to 9 shared businesses.
    edge_weights = {
        ("a", "b"): 7,
        ("b", "c"): 7,
        ("c", "d"): 8,
        ("a", "d"): 7,
        ("d", "e"): 6,
        ("p", "r"): 9,
    }
    edge_weights |= dict.fromkeys(pairwise("pqrst"), 7)
    rows += [
        (user, f"{a}{b}{n}", None)
        for (a, b), weight in edge_weights.items()
        for n in range(weight)
        for user in (a, b)
    ]
    # One visit falls on each side of the retention cutoff, and three fall on the first day of the backtest holdout.
    date_overrides = {("a", "ab0"): date(2021, 1, 14), ("p", "pq0"): date(2021, 1, 15)}
    date_overrides |= dict.fromkeys(
        [("u2", "y"), ("u3", "y"), ("u3", "five")], date(2023, 7, 1)
    )
    rows = [(*row[:2], date_overrides.get(row[:2], row[2])) for row in rows]
    return [
        *rows,
        *rows[:3],
        ("u0", "x", date(2022, 6, 1)),
        (None, "x", None),
        ("u1", None, None),
    ]


def make_rating_rows() -> list[tuple]:
    # Twelve businesses tie for the top ten neighbours of "target"; "flat" has zero covariance and "pair" only two co-raters.
    stars_by_business = {
        "target": (1, 2, 3),
        "flat": (1, 4, 1),
        "against": (3, 2, 1),
        "pair": (1, 2),
        "weak": (1, 3, 2),
    }
    stars_by_business |= {f"twin{n:02d}": (2, 3, 4) for n in range(12)}
    rows = [
        (f"r{n}", business, float(stars))
        for business, values in stars_by_business.items()
        for n, stars in enumerate(values)
    ]
    rows += [("fan", f"twin{n:02d}", n % 6 + 0.0) for n in range(12)] + [
        ("fan", "twin00", 5.0),
        ("fan", "weak", 1.0),
    ]
    rows += [
        ("few", business, 2.0 + n)
        for n, business in enumerate(["flat", "against", "pair", "weak"])
    ]
    return [
        (n, *row)
        for n, row in enumerate([*rows, ("few", "weak", math.nan), (None, "weak", 6.0)])
    ]


VISITS = make_visit_rows()
TRAINING = make_rating_rows()
REQUESTS = [
    (n, *pair, 3.0)
    for n, pair in enumerate(
        product(["fan", "few", "new"], ["target", "against", "new"])
    )
]
BUSINESS_STATES = [
    ("ab0", "TX"),
    ("ab0", "TX"),
    ("ab0", "NV"),
    ("bc0", "TX"),
    ("cd0", None),
    (None, "TX"),
    ("pq0", "tx"),
]
BUSINESS_STATES += [(f"shop{n:02d}", "OR") for n in range(23)] + [("shop00", "NV")]
REVIEWS = [
    (f"shop{n:02d}", stars)
    for n in range(22)
    for stars in [None, 4.0, math.inf, -1.0][: 1 + n % 4]
]
REVIEWS += [(None, 5.0), ("unlisted", 0.0)]
TABLES = {
    "interactions": VISITS,
    "train_ratings": TRAINING,
    "validation_ratings": REQUESTS,
    "businesses": [(*listing, None, None) for listing in BUSINESS_STATES],
    "reviews": [
        (n, "critic", *review, 0, "", None) for n, review in enumerate(REVIEWS)
    ],
}

VISIT_PAIRS = {row[:2] for row in VISITS if None not in row[:2]}
BUSINESSES_OF = brute_force.group_by_key(VISIT_PAIRS)
USERS_OF = brute_force.group_by_key(pair[::-1] for pair in VISIT_PAIRS)
ITEMSET_SUPPORT = {
    items: n
    for items, _, n in brute_force.frequent_itemsets(
        [p for p in VISIT_PAIRS if len(USERS_OF[p[1]]) > 2], 6
    )
}
RATINGS = [row[1:] for row in TRAINING if row[1] and math.isfinite(row[3])]

REFERENCE_IMPLEMENTATIONS = {}


def defines(function):
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def edges(min_shared=7, pairs=VISIT_PAIRS):
    return [
        (a, b)
        for a, b, n_shared, _ in brute_force.pairwise_jaccard(pairs)
        if n_shared >= min_shared
    ]


def build_adjacency():
    return brute_force.group_by_key([*edges(), *(edge[::-1] for edge in edges())])


def ranked(scores: dict, k: int):
    return enumerate(sorted(scores, key=lambda name: (-scores[name], name))[:k], 1)


def most_common(values, default=None):
    return next((value for _, value in ranked(Counter(values), 1)), default)


def split_into_bands(signature, rows_per_band):
    return {
        (band, *signature[band * rows_per_band : (band + 1) * rows_per_band])
        for band in range(len(signature) // rows_per_band)
    }


def count_shared_bands(rows_per_band):
    bands = {
        business: split_into_bands(signature, rows_per_band)
        for business, signature in minhash_signatures()
    }
    return {
        (a, b): len(bands[a] & bands[b])
        for a, b in combinations(sorted(bands), 2)
        if bands[a] & bands[b]
    }


def mean_stars(ratings, key_index, key):
    stars = [rating[2] for rating in ratings if rating[key_index] == key]
    return statistics.fmean(stars) if stars else None


@defines
def association_rules():
    for items, support in ITEMSET_SUPPORT.items():
        for consequent in items if len(items) > 1 else ():
            antecedent = tuple(item for item in items if item != consequent)
            if (
                confidence := Fraction(support, ITEMSET_SUPPORT[antecedent])
            ) >= Fraction(4, 5):
                lift = confidence * len(BUSINESSES_OF) / ITEMSET_SUPPORT[consequent,]
                yield antecedent, consequent, support, float(confidence), float(lift)


@defines
def closed_and_maximal_sets():
    for items, support in ITEMSET_SUPPORT.items():
        superset_supports = [
            n
            for other_items, n in ITEMSET_SUPPORT.items()
            if set(items) < set(other_items)
        ]
        if support not in superset_supports:
            yield items, len(items), support, not superset_supports


@defines
def rule_recommendations(pairs=VISIT_PAIRS):
    users_by_business = brute_force.group_by_key(pair[::-1] for pair in pairs)
    for user, visited in brute_force.group_by_key(pairs).items():
        candidates = brute_force.group_by_key(
            (b, (-support / len(users_by_business[a]), a))
            for a, b in product(visited, users_by_business.keys() - visited)
            if (support := len(users_by_business[a] & users_by_business[b]))
            >= max(6, len(users_by_business[a]) / 2)
        )
        for rank, business in ranked(
            {b: -min(rules)[0] for b, rules in candidates.items()}, 5
        ):
            yield user, rank, business, -min(candidates[business])[0], min(
                candidates[business]
            )[1]


@defines
def recommendation_backtest():
    train_pairs = VISIT_PAIRS & {
        row[:2] for row in VISITS if (row[2] or date.min) < date(2023, 7, 1)
    }
    history = brute_force.group_by_key(train_pairs)
    holdout = brute_force.group_by_key(VISIT_PAIRS - train_pairs)
    similar_pairs = [
        row
        for row in brute_force.pairwise_jaccard(pair[::-1] for pair in train_pairs)
        if row[3] >= 0.5
    ]

    def score_by_rules(user):
        return {
            business: -rank
            for user_id, rank, business, *_ in rule_recommendations(train_pairs)
            if user_id == user
        }

    def score_by_similarity(user):
        neighbours = [
            (y, score)
            for a, b, _, score in similar_pairs
            for x, y in ((a, b), (b, a))
            if x in history[user]
        ]
        return {
            business: round(sum(score for y, score in neighbours if y == business), 9)
            for business, _ in neighbours
        }

    scorers = {
        "rules": score_by_rules,
        "neighbours": score_by_similarity,
        "popular": lambda _: Counter(pair[1] for pair in train_pairs),
    }
    for name, scorer in scorers.items():
        top_k = {
            user: dict(
                ranked(
                    {b: s for b, s in scorer(user).items() if b not in history[user]}, 5
                )
            )
            for user in holdout
        }
        hits = {
            user: [rank for rank in top_k[user] if top_k[user][rank] in holdout[user]]
            for user in holdout
        }
        ideal_dcg = {
            user: sum(
                1 / math.log2(rank + 2) for rank in range(min(len(holdout[user]), 5))
            )
            for user in holdout
        }
        n_recommended = len({b for ranking in top_k.values() for b in ranking.values()})
        n_hits = sum(map(len, hits.values()))
        recall = statistics.fmean(
            len(hits[user]) / len(holdout[user]) for user in holdout
        )
        ndcg = statistics.fmean(
            sum(1 / math.log2(rank + 1) for rank in hits[user]) / ideal_dcg[user]
            for user in holdout
        )
        yield name, len(holdout), sum(
            map(bool, top_k.values())
        ), n_recommended, n_hits, n_hits / 5 / len(holdout), recall, ndcg


@defines
def refresh_edge_betweenness():
    retained_pairs = VISIT_PAIRS & {
        row[:2] for row in VISITS if (row[2] or date.max) >= date(2021, 1, 15)
    }
    old_scores, new_scores = (
        brute_force.edge_betweenness(edges(pairs=pairs))
        for pairs in (VISIT_PAIRS, retained_pairs)
    )
    component_by_vertex = brute_force.components(old_scores)
    affected_components = {
        component_by_vertex[src] for src, _ in old_scores.keys() - new_scores.keys()
    }
    for edge, score in old_scores.items():
        outcome = (
            "rescored"
            if component_by_vertex[edge[0]] in affected_components
            else "kept"
        )
        yield *edge, float(score), *(
            (float(new_scores[edge]), outcome)
            if edge in new_scores
            else (None, "deleted")
        )


@defines
def frequent_sets_by_year():
    for year, pairs in brute_force.group_by_key(
        (row[2].year, row[:2]) for row in VISITS if None not in row
    ).items():
        yield from ((year, *row) for row in brute_force.frequent_itemsets(pairs, 3))


@defines
def minhash_signatures():
    mid_multipliers = [
        n for n in range(27, 254, 2) if n not in (35, 45, 49, 55, 75, 89)
    ]
    multipliers = [1, 3, 9, 11, 13, 17, 19, *mid_multipliers, 269, 279, 289, 299]
    users = sorted(BUSINESSES_OF)
    for business, visitors in USERS_OF.items():
        yield business, [
            min((a * users.index(user) + 1) % len(users) for user in visitors)
            for a in multipliers
        ]


@defines
def band_buckets():
    buckets = brute_force.group_by_key(
        (band, name)
        for name, signature in minhash_signatures()
        for band in split_into_bands(signature, 2)
    )
    return [
        (*band, sorted(businesses))
        for band, businesses in buckets.items()
        if len(businesses) > 1
    ]


@defines
def band_candidate_pairs():
    return [(*pair, n) for pair, n in count_shared_bands(2).items()]


@defines
def banding_recall():
    similar_pairs = {
        (a, b)
        for a, b, _, score in brute_force.pairwise_jaccard(
            pair[::-1] for pair in VISIT_PAIRS
        )
        if score >= 0.5
    }
    for band_size in 2, 3, 4:
        true_positives = similar_pairs & count_shared_bands(band_size).keys()
        yield band_size, len(count_shared_bands(band_size)), len(similar_pairs), len(
            true_positives
        ), len(true_positives) / len(similar_pairs)


@defines
def top_neighbour_predictions():
    stars = {(user, business): value for user, business, value in RATINGS}
    latest_ratings = [(*pair, value) for pair, value in stars.items()]
    raters = brute_force.group_by_key(pair[::-1] for pair in stars)
    for line_no, user, business, _ in REQUESTS:
        weights = {}
        for other in (
            other for other in raters if other != business and user in raters[other]
        ):
            co_raters = sorted(raters[other] & raters.get(business, set()))
            x, y = (
                [stars[rater, name] for rater in co_raters]
                for name in (business, other)
            )
            if len(co_raters) >= 3 and len(set(x)) > 1 and len(set(y)) > 1:
                weights[other] = statistics.correlation(x, y)
        neighbours = [
            name
            for _, name in ranked(
                {name: round(w, 9) for name, w in weights.items() if round(w, 9) > 0},
                10,
            )
        ]
        fallback = (
            mean_stars(latest_ratings, 1, business)
            or mean_stars(latest_ratings, 0, user)
            or 2.5
        )
        weighted_mean = neighbours and statistics.fmean(
            [stars[user, name] for name in neighbours],
            [weights[name] for name in neighbours],
        )
        yield line_no, user, business, len(neighbours), (
            weighted_mean if neighbours else fallback
        )


@defines
def baseline_errors():
    segments = {
        (True, True): "warm",
        (False, True): "cold_user",
        (True, False): "cold_business",
    }
    errors = {}
    for _, user, business, stars in REQUESTS:
        user_mean = mean_stars(RATINGS, 0, user)
        business_mean = mean_stars(RATINGS, 1, business)
        for segment in "all", segments.get(
            (bool(user_mean), bool(business_mean)), "cold_both"
        ):
            errors.setdefault(("user_mean", segment), []).append(
                (user_mean or 2.7) - stars
            )
            errors.setdefault(("business_mean", segment), []).append(
                (business_mean or user_mean or 2.5) - stars
            )
    for key, residuals in errors.items():
        yield *key, len(residuals), math.sqrt(
            math.sumprod(residuals, residuals) / len(residuals)
        ), statistics.fmean(map(abs, residuals))


@defines
def user_adjacency():
    return [
        (user, sorted(neighbours), len(neighbours))
        for user, neighbours in build_adjacency().items()
    ]


@defines
def remove_top_edge():
    [(_, src, dst, *_)] = brute_force.removals(edges(), 1)
    return set(edges()) - {(src, dst)}


@defines
def label_propagation_communities():
    labels = {user: user for user in build_adjacency()}
    for _ in range(10):
        labels = {
            user: most_common(labels[other] for other in {user, *neighbours})
            for user, neighbours in build_adjacency().items()
        }
    return [
        (user, label, list(labels.values()).count(label))
        for user, label in labels.items()
    ]


@defines
def home_state_modularity():
    valid_listings = {listing for listing in BUSINESS_STATES if None not in listing}
    home_states = {
        user: most_common(
            (s for b, s in valid_listings if b in BUSINESSES_OF[user]), ""
        )
        for user in build_adjacency()
    }
    for state, users in brute_force.group_by_key(
        (state, user) for user, state in home_states.items()
    ).items():
        endpoint_counts = [len(users.intersection(edge)) for edge in edges()]
        yield state, len(users), endpoint_counts.count(2), sum(endpoint_counts), float(
            brute_force.modularity(edges(), home_states)
        )


@defines
def graph_threshold_sweep():
    for min_shared in range(5, 11):
        sizes = Counter(brute_force.components(edges(min_shared)).values())
        yield min_shared, sizes.total(), len(edges(min_shared)), len(sizes), max(
            sizes.values(), default=0
        )


@defines
def component_favourites():
    for component, users in brute_force.group_by_key(
        pair[::-1] for pair in brute_force.components(edges()).items()
    ).items():
        counts = Counter(business for user in users for business in BUSINESSES_OF[user])
        yield from (
            (component, rank, business, counts[business], counts[business] / len(users))
            for rank, business in ranked(counts, 5)
        )


@defines
def input_quality_audit():
    for table in "reviews", "interactions", "train_ratings", "validation_ratings":
        has_stars = table != "interactions"
        pairs, listed_ids = [
            row[1:3] if has_stars else row[:2] for row in TABLES[table]
        ], {None, *dict(BUSINESS_STATES)}
        non_null_pairs = [pair for pair in pairs if None not in pair]
        n_unlisted = sum(business not in listed_ids for _, business in pairs)
        n_bad_stars = (
            sum(row[3] is None or not 0 <= row[3] <= 5 for row in TABLES[table])
            if has_stars
            else None
        )
        yield table, len(pairs), len(pairs) - len(non_null_pairs), len(
            non_null_pairs
        ) - len(set(non_null_pairs)), n_unlisted, n_bad_stars


@defines
def top_businesses_per_state():
    counts = Counter(business for business, _ in REVIEWS)
    for state, businesses in brute_force.group_by_key(
        listing[::-1] for listing in BUSINESS_STATES if None not in listing
    ).items():
        for rank, name in ranked(
            {name: counts[name] for name in businesses if counts[name]}, 20
        ):
            finite_stars = [
                stars
                for business, stars in REVIEWS
                if business == name and stars not in (None, math.inf)
            ]
            yield state, rank, name, counts[name], (
                statistics.fmean(finite_stars) if finite_stars else None
            )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries in a thread pool and yield futures for their rows, keyed by query name."""
    data_dir = tmp_path_factory.mktemp("boundaries")
    for name, rows in TABLES.items():
        create_df(spark, SCHEMAS[name], rows).write.parquet(
            str(data_dir / f"{name}.parquet")
        )

    def run_query(name):
        return all_queries()[name](spark, str(data_dir)).collect()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in REFERENCE_IMPLEMENTATIONS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_reference_implementation(results, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name]())
    assert expected
    assert_rows_equal(results[name].result(), expected)


def test_input_tables_cover_boundary_conditions():
    assert (("x",), "y", 8, 0.8) in [rule[:4] for rule in association_rules()]
    assert {("u15", 3, "x", 0.5, "w"), ("u10", 1, "x", 8 / 9, "y")} <= set(
        rule_recommendations()
    )
    assert (0, "fan", "target", 10, pytest.approx(2.6)) in list(
        top_neighbour_predictions()
    )
    assert ("NV", 1) in [row[:2] for row in home_state_modularity()]
    assert (10, 0, 0, 0, 0) in graph_threshold_sweep()
    assert sum(state == "OR" for state, *_ in top_businesses_per_state()) == 20
