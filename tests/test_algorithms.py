"""Test the distributed algorithms against brute-force reference implementations."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from edgetally.operators import cooccurrence, posts, rules, scanners
from edgetally.operators.components import connected_components
from edgetally.operators.intervals import aggregate_covering_intervals
from edgetally.operators.near_matches import find_near_matches, find_nearest_matches
from edgetally.operators.reports import classify
from edgetally.plans import scanners as scanner_plans
from edgetally.plans import trends as trend_plans
from edgetally.schemas import PATH_RULES_SCHEMA
from tests.comparing import query_expected, get_sample_folder
from tests.odd_tables import PATHS, generate_edge_case_rows
from tests.rows import make_classified_df, fact, facts, make_df, sort_rows, values


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components = {}
    for item, other in edges:
        if item != other:
            merged = components.get(item, {item}) | components.get(other, {other})
            components.update(dict.fromkeys(merged, merged))
    return sorted((item, min(members)) for item, members in components.items())


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for index, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[index + 1] + 1,
                    prev_costs[index] + (left_char != right_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("links_per_task", [8, 50, 10_000])
def test_connected_components_of_chains_stars_and_self_loops(links_per_task):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled),
        *((300, leaf) for leaf in range(200, 230)),
        (7, 6),
        (500, 500),
    ]
    actual = connected_components(make_df("item int, other int", edges), links_per_task)
    assert values(actual) == reference_connected_components(edges)


@pytest.mark.parametrize(("seed", "crowd_size"), [(0, 1000), (1, 12), (2, 2)])
def test_clusters_are_exact_for_any_skew_threshold(seed, crowd_size):
    rng = random.Random(seed)
    word_lists = [rng.sample(range(120), rng.choice([3, 5, 12, 30])) for _ in range(14)]
    baskets = {}
    for item in range(160):
        keep_probability, noise_count = rng.choice(
            [(1, 0), (0.8, 1), (0.5, 3), (0.3, 6)]
        )
        sampled_baskets = {
            basket
            for basket in rng.choice(word_lists)
            if rng.random() < keep_probability
        }
        baskets[item] = (
            sampled_baskets
            | set(rng.sample(range(120), noise_count))
            | ({999} if item % 2 else set())
        )
    overlaps = {
        pair: len(baskets[pair[0]] & baskets[pair[1]])
        for pair in combinations(baskets, 2)
    }
    edges = [
        (a, b)
        for (a, b), count in overlaps.items()
        if count >= 3 and 4 * count >= len(baskets[a] | baskets[b])
    ]

    memberships = make_df(
        "item int, basket int",
        [(item, basket) for item in baskets for basket in baskets[item]],
    )
    actual = values(
        cooccurrence.cluster_by_cooccurrence(
            memberships, scanners.CAMPAIGN_THRESHOLD, crowd_size
        )
    )
    assert actual == reference_connected_components(edges)
    assert len({component for _, component in actual}) > 5


def test_clusters_large_word_list_without_enumerating_pairs(spark):
    """40,000 items, each in 4 shared baskets and a distinct subset of 16 more, would produce 800 million pairs."""
    memberships = (
        spark.range(40_000)
        .select(
            col("id").alias("item"), explode(sequence(lit(0), lit(19))).alias("basket")
        )
        .filter("basket >= 16 OR getbit(item, basket) = 1")
    )
    clusters = cooccurrence.cluster_by_cooccurrence(
        memberships, scanners.CAMPAIGN_THRESHOLD
    )
    assert values(clusters.groupBy("component").count()) == [(0, 40_000)]


def test_clusters_long_tail_in_large_baskets_without_enumerating_pairs():
    """60,000 items, each in 4 of 200 baskets, would produce 144 million pairs. An edge requires 3 shared baskets."""
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(200), 4)) for _ in range(60_000)]
    first_item_by_triple = {}
    edges = [
        (n, first_item_by_triple.setdefault(triple, n))
        for n, item_baskets in enumerate(baskets)
        for triple in combinations(item_baskets, 3)
    ]
    memberships = make_df(
        "item int, basket int",
        [
            (n, basket)
            for n, item_baskets in enumerate(baskets)
            for basket in item_baskets
        ],
    )
    assert values(
        cooccurrence.cluster_by_cooccurrence(memberships, scanners.CAMPAIGN_THRESHOLD)
    ) == reference_connected_components(edges)


def test_clustering_prunes_most_candidate_pairs_for_word_list_samples(monkeypatch):
    """3,000 items, each in about 20 of 400 baskets, produce roughly 4.5 million co-occurrences."""
    rng = np.random.default_rng(0)
    original_meet = cooccurrence._meet
    candidate_dfs = []
    is_member = rng.random((3000, 400)) < 0.05
    overlaps = is_member.astype(np.float32) @ is_member.T
    sizes = is_member.sum(axis=1)
    adjacency = np.triu(
        (overlaps >= 3) & (4 * overlaps >= sizes[:, None] + sizes - overlaps), 1
    )

    def record_candidates(*args):
        candidate_dfs.append(original_meet(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(cooccurrence, "_meet", record_candidates)
    memberships = make_df("item int, basket int", np.argwhere(is_member).tolist())
    actual = values(
        cooccurrence.cluster_by_cooccurrence(
            memberships, scanners.CAMPAIGN_THRESHOLD, crowd_size=64
        )
    )
    assert (
        actual == reference_connected_components(np.argwhere(adjacency).tolist()) != []
    )
    assert sum(df.count() for df in candidate_dfs) < np.triu(overlaps, 1).sum() / 4


@pytest.mark.parametrize(("max_distance", "crowd_size"), [(2, 1000), (2, 3), (1, 0)])
def test_near_matches_are_exact_for_any_skew_threshold(max_distance, crowd_size):
    rng = random.Random(crowd_size)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "🚀"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "",
        "ab",
        "aaaaaaa",
        "/blog/a🚀b/",
        "/blog/series/part-1/" + "ab" * 12,
    ]
    queries, targets = (
        {(rng.randrange(2), add_typos(rng.choice(base_texts))) for _ in range(160)}
        for _ in range(2)
    )
    expected = [
        (scope, query, target, distance)
        for scope, query in queries
        for target_scope, target in targets
        if scope == target_scope
        and (distance := edit_distance(query, target)) <= max_distance
    ]
    input_dfs = [make_df("scope int, text string", rows) for rows in (queries, targets)]
    assert values(find_near_matches(*input_dfs, max_distance, crowd_size)) == sort_rows(
        expected
    )


def test_redirect_targets_are_ranked_by_edit_distance_then_reads():
    classified_df = make_classified_df(
        fact("/blog/cat", 7, status=404),
        fact("/blog/cart", 1),
        fact("/blog/cats", 2),
        fact("/blog/cut", 2, status=304),
        fact("/blog/cut", 50, status=404),
        fact("/blog/coats", 99),
        fact("/blog/cat", 3, zone=2, status=404),
    )
    assert values(posts.suggest_redirects(classified_df)) == [
        (1, "/blog/cat", "/blog/cats", 1, 7)
    ]


def test_nearest_matches_of_numbered_posts_have_minimum_distance():
    targets = [(0, f"/blog/post-{number}/") for number in range(100, 300, 2)]
    queries = [
        (0, f"/blog/post-{number}/") for number in (*range(101, 300, 2), 555, 99999)
    ]
    distances = {
        (query, target): edit_distance(query, target)
        for _, query in queries
        for _, target in targets
    }
    min_distances = {
        query: min(distances[query, target] for _, target in targets)
        for _, query in queries
    }
    expected = [
        (0, *pair, distance)
        for pair, distance in distances.items()
        if distance == min_distances[pair[0]] <= 2
    ]
    input_dfs = [make_df("scope int, text string", rows) for rows in (queries, targets)]
    assert {row[3] for row in expected} == {1, 2}
    assert values(find_nearest_matches(*input_dfs, 2)) == sort_rows(expected)


def test_redirects_on_sample_data(spark):
    folder = get_sample_folder("sf0.001")
    sums = "sum(est_requests) FILTER (status IN (200, 304)), sum(est_requests) FILTER (status = 404)"
    paths = query_expected(
        folder,
        "classify",
        f"SELECT zone_id, path, {sums} FROM given WHERE category = 'blog' GROUP BY ALL",
    )
    expected = []
    for zone, path, reads, not_found in paths:
        if reads is None and not_found is not None:
            candidates = [
                row
                for row in paths
                if row[0] == zone
                and row[2] is not None
                and abs(len(row[1]) - len(path)) < 3
            ]
            best = min(
                ((edit_distance(path, row[1]), -row[2], row[1]) for row in candidates),
                default=None,
            )
            if best and best[0] <= 2:
                expected.append((zone, path, best[2], best[0], not_found))
    assert expected and values(
        trend_plans.redirect_suggestions(spark, folder)
    ) == sort_rows(expected)


def test_aggregate_covering_intervals():
    rng = random.Random(0)
    positions = [-(2**60), *range(-9, 25), 2**40, 2**60]
    points = {(rng.randrange(3), rng.choice(positions)) for _ in range(50)} | {
        (3, 5),
        (9, 0),
    }
    bounds = [None, *positions]
    intervals = [
        (rng.randrange(5), rng.choice(bounds), rng.choice(bounds), n, n)
        for n in range(200)
    ]
    expected = []
    for key, position in points:
        covering_values = [
            value
            for interval_key, start, end, value, _ in intervals
            if interval_key == key
            and (start is None or start <= position)
            and (end is None or position < end)
        ]
        expected.append(
            (
                key,
                position,
                sum(covering_values) if covering_values else None,
                min(covering_values, default=None),
            )
        )
    actual = aggregate_covering_intervals(
        make_df("key int, place bigint", points),
        make_df("key int, start bigint, end bigint, total int, least int", intervals),
        "key",
        "place",
        {"total": F.sum, "least": F.min},
    )
    assert values(actual) == sort_rows(expected)


def reference_heavy_prefixes(
    requests: dict[str, int], min_share: Fraction
) -> list[tuple]:
    paths_by_prefix = defaultdict(set)
    for path in requests:
        for end in (index + 1 for index, char in enumerate(path) if char == "/"):
            paths_by_prefix[path[:end]].add(path)
    threshold = min_share * sum(requests.values())
    assigned_paths = set()
    heavy_prefixes = []
    for prefix in sorted(paths_by_prefix, key=len, reverse=True):
        unassigned_paths = paths_by_prefix[prefix] - assigned_paths
        weight = sum(map(requests.get, unassigned_paths))
        if weight > 0 and weight >= threshold:
            assigned_paths |= unassigned_paths
            heavy_prefixes.append(
                (
                    prefix,
                    prefix.count("/"),
                    len(unassigned_paths),
                    weight,
                    sum(map(requests.get, paths_by_prefix[prefix])),
                )
            )
    return sort_rows(heavy_prefixes)


def test_heavy_prefixes_of_edge_case_paths():
    rng = random.Random(0)
    paths = {"".join(rng.choices("//a🚀", k=rng.randrange(2, 9))) for _ in range(500)}
    requests = {path: rng.choice([0, 1, 1, 9]) for path in sorted(paths)} | {
        "/deep" * 300: 100
    }
    actual = scanners.find_heavy_spam_prefixes(
        make_classified_df(*(fact(*item) for item in requests.items())), Fraction(1, 50)
    )
    assert values(actual) == reference_heavy_prefixes(requests, Fraction(1, 50))


def test_heavy_prefixes_of_deep_linear_and_branching_paths():
    linear_paths = {f"/{number}" + "/a" * 3999: 50 for number in range(20)}
    branching_paths = {
        "/comb" + "/b" * depth + "/tooth": 1 + depth % 3 for depth in range(0, 300, 5)
    }
    requests = (
        linear_paths
        | branching_paths
        | {"/0" + "/a" * 2000 + "/fork/": 30, "/1" + "/a" * 7 + "/": 30}
    )
    classified_df = make_classified_df(*(fact(*item) for item in requests.items()))
    assert values(
        scanners.find_heavy_spam_prefixes(classified_df, Fraction(1, 50))
    ) == reference_heavy_prefixes(requests, Fraction(1, 50))
    prefix_dfs = scanners._iter_heavy_prefixes(
        make_df("path string, requests bigint", linear_paths.items()), 1
    )
    assert [df.count() for df in prefix_dfs] == [1 + 7 * 20, 20]


def test_heavy_prefixes_on_sample_data(spark):
    folder = get_sample_folder("sf0.01")
    requests = query_expected(
        folder,
        "classify",
        "SELECT path, sum(est_requests) FROM given WHERE category = 'spam' GROUP BY 1",
    )
    actual = scanner_plans.heavy_spam_prefixes(spark, folder)
    assert values(actual) == reference_heavy_prefixes(dict(requests), Fraction(1, 200))


@pytest.mark.parametrize(
    "count", [24, rules.MAX_LISTED_RULES, rules.MAX_LISTED_RULES + 1]
)
def test_compiled_and_joined_rules_match_reference(count):
    rng = random.Random(count)
    matchers = {
        "exact": str.__eq__,
        "prefix": str.startswith,
        "suffix": str.endswith,
        "contains": str.__contains__,
    }

    def generate_pattern() -> str:
        return rng.choice(PATHS)[rng.randrange(3) :][: rng.randrange(12)]

    rule_rows = [
        (
            rule_id,
            rng.choice("ab"),
            rng.randrange(-2, 3),
            rng.choice([*matchers, "regex"]),
            generate_pattern(),
            f"c{rule_id % 5}",
        )
        for rule_id in range(1, count)
    ]
    rule_rows.append((0, "never", 0, "regex", "", "c0"))
    expected = []
    for path, rule_set in product(PATHS, ["a", "b", "never"]):
        matching_rules = sorted(
            (priority, rule_id, category)
            for rule_id, name, priority, kind, pattern, category in rule_rows
            if name == rule_set and kind in matchers and matchers[kind](path, pattern)
        )
        expected.append(
            (
                path,
                rule_set,
                matching_rules[0][2] if matching_rules else "spam",
                [rule[1] for rule in matching_rules],
            )
        )
    actual = rules.apply_rule_sets(
        make_df("path string", zip(PATHS)), make_df(PATH_RULES_SCHEMA, rule_rows)
    )
    assert values(actual) == sort_rows(expected)


@pytest.mark.parametrize("most_listed", [rules.MAX_LISTED_RULES, 1])
def test_category_totals_match_preview_for_any_rule_set_size(most_listed, monkeypatch):
    monkeypatch.setattr(rules, "MAX_LISTED_RULES", most_listed)
    edge_case_rows = generate_edge_case_rows()
    rules_df = make_df(PATH_RULES_SCHEMA, edge_case_rows["path_rules"])
    archive_df = facts(*edge_case_rows["requests_hourly"])
    preview_df = rules.reclassify_history(archive_df, rules_df).filter("rule_set = 'a'")
    totals_df = (
        classify(archive_df, rules.get_rule_set(rules_df, "a"))
        .groupBy("zone_id", "category")
        .sum("est_requests")
    )
    assert values(totals_df) == values(preview_df, "zone_id", "category", "requests")
    with pytest.raises(ValueError, match="rule set"):
        rules.get_rule_set(rules_df, "unknown")
