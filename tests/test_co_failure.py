import random
from collections import defaultdict
from itertools import combinations

import pytest

from emberline.functions.times import EPOCH
from emberline.operators.co_failure import co_failing_groups
from emberline.operators.components import connected_components
from tests.builders import make_df, hour
from tests.comparing import assert_same_rows

EDGES = {"scope": "bigint", "a": "bigint", "b": "bigint"}


def make_breach_rows(breach_hours: dict) -> list[dict]:
    return [
        hour(offset, name, application_id=application_id, eb_breached=True)
        for (application_id, name), hour_offsets in breach_hours.items()
        for offset in hour_offsets
    ]


def find_reachable_nodes(neighbours: dict, start) -> frozenset:
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return frozenset(visited)


def brute_force_groups(breach_hours: dict, min_shared=3, min_share=0.25) -> list[tuple]:
    neighbours = defaultdict(set)
    for left, right in combinations(breach_hours, 2):
        intersection = breach_hours[left] & breach_hours[right]
        union = breach_hours[left] | breach_hours[right]
        if left[0] == right[0] and len(intersection) >= max(
            min_shared, min_share * len(union)
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    groups = {member: find_reachable_nodes(neighbours, member) for member in neighbours}
    return [
        (*m, min(group)[1], len(group), len(neighbours[m]))
        for m, group in groups.items()
    ]


def test_thresholds_transitive_links_and_ignored_rows(spark):
    breach_hours = {
        (1, "a"): {0, 1, 2},
        (1, "exactly a quarter"): set(range(12)),
        (1, "chained"): {9, 10, 11},
        (1, "only two shared"): {0, 1},
        (2, "a"): {0, 1, 2},
        (2, "under a quarter"): set(range(13)),
        (0, "a"): {0, 1, 2},
        (0, "b"): {0, 1, 2},
    }
    epoch_rows = [
        hour(0, name, timestamp=EPOCH, eb_breached=True)
        for name in ("a", "only two shared")
    ]
    assert_same_rows(
        co_failing_groups(
            make_df(spark, make_breach_rows(breach_hours) * 2 + epoch_rows)
        ).collect(),
        [
            (1, "a", "a", 3, 1),
            (1, "exactly a quarter", "a", 3, 2),
            (1, "chained", "a", 3, 1),
        ],
    )


def test_series_with_identical_breach_hours_are_fully_connected(spark):
    breach_hours = {(1, name): {0, 1, 2} for name in "bac"}
    result = co_failing_groups(make_df(spark, make_breach_rows(breach_hours)))
    assert_same_rows(result.collect(), [(1, name, "a", 3, 2) for name in "abc"])


@pytest.mark.parametrize(
    ("seed", "span", "min_shared", "min_share", "tile_size"),
    [
        (1, 60, 3, 0.25, 1000),
        (2, 40, 3, 0.25, 4),
        (3, 3000, 3, 0.25, 7),
        (4, 25, 1, 0.5, 5),
    ],
)
def test_groups_match_brute_force(spark, seed, span, min_shared, min_share, tile_size):
    rng = random.Random(seed)
    outages = [rng.sample(range(span), rng.randint(3, 14)) for _ in range(6)]
    breach_hours = {(1, f"same outage {n}"): set(outages[0]) for n in range(30)}
    breach_hours |= {(1, f"own outage {n}"): {-1, -2, -3, -4 - n} for n in range(3)}
    for n in range(150):
        affected_hours = {
            offset for offset in rng.choice(outages) if rng.random() < 0.5
        }
        breach_hours[rng.choice([1, 1, 1, 2]), f"s{n}"] = affected_hours | set(
            rng.sample(range(span), n % 9)
        )
    expected = brute_force_groups(breach_hours, min_shared, min_share)
    assert len({row[2] for row in expected}) > 2

    result = co_failing_groups(
        make_df(spark, make_breach_rows(breach_hours)), min_shared, min_share, tile_size
    )
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("max_chunk_edges", [16, 1_000_000])
def test_connected_components_on_chains_and_stars_across_chunks(spark, max_chunk_edges):
    chain = random.Random(5).sample(range(-(2**40), 2**40), 300)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((1, n) for n in range(2, 100)),
        (500, 501),
        (7, 7),
    ]
    neighbours = defaultdict(set)
    for left, right in pairs:
        neighbours[left].add(right)
        neighbours[right].add(left)

    edges = make_df(
        spark, [{"scope": 1, "a": left, "b": right} for left, right in pairs], EDGES
    )
    labels = connected_components(edges, max_chunk_edges).collect()

    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert len(labels) == len(neighbours)
    assert set(map(frozenset, members.values())) == {
        find_reachable_nodes(neighbours, n) for n in neighbours
    }
    assert all(component in nodes for component, nodes in members.items())
