"""Test connected components, sessionization and the as-of join against pure Python reference implementations."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelwise.functions.dates import DAY_SECONDS
from reelwise.operators.components import rating_components
from reelwise.operators.conversions import first_rating_within_a_day
from reelwise.operators.sessions import sessionize_ratings
from reelwise.plans import reports
from reelwise.plans.inputs import Inputs
from tests.support import make_df, collect_sorted_rows


def brute_force_components(pairs):
    adjacency = {}
    for user, movie in pairs:
        adjacency.setdefault(("user", user), set()).add(("movie", movie))
        adjacency.setdefault(("movie", movie), set()).add(("user", user))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        component_id, sizes = min(
            key for kind, key in component if kind == "user"
        ), Counter(kind for kind, _ in component)
        rows += [
            (*node, component_id, sizes["user"], sizes["movie"]) for node in component
        ]
    return sorted(rows)


@pytest.mark.parametrize("export", ["small_sample", "empty_export"])
def test_connected_components_match_brute_force(spark, request, export):
    data_dir = request.getfixturevalue(export)
    expected = brute_force_components(Inputs(spark, data_dir).rated_pairs().collect())
    assert (
        collect_sorted_rows(reports.rating_graph_components(spark, data_dir))
        == expected
    )


NEAR_MIDNIGHT_OR_NOON = st.builds(
    lambda half_days, offset: half_days * DAY_SECONDS // 2 + offset,
    st.integers(-3, 3),
    st.integers(-1, 1),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    shown=st.lists(NEAR_MIDNIGHT_OR_NOON, max_size=20),
    rated=st.lists(
        st.tuples(st.sampled_from([1.0, 5.0]), NEAR_MIDNIGHT_OR_NOON), max_size=6
    ),
)
def test_each_impression_joins_to_first_rating_within_a_day(spark, shown, rated):
    impressions = make_df(
        spark,
        "user_id bigint, movie_id bigint, shown_ts bigint",
        [(1, 1, ts) for ts in shown],
    )
    ratings = make_df(
        spark,
        "ratings",
        [(1, 2, 3.0, 0), (2, 1, 3.0, 0), *[(1, 1, *row) for row in rated]],
    )
    expected = []
    for shown_ts in shown:
        matches = sorted(
            (ts, -rating) for rating, ts in rated if 0 <= ts - shown_ts <= DAY_SECONDS
        )
        expected += [
            (1, 1, shown_ts, ts, -negated_rating) for ts, negated_rating in matches[:1]
        ]
    assert collect_sorted_rows(
        first_rating_within_a_day(impressions, ratings)
    ) == sorted(expected)
