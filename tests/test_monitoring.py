"""Test monitoring and recommendation list operators with hand-computed cases on both sides of each threshold."""

from datetime import date, datetime

import pytest

from reelwise.models.baselines import predict_global_mean
from reelwise.operators import list_quality, monitoring, splits
from reelwise.schemas import list_schema
from tests.support import make_df, collect_sorted_rows

PAIRS_SCHEMA = "user_id bigint, movie_id bigint"


def make_wide_lists(spark, **movies_by_user):
    """Build top-3 recommendation lists in wide format; `u7=[1, 2]` gives user 7 two movies, padded with a null."""
    padded = {
        int(user[1:]): [*movies, None, None, None][:3]
        for user, movies in movies_by_user.items()
    }
    rows = [
        (user, *(value for movie in movies for value in (movie, 1.0)))
        for user, movies in padded.items()
    ]
    return make_df(spark, list_schema(3), rows)


def test_each_rule_flags_suspicious_raters(spark):
    def make_user_ratings(user, movies, rating_values):
        return [
            (user, movie, rating_values[movie % len(rating_values)], ts)
            for ts, movie in enumerate(movies)
        ]

    ratings = [
        *make_user_ratings(
            1, [*range(10)] * 2, [3.0, 4.0]
        ),  # exactly two ratings per movie
        *make_user_ratings(2, [*range(10)] * 2 + [0], [3.0, 4.0]),
        *make_user_ratings(
            3, range(100, 119), [5.0]
        ),  # one below the minimum rating count
        *make_user_ratings(4, range(100, 120), [5.0]),
        *make_user_ratings(
            5, range(200, 220), [1.0, 2.0]
        ),  # deviates by exactly 1.5 from the mean of users 5 and 6
        *make_user_ratings(6, range(200, 220), [4.0, 5.0]),
        *make_user_ratings(
            7, range(300, 320), [1.0, 2.0]
        ),  # deviates by 2 from the mean of users 7-9; the others by 1
        *make_user_ratings(8, range(300, 320), [4.0, 5.0]),
        *make_user_ratings(9, range(300, 320), [4.0, 5.0]),
    ]
    assert collect_sorted_rows(
        monitoring.detect_suspicious_raters(make_df(spark, "ratings", ratings))
    ) == [
        (2, 21, 10, 0.0, "rates_over_and_over"),
        (4, 20, 20, 0.0, "always_the_same_stars"),
        (7, 20, 20, 2.0, "far_from_everyone"),
    ]


def test_burst_must_meet_count_and_z_score_thresholds(spark):
    # Of 144 ratings, movie 1 has 16 and hour 0 has 9, so the expected count is 1 and observing 9 gives a z-score of 8.
    # Movie 2 has 7 vs. 49 / 144 expected: z-score 11, but below the minimum count. Movie 3 has 8 vs. 4 / 9 expected.
    counts = {(1, 0): 9, (1, 9): 7, (2, 1): 7, (3, 2): 8, (4, 9): 113}
    rows = [
        (user, movie, 4.0, 3_600 * hour + 3_599)
        for (movie, hour), n in counts.items()
        for user in range(n)
    ]

    def get_burst_scores(**thresholds):
        bursts = monitoring.detect_rating_bursts(
            make_df(spark, "ratings", rows), **thresholds
        )
        return {
            (row.movie_id, row.epoch_hour): row.surprise for row in bursts.collect()
        }

    assert get_burst_scores() == pytest.approx({(1, 0): 8, (3, 2): 34 / 3})
    assert list(get_burst_scores(deviations=8.001)) == [(3, 2)] and (
        1,
        0,
    ) in get_burst_scores(deviations=7.999)


def test_delivery_quality_counts_each_event_category(spark):
    second_day = datetime(1970, 1, 2)
    third_day = datetime(1970, 1, 3)
    day_seconds = 86_400
    events = [
        (second_day, 1, 1, 4.0, 0),  # new, and exactly a day old
        (second_day, 1, 2, 4.0, -1),  # already in the ratings table, and late
        (second_day, 1, None, 4.0, day_seconds),
        (third_day, 1, 1, 4.0, 0),  # redelivered, now late
        (third_day, 1, 3, 4.0, 2 * day_seconds + 1),
    ]
    feed = make_df(
        spark, "rating_feed", [(event_id, *row) for event_id, row in enumerate(events)]
    )
    daily_metrics = monitoring.delivery_quality(
        feed, make_df(spark, "ratings", [(1, 2, 4.0, -1)])
    )
    daily_metrics = daily_metrics.select(
        "received_on",
        "incomplete",
        "repeats",
        "new_ratings",
        "over_a_day_late",
        "from_the_future",
    )
    assert collect_sorted_rows(daily_metrics) == [
        (date(1970, 1, 2), 1, 1, 1, 1, 0),
        (date(1970, 1, 3), 0, 1, 1, 1, 1),
    ]


def test_repair_replaces_seen_unknown_and_duplicate_movies_with_popular_ones(spark):
    seen = make_df(
        spark, PAIRS_SCHEMA, [(1, 10), (8, 10), (9, 10), (8, 20), (9, 20), (9, 30)]
    )
    catalog = make_df(spark, "movie_id bigint", zip([10, 20, 30, 40]))
    repaired = list_quality.repair_lists(
        make_wide_lists(spark, u1=[10, 99, 40], u2=[20, 20, 40]), seen, catalog
    )
    assert [row[2:] for row in collect_sorted_rows(repaired)] == [
        *[(40, "published"), (20, "popular"), (30, "popular")],
        *[(20, "published"), (40, "published"), (10, "popular")],
    ]


def test_novelty_is_self_information_of_movie_popularity(spark):
    seen = make_df(
        spark, PAIRS_SCHEMA, [(1, 10), (2, 10), (3, 10), (4, 10), (4, 20), (4, 20)]
    )
    novelty_by_rank = list_quality.novelty(
        make_wide_lists(spark, u7=[10, 99], u8=[20]), seen
    )
    assert collect_sorted_rows(novelty_by_rank) == [
        (1, 2, 0, 2.5, 1.0),
        (2, 1, 1, 0.0, None),
    ]


def test_churn_groups_users_by_list_changes(spark):
    old = make_wide_lists(spark, u1=[1, 2], u2=[1, 2], u3=[5])
    new = make_wide_lists(spark, u1=[1, 3], u2=[2, 3], u4=[5, 5])
    assert collect_sorted_rows(list_quality.release_churn(old, new)) == [
        (0, 1, 0, 1, 0),
        (1, 0, 0, 1, 0),
        (2, 2, 1, 2, 1),
    ]


def test_last_new_movie_is_held_out_and_predicted_from_training_mean(spark):
    rows = [
        (1, 10, 1.0, 1),
        (1, 10, 2.0, 9),
        (1, 20, 5.0, 2),
        (1, 20, 5.0, 3),
        (2, 10, 3.0, 5),
    ]
    training, test = splits.get_train_test(
        splits.split_last_movie(make_df(spark, "ratings", rows))
    )
    predictions = predict_global_mean(training, test).select(
        "movie_id", "ts", "prediction"
    )
    assert collect_sorted_rows(predictions) == [(20, 2, 2.0), (20, 3, 2.0)]
