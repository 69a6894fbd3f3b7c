"""A small export of edge cases for the tests. All rows, including the malformed text, are synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

from reelwise.functions.dates import DAY_SECONDS, MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS

GUEST_USER_ID = 77
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USER_IDS = [GUEST_USER_ID, *range(1, 15), 8_000_000_001, LARGEST, -3]
MOVIE_IDS = [*range(1, 21), 6_000_000_001, LARGEST, LARGEST - 1]

# 2024-03-10 00:00 UTC. On this day, the tests' time zone has a DST gap from 02:00 to 03:00 local time.
FEED_START = 1_710_028_800

_random = random.Random(7)


def utc_datetime(seconds: int, microseconds: int = 0) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds, microseconds=microseconds)


def _random_rating() -> float:
    return _random.choice([1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0])


def _make_ratings() -> list[tuple]:
    rows = [
        (
            GUEST_USER_ID,
            _random.choice(MOVIE_IDS[:4]),
            _random_rating(),
            1_672_000_000 + 900 * _random.randrange(4_000),
        )
        for _ in range(700)
    ]
    rows += [(GUEST_USER_ID, movie, 4.0, 1_600_000_000) for movie in MOVIE_IDS[:-2]]
    for user in USER_IDS[1:]:
        for movie in _random.sample(MOVIE_IDS, _random.randint(1, 9)):
            rows.append(
                (
                    user,
                    movie,
                    _random_rating(),
                    1_669_000_000 + _random.randrange(9_000_000),
                )
            )
    # Two heavy users with mean ratings of exactly 4 and exactly 1.005.
    rows += [
        (15, 5, rating, 1_650_000_000 + i) for i, rating in enumerate([3.0, 5.0] * 50)
    ]
    rows += [
        (16, 30, rating, 1_650_000_000 + i)
        for i, rating in enumerate([2.0] + [1.0] * 199)
    ]
    # Inactivity gaps of exactly 30 minutes, and of 30 minutes plus one second.
    rows += [(17, 31, 3.0, ts) for ts in (-1_800, 0, 1_800, 3_601, 3_601)] + [
        (17, 32, 2.0, 3_601),
        (18, 32, 5.0, 5),
    ]
    boundary_timestamps = (
        SMALLEST,
        MIN_EPOCH_SECONDS - 1,
        MIN_EPOCH_SECONDS,
        -1,
        MAX_EPOCH_SECONDS,
        MAX_EPOCH_SECONDS + 1,
        LARGEST,
    )
    rows += [(2, 6, 4.0, ts) for ts in boundary_timestamps]
    rows += [
        (19, 19, 0.0, SMALLEST),
        (19, 33, -1.0, LARGEST),
        (3, 7, 10.0, 0),
        (3, 7, 0.5, 0),
    ]
    rows += [
        (None, 1, 4.0, 1),
        (1, None, 4.0, 1),
        (1, 8, None, 1),
        (1, 9, nan, 1),
        (1, 10, 5.0, None),
        (None,) * 4,
    ] * 2
    return rows + rows[:25]


def _make_feed() -> list[tuple]:
    rows = []
    for _ in range(260):
        ts = FEED_START + 3_600 * _random.randrange(24 * 9)
        user = _random.choice([GUEST_USER_ID] * 8 + USER_IDS + [40, 41])
        delay = _random.choice([5, 5, 5, -7_200, DAY_SECONDS, 3 * DAY_SECONDS])
        rows.append(
            (
                utc_datetime(ts + delay),
                user,
                _random.choice([*MOVIE_IDS[:14], 50]),
                _random_rating(),
                ts,
            )
        )
    rows += [
        (received_at + timedelta(hours=20), *fields)
        for received_at, *fields in rows[:40]
    ]
    dst_gap_ts = FEED_START + 9_000
    rows += [
        (utc_datetime(dst_gap_ts, microseconds), 4, 2, 4.0, dst_gap_ts - DAY_SECONDS)
        for microseconds in (0, 1)
    ]
    rows += [
        (utc_datetime(dst_gap_ts), 1, 1, rating, dst_gap_ts + offset)
        for rating in (2.0, 5.0)
        for offset in (-1, DAY_SECONDS)
    ]
    boundary_timestamps = (
        SMALLEST,
        MIN_EPOCH_SECONDS + 9 * DAY_SECONDS,
        -1,
        MAX_EPOCH_SECONDS,
        LARGEST,
    )
    rows += [(utc_datetime(dst_gap_ts), 5, 3, 4.0, ts) for ts in boundary_timestamps]
    # A burst of one-star ratings for a single movie.
    rows += [
        (utc_datetime(dst_gap_ts), user, 18, 1.0, FEED_START - 60)
        for user in USER_IDS[:10]
    ]
    rows += [
        (utc_datetime(dst_gap_ts), GUEST_USER_ID, movie, rating, 1_600_000_000)
        for movie, rating in ((15, 4.0), (16, 5.0), (17, 1.0))
    ]
    rows += [
        (utc_datetime(dst_gap_ts), 42, 1, -1.0, dst_gap_ts),
        (utc_datetime(dst_gap_ts), 43, 50, 5.0, dst_gap_ts),
    ]
    rows += [
        (utc_datetime(dst_gap_ts), *row)
        for row in [
            (None, 1, 4.0, 1),
            (6, None, 4.0, 1),
            (6, 1, nan, 1),
            (44, 1, 4.0, None),
        ]
    ]
    _random.shuffle(rows)
    return [(feed_id, *row) for feed_id, row in enumerate(rows)]


def _make_requests() -> list[tuple]:
    rows = [
        (
            utc_datetime(
                FEED_START + 3_600 * _random.randrange(24 * 9),
                _random.choice([0, 999_999]),
            ),
            _random.choice([GUEST_USER_ID] * 6 + USER_IDS + [None, 99]),
            _random.choice([None, -1, 0, 1, 3, 5, 10]),
        )
        for _ in range(150)
    ]
    rows += [
        (utc_datetime(FEED_START + 9_000, 500_000), 1, 1),
        (utc_datetime(-1, 500_000), 5, 5),
        *rows[:10],
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _make_factors(ids: list[int]) -> list[tuple]:
    vectors = {key: [_random.randint(-8, 8) / 16 for _ in range(50)] for key in ids}
    vectors |= {key: vectors[1] for key in (2, 3)}
    vectors |= {
        4: [0.0] * 50,
        5: None,
        6: [0.5] * 10,
        7: [nan] * 50,
        8: [inf] + [0.5] * 49,
        9: [None] + [0.5] * 49,
    }
    vectors |= {key: vectors[10] for key in range(100, 108)}
    return list(vectors.items())


def _make_lists() -> list[tuple]:
    scores = (0.9, 0.8, 0.8, 0.2, -0.1)
    recs_by_user = {
        user: list(zip(_random.sample(MOVIE_IDS, 5), scores, strict=True))
        for user in USER_IDS[:12]
    }
    recs_by_user[1] = [(1, 0.9), (2, 0.95), (1, None), (None, 0.1), (999, 0.2)]
    recs_by_user[2] = [(None, None)] * 5
    recs_by_user[3] = [(999, nan), (4, inf), (5, -inf), (6, 0.0), (None, None)]
    recs_by_user[4] = [(9, None), *recs_by_user[4][1:]]
    recs_by_user[5] = [(3, None), *recs_by_user[5][1:]]
    return [
        (user, *[value for rec in recs for value in rec])
        for user, recs in recs_by_user.items()
    ]


_MOVIES = [
    (1, "Café Nights, The (1999)", "Comedy|Drama"),
    (1, "Café Nights, The (1999)", "Comedy|Drama"),
    (1, "Café Nights, The (1989) ", "Drama|Noir"),
    (2, "Twin (1990)", "Drama|Drama|"),
    (3, "Twin (1990)", ""),
    (4, "twin (1990)\n", " Drama|drama"),
    (5, "\U0001f3ac (0007)", "Action"),
    (5, "Ａ (2011-2013)", "Action|\U0001f3ac|Ａ"),
    (6, "", "|"),
    (7, "Year in other digits (١٩٩٩)", "Noir"),
    (8, "No Genre (2000)", None),
    (9, None, "Comedy"),
    (None, "No Id (2000)", "Comedy"),
    (30, "Exact Half (2020)", "Comedy"),
    (60, "Never Rated (1950)", "Western"),
    *[
        (movie, f"Filler {movie} ({1960 + movie % 50})", "Action|Comedy")
        for movie in MOVIE_IDS[10:]
    ],
]

_USERS = [
    (1, "F", 25, 4, "02139"),
    (1, "F", 25, 4, "02139"),
    (2, "M", 35, 7, "94110"),
    (2, "m ", 39, 7, None),
    (2, "M", 41, 8, "94110"),
    (3, "", -1, 0, ""),
    (4, None, 18, 1, "10001"),
    (4, None, 18, 1, "10001"),
    (None, "X", 999, 2, "none"),
    (None, "X", 20, 2, "none"),
    (90, "X", 0, 23, "never rated"),
    *[
        (user, "FM"[user % 2], 20 + user % 30, user % 3, "00001")
        for user in USER_IDS[7:] + [GUEST_USER_ID]
    ],
]

_RATING_LINES = [
    "1::10::5::978307200",
    "1::10::5::978307200\r",
    "+1::0012::4.50::-1",
    "2::10::3::1\n2::20::1::2\r\n\r3::20::4::3",
    "3::30::2::4",
    "9223372036854775807::10::1::0",
    "9223372036854775808::10::1::0",
    " 2::10 :: 3 ::1",
    "\t2::10::3::1",
    "2::10::3::1 ",
    "٢::10::3::1",
    *[
        f"2::10::{rating}::1"
        for rating in ("4,5", "five", "NaN", "1e3", "4.", ".5", "-0.5", "")
    ],
    "2:::10::3::1",
    "2::10::3",
    "2::10::3::1::",
    "2,10,3,1",
    "::::::",
    "",
    " \t",
]

_MOVIE_LINES = [
    "10::Café Nights, The (1999)::Comedy|Drama",
    "10::A Second Title (1999)::Comedy",
    '20::"Unclosed: Part 2 (1995):: Drama\r',
    "0040::東京 \U0001f3ac (2001)::Drama",
    "41:::Colon First::Drama:",
    "42::Redux:: Cut (2007)::Drama",
    "m43::Bad Id::Drama",
    "44::::",
    "45",
    "  ",
]

_USER_LINES = [
    "1::F::25::4::02139",
    "1::F::25::4::02139",
    "2:: m::-1::7:: 94110-1234 ",
    "3::::18::1::10001",
    "4::F::2147483648::1::1",
    "5::F::25.5::1::1",
    "6::F::25::other::1",
    "3000000000::M::30::1",
]

TABLES = {
    "ratings": _make_ratings(),
    "movies": _MOVIES,
    "users": _USERS,
    "rating_lines": [(i, f"{i % 11}.dat", line) for i, line in enumerate(_RATING_LINES)]
    + [(99, "blank.dat", "")],
    "movie_lines": list(enumerate(_MOVIE_LINES)),
    "user_lines": list(enumerate(_USER_LINES)),
    "rating_feed": _make_feed(),
    "lookup_requests": _make_requests(),
    "user_factors": _make_factors(USER_IDS),
    "movie_factors": _make_factors(MOVIE_IDS),
    "published_recs": _make_lists(),
}
