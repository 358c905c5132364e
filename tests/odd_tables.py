"""Small input tables covering edge cases.

All data is synthetic, and the malformed CSV lines and HTML pages are intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta

HOT_USER, HOT_MOVIE = 2**40, 2**33

_EDGE_CASE_TITLES = [
    None,
    "",
    "",
    "Harbor",
    " Harbor ( 2016 ) ",
    "Harbor (Le Port) (2017)",
    "(12) Harbors (2018)",
    "Harbor (2016",
    "Harbor :) (2016)",
    "Harbor ()",
    "Harbor (+2019)",
    "Harbor (-7)",
    "Harbor (2015)",
    "Harbor (2147483648)",
    "Harbor (\t2016)",
    "Harbor （2016）",
    "Harbor (٢٠١٦)",
    "Harbor [cut] [dub] (2019)",
    "Harbor ] [a [ b ]] (2019)",
    "Harbor [a] [] (2019)",
    'A "B", C \\ (2016)',
    "Two\nLines (2017)",
    "Café \U0001f39e (2018)",
    "Café \U0001f39e (2018)",
    "Twins (2020)",
    "Twins (2020)",
    "Long " * 200 + "(2021)",
]
_GENRES = [
    "Action",
    "Drama|Drama",
    " drama | Live-Action|",
    "ACTION|Tragicomedy",
    "Action|ANIMATION",
    "Documentary",
    "",
    None,
]
_VALID_RATING_LINES = [
    "1,2,3",
    "1,2,3",
    "",
    ' +7 ," -8 ","4.50",extra,"a ""b"", c"',
    "9223372036854775807,-9223372036854775808,10.25,",
    "0000000000000000000000001,2,-0.5,2020-01-01 00:00:00",
]
_INVALID_RATING_LINES = [
    "  ",
    "user,movie,rating",
    "1,2",
    "1;2;3",
    ",2,3",
    '1,"",3',
    "9223372036854775808,2,3",
    "1.0,2,3",
    "1,2,.5",
    "1,2,5.",
    "1,2,1e0",
    "1,2,NaN",
    "1,2,3\n",
    "1,2,\t3",
    "1,٢,3",
    '1,2, "3"',
    '1,2,"3" ',
    '1,2,"""3"""',
    '1,2,3,"open',
    '1,2,3,a"b',
    '"1,2,3"',
    '"' + 'x"",' * 20_000,
    '"x",' * 20_000,
]
PAGES = [
    None,
    "",
    "only text &amp; more",
    '<INPUT NAME="q" name=btnK value><input name=btnK value="a &lt; b"><input name=&#113;>',
    "<input name='btnK'><input name='btnK' value=second><input name=btnk><input name='q",
    '<!-- <input name="q"> --><script>"<input name=q>"&amp;</script><title><b>&amp;</title>',
    '<a href="HTTP://One.Example:80/x?a=1&copy=2"></h3><div><H3>A <b>b</b>&nbsp;c<!-- d --></a>',
    "<a href=/here><h3>First</h3><h3>Second</h3></a><a><h3>No link</h3><a href><h3> Cut  off",
    '<a href="https://one.example"><a href="https:///x"><h3>x</h3></a><a href=y></a><h3>z</h3>',
]


def odd_tables():
    """Return rows by input table name. One hot user and one hot movie have a third of the ratings."""
    rng = random.Random(7)
    titles = _EDGE_CASE_TITLES + [f"Film {i} ({2012 + i % 12})" for i in range(53)]
    movie_ids = [*range(-2, len(titles) - 3), HOT_MOVIE]
    movies = [
        (
            movie,
            title,
            rng.choice(_GENRES + ["Action|Drama"] * 8),
            rng.choice([None, 1999, 2020]),
        )
        for movie, title in zip(movie_ids, titles)
    ]
    catalog = [
        (
            movie,
            title,
            genres,
            rng.choice([5, 1234567]),
            rng.choice([2.675, 3.125, 4.0, 1.005]),
        )
        for movie, title, genres, _ in movies[1:60]
        + movies[-1:]
        + [(777, "Unrated", "", None)]
    ]
    ratings = _ratings(rng, movie_ids)
    request_pairs = [row[:2] for row in ratings[:200]] + [(-5, 1), (1, 777), (-5, 777)]
    return {
        "movies": movies,
        "movie_catalog": catalog,
        "ratings": ratings,
        "rating_updates": _rating_updates(rng, ratings),
        "movie_updates": _movie_updates(rng, movie_ids),
        "preferences": _preferences(rng, sorted({row[1] for row in catalog})),
        "movie_lines": _movie_lines(catalog),
        "rating_lines": _rating_lines(ratings),
        "score_requests": [
            (request_id, *pair, _random_timestamp(rng))
            for request_id, pair in enumerate(request_pairs)
        ],
        "page_captures": [
            (capture_id, "https://search.example/", _random_timestamp(rng), html)
            for capture_id, html in enumerate(PAGES)
        ],
    }


def _stars(rng):
    return rng.randint(1, 10) / 2


def _random_timestamp(rng):
    # The second timestamp falls in New York's daylight saving time gap.
    start = rng.choice([datetime(2023, 1, 1), datetime(2023, 3, 12, 2, 30)])
    return start + timedelta(
        days=rng.randint(-2, 2), microseconds=rng.choice([0, 0, -1, 123456])
    )


def _ratings(rng, movie_ids):
    def make_row(user, movie):
        rating = rng.choice([None, 0.0, 5.5, 3.25] + [_stars(rng)] * 30)
        return (
            user,
            movie,
            None if movie == 30 else rating,
            rng.choice([None] + [_random_timestamp(rng)] * 9),
        )

    rows = [
        make_row(user, movie)
        for user in range(50)
        for movie in rng.sample(movie_ids, user + 1)
    ]
    rows += [make_row(HOT_USER, rng.choice(movie_ids)) for _ in range(200)]
    rows += [make_row(rng.randrange(150), HOT_MOVIE) for _ in range(200)]
    rows += [(HOT_USER, HOT_MOVIE, 4.0, datetime(2022, 6, 1))] * 600
    rows += [(200, HOT_MOVIE, None, None)] * 21 + [
        (201, HOT_MOVIE, 3.0, datetime(2021, 1, 1))
    ] * 20
    rows += [
        (900 + i, 900 + i + offset, 3.0, None) for i in range(5) for offset in (0, 1)
    ]
    rng.shuffle(rows)
    return rows


def _rating_updates(rng, ratings):
    rows = []
    for update_id in range(400):
        user, movie, _, existing_rated_at = rng.choice(
            ratings + [(-9, 1, 0, None), (1, 888, 0, None)] * 30
        )
        rated_at = rng.choice(
            [existing_rated_at or _random_timestamp(rng), _random_timestamp(rng)]
        )
        delay = timedelta(
            hours=rng.choice([-1, 0, 24, 9000]), microseconds=rng.choice([0, 1])
        )
        rating = rng.choice([None, _stars(rng), _stars(rng)])
        rows.append((update_id, user, movie, rating, rated_at, rated_at + delay))
    rows += rng.choices(rows, k=50) + rows[:1] * 200
    rows.append((999, 1, 889, None, datetime(2024, 1, 1), datetime(2024, 1, 1)))
    rng.shuffle(rows)
    return rows


def _movie_updates(rng, movie_ids):
    rows = [
        (
            update_id,
            rng.choice(movie_ids[:30] + [555, 556]),
            title,
            rng.choice(_GENRES),
            _random_timestamp(rng),
        )
        for update_id, title in enumerate(_EDGE_CASE_TITLES * 3)
    ]
    return rows + rows[:9]


def _preferences(rng, titles):
    def make_user_rows(user, user_titles, ratings):
        return [
            (user, title, rating)
            for title, rating in zip(user_titles, ratings + [None] * 999)
        ]

    def random_ratings(count):
        return [_stars(rng) for _ in range(count)]

    typos = [
        "harbor",
        "Film 7 (2091)",
        "Fiml 11 (2023)",
        "CAFÉ (2018)",
        "Long " * 190,
        "x",
    ]
    unknown_titles = typos + [f"Unknown {i}" for i in range(300)]
    valid_lists = [
        make_user_rows(user, rng.sample(titles, 25), random_ratings(15))
        for user in range(45, 55)
    ]
    return [
        *(row for rows in valid_lists for row in rows),
        *make_user_rows(1001, titles, random_ratings(9)),
        *make_user_rows(1002, titles[:12], []),
        *make_user_rows(1003, titles[:12], random_ratings(9) + [5.25]),
        *make_user_rows(1004, titles[:12], random_ratings(8) + [5.25]),
        *make_user_rows(1005, titles[:12], random_ratings(9) + [3.25]),
        *make_user_rows(1006, titles[:12], random_ratings(9) + [0.0]),
        *make_user_rows(1007, titles, random_ratings(len(titles))),
        *make_user_rows(1008, titles[3:], random_ratings(10)),
        *make_user_rows(HOT_USER, unknown_titles, random_ratings(12)),
    ]


def _number_lines(**lines_by_file):
    return [
        (f"{name}.csv", line_number, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]


def _movie_lines(catalog):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        row for row in catalog if "\n" not in row[1]
    )
    return _number_lines(
        a=buffer.getvalue().split("\n"),
        b=['5,"Second ""edition""","", 7 ,"3",extra', "4444, Padded ,,0,0.0"],
        c=[
            "1,Fine,Drama,1,1",
            "id,title,genres,count,mean",
            "1,A, The,Drama,1,1",
            "1,A,B,1,x",
        ],
        d=['1,"Cut off', "1,A,B,1"],
    )


def _rating_lines(ratings):
    csv_lines = [
        f"{user},{movie},{rating}"
        for user, movie, rating, _ in ratings
        if rating is not None
    ]
    mixed_lines = ["1,2,3", *_INVALID_RATING_LINES]
    return _number_lines(
        a=csv_lines, b=_VALID_RATING_LINES, c=mixed_lines, d=[""], e=["x"]
    )
