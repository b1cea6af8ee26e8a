"""Small edge-case datasets for every input table.

All titles, names, posts and malformed lines are synthetic.
"""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

# Daylight saving starts the next day in the test session's time zone (02:00 jumps to 03:00).
START_TIME = datetime(2024, 3, 9)

GENRES = [
    "drama",
    "comedy",
    "action",
    "war",
    "tv movie",
    "science fiction",
    "Comedy",
    "noir",
    "",
]
PEOPLE = [
    *(
        f"{first} {last}"
        for first in ("Ann", "Bo", "Cy", "Éd", "Жан")
        for last in ("Lee", "Ray")
    ),
    *(
        f"Di {last}"
        for last in "Ash Elm Fir Oak Yew Bay Box Ivy Fig Lime Pine Teak".split()
    ),
    *(
        "Ann Lee Jr.",
        "Jr.",
        "Lee",
        "Jo D'Arc",
        "Al van Dyk",
        "Mo-Jo K. Tan",
        "\U0001d400b Cd",
        "?",
    ),
]
TITLES = [
    *(
        "Alpha",
        "Beta, The",
        "Gamma (Le Gamma)",
        'Delta "D"',
        " Epsilon ",
        "Zeta\nEta",
        "Theta\r\n",
    ),
    *(
        "Io\\ta",
        "",
        "#1",
        "Ünï",
        "U\u0308ni\u0308",
        "\uff21",
        "\U0001f3ac",
        "A",
        "It",
        "x" * 300,
    ),
]


def _random_timestamp(rng: random.Random, hours: int = 60) -> datetime:
    """Return a timestamp at or near a half-hour mark, so ties and window boundaries are common."""
    microseconds = rng.choice([0, 0, 0, 1, -1])
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(2 * hours), microseconds=microseconds
    )


def _random_delimited_list(
    rng: random.Random, names: list[str], separators: list[str]
) -> str | None:
    padding = ["", "", "", "", " ", "\t", "\xa0", "\u3000"]
    entries = [
        rng.choice(padding) + rng.choice(names) + rng.choice(padding) for _ in range(4)
    ]
    return (
        None
        if rng.random() < 0.1
        else rng.choice(separators).join(entries[: rng.randrange(5)])
    )


def _metadata_row(rng: random.Random) -> tuple:
    titles = [*TITLES, None, "The Beta", "Alpah", *(f"Film {n}" for n in range(45))]
    return (
        rng.randrange(90),
        rng.choice(titles) if rng.random() < 0.9 else "Untitled",
        _random_delimited_list(rng, GENRES, [",", ", "]),
        _random_delimited_list(rng, PEOPLE, [", ", ", ", ", ", ","]),
        _random_delimited_list(rng, PEOPLE, [", "]),
        rng.choice([None, 0, 5, 5, 900]),
        rng.choice([None, NAN, 0.0, 5.5, 5.5, 7.25, 9.0]),
    )


def _movies(rng: random.Random) -> list[tuple]:
    suffixes = [
        " (1999)",
        " (1999)",
        " (1999)",
        "",
        " (1997) (2001)",
        " (1998) cut",
        "(1999)",
    ]
    titles = [*TITLES, *(f"Film {n}" for n in range(50)), *["Untitled"] * 80]
    rng.shuffle(titles)
    rows = [
        (n - 2, title + rng.choice(suffixes), "Drama|War")
        for n, title in enumerate(titles)
    ]
    misspelt = [
        (147, "UN-TITLED", None),
        (148, "Untilted", None),
        (149, "Titled, An (2001)", None),
    ]
    return [
        *rows,
        *rows[:5],
        *misspelt,
        (3, None, None),
        (4, "Aa (2000)", ""),
        (500, None, None),
    ]


def _ratings(rng: random.Random) -> list[tuple]:
    values = [
        0.5,
        2.0,
        3.0,
        3.5,
        4.0,
        4.0,
        5.0,
        5.0,
        0.0,
        -1.0,
        1.0,
        7.0,
        None,
        NAN,
        INF,
        -INF,
    ]
    edge_timestamps = [
        None,
        datetime(2019, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 2, 30),
    ]

    def make_rating(user_id: int, movie_id: int) -> tuple:
        rated_at = (
            rng.choice(edge_timestamps)
            if rng.random() < 0.2
            else _random_timestamp(rng)
        )
        return user_id, movie_id, rng.choice(values), rated_at

    rows = [
        make_rating(rng.randrange(1, 25), int(rng.random() ** 3 * 160) - 2)
        for _ in range(450)
    ]
    most_movies_rated = [
        make_rating(0, movie_id) for movie_id in range(-2, 141) for _ in range(2)
    ]
    all_movies_rated = [
        make_rating(30, movie_id) for movie_id in [*range(-2, 150), 500]
    ]
    negative_ratings = [(31, movie_id, -1.0, None) for movie_id in range(12)]
    zero_sum_ratings = [
        (32, movie_id, value, START_TIME)
        for movie_id in range(6)
        for value in (1.0, -1.0)
    ]
    edge_cases = [
        *most_movies_rated,
        *all_movies_rated,
        *negative_ratings,
        *zero_sum_ratings,
        make_rating(-5, 999),
    ]
    return [*rows, *rows[:20], *edge_cases]


def _post_rows(rng: random.Random) -> list[tuple]:
    topics = ["movie", "#film", "HOLLYWOOD", "actor's"]
    topics += ["movies", "film_x", "éfilm", "\U0001d400film"]
    prefixes = [" ", " ", " ", " @", " #", " Mc", "\n\t", "_", " and "]
    suffixes = [" with", ",", "\r\n", "https://x.example", "|", "\n", "2"]

    def make_post(post_id: int) -> tuple:
        names = (
            rng.choice(prefixes) + rng.choice(PEOPLE) + rng.choice(suffixes)
            for _ in range(4)
        )
        text = rng.choice(topics) + "".join(list(names)[: rng.randrange(5)])
        posted_at = _random_timestamp(rng, 3) + timedelta(
            hours=rng.choice([2, 24, 24, 27, 40])
        )
        return (
            post_id,
            posted_at,
            posted_at + timedelta(minutes=rng.choice([1, 40, 70, 900])),
            text,
        )

    rows = [make_post(n // 2 if n < 20 else n) for n in range(260)]
    redelivered = [
        (post_id, posted_at, posted_at + timedelta(minutes=rng.choice([0, 500])), text)
        for post_id, posted_at, _, text in rows[:40]
    ]
    idle_ts = START_TIME + timedelta(hours=50)
    variants = ["film\nAnn Lee", "film\tAnn Lee", None, None, ""]
    duplicate_id_rows = [(900, idle_ts, idle_ts, text) for text in variants]
    long_post = (901, idle_ts, idle_ts, "film " + "Very Long " * 3000 + "and Bo Ray")
    return [
        *rows,
        *redelivered,
        *duplicate_id_rows,
        long_post,
        (902, idle_ts + timedelta(hours=3), idle_ts, "rain"),
    ]


def _request_rows(rng: random.Random) -> list[tuple]:
    user_ids = [0, 0, 0, None, -5, 30, 31, 32, *range(1, 12), *range(100, 125)]
    genre_lists = [
        None,
        [],
        *([rng.choice([*GENRES, None]) for _ in range(3)] for _ in range(12)),
    ]
    return [
        (
            n,
            _random_timestamp(rng),
            rng.choice(user_ids),
            rng.choice([True, False, None]),
            rng.choice(genre_lists),
        )
        for n in range(150)
    ]


def _source_line_rows() -> list[tuple]:
    ratings = [
        *(
            "userId,movieId,rating,timestamp",
            "1,0,4.5,2024-03-10 02:30:00",
            "",
            "77,3,2.0,",
        ),
        *(
            "1,0,4.5,2024-03-10 02:30:00",
            "2,1",
            "2,2,,2025-01-01 00:00:00",
            "31,1,1",
            "3,1,4,x,y",
        ),
        *(
            "userId,movieId,rating,timestamp",
            " 1,2,3",
            '"1",2,3',
            "-1,2,3",
            "\u0661,2,3",
        ),
        *("1,2,3.", ",,,", "007,2,03.50"),
        *("1234567890123456789,2,3", "1,2,NaN", "1,2,1e3", "1,2,3,2023-02-29 00:00:00"),
        *(
            "1,2,3,2024-02-29 24:00:00",
            "1,2,3,2024-02-29T10:00:00",
            "1,2,3,2024-02-29 23:59:60",
        ),
        *(
            "32,0,0.5,2024-03-09 00:00:00",
            "0,5,1.0,2001-01-01 00:00:00",
            "1,2,3,2024-2-9 1:00:00",
        ),
    ]
    metadata = [
        *(
            "id,title,genres,cast,director,num_votes,average_vote",
            '1,"A, B","x,y",,"",7,5.5',
            " ",
        ),
        *(
            '2,"say ""hi""",,,,n/a,5.',
            '3,"open',
            '4,mid"dle',
            '5,"a"b',
            "6,,,,,,,",
            "",
            "x",
            '""',
        ),
        *(
            '"7", padded ,\\,"\\",#,007,1',
            '8,""""',
            '9,"' + 'long ""one"", ' * 2000 + '"',
        ),
    ]
    requests = [
        *(
            "requestId,id,default,genres",
            "1,7.99,Yes,war|drama",
            "2,-0.5,No,",
            "3,,yes,|a||",
            "4",
        ),
        *(
            "5,999999999999999999.9,No,war",
            "x,1,Yes,",
            "6,1e3,No,a,b",
            "7,5.,No",
            "8,-12,,",
            "",
        ),
    ]
    files = {
        ("a", "rating"): ratings,
        ("a", "metadata"): metadata,
        ("a", "movie"): [
            "movieId,title,genres",
            '1,"Beta, The (1996)",drama',
            "2,Gamma",
        ],
        ("a", "tag"): ["tagId,tag", "1,NaN", "2,x,"],
        ("b", "rating"): ratings[:4],
        ("b", "movie"): ["movieId,title,genres"],
        ("b", "tag"): ["tagId,tag", "1,a,extra"],
        ("c/d=e", "request"): requests,
    }
    rows = [
        (*file, n + 1, text)
        for file, lines in files.items()
        for n, text in enumerate(lines)
    ]
    return [*rows, ("late start", "tag", 7, "tagId,tag"), ("late start", "tag", 9, "1")]


def _page_rows(rng: random.Random) -> list[tuple]:
    poster_html = '<div class="image_content backdrop"><img data-src="/{}.jpg"></div>'
    return [
        (
            rng.randrange(90),
            _random_timestamp(rng, 1),
            rng.choice([200, 200, 404, None]),
            poster_html.format(n),
        )
        for n in range(120)
    ]


def generate_edge_case_inputs(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    updates = [(n, _random_timestamp(rng, 4), *_metadata_row(rng)) for n in range(60)]
    new_actor_updates = [
        (
            60 + n,
            START_TIME,
            200 - n,
            None,
            None,
            f"Zed {n % 2}, New {n}",
            None,
            None,
            None,
        )
        for n in range(4)
    ]
    tags = ["drama", "comedy", "action", "war", "science fiction"]
    tags += ["Comedy", "noir ", None, "drama", ""]
    return {
        "ratings": _ratings(rng),
        "movies": _movies(rng),
        "movie_metadata": [_metadata_row(rng) for _ in range(130)],
        "metadata_updates": [*updates, *updates[:9], *new_actor_updates],
        "tag_names": [*enumerate(tags, 1), (2, "comedy"), (40, "tv movie")],
        "tag_scores": [
            (
                rng.randrange(60),
                rng.randrange(8),
                rng.choice([0.0, 0.2, 0.9, 1.0, None, NAN]),
            )
            for _ in range(300)
        ],
        "movie_links": [
            (movie_id, rng.choice([None, *range(95)])) for movie_id in range(0, 150, 2)
        ],
        "posts": _post_rows(rng),
        "post_annotations": [
            (
                900,
                [
                    (5, 12, "PERSON"),
                    (5, 12, "PERSON"),
                    (0, 99, "PERSON"),
                    (None, 3, "ORG"),
                ],
            ),
            (902, None),
            (903, [None, (0, 1, None)]),
        ],
        "requests": _request_rows(rng),
        "movie_pages": _page_rows(rng),
        "source_lines": _source_line_rows(),
    }
