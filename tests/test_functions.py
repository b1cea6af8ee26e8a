"""Tests for column expressions against hand-computed values. All texts and pages are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from reelspark.functions import csv_lines, text, times
from reelspark.functions.pages import poster_url
from reelspark.trending.posts import KEYWORDS, names_in


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string") -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
        assert dict(df.select("value", column_fn("value")).collect()) == cases

    return assert_cases


def test_strip_year(check):
    unchanged = ["Epsilon", "Zeta(1999)", "Eta (2007-)", "Theta (١٩٩٩)", None]
    stripped = {
        "Alpha (1995)": "Alpha",
        "Beta (Le Beta) (1996)": "Beta (Le Beta)",
        "Gamma (1997) (2001)": "Gamma",
        "Del\nta  (1998) extra\nline": "Del\nta ",
    }
    check(text.strip_year, stripped | {title: title for title in unchanged})


def test_plain_title(check):
    cases = {
        "Beta, The": "thebeta",
        "Owl, AN": "anowl",
        "Up, A ": "upa",
        "Été #2!": "été2",
    }
    check(text.plain_title, cases | {"?": ""})


def test_accent_folding_handles_composed_and_decomposed_forms(check):
    check(text.folded, {"Éd Ünï": "ed uni", "E\u0301d": "ed"})


def test_splits_delimited_names(check):
    check(
        text.genre_names,
        {"war,\xa0drama\t,,war": ["war", "drama", "war"], " ": [], None: None},
    )
    check(text.actor_names, {"Ann Lee,Bo Ray, Jr. ": ["Ann Lee,Bo Ray", "Jr."]})
    check(text.director_names, {" Ann Lee, ": [" Ann Lee", ""]})


def test_single_line(check):
    check(text.single_line, {"a\n\tb\r\nc": "a b\r c"})


def test_keywords_match_whole_words_ignoring_ascii_case(check):
    matches = ["#film", "a MOVIE.", "hollywood's", "\U0001f3acactor"]
    non_matches = [
        "movies",
        "factor",
        "film_2",
        "filmé",
        "\U0001d400film",
        "actreſs",
        "",
    ]
    cases = dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False)
    check(lambda value: text.contains_word(value, KEYWORDS), cases)


def test_extracts_consecutive_capitalised_words_as_names(check):
    cases = {
        "McTavor Lindeth met @Ann Lee Ray": ["Tavor Lindeth", "@Ann Lee Ray"],
        "Ann  Lee, ANN LEE, Ann\xa0Lee": [],
        "Жан Éluhttps://x": ["Жан Éluhttps"],
    }
    check(names_in, cases)


def test_hour_truncation_ignores_dst(check):
    cases = {
        datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2),
        datetime(1969, 12, 31, 23, 59, 59, 999999): datetime(1969, 12, 31, 23),
    }
    check(times.hour_start, cases, "timestamp_ntz")


def test_parses_and_validates_quoted_csv_lines(check):
    check(
        csv_lines.quoted_fields,
        {'1,"a, ""b""",,""': ["1", 'a, "b"', "", ""], " ": [" "]},
    )
    malformed = ['"open', 'mid"dle', '"a"b', ' "a"']
    check(csv_lines.is_well_quoted, dict.fromkeys(malformed, False) | {'"""",\\': True})


def test_truncates_decimals_toward_zero(check):
    cases = {
        "7.99": 7,
        "-0.5": 0,
        "9" * 18 + ".9": int("9" * 18),
        "9" * 19: None,
        "7.": None,
    }
    check(lambda value: csv_lines.truncate_decimal(col(value)), cases)


def test_poster_url(check):
    container = '<div class="image_content backdrop">'
    image = '<img data-src="/p.jpg">'
    decoy = f'{container}<img data-src="/decoy.jpg"></div>'
    with_poster = [
        f'<img data-src="/logo.svg">{container}{image}<img data-src="/second.jpg"></div>',
        "<P CLASS='wide backdrop\n image_content'><A><IMG alt='a > b' DATA-SRC=/p.jpg></A></P>",
        f"{container}<div>new<br></div></span>{image}</div>",
        f"{container}</div>{container}{container}</div>{image}</div>",
        f"<!-- {decoy} --><script>var s = '{decoy}';</script><![odd]>{container}{image}",
        f'{container}<img data-srcset="/2x.jpg" data-src="&#47;p&period;jpg"/></div>',
    ]
    without_poster = [
        f'<div class="image_content backdrop_small">{image}</div>',
        f'<div class="Image_Content backdrop">{image}</div>',
        f'<div class="image_content"><div class="backdrop">{image}</div></div>',
        f'{container}<img src="/p.jpg">{image}</div>',
        f'{container}<img data-src=""></div>',
        f"{container}<span>none</span></div>{image}",
        f'<img class="image_content backdrop" data-src="/self.jpg">{image}',
        "",
        None,
    ]
    check(poster_url, dict.fromkeys(with_poster, "https://movies.example/p.jpg"))
    check(poster_url, dict.fromkeys(without_poster))


def test_poster_url_is_unescaped_as_html_attribute(check):
    page = '<div class="image&#95;content backdrop"><img data-src="{}"></div>'
    paths = {
        path: path for path in ("/p.jpg?w=1&copy=2&region=us", "/<![x].jpg", "/&notit;")
    }
    paths |= {
        "/a&amp;b&copy;&amp;amp;": "/a&b©&amp;",
        "/a&copy.jpg": "/a©.jpg",
        "/&#x41": "/A",
    }
    check(
        poster_url,
        {page.format(raw): f"https://movies.example{paths[raw]}" for raw in paths},
    )
