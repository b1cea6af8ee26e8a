"""Tests for named entity recognition (NER) and mention resolution. All posts are synthetic."""

import re
from collections import Counter
from datetime import datetime
from functools import partial

from reelspark.plans import trending
from reelspark.trending.entities import wrap_python_model
from tests.support import (
    assert_matches_sql,
    assert_rows,
    expected_rows,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

MONDAY = datetime(2024, 3, 4, 12)
TUESDAY = datetime(2024, 3, 5, 12)

LABELLED_PERSONS_SQL = """
    SELECT DISTINCT post_id, post_text[span.start_pos + 1 : span.end_pos]
    FROM posts JOIN (SELECT post_id, unnest(spans) AS span FROM post_annotations) USING (post_id)
    WHERE span.entity_type = 'PERSON'
"""


def build_stub_ner_model():
    """Build a stub that tags runs of 2+ capitalised words PERSON, or PLACE if they contain "Port"."""

    def predict_spans(text: str) -> list[tuple]:
        matches = re.finditer(r"[@#]?[A-Z][a-z]+(?: [A-Z][a-z]+)+", text)
        return [
            (*match.span(), "PLACE" if "Port" in match[0] else "PERSON")
            for match in matches
        ]

    return wrap_python_model(lambda: partial(map, predict_spans))


def make_post_rows(*posts: tuple[datetime, str | None]) -> list[tuple]:
    return [
        (n, timestamp, timestamp, text) for n, (timestamp, text) in enumerate(posts)
    ]


def test_custom_model_processes_each_on_topic_post_once(spark, tmp_path):
    texts = [
        "\U0001f3ac film: Ann\nLee in Port Ray, Ann Lee",
        "Bo Ray sings",
        "a film",
        None,
    ]
    posts = make_post_rows(*((MONDAY, text) for text in texts))
    data_dir = write_inputs(
        tmp_path,
        posts=posts * 2,
        movies=[(1, "A", None), (2, "B", None)],
        movie_metadata=[
            (1, "A", None, "Bo Ray", None, 9, 9.0),
            (2, "B", None, None, "Ann Lee", 1, 1.0),
        ],
    )
    actual = trending.named_entities(spark, data_dir, build_stub_ner_model())
    assert_rows(actual, [(0, MONDAY, 8, 15, "Ann Lee"), (0, MONDAY, 29, 36, "Ann Lee")])
    feed = trending.entity_trending_feed(spark, data_dir, model=build_stub_ner_model())
    assert_matches_sql(feed, data_dir, "trending_feed")


def test_pretrained_model_beats_baseline_on_held_out_posts(spark, medium_dir):
    _, persons = run_sql(medium_dir, LABELLED_PERSONS_SQL)
    on_topic_ids = {row[0] for row in expected_rows(medium_dir, "search_posts")}
    annotated_ids = {
        row[0] for row in read_rows(medium_dir, "post_annotations")
    } & on_topic_ids
    labels = {
        (post, " ".join(name.split()))
        for post, name in persons
        if post in annotated_ids
    }

    def compute_precision_recall(mentions: list[tuple]) -> tuple[float, float]:
        predicted = {
            (row[0], " ".join(row[-1].split()))
            for row in mentions
            if row[0] in annotated_ids
        }
        return len(predicted & labels) / len(predicted), len(predicted & labels) / len(
            labels
        )

    precision, recall = compute_precision_recall(
        collect_sorted_rows(trending.named_entities(spark, medium_dir))
    )
    baseline = compute_precision_recall(expected_rows(medium_dir, "person_mentions"))
    assert precision >= 0.85 > baseline[0]
    assert recall >= 0.85 > baseline[1]


def test_place_names_displace_people_only_without_ner(spark, tmp_path):
    places = ", ".join(f"Port {letter}ay" for letter in "ABCDEFGHIJKLMNOPQRST")
    data_dir = write_inputs(
        tmp_path,
        posts=make_post_rows(
            (MONDAY, f"film: {places}"), (MONDAY, f"film: {places}, with Ann Lee")
        ),
        movies=[(1, "A", None)],
        movie_metadata=[(1, "A", None, "Ann Lee", None, 1, 1.0)],
    )
    assert trending.trending_feed(spark, data_dir).first().source == "popular"
    ner_feed = trending.entity_trending_feed(
        spark, data_dir, model=build_stub_ner_model()
    )
    assert ner_feed.first().source == "trending"


def test_mentions_resolve_by_post_then_day_then_credits(spark, tmp_path):
    casts = [
        "Ann Lee, Bo Lee, Éd van Dyk",
        "Ann Lee, Mo-Jo Stone Jr., Jr.",
        "Ann Lee, Cy Lee",
    ]
    data_dir = write_inputs(
        tmp_path,
        movies=[(n, f"M{n}", None) for n in range(3)],
        movie_metadata=[
            (n, f"M{n}", None, cast, None, 0, 0.0) for n, cast in enumerate(casts)
        ],
        posts=make_post_rows(
            (MONDAY, "film: CY LEE, and Lee's next"),
            (MONDAY, "film: @bo_lee or bo\nleehttps://x.example/Stone"),
            (MONDAY, "film: Lee again"),
            (TUESDAY, "film: Lee, #EdVanDyk, M. Stone and a stone"),
            (TUESDAY, "off topic: Ann Lee"),
        ),
    )
    expected = [
        (0, "CY LEE", "Cy Lee", "credits", 1.0),
        (0, "Lee", "Cy Lee", "same_post", 1.0),
        (1, "@bo_lee", "Bo Lee", "credits", 1.0),
        (1, "bo lee", "Bo Lee", "credits", 1.0),
        (2, "Lee", "Bo Lee", "same_day", 2 / 3),
        (3, "Lee", "Ann Lee", "credits", 3 / 5),
        (3, "#EdVanDyk", "Éd van Dyk", "credits", 1.0),
        (3, "M. Stone", "Mo-Jo Stone Jr.", "credits", 1.0),
    ]
    assert_rows(
        trending.mention_resolution(spark, data_dir).drop("posted_at", "word_no"),
        expected,
    )


def test_resolution_covers_exact_name_matches(spark, medium_dir):
    resolved = {
        (row[0], row[4])
        for row in collect_sorted_rows(trending.mention_resolution(spark, medium_dir))
    }
    resolved_counts = Counter(person for _, person in resolved)
    exact_counts = Counter(
        dict(row[:2] for row in expected_rows(medium_dir, "credited_people_mentions"))
    )
    assert (exact_counts & resolved_counts).total() >= 0.95 * exact_counts.total()
    assert resolved_counts.total() > exact_counts.total()


def test_resolution_precision_and_recall_on_labelled_links(spark, medium_dir):
    credited_people = {
        row[1] for row in expected_rows(medium_dir, "movie_participants")
    }
    on_topic_ids = {row[0] for row in expected_rows(medium_dir, "search_posts")}
    links = dict(
        row for row in read_rows(medium_dir, "mention_links") if row[0] in on_topic_ids
    )
    labels = {(post, link["person"]) for post in links for link in links[post]}
    labels = {pair for pair in labels if pair[1] in credited_people}
    actual = collect_sorted_rows(trending.mention_resolution(spark, medium_dir))
    predicted = {(row[0], row[4]) for row in actual if row[0] in links}
    assert len(predicted & labels) >= 0.8 * max(len(predicted), len(labels))
