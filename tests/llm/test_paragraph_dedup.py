"""Test paragraph deduplication against exact all-pairs Jaccard similarity."""

from itertools import combinations
from textwrap import fill

import pytest

from reelspark.llm.paragraph_dedup import dedup_paragraphs, tune_bands
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import connected_components
from tests.llm.samples import (
    DOCS_SCHEMA,
    perturb_text,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def collect_kept_text(spark, docs: dict, **options) -> dict:
    deduped_df = dedup_paragraphs(create_docs_df(spark, docs), **options)
    return dict(deduped_df.select("doc_id", "kept").collect())


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95, 1])
def test_tuned_bands_meet_target_recall(similarity):
    bands, rows = tune_bands(similarity, 0.99)
    assert 1 - (1 - similarity**rows) ** bands >= 0.99 and bands * rows <= 100


def test_duplicate_groups_match_brute_force(spark):
    docs = assign_doc_ids(
        *(perturb_text(generate_text(80, n % 25), n, n % 4) for n in range(200))
    )
    shingles = {
        doc_id: set(zip(*(text.split()[k:] for k in range(5))))
        for doc_id, text in docs.items()
    }
    pairs = combinations(shingles.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    components = connected_components(docs, edges)
    assert 40 < len(set(components.values())) < 150
    actual = collect_kept_text(spark, docs, passage_words=100, recall=0.9999)
    assert actual == {
        doc_id: text if components[doc_id] == doc_id else ""
        for doc_id, text in docs.items()
    }


def test_passage_embedded_in_longer_paragraphs_is_kept_once(spark):
    passages = [generate_text(50, f"passage {n}") for n in range(20)]
    contexts = {
        n: (generate_text(n * 7 % 200, n), generate_text(n * 11 % 90, -n - 1))
        for n in range(100)
    }
    docs = {
        n: f"{prefix} {passages[n % 20]} {suffix}"
        for n, (prefix, suffix) in contexts.items()
    }
    clean_docs = {
        n: f"{generate_text(60, n)} {generate_text(30, 'common')} {generate_text(60, -n)}"
        for n in range(200, 230)
    }
    clean_docs[300] = generate_text(100_000, "long")
    actual = collect_kept_text(spark, docs | clean_docs)
    assert all(actual[n] == (docs | clean_docs)[n] for n in [*range(20), *clean_docs])
    for n in range(20, 100):
        assert actual[n] == "  ".join(contexts[n])


def test_removes_entire_duplicate_passage_at_any_position(spark):
    docs, expected = {}, {}
    for n, length in enumerate([50, 51, 64, 65, 66, 130, 1000]):
        passage = generate_text(length, f"passage {n}")
        unique_texts = [
            f"<{n}.{k} {generate_text(length, f'own {n} {k}')} {n}.{k}>"
            for k in range(4)
        ]
        rewrapped = passage.replace(" ", " \n").replace("k", "K")
        cases = [
            (f"{passage} {unique_texts[0]} {passage}", f"{passage} {unique_texts[0]} "),
            (f"{passage} {unique_texts[1]}", f" {unique_texts[1]}"),
            (
                f"{unique_texts[2]} {rewrapped} {unique_texts[3]}",
                f"{unique_texts[2]}  {unique_texts[3]}",
            ),
            (passage, ""),
        ]
        for text, expected_text in cases:
            docs[len(docs)], expected[len(expected)] = text, expected_text
    assert collect_kept_text(spark, docs) == expected


def test_short_lines_are_joined_into_paragraphs(spark):
    text_a, text_b, text_c, unique_text = (generate_text(45, n) for n in range(4))
    dialogue = fill(f"{text_c} x", 40).replace("\n", "\n\n")
    docs = {
        1: f"{fill(text_a, 60)}\n\n{fill(text_b, 60)}\n{text_c}",
        2: f"Title\n\n{fill(f'{text_b} x', 40)}\n \n{fill(unique_text, 40)}",
        3: fill(f"x {text_a}", 30),
        4: dialogue,
        5: "too\nshort",
        6: "too\nshort",
    }
    assert collect_kept_text(spark, docs) == docs | {
        2: f"Title\n\n\n \n{fill(unique_text, 40)}",
        3: "",
        4: "",
    }


def test_exact_duplicate_leaves_no_leading_or_trailing_text(spark):
    text = generate_text(52, 0)
    assert collect_kept_text(spark, {1: text, 2: text}, passage_words=7) == {
        1: text,
        2: "",
    }


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(30, 0)
    case_variant = f"a\n{text.replace('k', 'K')}\nb"
    rows = [(1, text), (1, text), (2, case_variant), (None, text), (3, None), (4, "")]
    docs_df = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "kept", "removed"
    )
    expected = [(1, text), (2, "a\n\nb"), (None, text), (3, None), (4, "")]
    actual_df = dedup_paragraphs(docs_df).select("doc_id", "kept", "start")
    assert_rows(actual_df, [(*row, "own") for row in expected])
