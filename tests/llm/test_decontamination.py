"""Test winnowing-based decontamination against an exhaustive n-gram lookup."""

import random

import pytest

from reelspark.llm import frames
from reelspark.llm.decontamination import drop_contaminated, find_contamination
from reelspark.session import changed_settings
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import compute_contamination
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "contaminated"]


@pytest.mark.parametrize("broadcast_rows", [10**6, -1], ids=["broadcast", "shuffled"])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)

    def make_repetitive_text(n_words: int) -> str:
        return " ".join(rng.choices(["heads", "tails"], [5, 1], k=n_words))

    items = [(n, generate_text(n, f"item {n}")) for n in range(1, 40)]
    items += [(50, make_repetitive_text(60)), (51, "É é"), (52, None), (53, "?!")]
    items += [(None, "no id"), (9, items[20][1])]
    texts = [
        *map(make_repetitive_text, range(10, 60)),
        "é é",
        "É, é",
        "NO ID",
        generate_text(30_000, 0) + " no id",
    ]
    for n in range(150):
        words = rng.choice(items[:39])[1].split()
        words = words[rng.choice([0, 0, 3]) :][: rng.choice([12, 13, 99])]
        excerpt = rng.choice([" ", ",\n"]).join(words).replace("k", "K")
        texts.append(
            f"{generate_text(rng.randrange(300), n)} {excerpt} {generate_text(n % 3, -n)}"
        )
    docs = assign_doc_ids(*texts, *EDGE_CASE_TEXTS)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = find_contamination(
            create_docs_df(spark, docs),
            create_literal_table(spark, items * 2, ITEMS_SCHEMA),
        )
        actual = {
            row[0]: row[1:]
            for row in actual.select("doc_id", *RESULT_COLUMNS).collect()
        }
    assert actual == compute_contamination(docs, items)


def test_five_percent_threshold_and_edge_case_rows(spark):
    item = generate_text(13, "item")
    rows = [
        (1, f"{item} {generate_text(247, 1)}"),
        (2, f"{item} {generate_text(248, 2)}"),
        (None, item),
        (3, None),
    ]
    docs = with_conflicting_columns(
        create_literal_table(spark, [*rows, rows[1]], DOCS_SCHEMA), *RESULT_COLUMNS
    )
    benchmark = create_literal_table(spark, [(0, item)], ITEMS_SCHEMA)
    passthrough_values = ["own"] * (len(docs.columns) - 2)
    assert_rows(
        drop_contaminated(docs, benchmark),
        [(*row, *passthrough_values) for row in rows[1:]],
    )
    actual = find_contamination(docs, benchmark.limit(0)).select(
        "doc_id", *RESULT_COLUMNS, "words"
    )
    word_counts = {1: 260, 2: 261, None: 13, 3: 0}
    assert_rows(actual, [(*row, 0, [], False, "own") for row in word_counts.items()])


def test_finds_overlap_in_very_long_text(spark):
    docs = create_docs_df(
        spark, {1: f"{generate_text(1000, 0)} " * 500 + generate_text(13, "item")}
    )
    actual = find_contamination(
        docs,
        create_literal_table(spark, [(7, generate_text(13, "item"))], ITEMS_SCHEMA),
    )
    assert_rows(actual.select(RESULT_COLUMNS), [(500_013, 13, [7], False)])
