"""Test text statistics against a Python reference and the classifier on held-out documents.

All low-quality and toxic samples are synthetic.
"""

import random

from reelspark.llm.quality import fit_quality_model, score_quality
from reelspark.llm.text_stats import COUNT_COLS
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import compute_text_stats
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_counts_match_brute_force_and_scoring_falls_back_to_rules_without_labels(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b#",
        "é",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    half_repeated = (
        f"{generate_text(25, 0)} {generate_text(50, 1)} {generate_text(25, 0)}"
    )
    texts += [*EDGE_CASE_TEXTS, *(generate_text(n, 0) for n in (49, 50, 120_000))]
    texts += [
        half_repeated,
        f"{generate_text(25, 0)} {generate_text(49, 1)} {generate_text(25, 0)}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, half_repeated)]
    docs_df = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "kept", "n_words", "quality"
    )
    model = fit_quality_model(
        docs_df,
        create_literal_table(spark, [(None, 1, 0), (1, None, None)], LABELS_SCHEMA),
    )
    actual_df = score_quality(docs_df, model).select(
        "doc_id", *COUNT_COLS, "base_failed", "kept", "quality"
    )
    expected_stats = [(doc_id, *compute_text_stats(text)) for doc_id, text in rows]
    assert_rows(actual_df, [(*row, not row[-1], "own") for row in expected_stats])


def test_held_out_accuracy_and_calibration(spark):
    rng, docs, ground_truth = random.Random(1), {}, {}
    for n in range(3000):
        words, is_high_quality, is_toxic = (
            generate_text(rng.randint(60, 150), n).split(),
            n % 4 > 0,
            n % 7 == 0,
        )
        words += rng.choices(["dolt", "oaf", "lout"], k=4 * is_toxic)
        docs[n] = (" " if is_high_quality else rng.choice([" | ", "!! ", "$$ "])).join(
            words
        )
        ground_truth[n] = is_high_quality, is_toxic
    # Flip about 10% of the quality labels; calibrated probabilities must reflect this label noise.
    labels = [
        (n, int(ground_truth[n][0] != (rng.random() < 0.1)), int(ground_truth[n][1]))
        for n in range(2400)
    ]
    docs_df = create_docs_df(spark, docs)
    model = fit_quality_model(
        docs_df, create_literal_table(spark, labels, LABELS_SCHEMA), max_rows=2000
    )
    predictions = score_quality(docs_df.filter("doc_id >= 2400"), model).collect()
    is_correct = [
        row.kept == (ground_truth[row.doc_id] == (True, False)) for row in predictions
    ]
    assert sum(is_correct) >= 0.97 * len(predictions)
    for is_high_quality, expected_mean in ((True, 0.9), (False, 0.1)):
        probabilities = [
            row.p_quality
            for row in predictions
            if ground_truth[row.doc_id][0] == is_high_quality
        ]
        assert abs(sum(probabilities) / len(probabilities) - expected_mean) < 0.07
