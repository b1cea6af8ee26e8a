"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest

from reelspark.llm import suffix_dedup
from reelspark.llm.suffix_sort import multikey_quicksort
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    perturb_text,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3000])
def test_multikey_quicksort(n_rows):
    strings = np.random.default_rng(0).choice(
        [0, 1, 255], (n_rows, 21), p=[0.9, 0.05, 0.05]
    )
    strings = strings.astype(np.uint8)
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize(("length", "bucket_rows"), [(100, 16_384), (100, 8), (13, 40)])
def test_dedup_substrings_matches_brute_force(spark, monkeypatch, length, bucket_rows):
    monkeypatch.setattr(suffix_dedup, "OVERSAMPLING", 2)
    rng = random.Random(0)
    passage = generate_text(30, "shared")
    hot_key_texts = [
        f"{generate_text(n % 9, n)}{passage[n % 40 :]}{generate_text(n % 7, -n)}"
        for n in range(150)
    ]
    near_duplicates = [
        perturb_text(generate_text(120, n % 3), n, n % 4) for n in range(30)
    ]
    periodic_texts = [
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400,
        "b" + "é" * 300,
        "word " * 500,
    ]
    bit_strings = ["".join(rng.choices("01", k=300)) for _ in range(10)]
    long_text = generate_text(25_000, "long")
    docs = assign_doc_ids(
        *hot_key_texts,
        *near_duplicates,
        *periodic_texts,
        *bit_strings,
        *EDGE_CASE_TEXTS,
        long_text + passage,
        long_text[60_000:70_000],
    )
    actual = suffix_dedup.dedup_substrings(
        create_docs_df(spark, docs), length, bucket_rows
    ).collect()
    actual = {row.doc_id: (row.kept, list(map(tuple, row.removed))) for row in actual}
    assert actual == remove_duplicate_substrings(docs, length)


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(30, 0)
    rows = [(1, text), (1, text), (1, "x"), (2, f"<{text}>"), (None, text), (3, None)]
    docs_df = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "kept", "removed"
    )
    actual_df = suffix_dedup.dedup_substrings(docs_df).selectExpr(
        "doc_id", "string(kept)", "slots"
    )
    assert_rows(
        actual_df,
        [(*row, "own") for row in [(1, text), (2, "<>"), (None, text), (3, "")]],
    )
