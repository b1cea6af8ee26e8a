"""Test SimHash grouping against a brute-force comparison of all fingerprints."""

from itertools import combinations

import numpy as np
import pytest

from reelspark.llm import collisions, simhash
from reelspark.sources.tables import create_literal_table
from tests.llm import brute_force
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


@pytest.mark.parametrize("max_bits", range(8))
def test_every_pair_within_hamming_threshold_shares_a_viable_chain_key(max_bits):
    rng = np.random.default_rng(0)
    bit_flips = [
        *combinations(range(64), min(max_bits, 3)),
        *rng.integers(64, size=(50_000, max_bits)),
    ]
    differences = np.array(
        [sum({1 << int(bit) for bit in bits}) for bits in bit_flips], np.uint64
    )
    is_matched = np.zeros(len(differences), bool)
    for start, mask in simhash.build_chain_keys(max_bits):
        candidates = np.flatnonzero(differences.view(np.int64) & mask == 0)
        starts = np.full(len(candidates), start)
        is_matched[candidates] |= simhash.is_chain_viable(
            differences[candidates], starts, max_bits
        )
    assert is_matched.all()


def test_chain_filter_prunes_nearly_all_random_collisions():
    start, mask = simhash.build_chain_keys(3)[0]
    differences = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000) & ~mask
    assert simhash.is_chain_viable(differences, np.full(10_000, start), 3).mean() < 0.01


def test_simhash_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collisions, "SLICE_ROWS", 20)
    near_duplicates = [
        perturb_text(generate_text(150, 0), n, 1 + n % 2) for n in range(200)
    ]
    duplicates = [
        generate_text(40, 1),
        generate_text(40, 1).replace("k", "K").replace(" ", " \n"),
    ] * 30
    unique_texts = [generate_text(70_000, 2), *(generate_text(9, n) for n in range(40))]
    docs = assign_doc_ids(
        *near_duplicates, *duplicates, *EDGE_CASE_TEXTS, *unique_texts
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs.items()}
    components = brute_force.simhash_components(fingerprints)
    actual = simhash.simhash_groups(create_docs_df(spark, docs)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == components
    assert 50 < len(set(components.values())) < len(set(fingerprints.values())) - 30


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(2, "a b c")] * 2 + [
        (2, "x"),
        (5, "A b c"),
        (None, "a b c"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "fingerprint", "component_id"
    )
    passthrough_values = ["own"] * (len(docs_df.columns) - 2)
    assert_rows(
        simhash.drop_near_duplicates(docs_df),
        [(*rows[n], *passthrough_values) for n in (0, 4, 5)],
    )
