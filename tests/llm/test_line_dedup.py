"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
import string
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelspark.llm import collisions, line_dedup, screening
from reelspark.llm.edit_distance import StringBatch, levenshtein, within_distance
from reelspark.llm.line_dedup import dedup_lines, normalise_lines, simhash_blocks
from reelspark.llm.line_seeds import (
    build_length_classes,
    one_byte_per_character,
    iter_seed_keys,
)
from reelspark.llm.texts import lengths_to_bounds, majority_bits
from reelspark.sources import files
from reelspark.sources.tables import create_literal_table
from tests.llm.brute_force import WORD_PATTERN, connected_components
from tests.llm.samples import (
    DOCS_SCHEMA,
    perturb_text,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, edit_distance


def normalize_line(line: str) -> str:
    without_punctuation = re.sub(
        f"[{re.escape(string.punctuation)}]", " ", line.lower()
    )
    return " ".join(re.findall(WORD_PATTERN, without_punctuation))


def compute_simhash_blocks(lines: list[str]):
    return simhash_blocks(pa.array(lines, pa.binary()), 12, 48)


def has_matching_block(left_blocks, right_blocks):
    return (left_blocks == right_blocks).filled(False).any(axis=-1)


def test_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(400):
        left = "".join(rng.choices("abé", k=rng.randrange(60)))
        right = "".join(
            rng.choices([char, "", "a", char + "b"], [20, 1, 1, 1])[0] for char in left
        )
        distance = edit_distance(left, right)
        assert levenshtein(left, right) == distance
        assert within_distance(left, right, distance)
        assert not within_distance(left, right, distance - 1)


@pytest.mark.parametrize(
    "letters", ["ab", "abcdé ", [chr(0x4E00 + n) for n in range(600)]]
)
def test_batched_edit_distance_matches_scalar(letters):
    rng, lines = random.Random(0), []
    for length in [0, 1, 63, 64, 65, 128, 150, 300] * 100:
        line = "".join(rng.choices(letters, k=length))
        edit_options = (
            [char, "", rng.choice(letters), char + rng.choice(letters)] for char in line
        )
        edited = "".join(
            rng.choices(options, [20, 1, 1, 1])[0] for options in edit_options
        )
        lines += [
            line,
            rng.choice([edited, edited[9:], "x" * 20 + edited, edited[15:] + "y" * 15]),
        ]
    distances = np.array(list(map(levenshtein, lines[::2], lines[1::2])))
    batch = StringBatch(pa.array(lines))
    left = np.arange(0, len(lines), 2)
    assert batch.within_distance(left, left + 1, distances).all()
    assert not batch.within_distance(left, left + 1, distances - 1).any()


def test_bucket_of_distant_variants_avoids_per_pair_levenshtein_calls(monkeypatch):
    lines = [add_typos(generate_text(30, 0), n) for n in range(99)] + [
        generate_text(30, 0)
    ]
    pairs = combinations(enumerate(lines), 2)
    expected_edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if 5 * levenshtein(x, y) <= max(len(x), len(y))
    ]
    nodes = range(100)
    zeros = [0] * 100
    scalar_calls = []
    monkeypatch.setattr(
        "reelspark.llm.edit_distance.levenshtein",
        lambda *pair: scalar_calls.append(pair) or levenshtein(*pair),
    )
    columns = {
        "node": nodes,
        "label": nodes,
        "key": zeros,
        "tile": zeros,
        "inside": zeros,
    }
    table = pa.table(columns | {"payload": lines})
    edges = collisions._build_tile_forests(
        table, partial(line_dedup._make_edit_verifier, 0.8), 10_000
    ).to_pydict()
    assert connected_components(
        nodes, list(zip(*edges.values()))
    ) == connected_components(nodes, expected_edges)
    assert expected_edges and len(scalar_calls) < 100


@pytest.mark.parametrize(
    "letters", ["ab", "abcdefgé ", [chr(0x4E00 + n) for n in range(600)]]
)
def test_lower_bound_has_no_false_negatives_at_threshold(letters):
    rng, lines, pairs = random.Random(0), [], []
    for length in [0, 3, 4, 9, 40, 64, 150, 400, 900] * 3 + [3990]:
        line, n, offset = (
            "".join(rng.choices(letters, k=length)),
            length // 7,
            len(lines),
        )
        variants = [
            line,
            line[n:],
            line[: length - n],
            "x" * n + line,
            line[n // 2 :] + "x" * n,
        ]
        variants += [
            re.sub("(.{6}).", rf"\1{replacement}", line)
            for replacement in ("", "x", "xy")
        ]
        lines += [*variants, add_typos(line, offset)]
        pairs += [
            (a, b) for a in range(offset, len(lines)) for b in range(offset, len(lines))
        ]
    distances = np.array([levenshtein(lines[a], lines[b]) for a, b in pairs])
    assert (
        StringBatch(pa.array(lines))
        .may_be_within(*np.transpose(pairs), distances)
        .all()
    )


def test_unrelated_lines_in_bucket_are_pruned_before_edit_distance(monkeypatch):
    pair_counts = []
    real_within_distance = StringBatch.within_distance
    monkeypatch.setattr(
        StringBatch,
        "within_distance",
        lambda *args: pair_counts.append(len(args[1])) or real_within_distance(*args),
    )
    lines = [generate_text(100, n)[:400] for n in range(198)]
    lines += [add_typos(lines[7], 0), re.sub("(.{6}).", r"\1#", lines[150])]
    nodes, zeros = range(200), [0] * 200
    columns = {
        "node": nodes,
        "label": nodes,
        "key": zeros,
        "tile": zeros,
        "inside": zeros,
    }
    table = pa.table(columns | {"payload": lines})
    edges = collisions._build_tile_forests(
        table, partial(line_dedup._make_edit_verifier, 0.85), 10_000
    )
    assert edges.to_pylist() == [{"a": 7, "b": 198}, {"a": 150, "b": 199}]
    assert sum(pair_counts) < len(lines)


def test_normalise_lines():
    lines = [b"  Read  MORE...\r\n", "Ét, é!".encode(), b"--", b"", b"a\xffb"]
    expected = ["read more", "ét é", "", "", "a\ufffdb"]
    assert normalise_lines(pa.array(lines)).cast(pa.string()).to_pylist() == expected


def test_majority_bits_at_counter_overflow_boundaries():
    bounds = lengths_to_bounds(
        [0, 1, 2, 6, 254, 255, 256, 0, 257, 65_535, 65_536, 70_001, 0]
    )
    hashes = np.random.default_rng(0).integers(0, 2**64, bounds[-1], np.uint64) << 2 | 1
    for bits, row in zip(majority_bits(hashes, bounds), np.split(hashes, bounds[1:-1])):
        assert bits == sum(
            1 << n for n in range(64) if 2 * (row >> n & 1).sum() > len(row)
        )


@pytest.mark.parametrize(
    ("n_words", "n_edits", "recall"), [(10, 1, 0.8), (45, 1, 1), (45, 3, 0.8)]
)
def test_simhash_blocks_match_edited_lines_but_not_unrelated_lines(
    n_words, n_edits, recall
):
    lines = [generate_text(n_words, n) for n in range(300)]
    edited_lines = [perturb_text(line, n, n_edits) for n, line in enumerate(lines)]
    blocks = compute_simhash_blocks(lines)
    assert (
        has_matching_block(blocks, compute_simhash_blocks(edited_lines)).mean()
        >= recall
    )
    assert not has_matching_block(blocks[1:], blocks[:-1]).any()


def test_simhash_blocks_are_independent_of_batching():
    lines = [generate_text(n, n) for n in range(600)]
    assert compute_simhash_blocks(lines).tolist() == [
        compute_simhash_blocks([line]).tolist()[0] for line in lines
    ]
    assert compute_simhash_blocks([]).shape == (0, 12)


def test_very_long_lines_collide_and_match_only_when_similar():
    line = generate_text(100_000, 1)
    unrelated = generate_text(100_000, 2)
    edited = line[:1000] + generate_text(300, 3) + line[1000:]
    blocks = compute_simhash_blocks([line, unrelated, edited])
    assert not has_matching_block(blocks[0], blocks[1]) and has_matching_block(
        blocks[0], blocks[2]
    )
    assert within_distance(line, edited, len(line) // 10)


def test_dedup_lines_matches_brute_force(spark):
    rng = random.Random(1)
    pool = [perturb_text(generate_text(45, n % 6), n, n % 3) for n in range(90)]
    pool += [generate_text(5, n) for n in range(30)]
    pool += ["Read more", "read MORE!", "", "* * *", "ab", "ba", "\U0001f600"]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(8))) for _ in range(90)]
    docs = assign_doc_ids(
        *texts,
        generate_text(90_000, 0),
        perturb_text(generate_text(90_000, 0), 0, 5),
        "x\n" * 9000,
    )

    lines = {
        (doc_id, line_no): line
        for doc_id in docs
        for line_no, line in enumerate(docs[doc_id].splitlines(True))
    }
    first_positions = {}
    for position in sorted(lines):
        first_positions.setdefault(normalize_line(lines[position]), position)
    edges = [
        (first_positions[a], first_positions[b])
        for a, b in combinations(first_positions, 2)
        if within_distance(a, b, 15 * max(len(a), len(b)) // 100)
    ]
    kept_positions = set(connected_components(first_positions.values(), edges).values())
    expected = dict.fromkeys(docs, "")
    for position, line in lines.items():
        expected[position[0]] += (
            line if position in kept_positions or not normalize_line(line) else ""
        )
    assert len(kept_positions) < len(first_positions) - 30
    assert (
        dict(
            dedup_lines(create_docs_df(spark, docs)).select("doc_id", "kept").collect()
        )
        == expected
    )


def add_typos(line: str, seed: int) -> str:
    """Add as many random typos as a 0.85 similarity threshold allows, then normalize the line."""
    rng, chars = random.Random(seed), list(line)
    for position in rng.sample(range(len(line)), 15 * len(line) // 100):
        chars[position] = rng.choice(
            ["", rng.choice("cjß"), chars[position] + rng.choice("cjß")]
        )
    return normalize_line("".join(chars))


def get_expected_and_actual_removals(spark, lines: list[str]) -> tuple[set, set]:
    """Return the line indices removed by an all-pairs comparison and by ``dedup_lines``."""
    docs = dict(enumerate(lines))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs.items(), 2)
        if within_distance(x, y, 15 * max(len(x), len(y)) // 100)
    ]
    expected = {
        doc_id
        for doc_id, root in connected_components(docs, edges).items()
        if root != doc_id
    }
    removed_df = dedup_lines(create_docs_df(spark, docs)).filter("kept = ''")
    return expected, {row.doc_id for row in removed_df.collect()}


def test_every_line_has_seed_keys():
    lines = [generate_text(200, n)[:n] for n in range(1, 400)] + [
        "a" * 5000,
        "é😀" * 300,
    ]
    seed_batches = iter_seed_keys(
        one_byte_per_character(pa.array(lines)), build_length_classes(0.85, 0.005)
    )
    assert {row for rows, *_ in seed_batches for row in rows} == set(range(len(lines)))


def test_short_line_recall_against_brute_force(spark):
    lines = [normalize_line(generate_text(30, n)[: 7 + n % 53]) for n in range(318)]
    lines += [add_typos(line, n) for n, line in enumerate(lines)]
    lines += ["sign up", "signup", "all rights reserved", "all right reserve"]
    expected, removed = get_expected_and_actual_removals(spark, lines)
    assert {len(lines) - 3, len(lines) - 1} <= removed <= expected
    assert len(removed) >= 0.99 * len(expected) > 300


def test_long_line_recall_at_threshold_against_brute_force(spark, monkeypatch):
    lines = [generate_text(round(10 * 1.04**n), n) for n in range(100)] + [
        "ha " * 99 + "ha"
    ]
    lines += [add_typos(line, n) for n, line in enumerate(lines)]
    expected, removed = get_expected_and_actual_removals(spark, lines)
    assert removed <= expected and len(removed) >= 0.99 * len(expected) > 99
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 1 << 20)
    assert get_expected_and_actual_removals(spark, lines)[1] == removed


def test_lines_are_sorted_by_length_before_seed_generation(spark, monkeypatch):
    lengths = []

    def spy_screened_members(lines_df, *args):
        lengths.extend(
            lines_df.selectExpr("input_file_name()", "length(payload)").collect()
        )
        return screening.screened_members(lines_df, *args)

    monkeypatch.setattr(line_dedup, "screened_members", spy_screened_members)
    dedup_lines(
        create_docs_df(
            spark, {1: "\n".join(generate_text(1 + n * 37 % 50, n) for n in range(50))}
        )
    )
    assert len(lengths) == 50 and lengths == sorted(lengths)


def test_each_pass_reads_only_its_length_classes(spark, monkeypatch):
    lines = [
        generate_text(n_words, f"{n_words} {n}")
        for n_words in (7, 25, 80)
        for n in range(20)
    ]
    lines += [perturb_text(line, n, 2) for n, line in enumerate(lines)]
    rows_per_pass = []

    def spy_screened_members(lines_df, *args):
        rows_per_pass.append(lines_df.count())
        return screening.screened_members(lines_df, *args)

    monkeypatch.setattr(line_dedup, "screened_members", spy_screened_members)
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 1)
    expected, removed = get_expected_and_actual_removals(spark, lines)
    assert removed == expected == set(range(60, 120))
    assert len(rows_per_pass) > 1 and max(rows_per_pass) < len(lines)


def test_finds_all_duplicates_when_length_class_spans_passes_and_shards(
    spark, monkeypatch
):
    lines = [generate_text(30, n)[:104] + "x" for n in range(60)]
    lines += [perturb_text(line, n, 3) for n, line in enumerate(lines)]
    lines += [f"{lines[0]} {n}" for n in range(20)]
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 80_000)
    monkeypatch.setattr(screening, "SHARD_BYTES", 30_000)
    expected, removed = get_expected_and_actual_removals(spark, lines)
    assert removed == expected == set(range(60, 140))


def test_pair_in_multiple_buckets_is_compared_once(monkeypatch):
    pair_counts = []
    real_within_distance = StringBatch.within_distance
    monkeypatch.setattr(
        StringBatch,
        "within_distance",
        lambda *args: pair_counts.append(len(args[1])) or real_within_distance(*args),
    )
    nodes = [0, 1] * 50
    zeros = [0] * 100
    lines = [generate_text(30, 0), perturb_text(generate_text(30, 0), 0)]
    columns = {
        "node": nodes,
        "label": nodes,
        "tile": zeros,
        "inside": zeros,
        "payload": lines * 50,
    }
    table = pa.table(columns | {"key": np.arange(100) // 2})
    edges = collisions._build_tile_forests(
        table, partial(line_dedup._make_edit_verifier, 0.85), 10_000
    )
    assert edges.to_pylist() == [{"a": 0, "b": 1}] * 50
    assert sum(pair_counts) == 1


def test_keeps_one_line_when_near_duplicates_share_a_hot_key(spark):
    line = generate_text(20, "crowd")
    near_duplicates = "".join(
        f"{line} {n}\n" for n in range(2 * screening.HOT_KEY_THRESHOLD)
    )
    deduped_df = dedup_lines(
        create_docs_df(
            spark, {1: near_duplicates, 2: f"{line} x", 3: generate_text(20, 3)}
        )
    )
    assert_rows(
        deduped_df.select("doc_id", "kept"),
        [(1, f"{line} 0\n"), (2, ""), (3, generate_text(20, 3))],
    )


def test_intermediate_line_files_are_deleted_after_search(spark, monkeypatch):
    temp_paths = []

    def spy_screened_members(lines_df, *args):
        temp_paths.extend(lines_df.inputFiles())
        return screening.screened_members(lines_df, *args)

    monkeypatch.setattr(line_dedup, "screened_members", spy_screened_members)
    deduped_df = dedup_lines(
        create_docs_df(
            spark, {1: generate_text(20, 1), 2: perturb_text(generate_text(20, 1), 0)}
        )
    )
    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert_rows(
        deduped_df.select("doc_id", "kept"), [(1, generate_text(20, 1)), (2, "")]
    )


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "a b\nc")] * 2 + [
        (1, "z"),
        (2, "A b.\r\nd"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "kept", "removed"
    )
    expected = [(1, "a b\nc", 0), (2, "d", 1), (None, "c", 0), (3, None, 0), (4, "", 0)]
    actual_df = dedup_lines(docs_df).selectExpr(
        "doc_id", "kept", "size(removed)", "start"
    )
    assert_rows(actual_df, [(*row, "own") for row in expected])
