"""Test the BPE automaton against the ``tokenizers`` library and a naive merge implementation."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelspark.llm import bpe, texts
from reelspark.llm.bpe_automaton import compile_merges
from reelspark.sources.tables import create_literal_table
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )


def apply_reference_merges(word: bytes, merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for index in range(len(word)):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_only_canonical_sequences_for_random_merges(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 20:
        left, right = rng.choices([97, 97, 98, *range(256, len(vocab))], k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 8:
            merges.append((left, right, len(vocab)))
            vocab.append(token)
    automaton = compile_merges(vocab, merges)
    pairs = [
        (a, b) for a in (97, 98, *range(256, 276)) for b in (97, 98, *range(256, 276))
    ]
    pairs = [
        pair
        for pair in pairs
        if all(apply_reference_merges(vocab[n], merges) == [n] for n in pair)
    ]
    is_canonical = [
        apply_reference_merges(vocab[a] + vocab[b], merges) == [a, b] for a, b in pairs
    ]
    assert automaton.accepts(*np.array(pairs).T).tolist() == is_canonical

    words = [bytes(rng.choices(b"aab", k=rng.randint(1, 30))) for _ in range(100)]
    tokens, offsets = automaton.encode(*texts.unpack(pa.array(words)))
    actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [apply_reference_merges(word, merges) for word in words]


def test_encoding_matches_reference_tokenizer_on_random_texts(library):
    rng = random.Random(0)
    parts = [*"'' \n\t\xa0\x85\x1c!stdm7½é中́\U0001f600꟎"]
    parts += ["  ", "re", "ll", "ve", "The", "ing"]
    parts += ["<|endoftext|>", "<|endof", "text|>"]
    samples = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(20_000)]
    samples += [
        "".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)
    ]
    expected = [
        encoded.ids
        for encoded in library.encode_batch(samples, add_special_tokens=False)
    ]
    assert bpe.load_tokenizer().encode(pa.array(samples)).to_pylist() == expected


def test_round_trip_with_edge_case_rows(spark, library):
    samples = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        "a" * 200_001,
        generate_text(20_000, 1).replace(" ", ""),
    ]
    rows = [*enumerate(samples), (None, "it's"), (4, "one")]
    docs = with_conflicting_columns(
        create_literal_table(spark, rows, DOCS_SCHEMA), "token_ids", "decoded"
    )
    tokenizer = bpe.load_tokenizer()
    actual = bpe.decode_tokens(bpe.encode_texts(docs, tokenizer), tokenizer)
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", "own")
        for doc_id, text in rows
    ]
    assert_rows(actual.select("doc_id", "token_ids", "decoded", "words"), expected)


def test_decoding_matches_reference_tokenizer_on_arbitrary_ids(spark, library):
    rng = random.Random(1)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 60000], k=n % 9) for n in range(500)
    ]
    df = create_literal_table(
        spark, zip([*id_lists, None, [None, -1]]), "token_ids array<int>"
    )
    actual = [
        row.decoded for row in bpe.decode_tokens(df, bpe.load_tokenizer()).collect()
    ]
    assert actual == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
