"""Encoding and decoding text columns with a byte-level BPE vocabulary."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Regex, pre_tokenizers

from reelspark.llm import texts
from reelspark.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    limit_batch_bytes,
    iter_sub_batches,
    sub_batch_udf,
)
from reelspark.llm.bpe_automaton import NO_TOKEN, TokenAutomaton, compile_merges
from reelspark.llm.frames import sanitize_utf8
from reelspark.operators.arrays import concat_ranges

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that are split off as a separate word when they follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Number of rows decoded per chunk.
_DECODE_ROWS = 128


def encode_texts(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add a ``token_ids`` column with the encoding of the full ``text``.

    The ids match those of the ``tokenizers`` library without added special tokens; a special token
    that appears literally in a text is encoded as its id. A null or empty text has no tokens, and
    invalid UTF-8 bytes are treated as U+FFFD. Every row is encoded, including duplicates and
    regardless of its id. Other columns are preserved; an existing ``token_ids`` is overwritten.
    """
    encode_udf = sub_batch_udf(tokenizer.encode, "array<int>", BATCH_BYTES // 2)
    return docs.withColumn("token_ids", encode_udf(sanitize_utf8("text")))


def decode_tokens(docs: DataFrame, tokenizer: "Tokenizer") -> DataFrame:
    """Add a ``decoded`` column with the text of ``token_ids``, including special tokens.

    Null lists are empty, null and unknown ids are skipped, and incomplete characters become U+FFFD.
    Every row is decoded. Other columns are preserved; an existing ``decoded`` is overwritten.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        chunks = range(0, len(token_ids), _DECODE_ROWS)
        chunks = [
            tokenizer.decode(token_ids[start : start + _DECODE_ROWS])
            for start in chunks
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    limit_batch_bytes(docs.sparkSession)
    decoded_bytes = arrow_udf(decode_batch, "binary")("token_ids")
    return docs.withColumn("decoded", make_valid_utf8(decoded_bytes.cast("string")))


def load_tokenizer(path: str | None = None) -> "Tokenizer":
    """Load and compile a ``tokenizer.json`` file, by default the one in ``$TOKENIZER_DIR``."""
    path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return _compile_tokenizer(path.read_text(encoding="utf-8"))


@dataclass(frozen=True)
class Tokenizer:
    automaton: TokenAutomaton
    character_classes: np.ndarray
    special_ids: dict[bytes, int]

    def encode(self, contents: pa.Array) -> pa.ListArray:
        """Encode texts by splitting them into words and encoding each distinct word once."""
        words, n_words = zip(
            *(self.split(contents[rows]) for rows in iter_sub_batches(contents))
        )
        words = pa.concat_arrays(words).dictionary_encode()
        tokens, token_bounds = self.automaton.encode(*texts.unpack(words.dictionary))
        n_tokens = np.diff(token_bounds)
        for special_token, token_id in self.special_ids.items():
            if (word_idx := words.dictionary.index(special_token).as_py()) >= 0:
                tokens[token_bounds[word_idx]], n_tokens[word_idx] = token_id, 1
        word_idx = np.asarray(words.indices)
        bounds = texts.lengths_to_bounds(n_tokens[word_idx])[
            texts.lengths_to_bounds(np.concatenate(n_words))
        ]
        return to_list_array(
            tokens[concat_ranges(token_bounds[word_idx], n_tokens[word_idx])], bounds
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        tokens = np.asarray(token_ids.flatten().fill_null(NO_TOKEN))
        bounds = texts.lengths_to_bounds(
            np.asarray(token_ids.value_lengths().fill_null(0))
        )
        return texts.pack(*self.automaton.decode(tokens, bounds))

    def split(self, contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenise texts, returning all words and the word count of each text.

        A word is a special token, a contraction, or a run of letters, numbers, whitespace or other
        characters. The last whitespace character before a word is attached to that word if it is a
        plain space, and becomes a separate word otherwise.
        """
        data, bounds = texts.unpack(contents)
        code_points, byte_offsets = texts.decode_code_points(data)
        special_spans = np.searchsorted(byte_offsets, self._special_spans(data, bounds))
        is_boundary = np.zeros(len(code_points) + 3, bool)
        is_boundary[np.searchsorted(byte_offsets, bounds)] = is_boundary[
            special_spans
        ] = True

        char_class = self.character_classes[code_points]
        is_word_start = is_boundary.copy()
        is_word_start[1 : len(char_class)] |= char_class[1:] != char_class[:-1]
        is_space = char_class == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(char_class)]
        )
        is_word_start[last_space] = True
        is_word_start[last_space[code_points[last_space] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & is_word_start[: len(char_class)]
        )
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        is_word_start[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False

        word_bounds = np.append(
            byte_offsets[is_word_start[: len(char_class)]], len(data)
        )
        return texts.pack(data, word_bounds), np.diff(
            np.searchsorted(word_bounds, bounds)
        )

    def _special_spans(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
        row_ranges = (
            zip(bounds[:-1], bounds[1:])
            if special_tokens and pattern.search(data.data)
            else ()
        )
        spans = [
            match.span()
            for row_range in row_ranges
            for match in pattern.finditer(data.data, *row_range)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


@cache
def _compile_tokenizer(definition: str) -> Tokenizer:
    spec = json.loads(definition)
    _check_supported(spec)
    vocab = spec["model"]["vocab"]
    char_to_byte = _build_byte_alphabet()
    special_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_label = {
        token_id: token.translate(char_to_byte).encode("latin-1")
        for token, token_id in vocab.items()
    }
    id_to_label |= {
        token_id: special_token for special_token, token_id in special_ids.items()
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    labels = [
        id_to_label.get(token_id, b"") for token_id in range(max(id_to_label) + 1)
    ]
    return Tokenizer(
        compile_merges(labels, merges), _build_character_classes(), special_ids
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_option_keys = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += map(model.get, model_option_keys)
    for token in spec["added_tokens"]:
        unsupported_options += map(token.get, ("lstrip", "rstrip", "single_word"))
    core_settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if core_settings != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _build_byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder characters (U+0100 onwards) back to non-printable bytes."""
    non_printable = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(non_printable, 256))


@cache
def _build_character_classes() -> np.ndarray:
    """Return the character class of each code point, using the ``tokenizers`` Unicode version."""
    # Planes 4 and above contain no letters, numbers or whitespace.
    code_points = np.r_[:0xD800, 0xE000:0x40000].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        runs = pre_tokenizers.Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(characters)
        for _, (start, end) in runs:
            classes[code_points[start:end]] = char_class
    return classes
