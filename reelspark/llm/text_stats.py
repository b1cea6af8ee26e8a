"""Exact text statistics used for quality filtering."""

import numpy as np

from reelspark.llm import texts

# Characters that are rare in natural-language text.
SYMBOLS = b"#*$%&|<>"

REPEAT_WORDS = 3

COUNT_COLS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


def compute_text_stats(
    data: np.ndarray, bounds: np.ndarray, words: texts.WordSpans
) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLS`` statistics for each text."""
    is_word_char_start = (data & 0xC0 != 0x80) & ~texts.is_space(data)
    is_symbol = np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": texts.row_sums(is_word_char_start, bounds),
        "n_symbols": texts.row_sums(is_symbol, bounds),
        "n_dup_lines": _count_duplicate_lines(data, bounds, words),
        "n_repeat_words": _count_repeated_words(data, words),
    }


def _count_duplicate_lines(
    data: np.ndarray, bounds: np.ndarray, words: texts.WordSpans
) -> np.ndarray:
    line_bounds, row_ids = texts.split_lines(data, bounds)
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.start, line_bounds)))
    start = line_bounds[non_blank]
    end = line_bounds[non_blank + 1]
    row_ids = row_ids[non_blank]
    line_ids = texts.dense_ids(
        row_ids, texts.span_ids(data, start, end - (data[end - 1] == 0x0A))
    )
    duplicate_row_ids = np.delete(row_ids, np.unique(line_ids, return_index=True)[1])
    return np.bincount(duplicate_row_ids, minlength=len(bounds) - 1)


def _count_repeated_words(data: np.ndarray, words: texts.WordSpans) -> np.ndarray:
    word_ids = texts.span_ids(data, words.start, words.end)
    starts, bounds = texts.sliding_windows(words.bounds, REPEAT_WORDS)
    ngram_ids = texts.dense_ids(
        texts.bounds_to_row_ids(bounds),
        *(word_ids[starts + n] for n in range(REPEAT_WORDS))
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WORDS)
    ] = True
    return texts.row_sums(is_repeated, words.bounds)
