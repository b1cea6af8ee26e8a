"""Finding benchmark passages in training documents by winnowing (Schleimer et al., 2003)."""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelspark.llm.frames import (
    join_results,
    broadcast_if_small,
    deduplicate_by_id,
    stage,
)
from reelspark.operators.joins import skew_join

# A word is a run of anything but ASCII punctuation, whitespace and control characters. Java
# matches a character class many times faster when it lists characters instead of ranges.
_SEPARATORS = re.sub("[0-9A-Za-z]", "", bytes(range(128)).decode())
_WORD_PATTERN = (
    "[^" + "".join(f"\\x{ord(separator):02x}" for separator in _SEPARATORS) + "]+"
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap_ratio: float = 0.05,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z lower-cased. A
    window is ``window_words`` consecutive words of a benchmark item, or all words of a shorter
    item. ``n_hit`` counts the document's words covered by a matching window, and ``item_ids`` is
    the sorted list of items with a match. A document is contaminated if ``n_hit`` is positive and
    ``n_hit / n_words`` is at least ``min_overlap_ratio``. No match is missed and each is verified
    word for word.

    A null text has no words, and an item without words has no windows. Duplicate items are allowed;
    an item with a null id produces hits but is not listed. Documents are deduplicated by id,
    keeping the longest, and rows with a null id have no hits. Other columns are passed through
    unless they have the same name as one of the four output columns.
    """
    docs = deduplicate_by_id(docs)
    docs_with_counts = docs.withColumn(
        "n_words", F.size(_extract_words()).cast("bigint")
    )
    results = join_results(
        docs_with_counts,
        _find_overlaps(docs, benchmark, window_words, min_overlap_ratio).drop(
            "n_words"
        ),
    )
    return results.withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": coalesce("contaminated", lit(False)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_overlap_ratio: float = 0.05,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the schema unchanged."""
    docs = deduplicate_by_id(docs)
    contaminated = _find_overlaps(
        docs, benchmark, window_words, min_overlap_ratio
    ).filter("contaminated")
    return docs.join(
        contaminated, docs["doc_id"] == contaminated["doc_id"], "left_anti"
    )


def winnow(hashes: Column, span: int) -> Column:
    """Return the fingerprints of a word hash array, each with the ``start`` of its first window.

    Each window of ``span`` words selects its minimum k-gram hash, so texts that share that many
    consecutive words share a fingerprint. A k-gram selected by several windows is emitted once.
    """
    window_size = _winnow_window_size(span)
    kgram_size = span - window_size + 1

    def select_fingerprints(kgram_hashes: Column) -> Column:
        def window_min(start: Column) -> Column:
            return array_min(F.slice(kgram_hashes, start + 1, window_size))

        def is_new_min(start: Column) -> Column:
            boundary_min = least(
                get(kgram_hashes, start - 1), kgram_hashes[start + window_size - 1]
            )
            return (start == 0) | (boundary_min <= window_min(start))

        starts = F.filter(_window_starts(kgram_hashes, window_size), is_new_min)
        return transform(
            starts, lambda n: struct(n.alias("start"), window_min(n).alias("mark"))
        )

    kgram_hashes = transform(
        _window_starts(hashes, kgram_size),
        lambda n: xxhash64(F.slice(hashes, n + 1, kgram_size)),
    )
    return _eval_once(kgram_hashes, select_fingerprints)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_overlap_ratio: float
) -> DataFrame:
    """Return overlap statistics for the documents with at least one hit."""
    benchmark_windows = stage(_build_benchmark_windows(benchmark, window_words))
    n_windows, spans = benchmark_windows.agg(count("*"), collect_set("span")).first()
    spans = sorted(spans) or [window_words]

    def build_lookup(*columns: str) -> DataFrame:
        return broadcast_if_small(
            benchmark_windows.select(*columns).distinct(), n_windows
        )

    fingerprints = _eval_once(
        _hash_words("words"), lambda hashes: concat(*(winnow(hashes, n) for n in spans))
    )
    fingerprinted = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", _extract_words().alias("words")
    )
    # Exploding a plain column uses codegen, which avoids copying the words for every fingerprint.
    # ``inline_outer`` keeps Spark from recomputing the fingerprints to filter out empty arrays.
    fingerprinted = fingerprinted.withColumn("marks", fingerprints).select(
        "doc_id", "words", inline_outer("marks")
    )
    max_window_size = _winnow_window_size(spans[-1])
    fingerprinted = fingerprinted.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "start",
        "mark",
        F.slice("words", col("start") + 1, window_words + max_window_size - 1).alias(
            "context"
        ),
    )
    seeds = skew_join(fingerprinted, build_lookup("mark", "length"), "mark")

    # Extend each seed match to every window that could have selected it, then compare the text.
    candidates = seeds.withColumn(
        "shift", explode(sequence(lit(0), lit(max_window_size - 1)))
    )
    candidates = candidates.select(
        "doc_id",
        "n_words",
        (col("start") + col("shift")).alias("start"),
        "length",
        _normalize_phrase(F.slice("context", col("shift") + 1, "length")).alias(
            "window"
        ),
    )
    hits = stage(
        skew_join(
            candidates,
            build_lookup("window", "length"),
            ["window", "length"],
            "left_semi",
        )
    )

    end = col("start") + col("length")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    n_newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    coverage = hits.withColumn("fresh", n_newly_covered).groupBy("doc_id", "n_words")
    coverage = coverage.agg(F.sum("fresh").alias("n_hit"))
    matched_windows = hits.select("doc_id", "window").distinct()
    matched_items = skew_join(
        matched_windows, build_lookup("window", "item_id"), "window"
    )
    matched_items = matched_items.groupBy("doc_id").agg(
        array_sort(collect_set("item_id")).alias("item_ids")
    )
    is_contaminated = col("n_hit") / col("n_words") >= min_overlap_ratio
    return stage(
        coverage.join(matched_items, "doc_id").withColumn(
            "contaminated", is_contaminated
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return every window of every item, with the fingerprint of its first ``span`` words.

    The spans of short items are rounded down to a power of two, because every distinct span
    requires another winnowing pass over each document.
    """
    length = least(F.size("words"), lit(window_words))
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        F.size("words") > 0
    )
    items = items.select(
        "*", explode(_window_starts(col("words"), length)).alias("start")
    )
    items = items.select(
        "item_id", F.slice("words", col("start") + 1, length).alias("words")
    )
    spans = [
        window_words,
        *(1 << n for n in reversed(range((window_words - 1).bit_length()))),
    ]

    def apply_to_largest_span(func: Callable[[int], Column]) -> Column:
        return coalesce(*(when(F.size("words") >= span, func(span)) for span in spans))

    return items.select(
        "item_id",
        _normalize_phrase(col("words")).alias("window"),
        F.size("words").alias("length"),
        apply_to_largest_span(lit).alias("span"),
        apply_to_largest_span(
            lambda span: winnow(_hash_words("words"), span)[0]["mark"]
        ).alias("mark"),
    )


def _winnow_window_size(span: int) -> int:
    """Return the number of k-grams per window. k covers most of the span to limit false matches."""
    return max(span // 2, 1)


def _extract_words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD_PATTERN), 0)


def _hash_words(words_col: str) -> Column:
    # ``lower`` is faster than ``translate``. It folds more than A-Z, which is fine for fingerprints.
    return transform(words_col, lambda word: xxhash64(lower(word)))


def _normalize_phrase(words: Column) -> Column:
    return translate(array_join(words, " "), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _window_starts(values: Column, size: Column | int) -> Column:
    """Return the zero-based start index of every sliding window of ``size`` values."""
    last_start = F.size(values) - size
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``; Spark would recompute it per element in a lambda."""
    return transform(array(value), lambda x: func(x))[0]
