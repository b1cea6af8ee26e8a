"""Remove duplicate passages using MinHash LSH over paragraphs."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelspark.llm import texts
from reelspark.llm.collisions import pack_keys
from reelspark.llm.frames import deduplicate_by_id, stage
from reelspark.llm.margins import find_shared_margins
from reelspark.llm.spans import remove_text_spans
from reelspark.llm.units import compute_span_digests, find_duplicate_spans
from reelspark.operators.arrays import concat_ranges


def dedup_paragraphs(
    docs: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 25,
    passage_words: int = 50,
    recall: float = 0.99,
) -> DataFrame:
    """Deduplicate paragraphs, keeping the first in each cluster by ``doc_id`` and position.

    Words are split on ASCII whitespace, with A-Z lowercased. A paragraph has at least ``min_words``
    words and is either one line or consecutive shorter lines up to a blank line. Segments that are
    still too short are merged across blank lines. Paragraphs that collide in a MinHash band match
    if the exact Jaccard similarity of their shingles is at least ``min_similarity``, and clusters
    are the connected components of the matches. The bands are tuned so that a pair exactly at the
    threshold collides with probability ``recall``.

    Paragraph similarity misses passages pasted into a longer paragraph. To catch these, texts are
    also split into content-defined chunks, such that texts sharing ``passage_words`` consecutive
    words share a chunk. Identical chunks also form a cluster. Each run of removed chunks is then
    extended in both directions while its words match those around the first occurrence, so that no
    fragment of the passage remains.

    Adds ``kept``, the remaining text, and ``removed``, the removed byte spans. Duplicates are
    detected on the input text, both across and within documents. Null text stays null. Rows with
    the same id are deduplicated to the longest document, and rows with a null id pass through
    unchanged. Other columns are preserved unless named ``kept`` or ``removed``.
    """
    if not 1 <= shingle_words <= min(min_words, passage_words - 2):
        raise ValueError("Paragraphs and passages must be longer than a shingle")
    band_params = tune_bands(min_similarity, recall)
    matcher = _ParagraphMatcher(
        min_similarity, shingle_words, min_words, passage_words, *band_params
    )
    docs = deduplicate_by_id(docs)
    duplicates = stage(
        find_duplicate_spans(
            docs, matcher.split, _lowercase_paragraphs, matcher.verifier
        )
    )
    margins = find_shared_margins(
        docs, duplicates.filter("keyless"), matcher.period - 1
    )
    return remove_text_spans(docs, duplicates.select(margins.columns).union(margins))


def tune_bands(
    similarity: float, recall: float, max_hashes: int = 100
) -> tuple[int, int]:
    """Return the band count and rows per band, using the longest bands that achieve ``recall``."""
    if not (0 < similarity <= 1 and 0 < recall < 1):
        raise ValueError("The similarity must be in (0, 1] and the recall in (0, 1)")
    for band_rows in range(max_hashes, 0, -1):
        p_match = similarity**band_rows
        n_bands = (
            1 if p_match == 1 else math.ceil(math.log1p(-recall) / math.log1p(-p_match))
        )
        if n_bands * band_rows <= max_hashes:
            return n_bands, band_rows
    raise ValueError(f"{max_hashes} hashes cannot reach that recall")


@dataclass(frozen=True)
class _ParagraphMatcher:
    min_similarity: float
    shingle_words: int
    min_words: int
    passage_words: int
    n_bands: int
    band_rows: int

    @property
    def period(self) -> int:
        """Anchor period: each passage contains a chunk starting in its first ``period`` words."""
        return (self.passage_words - self.shingle_words + 1) // 3

    def split(self, batch: pa.RecordBatch) -> Iterator[dict]:
        data, bounds = texts.unpack(batch["text"])
        words = texts.split_words(data, bounds)
        hashes = texts.hash_spans(texts.ascii_lower(data), words.start, words.end)
        shingles = texts.hash_ngrams(hashes, self.shingle_words)

        def build_spans(start: np.ndarray, stop: np.ndarray, keys: pa.Array) -> dict:
            row_ids = np.searchsorted(words.bounds, start, "right") - 1
            return {
                "doc_id": batch["doc_id"].take(row_ids),
                "start": words.start[start] - bounds[row_ids],
                "end": words.end[stop - 1] - bounds[row_ids],
                "digest": compute_span_digests(
                    hashes, hashes.itemsize * start, hashes.itemsize * stop
                ),
                "keys": keys,
            }

        line_bounds = np.searchsorted(words.start, texts.split_lines(data, bounds)[0])
        start, stop = self._paragraphs(line_bounds, words.bounds)
        yield build_spans(
            start, stop, self._band_keys(shingles, start, stop - self.shingle_words + 1)
        )

        period = self.period
        passage_starts, _ = texts.sliding_windows(words.bounds, self.passage_words)
        start = (
            passage_starts
            + texts.anchor_offsets(shingles, 3 * period, period)[passage_starts]
        )
        start = np.unique(start[np.diff(start, prepend=-1) != 0])
        null_keys = pa.nulls(len(start), pa.binary())
        yield build_spans(start, start + self.passage_words - period + 1, null_keys)

    def _paragraphs(
        self, bounds: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's start and stop word indices, given line and document bounds."""
        blank_lines = bounds[:-1][np.diff(bounds) == 0]
        for breaks in (np.append(doc_bounds, blank_lines), doc_bounds):
            has_min_words = np.diff(bounds) >= self.min_words
            bounds = np.unique(
                np.concatenate(
                    [breaks, bounds[:-1][has_min_words], bounds[1:][has_min_words]]
                )
            )
        has_min_words = np.diff(bounds) >= self.min_words
        return bounds[:-1][has_min_words], bounds[1:][has_min_words]

    def _band_keys(
        self, shingles: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> pa.Array:
        values = np.append(shingles.astype(np.uint32), np.uint32(0))
        segment_bounds = np.column_stack([start, stop]).ravel()
        seeds = texts.mix64(np.arange(self.n_bands * self.band_rows, dtype=np.uint64))
        keys = np.tile(seeds[: self.n_bands], (len(start), 1))
        for multipliers in (seeds.astype(np.uint32) | 1).reshape(
            self.band_rows, self.n_bands
        ):
            min_hashes = [
                np.minimum.reduceat(values * m, segment_bounds)[::2]
                for m in multipliers
            ]
            keys = texts.mix64(keys ^ np.column_stack(min_hashes))
        return pack_keys(keys.ravel(), self.n_bands * np.arange(len(start) + 1))

    def verifier(self, rows: pa.Table, tile_ids: np.ndarray) -> Callable:
        """Build a verifier that checks the exact Jaccard similarity of candidate pairs.

        Shingle ids are disjoint across tiles, so one mask can hold the shingles of all left rows.
        """
        data, bounds = texts.unpack(rows["payload"])
        words = texts.split_words(data, bounds)
        word_ids = texts.span_ids(data, words.start, words.end)
        starts, shingle_bounds = texts.sliding_windows(words.bounds, self.shingle_words)
        row_ids = texts.bounds_to_row_ids(shingle_bounds)
        shingle_ids = texts.dense_ids(
            tile_ids[row_ids],
            *(word_ids[starts + n] for n in range(self.shingle_words)),
        )
        row_shingles = np.sort(row_ids << 32 | shingle_ids)
        row_shingles = row_shingles[np.diff(row_shingles, prepend=-1) != 0]
        shingle_ids, sizes = row_shingles & 0xFFFFFFFF, np.bincount(
            row_shingles >> 32, minlength=len(rows)
        )
        offsets = texts.lengths_to_bounds(sizes)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = np.unique(left)
            in_left = np.zeros(len(shingle_ids), bool)
            in_left[shingle_ids[concat_ranges(offsets[pivots], sizes[pivots])]] = True
            is_shared = in_left[
                shingle_ids[concat_ranges(offsets[right], sizes[right])]
            ]
            n_shared = texts.row_sums(is_shared, texts.lengths_to_bounds(sizes[right]))
            return (
                n_shared / (sizes[left] + sizes[right] - n_shared)
                >= self.min_similarity
            )

        return is_similar


def _lowercase_paragraphs(paragraphs: pa.Array) -> pa.Array:
    data, bounds = texts.unpack(paragraphs)
    return texts.pack(texts.ascii_lower(data), bounds)
