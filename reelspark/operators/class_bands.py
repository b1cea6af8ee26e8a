"""Find candidate feature sets for a query's top-k results, pruning by score upper bounds."""

import numpy as np

from reelspark.functions.numbers import SCORE_SCALE
from reelspark.operators.arrays import top_k_columns, quantize_scores

# One in SEED_SHARE classes (at least MIN_SEEDS) is scored per query to set the initial threshold.
SEED_SHARE = 24
MIN_SEEDS = 192

# The maximum band size is the larger of BAND_CLASSES and the class count divided by MANY_BANDS.
BAND_CLASSES = 64
MANY_BANDS = 256


class ClassBands:
    """Group similar classes into bands, each with an upper bound on its classes' scores.

    ``feature_mask`` is a boolean class-by-feature matrix. Ties go to the lowest class index.
    ``n_scored`` counts the scores and bounds that have been computed.
    """

    def __init__(self, feature_mask: np.ndarray, scale: np.ndarray):
        self._has = feature_mask.astype(float)
        self._values = feature_mask * scale[:, None]
        self.n_scored = 0

        # Seed with feature-rich classes, which tend to score best, and low indices, which win ties.
        sizes = feature_mask.sum(axis=1)
        frequencies = feature_mask.sum(axis=0)
        n_seeds = max(len(feature_mask) // SEED_SHARE, MIN_SEEDS)
        top_classes = np.argsort(-sizes * scale, kind="stable")[: n_seeds * 2 // 3]
        self._seeds = np.union1d(
            top_classes, np.arange(len(feature_mask))[: n_seeds // 3]
        )

        sort_keys = np.column_stack([sizes, feature_mask[:, np.argsort(frequencies)]])
        order = np.lexsort(sort_keys.T[::-1])
        splits = _find_split_points(
            sort_keys[order], max(BAND_CLASSES, len(feature_mask) // MANY_BANDS)
        )
        self._bands = np.split(order, splits) if len(feature_mask) else []
        offsets = np.cumsum([0, *map(len, self._bands)])[:-1]

        def reduce_bands(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.reduceat(values[order], offsets).astype(float)

        self._common = reduce_bands(np.logical_and, feature_mask)
        self._any = reduce_bands(np.logical_or, feature_mask)
        self._room = reduce_bands(np.maximum, sizes) - self._common.sum(axis=1)
        self._scales = reduce_bands(np.minimum, scale[:, None]), reduce_bands(
            np.maximum, scale[:, None]
        )
        self._first_class = reduce_bands(
            np.minimum, np.arange(len(feature_mask))[:, None]
        )

    def contenders(
        self,
        weights: np.ndarray,
        query_mask: np.ndarray,
        excluded: tuple,
        k: int,
        min_overlap: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, class, score) arrays for a superset of each query's top ``k`` classes.

        Includes every class outranked by fewer than ``k`` classes that have no exclusions.
        ``weights`` and ``query_mask`` are query-by-feature matrices. ``excluded`` lists the
        (queries, classes) with exclusions: these may be candidates but do not count toward ``k``.
        """
        threshold, kth_class = self._first_bars(
            weights, query_mask, excluded, k, min_overlap
        )
        should_scan = quantize_scores(self._bounds(weights)) >= threshold + (
            self._first_class > kth_class
        )
        if min_overlap:
            should_scan &= self._any @ query_mask.T >= min_overlap

        candidates = [(kth_class[:0], kth_class[:0], threshold[:0])]
        min_score = (threshold - 1) / SCORE_SCALE
        for class_ids, scan_mask in zip(self._bands, should_scan):
            queries = np.flatnonzero(scan_mask)
            scores = self._values[class_ids] @ weights.take(queries, axis=0).T
            self.n_scored += scores.size + len(weights)
            is_candidate = scores >= min_score[queries]
            if min_overlap:
                is_candidate &= (
                    self._has[class_ids] @ query_mask[queries].T >= min_overlap
                )
            flat_idx = np.flatnonzero(is_candidate)
            class_idx, query_idx = np.divmod(flat_idx, max(len(queries), 1))
            candidates.append(
                (queries[query_idx], class_ids[class_idx], scores.take(flat_idx))
            )
        query_idx, class_ids, score = map(np.concatenate, zip(*candidates))
        qualifies = quantize_scores(score) >= threshold[query_idx] + (
            class_ids > kth_class[query_idx]
        )
        return query_idx[qualifies], class_ids[qualifies], score[qualifies]

    def _first_bars(
        self, weights, query_mask, excluded: tuple, k: int, min_overlap: int
    ) -> tuple:
        """Return the quantized score and class index of each query's ``k``-th best seed."""
        if len(self._seeds) < k:
            return np.full(len(weights), -np.inf), np.zeros(len(weights), int)
        scores = weights @ self._values[self._seeds].T
        self.n_scored += scores.size
        if min_overlap:
            scores[query_mask @ self._has[self._seeds].T < min_overlap] = -np.inf
        query_idx, class_ids = excluded
        is_seed = np.isin(class_ids, self._seeds)
        scores[query_idx[is_seed], np.searchsorted(self._seeds, class_ids[is_seed])] = (
            -np.inf
        )
        kth_idx = top_k_columns(scores, k)[:, -1]
        return (
            quantize_scores(scores[np.arange(len(kth_idx)), kth_idx]),
            self._seeds[kth_idx],
        )

    def _bounds(self, weights: np.ndarray) -> np.ndarray:
        """Compute an upper bound on the class scores for each band and query.

        A class has the band's common features and at most ``_room`` optional ones. For any cutoff,
        those add at most ``_room * cutoff`` plus the total excess of all optional weights over it.
        """
        optional = self._any - self._common
        max_gains = np.inf
        sorted_weights = -np.sort(-np.pad(weights.clip(0), ((0, 0), (0, 8))), axis=1)
        for cutoff in sorted_weights.T[[1, 2, 3, 4, 6, -1]]:
            excess = optional @ np.maximum(weights.T - cutoff, 0)
            max_gains = np.minimum(max_gains, excess + np.outer(self._room, cutoff))
        unscaled_bounds = self._common @ weights.T + max_gains + 1e-9
        return np.maximum(*(unscaled_bounds * scale for scale in self._scales))


def _find_split_points(sort_keys: np.ndarray, max_size: int) -> list[int]:
    """Return indices that split sorted rows into ranges of at most ``max_size`` rows.

    Each range is split where adjacent rows share the shortest common prefix.
    """
    differs = np.pad(
        sort_keys[1:] != sort_keys[:-1], ((0, 0), (0, 1)), constant_values=True
    )
    prefix_lengths = differs.argmax(axis=1)
    splits = []
    ranges = [(0, len(sort_keys))]
    for start, stop in ranges:
        if stop - start > max_size:
            lengths = prefix_lengths[start : stop - 1]
            candidates = np.flatnonzero(lengths == lengths.min())
            splits.append(start + 1 + candidates[len(candidates) // 2])
            ranges += [(start, splits[-1]), (splits[-1], stop)]
    return sorted(splits)
