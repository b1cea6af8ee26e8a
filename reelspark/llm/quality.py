"""Document quality scoring with heuristic rules and a calibrated n-gram classifier."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    var_pop,
    xxhash64,
)

from reelspark.llm import texts
from reelspark.llm.batches import (
    to_struct_array,
    map_sub_batches,
    iter_sub_batches,
    sub_batch_udf,
)
from reelspark.llm.frames import deduplicate_by_id, stage, sanitize_utf8, flatten_struct
from reelspark.llm.text_stats import COUNT_COLS, compute_text_stats
from reelspark.operators.arrays import concat_ranges
from reelspark.operators.joins import bucket, spread

# Maps each label column to its default probability, used when no classifier can be fit for it.
LABELS = {"quality": 0.99, "toxic": 0.01}

WORD_NGRAM_SIZES = (1, 2)
CHAR_NGRAM_SIZES = (2, 4)
SLOT_BITS = 20

# Labelled documents are split into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 4

# Feature selection thresholds for a hash slot: its minimum document frequency in the training set,
# and the minimum z-score of its correlation with the label.
_MIN_DOCUMENTS = 3
_MIN_EVIDENCE = 4.0

# Added to the text length to avoid extreme frequencies in very short texts.
_LENGTH_SMOOTHING = 20


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights for hashed n-gram features, plus a bias, for each label in ``LABELS``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_quality: float = 0.5,
    max_toxic: float = 0.7,
) -> DataFrame:
    """Add text statistics, the probabilities ``p_quality`` and ``p_toxic``, and filter flags.

    Words are split on ASCII whitespace. The statistics are ``n_words``; ``word_chars``, the code
    points in words; ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier
    line; and ``n_repeat_words``, the words in trigrams that occur more than once in the text.
    ``base_failed`` flags texts with too few words or too much repetition. ``kept`` flags the
    remaining texts whose probabilities meet both thresholds.

    Null text has no words and fails. Every row is scored, including rows with null or duplicate
    ids. Input columns are preserved unless an output column has the same name.
    """
    fields = [f"{name} bigint" for name in COUNT_COLS] + [
        f"p_{label} double" for label in LABELS
    ]
    score_udf = sub_batch_udf(partial(_score_texts, model), ", ".join(fields))
    docs = flatten_struct(docs, score_udf(sanitize_utf8("text")))
    n_words = col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_model = (col("p_quality") >= min_quality) & (col("p_toxic") <= max_toxic)
    return docs.withColumns(
        {"base_failed": fails_rules, "kept": ~fails_rules & passes_model}
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 10_000, max_features: int = 512
) -> QualityModel:
    """Train a logistic regression for each of the 0/1 columns ``quality`` and ``toxic``.

    Samples at most ``max_rows`` labelled documents by id hash. Spark selects the ``max_features``
    hash slots most correlated with each label, which bounds the size of the feature matrix on the
    driver. Scores are then calibrated on held-out documents with Platt scaling (Platt, 1999).

    Null labels and labels without a matching document are ignored, and duplicates are averaged.
    With no usable labels, or only one class, the model accepts every document.
    """
    docs = deduplicate_by_id(docs.select("doc_id", sanitize_utf8("text").alias("text")))
    label_means = [avg(col(name).cast("double")).alias(name) for name in LABELS]
    doc_labels = (
        labels.groupBy("doc_id").agg(*label_means).join(docs, "doc_id", "left_semi")
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    held_out = bucket(CALIBRATION_FOLDS, "doc_id", lit("fold")) == 0
    sample = docs.join(broadcast(doc_labels), "doc_id").withColumn("held_out", held_out)
    sample = stage(spread(sample, "doc_id"))

    slots_by_label = _select_features(sample.filter("NOT held_out"), max_features)
    slots = np.unique(np.concatenate(slots_by_label))
    schema = (
        "doc_id bigint, held_out boolean, quality double, toxic double, rates binary"
    )
    rows = sorted(
        map_sub_batches(
            sample, "text", partial(_featurize_batch, slots), schema
        ).collect()
    )

    weights = np.zeros((len(slots), len(LABELS)))
    bias = np.array([np.log(prior / (1 - prior)) for prior in LABELS.values()])
    for i, name in enumerate(LABELS):
        cols, labelled = np.searchsorted(slots, slots_by_label[i]), [
            r for r in rows if r[name] is not None
        ]
        if len(cols):
            rates = np.array(
                [np.frombuffer(r.rates, np.float16)[cols] for r in labelled], np.float32
            )
            target, is_held_out = (
                np.array([r[column] for r in labelled]) for column in (name, "held_out")
            )
            weights[cols, i], bias[i] = _fit_calibrated(rates, target, is_held_out)
    return QualityModel(slots, weights, bias)


def _hash_ngrams(
    data: np.ndarray, bounds: np.ndarray, words: texts.WordSpans
) -> Iterator[tuple]:
    """Yield the hash slot at each start position and the text bounds, per n-gram type and size.

    N-grams that would extend past the end of their text map to slot 0, which is never a feature.
    """
    code_points, byte_offsets = texts.decode_code_points(data)
    sequences = [
        (
            texts.hash_spans(data, words.start, words.end).astype(np.uint32),
            words.bounds,
        ),
        (code_points, np.searchsorted(byte_offsets, bounds)),
    ]
    for (tokens, token_bounds), sizes in zip(
        sequences, (WORD_NGRAM_SIZES, CHAR_NGRAM_SIZES)
    ):
        hashes = np.ones(len(tokens), np.uint32)
        for size in range(1, max(sizes) + 1):
            next_tokens = tokens[size - 1 :]
            hashes[: len(next_tokens)] ^= next_tokens
            hashes *= np.uint32(0x9E3779B1)
            if size in sizes:
                slots = hashes >> (32 - SLOT_BITS)
                n_incomplete = np.minimum(np.diff(token_bounds), size - 1)
                slots[concat_ranges(token_bounds[1:] - n_incomplete, n_incomplete)] = 0
                yield slots, token_bounds


def _compute_slot_rates(
    slots: np.ndarray, data: np.ndarray, bounds: np.ndarray, words
) -> np.ndarray:
    """Return the square root of each given slot's relative frequency in each text."""
    slot_to_col = np.zeros(1 << SLOT_BITS, np.uint16)
    slot_to_col[slots] = np.arange(1, len(slots) + 1)
    rates = np.zeros((len(bounds) - 1, len(slots) + 1), np.float32)
    for feature_ids, token_bounds in _hash_ngrams(data, bounds, words):
        feature_ids = slot_to_col.take(feature_ids)
        hits = np.flatnonzero(feature_ids != 0)
        flat_idx = (
            texts.bounds_to_row_ids(np.searchsorted(hits, token_bounds))
            * rates.shape[1]
            + feature_ids[hits]
        )
        counts = np.bincount(flat_idx, minlength=rates.size).reshape(rates.shape)
        rates += counts / (np.diff(token_bounds)[:, None] + _LENGTH_SMOOTHING)
    return np.sqrt(rates[:, 1:])


def _score_texts(model: QualityModel, contents: pa.Array) -> pa.StructArray:
    data, bounds = texts.unpack(contents)
    words = texts.split_words(data, bounds)
    probs = _sigmoid(
        _compute_slot_rates(model.slots, data, bounds, words) @ model.weights
        + model.bias
    )
    probs = {f"p_{label}": probs[:, i] for i, label in enumerate(LABELS)}
    return to_struct_array(**compute_text_stats(data, bounds, words), **probs)


def _featurize_batch(slots: np.ndarray, batch: pa.RecordBatch) -> Iterator[dict]:
    data, bounds = texts.unpack(batch["text"])
    rates = _compute_slot_rates(slots, data, bounds, texts.split_words(data, bounds))
    packed = [row.tobytes() for row in rates.astype(np.float16)]
    yield {name: batch[name] for name in ("doc_id", "held_out", *LABELS)} | {
        "rates": packed
    }


def _select_features(sample: DataFrame, max_features: int) -> list[np.ndarray]:
    """Return the hash slots whose frequencies are most correlated with each label."""
    label_values = sample.select(posexplode(array(*LABELS)).alias("label", "y"))
    label_stats = label_values.groupBy("label").agg(
        count("y").alias("n"), avg("y").alias("mean"), var_pop("y").alias("variance")
    )
    schema = "label bigint, slot bigint, present double, x double, xx double, xy double"
    # Each task pre-aggregates its rows, so repartition first to skip Spark's map-side aggregation.
    sums = (
        sample.mapInArrow(_accumulate_slot_stats, schema)
        .repartition("slot")
        .groupBy("label", "slot")
    )
    sums = sums.agg(*(F.sum(name).alias(name) for name in ("present", "x", "xx", "xy")))
    z_score = expr(
        "try_divide(abs(xy - x * mean), sqrt(abs(xx - x * x / n) * variance))"
    )
    scored = sums.join(broadcast(label_stats), "label").withColumn(
        "evidence", F.round(z_score, 6)
    )
    scored = stage(
        scored.filter(f"present >= {_MIN_DOCUMENTS} AND evidence >= {_MIN_EVIDENCE}")
    )

    def get_top_slots(label: int) -> np.ndarray:
        ranked = scored.filter(col("label") == label).orderBy(desc("evidence"), "slot")
        return np.array(sorted(row.slot for row in ranked.take(max_features)), int)

    return [get_top_slots(label) for label in range(len(LABELS))]


def _accumulate_slot_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums for computing the slot-label correlations."""
    sums = np.zeros((len(LABELS), 4, 1 << SLOT_BITS))
    for sub_batch in (
        batch[rows] for batch in batches for rows in iter_sub_batches(batch["text"])
    ):
        data, bounds = texts.unpack(sub_batch["text"])
        for slots, token_bounds in _hash_ngrams(
            data, bounds, texts.split_words(data, bounds)
        ):
            keys, counts = np.unique(
                texts.bounds_to_row_ids(token_bounds) << 32 | slots, return_counts=True
            )
            row, slot = keys >> 32, keys & 0xFFFFFFFF
            x = np.sqrt(counts / (np.diff(token_bounds)[row] + _LENGTH_SMOOTHING))
            for label_sums, name in zip(sums, LABELS):
                y = sub_batch[name].to_numpy(zero_copy_only=False)[row]
                is_valid = ~np.isnan(y) & (slot > 0)
                for total, term in zip(label_sums, (np.ones(len(x)), x, x * x, x * y)):
                    np.add.at(total, slot[is_valid], term[is_valid])
    for label, label_sums in enumerate(sums):
        for slot in np.array_split(np.flatnonzero(label_sums[0]), 16):
            terms = dict(zip(("present", "x", "xx", "xy"), label_sums[:, slot]))
            yield pa.record_batch(
                {"label": np.full(len(slot), label), "slot": slot} | terms
            )


def _fit_calibrated(
    rates: np.ndarray, target: np.ndarray, held_out: np.ndarray
) -> tuple:
    """Fit and calibrate a classifier, returning weights and a bias for the unscaled rates."""
    mean = rates[~held_out].mean(axis=0)
    scale = rates[~held_out].std(axis=0) + 1e-9
    scaled = (rates - mean) / scale
    # Overlapping n-grams are correlated, so the L2 penalty grows with the feature count. This avoids
    # overfitting to noisy labels, and calibration corrects the resulting underconfidence.
    weights, bias = _fit_logistic_regression(
        scaled[~held_out], target[~held_out], penalty=rates.shape[1]
    )
    n_pos = target[held_out].sum()
    n_neg = (1 - target[held_out]).sum()
    if n_pos and n_neg:
        smoothed_target = np.interp(
            target[held_out], (0, 1), (1 / (n_neg + 2), 1 - 1 / (n_pos + 2))
        )
        logits = scaled[held_out] @ weights + bias
        (slope,), intercept = _fit_logistic_regression(
            logits[:, None], smoothed_target, penalty=0.01
        )
        weights = slope * weights
        bias = slope * bias + intercept
    return weights / scale, bias - mean @ (weights / scale)


def _fit_logistic_regression(
    features: np.ndarray, target: np.ndarray, penalty: float
) -> tuple:
    """Fit an L2-regularized logistic regression using Newton's method with step halving."""
    features = np.column_stack([features, np.ones(len(features), features.dtype)])
    ridge = np.append(np.full(features.shape[1] - 1, penalty), 1e-6)

    def compute_loss(weights: np.ndarray) -> float:
        logits = (features @ weights.astype(features.dtype)).astype(float)
        return (
            np.logaddexp(0, logits) - target * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights.astype(features.dtype))
        gradient = (
            features.T @ (probs - target).astype(features.dtype) + ridge * weights
        )
        weighted = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(weighted.T @ weighted + np.diag(ridge), gradient)
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - new_loss < 1e-3:
            break
    return weights[:-1], weights[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
