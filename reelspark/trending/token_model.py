"""Inference with a pretrained linear token classifier stored as a table of weights."""

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lead,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    when,
)

from reelspark.operators.joins import by_size, skew_join
from reelspark.sources.scratch import stage
from reelspark.trending.entities import merge_tokens_into_entities

# Ties between label scores are broken in this order.
LABELS = ("NONE", "ORG", "PERSON", "PLACE", "WORK")
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

# Only score differences affect the prediction, so votes are stored relative to the first label.
_VOTE_COLUMNS = {
    label_offset: f"vote_{i}"
    for i, label_offset in enumerate(product(LABELS[1:], CONTEXT_OFFSETS))
}

# Features with up to this many values use a broadcast join. Larger ones use a shuffle join.
BROADCAST_VALUES = 200_000

# A sequence of letters, a sequence of digits or any other character, including leading spaces.
_TOKEN_PATTERN = r"(?s)\G *+(?:\p{L}[\p{L}\p{M}]*+|\p{Nd}++|.)"


@dataclass(frozen=True)
class TokenModel:
    """An ``EntityModel`` whose ``weights`` have the schema of the ``entity_model`` table.

    Each row adds ``weight`` to a token's score for ``label`` if the token at relative position
    ``token_offset`` has that ``feature_value``. Tokens get their highest-scoring label, and
    adjacent tokens with the same label are merged into one entity.
    """

    weights: DataFrame

    def __call__(self, texts: DataFrame) -> DataFrame:
        pieces = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
        # Shuffle whole texts, not tokens. A text's tokens stay co-located as weights are joined in.
        texts = by_size(texts, "text_id", growth=4)
        tokens = texts.select("text_id", posexplode(pieces).alias("n", "piece"))
        token_window = Window.partitionBy("text_id").orderBy("n")

        def score_label(label: str) -> Column:
            context_votes = (
                lead(_VOTE_COLUMNS[label, n], n, 0).over(token_window)
                for n in CONTEXT_OFFSETS
                if n
            )
            return sum(context_votes, col(_VOTE_COLUMNS[label, 0]))

        scores = {LABELS[0]: lit(0)} | {
            label: score_label(label) for label in LABELS[1:]
        }
        end = F.sum(length("piece")).over(
            token_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        tokens = self._with_votes(tokens).withColumns(
            scores | {"end_pos": end.cast("int")}
        )
        predicted_label = coalesce(
            *(when(col(name) == greatest(*LABELS), name) for name in LABELS)
        )
        start = col("end_pos") - length(ltrim("piece"))
        labelled = tokens.withColumns(
            {"entity_type": predicted_label, "start_pos": start}
        )
        return merge_tokens_into_entities(
            labelled.filter("entity_type <> 'NONE'"), may_continue=lit(True)
        )

    def _with_votes(self, tokens: DataFrame) -> DataFrame:
        """Add the ``_VOTE_COLUMNS``: each token's score contribution per label and offset."""
        token = ltrim("piece")
        shape = regexp_replace(token, r"(?:\p{Ll}\p{M}*+)++", "x")
        shape = regexp_replace(shape, r"(?:\p{Lu}\p{M}*+)++", "X")
        features = {"word": token, "suffix": right(token, lit(3)), "shape": shape}

        def sum_weights(label: str, offset: int) -> Column:
            condition = f"label = '{label}' AND token_offset = {offset}"
            return expr(f"sum(if({condition}, nvl(weight, 0), 0))")

        relative_weights = (
            (sum_weights(label, offset) - sum_weights(LABELS[0], offset)).alias(name)
            for (label, offset), name in _VOTE_COLUMNS.items()
        )
        feature_weights = self.weights.filter(col("feature").isin(*features))
        grouped_weights = feature_weights.groupBy("feature", "feature_value")
        votes = stage(grouped_weights.agg(struct(*relative_weights).alias("votes")))
        cardinalities = dict(votes.groupBy("feature").count().collect())

        zeros = (lit(0).cast("bigint").alias(name) for name in _VOTE_COLUMNS.values())
        enriched, zero_votes = tokens, struct(*zeros)
        for feature, value in features.items():
            lookup = votes.filter(col("feature") == feature).select(
                "feature_value", "votes"
            )
            if cardinalities.get(feature, 0) <= BROADCAST_VALUES:
                lookup = broadcast(lookup)
            enriched = enriched.withColumn("feature_value", value)
            enriched = skew_join(enriched, lookup, "feature_value", "left")
            enriched = enriched.withColumn(feature, coalesce("votes", zero_votes)).drop(
                "votes"
            )
        totals = (
            reduce(add, (col(feature)[name] for feature in features)).alias(name)
            for name in _VOTE_COLUMNS.values()
        )
        return enriched.select(*tokens.columns, *totals)
