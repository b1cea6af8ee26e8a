"""Person extraction from posts using named entity recognition instead of capitalisation rules."""

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lag,
    monotonically_increasing_id,
    right,
    sort_array,
    struct,
    when,
)

from reelspark.sources.scratch import stage

ENTITY_SCHEMA = (
    "text_id bigint, start_pos int, end_pos int, entity string, entity_type string"
)

# Maps a (text_id, text) DataFrame to one with ENTITY_SCHEMA, e.g. ``TokenModel`` or ``Tagger``.
EntityModel = Callable[[DataFrame], DataFrame]

# Returns the (start, end, type) entity spans for each text in a batch.
SpanFinder = Callable[[list[str]], Iterable[Iterable[tuple[int, int, str]]]]


def extract_person_entities(matched_posts: DataFrame, model: EntityModel) -> DataFrame:
    """Run ``model`` on the output of ``search_posts`` and return one row per person mention.

    The trending jobs can use this in place of ``person_mentions``.
    """
    posts = stage(matched_posts.withColumn("text_id", monotonically_increasing_id()))
    entities = model(posts.select("text_id", col("clean_text").alias("text")))
    persons = entities.where(col("entity_type") == "PERSON").withColumnRenamed(
        "entity", "person"
    )
    return persons.join(posts, "text_id").select(
        "post_id", "posted_at", "start_pos", "end_pos", "person"
    )


def wrap_python_model(load_model: Callable[[], SpanFinder]) -> EntityModel:
    """Wrap a Python model for batch inference on the executors, loading it once per task."""

    def predict_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find_spans = load_model()
        for batch in batches:
            texts = batch["text"].tolist()
            rows = [
                (text_id, start, end, text[start:end], entity_type)
                for text_id, text, spans in zip(
                    batch["text_id"], texts, find_spans(texts)
                )
                for start, end, entity_type in spans
            ]
            if rows:
                yield pd.DataFrame(rows)

    return lambda texts: texts.mapInPandas(predict_batches, ENTITY_SCHEMA)


def merge_tokens_into_entities(tokens: DataFrame, may_continue: Column) -> DataFrame:
    """Merge adjacent tokens of the same ``entity_type`` into entities with ``ENTITY_SCHEMA``.

    Each token needs an index ``n``, start and end positions, and a ``piece`` holding its text with
    any leading whitespace.
    """
    token_window = Window.partitionBy("text_id").orderBy("n")
    continues_previous = (lag("n").over(token_window) == col("n") - 1) & (
        lag("entity_type").over(token_window) == col("entity_type")
    )
    is_span_start = when(may_continue & continues_previous, 0).otherwise(1)
    spans = tokens.withColumn("span", is_span_start).withColumn(
        "span", F.sum("span").over(token_window)
    )
    span_text = array_join(sort_array(collect_list(struct("n", "piece")))["piece"], "")
    start, end = F.min("start_pos"), F.max("end_pos")
    entities = spans.groupBy("text_id", "span", "entity_type").agg(
        start.alias("start_pos"),
        end.alias("end_pos"),
        right(span_text, end - start).alias("entity"),
    )
    return entities.select("text_id", "start_pos", "end_pos", "entity", "entity_type")
