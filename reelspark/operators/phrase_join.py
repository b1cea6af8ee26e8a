"""Join-based phrase matching for dictionaries too large to broadcast.

Texts and phrases are arrays of tokens (``atoms``), such as words. Texts are joined to the
dictionary on each phrase's first token to get candidate start positions and lengths. Only those
spans are looked up, using the whole span as the join key, so phrases that share a first token do
not cause join fan-out.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    struct,
)

from reelspark.functions.text import WORD_CHARACTERS
from reelspark.operators.joins import skew_join
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage


def find_candidate_spans(
    texts: DataFrame,
    phrases: DataFrame,
    may_start: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return a row of ``texts`` per candidate span, with its zero-based ``start`` and ``length``.

    Both DataFrames need an ``atoms`` column. ``texts`` also needs a unique ``text_no`` and should
    be staged.
    """
    phrase_lengths = phrases.groupBy(get("atoms", 0).alias("atom"))
    phrase_lengths = phrase_lengths.agg(collect_set(size("atoms")).alias("lengths"))
    tokens = texts.select(
        "text_no", "atoms", posexplode("atoms").alias("start", "atom")
    )
    if may_start:
        tokens = tokens.filter(may_start(col("start")))
    # Aggregate the start positions first so a long text is shuffled once, not once per position.
    starts = (
        skew_join(tokens.drop("atoms"), phrase_lengths, "atom")
        .groupBy("text_no")
        .agg(collect_list(struct("start", "lengths")).alias("starts"))
    )
    spans = texts.join(starts, "text_no").select(*texts.columns, inline("starts"))
    return spans.withColumn("length", explode("lengths")).drop("lengths")


def _tokenize(text_col: str) -> Column:
    """Split text into whole words and individual non-word characters."""
    return regexp_extract_all(
        text_col, lit(f"[{WORD_CHARACTERS}]++|[^{WORD_CHARACTERS}]"), 0
    )


def _is_word_token(position: Column) -> Column:
    return coalesce(get("atoms", position), lit("")).rlike(rf"\A[{WORD_CHARACTERS}]")


def find_phrases(texts: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """Return one row for each distinct ``phrase`` matched in each row of ``texts``.

    ``phrases`` must have a single column. Matches are exact, may overlap or nest, and must not be
    adjacent to a word character.
    """
    passthrough_cols = [name for name in texts.columns if name != text_col]
    texts_with_id = texts.withColumn("text_no", monotonically_increasing_id())
    texts, phrases = run_concurrently(
        texts.sparkSession,
        lambda: stage(
            texts_with_id.select(
                "text_no", *passthrough_cols, _tokenize(text_col).alias("atoms")
            )
        ),
        lambda: stage(
            phrases.toDF("phrase").distinct().withColumn("atoms", _tokenize("phrase"))
        ),
    )
    start, length = col("start"), col("length")
    span_text = concat_ws("", F.slice("atoms", start + 1, length)).alias("phrase")
    candidates = (
        find_candidate_spans(
            texts, phrases, may_start=lambda position: ~_is_word_token(position - 1)
        )
        .filter(~_is_word_token(start + length))
        .select("text_no", *passthrough_cols, span_text)
    )
    matches = skew_join(candidates, phrases.select("phrase"), "phrase", "left_semi")
    return matches.distinct().drop("text_no")
