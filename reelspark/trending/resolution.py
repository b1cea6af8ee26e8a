"""Entity resolution of surnames, handles and name variants to credited people.

Names and posts are matched on normalised tokens of unaccented lower-case letters. A mention
therefore matches the credited name regardless of case, accents, hyphens, line breaks or
``@first_last`` handle formatting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    left,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from reelspark.functions.text import WHITE_SPACE, folded
from reelspark.operators.joins import skew_join
from reelspark.operators.phrase_join import find_candidate_spans
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage

# Generational suffixes, which must not be treated as surnames.
NAME_SUFFIXES = ["jr", "sr", "ii", "iii"]

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"


def resolve_mentions(matched_posts: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per ``mention`` of a credited ``person`` in the output of ``search_posts``.

    ``basis`` records the evidence used to disambiguate candidates: a full name in the
    ``same_post``, full names on the ``same_day``, or the number of ``credits``. ``confidence`` is
    the selected person's share of that evidence.
    """
    posts, aliases = run_concurrently(
        matched_posts.sparkSession,
        lambda: stage(_tokenize_posts(matched_posts)),
        lambda: stage(_build_aliases(credits)),
    )
    matches = stage(_find_longest_matches(posts, aliases))

    short_aliases = aliases.filter("NOT is_full").select("person", "alias")
    full_name_matches = matches.filter("is_full").select(
        "text_no", "day", "credits.person"
    )
    evidence = skew_join(full_name_matches, short_aliases, "person").withColumn(
        "weight", lit(1)
    )
    for basis, join_keys in (
        ("same_post", ["text_no", "alias"]),
        ("same_day", ["day", "alias"]),
    ):
        matches = skew_join(
            matches,
            _select_best_candidate(evidence, join_keys, basis),
            join_keys,
            "left",
        )
    context_choice = when(~col("is_full"), coalesce("same_post", "same_day"))
    resolved = matches.withColumn("choice", coalesce(context_choice, "credits"))
    return resolved.select("post_id", "posted_at", "word_no", "mention", "choice.*")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(folded(text), lit(_WORD_PATTERN), 0)


def _tokenize_posts(posts: DataFrame) -> DataFrame:
    """Split posts into normalised tokens (``atoms``) and raw tokens with trailing separators (``written``)."""
    text = regexp_replace("clean_text", r"https?://\S+", " ")
    return posts.select(
        monotonically_increasing_id().alias("text_no"),
        "post_id",
        "posted_at",
        regexp_extract_all(text, lit(rf"[@#]?{_WORD_PATTERN}[^\p{{L}}@#]*+"), 0).alias(
            "written"
        ),
        _extract_words(text).alias("atoms"),
    )


def _build_aliases(credits: DataFrame) -> DataFrame:
    """Generate each person's name variants, weighted by their number of credits."""
    name = btrim("person", lit(WHITE_SPACE)).alias("person")
    people = credits.groupBy(name).agg(count("*").alias("weight"))
    people = people.withColumn("words", _extract_words(col("person")))
    people = people.withColumn(
        "core", F.filter("words", lambda word: ~word.isin(NAME_SUFFIXES))
    )
    initial = left(col("core")[0], lit(1))
    surname = element_at("core", -1)
    variants = array(
        "words",
        "core",
        array(concat_ws("", "core")),
        array(surname),
        array(initial, surname),
        array(concat(initial, surname)),
    )
    return (
        people.filter(size("core") > 0)
        .select(
            "person",
            "weight",
            posexplode(array_distinct(variants)).alias("form", "atoms"),
        )
        .withColumns({"alias": concat_ws(" ", "atoms"), "is_full": col("form") == 0})
    )


def _select_best_candidate(
    evidence: DataFrame, group_cols: list[str], basis: str
) -> DataFrame:
    """Return each group's top person by ``weight`` and their share, in a struct named ``basis``."""
    totals = evidence.groupBy(*group_cols, "person").agg(
        F.sum("weight").alias("weight")
    )
    best_candidate = struct(
        min_by("person", struct(-col("weight"), "person")).alias("person"),
        lit(basis).alias("basis"),
        (F.max("weight") / F.sum("weight")).alias("confidence"),
    )
    return totals.groupBy(group_cols).agg(best_candidate.alias(basis))


def _find_longest_matches(posts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find the token spans that match an alias, resolving overlaps by leftmost-longest match."""
    start, length = col("word_no"), col("length")
    spans = (
        find_candidate_spans(posts, aliases)
        .withColumn("word_no", col("start") + 1)
        .filter(col("start") + length <= size("atoms"))
        .withColumn("alias", concat_ws(" ", F.slice("atoms", start, length)))
        .withColumn("mention", concat_ws("", F.slice("written", start, length)))
        .drop("atoms", "written")
    )
    matches = skew_join(
        spans, _select_best_candidate(aliases, ["alias", "is_full"], "credits"), "alias"
    )
    # Drop lower-case partial names, which are more likely to be ordinary words.
    matches = matches.filter(col("is_full") | ~col("mention").rlike(r"\A\p{Ll}"))
    post_window = Window.partitionBy("text_no").orderBy(
        start, desc("length"), desc("is_full")
    )
    max_previous_end = F.max(start + length).over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("covered", coalesce(max_previous_end, lit(0)))
        .filter(start >= col("covered"))
        .withColumn("mention", regexp_replace("mention", r"[^\p{L}\p{M}]+\z", ""))
        .withColumn("day", col("posted_at").cast("date"))
    )
