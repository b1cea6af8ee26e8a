"""Record linkage between movies and metadata rows, trained on manually curated links.

Candidates come from fuzzy matching on several title variants. A logistic regression scores them on
title similarity, genre overlap, and whether the row is already linked to another movie.

Movies, and metadata rows, with identical matching attributes are grouped, and only the groups are
joined. The cost of a placeholder title therefore depends on its number of distinct genre sets, not
on how many rows share it, and no candidates are dropped.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    lower,
    posexplode,
    regexp_replace,
    size,
    sort_array,
)

from reelspark.functions.numbers import score_desc
from reelspark.functions.text import folded, plain_title, split_and_trim, strip_year
from reelspark.learning.folds import is_held_out
from reelspark.operators.edit_join import match_closest_texts
from reelspark.operators.joins import fan_out_join, skew_join
from reelspark.operators.ranking import first_per_group
from reelspark.session import run_concurrently
from reelspark.sources.scratch import stage

# A movie is left unmatched if its best candidate's probability is below this threshold.
MIN_CONFIDENCE = 0.1

# The suffix stripped for each title variant: the year and what follows it, everything from the
# first parenthesis, and the subtitle as well.
_TITLE_SUFFIX_PATTERNS = (
    r"(?s) \(\d{4}\).*",
    r"(?s)\s*\(.*",
    r"(?s)(?::[^:(]*)?\s*(?:\(.*|\z)",
)

_MOVIE_GROUP_COLS = ["probe", "is_cut", "own_title", "own_genres"]
_METADATA_GROUP_COLS = ["target", "title", "genres", "is_claimed"]


def link_titles(movies: DataFrame, metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Predict ``meta_id`` and ``confidence``, or nulls, for each movie without a training link."""
    training_links = links.filter(isnotnull("meta_id") & ~is_held_out("movie_id"))
    variants, metadata_rows = run_concurrently(
        movies.sparkSession,
        lambda: stage(_build_title_variants(movies, training_links)),
        lambda: stage(_prepare_metadata(metadata, training_links)),
    )
    movie_groups, metadata_groups = _classes(
        variants.filter("probe <> ''"), metadata_rows
    )
    pairs = stage(
        fan_out_join(movie_groups, metadata_groups, "target").withColumn(
            "evidence", _match_features()
        )
    )
    confidence = _fit_match_probability(
        _build_training_examples(pairs, variants, metadata_rows)
    )

    sort_order = [score_desc("confidence"), "meta_id"]
    confident_pairs = pairs.withColumn("confidence", confidence).filter(
        col("confidence") >= MIN_CONFIDENCE
    )
    matches = skew_join(
        variants,
        first_per_group(confident_pairs, _MOVIE_GROUP_COLS, sort_order),
        _MOVIE_GROUP_COLS,
    )
    best_matches = first_per_group(matches, ["movie_id"], sort_order)
    unlinked_movies = variants.filter("taught_id IS NULL").select("movie_id").distinct()
    return unlinked_movies.join(
        best_matches.select("movie_id", "meta_id", "confidence"), "movie_id", "left"
    )


def _genre_set(separator: str) -> Column:
    names = coalesce(split_and_trim(lower("genres"), separator), array())
    return sort_array(array_distinct(names))


def _build_title_variants(movies: DataFrame, training_links: DataFrame) -> DataFrame:
    variants = array_distinct(
        array(
            *(regexp_replace("title", suffix, "") for suffix in _TITLE_SUFFIX_PATTERNS)
        )
    )
    return (
        skew_join(
            movies,
            training_links.withColumnRenamed("meta_id", "taught_id"),
            "movie_id",
            "left",
        )
        .select("*", posexplode(variants).alias("reading", "text"))
        .select(
            "movie_id",
            "taught_id",
            (col("reading") > 0).alias("is_cut"),
            plain_title(folded("text")).alias("probe"),
            strip_year("title").alias("own_title"),
            _genre_set(r"\|").alias("own_genres"),
        )
        .distinct()
    )


def _prepare_metadata(metadata: DataFrame, training_links: DataFrame) -> DataFrame:
    link_counts = training_links.groupBy("meta_id").agg(count("*").alias("n_claims"))
    normalized = metadata.select(
        "meta_id",
        "title",
        plain_title(folded("title")).alias("target"),
        _genre_set(",").alias("genres"),
    )
    normalized = normalized.filter("target <> ''").distinct()
    normalized = skew_join(normalized, link_counts, "meta_id", "left").fillna(
        0, "n_claims"
    )
    return normalized.withColumn("is_claimed", col("n_claims") > 0)


def _classes(
    variants: DataFrame, metadata_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group movies and metadata rows into equivalence classes.

    Returns the movie groups joined to each fuzzy-matched ``target`` title, and the metadata groups
    with their lowest ``meta_id``.
    """
    metadata_groups = metadata_rows.groupBy(_METADATA_GROUP_COLS).agg(
        F.min("meta_id").alias("meta_id")
    )
    targets = stage(metadata_groups.groupBy("target").agg(count("*").alias("n_offers")))
    title_matches = match_closest_texts(
        variants.select("probe"), targets.select("target")
    )
    movie_groups = variants.groupBy(_MOVIE_GROUP_COLS).agg(
        count("taught_id").alias("n_taught")
    )
    return stage(
        skew_join(movie_groups, skew_join(title_matches, targets, "target"), "probe")
    ), stage(metadata_groups)


def _genre_overlap() -> Column:
    n_genres = size(array_union("own_genres", "genres"))
    return size(array_intersect("own_genres", "genres")) / greatest(n_genres, lit(1))


def _match_features() -> Column:
    features = [
        col("own_title") == col("title"),
        col("distance") == 1,
        col("distance") == 2,
        col("is_cut"),
        log("n_offers"),
        col("is_claimed"),
        _genre_overlap() > 0,
        _genre_overlap(),
        size("genres") == 0,
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_training_examples(
    pairs: DataFrame, variants: DataFrame, metadata_rows: DataFrame
) -> DataFrame:
    """Count training examples per feature vector (``evidence``) and ``label``.

    Each pair of groups is a negative example for all of its training movies, except those whose
    linked row is in the metadata group. For these positives, ``is_claimed`` is true only if another
    movie also links to the row.
    """
    links = skew_join(
        variants, metadata_rows.withColumnRenamed("meta_id", "taught_id"), "taught_id"
    )
    positives = skew_join(links, pairs, [*_MOVIE_GROUP_COLS, *_METADATA_GROUP_COLS])
    adjusted_positives = positives.withColumn("is_claimed", col("n_claims") > 1)
    label_counts = (
        pairs.select("evidence", lit(0).alias("label"), col("n_taught").alias("count"))
        .union(positives.select("evidence", lit(0), lit(-1)))
        .union(adjusted_positives.select(_match_features(), lit(1), lit(1)))
    )
    totals = label_counts.groupBy("evidence", "label").agg(
        F.sum("count").alias("count")
    )
    return stage(totals.filter("count > 0"))


def _fit_match_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as a column expression.

    Falls back to an edit distance and genre overlap heuristic unless both labels are present.
    """
    if examples.select("label").distinct().count() < 2:
        return (2 + _genre_overlap()) / (3 * col("distance") + 6)
    regression = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=15, tol=1e-3
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("evidence")))
    terms = (
        col("evidence")[i] * weight
        for i, weight in enumerate(model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
