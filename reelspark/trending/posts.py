"""Filtering of film-related posts, and extraction and ranking of the names they mention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from reelspark.functions.text import contains_word, single_line
from reelspark.functions.times import hour_number, hour_start
from reelspark.operators.phrase_join import find_phrases
from reelspark.operators.ranking import top_overall, top_per_group

# A post is on topic if it contains one of these words.
KEYWORDS = ("movie", "Hollywood", "actor", "actress", "film", "producer")

# A name that contains one of these is a link, a handle or a hashtag.
NOISE_MARKERS = ("http", "@", "#")

# Number of most-mentioned names that count as trending, before noise is filtered out.
MAX_TRENDING_NAMES = 20

# Deduplication key for posts, which may be collected more than once.
POST_COLUMNS = ["post_id", "posted_at", "post_text"]

# Two or more capitalised words. Possessive quantifiers avoid a stack overflow on very long matches.
_NAME_PATTERN = r"[@#]?\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)++"


def filter_on_topic(
    posts: DataFrame, keywords: tuple[str, ...] = KEYWORDS
) -> DataFrame:
    return posts.filter(contains_word("post_text", keywords))


def search_posts(posts: DataFrame, keywords: tuple[str, ...] = KEYWORDS) -> DataFrame:
    """Return deduplicated on-topic posts, with the text on a single line as ``clean_text``."""
    unique_posts = filter_on_topic(posts, keywords).select(POST_COLUMNS).distinct()
    return unique_posts.select(
        "post_id", "posted_at", single_line("post_text").alias("clean_text")
    )


def build_hourly_digest(matched_posts: DataFrame, max_posts: int = 10) -> DataFrame:
    """Concatenate each hour's latest posts from ``search_posts`` into one digest."""
    hourly = matched_posts.withColumn("hour_start", hour_start("posted_at"))
    newest_first = [desc("posted_at"), desc("post_id"), "clean_text"]
    sorted_texts = sort_array(collect_list(struct("rank", "clean_text")))["clean_text"]
    digests = (
        top_per_group(hourly, ["hour_start"], newest_first, max_posts)
        .groupBy("hour_start")
        .agg(
            size(sorted_texts).alias("n_taken"),
            array_join(sorted_texts, "|").alias("digest"),
        )
    )
    totals = hourly.groupBy("hour_start").agg(count("*").alias("n_matching"))
    return totals.join(digests, "hour_start")


def names_in(clean_text: Column | str) -> Column:
    """Extract sequences of capitalised words, including any leading ``@`` or ``#``."""
    return regexp_extract_all(clean_text, lit(_NAME_PATTERN), 0)


def person_mentions(matched_posts: DataFrame) -> DataFrame:
    """Return one row per candidate name in ``search_posts`` output, keeping repeats in a post."""
    names = matched_posts.select(
        "post_id", "posted_at", posexplode(names_in("clean_text"))
    )
    mention_no = (col("pos") + 1).alias("mention_no")
    return names.select("post_id", "posted_at", mention_no, col("col").alias("person"))


def find_credited_mentions(matched_posts: DataFrame, credits: DataFrame) -> DataFrame:
    """Count the posts from ``search_posts`` that contain each credited person's exact name."""
    matches = find_phrases(
        matched_posts.drop("post_id"), "clean_text", credits.select("person")
    )
    return matches.groupBy(col("phrase").alias("person")).agg(
        count("*").alias("n_posts"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
    )


def filter_out_noise(people: DataFrame) -> DataFrame:
    return people.filter(~col("person").rlike("|".join(NOISE_MARKERS)))


def rank_top_people(
    counts: DataFrame, group_cols: Sequence[str] = (), n: int = MAX_TRENDING_NAMES
) -> DataFrame:
    """Take the top ``n`` names by ``mentions``, then filter out noise, leaving gaps in the ranks."""
    order = [desc("mentions"), "person"]
    ranked = (
        top_per_group(counts, group_cols, order, n)
        if group_cols
        else top_overall(counts, order, n)
    )
    return filter_out_noise(ranked).select(*group_cols, "person", "rank", "mentions")


def trending_people(mentions: DataFrame, n: int = MAX_TRENDING_NAMES) -> DataFrame:
    """Apply ``rank_top_people`` across all mentions, regardless of how ``person`` was extracted."""
    return rank_top_people(
        mentions.groupBy("person").agg(count("*").alias("mentions")), n=n
    )


def count_hourly_mentions(mentions: DataFrame) -> DataFrame:
    hourly = mentions.groupBy(hour_start("posted_at").alias("hour_start"), "person")
    return hourly.agg(count("*").alias("mentions"))


def detect_rising_people(
    mentions: DataFrame, min_mentions: int = 3, factor: int = 3
) -> DataFrame:
    """Find hours where a name reaches at least ``factor`` times its previous 24-hour average.

    The window runs over hourly counts, so even a heavily skewed name has only one row per hour.
    """
    person_window = Window.partitionBy("person").orderBy(hour_number("hour_start"))
    trailing_sum = coalesce(
        F.sum("mentions").over(person_window.rangeBetween(-24, -1)), lit(0)
    )
    counts = count_hourly_mentions(filter_out_noise(mentions)).withColumn(
        "previous_mentions", trailing_sum
    )
    current = col("mentions")
    previous = col("previous_mentions")
    return counts.filter(
        (current >= min_mentions) & (24 * current >= factor * previous)
    )


def estimate_frequent_people(
    mentions: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find names with more than ``1 / inverse_support`` of all mentions, using bounded memory.

    Each task keeps one frequent-items sketch, so there is no shuffle by name. Counts are never
    underestimated, and any overestimate is less than half the threshold.
    """
    sketch = expr(
        f"approx_top_k(person, {2 * inverse_support}, {10 * inverse_support})"
    )
    summary = mentions.agg(sketch.alias("leaders"), count("*").alias("total_mentions"))
    estimate_cols = inline("leaders").alias("person", "approx_mentions")
    estimates = summary.select(estimate_cols, "total_mentions")
    return estimates.filter(
        col("approx_mentions") * inverse_support > col("total_mentions")
    )
