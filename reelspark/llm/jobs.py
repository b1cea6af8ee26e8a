"""Predefined jobs that each apply one operator to a full table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from reelspark.llm import bpe, warc
from reelspark.llm.decontamination import find_contamination
from reelspark.llm.frames import read_corpus
from reelspark.llm.html_extraction import extract_main_text, fit_block_tree
from reelspark.llm.labelled_pages import generate_labelled_pages
from reelspark.llm.line_dedup import dedup_lines
from reelspark.llm.paragraph_dedup import dedup_paragraphs
from reelspark.llm.quality import fit_quality_model, score_quality
from reelspark.llm.simhash import simhash_groups
from reelspark.llm.suffix_dedup import dedup_substrings
from reelspark.llm.text_stats import COUNT_COLS
from reelspark.llm.url_filter import RULES_SCHEMA, apply_url_rules, extract_page_links
from reelspark.sources.scratch import resolve_output_root
from reelspark.sources.tables import create_literal_table

# URL filter rules for the crawl, as (host, path prefix, action).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by the rule matching its URL or an alias."""
    pages = read_corpus(spark, data_dir, "pages")
    rules = create_literal_table(spark, URL_RULES, RULES_SCHEMA)
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_page_links(pages)
    ).drop("url")


def token_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(vocabulary)
    encoded = bpe.encode_texts(_read_texts(spark, data_dir), tokenizer)
    return bpe.decode_tokens(encoded, tokenizer).select(
        "doc_id",
        _array_length("token_ids").alias("n_tokens"),
        _array_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unique_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line from each document."""
    return _summarize_removed_spans(dedup_lines(_read_texts(spark, data_dir)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        _array_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def unique_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that duplicate earlier text from each document."""
    return _summarize_removed_spans(dedup_paragraphs(_read_texts(spark, data_dir)))


def archive_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    warc_dir = f"{resolve_output_root(spark, root)}/warc"
    records = pages.toDF("record_id", "target_uri", "payload")
    warc.write_archives(warc.chunk_payloads(records), warc_dir)
    return warc.describe_records(warc.read_archives(spark, warc_dir)).select(
        warc.record_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.record_number("refers_to").alias("refers_to"),
        "intact",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = simhash_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    tree = fit_block_tree(generate_labelled_pages(spark))
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def unique_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document counts and a text digest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return dedup_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        _array_length("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its rule-based and classifier filter results."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", *COUNT_COLS, "base_failed", "kept", "p_quality", "p_toxic"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _summarize_removed_spans(docs: DataFrame) -> DataFrame:
    n_removed = coalesce(octet_length("text") - octet_length("kept"), lit(0))
    return docs.select(
        "doc_id",
        col("kept").alias("text"),
        n_removed.cast("bigint").alias("n_removed"),
        _array_length("removed").alias("n_spans"),
    )


def _array_length(column: str) -> Column:
    return size(column).cast("bigint")


def _array_digest(column: Column) -> Column:
    return sha2(array_join(column, ","), 256)
