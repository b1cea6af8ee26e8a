"""Test the built-in corpus jobs on sample and empty tables."""

import html
import os
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reelspark.llm import bpe, expected, jobs
from tests.llm import brute_force
from tests.support import assert_rows, read_rows, run_sql

pytestmark = pytest.mark.usefixtures("scalable_writes")

ALL_JOBS = [
    jobs.url_verdicts,
    jobs.token_round_trip,
    jobs.unique_lines,
    jobs.benchmark_overlap,
    jobs.unique_paragraphs,
    jobs.archive_round_trip,
    jobs.near_duplicate_groups,
    jobs.main_texts,
    jobs.unique_substrings,
    jobs.quality_verdicts,
]


@pytest.fixture(scope="module")
def docs(small_dir) -> dict:
    return {row[0]: row[1] for row in read_rows(small_dir, "documents")}


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize("job", ALL_JOBS)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, job):
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.benchmark_overlap, expected.BENCHMARK_OVERLAP_SQL),
        (jobs.archive_round_trip, expected.ARCHIVE_ROUND_TRIP_SQL),
    ],
    ids=["benchmark_overlap", "archive_round_trip"],
)
def test_matches_reference_sql(spark, small_dir, job, sql):
    actual, (columns, rows) = job(spark, small_dir), run_sql(small_dir, sql)
    assert actual.columns == columns
    assert_rows(actual, rows)


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.benchmark_overlap])
def test_native_jobs_use_no_python_udfs(spark, small_dir, monkeypatch, job):
    df_class, dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: dfs.append(df) or get_writer(df))
    )
    dfs.append(job(spark, small_dir))
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert not re.search("Python|Pandas|Arrow", plans)


def test_url_verdicts(spark, small_dir):
    rows = []
    for page_id, url, _ in read_rows(small_dir, "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (domain + prefix, action)
            for domain, prefix, action in jobs.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        rows.append((page_id, host, path, *rule, None))
    assert_rows(jobs.url_verdicts(spark, small_dir), rows)


def test_token_round_trip(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{bpe.DEFAULT_VOCABULARY}"
    )
    ids = {n: tokenizer.encode(text).ids for n, text in docs.items()}
    rows = [
        (n, len(ids[n]), sha256_hex(",".join(map(str, ids[n]))), sha256_hex(docs[n]))
        for n in docs
    ]
    assert_rows(jobs.token_round_trip(spark, small_dir), rows)


def test_near_duplicate_groups(spark, small_dir, docs):
    fingerprints = {n: brute_force.simhash(text) for n, text in docs.items()}
    groups = brute_force.simhash_components(fingerprints)
    rows = [(n, f"{fingerprints[n]:016x}", groups[n]) for n in docs]
    assert_rows(jobs.near_duplicate_groups(spark, small_dir), rows)


def test_main_texts(spark, small_dir):
    rows = []
    for page_id, url, page in read_rows(small_dir, "pages"):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        rows.append((page_id, url, text, len(text)))
    assert_rows(jobs.main_texts(spark, small_dir), rows)


def test_unique_substrings(spark, small_dir, docs):
    rows = [
        (
            n,
            len(docs[n].encode()),
            len(docs[n].encode()) - len(retained),
            len(spans),
            sha256_hex(retained),
        )
        for n, (retained, spans) in brute_force.remove_duplicate_substrings(
            docs, 100
        ).items()
    ]
    assert_rows(jobs.unique_substrings(spark, small_dir), rows)


def test_removes_duplicate_lines(spark, small_dir):
    actual = jobs.unique_lines(spark, small_dir).collect()
    lines = [
        line
        for row in actual
        for line in row.text.split("\n")
        if re.search(r"\w", line)
    ]
    assert len(lines) == len(set(lines)) > 1000


def test_removes_spans_from_every_document_with_duplicate_50_gram(
    spark, small_dir, docs
):
    first_seen, duplicate_ngram_ids = {}, set()
    for n in sorted(docs):
        for ngram in zip(*(docs[n].split()[offset:] for offset in range(50))):
            if first_seen.setdefault(ngram, n) != n:
                duplicate_ngram_ids.add(n)
    modified_ids = {
        row.doc_id
        for row in jobs.unique_paragraphs(spark, small_dir).collect()
        if row.n_spans
    }
    duplicate_substring_ids = {
        n
        for n, (_, spans) in brute_force.remove_duplicate_substrings(docs, 70).items()
        if spans
    }
    assert set() < duplicate_ngram_ids <= modified_ids <= duplicate_substring_ids


def test_quality_verdicts(spark, small_dir, docs):
    actual = jobs.quality_verdicts(spark, small_dir).collect()
    expected_stats = {
        n: brute_force.compute_text_stats(text) for n, text in docs.items()
    }
    assert {row[0]: row[1:7] for row in actual} == expected_stats
    assert not any(row.kept and row.base_failed for row in actual)
