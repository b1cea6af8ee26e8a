"""Test chunked reading and writing of WARC files. All pages and archives are synthetic."""

import gzip
import io
import zlib
from hashlib import sha1
from pathlib import Path

import pytest

from reelspark.llm import warc
from reelspark.sources.tables import create_literal_table
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import assert_rows

RECORDS_SCHEMA = "record_id bigint, target_uri string, payload binary"

EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nwarc-record-id: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\n"
    b"a: b\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Length: 0\r\n"
    b"WARC-Refers-To: <urn:uuid:elsewhere>\r\nContent-Type: application/http\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Length: 7\r\n"
    b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n\r\naltered\r\n\r\n"
)


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large_payload = generate_text(200_000, 0).encode()
    output_dir = str(tmp_path / "with space")
    payloads = {
        -1: None,
        0: b"",
        1: b"x" * 999,
        2: b"x" * 999,
        3: EXTERNAL_WARC + b"\xff",
    }
    payloads |= {4: large_payload, 5: large_payload}
    payloads |= dict.fromkeys(range(10, 200), b"y" * 1000)
    rows = [
        (n, None if n % 2 else "http://a.net/é \r\nX: 1", payloads[n]) for n in payloads
    ]
    records_df = create_literal_table(
        spark, [*rows, rows[3], (2, None, b"z"), (None, None, b"z")], RECORDS_SCHEMA
    )
    chunks_df = warc.chunk_payloads(
        with_conflicting_columns(records_df, "data", "digest"), 50_000
    )
    written_files = warc.write_archives(chunks_df, output_dir).collect()
    assert sum(file.n_records for file in written_files) == len(payloads)

    chunks_df = warc.read_archives(spark, output_dir, 30_000)
    revisit_targets = dict.fromkeys(range(10, 199), 199) | {4: 5}
    stored_payloads = {}
    numbered_df = chunks_df.select(warc.record_number("record_id"), "chunk_no", "data")
    for n, _, data in sorted(numbered_df.collect()):
        stored_payloads[n] = stored_payloads.get(n, b"") + data
        assert len(data) <= 30_000
    assert stored_payloads == {
        n: b"" if n in revisit_targets else data or b"" for n, data in payloads.items()
    }
    id_cols = map(warc.record_number, ("record_id", "refers_to"))
    payload_cols = ["payload_bytes", "payload_digest", "intact"]
    actual_df = warc.describe_records(chunks_df).select(*id_cols, *payload_cols)
    full_payloads = {n: data or b"" for n, data in payloads.items()}
    digests = {n: sha1(data).hexdigest() for n, data in full_payloads.items()}
    expected = [
        (n, revisit_targets.get(n), len(full_payloads[n]), digests[n], True)
        for n in full_payloads
    ]
    assert_rows(actual_df, expected)

    first_member = zlib.decompressobj(31).decompress(
        next(Path(output_dir).glob("*.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.chunk_payloads(records_df), output_dir)


def test_reads_external_archives_and_rejects_truncated_files(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    actual_df = warc.describe_records(warc.read_archives(spark, str(tmp_path)))
    expected = [("warcinfo", 5, None), ("revisit", None, None), ("resource", 7, False)]
    assert_rows(actual_df.select("record_type", "payload_bytes", "intact"), expected)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC[:-8]))
    with pytest.raises(Exception, match="cut.warc.gz is not a complete WARC file"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reader_yields_chunks_lazily():
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n"
    stream = io.BytesIO(header % 10**12 + b"x" * 10_000)
    chunks = warc._read_records(stream, 100)
    for n_bytes in (100, 200):
        chunk = next(chunks)
        assert (chunk["n_bytes"], chunk["digest"]) == (
            n_bytes,
            sha1(b"x" * n_bytes).hexdigest(),
        )
        assert stream.tell() == len(header % 10**12) + n_bytes
