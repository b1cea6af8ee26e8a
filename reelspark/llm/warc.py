"""Read and write WARC archives as a table of payload chunks.

A payload is a sequence of rows keyed by (``record_id``, ``chunk_no``). Each row holds the running
length and SHA-1, so the last chunk has the values for the whole payload. Neither the writer nor
the reader holds more of a record in memory than one batch of chunks.
"""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelspark.llm.batches import BATCH_BYTES, SUB_BATCH_ROWS, limit_batch_bytes
from reelspark.llm.frames import deduplicate_by_id, stage
from reelspark.operators.joins import skew_join, spread
from reelspark.sources import files

CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = (
    "chunk_no int, data binary, n_bytes bigint, digest string, is_last boolean"
)
_HEADERS_SCHEMA = (
    "record_type string, target_uri string, refers_to string, stated_digest string"
)

_ID_PREFIX = "urn:record:"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F)).decode()


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with an integer ``record_id``, a ``target_uri`` and a ``payload`` into chunks.

    A null or empty payload produces one empty chunk. Records are deduplicated by id, keeping the
    longest payload, and rows with a null id are dropped. Other columns are ignored.
    """

    def split_record(record: dict) -> Iterator[dict]:
        payload = pa.BufferReader(record.pop("payload") or b"")
        for chunk in _iter_chunks(payload, payload.size(), chunk_bytes):
            yield record | chunk

    payload = col("payload").cast("binary")
    records = records.select(col("record_id").cast("bigint"), "target_uri", payload)
    records = deduplicate_by_id(
        records.where("record_id IS NOT NULL"), "record_id", "payload"
    )
    return _flat_map(
        records, split_record, f"record_id bigint, target_uri string, {_CHUNK_SCHEMA}"
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
    content_type: str = "text/html; charset=utf-8",
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files, and return each file's ``path`` and ``n_records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by length and digest: the record
    with the largest id is written as a response and the rest as revisit records. A null target URI
    is written as ``about:blank``, and empty input produces no files. ``output_dir`` must be new or
    empty. Files are renamed into place only when complete, so task retries create no duplicates.
    """
    spark = chunks.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = files.qualify_path(spark, output_dir)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    payload_stats = chunks.where("is_last").selectExpr(
        "record_id", "n_bytes AS size", "digest AS sha1"
    )
    payload_stats = stage(payload_stats)
    originals = payload_stats.where(col("size") >= min_revisit_bytes).groupBy(
        "size", "sha1"
    )
    originals = originals.agg(F.max("record_id").alias("original"))
    index = skew_join(payload_stats, originals, ["size", "sha1"], "left")
    index = index.withColumn("original", nullif("original", "record_id"))
    n_files = math.ceil((payload_stats.agg(F.sum("size")).first()[0] or 0) / file_bytes)
    n_files = max(n_files, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_no, file_rows in groupby(rows, itemgetter("file")):
            path = f"{output_dir}/part-{file_no:06d}.warc.gz"
            n_records = _write_file(path, file_rows, date, content_type)
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    # The outer join keeps each record's chunks in their partition, which becomes one file.
    rows = chunks.select("record_id", "target_uri", "chunk_no", "data")
    rows, index = (df.repartition(n_files, "record_id") for df in (rows, index))
    rows = rows.join(index, "record_id", "left").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    rows = rows.withColumn("file", spark_partition_id())
    limit_batch_bytes(spark)
    return stage(rows.mapInArrow(write_partition, "path string, n_records bigint"))


def read_archives(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into a chunk table, one stream per file.

    Rows also include the record's ``record_type``, ``target_uri``, ``refers_to`` and hex-encoded
    ``stated_digest``. Record ids are URIs. The payload of an HTTP record is its body, as stored. A
    missing directory yields no rows, and a malformed or truncated file raises an error.
    """

    def read_file(file: dict) -> Iterator[dict]:
        filesystem, path = _resolve_filesystem(file["path"])
        with filesystem.open_input_file(path) as raw:
            try:
                yield from _read_records(_open_decompressed(raw, path), chunk_bytes)
            except (
                EOFError,
                KeyError,
                ValueError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise ValueError(
                    f"{file['path']} is not a complete WARC file: {error}"
                ) from error

    paths = spark.range(0).select(lit("").alias("path"))
    if files.exists(spark, input_dir):
        reader = spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.{warc,warc.gz}"
        )
        paths = reader.load(input_dir).select("path")
    return _flat_map(
        spread(paths, "path"),
        read_file,
        f"record_id string, {_HEADERS_SCHEMA}, {_CHUNK_SCHEMA}",
    )


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with its computed ``payload_bytes`` and ``payload_digest``.

    Revisit records take these from the referenced record, or get nulls if it is missing. ``intact``
    indicates whether the computed digest matches ``stated_digest``, and is null if either is null.
    """
    records = stage(chunks.where("is_last").drop("chunk_no", "data", "is_last"))
    is_revisit = col("record_type") == "revisit"
    payloads = records.where(~is_revisit).groupBy(col("record_id").alias("holder"))
    payloads = payloads.agg(F.max(struct("n_bytes", "digest")).alias("payload"))
    referenced_id = when(is_revisit, col("refers_to"))
    records = records.withColumn("holder", coalesce(referenced_id, "record_id"))
    records = skew_join(records, payloads, "holder", "left")
    payload = when(is_revisit, col("payload")).otherwise(struct("n_bytes", "digest"))
    return records.select(
        "record_id",
        "record_type",
        "target_uri",
        referenced_id.alias("refers_to"),
        payload["n_bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        (payload["digest"] == col("stated_digest")).alias("intact"),
    )


def record_number(record_id: str) -> Column:
    """Parse the integer id from a URI generated by ``write_archives``. Other URIs yield null."""
    return regexp_extract(record_id, rf"^{_ID_PREFIX}(-?\d+)$", 1).try_cast("bigint")


def _flat_map(
    df: DataFrame, chunk_fn: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Expand each row into chunk rows, emitted in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for chunk in chain.from_iterable(map(chunk_fn, rows)):
            buffer.append(chunk)
            buffered_bytes += len(chunk["data"])
            if buffered_bytes >= BATCH_BYTES or len(buffer) >= SUB_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _iter_chunks(stream: BinaryIO, size: int, chunk_bytes: int) -> Iterator[dict]:
    digest, bytes_read = hashlib.sha1(), 0
    for chunk_no in count():
        data = stream.read(min(chunk_bytes, size - bytes_read))
        if not data and bytes_read < size:
            raise EOFError("a payload is cut off")
        digest.update(data)
        bytes_read += len(data)
        progress = {
            "n_bytes": bytes_read,
            "digest": digest.hexdigest(),
            "is_last": bytes_read == size,
        }
        yield {"chunk_no": chunk_no, "data": data} | progress
        if bytes_read == size:
            return


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(uri: str, rows: Iterable[dict], date: str, content_type: str) -> int:
    """Stream sorted chunks into one file, writing each record as a separate gzip member."""
    filesystem, path = _resolve_filesystem(uri)
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as out:
        for _, chunks in groupby(rows, itemgetter("record_id")):
            first_chunk, compressor = next(chunks), zlib.compressobj(3, wbits=31)
            out.write(
                compressor.compress(
                    _build_record_header(first_chunk, date, content_type)
                )
            )
            if first_chunk["original"] is None:
                for chunk in chain([first_chunk], chunks):
                    out.write(compressor.compress(chunk["data"]))
            out.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            n_records += 1
    filesystem.move(temp_path, path)
    return n_records


def _build_record_header(record: dict, date: str, content_type: str) -> bytes:
    http_header = _HTTP_HEADER_TEMPLATE.format(content_type, record["size"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_ID_PREFIX}{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record["target_uri"] or "about:blank", _PRINTABLE_ASCII
        ),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(record["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + record["size"],
    }
    if record["original"] is not None:
        fields |= {
            "WARC-Type": "revisit",
            "Content-Length": len(http_header),
            "WARC-Refers-To": f"<{_ID_PREFIX}{record['original']}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode("ascii")


def _open_decompressed(raw: pa.NativeFile, path: str) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=raw, mode="rb")
        if path.endswith(".gz")
        else io.BufferedReader(raw)
    )


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(BATCH_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version")
        fields, _ = _read_header_fields(stream, BATCH_BYTES)
        size = int(fields["content-length"])
        if size < 0:
            raise ValueError("a record has a negative length")
        if fields.get("content-type", "").startswith("application/http"):
            size -= _read_header_fields(stream, min(size, BATCH_BYTES))[1]
        metadata = {
            "record_id": fields["warc-record-id"].strip("<>"),
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "stated_digest": _parse_sha1_digest(fields.get("warc-payload-digest", "")),
        }
        for chunk in _iter_chunks(stream, size, chunk_bytes):
            yield metadata | chunk


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line. Return the fields and the number of bytes read."""
    fields, bytes_read = {}, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line.isspace():
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def _parse_sha1_digest(header_value: str) -> str | None:
    algorithm, _, value = header_value.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else b32decode(value, casefold=True).hex()
