"""Write web pages to WARC 1.1 archives and read them back.

Output is byte-for-byte deterministic regardless of input partitioning: records are sorted by URL,
range boundaries come from record sizes rather than sampling, and IDs and dates never depend on the
clock. Task retries are therefore idempotent. Each file is renamed into place once complete, and
writing the ``manifest`` Parquet table commits them all.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, to_json, when
from pyspark.sql.pandas.types import from_arrow_schema

from formhouse.llm.frames import Batches, utf8_byte_length, with_exclusive_prefix_sum
from formhouse.llm.words import CHUNK_BYTES, iter_chunk_slices
from formhouse.operators.joins import join_by_size, join_aggregated
from formhouse.paths import create_empty_folder, resolve_path
from formhouse.runtime import materialize
from formhouse.task_files import open_folder, whole_file

MAX_FILE_BYTES = 16 * 2**20
RANGE_BYTES = 64 * 2**20

_HEADER_BYTES = 512
_COMPRESSION_LEVEL = 4
_GZIP_WBITS = 31
_PLACEHOLDER_URI = "about:blank"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_SORT_COLUMNS = ("url", "page_id", "record_key")
_GZIP_MEMBER_SCHEMA = (
    "range_no int, url string, page_id bigint, record_key string, member binary"
)
_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint, sha256 string"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = MAX_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
    captured_at: datetime = datetime(1970, 1, 1),
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest ID becomes the response record and the others become revisit records. Each task handles
    ``range_bytes`` of uncompressed records and rolls over to a new file before exceeding
    ``max_file_bytes``; only a single-record file can be larger. ``captured_at`` is the UTC date of
    every record.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``. Null IDs
    sort first. Duplicate rows are written once. Empty input produces an empty manifest.
    """
    folder_uri = create_empty_folder(pages.sparkSession, folder)
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    html = coalesce("html", lit(""))
    keyed_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        html.alias("html"),
        F.sha1(html).alias("sha1"),
    ).withColumn("record_key", F.md5(to_json(struct("page_id", "url", "sha1"))))
    plan_df = materialize(_plan_records(keyed_df, min_revisit_bytes, range_bytes))
    num_ranges = (plan_df.agg(F.max("range_no")).first()[0] or 0) + 1

    def compress_records(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["html"])
            ):
                members = pa.array(
                    _build_page_record(page, warc_date) for page in chunk.to_pylist()
                )
                yield chunk.select(["range_no", *_SORT_COLUMNS]).append_column(
                    "member", members
                )

    def write_partition(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder_uri)
        for filename, members in groupby(
            _assign_rolling_files(batches, warc_date, max_file_bytes), itemgetter(0)
        ):
            digest, member_count = hashlib.sha256(), 0
            with whole_file(filesystem, f"{root}/{filename}") as file:
                for _, member in members:
                    file.write(member)
                    digest.update(member)
                    member_count += 1
                file_size = file.tell()
            manifest_entry = {
                "file": filename,
                "records": member_count - 1,
                "bytes": file_size,
            }
            yield pa.RecordBatch.from_pylist(
                [manifest_entry | {"sha256": digest.hexdigest()}]
            )

    records_df = (
        join_by_size(keyed_df, plan_df, ["record_key"])
        .withColumn("html", when(col("original").isNull(), col("html")).cast("binary"))
        .mapInArrow(compress_records, _GZIP_MEMBER_SCHEMA)
        .repartitionById(num_ranges, col("range_no"))
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records of the files in a folder's manifest, one task per file.

    For a revisit record, ``payload`` is null, and ``payload_bytes`` and ``payload_digest`` (base32
    SHA-1) describe the payload of the page in ``refers_to``. Digests are recomputed, and a mismatch
    or a missing record fails the read.
    """
    folder_uri = resolve_path(spark, folder)

    def read_files(batches: Batches) -> Batches:
        filesystem, root = open_folder(folder_uri)
        for manifest_entry in chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            filename = manifest_entry["file"]
            rows = []
            buffered_bytes = 0
            record_count = 0
            with filesystem.open_input_stream(
                f"{root}/{filename}", compression=None
            ) as file:
                for headers, block in _parse_records(gzip.GzipFile(fileobj=file)):
                    if headers["WARC-Type"] != "warcinfo":
                        rows.append(_record_to_row(headers, block) | {"file": filename})
                        buffered_bytes, record_count = (
                            buffered_bytes + len(block) + _HEADER_BYTES,
                            record_count + 1,
                        )
                    if buffered_bytes > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            if record_count != manifest_entry["records"]:
                raise OSError(
                    f"{filename} holds {record_count} of {manifest_entry['records']} records"
                )
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def _plan_records(
    pages: DataFrame, min_revisit_bytes: int, range_bytes: int
) -> DataFrame:
    """Assign each record its revisit target, if any, and range partition from digests and sizes."""
    payload_size = utf8_byte_length("html").alias("payload_bytes")
    records_df = materialize(
        pages.select("record_key", "page_id", "url", "sha1", payload_size).distinct()
    )
    payload_keys = ["sha1", "payload_bytes"]
    canonical_record = F.max(struct("page_id", "record_key", "url"))
    originals_df = (
        records_df.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy(*payload_keys)
        .agg(when(count("*") > 1, canonical_record).alias("original"))
        .dropna()
    )
    revisit_target = when(
        col("original.record_key") != col("record_key"), col("original")
    )
    classified_df = join_aggregated(
        records_df, originals_df, payload_keys, "left"
    ).withColumn("original", revisit_target)
    stored_bytes = when(col("original").isNull(), col("payload_bytes")).otherwise(0)
    offsets_df = with_exclusive_prefix_sum(
        classified_df, _SORT_COLUMNS, stored_bytes + _HEADER_BYTES, "before"
    )
    range_no = expr(f"CAST(before DIV {range_bytes} AS INT)").alias("range_no")
    return offsets_df.select("record_key", "payload_bytes", "original", range_no)


def _assign_rolling_files(
    batches: Batches, warc_date: str, max_file_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield (filename, gzip member) pairs for one range, starting each file with a warcinfo record."""
    rows = chain.from_iterable(
        batch[chunk_slice].to_pylist()
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch["member"])
    )
    filename, file_count, file_size = "", 0, 0
    for _, duplicates in groupby(rows, itemgetter("record_key")):
        page = next(duplicates)
        member = page["member"]
        if not file_count or file_size + len(member) > max_file_bytes:
            filename = f"pages-{page['range_no']:08d}-{file_count:05d}.warc.gz"
            file_count = file_count + 1
            warcinfo = _build_warcinfo_record(filename, warc_date)
            file_size = len(warcinfo)
            yield filename, warcinfo
        file_size += len(member)
        yield filename, member


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_record_id(
            hashlib.md5(f"{filename} {warc_date}".encode()).hexdigest()
        ),
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: formhouse\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping, warc_date: str) -> bytes:
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["record_key"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(page["sha1"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(original["record_key"]),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['payload_bytes']}\r\n\r\n"
    )
    return _serialize_record(headers, http_headers.encode() + (page["html"] or b""))


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, so readers can seek to any record."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise OSError("a record does not begin with a WARC version")
        headers = {}
        while line := stream.readline().decode().strip():
            name, _, value = line.partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise OSError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def _record_to_row(headers: Mapping[str, str], block: bytes) -> dict[str, object]:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]:
        raise OSError(f"the payload of record {headers['WARC-Record-ID']} is damaged")
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b"Length:")[2])
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }


def _format_record_id(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header, to prevent header injection."""
    return quote(url or _PLACEHOLDER_URI, _URI_SAFE_CHARS)


def _compute_digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
