"""Read and write WARC archives, deduplicating repeated payloads with revisit records.

A *capture* is a row of ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``. Revisits are
identified and resolved using only the headers, shuffled by payload digest. Tasks stream the archive
files through PyArrow, so a folder may be any ``file``, ``hdfs``, ``s3`` or ``gs`` URI.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.llm.frames import quoted_col, sparse_join
from stationlake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    decode_records,
    encode_record,
    build_http_head,
    split_http,
)
from stationlake.operators.joins import skew_join
from stationlake.session import materialize
from stationlake.sources.filesystem import Folder, resolve_arrow_location

MANIFEST = "manifest"

_BATCH_BYTES = 1 << 23
_DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_NO_PAGE_ID = "none"
_FILE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "refers_to_record": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)


def pages_to_captures(
    pages: DataFrame,
    captured_at: datetime.datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert pages to captures dated ``captured_at``, which defaults to the current time.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null.
    """
    timestamp = (captured_at or datetime.datetime.now()).astimezone(datetime.UTC)
    return pages.select(
        quoted_col(id_column).cast("long").alias("page_id"),
        quoted_col(url_column).cast("string").alias("url"),
        F.lit(timestamp.strftime(_DATE_FORMAT)).alias("date"),
        F.lit(None).cast("binary").alias("http_head"),
        F.coalesce(quoted_col(html_column).cast("binary"), F.lit(b"")).alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one record with new WARC headers per capture, and return the list of files.

    Among captures with identical payloads of at least ``min_revisit_bytes``, the one with the
    largest id is written as a response and the others as revisits. Smaller and empty payloads, and
    captures without an id, are always responses. Duplicate rows produce duplicate records, a null
    URL omits the target header, and empty input produces no files. Extra columns are ignored.

    The archive is complete once Spark has committed its ``manifest`` table. Orphan files from
    failed tasks are not listed there and are never read. An existing archive is not overwritten.
    """
    spark = captures.sparkSession
    uri = Folder(spark, folder).uri
    captures = captures.select(
        "page_id",
        "url",
        "date",
        "http_head",
        "payload",
        F.sha1("payload").alias("digest"),
    )
    revisits = materialize(_find_revisits(captures, min_revisit_bytes), "revisits")
    records = sparse_join(captures, revisits, ["page_id", "digest"], "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        encoded_records = (_encode_capture(row, uri, gzip_level) for row in rows)
        for first in encoded_records:
            file_info = _write_file(
                itertools.chain([first], encoded_records), uri, file_bytes, gzip_level
            )
            yield pa.RecordBatch.from_pylist([file_info], _FILE_SCHEMA)

    records.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA)).write.parquet(
        f"{uri}/{MANIFEST}"
    )
    return _list_files(spark, uri)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from a folder of ``.warc`` or ``.warc.gz`` files.

    A response's ``payload_digest`` (hexadecimal SHA-1) and ``payload_bytes`` are computed from its
    payload; a revisit has only its declared digest. Records written by other tools have no page
    id, so a hash of the record id is used instead. A corrupt file raises an error.

    :param payloads: Whether to return payloads. If false, they are replaced with null.
    """
    uri = Folder(spark, folder).uri
    files = _list_files(spark, uri).select("file_name")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for record in _read_file(uri, name):
                buffer_bytes += len(record["payload"] or b"") + 1000
                buffer.append(
                    record
                    if payloads
                    else record | {"payload": None, "http_head": None}
                )
                if buffer_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return files.repartition(max(1, files.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its original's ``payload``, size and page id (``refers_to``).

    The original is the response referenced by record id, falling back to the response with the same
    digest and the largest page id. If neither is present, those columns stay null.
    """
    records = materialize(records, "warc-records")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop("payload", "payload_bytes")
    record_key = F.concat_ws(" ", "payload_digest", "record_id")
    revisits = revisits.withColumn(
        "wants", F.concat_ws(" ", "payload_digest", "refers_to_record")
    )
    digests = materialize(
        revisits.select("payload_digest").distinct(), "revisited-digests"
    )
    referenced = sparse_join(responses, digests, ["payload_digest"], "inner")

    originals = referenced.groupBy("payload_digest").agg(
        F.max("page_id").alias("largest_page"),
        F.max("payload_bytes").alias("payload_bytes"),
        F.first("payload").alias("payload"),
    )
    page_ids = referenced.groupBy(record_key.alias("wants")).agg(
        F.max("page_id").alias("named_page")
    )
    for lookup, join_key in ((page_ids, "wants"), (originals, "payload_digest")):
        lookup = materialize(lookup, "originals")
        revisits = skew_join(revisits, lookup, join_key, ["record_id"], "left")
    resolved = revisits.select(
        *records.columns, F.coalesce("named_page", "largest_page").alias("refers_to")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def rewrite_archives(
    spark: SparkSession, source: str, target: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Deduplicate the archives in one folder into another, and return the list of new files.

    :raises ValueError: If a revisit's original is missing, since its payload would be lost.
    """
    captures = resolve_revisits(read_records(spark, source))
    if not captures.where("payload_bytes IS NULL").isEmpty():
        raise ValueError(f"{source} has revisits of responses that it doesn't hold.")
    return write_archives(captures, target, min_revisit_bytes)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``page_id`` and ``digest``, with the header of its ``original``."""
    eligible = captures.where(
        (F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()
    )
    headers = materialize(
        eligible.select("digest", "page_id", "url", "date"), "warc-headers"
    )
    originals = headers.groupBy("digest").agg(
        F.max(F.struct("page_id", "url", "date")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(originals.where("copies > 1").drop("copies"), "originals")
    joined = skew_join(headers, originals, "digest", ["page_id"])
    revisits = joined.where("page_id <> original.page_id")
    return revisits.select("page_id", "digest", "original").distinct()


def _encode_capture(capture: dict, archive_uri: str, gzip_level: int) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    digest = capture["digest"]

    def build_record_id(header: dict) -> str:
        name = f"{archive_uri} {header['page_id']} {header['url']} {header['date']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Page-ID": (
            _NO_PAGE_ID if capture["page_id"] is None else capture["page_id"]
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    head = capture["http_head"] or build_http_head(len(payload))
    if not original:
        return encode_record(fields, head + payload, gzip_level)
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return encode_record(fields, head, gzip_level)


def _write_file(
    records: Iterator[bytes], folder: str, file_bytes: int, gzip_level: int
) -> dict:
    """Write records to a new file until it reaches ``file_bytes``, and return its manifest row."""
    filesystem, path = resolve_arrow_location(folder)
    filesystem.create_dir(path)
    file_id = uuid.uuid4()
    name = f"{file_id.hex}.warc.gz"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{file_id.urn}>",
        "WARC-Date": datetime.datetime.now(datetime.UTC).strftime(_DATE_FORMAT),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with filesystem.open_output_stream(
        f"{path}/{name}", None, buffer_size=1 << 20
    ) as stream:
        size, count = (
            stream.write(
                encode_record(warcinfo, b"software: stationlake\r\n", gzip_level)
            ),
            0,
        )
        for record in records:
            size, count = size + stream.write(record), count + 1
            if size >= file_bytes:
                break
    return {"file_name": name, "records": count, "bytes": size}


def _read_file(folder: str, name: str) -> Iterator[dict]:
    filesystem, path = resolve_arrow_location(folder)
    with io.BufferedReader(
        filesystem.open_input_stream(f"{path}/{name}"), 1 << 20
    ) as stream:
        for fields, block in decode_records(stream):
            if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
                continue
            head, payload = split_http(block)
            record = {
                "record_type": record_type,
                "record_id": fields.get("warc-record-id"),
                "page_id": _get_page_id(fields),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "http_head": head,
                "payload": None,
            }
            if record_type == "response":
                digest = hashlib.sha1(payload).hexdigest()
                record |= {"payload": payload, "payload_bytes": len(payload)}
            else:
                digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
                digest = (
                    base64.b32decode(digest, True).hex()
                    if len(digest) == 32
                    else digest
                )
                record["refers_to_record"] = fields.get("warc-refers-to")
            yield record | {"payload_digest": digest.lower()}


def _get_page_id(fields: dict[str, str]) -> int | None:
    raw_page_id = fields.get("warc-page-id", "")
    if raw_page_id == _NO_PAGE_ID:
        return None
    if raw_page_id.removeprefix("-").isdecimal():
        return int(raw_page_id)
    return (
        int.from_bytes(
            hashlib.sha1(fields.get("warc-record-id", "").encode()).digest()[:8]
        )
        >> 1
    )


def _list_files(spark: SparkSession, uri: str) -> DataFrame:
    if Folder(spark, f"{uri}/{MANIFEST}").exists():
        return spark.read.schema(from_arrow_schema(_FILE_SCHEMA)).parquet(
            f"{uri}/{MANIFEST}"
        )
    files = spark.read.load(uri, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select(F.substring_index("path", "/", -1).alias("file_name"))
