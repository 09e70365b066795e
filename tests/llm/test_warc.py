import gzip
import hashlib
import shutil
import zlib

import pytest
from pyspark.errors import AnalysisException, PythonException

from stationlake.llm import warc
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_records, collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"

# Synthetic payload that mimics a WARC record boundary.
PAYLOAD_WITH_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "é" * 600
PAGES = [
    (1, "http://a.example/1", PAYLOAD_WITH_WARC_HEADER),
    (9, "http://a.example/9\r\nWARC-Type: revisit", PAYLOAD_WITH_WARC_HEADER),
    (4, None, PAYLOAD_WITH_WARC_HEADER),
    (4, None, PAYLOAD_WITH_WARC_HEADER),
    (None, "http://a.example/none", PAYLOAD_WITH_WARC_HEADER),
    (10, "http://b.example/", "x" * 1000),
    (11, "http://b.example/", "x" * 1000),
    (12, "http://c.example/", "x" * 999),
    (13, "http://c.example/", "x" * 999),
    (14, "http://d.example/", None),
    (15, "http://d.example/", ""),
    (-16, "http://e.example/", "long " * 2_000_000),
]
REFERS_TO = {1: 9, 4: 9, 10: 11}


def read_resolved_records(spark, archive_dir):
    records_df = warc.resolve_revisits(warc.read_records(spark, archive_dir))
    return collect_sorted_tuples(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_digest",
        "payload_bytes",
        "payload",
    )


def build_expected_records(refers_to):
    rows = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in refers_to else "response"
        digest = hashlib.sha1(payload).hexdigest()
        rows.append(
            (
                page_id,
                record_type,
                refers_to.get(page_id),
                digest,
                len(payload),
                payload,
            )
        )
    return sorted(rows, key=lambda row: (row[0] is not None, row[0]))


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_pages_round_trip_through_deduplicated_archives(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    archive_dir = tmp_path / "my archive"
    captures = warc.pages_to_captures(
        add_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    )
    files = collect_records(warc.write_archives(captures, archive_dir, file_bytes=600))
    assert sum(file["records"] for file in files) == len(PAGES)
    # Simulate an orphan file from a failed task. It isn't in the manifest, so reads must skip it.
    shutil.copy(archive_dir / files[0]["file_name"], archive_dir / "lost.warc.gz")
    assert read_resolved_records(spark, archive_dir) == build_expected_records(
        REFERS_TO
    )
    with pytest.raises(AnalysisException):
        warc.write_archives(captures, archive_dir)


def test_each_record_is_a_gzip_member_and_revisit_references_response(spark, tmp_path):
    captures = warc.pages_to_captures(
        spark.createDataFrame(PAGES[5:7], SCHEMA).coalesce(1)
    )
    [file] = collect_records(warc.write_archives(captures, tmp_path))
    data = (tmp_path / file["file_name"]).read_bytes()
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data).decode())
        data = decompressor.unused_data
    warcinfo, revisit, response = (
        dict(
            line.split(": ", 1) for line in member.split("\r\n\r\n")[0].splitlines()[1:]
        )
        for member in members
    )
    assert warcinfo["WARC-Type"] == "warcinfo"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert int(response["Content-Length"]) - int(revisit["Content-Length"]) == 1000


def test_rewrite_deduplicates_archive_payloads(spark, tmp_path):
    captures = warc.pages_to_captures(spark.createDataFrame(PAGES, SCHEMA))
    warc.write_archives(captures, tmp_path / "plain", min_revisit_bytes=1001)
    warc.rewrite_archives(spark, tmp_path / "plain", tmp_path / "new")
    assert read_resolved_records(spark, tmp_path / "new") == build_expected_records(
        REFERS_TO
    )


def test_external_files_with_dangling_revisit_or_truncated_record(spark, tmp_path):
    revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Record-ID: <a>\r\n"
    revisit += b"Content-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "one.warc").write_bytes(revisit)
    assert [row[1:3] for row in read_resolved_records(spark, tmp_path)] == [
        ("revisit", None)
    ]
    with pytest.raises(ValueError, match="doesn't hold"):
        warc.rewrite_archives(spark, tmp_path, tmp_path / "new")
    # Simulate a truncated record by overstating its Content-Length.
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(revisit.replace(b": 0", b": 99"))
    )
    with pytest.raises(PythonException, match="cut short"):
        warc.read_records(spark, tmp_path).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.write_archives(
        warc.pages_to_captures(spark.createDataFrame([], SCHEMA)), tmp_path
    ).isEmpty()
    assert read_resolved_records(spark, tmp_path) == []
