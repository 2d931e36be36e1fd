"""Tests for WARC archive round trips and corruption detection."""

import base64
import gzip
import hashlib
from io import BytesIO
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from rankmargin.llm import layout, queries, warc
from rankmargin.llm.warc_format import read_records, compress_record
from rankmargin.plans import joins, sizing
from tests.llm.support import (
    get_dataset_dir,
    read_dataset_rows,
    make_pages_df,
    generate_text,
)
from tests.support.compare import assert_same_rows
from tests.support.shuffles import shuffle_meter

PAGES = [
    (1, "http://example.com/é", "<p>same</p>"),
    (2**63 - 1, "http://example.com/b", "<p>same</p>"),
    (2**63 - 1, "http://example.com/b", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (None, "http://example.com/c", "only one"),
    (-5, "http://example.com/d", None),
    (0, "", ""),
    (7, "http://example.com/e", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00😀"),
    (8, "http://example.com/long", generate_text(Random(0), 60_000)),
]


def build_expected_index(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        matching_ids = [
            other_id
            for other_id, body in payloads
            if body == payload and other_id is not None
        ]
        canonical_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def resource(block):
    return compress_record({"WARC-Type": "resource"}, block, level=6)


def replace_in_gzip_member(member, old, new):
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_archived_pages_query_matches_expected_index(spark):
    expected = build_expected_index(
        read_dataset_rows("sf0.01", "pages", "page_id", "url", "html")
    )
    assert_same_rows(queries.archived_pages(spark, get_dataset_dir("sf0.01")), expected)


@pytest.mark.parametrize("min_revisit_bytes, broadcast_bytes", [(0, 2**20), (5, 0)])
def test_edge_case_rows_round_trip(
    spark, tmp_path, monkeypatch, min_revisit_bytes, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    output_dir = tmp_path / "a 100% new folder"
    pages = make_pages_df(spark, PAGES)
    manifest = warc.write_archives(pages, str(output_dir), min_revisit_bytes).collect()
    records = warc.read_archives(spark, str(output_dir))

    assert {row.file for row in manifest} == {
        file.name for file in output_dir.glob("*.warc.gz")
    }
    assert sum(row.n_records for row in manifest) == len(PAGES)
    expected = list(build_expected_index(PAGES, min_revisit_bytes))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(warc.index_records(records).select(*columns), expected)
    expected_contents = [
        (page_id, url, (html or "") * (row[3] == "response"))
        for (page_id, url, html), row in zip(PAGES, expected)
    ]
    assert_same_rows(
        records.selectExpr("page_id", "url", "string(payload)"), expected_contents
    )


def test_payloads_are_not_shuffled_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path, fine_grained, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(layout, "ROWS_PER_PART", 32)
    bodies = [Random(seed).randbytes(10_000).hex() for seed in range(200)]
    rows = [
        (n, f"http://example.com/{n}", bodies[n % 200 if n % 3 else 0])
        for n in range(450)
    ]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages")

    with shuffle_meter(spark) as shuffle_metrics:
        warc.write_archives(spark.read.parquet(f"{tmp_path}/pages"), f"{tmp_path}/out")

    assert shuffle_metrics["bytes"] < 0.03 * sum(len(html) for *_, html in rows)
    index_df = warc.index_records(warc.read_archives(spark, f"{tmp_path}/out"))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(index_df.select(*columns), build_expected_index(rows))
    hot_key_df = index_df.selectExpr("refers_to", "spark_partition_id()").filter(
        "refers_to = 447"
    )
    assert len(set(hot_key_df.collect())) > 2


def test_prevents_header_injection_and_rejects_existing_output_dir(spark, tmp_path):
    # The URL is crafted to look like a second header line.
    pages = make_pages_df(spark, [(1, "a\r\nWARC-Type: revisit", "x")])
    warc.write_archives(pages, f"{tmp_path}/out")
    record = warc.read_archives(spark, f"{tmp_path}/out").first()
    assert (record.url, record.record_type) == (
        "a%0D%0AWARC-Type:%20revisit",
        "response",
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{tmp_path}/out")


@given(st.lists(st.binary(max_size=200), max_size=5))
@settings(deadline=None)
def test_reads_from_any_record_offset(blocks):
    archive = b"".join(map(resource, blocks))
    records = list(read_records(BytesIO(archive)))
    assert [(record.payload, record.problem) for record in records] == [
        (b, None) for b in blocks
    ]
    for record in records:
        assert (
            next(read_records(BytesIO(archive[record.offset :]))).payload
            == record.payload
        )


def test_reads_and_validates_third_party_record():
    block = b"HTTP/1.0 404 Not Found\r\n\r\ngone"
    header = (
        "WARC/1.0\r\nwarc-type:\r\n response\r\ncontent-type: application/http;msgtype=response\r\n"
        f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'gone').hexdigest()}\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    member = gzip.compress(header.encode() + block + b"\r\n\r\n")
    valid, corrupt = read_records(
        BytesIO(member + replace_in_gzip_member(member, b"gone", b"here"))
    )
    assert (valid.fields["warc-type"], valid.payload, valid.problem) == (
        "response",
        b"gone",
        None,
    )
    assert corrupt.problem == "wrong payload digest"


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # These gzip members are deliberately corrupted.
    valid = resource(b"payload")
    corrupt_members = {
        "wrong block digest": replace_in_gzip_member(valid, b"payload", b"pAyload"),
        "wrong content length": replace_in_gzip_member(
            valid, b"Length: 7", b"Length: 6"
        ),
        "not a WARC record": gzip.compress(b"plain text"),
        "damaged gzip member": valid[:30] + bytes(20) + valid[50:],
    }
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([*corrupt_members.values(), valid, valid[:-9]])
    )
    records = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("offset")
        .collect()
    )
    assert [record.problem for record in records] == [
        *corrupt_members,
        None,
        "damaged gzip member",
    ]
    with pytest.raises(
        PySparkException, match=r"\(wrong block digest\) in .*a.warc.gz at byte 0"
    ):
        warc.read_archives(spark, str(tmp_path)).count()
