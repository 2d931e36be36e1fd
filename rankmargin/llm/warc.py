"""Write pages to WARC archives and read archives back, one file per task.

Tasks stream their files through PyArrow, so the directory must be on a file system that PyArrow can
open from every executor: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from io import BufferedReader
from itertools import chain
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankmargin.llm.corpus import Batches, slice_by_bytes, map_batches
from rankmargin.llm.layout import AddressedRows, part_start_address
from rankmargin.llm.warc_format import (
    Record,
    parse_header_fields,
    read_records,
    compress_record,
    sha1_base32,
)
from rankmargin.plans.frames import fail_on_invalid_rows
from rankmargin.plans.joins import look_up
from rankmargin.plans.sizing import CountedTable, fits_broadcast
from rankmargin.plans.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
)
from rankmargin.sources.filesystem import HadoopDirectory

RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_id string, "
    "page_id bigint, url string, date string, status int, payload binary, payload_bytes bigint, "
    "payload_digest string, problem string"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

BUFFER_SIZE_BYTES = 2**22
# Row width, in 64-bit values, of a duplicate payload's hex digest, original and count.
NUMBERS_PER_DUPLICATE = 12


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 4,
) -> DataFrame:
    """Write one record per row to a new directory and return each ``file`` with its ``n_records``.

    The payload is the UTF-8 html, or empty if the html is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    and the others as revisits of it. Rows that tie for that id are all responses. A null id sorts
    lowest, and a null id or url omits the corresponding header field. Other columns are ignored,
    a few copies of a page must fit in a worker's memory, and an empty input writes no archives.

    Each file is written under a temporary name and renamed once complete, and a retried task
    overwrites its own file. ``_SUCCESS`` marks a complete directory.
    """
    target = HadoopDirectory(pages.sparkSession, output_dir)
    if target.exists("."):
        raise FileExistsError(f"{output_dir} already exists")
    target.create()
    uri = target.uri()

    def write_file(batches: Batches) -> Iterator[dict]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_by_bytes(batches, "payload")
        )
        if (first := next(rows, None)) is None:
            return
        filesystem, root = _resolve_file_system(uri)
        name = f"part-{TaskContext.get().partitionId():06}.warc.gz"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, None, BUFFER_SIZE_BYTES
        ) as stream:
            for count, page in enumerate(
                _fill_originals_from_lookup(chain([first], rows)), 1
            ):
                stream.write(compress_record(*_build_record(page, date), level))
        filesystem.move(temp_path, f"{root}/{name}")
        yield {"file": [name], "n_records": [count]}

    records = _mark_revisits(pages, min_revisit_bytes)
    manifest = checkpoint(
        map_batches(records, write_file, "file string, n_records bigint")
    )
    target.publish_text("_SUCCESS", "")
    return manifest


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the records of all ``.warc.gz`` files under a path as rows of ``RECORD_SCHEMA``.

    Lengths and digests are verified. An invalid record fails the job if ``strict`` is set, and is
    otherwise returned with its ``problem``. ``payload_bytes`` and ``payload_digest`` describe the
    full payload, even for a revisit, whose own ``payload`` is empty.
    """
    columns = StructType.fromDDL(RECORD_SCHEMA).names

    def read_files(batches: Batches) -> Iterator[dict]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            filesystem, file_path = _resolve_file_system(uri)
            with BufferedReader(
                filesystem.open_input_file(file_path), BUFFER_SIZE_BYTES
            ) as stream:
                for record in read_records(stream):
                    rows.append(_record_to_row(uri, record))
                    buffered_bytes += len(record.payload) + 1000
                    if buffered_bytes >= BUFFER_SIZE_BYTES:
                        yield dict(zip(columns, zip(*rows)))
                        rows, buffered_bytes = [], 0
        if rows:
            yield dict(zip(columns, zip(*rows)))

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    listing = reader.load(path, "binaryFile")
    records = map_batches(listing.select("path"), read_files, RECORD_SCHEMA)
    message = "Faulty WARC record (%s) in %s at byte %s"
    return (
        fail_on_invalid_rows(records, F.col("problem"), message, "file", "offset")
        if strict
        else records
    )


def index_records(records: DataFrame) -> DataFrame:
    """Drop the payloads and resolve each revisit to the page it ``refers_to``, if known."""
    index = checkpoint(records.drop("payload"))
    responses = (
        index.filter("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.max("page_id").alias("refers_to"))
    )
    revisits = index.filter("refers_to_id IS NOT NULL")
    targets, metrics = checkpoint_with(
        revisits.groupBy("refers_to_id")
        .count()
        .join(responses, "refers_to_id", "left"),
        size=F.count("*"),
        numbers=F.expr("2 + coalesce(ceil(avg(octet_length(refers_to_id)) / 8), 0)"),
    )
    targets = CountedTable(targets, metrics["size"])
    row_width = metrics["numbers"]
    revisits = look_up(
        revisits, targets, "refers_to_id", "count", "offset", row_width
    ).drop("count")
    return index.filter("refers_to_id IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``identity`` and, for a revisit, the identity of its ``original``.

    Payloads are compared by SHA-256 because SHA-1 collisions can be crafted. Payloads are never
    shuffled: if there are too many duplicate digests to broadcast, the pages are materialized in
    their existing layout and each part receives a lookup of its originals in the ``mail`` column.
    """
    rows = pages.selectExpr(
        "named_struct('page_id', bigint(page_id), 'url', xxhash64(url)) AS identity",
        "url",
        "binary(coalesce(html, '')) AS payload",
    )
    content_hash = F.sha2("payload", 256).alias("content")
    duplicates = checkpoint_with_count(
        rows.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy(content_hash)
        .agg(F.max("identity").alias("latest"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    is_revisit = F.expr("NOT identity.page_id <=> latest.page_id")
    if fits_broadcast(duplicates.size, NUMBERS_PER_DUPLICATE):
        joined = rows.select("*", content_hash).join(
            F.broadcast(duplicates.rows), "content", "left"
        )
        return joined.select(
            *rows.columns, F.when(is_revisit, F.col("latest")).alias("original")
        )

    addressed = AddressedRows(rows)
    digests = addressed.rows.select("address", "identity", content_hash)
    matches = look_up(
        digests, duplicates, "content", "n_pages", "address", NUMBERS_PER_DUPLICATE
    )
    lookup_entries = matches.filter(is_revisit).select(
        part_start_address(F.col("address")).alias("part"),
        F.array("address", "latest.page_id", "latest.url").alias("numbers"),
    )
    return addressed.with_mail(lookup_entries)


def _fill_originals_from_lookup(pages: Iterator[dict]) -> Iterator[dict]:
    """Fill in each missing ``original`` from the per-part lookup in the ``mail`` column."""
    originals = {}
    for page in pages:
        if lookup := page.get("mail"):
            entries = zip(lookup[::3], lookup[1::3], lookup[2::3])
            originals = {
                addr: {"page_id": page_id, "url": url} for addr, page_id, url in entries
            }
        yield {"original": originals.get(page.get("address"))} | page


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    payload = page["payload"]
    original = page["original"]
    page_id = page["identity"]["page_id"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["identity"], digest),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["url"] is not None:
        # Percent-encode so that a line break in the URL cannot inject a header field.
        fields["WARC-Target-URI"] = re.sub(
            r"[\x00-\x20]", lambda m: quote(m[0]), page["url"]
        )
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    return fields, HTTP_HEAD % len(payload) + (b"" if original else payload)


def _make_record_id(identity: dict, digest: str) -> str:
    id_hash = hashlib.sha1(
        f"{identity['page_id']} {identity['url']} {digest}".encode()
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=5)}>"


def _record_to_row(uri: str, record: Record) -> tuple:
    get_field = record.fields.get
    status_match = re.match(rb"HTTP/\S+ ([0-9]{3})", record.http_head)
    payload_bytes = len(record.payload)
    if get_field("warc-type") == "revisit":
        payload_bytes = _parse_int(
            parse_header_fields(record.http_head).get("content-length")
        )
    return (
        uri,
        record.offset,
        get_field("warc-type"),
        get_field("warc-record-id"),
        get_field("warc-refers-to"),
        _parse_int(get_field("page-id")),
        get_field("warc-target-uri"),
        get_field("warc-date"),
        int(status_match[1]) if status_match else None,
        record.payload,
        payload_bytes,
        get_field("warc-payload-digest", "").partition(":")[2] or None,
        record.problem,
    )


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text and re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path, which is not URL-encoded and may use ``s3a`` for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
