"""The WARC 1.1 record format (ISO 28500): framing, compression and digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 2**14
GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed record with its file offset, header fields by lowercase name, and any error."""

    offset: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes
    problem: str | None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def compress_record(fields: dict[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, so that a reader can seek to any record."""
    framing = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in (fields | framing).items()
    )
    record = b"".join(
        [b"WARC/1.1", header.encode(), HEADER_TERMINATOR, block, HEADER_TERMINATOR]
    )
    return gzip.compress(record, level, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read a file sequentially, holding one record in memory at a time.

    A corrupt gzip member yields an empty record with a ``problem``, and reading resumes at the
    next member.
    """
    for offset, member in _members(stream):
        if member is None:
            yield Record(offset, {}, b"", b"", "damaged gzip member")
        else:
            yield _parse_record(offset, member)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    offset, pending, is_resyncing = 0, b"", False
    while pending := pending or stream.read(CHUNK_BYTES):
        try:
            member, pending = _decompress_member(stream, pending)
        except (zlib.error, EOFError):
            if not is_resyncing:
                yield offset, None
            pending, is_resyncing = _seek_next_member(stream, offset + 1), True
        else:
            yield offset, member
            is_resyncing = False
        offset = stream.tell() - len(pending)


def _decompress_member(stream: BinaryIO, chunk: bytes) -> tuple[bytes, bytes]:
    """Decompress the member starting with ``chunk``; return it and any bytes read past its end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = [decompressor.decompress(chunk)]
    while not decompressor.eof:
        if not (chunk := stream.read(CHUNK_BYTES)):
            raise EOFError
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _seek_next_member(stream: BinaryIO, position: int) -> bytes:
    stream.seek(position)
    buffer = b""
    while GZIP_MAGIC not in buffer and (chunk := stream.read(CHUNK_BYTES)):
        buffer = buffer[1 - len(GZIP_MAGIC) :] + chunk
    return b"".join(buffer.partition(GZIP_MAGIC)[1:])


def _parse_record(offset: int, member: bytes) -> Record:
    header, _, body = member.partition(HEADER_TERMINATOR)
    if not header.startswith(b"WARC/"):
        return Record(offset, {}, b"", b"", "not a WARC record")
    fields = parse_header_fields(header)
    length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or body[int(length) :] != HEADER_TERMINATOR
    ):
        return Record(offset, fields, b"", b"", "wrong content length")
    block = body[: int(length)]
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(HEADER_TERMINATOR)
    # Skip the payload digest of a revisit, since that payload is stored in another record.
    to_verify = {"block": block} | (
        {} if fields.get("warc-type") == "revisit" else {"payload": payload}
    )
    for name, data in to_verify.items():
        expected_digest = fields.get(f"warc-{name}-digest")
        if expected_digest and not _digest_matches(expected_digest, data):
            return Record(offset, fields, http_head, payload, f"wrong {name} digest")
    return Record(offset, fields, http_head, payload, None)


def _digest_matches(expected_digest: str, data: bytes) -> bool:
    algorithm, _, value = expected_digest.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (digest.hex(), base32.rstrip("="))
