"""Serialize and parse WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class WarcError(ValueError):
    """Raised when a record is truncated, has invalid framing, or fails digest verification."""


class Record(NamedTuple):
    """A parsed record with lowercase header names, or a read ``error``, at byte ``offset`` of a file."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, adding its content length and block digest and omitting null headers."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WINDOW
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream a file's records, keeping one in memory at a time. After corrupt data, resume at the next gzip header."""
    offset, buffer, is_resyncing = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        try:
            content, buffer = _inflate_member(stream, buffer)
        except (zlib.error, WarcError) as error:
            if not is_resyncing:
                yield Record(offset, {}, None, f"damaged gzip member: {error}")
            buffer, is_resyncing = _seek_next_header(stream, offset + 1), True
        else:
            is_resyncing = False
            try:
                yield Record(offset, *_parse_record(content))
            except WarcError as error:
                yield Record(offset, {}, None, str(error))
        offset = stream.tell() - len(buffer)


def _inflate_member(stream: BinaryIO, buffer: bytes) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts with ``buffer``; return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    parts = [decompressor.decompress(buffer)]
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BYTES)):
            raise WarcError("the file ends inside it")
        parts.append(decompressor.decompress(chunk))
    return b"".join(parts), decompressor.unused_data


def _seek_next_header(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + chunk
        if (header_start := window.find(_GZIP_MAGIC)) >= 0:
            return window[header_start:]
    return b""


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = content.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise WarcError("no WARC header with a Content-Length")
    if rest[int(length) :] != _BLANK_LINE:
        raise WarcError("the block does not end where its Content-Length says")
    payload = block = rest[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    _verify_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    """Verify ``data`` against the digest in header ``name``, if present. Accepts hex and Base32 encodings."""
    if name not in headers:
        return
    algorithm, _, expected = headers[name].lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{name} uses the unknown algorithm {algorithm}")
    digest = hashlib.new(algorithm, data).digest()
    if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("="):
        raise WarcError(f"{name} does not match")
