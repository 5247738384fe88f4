"""Read and write individual WARC records, uncompressed or as one gzip member each."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the extra field `sl`, which crawlers use to store a member's compressed and
# uncompressed lengths. It lets a reader skip a record.
_MEMBER_START = GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = 24
_MEMBER_TRAILER_BYTES = 8
_MAX_HEADER_BYTES = 2**20
_MAX_CHUNK_BYTES = 2**20


class WarcError(ValueError):
    """Raised when an archive is corrupt or truncated."""


class Record(NamedTuple):
    """A record's file offset, headers keyed by lowercase name, and content block if read."""

    offset: int
    headers: dict[str, str]
    block: bytes | None


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a complete WARC record, percent-encoding line breaks in header values."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = (f"{name}: {value}" for name, value in fields.items())
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), BLANK_LINE, block, BLANK_LINE]
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member whose header stores the member length."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_length = _MEMBER_HEADER_BYTES + len(compressed) + _MEMBER_TRAILER_BYTES
    header = (
        _MEMBER_START + _SKIP_FIELD + struct.pack("<II", member_length, len(record))
    )
    return header + compressed + struct.pack("<II", zlib.crc32(record), len(record))


def read_records(
    stream: BinaryIO,
    start: int,
    end: int,
    needs_block: Callable[[dict[str, str]], bool],
) -> Iterator[Record]:
    """Yield the records in a byte range, reading content blocks only if `needs_block(headers)`.

    Other blocks are skipped by seeking. A gzip member without a stored length must still be
    decompressed in chunks to locate the next record.
    """
    stream.seek(start)
    read_record = _read_member if stream.read(2) == GZIP_MAGIC else _read_plain
    stream.seek(start)
    while (offset := stream.tell()) < end:
        try:
            headers, block = read_record(stream, needs_block)
            if stream.tell() > end:
                raise WarcError("the record is cut off")
        except (WarcError, zlib.error) as error:
            raise WarcError(f"at byte {offset}: {error}") from error
        yield Record(offset, headers, block)


def _read_plain(
    stream: BinaryIO, needs_block: Callable
) -> tuple[dict[str, str], bytes | None]:
    headers, remainder = _read_headers(iter(lambda: stream.read(1024), b""))
    stream.seek(-len(remainder), 1)
    length = int(headers["content-length"])
    block = None
    if needs_block(headers):
        block = stream.read(length)
    else:
        stream.seek(length, 1)
    if stream.read(len(BLANK_LINE)) != BLANK_LINE:
        raise WarcError("the record does not end where its length says")
    return headers, block


def _read_member(
    stream: BinaryIO, needs_block: Callable
) -> tuple[dict[str, str], bytes | None]:
    offset = stream.tell()
    gzip_header = stream.read(_MEMBER_HEADER_BYTES)
    stream.seek(offset)
    chunks = _decompress_member(stream)
    headers, remainder = _read_headers(chunks)
    length = int(headers["content-length"])
    block = None
    if needs_block(headers):
        body = b"".join([remainder, *chunks])
        body_length, block = len(body), body[:length]
    elif gzip_header[:4] == _MEMBER_START[:4] and gzip_header[10:16] == _SKIP_FIELD:
        [member_length] = struct.unpack_from("<I", gzip_header, 16)
        stream.seek(offset + max(member_length, _MEMBER_HEADER_BYTES))
        return headers, None
    else:
        body_length = len(remainder) + sum(map(len, chunks))
    if body_length != length + len(BLANK_LINE):
        raise WarcError("a gzip member must hold exactly one whole record")
    return headers, block


def _decompress_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in growing chunks, leaving the stream at its end once exhausted."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    chunk_size = 1024
    while not decompressor.eof:
        compressed = decompressor.unconsumed_tail or stream.read(chunk_size)
        chunk = decompressor.decompress(compressed, chunk_size)
        if not (compressed or chunk or decompressor.eof):
            raise WarcError("the record is cut off")
        yield chunk
        chunk_size = min(8 * chunk_size, _MAX_CHUNK_BYTES)
    stream.seek(-len(decompressor.unused_data), 1)


def _read_headers(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Return a record's headers and any bytes read past them. Repeated headers are comma-joined."""
    buffer = b""
    for chunk in chunks:
        buffer += chunk
        if BLANK_LINE in buffer or len(buffer) > _MAX_HEADER_BYTES:
            break
    header_bytes, separator, remainder = buffer.partition(BLANK_LINE)
    if not (separator and header_bytes.startswith(b"WARC/")):
        raise WarcError("no record starts here")
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    headers: dict[str, str] = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("the record does not state its length")
    return headers, remainder
