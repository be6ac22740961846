"""Serialize WARC records (ISO 28500), and recover all valid records from a corrupt archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,7}\r\n")
_MAX_VERSION_LINE_BYTES = 16
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER = re.compile(
    _VERSION_LINE.pattern
    + rb"((?:[\w!#$%&'*+.^`|~-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)+)\r\n"
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
# The fields that every record must have exactly once.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_BYTES = 1 << 14
# Longer gaps are split into several contiguous entries.
MAX_GAP_BYTES = 4 << 20


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset fail validation."""


class TruncatedRecordError(CorruptRecordError):
    """Raised when validation reaches the end of the buffer and might succeed with more data."""


@dataclass(frozen=True)
class ArchiveEntry:
    """A byte range of an archive: a record with `headers` and `block`, or a gap with its `problem` and raw bytes."""

    offset: int
    length: int
    block: bytes
    headers: dict[str, str] = field(default_factory=dict)
    problem: str | None = None

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP header and payload. The header is empty if the block is not an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b"", self.block
        http_head, _, payload = self.block.partition(_BLANK_LINE)
        return http_head, payload


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length and omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def _check_digest(expected_digest: str, data: bytes, label: str) -> None:
    algorithm, _, value = expected_digest.partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        value = value.upper().rstrip("=").encode()
        if value != base64.b32encode(digest).rstrip(b"=") and value != base64.b16encode(
            digest
        ):
            raise CorruptRecordError(f"wrong {label} digest")


def _parse_headers(lines: bytes) -> dict[str, str]:
    headers: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(" ", lines.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in headers and name in _REQUIRED_HEADERS:
            raise CorruptRecordError(f"repeated {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if name not in headers]:
        raise CorruptRecordError(f"no {missing[0]}")
    return headers


def _read_record(data: bytes, offset: int) -> ArchiveEntry:
    if not (header_match := _HEADER.match(data, offset)):
        if not _VERSION_LINE.match(data, offset):
            raise CorruptRecordError("no record starts here")
        raise (
            TruncatedRecordError
            if data.find(_BLANK_LINE, offset) < 0
            else CorruptRecordError
        )("malformed header")
    headers = _parse_headers(header_match[1])
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("malformed content-length")
    end = header_match.end() + int(headers["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise (
            TruncatedRecordError
            if end + len(_BLANK_LINE) > len(data)
            else CorruptRecordError
        )("block does not end at its content-length")
    record = ArchiveEntry(
        offset, end + len(_BLANK_LINE) - offset, data[header_match.end() : end], headers
    )
    _check_digest(headers.get("warc-block-digest", ""), record.block, "block")
    # The payload digest of a revisit, segmented or truncated record covers bytes that the record does not contain.
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(
            headers.get("warc-payload-digest", ""),
            record.head_and_payload()[1],
            "payload",
        )
    return record


def _read_member(
    data: bytes, offset: int, max_member_bytes: int
) -> tuple[list[ArchiveEntry], int]:
    """Return a gzip member's entries and compressed length. Each entry takes the member's offset and length."""
    decompressor, content, position = (
        zlib.decompressobj(GZIP_WBITS),
        bytearray(),
        offset,
    )
    while not decompressor.eof:
        if not (chunk := data[position : position + _INFLATE_CHUNK_BYTES]):
            raise TruncatedRecordError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_member_bytes:
            raise CorruptRecordError("oversized gzip member")
        position += len(chunk)
    length = position - len(decompressor.unused_data) - offset
    return [
        replace(entry, offset=offset, length=length)
        for entry in recover_entries([bytes(content)], 0)
    ], length


def _read_entries(
    data: bytes, offset: int, max_member_bytes: int
) -> tuple[list[ArchiveEntry], int]:
    if max_member_bytes and data.startswith(_GZIP_MAGIC, offset):
        return _read_member(data, offset, max_member_bytes)
    record = _read_record(data, offset)
    return [record], record.length


class _StreamBuffer:
    """A sliding buffer over a byte stream. `data` holds the bytes from offset `start` up to `stop`."""

    def __init__(self, chunks: Iterable[bytes]):
        self._chunks = filter(None, chunks)
        self.data = b""
        self.start = 0
        self.stop = 0

    def between(self, start: int, stop: int) -> bytes:
        return self.data[start - self.start : stop - self.start]

    def slide(self, start: int) -> bool:
        """Discard bytes before `start` and refill the buffer. Return False at the end of the stream.

        Reads more than it retains, so the buffer grows geometrically and retries stay cheap.
        """
        new_chunks, stop = [], self.stop
        while stop - self.stop <= self.stop - start and (
            chunk := next(self._chunks, None)
        ):
            new_chunks.append(chunk)
            stop += len(chunk)
        if new_chunks:
            self.data, self.start, self.stop = (
                b"".join([self.between(start, self.stop), *new_chunks]),
                start,
                stop,
            )
        return bool(new_chunks)


def recover_entries(
    chunks: Iterable[bytes], max_member_bytes: int
) -> Iterator[ArchiveEntry]:
    """Yield every valid record of a plain or per-record gzip archive, and a gap for each invalid byte range.

    After a validation failure, parsing resynchronizes at the next gzip member or version line that passes all checks.
    A gap reports the first error found in it. Chunk boundaries may fall anywhere. Read-ahead is limited to one
    record, which is abandoned after `max_member_bytes`. A limit of 0 disables gzip member detection.
    """
    resync_pattern = _MEMBER_OR_VERSION_LINE if max_member_bytes else _VERSION_LINE
    buffer, position, gap_start, problem = _StreamBuffer(chunks), 0, 0, None

    def make_gap(stop: int) -> ArchiveEntry:
        return ArchiveEntry(
            gap_start,
            stop - gap_start,
            buffer.between(gap_start, stop),
            problem=problem,
        )

    while position < buffer.stop or buffer.slide(gap_start):
        try:
            entries, length = _read_entries(
                buffer.data, position - buffer.start, max_member_bytes
            )
        except CorruptRecordError as error:
            lookahead_bytes = (
                max_member_bytes
                if isinstance(error, TruncatedRecordError)
                else _MAX_VERSION_LINE_BYTES
            )
            if buffer.stop - position < lookahead_bytes and buffer.slide(gap_start):
                continue
            problem = problem or str(error)
            match = resync_pattern.search(buffer.data, position - buffer.start + 1)
            position = (
                buffer.start + match.start()
                if match
                else max(position + 1, buffer.stop - _MAX_VERSION_LINE_BYTES)
            )
            while position - gap_start > MAX_GAP_BYTES:
                yield make_gap(gap_start + MAX_GAP_BYTES)
                gap_start += MAX_GAP_BYTES
            continue
        if problem:
            yield make_gap(position)
        yield from (replace(entry, offset=position) for entry in entries)
        position = gap_start = position + length
        problem = None
    if problem:
        yield make_gap(position)
