"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# Constants defined by the WARC specification.
VERSION = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_TARGET = "about:blank"
UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when an archive's content does not match its headers or manifest."""


@dataclass(frozen=True)
class Capture:
    """The identity of a record: a unique ``name`` of at least 32 hex digits, plus its page metadata."""

    name: str
    page_id: int | None
    url: str | None
    date: str

    @property
    def record_id(self) -> str:
        """A deterministic, name-based version 8 UUID, so rewriting the same page produces the same id."""
        digits = self.name
        return f"<urn:uuid:{digits[:8]}-{digits[8:12]}-8{digits[13:16]}-8{digits[17:20]}-{digits[20:32]}>"

    @property
    def target(self) -> str:
        """The URL, with spaces and control characters percent-encoded to prevent header injection."""
        return UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), self.url or UNKNOWN_TARGET
        )


def build_response_record(
    capture: Capture, payload: bytes, payload_sha256: str
) -> bytes:
    """Build a response record with ``payload`` as the HTTP body."""
    return _record(
        RESPONSE,
        capture,
        payload_sha256,
        {},
        _build_http_headers(len(payload)) + payload,
    )


def build_revisit_record(
    capture: Capture, original: Capture, payload_bytes: int, payload_sha256: str
) -> bytes:
    """Build a revisit record that contains only the HTTP headers and refers to ``original`` for the payload."""
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": original.date,
    }
    return _record(
        REVISIT,
        capture,
        payload_sha256,
        revisit_fields,
        _build_http_headers(payload_bytes),
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, keyed by lowercase name, and the payload of each record in an uncompressed archive.

    The payload is the message body for HTTP records and the entire block otherwise. Content lengths and block
    digests are validated.
    """
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record starts with {first_line[:40]!r}.")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            headers[name.lower().decode(errors="replace")] = value.strip().decode(
                errors="replace"
            )
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or not _matches_digest(
            block, headers.get("warc-block-digest")
        ):
            raise CorruptArchiveError(
                f"Record {headers.get('warc-record-id')} is cut off or altered."
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(BLANK_LINE)[2] if is_http else block


def _record(
    record_type: str,
    capture: Capture,
    payload_sha256: str,
    extra: Mapping[str, str],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target,
        PAGE_ID_FIELD: capture.page_id,
        **extra,
        "WARC-Payload-Digest": f"sha256:{payload_sha256}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    lines = [
        VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _build_http_headers(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _matches_digest(block: bytes, expected_digest: str | None) -> bool:
    """Check ``block`` against a hex or Base32 digest. Return True if the digest is missing or unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
