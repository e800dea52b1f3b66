"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:invalid"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def encode_warcinfo(file_name: str, date: str) -> bytes:
    """Encode the `warcinfo` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: topicweave\r\nformat: WARC File Format 1.1\r\n"
    )


def encode_page(page: Mapping[str, Any], date: str) -> bytes:
    """Encode a page as a `response` record, or as a `revisit` record with no payload."""
    digest = page["payload_digest"]
    is_revisit = page["record_type"] == "revisit"
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URL, safe=string.punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(date, page["response_id"], digest)
    http_header = _HTTP_HEADER_TEMPLATE % page["payload_bytes"] + _BLANK_LINE
    return _encode_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def decode_page(member: bytes) -> dict[str, Any]:
    """Decode a record produced by `encode_page`. Raise ValueError if it is corrupt."""
    try:
        header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    _, _, payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"damaged WARC record: wrong digest in {fields['WARC-Record-ID']}"
        )
    page_id = fields.get("WARC-Page-ID")
    url = fields["WARC-Target-URI"]
    return {
        "page_id": page_id and int(page_id),
        "url": None if url == _UNKNOWN_URL else url,
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        _BLANK_LINE.join([header, block, b""]), _COMPRESSION_LEVEL, _GZIP_WBITS
    )
