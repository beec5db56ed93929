"""WARC records in Zstandard archives that start with their own dictionary.

An archive is a skippable frame with the dictionary, followed by one frame for
each record. Short pages compress well because they share the dictionary, and
any record can be decoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_FRAME = 0x184D2A5D
ZSTANDARD_FRAME = b"\x28\xb5\x2f\xfd"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
READ_BYTES = 1 << 16


class Record(NamedTuple):
    """One record as read; problem says what is wrong with it, if anything."""

    record_id: str | None
    record_type: str | None
    url: str | None
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None  # hexadecimal SHA-1
    payload: bytes | None
    problem: str | None


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(record_id: str, url: str, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A response record, or without its payload a revisit record of another one."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode()) + (payload if refers_to is None else b"")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
               "WARC-Date": date, "WARC-Target-URI": " ".join(url.split()),
               "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block)}
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class ArchiveWriter:
    """Write records to an archive, each in a frame of its own."""

    def __init__(self, out: BinaryIO, dictionary: bytes):
        self._out, self.written = out, 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self._compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        if dictionary:
            self._write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)

    def _write(self, data: bytes) -> None:
        self._out.write(data)
        self.written += len(data)

    def add(self, record: bytes) -> None:
        self._write(self._compressor.compress(record))

    def close(self) -> None:
        self._out.close()


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> Record:
    """Read one record and check its version, required headers, lengths and digests."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = _headers(lines)
    missing = [name for name in REQUIRED if not headers.get(name)]
    length = headers.get("content-length", "")
    problem = None
    if not version.startswith("WARC/1.") or not blank:
        problem = "no WARC header"
    elif missing:
        problem = f"without {', '.join(missing)}"
    elif not length.isdecimal() or int(length) + 4 != len(rest) or not rest.endswith(b"\r\n\r\n"):
        problem = "length differs from Content-Length"
    block = rest[:-4]
    if problem is None and headers.get("warc-block-digest", digest := _digest(block)) != digest:
        problem = "block differs from its digest"
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, stated = headers.get("warc-type"), headers.get("warc-payload-digest", "")
    size = _headers(http.decode("latin-1").split("\r\n")[1:]).get("content-length", "")
    if problem is None and kind == "response":
        if size != str(len(payload)):
            problem = "payload length differs from the page's Content-Length"
        elif stated and stated != _digest(payload):
            problem = "payload differs from its digest"
    try:
        digest = base64.b32decode(stated.removeprefix("sha1:")).hex() or None
    except ValueError:
        digest, problem = None, problem or "unreadable payload digest"
    name = lambda key: headers[key].strip("<>") if key in headers else None
    return Record(name("warc-record-id"), kind, headers.get("warc-target-uri"), name("warc-refers-to"),
                  int(size) if size.isdecimal() else None, digest, payload if kind == "response" else None, problem)


def _broken(problem: str) -> Record:
    return Record(*[None] * 7, problem)


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """All records of an archive; a damaged frame ends it with a record that names the problem."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        size = struct.unpack("<I", start[4:])[0]
        dictionary, start = source.read(size), b""
        if len(dictionary) != size:
            yield _broken("dictionary cut short")
            return
        if dictionary.startswith(ZSTANDARD_FRAME):  # the dictionary may itself be compressed
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    waiting = start or source.read(READ_BYTES)
    while waiting:
        frame, parts = decompressor.decompressobj(), []
        try:
            while waiting:
                parts.append(frame.decompress(waiting))
                waiting = frame.unused_data if frame.eof else source.read(READ_BYTES)
                if frame.eof:
                    break
        except zstandard.ZstdError as error:
            yield _broken(f"damaged frame: {error}")
            return
        if not frame.eof:
            yield _broken("last frame cut short")
            return
        yield parse_record(b"".join(parts))
        waiting = waiting or source.read(READ_BYTES)
