"""The Zstandard WARC format: a dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

MAX_RECORD_BYTES = 256 << 20

# Magic numbers of the dictionary frame and of the first of the 16 skippable frame types.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50

# A skippable frame header contains the magic number and the frame size.
_FRAME_HEADER_BYTES = 8

# Small reads limit how much data is decompressed before the frame size is checked.
_READ_BYTES = 4096

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_HEADER_TERMINATOR = b"\r\n\r\n"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """The frame that opens an archive; nothing if there is no dictionary."""
    return (
        dictionary
        and struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(dictionary)) + dictionary
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to ``None`` and adding ``Content-Length``."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header = f"{_VERSIONS[-1]}\r\n{fields}Content-Length: {len(block)}"
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record. Return its headers, by lowercase name, and block."""
    header, _, body = record.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise ValueError(f"unknown version line {version[:20]!r}")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name = name.lower()
        if not (name and colon) or name in headers and name in _REQUIRED_HEADERS:
            raise ValueError(f"malformed or repeated header {line[:40]!r}")
        headers[name] = (
            f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
        )
    for name, pattern in _REQUIRED_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ValueError(f"missing or malformed {name}")
    length = int(headers["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise ValueError(
            f"content-length is {length} but the frame holds {len(body) - 4} bytes"
        )
    block = body[:length]
    check_digest(headers, "warc-block-digest", block)
    return headers, block


def extract_payload(headers: Mapping[str, str], block: bytes) -> bytes | None:
    """Strip a block's HTTP header and verify the payload digest. Return ``None`` for revisits."""
    if headers["warc-type"] == "revisit":
        return None
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, block = block.partition(_HEADER_TERMINATOR)
    # The digest of a truncated, segmented or chunked payload does not describe the stored bytes.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if not is_partial and b"transfer-encoding" not in http_header.lower():
        check_digest(headers, "warc-payload-digest", block)
    return block


def check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Raise ``ValueError`` if the header has a hex or Base32 digest that does not match."""
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise ValueError(f"{header_name} does not match")


class FrameReader:
    """Iterate over the decompressed frames of an archive, keeping one in memory at a time.

    ``offset`` is the byte offset of the current frame. Corrupt data raises ``ValueError``.
    """

    def __init__(self, stream: BinaryIO, max_bytes: int = MAX_RECORD_BYTES):
        self.offset = 0
        self._stream, self._max_bytes = stream, max_bytes
        self._pending, self._fetched = b"", 0

    def __iter__(self) -> Iterator[bytes]:
        decoder = zstandard.ZstdDecompressor()
        try:
            while header := self._take(_FRAME_HEADER_BYTES):
                if header.startswith(zstandard.FRAME_HEADER):
                    yield self._decoded(decoder, header)
                elif dictionary := self._skipped(header):
                    decoder = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(dictionary)
                    )
                self.offset = self._fetched - len(self._pending)
        except zstandard.ZstdError as error:
            raise ValueError(f"damaged frame: {error}") from error

    def _take(self, num_bytes: int) -> bytes:
        if len(self._pending) < num_bytes:
            chunk = self._stream.read(num_bytes - len(self._pending))
            self._pending, self._fetched = self._pending + chunk, self._fetched + len(
                chunk
            )
        data, self._pending = self._pending[:num_bytes], self._pending[num_bytes:]
        return data

    def _decoded(self, decoder: zstandard.ZstdDecompressor, header: bytes) -> bytes:
        frame_decoder = decoder.decompressobj()
        content = bytearray(frame_decoder.decompress(header))
        while not frame_decoder.eof:
            if not (chunk := self._take(_READ_BYTES)):
                raise ValueError("the file ends inside a frame")
            content += frame_decoder.decompress(chunk)
            if len(content) > self._max_bytes:
                raise ValueError(f"a frame holds more than {self._max_bytes} bytes")
        self._pending = frame_decoder.unused_data + self._pending
        return bytes(content)

    def _skipped(self, header: bytes) -> bytes | None:
        """Consume a skippable frame and return its dictionary, if it contains one."""
        if len(header) < _FRAME_HEADER_BYTES:
            raise ValueError("the file ends inside a frame")
        magic, size = struct.unpack("<II", header)
        if magic & ~0xF != _SKIPPABLE_FRAME_MAGIC:
            raise ValueError("not a Zstandard frame")
        if size > self._max_bytes:
            raise ValueError(f"a frame holds more than {self._max_bytes} bytes")
        if len(content := self._take(size)) < size:
            raise ValueError("the file ends inside a frame")
        if magic != _DICTIONARY_FRAME_MAGIC:
            return None
        if self.offset:
            raise ValueError("a dictionary frame must open the file")
        if not content.startswith(zstandard.FRAME_HEADER):
            return content
        if zstandard.frame_content_size(content) > self._max_bytes:
            raise ValueError(f"a frame holds more than {self._max_bytes} bytes")
        return zstandard.decompress(content, self._max_bytes)
