"""Serialize and parse WARC 1.1 records, and read archives with one zstandard frame per record."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for zstandard frames, skippable frames and the skippable dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# WARC spec requirements for every record, and the record types that also require a target URI.
VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TARGETED_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"

_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)

# A skippable frame begins with its magic number and its size.
_HEADER, _HEADER_BYTES = "<II", 8

# Decompress frames in small chunks, since the input can expand by a factor of 30,000.
_READ_CHUNK_BYTES = 2048

# Readers find a record boundary by scanning for a frame that decodes to the start of a record.
_FRAME_START = struct.pack("<I", FRAME_MAGIC)
_RECORD_START = b"WARC/1."
_SEARCH_BYTES = 64 * 1024


class MalformedArchive(ValueError):
    """An archive or record does not conform to the format."""


class NestedArchive(ValueError):
    """A payload contains another archive's frames, making a split's first record ambiguous."""


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding its Content-Length header."""
    lines = [VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return header + BLANK_LINE + block + BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its header fields (keyed by lower-case name) and payload.

    For an HTTP message, the payload is the body, with any transfer encoding left intact.
    """
    header, separator, rest = record.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    _require(version in VERSIONS and separator == BLANK_LINE, "no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        _require(bool(name and colon), "a header line is no field")
        _require(
            name not in fields or name not in MANDATORY_FIELDS, f"{name} is repeated"
        )
        fields[name] = f"{fields[name]}, {value}" if name in fields else value

    target_fields = (
        ("warc-target-uri",) if fields.get("warc-type") in TARGETED_TYPES else ()
    )
    for name in MANDATORY_FIELDS + target_fields:
        _require(bool(fields.get(name)), f"{name} is missing")
    _require(bool(_DATE.fullmatch(fields["warc-date"])), "warc-date is no UTC time")
    _require(rest.endswith(BLANK_LINE), "the record does not end in a blank line")
    block = rest[: -len(BLANK_LINE)]
    declared_length = fields["content-length"].lstrip("0") or "0"
    _require(
        declared_length == str(len(block)),
        f"content-length is {declared_length}, not {len(block)}",
    )

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(fields, "warc-block-digest", block)
    if fields["warc-type"] != "revisit" and "warc-segment-number" not in fields:
        _check_digest(fields, "warc-payload-digest", payload)
    return fields, payload


def base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Compress a dictionary and wrap it in the skippable frame that starts an archive."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack(_HEADER, DICTIONARY_MAGIC, len(content)) + content


class FrameReader:
    """Decodes one split of a seekable archive, keeping one frame in memory at a time.

    A split is read from the first record that starts inside it up to the first that starts after
    it, so every frame is read exactly once regardless of the split boundaries.
    """

    def __init__(self, stream: BinaryIO, max_frame_bytes: int) -> None:
        self._stream = stream
        self._max_frame_bytes = max_frame_bytes
        self._size = stream.seek(0, io.SEEK_END)
        self._decompressor = zstandard.ZstdDecompressor()
        self._seek(0)

    def split(
        self, start: int, end: int
    ) -> Iterator[tuple[int, bytes | MalformedArchive]]:
        """Yield each frame's offset with its content or error, continuing after errors."""
        offset, last_frame_end = 0, end
        if start:
            self._load_dictionary()
            offset = self._first_record(start, end)
        while offset is not None and offset < self._size:
            frame = self._frame_at(offset)
            if offset >= end and _is_record(frame):
                break
            if frame is not None:
                yield offset, frame
            if isinstance(frame, MalformedArchive):
                offset = self._first_record(offset + 1, end)
            else:
                offset = last_frame_end = self._position
        # A later split would mistake a record nested in these frames for its own first record.
        if (nested_offset := self._first_record(end, last_frame_end)) is not None:
            raise NestedArchive(
                f"a payload holds a record at {nested_offset}; read the archive unsplit"
            )

    def _load_dictionary(self) -> None:
        """Load the leading dictionary, if present. The first split reports any error in it."""
        self._seek(0)
        if int.from_bytes(self._peek(4), "little") == DICTIONARY_MAGIC:
            self._frame_at(0)

    def _first_record(self, start: int, end: int) -> int | None:
        """Return the offset of the first record frame starting in `[start, end)`, or None."""
        while start < min(end, self._size):
            self._seek(start)
            window_size = min(_SEARCH_BYTES, end - start)
            magic_index = self._peek(window_size + len(_FRAME_START) - 1).find(
                _FRAME_START
            )
            if magic_index >= 0 and _is_record(self._frame_at(start + magic_index)):
                return start + magic_index
            start += window_size if magic_index < 0 else magic_index + 1
        return None

    def _frame_at(self, offset: int) -> bytes | MalformedArchive | None:
        """Return a frame's content, an error if it is malformed, or None if it is skippable."""
        if offset != self._position:
            self._seek(offset)
        try:
            header = self._peek(_HEADER_BYTES)
            _require(len(header) == _HEADER_BYTES, "the archive is cut off")
            magic, size = struct.unpack(_HEADER, header)
            if magic in SKIPPABLE_MAGICS:
                return self._skip(magic, size)
            _require(magic == FRAME_MAGIC, "no zstandard frame")
            return self._decode()
        except (MalformedArchive, zstandard.ZstdError) as error:
            return MalformedArchive(str(error))

    def _skip(self, magic: int, size: int) -> None:
        """Consume a skippable frame, loading the dictionary if it contains one."""
        _require(size <= self._max_frame_bytes, "a skippable frame is too large")
        self._take(_HEADER_BYTES)
        _require(len(self._peek(size)) == size, "the archive is cut off")
        if magic != DICTIONARY_MAGIC:
            self._take(size)
            return
        _require(
            self._position == _HEADER_BYTES, "a dictionary comes after the first frame"
        )
        is_compressed = (
            size >= 4 and int.from_bytes(self._peek(4), "little") == FRAME_MAGIC
        )
        dictionary = self._decode() if is_compressed else self._take(size)
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def _decode(self) -> bytes:
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            chunk = self._take(_READ_CHUNK_BYTES)
            _require(bool(chunk), "the archive is cut off")
            content += decoder.decompress(chunk)
            _require(len(content) <= self._max_frame_bytes, "a frame is too large")
        self._pending = decoder.unused_data + self._pending
        self._position -= len(decoder.unused_data)
        return bytes(content)

    def _seek(self, offset: int) -> None:
        self._pending, self._position = b"", self._stream.seek(offset)

    def _peek(self, size: int) -> bytes:
        while len(self._pending) < size and (
            chunk := self._stream.read(size - len(self._pending))
        ):
            self._pending += chunk
        return self._pending[:size]

    def _take(self, size: int) -> bytes:
        data = self._peek(size)
        self._pending = self._pending[size:]
        self._position += len(data)
        return data


def _is_record(frame: bytes | MalformedArchive | None) -> bool:
    return isinstance(frame, bytes) and frame.startswith(_RECORD_START)


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, declared_digest = fields.get(name, "").lower().partition(":")
    if algorithm in ("sha1", "sha256", "md5"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (base32(digest).lower().rstrip("="), digest.hex())
        _require(
            declared_digest.rstrip("=") in encoded_digests, f"{name} does not match"
        )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise MalformedArchive(message)
