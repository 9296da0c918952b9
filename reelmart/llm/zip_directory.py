"""Parse a ZIP or ZIP64 central directory with a few reads at the end of the file. Layouts follow PKWARE's APPNOTE."""

import struct
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fields used here."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


_EOCD = _RecordFormat(b"PK\x05\x06", "<4s6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<4s4xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<4s28xQQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordFormat(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<4s22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member whose data occupies ``length`` bytes from offset ``start``."""

    name: str
    method: int
    start: int
    length: int


def _unpack_record(fmt: _RecordFormat, data: bytes, position: int = 0) -> tuple:
    if not data.startswith(fmt.signature, position) or position + fmt.size > len(data):
        raise ValueError(
            f"a ZIP record with the signature {fmt.signature!r} is missing or cut off"
        )
    return struct.unpack_from(fmt.layout, data, position)[1:]


def _read_record(fmt: _RecordFormat, file: pa.NativeFile, offset: int) -> tuple:
    return _unpack_record(fmt, file.read_at(fmt.size, offset))


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _EOCD.size
    locator_size = _ZIP64_EOCD_LOCATOR.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    position = len(tail) - eocd_size + 1
    while (position := tail.rfind(_EOCD.signature, 0, max(position + 3, 0))) >= 0:
        *directory_info, comment_size = _unpack_record(_EOCD, tail, position)
        # The comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
        if position + eocd_size + comment_size != len(tail):
            continue
        if position >= locator_size and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, position - locator_size
        ):
            return _read_record(
                _ZIP64_EOCD,
                file,
                *_unpack_record(_ZIP64_EOCD_LOCATOR, tail, position - locator_size),
            )
        return tuple(directory_info)
    raise ValueError("not a ZIP file, or cut off: it has no end of central directory")


def _parse_zip64_extra(extra: bytes) -> list[int]:
    """Return the 64-bit values in an entry's ZIP64 extra field."""
    position = 0
    while position + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, position)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            return list(struct.unpack_from(f"<{size // 8}Q", extra, position + 4))
        position += 4 + size
    return []


def list_members(file: pa.NativeFile) -> list[Member]:
    entry_count, directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    position = 0
    members = []
    for _ in range(entry_count):
        entry = _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, position)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        name_end = position + _CENTRAL_DIRECTORY_HEADER.size + name_size
        name = directory[name_end - name_size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        values64 = _parse_zip64_extra(directory[name_end : name_end + extra_size])
        values32 = uncompressed_size, compressed_size, header_offset
        _, compressed_size, header_offset = (
            values64.pop(0) if v == _ZIP64_SENTINEL and values64 else v
            for v in values32
        )
        # The local header has its own name and extra fields, whose lengths may differ from the central directory's.
        start = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_read_record(_LOCAL_HEADER, file, header_offset))
        )
        members.append(Member(name, method, start, compressed_size))
        position = name_end + extra_size + comment_size
    return members
