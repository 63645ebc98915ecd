"""Read the version strings of a Windows library from its bytes.

A library (PE file) may carry a version resource: a ``VS_VERSIONINFO`` block
with a ``StringFileInfo`` table of named strings such as ``FileVersion``.
This is a small, bounds-checked reader of exactly that path through the file:
DOS header, PE header, section table, resource directory (type 16), version
block.  It runs per file inside a Spark task.

Outcomes follow what a version query of the operating system reports:

* bytes that are not a PE file, or a PE file without a version resource, have
  no version data (every field ``None``) and are read successfully;
* a version resource that is cut short, or has a part longer than the one that
  holds it, raises ``MalformedVersion``.

A resource may hold a table of texts for each of several languages; its
``VarFileInfo`` block lists them in order of preference.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

RT_VERSION = 16
RESOURCE_DIRECTORY = 2
VERSION_KEYS = ("FileVersion", "ProductVersion", "FileDescription", "ProductName")


class MalformedVersion(ValueError):
    """The file's version data cannot be read."""


def _u16(data: bytes, at: int) -> int:
    if at < 0 or at + 2 > len(data):
        raise MalformedVersion(f"read of 2 bytes at {at} outside {len(data)} bytes")
    return struct.unpack_from("<H", data, at)[0]


def _u32(data: bytes, at: int) -> int:
    if at < 0 or at + 4 > len(data):
        raise MalformedVersion(f"read of 4 bytes at {at} outside {len(data)} bytes")
    return struct.unpack_from("<I", data, at)[0]


def _align4(n: int) -> int:
    return (n + 3) & ~3


def _utf16z(data: bytes, at: int, end: int) -> tuple[str, int]:
    """The UTF-16LE text from ``at`` up to a NUL or ``end``, and the offset after it."""
    stop = at
    while stop + 2 <= end and data[stop : stop + 2] != b"\0\0":
        stop += 2
    return data[at:stop].decode("utf-16-le", errors="replace"), min(stop + 2, end)


def _sections(data: bytes, pe: int) -> tuple[list[tuple[int, int, int, int]], int, int]:
    n_sections = _u16(data, pe + 6)
    opt_size = _u16(data, pe + 20)
    opt = pe + 24
    magic = _u16(data, opt)
    if magic == 0x10B:
        count_at, dirs_at = opt + 92, opt + 96
    elif magic == 0x20B:
        count_at, dirs_at = opt + 108, opt + 112
    else:
        raise MalformedVersion(f"unknown optional header magic {magic:#x}")
    n_dirs = _u32(data, count_at)
    if n_dirs <= RESOURCE_DIRECTORY:
        return [], 0, 0
    res_rva = _u32(data, dirs_at + 8 * RESOURCE_DIRECTORY)
    res_size = _u32(data, dirs_at + 8 * RESOURCE_DIRECTORY + 4)
    table = opt + opt_size
    sections = []
    for i in range(n_sections):
        s = table + 40 * i
        sections.append((_u32(data, s + 12), _u32(data, s + 8), _u32(data, s + 20), _u32(data, s + 16)))
    return sections, res_rva, res_size


def _offset(sections, rva: int) -> int:
    """File offset of a relative virtual address."""
    for va, vsize, raw, rawsize in sections:
        if va <= rva < va + max(vsize, rawsize):
            return raw + (rva - va)
    raise MalformedVersion(f"address {rva:#x} lies in no section")


def _entries(data: bytes, at: int):
    named, ids = _u16(data, at + 12), _u16(data, at + 14)
    for i in range(named + ids):
        e = at + 16 + 8 * i
        yield _u32(data, e), _u32(data, e + 4)


def _version_block(data: bytes) -> tuple[int, int] | None:
    """(file offset, size) of the first version resource, or None when there is none."""
    if len(data) < 64 or data[:2] != b"MZ":
        return None
    pe = _u32(data, 0x3C)
    if data[pe:pe + 4] != b"PE\0\0":
        return None
    sections, res_rva, res_size = _sections(data, pe)
    if not res_rva or not res_size:
        return None
    root = _offset(sections, res_rva)
    for type_id, type_at in _entries(data, root):
        if type_id != RT_VERSION:
            continue
        if not type_at & 0x80000000:
            raise MalformedVersion("version type entry is not a directory")
        for _, name_at in _entries(data, root + (type_at & 0x7FFFFFFF)):
            node = root + (name_at & 0x7FFFFFFF)
            if name_at & 0x80000000:
                for _, lang_at in _entries(data, node):
                    if lang_at & 0x80000000:
                        raise MalformedVersion("language entry is a directory")
                    node = root + lang_at
                    break
                else:
                    continue
            rva, size = _u32(data, node), _u32(data, node + 4)
            return _offset(sections, rva), size
    return None


def _blocks(data: bytes, start: int, end: int) -> Iterator[tuple[str, int, int, int]]:
    """(key, start of its value, stated value length, end) of each block in [start, end)."""
    while start + 6 <= end:
        length = _u16(data, start)
        if length == 0:
            return
        if start + length > end:
            raise MalformedVersion("a block overruns the one that holds it")
        key, value_at = _utf16z(data, start + 6, start + length)
        yield key, _align4(value_at), _u16(data, start + 2), start + length
        start = _align4(start + length)


def _version_strings(data: bytes) -> dict[str, str]:
    """The named texts of a version block, in the language listed first under Translation.

    Without such a list, or a table in that language, the first table counts.
    """
    tables: dict[str, dict[str, str]] = {}
    language = None
    for _, at, value_length, end in _blocks(data, 0, len(data)):
        if at + value_length > end:
            raise MalformedVersion("the fixed file information overruns its block")
        for kind, at, _, end in _blocks(data, _align4(at + value_length), end):
            for name, at, value_length, end in _blocks(data, at, end):
                if kind == "StringFileInfo":
                    table = tables.setdefault(name.upper(), {})
                    for key, at, value_length, end in _blocks(data, at, end):
                        table.setdefault(key, _utf16z(data, at, end)[0] if value_length else "")
                elif kind == "VarFileInfo" and name == "Translation" and value_length >= 4 and at + 4 <= end:
                    language = language or f"{_u16(data, at):04X}{_u16(data, at + 2):04X}"
    return tables.get(language, next(iter(tables.values()), {}))


def read_version_strings(data: bytes | None) -> dict[str, str | None]:
    """The four version strings of a library; values are None where absent."""
    block = _version_block(data) if data else None
    if block is None:
        return dict.fromkeys(VERSION_KEYS)
    at, size = block
    if at + size > len(data):
        raise MalformedVersion("the file ends before its version resource does")
    strings = _version_strings(data[at : at + size])
    return {key: strings.get(key) for key in VERSION_KEYS}
