"""Version texts of libraries made up for the tests."""

import struct

import pytest

from driftkit.functions.pe_version import VERSION_KEYS, MalformedVersion, read_version_strings


def padded(data):
    return data + b"\0" * (-len(data) % 4)


def block(key, value=b"", stated=None, children=(), extra=0):
    body = padded(b"\0" * 6 + key.encode("utf-16-le") + b"\0\0") + value
    for child in children:
        body = padded(body) + child
    return struct.pack("<HHH", len(body) + extra, len(value) if stated is None else stated, 0) + body[6:]


def text(key, value, end="\0"):
    return block(key, (value + end).encode("utf-16-le"), len(value))


def table(language, description, end="\0"):
    return block(language, children=[text("FileVersion", "1.2"), text("FileDescription", description, end)])


def version(*tables, translation=None, fixed=b"\0" * 52):
    languages = [block("VarFileInfo", children=[block("Translation", translation)])] if translation else []
    return block("VS_VERSION_INFO", fixed, children=[block("StringFileInfo", children=tables), *languages])


def library(resource, missing=0):
    """A 32-bit image with one section that holds only a version resource."""
    entry = lambda key, at: struct.pack("<IIHHHHII", 0, 0, 0, 0, 0, 1, key, at)
    tree = entry(16, 0x80000018) + entry(1, 0x80000030) + entry(0x409, 0x48) + struct.pack("<IIII", 0x1058, len(resource), 0, 0)
    section = tree + resource
    optional = struct.pack("<H90xI", 0x10B, 16) + b"\0" * 16 + struct.pack("<II", 0x1000, len(section)) + b"\0" * 104
    header = b"MZ" + b"\0" * 58 + struct.pack("<I", 64) + b"PE\0\0" + struct.pack("<HHIIIHH", 0x14C, 1, 0, 0, 0, len(optional), 0)
    header += optional + struct.pack("<8sIIII16x", b".rsrc", len(section), 0x1000, len(section), 512)
    return header.ljust(512, b"\0") + section[: len(section) - missing]


GERMAN, ENGLISH = table("040704b0", "Bibliothek"), table("040904B0", "Library")


@pytest.mark.parametrize(
    ("resource", "description"),
    [
        (version(GERMAN, ENGLISH, translation=struct.pack("<4H", 0x409, 1200, 0x407, 1200)), "Library"),
        (version(ENGLISH, GERMAN, translation=struct.pack("<4H", 0x407, 1200, 0x409, 1200)), "Bibliothek"),
        (version(GERMAN, ENGLISH), "Bibliothek"),
        (version(GERMAN, translation=struct.pack("<2H", 0x40C, 1200)), "Bibliothek"),
        (version(table("040904B0", "no end", end="")), "no end"),
        (version(table("040904B0", "cut\0off")), "cut"),
        (version(table("040904B0", "")), ""),
        (version(ENGLISH, fixed=b""), "Library"),
        (version(block("040904B0")), None),
        (version(), None),
    ],
)
def test_language_and_ends_of_texts(resource, description):
    found = read_version_strings(library(resource))
    assert tuple(found) == VERSION_KEYS
    assert found["FileDescription"] == description


@pytest.mark.parametrize(
    "content",
    [
        library(version(ENGLISH), missing=8),
        library(block("VS_VERSION_INFO", extra=8)),
        library(version(block("040904B0", children=[block("FileVersion", extra=64)]))),
    ],
)
def test_parts_that_reach_too_far(content):
    with pytest.raises(MalformedVersion):
        read_version_strings(content)


@pytest.mark.parametrize("content", [None, b"", b"plain text" * 20])
def test_other_files_have_no_version(content):
    assert set(read_version_strings(content).values()) == {None}
