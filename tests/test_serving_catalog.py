"""The serving catalog, reports from one cached table, and image tables, by their values."""

from __future__ import annotations

import hashlib
import os
import struct
import tempfile
import zlib

import pytest
from riverlake.sources.images import image_table


def test_image_rows_hold_the_pixels(spark):
    def part(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    folder = tempfile.mkdtemp(prefix="riverlake-test-")
    pixels = bytes([255, 0, 0, 0, 0, 255])  # a red and a blue one
    with open(os.path.join(folder, "two.png"), "wb") as out:
        out.write(b"\x89PNG\r\n\x1a\n" + part(b"IHDR", struct.pack(">IIBBBBB", 2, 1, 8, 2, 0, 0, 0))
                  + part(b"IDAT", zlib.compress(b"\0" + pixels)) + part(b"IEND", b""))
    with open(os.path.join(folder, "broken.png"), "wb") as out:
        out.write(b"no image")
    row, = image_table(spark, folder, f"{folder}/table").collect()
    assert (row["width"], row["height"], row["n_channels"], row["data_bytes"]) == (2, 1, 3, 6) and row["origin"].endswith("two.png")
    assert row["data_sha256"] == hashlib.sha256(bytes([0, 0, 255, 255, 0, 0])).hexdigest()
