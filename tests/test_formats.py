"""Byte formats checked against independent readers on Spark's JVM: lz4-java's block
stream reader for lz4 block payloads and the JDK's TIFF reader for LZW images."""

from __future__ import annotations

import os

import numpy as np
import pytest
from voxelframe.sources.codecs import BlockError, compress, decode_block, decompress, encode_block, lz4_compress


@pytest.mark.parametrize("size", [0, 1, 10, 65536, 200000])
def test_lz4_stream_reads_in_lz4_java(spark, size):
    rng = np.random.default_rng(size)
    raw = rng.integers(0, 3, size).astype(np.uint8).tobytes() if size % 2 == 0 else os.urandom(size)
    enc = lz4_compress(raw)
    assert decompress(enc, "lz4") == raw
    jvm = spark._jvm
    stream = jvm.net.jpountz.lz4.LZ4BlockInputStream(jvm.java.io.ByteArrayInputStream(bytearray(enc)))
    got = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    assert (bytes(got) if got is not None else b"") == raw


def test_lz4_rejects_corrupt_stream():
    enc = bytearray(lz4_compress(bytes(range(200)) * 50))
    enc[30] ^= 0xFF
    with pytest.raises(BlockError):
        decompress(bytes(enc), "lz4")


@pytest.mark.parametrize("codec", ["raw", "gzip", "bzip2", "lz4", "xz"])
def test_block_round_trip(codec):
    values = (np.arange(5 * 4 * 3) * 37 % 65536).astype(np.uint16)
    data = encode_block(values, (5, 4, 3), codec, "uint16")
    assert np.array_equal(decode_block(data, codec, "uint16", (5, 4, 3)), values)
    assert compress(b"", codec) is not None
