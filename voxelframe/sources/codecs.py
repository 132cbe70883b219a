"""Block file layout of the chunked array store.

A block file is a big-endian header ``uint16 mode (0)``, ``uint16 rank``, one
``uint32`` size per axis (the block's cropped shape), then the values, big-endian,
axis 0 fastest, compressed with the dataset's codec.  These helpers run inside
Spark tasks (Arrow/pandas functions); they handle one block at a time.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import struct
import zlib

import numpy as np
import pyarrow as pa
import xxhash

from voxelframe.functions.dtypes import np_dtype

CODECS = ("raw", "gzip", "bzip2", "lz4", "xz")

# lz4 payloads use the block stream framing of the lz4-java library: per block the
# magic "LZ4Block", a token (method 0x10 raw or 0x20 lz4, plus log2(block size) - 10),
# little-endian int32 compressed length, decompressed length and checksum (xxhash32
# with seed 0x9747b28c of the decompressed bytes, low 28 bits), then the data; an
# empty block ends the stream.
LZ4_MAGIC = b"LZ4Block"
LZ4_RAW, LZ4_COMPRESSED = 0x10, 0x20
LZ4_SEED = 0x9747B28C
LZ4_BLOCK = 1 << 16
LZ4_CHECK_MASK = 0x0FFFFFFF


def _lz4_check(chunk: bytes) -> int:
    return xxhash.xxh32_intdigest(chunk, seed=LZ4_SEED) & LZ4_CHECK_MASK


def _lz4_level(block: int) -> int:
    return max(0, (block - 1).bit_length() - 10)


def lz4_compress(raw: bytes, block: int = LZ4_BLOCK) -> bytes:
    out = bytearray()
    level = _lz4_level(block)
    for start in range(0, len(raw), block):
        chunk = raw[start:start + block]
        packed = pa.compress(chunk, codec="lz4_raw", asbytes=True)
        method = LZ4_COMPRESSED
        if len(packed) >= len(chunk):
            packed, method = chunk, LZ4_RAW
        check = _lz4_check(chunk)
        out += LZ4_MAGIC + bytes([method | level]) + struct.pack("<iiI", len(packed), len(chunk), check)
        out += packed
    out += LZ4_MAGIC + bytes([LZ4_RAW | level]) + struct.pack("<iiI", 0, 0, 0)
    return bytes(out)


def lz4_decompress(payload: bytes) -> bytes:
    out = bytearray()
    pos = 0
    view = memoryview(payload)
    while True:
        if bytes(view[pos:pos + 8]) != LZ4_MAGIC or pos + 21 > len(payload):
            raise BlockError("lz4 block stream is truncated or has a bad magic")
        token = view[pos + 8]
        packed_len, raw_len, check = struct.unpack("<iiI", view[pos + 9:pos + 21])
        pos += 21
        if raw_len == 0:
            return bytes(out)
        data = bytes(view[pos:pos + packed_len])
        pos += packed_len
        if len(data) != packed_len:
            raise BlockError("lz4 block is truncated")
        if token & 0xF0 == LZ4_RAW:
            chunk = data
        elif token & 0xF0 == LZ4_COMPRESSED:
            chunk = pa.decompress(data, decompressed_size=raw_len, codec="lz4_raw", asbytes=True)
        else:
            raise BlockError("lz4 block has an unknown method")
        if len(chunk) != raw_len or _lz4_check(chunk) != check:
            raise BlockError("lz4 block checksum does not match")
        out += chunk


class BlockError(ValueError):
    """A block file that does not decode."""


def decompress(payload: bytes, codec: str) -> bytes:
    try:
        if codec == "raw":
            return bytes(payload)
        if codec == "gzip":
            return gzip.decompress(payload)
        if codec == "bzip2":
            return bz2.decompress(payload)
        if codec == "xz":
            return lzma.decompress(payload)
        if codec == "lz4":
            return lz4_decompress(payload)
    except (OSError, EOFError, ValueError, lzma.LZMAError, zlib.error, pa.ArrowException) as exc:
        raise BlockError(f"payload does not decompress with {codec}: {exc}") from exc
    raise BlockError(f"unknown codec {codec!r}")


def compress(raw: bytes, codec: str) -> bytes:
    if codec == "raw":
        return raw
    if codec == "gzip":
        return gzip.compress(raw, compresslevel=6, mtime=0)
    if codec == "bzip2":
        return bz2.compress(raw, 9)
    if codec == "xz":
        return lzma.compress(raw)
    if codec == "lz4":
        return lz4_compress(raw)
    raise BlockError(f"unknown codec {codec!r}")


def parse_header(data: bytes) -> tuple[int, tuple[int, ...], int]:
    """Returns (mode, shape, header length)."""
    if len(data) < 4:
        raise BlockError("block shorter than its header")
    mode, rank = struct.unpack(">HH", data[:4])
    end = 4 + 4 * rank
    if len(data) < end:
        raise BlockError("truncated header")
    shape = struct.unpack(">" + "I" * rank, data[4:end])
    return mode, tuple(shape), end


def decode_block(data: bytes, codec: str, data_type: str, expected_shape) -> np.ndarray:
    """Decode one block into a flat array in axis-0-fastest order, checking the header
    against ``expected_shape`` (the cropped extent of the block in its grid)."""
    mode, shape, end = parse_header(data)
    if mode != 0:
        raise BlockError(f"unsupported block mode {mode}")
    expected = tuple(int(s) for s in expected_shape)
    if shape != expected:
        raise BlockError(f"header shape {shape} differs from the block extent {expected}")
    raw = decompress(data[end:], codec)
    dt = np_dtype(data_type)
    n = int(np.prod(shape)) if shape else 0
    if len(raw) != n * dt.itemsize:
        raise BlockError(f"payload holds {len(raw)} bytes, expected {n * dt.itemsize}")
    return np.frombuffer(raw, dtype=dt)


def encode_block(values: np.ndarray, shape, codec: str, data_type: str) -> bytes:
    """Encode a flat axis-0-fastest array as a block file."""
    shape = tuple(int(s) for s in shape)
    header = struct.pack(">HH", 0, len(shape)) + struct.pack(">" + "I" * len(shape), *shape)
    raw = np.ascontiguousarray(values, dtype=np_dtype(data_type)).tobytes()
    return header + compress(raw, codec)


def block_extent(grid, block_size, dims) -> tuple[int, ...]:
    """Cropped shape of block ``grid``."""
    return tuple(
        int(min(int(b), int(n) - int(g) * int(b))) for g, b, n in zip(grid, block_size, dims)
    )


def nonzero_mask(values: np.ndarray) -> np.ndarray:
    """Non-zero test where NaN counts as non-zero."""
    return values != 0


def scatter_rows(table, origin, shape, dtype: np.dtype, data_type: str) -> np.ndarray:
    """A flat (axis 0 fastest) array of ``shape`` holding the rows of an Arrow table
    ``(c, v, iv)`` placed at ``c - origin``; rows with a null ``c`` are skipped.  Float
    types take ``v``; integer types the exact ``iv`` (the bit pattern for uint64)."""
    arr = np.zeros(int(np.prod(shape)), dtype=dtype)
    c = table.column("c").combine_chunks()
    present = c.is_valid()
    if c.null_count == len(c):
        return arr
    rank = len(shape)
    coords = c.filter(present).flatten().to_numpy().reshape(-1, rank)
    strides = np.cumprod((1,) + tuple(shape[:-1])).astype(np.int64)
    idx = (coords - np.asarray(origin, dtype=np.int64)) @ strides
    if data_type in ("float32", "float64"):
        arr[idx] = table.column("v").combine_chunks().filter(present).to_numpy(zero_copy_only=False)
    else:
        iv = table.column("iv").combine_chunks().filter(present).to_numpy(zero_copy_only=False).astype(np.int64)
        arr[idx] = iv.view(np.uint64) if data_type == "uint64" else iv
    return arr
