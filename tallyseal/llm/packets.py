"""Pack many small numbers into few rows to reduce shuffle overhead.

With one row per word or shingle, the row overhead far exceeds the payload. A packet is a single row that holds all
the data from one slice of texts for one shard, as compressed arrays.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKET_TYPE = "array<binary>"

_CODEC = pa.Codec("zstd", compression_level=1)


def pack(*arrays: np.ndarray) -> list[bytes]:
    """Compress arrays of 64-bit values. Bytes are grouped by significance, so small values take little space."""
    return list(map(_pack_array, arrays))


def unpack(packets: pa.Array | pa.ChunkedArray) -> Iterator[list[np.ndarray]]:
    """Yield each packet's arrays as int64. Use ``view`` to restore any other original dtype."""
    for packet in packets:
        yield [_unpack_array(blob) for blob in packet.as_py()]


def _pack_array(values: np.ndarray) -> bytes:
    """Serialize an array as its maximum byte width, its length, and one compressed plane per byte of width."""
    unsigned = np.ascontiguousarray(values).view(np.uint64)
    width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
    # Compress each plane as a separate frame so it gets its own entropy coding. The frames decompress as one stream.
    planes = (
        _CODEC.compress((unsigned >> 8 * byte).astype(np.uint8), asbytes=True)
        for byte in range(width)
    )
    return b"".join([bytes([width]), len(unsigned).to_bytes(7, "little"), *planes])


def _unpack_array(blob: bytes) -> np.ndarray:
    width = blob[0]
    count = int.from_bytes(blob[1:8], "little")
    values = np.zeros(count, np.int64)
    for plane in np.frombuffer(
        _CODEC.decompress(blob[8:], width * count), np.uint8
    ).reshape(width, count)[::-1]:
        values <<= 8
        values |= plane
    return values
