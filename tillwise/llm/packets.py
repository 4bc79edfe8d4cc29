"""Pack numeric arrays into binary values, to shuffle a few wide rows, not billions of narrow ones.

Functions that take ``offsets`` produce one binary value (a packet) per pair of adjacent offsets.
These packets can be concatenated, so a whole column of them is decoded in one call.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillwise.llm.blocks import binary_array, sizes_to_offsets, to_utf8_buffer

Packets = pa.Array | pa.ChunkedArray


def pack_fixed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values as raw fixed-width bytes."""
    return binary_array(values, np.asarray(offsets) * values.itemsize)


def unpack_fixed(packets: Packets, dtype: np.typing.DTypeLike) -> np.ndarray:
    """Decode packets produced by `pack_fixed`."""
    return _get_packet_bytes(packets).view(dtype)


def pack_varint(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack non-negative integers as varints: seven data bits and a continuation bit per byte."""
    sizes = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return binary_array(data, byte_offsets[offsets])


def unpack_varint(packets: Packets) -> np.ndarray:
    """Decode packets produced by `pack_varint`."""
    data = _get_packet_bytes(packets)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values


def pack_byte_planes(values: np.ndarray) -> pa.Array:
    """Pack 32-bit integers into one packet: all first bytes, then all second bytes, and so on.

    For mostly small values, this compresses as well as `pack_varint` and is much faster to decode.
    """
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.array([planes.tobytes()])


def unpack_byte_planes(packet: Packets) -> np.ndarray:
    """Decode a packet produced by `pack_byte_planes`."""
    return (
        np.column_stack(_get_packet_bytes(packet).reshape(4, -1))
        .view("<u4")
        .ravel()
        .astype(np.int64)
    )


def _get_packet_bytes(packets: Packets) -> np.ndarray:
    combined = (
        packets.combine_chunks() if isinstance(packets, pa.ChunkedArray) else packets
    )
    return to_utf8_buffer(combined)[0]
