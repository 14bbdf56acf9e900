"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of 256. Of each block the minimum is subtracted and
the rest packed at the bit width that holds nine tenths of its values; the
high bits of the others go to an exception list. A coded run is

    header     count, blocks, exceptions (3 x uint32)
    minima     one uint32 a block
    widths     one uint8 a block
    exceptions positions (uint32), then high bits (uint32)
    blocks     packed bits, each block padded to whole bytes

all little-endian. The start of each block follows from the widths before it.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
HELD = 0.9


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    table = np.pad(ids.astype("<u4"), (0, blocks * BLOCK - count), mode="edge") if count else np.zeros(0, "<u4")
    table = table.reshape(blocks, BLOCK)
    minima = table.min(axis=1) if blocks else np.zeros(0, "<u4")
    table = table - minima[:, None]
    rank = int(HELD * (BLOCK - 1))
    widths = _bit_lengths(np.partition(table, rank, axis=1)[:, rank]) if blocks else np.zeros(0, np.uint8)
    high = table >> np.minimum(widths, 31)[:, None] * (widths < 32)[:, None]
    high[widths == 32] = 0
    positions = np.flatnonzero(high)
    packed: list[bytes] = [b""] * blocks
    for width in np.unique(widths[widths > 0]).tolist():
        at = np.flatnonzero(widths == width)
        wide = ">u2" if width <= 16 else ">u4"
        whole = 16 if width <= 16 else 32
        low = (table[at] & ((1 << width) - 1)).astype(wide)
        bits = np.unpackbits(low.view(np.uint8), axis=1).reshape(len(at), BLOCK, whole)[:, :, whole - width:]
        rows = np.packbits(bits.reshape(len(at), BLOCK * width), axis=1)
        for i, row in zip(at.tolist(), rows):
            packed[i] = row.tobytes()
    header = np.array([count, blocks, len(positions)], "<u4")
    return b"".join([header.tobytes(), minima.astype("<u4").tobytes(), widths.tobytes(), positions.astype("<u4").tobytes(),
                     high.ravel()[positions].astype("<u4").tobytes(), *packed])


def block_starts(widths: np.ndarray) -> np.ndarray:
    """Byte at which each block begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])


def unpack(coded: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a coded run; only the blocks that hold them are read."""
    count, blocks, patched = np.frombuffer(coded, "<u4", 3).tolist()
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, "<u4")
    at = 12
    minima = np.frombuffer(coded, "<u4", blocks, at)
    widths = np.frombuffer(coded, np.uint8, blocks, at := at + 4 * blocks)
    positions = np.frombuffer(coded, "<u4", patched, at := at + blocks)
    high = np.frombuffer(coded, "<u4", patched, at := at + 4 * patched)
    at += 4 * patched
    first, last = start // BLOCK, -(-stop // BLOCK)
    starts = block_starts(widths) + at
    table = np.zeros((last - first, BLOCK), "<u4")
    data = np.frombuffer(coded, np.uint8)
    own = widths[first:last]
    for width in np.unique(own[own > 0]).tolist():
        rows = np.flatnonzero(own == width)
        packed = data[starts[first:last][rows][:, None] + np.arange(width * (BLOCK // 8))]
        whole = 16 if width <= 16 else 32
        bits = np.zeros((len(rows), BLOCK, whole), np.uint8)
        bits[:, :, whole - width:] = np.unpackbits(packed, axis=1).reshape(len(rows), BLOCK, width)
        table[rows] = np.packbits(bits.reshape(len(rows), BLOCK * whole), axis=1).view(">u2" if whole == 16 else ">u4")
    flat = table.ravel()
    lo, hi = np.searchsorted(positions, [first * BLOCK, last * BLOCK])
    patch = positions[lo:hi].astype(np.int64)
    flat[patch - first * BLOCK] |= high[lo:hi] << widths[patch // BLOCK].astype(np.uint32)
    flat = (flat.reshape(-1, BLOCK) + minima[first:last, None]).ravel()
    return flat[start - first * BLOCK : stop - first * BLOCK].astype("<u4")
