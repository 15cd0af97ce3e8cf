"""Range asymmetric numeral coding of token ids with one static frequency table.

All blocks of a segment share the table. Each block holds many interleaved coder states (lanes):
id ``i`` belongs to lane ``i % LANES``, so NumPy codes a whole row of lanes at once. A block keeps
the states and the stream position at regular rows (checkpoints), from which any part of it can
be decoded alone, and a CRC-32 of its ids.

States are 64-bit and move 32 bits at a time: a state stays within [2**31, 2**63).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 18
LANES = 2048
CHECKPOINT_ROWS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)


class FrequencyTable:
    """Frequencies of ids, scaled to sum to 2**PRECISION, each at least 1."""

    def __init__(self, symbols: np.ndarray, scaled: np.ndarray):
        self.symbols, self.scaled = symbols.astype("<u4"), scaled.astype("<u4")
        size = int(symbols[-1]) + 1 if len(symbols) else 0
        self.frequency = np.zeros(size, np.uint64)
        self.start = np.zeros(size, np.uint64)
        self.frequency[symbols] = scaled
        self.start[symbols] = np.cumsum(scaled) - scaled
        self.symbol_at = np.repeat(self.symbols, scaled)

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        """The table of the ids to encode."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        if len(symbols) > 1 << (PRECISION - 1):
            raise ValueError(f"more than {1 << (PRECISION - 1)} distinct ids in a segment")
        counts = counts[symbols]
        room = (1 << PRECISION) - len(symbols)
        scaled = 1 + counts * room // max(1, counts.sum())
        if len(symbols):
            scaled[np.argmax(counts)] += (1 << PRECISION) - scaled.sum()
        return cls(symbols, scaled)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.symbols, prepend=np.uint32(0)).astype("<u4")
        return zlib.compress(steps.tobytes() + self.scaled.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        steps, scaled = np.split(np.frombuffer(zlib.decompress(data), "<u4"), 2)
        return cls(np.cumsum(steps, dtype=np.int64), scaled.astype(np.int64))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encodes one block; the decoder reads ids in their order, so the coder goes backwards."""
    rows = -(-len(ids) // LANES)
    states = np.full(LANES, _LOW)
    words: list[np.ndarray] = []
    written = 0
    marks: list[tuple[int, np.ndarray]] = []
    for row in range(rows - 1, -1, -1):
        symbols = ids[row * LANES:(row + 1) * LANES]
        frequency, start = table.frequency[symbols], table.start[symbols]
        lanes = states[:len(symbols)]
        full = lanes >= frequency << (np.uint64(63) - _BITS)
        out = lanes[full]
        words.append(out.astype("<u4"))
        written += len(out)
        lanes[full] = out >> _WORD
        whole = lanes // frequency
        lanes[:] = (whole << _BITS) + (lanes - whole * frequency) + start
        if row % CHECKPOINT_ROWS == 0:
            marks.append((written, states.copy()))
    marks.reverse()
    head = struct.pack("<QIII", len(ids), zlib.crc32(ids.astype("<u4").tobytes()), len(marks), written)
    index = np.array([written - mark for mark, _ in marks], "<u4").tobytes()
    return b"".join([head, index, *(s.astype("<u8").tobytes() for _, s in marks),
                     *(w.tobytes() for w in reversed(words))])


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The block's ids, or those from checkpoint ``first`` up to checkpoint ``last``."""
    size, checksum, marks, written = struct.unpack_from("<QIII", block)
    at = struct.calcsize("<QIII")
    index = np.frombuffer(block, "<u4", marks, at)
    at += 4 * marks
    saved = np.frombuffer(block, "<u8", marks * LANES, at).reshape(marks, LANES)
    words = np.frombuffer(block, "<u4", written, at + 8 * marks * LANES)
    end = size if last is None or last >= marks else last * CHECKPOINT_ROWS * LANES
    begin = first * CHECKPOINT_ROWS * LANES
    if begin >= end:
        return np.zeros(0, np.uint32)
    ids = np.empty(end - begin, np.uint32)
    states, position = saved[first].astype(np.uint64), int(index[first])
    mask = np.uint64((1 << PRECISION) - 1)
    for row in range(begin, end, LANES):
        lanes = states[:min(LANES, end - row)]
        slots = lanes & mask
        symbols = table.symbol_at[slots]
        ids[row - begin:row - begin + len(lanes)] = symbols
        lanes[:] = table.frequency[symbols] * (lanes >> _BITS) + slots - table.start[symbols]
        low = np.flatnonzero(lanes < _LOW)
        lanes[low] = (lanes[low] << _WORD) | words[position:position + len(low)]
        position += len(low)
    if (begin, end) == (0, size) and zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("a block's ids do not match its checksum")
    return ids


def encode_segment(ids: np.ndarray, block_ids: int = 1 << 20) -> bytes:
    """A frequency table and the blocks that share it."""
    table = FrequencyTable.of(ids)
    parts = [table.to_bytes()]
    parts += [encode_block(ids[i:i + block_ids], table) for i in range(0, len(ids), block_ids)]
    return struct.pack(f"<I{len(parts)}Q", len(parts), *map(len, parts)) + b"".join(parts)


def decode_segment(data: bytes) -> np.ndarray:
    """All ids of a segment."""
    (count,) = struct.unpack_from("<I", data)
    at = 4 + 8 * count
    parts = []
    for length in struct.unpack_from(f"<{count}Q", data, 4):
        parts.append(data[at:at + length])
        at += length
    table = FrequencyTable.from_bytes(parts[0])
    blocks = [decode_block(block, table) for block in parts[1:]]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)
