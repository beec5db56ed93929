"""Patched frame-of-reference blocks: a compact binary form for token ids.

Ids are packed in blocks of 128. A block stores its smallest id, then every
id's distance from it in as many bits as nine tenths of the distances need.
The larger ones are exceptions, listed with position and full distance.
A file holds its blocks one after another and, at the end, where each block
starts and which ids belong to which document, so any range can be read alone.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

MAGIC = b"PFORIDS1"
BLOCK = 128
FITTING = 0.9
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
TAIL = struct.Struct("<QQQ8s")  # ids, blocks, bytes of the document table


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below 2**width as rows of 16 * width bytes."""
    words = np.zeros((2 * width + 1, len(values)), np.uint64)
    for k, column in enumerate(np.ascontiguousarray(values.T, np.uint64)):
        word, shift = divmod(k * width, 64)
        words[word] |= column << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(words[:2 * width].T).astype("<u8").view(np.uint8).reshape(len(values), 16 * width)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.ascontiguousarray(packed).view("<u8").T)
    values, mask = np.empty((BLOCK, len(packed)), np.uint32), np.uint64((1 << width) - 1)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        column = words[word] >> np.uint64(shift)
        if shift + width > 64:
            column = column | words[word + 1] << np.uint64(64 - shift)
        values[k] = column & mask
    return values.T


def pack_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Pack ids, whose last block may be short; also return each block's length in bytes."""
    blocks = -(-len(ids) // BLOCK)
    table = np.resize(ids, blocks * BLOCK).astype(np.uint32) if len(ids) else np.empty(0, np.uint32)
    table[len(ids):] = ids[-1] if len(ids) else 0
    table = table.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.empty(0, np.uint32)
    far = table - least[:, None]
    typical = np.partition(far, int(FITTING * BLOCK), axis=1)[:, int(FITTING * BLOCK)] if blocks else least
    widths = np.frexp(typical.astype(np.float64))[1]
    outliers = far >> widths[:, None].astype(np.uint64) > 0
    counts = outliers.sum(axis=1)
    lengths = HEAD.itemsize + 16 * widths + 5 * counts
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(int(lengths.sum()), np.uint8)

    heads = np.zeros(blocks, HEAD)
    heads["least"], heads["width"], heads["exceptions"] = least, widths, counts
    out[starts[:, None] + np.arange(HEAD.itemsize)] = heads.view(np.uint8).reshape(blocks, HEAD.itemsize)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        packed = _pack_bits(far[rows] & np.uint32((1 << width) - 1), width)
        out[starts[rows, None] + HEAD.itemsize + np.arange(16 * width)] = packed
    block, position = np.nonzero(outliers)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (starts + HEAD.itemsize + 16 * widths)[block]
    out[at + nth] = position
    values = far[block, position].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[(at + counts[block] + 4 * nth)[:, None] + np.arange(4)] = values
    return out.tobytes(), lengths


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at `starts` in data, 128 for each block."""
    raw = np.frombuffer(data, np.uint8)
    heads = raw[starts[:, None] + np.arange(HEAD.itemsize)].view(HEAD).ravel()
    widths, counts = heads["width"].astype(np.int64), heads["exceptions"].astype(np.int64)
    far = np.zeros((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        far[rows] = _unpack_bits(raw[starts[rows, None] + HEAD.itemsize + np.arange(16 * width)], width)
    block = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (starts + HEAD.itemsize + 16 * widths)[block]
    values = raw[(at + counts[block] + 4 * nth)[:, None] + np.arange(4)].view("<u4").ravel()
    far[block, raw[at + nth]] = values
    return (far + heads["least"][:, None]).ravel()


class TokenFileWriter:
    """Write documents' ids to one file, packing as they come; close() adds the index."""

    def __init__(self, out: BinaryIO, id_type: pa.DataType):
        self._out, self._id_type = out, id_type
        self._pending: list[np.ndarray] = []
        self._held = 0
        self._block_lengths: list[np.ndarray] = []
        self._doc_ids: list = []
        self._counts: list[int] = []
        self.ids = 0
        out.write(MAGIC)

    def add(self, doc_id, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_id)
        self._counts.append(len(ids))
        self._pending.append(ids)
        self._held += len(ids)
        self.ids += len(ids)
        if self._held >= 8192 * BLOCK:
            self._flush(self._held // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self._pending) if self._pending else np.empty(0, np.uint32)
        packed, lengths = pack_blocks(ids[:count])
        self._out.write(packed)
        self._block_lengths.append(lengths)
        self._pending, self._held = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self._held)
        lengths = np.concatenate(self._block_lengths)
        starts = len(MAGIC) + np.cumsum(lengths) - lengths
        table = pa.record_batch([pa.array(self._doc_ids, self._id_type), pa.array(self._counts, pa.int64())],
                                ["doc_id", "n_tokens"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_batch(table)
        documents = sink.getvalue().to_pybytes()
        self._out.write(starts.astype("<u8").tobytes() + documents)
        self._out.write(TAIL.pack(self.ids, len(starts), len(documents), MAGIC))
        self._out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source: pa.NativeFile):
        self._source, size = source, source.size()
        source.seek(size - TAIL.size)
        self.ids, blocks, table_bytes, magic = TAIL.unpack(source.read(TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file, or cut short")
        self._end = size - TAIL.size - table_bytes - 8 * blocks
        source.seek(self._end)
        self._starts = np.frombuffer(source.read(8 * blocks), "<u8").astype(np.int64)
        self.documents = pa.ipc.open_stream(source.read(table_bytes)).read_all()

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids number first to last - 1, reading only the blocks that hold them."""
        if last <= first:
            return np.empty(0, np.uint32)
        low, high = first // BLOCK, -(-last // BLOCK)
        begin = self._starts[low]
        self._source.seek(int(begin))
        data = self._source.read(int((self._starts[high] if high < len(self._starts) else self._end) - begin))
        return unpack_blocks(data, self._starts[low:high] - begin)[first - low * BLOCK:last - low * BLOCK]
