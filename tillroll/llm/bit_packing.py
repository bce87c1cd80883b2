"""A bit-packed file format that stores token ids at the minimum bit width for the vocabulary.

All numbers are little-endian. File layout, in order:

    blocks     packed ids, least significant bit first; fixed size except for the last block
    offsets    the byte offset of each block, as an unsigned 64-bit integer
    footer     total id count (64 bits), ids per block (32), bits per id (32), and ``TOKBITS1``

Reading needs only NumPy and PyArrow, so a training job can use the files without Spark.
"""

import struct

import numpy as np
import pyarrow as pa

from tillroll.llm.hashing import uint64_windows

_MAGIC = b"TOKBITS1"
_FOOTER = struct.Struct("<QII8s")


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in the vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into bytes using ``bit_width`` bits per id (1 to 32)."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"id {ids.max()} does not fit in {bit_width} bits")
    # Each group of 64 ids is aligned to 64-bit words, so ids in the same lane use the same shift.
    lanes = np.zeros((-(-len(ids) // 64), 64), "<u8")
    lanes.ravel()[: len(ids)] = ids
    words = np.zeros((len(lanes), bit_width), "<u8")
    for lane in range(64):
        word_index, shift = divmod(lane * bit_width, 64)
        words[:, word_index] |= lanes[:, lane] << shift
        if shift + bit_width > 64:
            words[:, word_index + 1] |= lanes[:, lane] >> (64 - shift)
    return words.tobytes()[: -(-len(ids) * bit_width // 8)]


def unpack_bits(
    data: bytes, bit_width: int, count: int, bit_offset: int = 0
) -> np.ndarray:
    """Unpack ``count`` ids from ``data``, starting at ``bit_offset``."""
    positions = bit_offset + bit_width * np.arange(count)
    values = uint64_windows(np.frombuffer(data, np.uint8))[positions >> 3]
    return (values >> (positions & 7).view(np.uint64)).astype("<u4") & np.uint32(
        (1 << bit_width) - 1
    )


class BitWriter:
    """Writes bit-packed ids to a stream, buffering at most one block between calls."""

    def __init__(self, stream: pa.NativeFile, bit_width: int, block_ids: int):
        self.count = 0
        self._stream = stream
        self._bits = bit_width
        self._block_ids = block_ids
        self._held, self._offsets = np.empty(0, "<u4"), []

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._held = np.concatenate([self._held, ids])
        while len(self._held) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._held):
            self._write_block()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            _FOOTER.pack(self.count, self._block_ids, self._bits, _MAGIC)
        )

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._block_ids])
        self._offsets.append(self._stream.tell())
        self._stream.write(pack_bits(block, self._bits))


class BitReader:
    """Provides random access to a file's ``count`` ids, reading only the required bytes."""

    def __init__(self, file: pa.NativeFile):
        footer_start = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(0, footer_start))
        if footer_start < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a finished token file")
        self.count, self._block_ids, self.bits, _ = _FOOTER.unpack(footer)
        table_size = 8 * -(-self.count // self._block_ids)
        self._offsets = np.frombuffer(
            file.read_at(table_size, footer_start - table_size), "<u8"
        )
        self._file = file

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids from ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self.count}"
            )
        chunks = [np.empty(0, "<u4")]
        while start < end:
            block_index, id_offset = divmod(start, self._block_ids)
            count = min(end - start, self._block_ids - id_offset)
            byte_offset, bit_offset = divmod(id_offset * self.bits, 8)
            num_bytes = -(-(bit_offset + count * self.bits) // 8)
            data = self._file.read_at(
                num_bytes, int(self._offsets[block_index]) + byte_offset
            )
            chunks.append(unpack_bits(data, self.bits, count, bit_offset))
            start += count
        return np.concatenate(chunks)
