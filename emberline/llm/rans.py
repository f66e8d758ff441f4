"""Static, interleaved range asymmetric numeral system (rANS) codec for blocks of token ids.

Id `i` of a block belongs to lane `i % lanes`. Every lane has a 64-bit state and all lanes share one
stream of 32-bit words, so each step encodes one id per lane (Giesen, "Interleaved entropy
coders", 2014). A block is split into segments that can be decoded independently.

Frame layout (little-endian):

    header       magic, checksum of the frequency table, lanes, steps per segment, number of ids
    checkpoints  per segment: stream words left at its start, CRC-32 of its ids, all lane states
    stream       the 32-bit words
    trailer      CRC-32 of everything before it
"""

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20
MAX_LANES = 2048
SEGMENT_STEPS = 256

_MAGIC = b"rAN1"
_HEADER = "<4sIIIQ"
_TRAILER_BYTES = 4
_STATE_LOWER_BOUND = 1 << 31
_SLOTS = 1 << SCALE_BITS


class CorruptBlockError(ValueError):
    """A frame is damaged or was written with another frequency table."""


class FrequencyTable:
    """Token id frequencies normalised to `2 ** SCALE_BITS` slots, shared by all blocks."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, dtype="<u8")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = zlib.crc32(self.frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with one slot per observed id and the rest in proportion to `counts`."""
        observed = counts > 0
        remaining_slots = _SLOTS - int(observed.sum())
        if remaining_slots < 0:
            raise ValueError(f"A table holds at most {_SLOTS} distinct ids")
        frequencies = observed + np.floor(
            counts / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        frequencies[np.argmax(counts)] += _SLOTS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self.frequencies), dtype="<u4")
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode(
    ids: np.ndarray, table: FrequencyTable, segment_steps: int = SEGMENT_STEPS
) -> bytes:
    """Encode `ids` as one frame. Short blocks use fewer lanes to limit checkpoint overhead."""
    lanes = min(max(len(ids) // segment_steps, 1), MAX_LANES)
    segment_size = lanes * segment_steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
    states = np.full(lanes, _STATE_LOWER_BOUND, dtype=np.uint64)
    stream, words_written = [], 0
    # rANS is last-in, first-out, so encode in reverse order.
    for segment_index in reversed(range(len(checkpoints))):
        segment = ids[
            segment_index * segment_size : (segment_index + 1) * segment_size
        ].astype("<u4")
        frequencies = table.frequencies.take(segment)
        starts = table.starts.take(segment)
        if not frequencies.all():
            raise ValueError("The frequency table lacks an id of this block")
        for offset in reversed(range(0, len(segment), lanes)):
            frequency = frequencies[offset : offset + lanes]
            state = states[: len(frequency)]
            (renorm_lanes,) = ((state >> (63 - SCALE_BITS)) >= frequency).nonzero()
            stream.append(state[renorm_lanes].astype("<u4"))
            words_written += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << SCALE_BITS) + remainder + starts[offset : offset + lanes]
            )
        checkpoints[segment_index] = words_written, zlib.crc32(segment), states
    header = struct.pack(
        _HEADER, _MAGIC, table.checksum, lanes, segment_steps, len(ids)
    )
    body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
    return body + _crc_trailer(body)


class Frame:
    """A parsed frame with verified checksums, ready for decoding."""

    def __init__(self, data: bytes, table: FrequencyTable):
        body = memoryview(data)[:-_TRAILER_BYTES]
        trailer = data[-_TRAILER_BYTES:]
        header_size = struct.calcsize(_HEADER)
        if len(body) < header_size or _crc_trailer(body) != trailer:
            raise CorruptBlockError("The frame does not match its checksum")
        magic, table_checksum, self.lanes, steps, self.size = struct.unpack_from(
            _HEADER, body
        )
        if magic != _MAGIC or table_checksum != table.checksum:
            raise CorruptBlockError("The frame has another format or frequency table")
        self.table = table
        self.segment_size = self.lanes * steps
        n_segments = -(-self.size // self.segment_size)
        self.checkpoints = np.frombuffer(
            body, _checkpoint_dtype(self.lanes), n_segments, header_size
        )
        self.stream = np.frombuffer(
            body[header_size + self.checkpoints.nbytes :], "<u4"
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids at positions `[start, stop)`, decoding only the segments needed."""
        stop = self.size if stop is None else stop
        segment_indices = range(
            start // self.segment_size, -(-stop // self.segment_size)
        )
        ids = np.concatenate(
            [np.empty(0, "<u4"), *map(self.decode_segment, segment_indices)]
        )
        base_offset = segment_indices.start * self.segment_size
        return ids[start - base_offset : stop - base_offset]

    def decode_segment(self, segment_index: int) -> np.ndarray:
        """Decode one segment from its checkpoint, independently of the other segments."""
        table = self.table
        checkpoint = self.checkpoints[segment_index]
        states = checkpoint["states"].astype(np.uint64)
        position = len(self.stream) - int(checkpoint["words_left"])
        ids = np.empty(
            min(self.segment_size, self.size - segment_index * self.segment_size), "<u4"
        )
        for offset in range(0, len(ids), self.lanes):
            state = states[: len(ids) - offset]
            slot = state & (_SLOTS - 1)
            decoded_ids = table.id_of_slot.take(slot.view(np.int64)).astype(np.int64)
            ids[offset : offset + self.lanes] = decoded_ids
            state >>= SCALE_BITS
            state *= table.frequencies.take(decoded_ids)
            state += slot - table.starts.take(decoded_ids)
            (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
            state[renorm_lanes] = (state[renorm_lanes] << 32) | self.stream[
                position : position + len(renorm_lanes)
            ]
            position += len(renorm_lanes)
        if zlib.crc32(ids) != checkpoint["checksum"]:
            raise CorruptBlockError(
                f"Segment {segment_index} does not match its checksum"
            )
        return ids


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return zlib.crc32(body).to_bytes(_TRAILER_BYTES, "little")


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype(
        [("words_left", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))]
    )
