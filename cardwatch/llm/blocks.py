"""Arrow text columns as flat numpy arrays, a few megabytes at a time.

Tasks read whole texts of any length. Work is cut between documents, never
inside one, so temporary arrays stay proportional to ``BLOCK_BYTES`` or to
the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

# Words are runs of bytes other than space and tab to carriage return.
_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with their texts as UTF-8 bytes and offsets.

    A null text has no bytes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _solid_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = _SOLID[data]
    before = np.empty_like(solid)
    before[:1] = False
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    return solid, np.flatnonzero(solid & ~before)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word of the texts starts."""
    return _solid_starts(data, offsets)[1]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts starts, and its length in bytes."""
    solid, starts = _solid_starts(data, offsets)
    return starts, np.diff((np.cumsum(solid) - 1)[starts], append=np.count_nonzero(solid))


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each text's bounds in them.

    A word's hash sums its bytes times random numbers drawn by position, so
    equal words always agree and different ones collide with odds near 2^-64.
    """
    solid, starts = _solid_starts(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    letters = _LOWER[data[solid]].astype(np.uint64)
    # Where each word starts among the solid bytes alone.
    firsts = (np.cumsum(solid) - 1)[starts]
    lengths = np.diff(firsts, append=len(letters))
    positions = np.arange(len(letters)) - np.repeat(firsts, lengths)
    random = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sums = np.add.reduceat((letters + np.uint64(1)) * random[positions], firsts)
    return mix(sums + lengths.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)), bounds


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark longs with the same bits."""
    return pa.array(values.view(np.int64))
