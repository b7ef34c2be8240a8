"""Columnar word splitting for Arrow batches of texts.

A batch is split and hashed with numpy over its UTF-8 bytes, without a Python
object per word.  Slices bound the memory of a task whatever a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotcast.session import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Runs of bytes that are not white space (space, tab, line and page breaks).
NON_SPACE = ~SPACES

# Runs of digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """The words of a slice of texts.

    data: all bytes (A-Z lower-cased where asked for); starts, ends: byte
    range of each word; first: index of each text's first word, with the
    number of words at the end; text: index of each word's text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def column(self) -> pa.Array:
        """The words themselves as an Arrow binary column."""
        lengths = self.ends - self.starts
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        taken = np.repeat(self.starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[taken])]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most `most` bytes of text (or one row)."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            base = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, base + most, side="right")))
            yield batch.slice(at, end - at)
            at = end


def split(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Split each text into its runs of word_bytes; a null text has no words."""
    column = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        raw = LOWER[raw]
    inside = word_bytes[raw]
    before = np.concatenate(([False], inside[:-1]))[: len(raw)]
    after = np.concatenate((inside[1:], [False]))[: len(raw)]
    before[bounds[:-1][bounds[:-1] < len(raw)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(raw, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, size: int) -> np.ndarray:
    """The first `size` powers of base modulo 2**64."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    out = np.empty(len(words.starts), np.uint64)
    cuts = np.unique(np.searchsorted(words.starts, np.arange(0, len(words.data) + HASH_BLOCK, HASH_BLOCK)))
    # Tables live for one call: kept in the module, they would travel with every task.
    longest = int((words.ends[cuts[1:] - 1] - words.starts[cuts[:-1]]).max(initial=0))
    up, down = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        base, end = words.starts[low], words.ends[high - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[words.data[base:end]] * up[: end - base])))
        starts, ends = words.starts[low:high] - base, words.ends[low:high] - base
        out[low:high] = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return out


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each word on (the last size - 1 positions have none)."""
    count = max(0, len(word_hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for offset in range(size):
        out = out * np.uint64(_BASE) + word_hashes[offset : offset + count]
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the `width` values from each position on."""
    count, reach = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:count], values[width - reach : width - reach + count])
