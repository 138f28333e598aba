"""Vectorised hashing of words and byte strings inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Word separators: blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifier of a left part followed by a right part."""
    return mix(left * np.uint64(0xA24BAED4963EE407) + right)


def windows(ids: np.ndarray, width: int, of: int = 1) -> np.ndarray:
    """Identifiers of every run of ``width`` items, from those of runs of ``of`` items.

    Doubles the length by pairing each identifier with the one that starts where it
    ends, and closes with two overlapping halves.
    """
    while of < width:
        step = min(of, width - of)
        ids = join(ids[: max(len(ids) - step, 0)], ids[step:])
        of += step
    return ids


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (plus the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """The words of a batch of texts; those of text i are ``first[i]:first[i + 1]``."""

    ids: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, at: np.ndarray, lower: bool = False) -> Words:
    """Split texts at separators. Equal words get equal 64-bit identifiers, with A-Z
    read as a-z if ``lower``."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    inside = ~SEPARATOR[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cut = at[(at > 0) & (at < len(data))]
    opens[cut] = inside[cut]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cut - 1] = inside[cut - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    size = end - start
    powers = np.full(size.max(initial=1), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    # The bytes of all words end to end, each with the power of its place in its word.
    first = np.cumsum(size) - size
    value = values[data[inside]] * powers[np.arange(size.sum()) - np.repeat(first, size)]
    total = np.append(np.uint64(0), np.cumsum(value))
    ids = mix(total[first + size] - total[first] + size.astype(np.uint64))
    return Words(ids, start, end, np.searchsorted(start, at))


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes of text, a single longer text on its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right"))
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end


def pack(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane, so that their empty high bytes vanish."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int, size: int = 8) -> np.ndarray:
    """The ``n`` unsigned integers of ``size`` bytes that ``pack`` compressed."""
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(f"u{size}")[:, 0]
