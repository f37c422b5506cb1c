"""Texts of an Arrow batch as flat numpy arrays: bytes, words and 64-bit hashes of spans.

Working on the concatenated UTF-8 bytes of a few megabytes of documents at a time keeps the
per-word cost at a few nanoseconds and the memory of a task bounded, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
"""Bytes of text laid out at once; a longer document forms a slice of its own."""

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Documents ``first .. first + len(starts) - 1`` of a batch; ``data`` holds their bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte spans and the index of their document within the slice."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of documents of about ``limit`` bytes; null is empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    done = 0
    for chunk in chunks:
        if len(chunk) == 0:
            continue
        chunk = chunk.cast(pa.large_binary()) if not pa.types.is_large_binary(chunk.type) else chunk
        _, offset_buffer, value_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(value_buffer, dtype=np.uint8) if value_buffer else np.zeros(0, np.uint8)
        starts, ends = offsets[:-1].copy(), offsets[1:].copy()
        if chunk.null_count:
            missing = chunk.is_null().to_numpy(zero_copy_only=False)
            ends[missing] = starts[missing]
        a = 0
        while a < len(chunk):
            b = max(a + 1, int(np.searchsorted(ends, starts[a] + limit, side="right")))
            low, high = int(starts[a]), int(ends[a:b].max())
            yield Texts(done + a, data[low:max(low, high)], starts[a:b] - low, ends[a:b] - low)
            a = b
        done += len(chunk)


def words_of(texts: Texts) -> Words:
    """Runs of bytes other than blank, tab, line feed, vertical tab, form feed and return."""
    n = len(texts.data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[texts.data]
    begins = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    full = texts.ends > texts.starts
    edges = texts.starts[full]
    touching = edges[(edges > 0)]
    touching = touching[inside[touching] & inside[touching + 1]]
    begins[touching] = True
    closes[touching] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes)
    doc = np.flatnonzero(full)[np.searchsorted(edges, starts, side="right") - 1] if len(starts) else starts
    return Words(starts, ends, doc)


def _power_table(kind: int, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, _BASE if kind == 0 else _INVERSE, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 8 * SLICE_BYTES:
            _powers[kind] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that nearby inputs share no bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` reads the hash of any span."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(0, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``[start, end)``, equal for equal strings anywhere."""
    return mix((sums[ends] - sums[starts]) * _power_table(1, len(sums))[starts] + (ends - starts).astype(np.uint64))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z; all other bytes, and so all other letters, stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in order; empty if there are fewer."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out = out * _BASE + word_hashes[k:k + n]
    return mix(out)


def is_space(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that separate words."""
    return _IS_SPACE[data]


_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_DIGIT = np.zeros(256, dtype=bool)
_IS_DIGIT[48:58] = True


def is_letter(data: np.ndarray) -> np.ndarray:
    """Marks ASCII letters and all bytes of characters beyond ASCII."""
    return _IS_LETTER[data]


@cache
def _alphabetic() -> np.ndarray:
    """Whether each code point is a letter in Unicode."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every letter of any script; other signs beyond ASCII are none."""
    out = _IS_LETTER[data] & (data < 128)
    at = np.flatnonzero(data >= 0xC2)
    if len(at):
        lead = data[at].astype(np.int64)
        more = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 0x3F for k in (1, 2, 3)]
        two = (lead & 0x1F) << 6 | more[0]
        three = (lead & 0x0F) << 12 | more[0] << 6 | more[1]
        four = (lead & 0x07) << 18 | more[0] << 12 | more[1] << 6 | more[2]
        code = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, four))
        out[at] = _alphabetic()[np.minimum(code, 0x10FFFF)]
    return out


def is_digit(data: np.ndarray) -> np.ndarray:
    return _IS_DIGIT[data]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII letters and the accented capitals from À to Þ."""
    out = lower_ascii(data)
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[accented] += 0x20
    return out


def trimmed(words: Words, wanted: np.ndarray) -> Words:
    """Words without the bytes at either end that are not ``wanted``; words of none are left out."""
    at = np.flatnonzero(wanted)
    if not len(at):
        return Words(*(x[:0] for x in words))
    first, last = np.searchsorted(at, words.starts), np.searchsorted(at, words.ends) - 1
    some = first <= last
    return Words(at[first[some]], at[last[some]] + 1, words.doc[some])


def deal(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per bucket with the bytes of its entries from each column, in their given order.

    Spark then shuffles a few large values in place of millions of small rows.
    """
    order = np.argsort(bucket.astype(np.uint16) if len(bucket) and bucket.max() < 65536 else bucket, kind="stable")
    buckets = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else np.zeros(0, int)
    ends = np.append(starts[1:], len(buckets))
    dealt = {name: column[order] for name, column in columns.items()}
    blobs = [pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for c in dealt.values()]
    return pa.RecordBatch.from_arrays([pa.array(buckets[starts].astype(np.int64)), *blobs], ["bucket", *columns])


def gathered(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All entries of a dealt column in one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
