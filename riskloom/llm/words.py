"""Words of text columns, found and hashed over whole Arrow buffers.

Texts stay the UTF-8 bytes that Arrow delivers. Looking up each byte in a
256-entry table gives the word boundaries of thousands of documents at once,
and one running sum gives every word's hash, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer document is handled alone.
PIECE_BYTES = 1 << 22
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_table(separators: list[tuple[int, int]]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for low, high in separators:
        inside[low : high + 1] = False
    return inside


#: Words are runs of anything but ASCII white space.
BY_SPACE = _byte_table([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of digits, lower-case letters and all non-ASCII characters.
BY_LETTER = _byte_table([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
#: Bytes at which no phrase goes on: ``.,;:!?`` and line ends.
PHRASE_ENDS = ~_byte_table([(ord(c), ord(c)) for c in ".,;:!?"] + [(0x0A, 0x0D)])
#: Words are runs of anything but blanks, tabs and phrase ends.
BY_PHRASE = _byte_table([(0x20, 0x20), (0x09, 0x09)]) & ~PHRASE_ENDS

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        factors = np.full(n, base % 2**64, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(_BASE), series(pow(_BASE, -1, 2**64))


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n <= _BLOCK:
        if _BLOCK not in _TABLES:
            _TABLES[_BLOCK] = _powers(_BLOCK + 1)
        return _TABLES[_BLOCK]
    return _powers(n + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of some documents: word i is ``data[starts[i]:ends[i]]``, and
    document d holds words ``first[d]`` to ``first[d + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.ends, low + _BLOCK, side="right")))
            high = self.ends[to - 1]
            up, down = _power_tables(int(high - low))
            sums = np.empty(high - low + 1, dtype=np.uint64)
            sums[0] = 0
            np.cumsum(_CODES[self.data[low:high]] * up[: high - low], out=sums[1:])
            begin = self.starts[at:to] - low
            out[at:to] = (sums[self.ends[at:to] - low] - sums[begin]) * down[begin]
            at = to
        return mix(out)

    def owner(self) -> np.ndarray:
        """The document (by position) of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
    raw = np.frombuffer(data, dtype=np.uint8)[low:high] if data is not None and high > low else np.empty(0, np.uint8)
    return raw, bounds.astype(np.int64) - low


def find_words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Split texts into runs of the bytes that ``inside`` marks; ``lower`` turns
    A-Z into a-z first."""
    data, offsets = text_buffers(texts)
    data = _LOWER[data] if lower else data
    word = inside[data]
    edge = np.empty(len(word) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    np.not_equal(word[1:], word[:-1], out=edge[1:-1])
    edge[offsets] = True
    starts = np.flatnonzero(word & edge[:-1])
    ends = np.flatnonzero(word & edge[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_pieces(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of texts with about ``PIECE_BYTES`` each."""
    ends, at = text_buffers(texts)[1][1:], 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + PIECE_BYTES, side="right")))
        yield slice(at, to)
        at = to


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``PIECE_BYTES`` of text."""
    for batch in batches:
        for part in text_pieces(batch.column(column)):
            yield batch.slice(part.start, part.stop - part.start)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` neighbouring word hashes, by its start; runs
    may cross documents, which the caller rules out."""
    if len(words) < n:
        return np.empty(0, dtype=np.uint64)
    size = len(words) - n + 1
    out = words[:size].copy()
    for i in range(1, n):
        out *= _STEP
        out += words[i : i + size]
    return mix(out)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def bounds_of(sizes: np.ndarray | list[int]) -> np.ndarray:
    """The n + 1 bounds between n runs of the given sizes."""
    out = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=out[1:])
    return out


def ranges(low: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``low``, one range after the other."""
    index = np.repeat(low - np.cumsum(sizes) + sizes, sizes)
    index += np.arange(len(index))
    return index


def take_runs(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the runs ``values[bounds[i]:bounds[i + 1]]`` for each i of ``which``; also
    returns the length of each."""
    sizes = bounds[which + 1] - bounds[which]
    return values[ranges(bounds[which], sizes)], sizes


def _cut(texts: pa.Array, spans: pa.Array, inside: np.ndarray, lower: bool) -> pa.Array:
    words = find_words(texts, inside, lower)
    raw, offsets = text_buffers(texts)
    marks = np.zeros(len(words.starts) + 1, dtype=np.int64)
    base = np.repeat(words.first[:-1], spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    pairs = spans.flatten()
    np.add.at(marks, base + pairs.field(0).to_numpy(zero_copy_only=False), 1)
    np.add.at(marks, base + pairs.field(1).to_numpy(zero_copy_only=False), -1)
    gone = np.cumsum(marks[:-1]) > 0
    after = np.minimum(np.append(words.starts[1:], len(raw)), np.repeat(offsets[1:], words.counts)) if len(gone) else words.ends
    kept = np.ones(len(raw), dtype=bool)
    kept[ranges(words.starts[gone], (after - words.starts)[gone])] = False
    ends = bounds_of(kept)[offsets]
    text = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw[kept])])
    removed = np.diff(bounds_of(gone)[words.first])
    return pa.StructArray.from_arrays([text, pa.array(words.counts, pa.int64()), pa.array(removed)], ["text", "n_words", "n_removed"])


def cut_words(texts: pa.Array, spans: pa.Array, inside: np.ndarray, lower: bool = False) -> pa.Array:
    """Texts without the words that their ``spans`` (lists of first word and end) cover,
    as structs (text, n_words, n_removed). A word goes together with what separates it
    from the next one; null texts count as empty."""
    parts = [_cut(texts[part], spans[part], inside, lower) for part in text_pieces(texts)]
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
