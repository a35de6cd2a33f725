"""Token ids of texts by way of their different pieces, each encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from riskloom.llm.words import Words, bounds_of, take_runs, text_buffers, text_pieces

#: Token ids in order, and the n + 1 bounds between those of n texts.
Runs = tuple[np.ndarray, np.ndarray]
#: Longer pieces are encoded wherever they occur.
LONGEST = 128
#: Different pieces a worker remembers, at some 40 bytes each.
REMEMBERED = 3_000_000


_LETTER, _MARK, _VISIBLE, _BLANK = np.zeros((4, 256), dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_VISIBLE[0x21:0x7F] = True
_BLANK[[*range(0x09, 0x0E), 0x20]] = True
_MARK[0x21:0x7F] = ~_LETTER[0x21:0x7F]
_MARK[[ord("'"), *range(0x30, 0x3A)]] = False


def cut_pieces(texts: pa.Array) -> Words:
    """Cut texts where the split pattern always ends a word, so that the pieces can be
    encoded apart.

    That is before white space, before a blank that a visible character follows, and
    between a letter and a punctuation mark other than the apostrophe. Borders next to
    non-ASCII characters are left uncut, which is always safe.
    """
    data, offsets = text_buffers(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    before, after = data[:-1], data[1:]
    cut[1 : len(data)] = (_VISIBLE[before] & _BLANK[after]) | (_LETTER[before] & _MARK[after])
    cut[: len(after)] |= (before == 0x20) & _VISIBLE[after]
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut[:-1])
    first = np.searchsorted(starts, offsets)
    return Words(data, starts, np.append(starts[1:], len(data)), first)


class KnownPieces:
    """Encodes texts with ``encode``, a function from texts to their ids as runs."""

    def __init__(self, encode: Callable[[list[str]], Runs]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.marks, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, marks: np.ndarray, texts: list[str]) -> None:
        """Add new pieces, given their hashes in ascending order."""
        ids, bounds = self.encode(texts)
        place = len(self.bounds) - 1 + np.arange(len(marks))
        at = np.searchsorted(self.marks, marks)
        self.marks, self.place = np.insert(self.marks, at, marks), np.insert(self.place, at, place)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32, copy=False)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])

    def _part(self, texts: pa.Array) -> Runs:
        if len(self.marks) > REMEMBERED:
            self._forget()
        pieces = cut_pieces(texts)
        sizes = pieces.ends - pieces.starts
        raw = pieces.data.tobytes()
        read = lambda which: [raw[a:b].decode() for a, b in zip(pieces.starts[which].tolist(), pieces.ends[which].tolist())]

        marks, example, kind = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        long = np.flatnonzero(sizes > LONGEST)
        at = np.searchsorted(self.marks, marks)
        known = np.zeros(len(marks), dtype=bool)
        inside = at < len(self.marks)
        known[inside] = self.marks[at[inside]] == marks[inside]
        new = np.flatnonzero(~known & (sizes[example] <= LONGEST))
        if len(new):
            self._learn(marks[new], read(example[new]))
        place = self.place[np.minimum(np.searchsorted(self.marks, marks), max(0, len(self.marks) - 1))] if len(self.marks) else np.zeros(len(marks), np.int64)
        which, ids, bounds = place[kind], self.ids, self.bounds
        if len(long):
            extra, their = self.encode(read(long))
            which[long] = len(bounds) - 1 + np.arange(len(long))
            ids, bounds = np.concatenate([ids, extra]), np.concatenate([bounds, bounds[-1] + their[1:]])
        found, counts = take_runs(ids, bounds, which)
        return found, bounds_of(counts)[pieces.first]

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a list array; null counts as empty."""
        out = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)) for ids, bounds in (self._part(texts[part]) for part in text_pieces(texts))]
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))
