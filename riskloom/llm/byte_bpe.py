"""Byte-level BPE encoding and decoding on numpy matrices.

Texts are split by the vocabulary's pattern, and each different word is encoded
once. Words of similar length share a padded matrix of token ids. In each round
every row merges its leftmost pair of lowest rank; the rows are then closed up, and
finished ones leave.
"""

from __future__ import annotations

import base64
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.known_pieces import KnownPieces, Runs
from riskloom.llm.shared import read_table
from riskloom.llm.words import bounds_of, take_runs
from riskloom.session import ship_package

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Longer words are merged one at a time with a heap, as a matrix would take quadratic time.
WIDEST = 128
_NONE = np.int32(2**31 - 1)


class ByteBpe:
    """A byte-level BPE vocabulary, given as the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._hash_pairs()
        self.pattern = regex.compile(PATTERN)
        self.known = KnownPieces(self._encode_pieces)

    def _hash_pairs(self) -> None:
        """Put every pair of tokens that joins to a token into an open hash table."""
        ranks = self.ranks
        joined = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        keys, values = np.fromiter(joined, np.int64, len(joined)), np.fromiter(joined.values(), np.int32, len(joined))
        self.bits = max(4, len(joined).bit_length() + 2)
        self.keys, self.values = np.full(2**self.bits, -1, np.int64), np.full(2**self.bits, _NONE, np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, values, slots = keys[rest], values[rest], (slots[rest] + 1) % len(self.keys)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair; a very large number where it is no token."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slots(keys)
        out = np.full(keys.shape, _NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys, slots = keys.ravel()[open_], slots.ravel()[open_]
        while len(open_):
            there = self.keys[slots]
            hit = there == keys
            out.ravel()[open_[hit]] = self.values[slots[hit]]
            go = ~hit & (there != -1)
            open_, keys, slots = open_[go], keys[go], (slots[go] + 1) % len(self.keys)
        return out

    def _merge_matrix(self, ids: np.ndarray) -> np.ndarray:
        """Merge all rows (padded with -1) to the end; the rows that remain."""
        done = np.full(ids.shape, -1, dtype=np.int32)
        rows, ranks = np.arange(len(ids)), self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == _NONE
            if ended.any():
                done[rows[ended], : ids.shape[1]] = ids[ended]
                rows, ids, ranks, at, best = rows[~ended], ids[~ended], ranks[~ended], at[~ended], best[~ended]
            if not len(rows):
                return done
            ids[np.arange(len(rows)), at] = best
            # Close the gap behind each merge, then rate the two pairs that are new.
            shifted = np.arange(ids.shape[1] - 1) > at[:, None]
            ids = np.where(shifted, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shifted[:, :-1], ranks[:, 1:], ranks[:, :-1])
            for place in (at - 1, at):
                fits = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                where = place[fits]
                ranks[fits, where] = self.pair_ranks(ids[fits, where], ids[fits, where + 1])
        done[rows, : ids.shape[1]] = ids
        return done

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long word, in n log n steps."""
        tokens: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens):
                pair = tokens[i] + tokens[after[i]]
                if pair in self.ranks:
                    heapq.heappush(heap, (self.ranks[pair], i, pair))

        for i in range(len(word) - 1):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if tokens[i] is None or after[i] >= len(tokens) or tokens[i] + tokens[after[i]] != pair:
                continue
            gone = after[i]
            tokens[i], tokens[gone], after[i] = pair, None, after[gone]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return np.array([self.ranks[t] for t in tokens if t is not None], dtype=np.int32)

    def encode_words(self, words: list[bytes]) -> Runs:
        """The ids of each word; merges never leave a word."""
        whole = np.array([self.ranks.get(word, -1) for word in words], dtype=np.int32)
        sizes = np.array([len(word) for word in words], dtype=np.int64)
        groups, flat, counts = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]], [np.ones((whole >= 0).sum(), np.int64)]
        long = np.flatnonzero((whole < 0) & (sizes > WIDEST))
        for i in long.tolist():
            groups.append(np.array([i]))
            flat.append(self._merge_long(words[i]))
            counts.append(np.array([len(flat[-1])]))
        bucket = np.where((whole < 0) & (sizes <= WIDEST), (sizes + 3) // 4, 0)
        for width in np.unique(bucket[bucket > 0]).tolist():
            members = np.flatnonzero(bucket == width)
            inside = np.arange(4 * width) < sizes[members, None]
            ids = np.full(inside.shape, -1, dtype=np.int32)
            ids[inside] = self.single[np.frombuffer(b"".join([words[i] for i in members.tolist()]), dtype=np.uint8)]
            ids = self._merge_matrix(ids)
            groups.append(members)
            flat.append(ids[ids >= 0])
            counts.append((ids >= 0).sum(axis=1))
        back = np.argsort(np.concatenate(groups))
        ids, ordered = take_runs(np.concatenate(flat), bounds_of(np.concatenate(counts)), back)
        return ids, bounds_of(ordered)

    def _encode_pieces(self, new: list[str]) -> Runs:
        split = [self.pattern.findall(piece) for piece in new]
        ids, bounds = self.encode_words([word.encode() for found in split for word in found])
        return ids, bounds[bounds_of([len(found) for found in split])]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text as a list array."""
        return self.known.encode_texts(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that every list of ids stands for."""
        out = []
        for at in range(0, len(ids), 1000):
            part = ids[at : at + 1000]
            counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            data, sizes = take_runs(self.token_bytes, self.token_bounds, part.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
            out.append(pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def load_ranks(spark: SparkSession, folder: str | None = None, name: str = RANK_FILE) -> Broadcast:
    """Read a rank file (below 1 MB for 50,000 tokens) from ``folder``, by default the
    one named by TOKENIZER_DIR, and send it to the executors."""
    ship_package(spark)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(text: str | Column, ranks: Broadcast) -> Column:
    """The token ids of a text column as array<int>. Null and empty texts have none;
    strings that look like special tokens are ordinary text."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _vocabulary(ranks.value).encode(texts)

    return token_ids(text)


def decode_column(ids: str | Column, ranks: Broadcast) -> Column:
    """The UTF-8 bytes that a column of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def token_text(values: pa.Array) -> pa.Array:
        return _vocabulary(ranks.value).decode(values)

    return token_text(ids)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both sides."""
    ranks = load_ranks(spark)
    coded = read_table(spark, sf_dir, "documents").select("doc_id", encode_column("text", ranks).alias("ids"))
    coded = coded.select("doc_id", "ids", decode_column("ids", ranks).alias("decoded"))
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
