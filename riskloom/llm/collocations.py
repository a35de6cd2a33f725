"""Phrases whose words stand together more often than their parts suggest.

Counting every run of words exactly would need a counter for each of them, and nearly all
are rare. So a first pass keeps Misra-Gries summaries: runs are dealt over partitions by
their hash, and each partition's summary has more counters than its occurrences divided by
the least count of interest, which no frequent run can fall out of. A second pass over the
texts counts the runs that survived exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import Membership, read_table, stored
from riskloom.llm.words import BY_PHRASE, PHRASE_ENDS, Words, bounds_of, find_words, mix, ngram_hashes, pieces, ranges
from riskloom.session import ship_package

#: Words of the longest phrase.
LONGEST = 4
#: Phrases that occur less often are left out.
LEAST = 30
#: Runs of words that a task holds before it counts and sends them.
HELD = 1 << 22
#: The largest filter of frequent runs has ``2**MOST_BITS`` slots. Where more runs are
#: frequent than it can tell apart, later steps count more rare ones in vain.
MOST_BITS = 30


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different key, ascending, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """Misra-Gries counters for a stream of ``mass`` occurrences.

    Taking the same amount off more than ``mass / least`` counters at once can happen
    fewer than ``least`` times, so a key that occurs ``least`` times keeps a counter.
    """

    def __init__(self, mass: int, least: int):
        self.room, self.least, self.lost = mass // least + 1, least, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = summed(np.append(self.keys, keys), np.append(self.counts, counts))
        if len(keys) > self.room:
            off = int(np.partition(counts, -self.room - 1)[-self.room - 1])
            keys, counts, self.lost = keys[counts > off], counts[counts > off] - off, self.lost + off
        self.keys, self.counts = keys, counts

    def survivors(self) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.lost >= self.least]


class _Runs:
    """The runs of neighbouring words in one batch of texts; none crosses a phrase end."""

    def __init__(self, batch: pa.RecordBatch):
        self.words: Words = find_words(batch.column("text"), BY_PHRASE, lower=True)
        self.owner = self.words.owner()
        # Grows at phrase ends and between documents, so equal numbers mean one piece.
        self.piece = np.cumsum(PHRASE_ENDS[self.words.data])[self.words.starts] + self.owner
        self.langs = batch.column("lang").dictionary_encode()
        codes = [xxhash.xxh64_intdigest(lang.encode()) for lang in self.langs.dictionary.to_pylist()]
        self.lang = self.langs.indices.to_numpy(zero_copy_only=False)[self.owner]
        self.code, self.hashed = np.array(codes, dtype=np.uint64)[self.lang], self.words.hashes()

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words. The hash covers the language."""
        last = len(self.hashed) - size + 1
        first = np.flatnonzero(self.piece[: max(0, last)] == self.piece[size - 1 :])
        return first, mix(ngram_hashes(self.hashed, size)[first] ^ self.code[first])

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The words of runs, joined by blanks."""
        word = ranges(first, np.full(len(first), size))
        lengths = self.words.ends[word] - self.words.starts[word] + 1
        data = np.append(self.words.data, np.uint8(0))[ranges(self.words.starts[word], lengths)]
        ends = np.cumsum(lengths)
        data[ends - 1] = ord(" ")
        whole = ends[size - 1 :: size]
        kept = np.ones(len(data), dtype=bool)
        kept[whole - 1] = False
        offsets = np.append(0, whole - np.arange(1, len(whole) + 1))
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])]).cast("string")


def _membership(runs: DataFrame) -> Membership:
    bits = min(MOST_BITS, max(16, (16 * runs.count()).bit_length()))
    return Membership(runs, "hash", bits)


def _frequent_runs(texts: DataFrame, sizes: Sequence[int], least: int, pairs: Membership | None = None) -> DataFrame:
    """The hashes of all runs that occur at least ``least`` times, and perhaps of a few
    others. With ``pairs``, runs count only where all their pairs of neighbours are in it."""
    spark = texts.sparkSession
    bits = (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    narrow = np.uint64(32 - bits)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        # A key is a partition number and 32 bits. Runs that share one are counted together, which loses none.
        keys, counts = np.unique(np.concatenate(held) >> narrow, return_counts=True)
        rows = []
        for which, many in ((counts == 1, False), (counts > 1, True)):
            own, times = keys[which], counts[which]
            cuts = np.searchsorted(own, np.arange(2**bits + 1, dtype=np.uint64) << np.uint64(32)).tolist()
            for part, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                if low < high:
                    mass = int(times[low:high].sum())
                    rows.append((part, mass, None, None))
                    rows.append((part, None, own[low:high].astype(np.uint32).tobytes(), times[low:high].tobytes() if many else None))
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], ["part", "mass", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in pieces(batches):
            runs = _Runs(batch)
            if pairs is not None:
                first, hashes = runs.of(2)
                known = np.zeros(len(runs.hashed) + 1, dtype=np.int64)
                known[first[pairs.may_hold(hashes)] + 1] = 1
                known = np.cumsum(known)
            for size in sizes:
                first, hashes = runs.of(size)
                if pairs is not None:
                    hashes = hashes[known[first + size - 1] - known[first] == size - 1]
                held.append(hashes)
                n += len(hashes)
            if n >= HELD:
                yield counted(held)
                held, n = [], 0
        if n:
            yield counted(held)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, summary, part, held, n = 0, None, 0, [], 0
        for batch in batches:
            for own, more, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                part = own
                if keys is None:  # these rows come first
                    mass += more
                    continue
                summary = summary or Summary(mass, least)
                keys = np.frombuffer(keys, dtype=np.uint32)
                held.append((keys, np.ones(len(keys), np.int64) if counts is None else np.frombuffer(counts, dtype=np.int64)))
                n += len(keys)
                if n >= max(summary.room, 1 << 20):
                    summary.merge(*map(np.concatenate, zip(*held)))
                    held, n = [], 0
        if summary:
            if held:
                summary.merge(*map(np.concatenate, zip(*held)))
            found = (summary.survivors().astype(np.uint64) | np.uint64(part << 32)) << narrow
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["hash"])

    partial = texts.mapInArrow(count, "part int, mass bigint, keys binary, counts binary")
    dealt = partial.repartitionById(2**bits, F.col("part")).sortWithinPartitions(F.col("keys").isNotNull())
    return stored(dealt.mapInArrow(summarise, "hash bigint"), "frequent-runs")


def phrase_counts(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """How often phrases of 1 to ``longest`` words occur per language: (lang, size, phrase, f).

    Holds every phrase that occurs ``least`` times, and for each language a row of size 0
    that counts all its words. Texts are lower-cased (A-Z) and split into pieces at
    ``.,;:!?`` and line ends; phrases lie within a piece. Null texts have no words, and a
    null language counts as ``und``. Repeated rows count each time.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = _frequent_runs(texts, [1, 2], least)
    if longest > 2:
        found = found.union(_frequent_runs(texts, range(3, longest + 1), least, _membership(found)))
    wanted = _membership(found)
    names = ["lang", "size", "phrase", "f"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            runs = _Runs(batch)
            langs = runs.langs.dictionary
            total = np.bincount(runs.lang, minlength=len(langs))
            yield pa.RecordBatch.from_arrays([langs, pa.array(np.zeros(len(langs), np.int32)), pa.nulls(len(langs), pa.string()), pa.array(total)], names)
            for size in range(1, longest + 1):
                first, hashes = runs.of(size)
                known = wanted.may_hold(hashes)
                _, at, times = np.unique(hashes[known], return_index=True, return_counts=True)
                first = first[known][at]
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(runs.lang[first])), pa.array(np.full(len(at), size, np.int32)), runs.texts(first, size), pa.array(times)], names)

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, f bigint").groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f"))
    return stored(counted.where((F.col("size") == 0) | (F.col("f") >= least)), "phrase-counts")


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two at each of its
    gaps. With ``l`` and ``r`` occurrences of the parts, the cut scores
    ``floor(2000000 * a / (l + r))``; the weakest cut counts, the first one of equals.
    Phrases inside a longer one that has at least ``share`` percent of their occurrences are
    left out. Sums and products are decimals, exact at any size. Ties in score go to the
    more frequent, then to the alphabetically first phrase. ``n`` is the language's words.
    """
    counts = phrase_counts(documents, least, longest)
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    phrases, words = counts.where("size > 1").withColumnRenamed("f", "a"), F.split("phrase", " ")

    cuts = phrases.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    for part, name in (("left", "l"), ("right", "r")):
        known = counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("f").alias(name))
        cuts = cuts.join(known, ["lang", part])
    cuts = cuts.withColumns({"top": exact("a") * 2_000_000, "parts": exact("l") + exact("r")})
    weakest = F.min(F.struct(F.expr("top div parts").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    held = phrases.where("size > 2").withColumn("words", words).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    scored = scored.join(held, ["lang", "phrase"], "left").where(F.coalesce(exact("longer") * 100 < exact("a") * share, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language in ``documents``."""
    return collocations(read_table(spark, sf_dir, "documents"))
