"""Removal of passages that a corpus repeats.

Suffix automata of reference shards decide which passages repeat. So that a shard is
matched only with the texts that can share something with it, windows are routed by
content: every window belongs to the smallest hash among its runs of words, and equal
windows therefore meet. A shard's automaton counts how often each of its word
sequences occurs; streaming a segment through it gives, at every word, the longest
ending sequence that occurs at least twice, and maximal spans over the limit go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared import Membership, parted, read_table, stored
from riskloom.llm.words import BY_SPACE, Words, bounds_of, cut_words, find_words, ngram_hashes, pieces, ranges, sliding
from riskloom.session import ship_package

#: Words in the runs whose hashes route windows.
ROUTE_WORDS = 8
#: Slots of the filter that spares windows whose route occurs only once.
FILTER_BITS = 26
#: Different segments that one automaton takes; fuller shards compare their windows one by one.
SHARD_SEGMENTS = 4000


class SuffixAutomaton:
    """All word sequences of some segments, with how often each occurs, up to 2."""

    def __init__(self, segments: Iterable[tuple[list, int]]):
        self.next: list[dict] = [{}]
        self.link, self.size, self.count = [-1], [0], [0]
        for words, copies in segments:
            last = 0
            for word in words:
                last = self._extend(last, word)
                self.count[last] = min(2, self.count[last] + copies)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            up = self.link[state]
            self.count[up] = min(2, self.count[up] + self.count[state])

    def _state(self, size: int, link: int, follow: dict) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.size.append(size)
        self.count.append(0)
        return len(self.size) - 1

    def _split(self, state: int, word, target: int) -> int:
        """The state for exactly the sequences that reach ``target`` from ``state``."""
        if self.size[state] + 1 == self.size[target]:
            return target
        copy = self._state(self.size[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word) -> int:
        if word in self.next[last]:  # a sequence of an earlier segment
            return self._split(last, word, self.next[last][word])
        new, state = self._state(self.size[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def repeated(self, words: list) -> Iterator[int]:
        """At every word of a segment: the length of the longest sequence ending there
        that occurs at least twice."""
        state, size = 0, 0
        for word in words:
            while state and (word not in self.next[state] or self.count[self.next[state][word]] < 2):
                state = self.link[state]
                size = self.size[state]
            follow = self.next[state].get(word)
            if follow is not None and self.count[follow] >= 2:
                state, size = follow, size + 1
            yield size


def _stretches(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one document with one route: their first and last start,
    the route (the smallest hash of a run of words in them), and how often it occurs there."""
    run = min(ROUTE_WORDS, window)
    runs = ngram_hashes(hashes, run)
    reach = window - run + 1
    least = sliding(runs, reach, np.minimum) if len(runs) >= reach else runs[:0]
    starts = np.flatnonzero(np.arange(len(least)) + window <= np.repeat(words.first[1:], words.counts)[: len(least)])
    if not len(starts):
        return starts, starts, least[:0], starts
    routes = least[starts]
    fresh = np.flatnonzero((routes[1:] != routes[:-1]) | (np.diff(starts) != 1)) + 1
    low, last = starts[np.append(0, fresh)], starts[np.append(fresh, len(starts)) - 1]
    routes = least[low]
    sizes = last - low + reach
    same = runs[ranges(low, sizes)] == np.repeat(routes, sizes)
    return low, last, routes, np.add.reduceat(same.astype(np.int64), bounds_of(sizes)[:-1])


def _route_rows(documents: DataFrame, window: int) -> DataFrame:
    """The route of each stretch of windows and how often it occurs there."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = find_words(piece.column("text"), BY_SPACE)
            _, _, routes, times = _stretches(words, words.hashes(), window)
            yield pa.RecordBatch.from_arrays([pa.array(routes.view(np.int64)), pa.array(times)], ["route", "times"])

    return documents.select("text").mapInArrow(scan, "route bigint, times bigint")


def _segment_rows(documents: DataFrame, window: int, repeated: Membership) -> DataFrame:
    """The stretches whose route may occur again, with their place and text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = find_words(piece.column("text"), BY_SPACE)
            low, last, routes, _ = _stretches(words, words.hashes(), window)
            held = repeated.may_hold(routes)
            low, last, routes = low[held], last[held] + window - 1, routes[held]
            raw = words.data.tobytes()
            texts = [raw[a:b] for a, b in zip(words.starts[low].tolist(), words.ends[last].tolist())]
            own = np.searchsorted(words.first, low, side="right") - 1
            columns = [piece.column("key").take(pa.array(own)), pa.array(low - words.first[own]), pa.array(routes.view(np.int64)), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "route", "words"])

    rows = documents.select("key", "text").mapInArrow(scan, "key bigint, start bigint, route bigint, words binary")
    return rows.withColumn("segment", F.xxhash64("words"))


def _shard_spans(shard: list[tuple[int, bytes, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """(segment, first word, end) of the repeated spans in a shard of (segment, text,
    copies). Segments with copies repeat as a whole."""
    split = [(segment, text.split(), copies) for segment, text, copies in shard]
    automaton = None
    for segment, words, copies in split:
        if copies > 1:
            yield segment, 0, len(words)
            continue
        automaton = automaton or SuffixAutomaton([(w, n) for _, w, n in split])
        ends = [at for at, size in enumerate(automaton.repeated(words), 1) if size >= window]
        for _, near in groupby(enumerate(ends), key=lambda x: x[1] - x[0]):
            near = [end for _, end in near]
            yield segment, near[0] - window, near[-1]


def _matched(kinds: DataFrame, window: int) -> DataFrame:
    """The repeated spans of different segments, each shard matched in one place."""
    names = ["route", "segment", "low", "high"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        shards = groupby(rows, key=lambda row: row[0])
        spans = ((route, *span) for route, shard in shards for span in _shard_spans([row[1:] for row in shard], window))
        while some := list(islice(spans, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], names)

    placed = kinds.select("route", "segment", "words", "copies").repartition("route").sortWithinPartitions("route")
    return placed.mapInArrow(match, ", ".join(f"{name} bigint" for name in names))


def _counted(kinds: DataFrame, window: int) -> DataFrame:
    """The same spans for segments of overfull shards, by counting every window."""
    words = F.split(F.col("words").cast("string"), r"[\x20\x09-\x0D]+")
    rows = kinds.select("route", "segment", "copies", words.alias("words"))
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.size("words").cast("bigint") - window))
    rows = rows.select("*", starts.alias("low")).withColumn("own", F.slice("words", F.col("low").cast("int") + 1, F.lit(window)))
    rows = rows.select("route", "segment", "copies", "low", F.xxhash64("own").alias("a"), F.xxhash64(F.lit(1), "own").alias("b"))
    twice = rows.groupBy("a", "b").agg(F.sum("copies").alias("n")).where("n > 1")
    return rows.join(twice, ["a", "b"]).select("route", "segment", "low", (F.col("low") + window).alias("high"))


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """For rows (key, text): every key with repeated passages and their ``spans`` of words."""
    ship_package(documents.sparkSession)
    routes = _route_rows(documents, window).groupBy("route").agg(F.sum("times").alias("times")).where("times > 1")
    segments = stored(_segment_rows(documents, window, Membership(routes, "route", FILTER_BITS)), "segments")
    kinds = stored(segments.groupBy("route", "segment", "words").agg(F.count("*").alias("copies")), "segment-kinds")
    full = stored(kinds.groupBy("route").count().where(F.col("count") > SHARD_SEGMENTS).select("route"), "full-shards")
    spans = _matched(kinds.join(full, "route", "left_anti"), window)
    if not full.isEmpty():
        spans = spans.union(_counted(kinds.join(full, "route", "left_semi"), window))
    found = segments.select("key", "start", "route", "segment").join(spans, ["route", "segment"])
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return found.groupBy("key").agg(F.collect_set(span).alias("spans"))


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """Take out every word that lies in a passage of ``window`` words which also starts
    anywhere else, in another document or the same one. All copies go, as judged on the
    input.

    Words are separated by ASCII white space. All columns stay; ``text`` loses the words,
    and ``n_words`` and ``n_removed`` are added (replacing columns of those names). Texts
    without repeats stay as they are; null texts become empty. Repeated rows repeat each other.
    """
    key = F.xxhash64("doc_id", "text")
    spans = stored(repeated_spans(documents.select(key.alias("key"), "text"), window), "repeated-spans")

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return cut_words(texts, spans, BY_SPACE)

    others = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    held, whole = parted(documents.select(F.struct(*others).alias("row"), "text", key.alias("key")), spans, "key")
    rows = held.join(spans, "key", "left").unionByName(whole, allowMissingColumns=True)
    rows = rows.select("row", clean("text", "spans").alias("clean"))
    columns = {c: F.col("row")[c] for c in others} | {"text": F.col("clean.text")}
    order = [c for c in documents.columns if c in columns]
    return rows.select(*(columns[c].alias(c) for c in order), "clean.n_words", "clean.n_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them a passage of 35 words repeats elsewhere,
    and a digest of the words that stay."""
    rows = remove_repeats(read_table(spark, sf_dir, "documents"))
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
