"""Benchmark decontamination by winnowed fingerprints.

A shared span of ``size`` words must be found wherever it stands. Both sides
hash every run of k words and keep the smallest hash of each w neighbours, where
``k + w - 1 = size``; two equal spans therefore keep at least one equal hash.
Joined hashes are extended word by word to the left and right, and a hit counts
when the common words reach ``size``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import Membership, parted, read_table, stored
from riskloom.llm.words import BY_LETTER, cut_words, find_words, mix, ngram_hashes, pieces, sliding
from riskloom.session import ship_package

#: Slots of the filter that spares documents' fingerprints no benchmark item has.
FILTER_BITS = 24
_MARK = "struct<mark: bigint, at: int, size: int, run: int, near: array<bigint>>"


def _fingerprints(hashes: np.ndarray, first: np.ndarray, size: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the kept runs of ``run`` words."""
    grams = ngram_hashes(hashes, run)
    if not len(grams):
        return np.empty(0, np.int64), grams
    grams = mix(grams ^ np.uint64(size))
    owner_end = np.repeat(first[1:], np.diff(first))[: len(grams)]
    valid = np.arange(len(grams)) + run <= owner_end
    top = np.uint64(2**64 - 1)
    ranked = np.where(valid, grams, top)
    width = size - run + 1
    if width > 1:
        padded = np.concatenate([np.full(width - 1, top), ranked, np.full(width - 1, top)])
        least = sliding(padded, width, np.minimum)
        valid &= sliding(np.where(least == top, 0, least), width, np.maximum) == ranked
    at = np.flatnonzero(valid)
    return at, grams[at]


def _marks(words, sizes: list[int], size: int, keep: Membership | None, missing: int) -> tuple[np.ndarray, list[pa.Array]]:
    """All kept fingerprints, with the word hashes around them, ordered by document."""
    hashes = words.hashes()
    side = size - (size + 1) // 2
    parts = []
    for one in sizes:
        run = (one + 1) // 2 if one == size else one
        at, marks = _fingerprints(hashes, words.first, one, run)
        if keep is not None:
            held = keep.may_hold(marks)
            at, marks = at[held], marks[held]
        parts.append((at, marks, np.full(len(at), one), np.full(len(at), run)))
    at, marks, ones, runs = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(at, kind="stable")
    at, marks, ones, runs = at[order], marks[order], ones[order], runs[order]
    owner = np.searchsorted(words.first, at, side="right") - 1
    # The side words left and right of each run; past an end or for short items, a value that equals nothing.
    steps = np.concatenate([np.arange(-side, 0), np.arange(side)])
    place = at[:, None] + steps + np.where(steps >= 0, runs[:, None], 0)
    inside = (place >= words.first[owner][:, None]) & (place < words.first[owner + 1][:, None]) & (ones == size)[:, None]
    near = np.full(place.shape, missing, dtype=np.int64)
    near[inside] = hashes.view(np.int64)[place[inside]]
    near = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (2 * side)), pa.array(near.ravel()))
    start = at - words.first[owner]
    columns = [pa.array(marks.view(np.int64)), pa.array(start, pa.int32()), pa.array(ones, pa.int32()), pa.array(runs, pa.int32()), near]
    return owner, columns


def _mark_table(rows: DataFrame, key: str, sizes: list[int], size: int, keep: Membership | None) -> DataFrame:
    """One row per text: its key, ``n_words`` and its fingerprints as ``marks``."""
    missing = -1 if keep is None else -2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = find_words(piece.column("text"), BY_LETTER, lower=True)
            owner, columns = _marks(words, sizes, size, keep, missing)
            bounds = np.searchsorted(owner, np.arange(piece.num_rows + 1)).astype(np.int32)
            marks = pa.StructArray.from_arrays(columns, ["mark", "at", "size", "run", "near"])
            yield pa.RecordBatch.from_arrays(
                [piece.column(key), pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), marks)],
                [key, "n_words", "marks"],
            )

    kind = dict(rows.dtypes)[key]
    return rows.select(key, "text").mapInArrow(scan, f"{key} {kind}, n_words bigint, marks array<{_MARK}>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find the passages that documents share with benchmark items.

    Words are runs of ASCII digits and letters (case ignored) and non-ASCII
    characters. A passage is ``size`` consecutive words of an item, or the whole
    item if it has fewer. Returns every document's (doc_id, n_words), and the spans
    (doc_id, item_id, start, stop) in words, which may overlap. Null and empty
    texts have no words and no spans; repeated items and documents each count.
    Only the columns doc_id, item_id and text are read.
    """
    ship_package(documents.sparkSession)
    counted = stored(_mark_table(benchmark, "item_id", list(range(1, size + 1)), size, None), "benchmark-marks")
    # Whole short items are looked for in their own length; long ones in one common way.
    length = F.least("n_words", F.lit(size)).cast("int")
    wanted = counted.select("item_id", length.alias("length"), F.inline("marks")).where("size = length").drop("length")
    sizes = sorted(r[0] for r in counted.where("n_words > 0").select(length).distinct().collect()) or [size]
    keep = Membership(wanted, "mark", FILTER_BITS)
    found = stored(_mark_table(documents, "doc_id", sizes, size, keep), "document-marks")

    side = size - (size + 1) // 2
    hits = found.select("doc_id", F.inline("marks")).select("doc_id", "mark", "at", "size", "run", "near")
    theirs = wanted.select("item_id", "mark", F.col("near").alias("item_near")).distinct()
    pairs = hits.join(theirs, "mark")
    same = [F.get("near", F.lit(i)) == F.get("item_near", F.lit(i)) for i in range(2 * side)]

    def reach(order: list[int]) -> F.Column:
        """How many of these neighbours agree before the first that does not."""
        runs = [reduce(lambda x, y: x & y, [same[i] for i in order[: n + 1]]).cast("int") for n in range(len(order))]
        return reduce(lambda x, y: x + y, runs, F.lit(0))

    spans = pairs.select("doc_id", "item_id", "at", "size", "run", reach(list(range(side))[::-1]).alias("left"), reach(list(range(side, 2 * side))).alias("right"))
    spans = spans.where(F.col("left") + F.col("run") + F.col("right") >= F.col("size"))
    return found.select("doc_id", "n_words"), spans.select(
        "doc_id", "item_id", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("run") + F.col("right")).alias("stop")
    )


def remove_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Cut the words that documents share with benchmark items (as `find_contamination`
    finds them) out of ``text``, with what separates them from the next word. Other
    columns and clean texts stay as they are; null texts become empty."""
    key = F.xxhash64("doc_id", "text")
    _, spans = find_contamination(documents.select(key.alias("doc_id"), "text"), benchmark, size)
    spans = stored(spans.groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "passage-spans")

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return cut_words(texts, spans, BY_LETTER, lower=True)

    others = F.struct(*[c for c in documents.columns if c != "text"]).alias("row")
    held, whole = parted(documents.select(others, "text", key.alias("key")), spans, "key")
    rows = held.join(spans, "key", "left").unionByName(whole, allowMissingColumns=True).select("row", clean("text", "spans")["text"].alias("text"))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def covered_words(spans: DataFrame) -> DataFrame:
    """How many different words the spans of each document cover: (doc_id, n_hit)."""
    before = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(before), F.lit(0))))
    return spans.select("doc_id", "start", "stop").distinct().select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").cast("bigint").alias("n_hit"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat a benchmark passage of ten
    words, and which items those passages come from (as a count and a digest)."""
    counts, spans = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    spans = stored(spans, "contaminated-spans")
    ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = spans.groupBy("doc_id").agg(ids.alias("items"))
    hits = covered_words(spans).join(items, "doc_id")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
