"""Documents linked by the Jaccard similarity of their word n-grams.

The join is exact. Documents with equal sets count as one, and those with more n-grams
of their own than a link allows have no partner. All n-grams have one order, rare ones
first, and linked sets share one of the first few of each; sets that do so form clusters,
which hold every link. Within a cluster, a T-occurrence search decides: the short
inverted lists of a set's n-grams are merged, and only candidates with enough hits are
looked up in the long ones (DivideSkip). Once two sets are known to belong together, they
are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared import Membership, linked_groups, read_table, stored
from riskloom.llm.words import BY_SPACE, bounds_of, find_words, mix, ngram_hashes, pieces, ranges
from riskloom.session import ship_package

FILTER_BITS = 26
#: Slots of the filter for n-grams that occur in several documents.
GRAM_BITS = 27
#: N-grams are counted by so many bits of their hashes, which takes less room than all of them.
COUNTED_BITS = 40
#: Sets that one task indexes; larger clusters are dealt over blocks of this size.
BLOCK_SETS = 8000
#: An n-gram's place in the common order rises with each of these document counts that it exceeds.
_STEPS = (1, 8, 128)


def _ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, as sorted hashes, and the bounds between texts.
    A text with fewer words has its whole sequence as one n-gram."""
    words = find_words(texts, BY_SPACE, lower=True)
    hashes, counts, owner = words.hashes(), words.counts, words.owner()
    grams, owners = [], []
    for size in range(1, n + 1):
        found = ngram_hashes(hashes, size)
        at = np.arange(len(found))
        fits = at + size <= words.first[1:][owner[: len(found)]]
        fits &= (counts[owner[: len(found)]] == size) | (size == n)
        grams.append(mix(found[fits] ^ np.uint64(size)))
        owners.append(owner[: len(found)][fits])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(grams)
    order = order[np.argsort(owners[order].astype(np.uint16 if len(texts) < 2**16 else np.int64), kind="stable")]
    grams, owners = grams[order], owners[order]
    fresh = np.ones(len(grams), dtype=bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[fresh], np.searchsorted(owners[fresh], np.arange(len(texts) + 1))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _counted(grams: np.ndarray) -> np.ndarray:
    """Every second n-gram, by its hash: enough to tell most documents without a partner."""
    return grams & np.uint64(1) == 0


def _common_grams(documents: DataFrame, n: int) -> list[Membership]:
    """The counted n-grams that more documents have than each of ``_STEPS`` says. The few that
    agree in ``COUNTED_BITS`` bits count as one, which makes them look more common, never less."""
    rest = 64 - COUNTED_BITS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, _ = _ngram_sets(piece.column("text"), n)
            yield pa.RecordBatch.from_arrays([pa.array((grams[_counted(grams)] >> np.uint64(rest)).view(np.int64))], ["gram"])

    grams = documents.select("text").mapInArrow(scan, "gram bigint")
    step = sum(F.when(F.col("count") > s, 1).otherwise(0) for s in _STEPS).cast("tinyint")
    steps = stored(grams.groupBy("gram").count().where(F.col("count") > _STEPS[0]).select(F.shiftleft("gram", rest).alias("gram"), step.alias("step")), "common-ngrams")
    return [Membership(steps.where(F.col("step") > i), "gram", GRAM_BITS - 2 * (i > 0)) for i in range(len(_STEPS))]


def _first_grams(grams: np.ndarray, bounds: np.ndarray, similarity: float, common: list[Membership]) -> tuple[np.ndarray, np.ndarray]:
    """Keys from the first n-grams of each set in the common order, and the bounds between
    sets. Two sets that reach ``similarity`` have a key in common.

    The order is by how many documents have an n-gram, as far as ``common`` tells, with
    those not counted last, then by hash. As linked sets share all but a few n-grams, the
    first one that they share is among the first few of either. N-grams that no other
    document has take their places but are left out.
    """
    step = sum(c.may_hold(grams).astype(np.int64) for c in common)
    step[~_counted(grams)] = len(common) + 1
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(owner * (len(common) + 2) + step, kind="stable")
    place = np.arange(len(grams)) - bounds[owner]
    few = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
    use = (place < few[owner]) & (step[order] > 0)
    level = np.floor(np.log(np.maximum(sizes, 1)) / np.log(1.001 / similarity)).astype(np.int64)[owner[use]] + 1
    keys = [mix(grams[order][use] ^ mix((level - down).astype(np.uint64) + np.uint64(1))) for down in (0, 1)]
    return np.stack(keys, axis=1).ravel(), 2 * bounds_of(use)[bounds]


def _set_rows(documents: DataFrame, n: int, similarity: float, common: list[Membership]) -> DataFrame:
    """Per document: the size and two hashes of its n-gram set, and its first n-grams as keys.
    Documents that have too many n-grams alone to be linked get no keys."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            grams, bounds = _ngram_sets(piece.column("text"), n)
            one, two = (np.append(np.uint64(0), np.cumsum(x)) for x in (grams, mix(grams)))
            one, two = (np.diff(x[bounds]).view(np.int64) for x in (one, two))
            sizes = np.diff(bounds)
            alone = np.diff(bounds_of(_counted(grams) & ~common[0].may_hold(grams))[bounds])
            linked = alone <= (1 - similarity) * sizes + 1e-9
            keys = _first_grams(grams[np.repeat(linked, sizes)], bounds_of(sizes * linked), similarity, common)
            columns = [piece.column("doc_id"), pa.array(sizes), pa.array(one), pa.array(two), _lists(*keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "one", "two", "keys"])

    return documents.select("doc_id", "text").mapInArrow(scan, "doc_id bigint, n_shingles bigint, one bigint, two bigint, keys array<bigint>")


def _clusters(sets: DataFrame) -> DataFrame:
    """Sets that share keys, directly or through others: (one, cluster)."""
    rows = sets.select("one", F.explode("keys").alias("key"))
    shared = stored(rows.groupBy("key").agg(F.min("one").alias("a"), F.max("one").alias("b")).where("a <> b").select("key", "a"), "shared-keys")
    keep = Membership(shared, "key", FILTER_BITS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten()
            held = keep.may_hold(keys.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), batch.column("keys").value_lengths())[held]
            yield pa.RecordBatch.from_arrays([batch.column("one").take(pa.array(owner)), keys.filter(pa.array(held))], ["one", "key"])

    near = sets.select("one", "keys").mapInArrow(scan, "one bigint, key bigint")
    links = near.join(shared, "key").select("a", F.col("one").alias("b"))
    return linked_groups(links, "key-links").select(F.col("id").alias("one"), F.col("group").alias("cluster"))


class _Index:
    """Inverted lists of the n-grams of some sets."""

    def __init__(self, sets: list[np.ndarray], similarity: float):
        self.similarity = similarity
        self.sizes = np.array([len(s) for s in sets])
        grams, self.holders = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.holders = self.holders[order]
        self.grams, first = np.unique(grams[order], return_index=True)
        self.bounds = np.append(first, len(grams))

    def search(self, grams: np.ndarray) -> np.ndarray:
        """The indexed sets whose similarity with this one reaches the limit."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        lists = at[self.grams[at] == grams]
        # A linked set holds at least this many of the n-grams.
        least = int(np.ceil(self.similarity * len(grams) - 1e-9))
        lengths = self.bounds[lists + 1] - self.bounds[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        n_long = min(len(lists), int(least / (0.01 * np.log2(max(2, lengths.max(initial=2))) + 1)), least - 1)
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        hits = np.bincount(self.holders[ranges(self.bounds[short], self.bounds[short + 1] - self.bounds[short])], minlength=len(self.sizes))
        found = np.flatnonzero(hits >= max(1, least - n_long))
        found = found[(self.sizes[found] >= least) & (self.sizes[found] * self.similarity <= len(grams) + 1e-9)]
        common = hits[found]
        for one in long.tolist():
            if not len(found):
                break
            holders = self.holders[self.bounds[one] : self.bounds[one + 1]]
            place = np.minimum(np.searchsorted(holders, found), len(holders) - 1)
            common += holders[place] == found
        return found[common >= self.similarity * (self.sizes[found] + len(grams) - common) - 1e-9]


def _block_links(own: list[tuple[int, np.ndarray]], others: Iterator[tuple[int, np.ndarray]], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect what belongs together among ``own`` sets, given as (id, n-grams)
    with the cluster's pivot first, and between them and ``others``."""
    ids = np.array([i for i, _ in own])
    index = _Index([s for _, s in own], similarity)
    group = np.arange(len(own))
    for at, (doc, grams) in enumerate(own):
        if at and group[at] == group[0]:
            continue
        found = index.search(grams)
        for other in np.unique(group[found], return_index=True)[1].tolist():
            if group[found[other]] != group[at]:
                yield doc, int(ids[found[other]])
        group[np.isin(group, group[found])] = group[at] if group[0] not in group[found] else group[0]
    for doc, grams in others:
        found = index.search(grams)
        for other in np.unique(group[found], return_index=True)[1].tolist():
            yield doc, int(ids[found[other]])


def _search_blocks(rows: DataFrame, n: int, similarity: float) -> DataFrame:
    """Links (a, b) from rows (cluster, block, role, doc_id, text); sets with role 0 (the
    pivot) and 1 are indexed, those with role 2 only look for partners. Texts take less room
    than their n-grams, which are therefore found only here."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets() -> Iterator[tuple]:
            for piece in pieces(batches):
                grams, bounds = _ngram_sets(piece.column("text"), n)
                for i, row in enumerate(zip(*(piece.column(c).to_pylist() for c in ("cluster", "block", "role", "doc_id")))):
                    yield *row, grams[bounds[i] : bounds[i + 1]]

        for _, cell in groupby(sets(), key=lambda row: row[:2]):
            own, first = [], None
            for row in cell:
                if row[2] == 2:
                    first = row
                    break
                own.append(row[3:])
            others = (row[3:] for row in chain([first] if first else [], cell))
            links = list(_block_links(own, others, similarity))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    placed = rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "role", "doc_id")
    return placed.select("cluster", "block", "role", "doc_id", "text").mapInArrow(search, "a bigint, b bigint")


def _links(documents: DataFrame, members: DataFrame, n: int, similarity: float) -> DataFrame:
    """Enough links (a, b) to connect all linked documents among ``members`` (doc_id, cluster)."""
    keep = Membership(members.select(F.xxhash64("doc_id").alias("mark")), "mark", FILTER_BITS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep.may_hold(batch.column("mark").to_numpy()))).select(["doc_id", "text"])

    marked = documents.where("doc_id is not null").select("doc_id", "text", F.xxhash64("doc_id").alias("mark"))
    sizes = members.groupBy("cluster").agg(F.min("doc_id").alias("pivot"), F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    home = members.join(sizes, "cluster").withColumn("block", F.when(F.col("doc_id") == F.col("pivot"), F.lit(0)).otherwise(F.pmod(F.xxhash64("doc_id"), "blocks")))
    sets = stored(marked.mapInArrow(scan, "doc_id bigint, text string").join(home, "doc_id"), "clustered-texts")

    pivots = sets.where("doc_id = pivot").select("cluster", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("role"), "doc_id", "text")
    own = sets.where("doc_id <> pivot").select("cluster", "block", F.lit(1).alias("role"), "doc_id", "text")
    links = stored(_search_blocks(pivots.union(own), n, similarity), "set-links")
    wide = sets.where("blocks > 1 and doc_id <> pivot")
    if wide.isEmpty():
        return links
    # In clusters of several blocks, sets not yet joined to the pivot also search the other blocks.
    joined = linked_groups(links, "set-groups").select(F.col("id").alias("doc_id"), F.col("group").alias("pivot"))
    apart = wide.join(joined, ["doc_id", "pivot"], "left_anti")
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")
    apart = apart.select("cluster", "block", "doc_id", "text", block).where("other <> block").select("cluster", F.col("other").alias("block"), F.lit(2).alias("role"), "doc_id", "text")
    return links.union(_search_blocks(own.join(apart.select("cluster", "block").distinct(), ["cluster", "block"]).select(own.columns).union(apart), n, similarity))


def near_duplicate_groups(documents: DataFrame, n: int = 3, similarity: float = 0.9) -> DataFrame:
    """Group documents whose sets of word n-grams reach a Jaccard ``similarity``, also
    through other documents: (doc_id, n_shingles, component_id), the last being the
    smallest id of the group.

    A-Z count as a-z, and words are separated by ASCII white space. A text of fewer
    than n words has one n-gram, all of it. Null and empty texts have none and are
    linked with nothing. Rows of one id count as one document for its links.
    """
    ship_package(documents.sparkSession)
    sets = stored(_set_rows(documents, n, similarity, _common_grams(documents, n)), "ngram-sets")
    equal = ["n_shingles", "one", "two"]
    first = stored(sets.where("n_shingles > 0").groupBy(*equal).agg(F.min("doc_id").alias("first_id")), "equal-sets")
    members = first.join(_clusters(sets), "one").select(F.col("first_id").alias("doc_id"), "cluster").distinct()
    links = _links(documents, stored(members, "clustered-documents"), n, similarity)
    groups = linked_groups(links, "document-links").select(F.col("id").alias("first_id"), "group")
    named = first.join(groups, "first_id", "left").select(*equal, F.coalesce("group", "first_id").alias("component_id"))
    return sets.select("doc_id", *equal).join(named, equal, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, from word trigrams at 0.9."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
