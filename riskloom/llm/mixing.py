"""Mix documents of overlapping sources so that each source gives its share of words.

A document may belong to several sources, and its words count for one of them at a time.
Documents are summed by the set of sources they belong to. A minimum-cost flow over these
sets decides how many words each gives to each source: reading a text once is free, and
every further reading costs more than the one before. Then documents of each set are
picked in a seeded random order until its words are reached.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table, stored

#: Documents of a set are dealt over ``2**SLOT_BITS`` slots by their random number, and only
#: the slot in which the words run out is put in order.
SLOT_BITS = 10


class Flow:
    """A network of edges with capacities and costs."""

    def __init__(self):
        self.edges: dict[object, list[int]] = {}
        self.to: list[object] = []
        self.room: list[int] = []
        self.cost: list[int] = []

    def add(self, a, b, room: int, cost: int = 0) -> int:
        """Add an edge and, right after it, its way back; returns its number."""
        for start, end, size, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self.edges.setdefault(start, []).append(len(self.to))
            self.to.append(end)
            self.room.append(size)
            self.cost.append(price)
        return len(self.to) - 2

    def _distances(self, source) -> dict[object, int]:
        """The least cost of a way from ``source`` to every node it reaches."""
        cost, waiting, queued = {source: 0}, deque([source]), {source}
        while waiting:
            node = waiting.popleft()
            queued.discard(node)
            for e in self.edges.get(node, []):
                end, total = self.to[e], cost[node] + self.cost[e]
                if self.room[e] and total < cost.get(end, total + 1):
                    cost[end] = total
                    if end not in queued:
                        queued.add(end)
                        waiting.append(end)
        return cost

    def _fill(self, source, sink, cost: dict[object, int]) -> None:
        """Send what fits along ways of least cost, one after the other."""
        left = {node: list(own) for node, own in self.edges.items()}
        way, node, passed = [], source, {source}
        while True:
            if node == sink:
                most = min(self.room[e] for e in way)
                for e in way:
                    self.room[e] -= most
                    self.room[e ^ 1] += most
                way, node, passed = [], source, {source}
            while left[node]:
                e = left[node][-1]
                end = self.to[e]
                if self.room[e] and end not in passed and cost.get(end) == cost[node] + self.cost[e]:
                    way.append(e)
                    passed.add(end)
                    node = end
                    break
                left[node].pop()
            else:
                if node == source:
                    return
                passed.discard(node)
                node = self.to[way.pop() ^ 1]
                left[node].pop()

    def send(self, source, sink) -> None:
        """As much flow as possible, at the least total cost."""
        while sink in (cost := self._distances(source)):
            self._fill(source, sink, cost)


def weighted_targets(sizes: Mapping, weights: Mapping, share: Fraction = Fraction(3, 2), most: int = 2) -> dict:
    """Words to take from each source: ``share`` of all words, dealt by weight. No source
    gives more than ``most`` times its size; what it can't give goes to the others."""
    left, open_, out = share * sum(sizes.values()), dict(weights), {}
    while open_:
        unit = left / sum(open_.values())
        full = {s: Fraction(most * sizes[s]) for s, w in open_.items() if w * unit > most * sizes[s]}
        out |= full or {s: w * unit for s, w in open_.items()}
        left -= sum(full.values())
        open_ = {s: w for s, w in open_.items() if s not in full} if full else {}
    return out


def words_per_set(sizes: Mapping[tuple, int], targets: Mapping, most: int = 2) -> dict[tuple, int]:
    """How many words each set of sources gives, so that all sources come as near to their
    targets as the sets allow, with the fewest repeated readings."""
    flow, taken = Flow(), {}
    for own, size in sizes.items():
        taken[own] = [flow.add("all", ("set", own), size, cost) for cost in range(most)]
        for source in own:
            flow.add(("set", own), ("source", source), most * size)
    for source, words in targets.items():
        flow.add(("source", source), "mix", int(words))
    flow.send("all", "mix")
    return {own: sum(flow.room[e ^ 1] for e in edges) for own, edges in taken.items()}


def mix_documents(documents: DataFrame, targets: Mapping, most: int = 2, seed: int = 1) -> DataFrame:
    """Add ``taken``: the words that the mix takes from each document, repeats included.

    ``documents`` has ``size`` (words), ``sources`` (an array; null is a source like any
    other) and ``pick``, a random number that tells documents apart. ``targets`` gives the
    words wanted of each source. All documents of one set of sources are read equally
    often, and the first ones in random order once more. The document at which a set's
    words are reached gives only its first ones, so sums are exact. Documents outside all
    targets give none.

    The driver holds one number for each different set of sources.
    """
    spark = documents.sparkSession
    marked = documents.withColumns({"pick": F.xxhash64(F.lit(seed), "pick"), "__set": F.array_sort(F.array_distinct("sources"))})
    marked = marked.withColumn("__slot", F.shiftrightunsigned("pick", 64 - SLOT_BITS))
    slots = stored(marked.groupBy("__set", "__slot").agg(F.sum("size").alias("words")), "mix-slots")
    sizes = {tuple(own or ()): int(words or 0) for own, words in slots.groupBy("__set").agg(F.sum("words")).collect()}
    given = words_per_set({own: n for own, n in sizes.items() if n}, targets, most)

    kind = documents.schema["sources"].dataType.simpleString()
    plan = [(list(own), words // sizes[own], words % sizes[own]) for own, words in given.items()]
    plan = spark.createDataFrame(plan, f"__of {kind}, __times bigint, __rest bigint")
    before = Window.partitionBy("__set").orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("__before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    slots = slots.join(F.broadcast(plan), F.col("__set").eqNullSafe(F.col("__of"))).drop("__of")
    border = slots.where("__before < __rest and __before + words > __rest").select("__set", "__slot", (F.col("__rest") - F.col("__before")).alias("__room"))
    # One row for each set of sources: where its words run out, and how often all are read.
    cuts = slots.groupBy("__set").agg(F.first("__times").alias("__times"), F.max(F.when(F.col("__before") + F.col("words") <= F.col("__rest"), F.col("__slot"))).alias("__last"))
    cuts = cuts.withColumnRenamed("__set", "__of")

    out = marked.join(F.broadcast(cuts), F.col("__set").eqNullSafe(F.col("__of")), "left").drop("__of")
    border = border.withColumnsRenamed({"__set": "__of", "__slot": "__at"})
    out = out.join(F.broadcast(border), F.col("__set").eqNullSafe(F.col("__of")) & (F.col("__slot") == F.col("__at")), "left")
    order = Window.partitionBy("__set", "__slot").orderBy("pick", "size").rowsBetween(Window.unboundedPreceding, -1)
    split = out.where("__room is not null").withColumn("__more", F.greatest(F.lit(0), F.least("size", F.col("__room") - F.coalesce(F.sum("size").over(order), F.lit(0)))))
    others = out.where("__room is null").withColumn("__more", F.when(F.col("__slot") <= F.col("__last"), F.col("size")).otherwise(0))
    taken = F.coalesce(F.col("__times") * F.col("size") + F.col("__more"), F.lit(0)).cast("long")
    return others.unionByName(split).withColumn("taken", taken).select(*documents.columns, "taken")


def mixed_documents(spark: SparkSession, sf_dir: str, weights: Sequence[int] = (5, 2, 1)) -> DataFrame:
    """Mix all documents to one and a half times their words. Sources in order of their
    names, the unnamed one last, weigh 5, 2, 1, 5, 2, 1 and so on."""
    documents = read_table(spark, sf_dir, "documents")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", size.alias("size"), F.array("source").alias("sources"), F.xxhash64("doc_id", "text").alias("pick")), "document-sizes")
    sizes = {source: int(n) for source, n in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s))
    targets = weighted_targets(sizes, {name: weights[i % len(weights)] for i, name in enumerate(names)})
    facts = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in names], "of string, source_size bigint, target double")
    mixed = mix_documents(sized, targets).join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
