"""Stored steps, membership filters and linked groups shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import new_location, ship_package

_BUCKET_BITS = 32768
#: Slots of the filter that tells rows without a partner.
_PARTNER_BITS = 26


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back, so that
    later steps and repeated tasks start from the files."""
    path = new_location(df.sparkSession, kind)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Membership:
    """A bitmap of ``2**bits`` slots that answers "may this hash be in the set?".

    Its size is fixed, whatever the set's size, so it can always be sent to every
    executor. It says yes for all members and for a few others. Callers use it only
    to spare work before an exact step, so results never depend on ``bits``.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int):
        slot = F.shiftrightunsigned(F.col(column), 64 - bits) + F.lit(1)
        rows = (
            hashes.select(slot.alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))
        )
        table = np.zeros(max(1, 2**bits // _BUCKET_BITS) * _BUCKET_BITS // 8, dtype=np.uint8)
        for row in rows.collect():  # at most the bitmap's size
            at = (row["bucket"] - 1) * _BUCKET_BITS // 8
            table[at : at + _BUCKET_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
        self.shift = np.uint64(64 - bits)
        self.table = hashes.sparkSession.sparkContext.broadcast(table)

    def __getstate__(self):
        return {"shift": self.shift, "table": self.table}

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint64) >> self.shift
        found = self.table.value[(slots >> np.uint64(3)).view(np.int64)]
        return (found >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def parted(rows: DataFrame, others: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among those of ``others``, and the rest, whose key is not.

    Where few rows have a partner, only the first part needs a join, and the texts of the
    rest are not shuffled. ``others`` is read here and again by the join, so it should be stored.
    """
    ship_package(rows.sparkSession)
    keys = Membership(others.select(F.xxhash64(key).alias("mark")), "mark", _PARTNER_BITS)

    @F.arrow_udf("boolean")
    def may_match(marks: pa.Array) -> pa.Array:
        return pa.array(keys.may_hold(marks.to_numpy()))

    return rows.where(may_match(F.xxhash64(key))), rows.where(~may_match(F.xxhash64(key)))


def linked_groups(links: DataFrame, kind: str = "links") -> DataFrame:
    """Connected groups of the links (a, b): one row (id, group) per linked id, the
    group being its smallest id.

    Alternates the two star operations of Kiveris et al. ("Connected Components in
    MapReduce and Beyond", 2014): every id links its larger, then its smaller
    neighbours to the smallest one it sees, until nothing changes. Chains shrink by
    half in each pass, and a hub's neighbours are never gathered in one place.
    """
    now, before = stored(links.where("a <> b").select("a", "b").distinct(), kind), None
    while True:
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.inline(F.array(F.struct(F.col("u").alias("a"), "m"), F.struct(F.col("v").alias("a"), "m")))).toDF("a", "b")
        now = stored(small.where("a <> b").distinct(), kind)
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if state == before:
            return now.union(now.select("b", "b").distinct()).toDF("id", "group")
        before = state
