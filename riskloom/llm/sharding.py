"""Shards of bounded size by extendible hashing.

Every document hashes to 64 bits. A directory maps leading bits to shards; only a
shard over the byte limit splits on its next bit, so most shards keep their rows when
the corpus grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table, stored
from riskloom.session import new_location

SHARD_BYTES = 64 << 20
#: Bits of the hash that one pass over the sizes can split on.
_STRIDE = 10
_OWN = ["shard", "n_bytes", "shard_bytes"]


def _prefix(column: str, bits: int) -> Column:
    """The leading bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(column, 64 - bits)


def shard_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """The directory for rows (hash, n_bytes), as (bits, table) for each pass: leading
    ``bits`` of a hash, as ``cell``, lead to a shard of ``depth`` bits.

    A shard with a single document is not split further. Rows left after 60 bits
    share their whole hash, in practice copies of one row; their cell is in the last
    table with ``depth`` 64.
    """
    out: list[tuple[int, DataFrame]] = []
    still, bits = sizes, 0
    while True:
        bits += _STRIDE
        cells = stored(still.groupBy(_prefix("hash", bits).alias("cell")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n")), "shard-cells")
        depth = F.explode(F.sequence(F.lit(0 if bits == _STRIDE else bits - _STRIDE + 1), F.lit(bits)))
        tried = cells.select("*", depth.alias("depth")).withColumn("prefix", F.call_function("shiftrightunsigned", "cell", F.lit(bits) - F.col("depth")))
        fitting = tried.groupBy("depth", "prefix").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("rows")).where((F.col("shard_bytes") <= max_bytes) | (F.col("rows") == 1))
        chosen = tried.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("own"))
        chosen = stored(cells.select("cell").join(chosen, "cell", "left").select("cell", "own.depth", "own.shard_bytes"), "shard-directory")
        open_cells = chosen.where("depth is null").select("cell")
        if bits == 6 * _STRIDE:
            return [*out, (bits, chosen.withColumn("depth", F.coalesce("depth", F.lit(64))))]
        out.append((bits, chosen))
        if open_cells.isEmpty():
            return out
        still = still.join(open_cells, _prefix("hash", bits) == F.col("cell"), "left_semi")


def assign_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard`` (the letter b and the shard's hash bits), ``n_bytes`` (UTF-8 bytes
    of the text) and ``shard_bytes`` to every document.

    No shard exceeds ``max_bytes`` of text, except one that holds a single longer
    document. Null and empty texts have no bytes and follow their hash. Copies of one row
    that exceed the limit together are dealt over numbered shards (``b0110.3``). Columns
    of the input with one of the three names are replaced.
    """
    kept = [c for c in documents.columns if c not in _OWN]
    rows = documents.select(*kept, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), F.xxhash64("doc_id", "text").alias("__hash"))
    directory = shard_directory(rows.select(F.col("__hash").alias("hash"), "n_bytes"), max_bytes)
    depth, total = [], []
    for i, (bits, table) in enumerate(directory):
        table = table.select(F.col("cell").alias(f"__cell{i}"), F.col("depth").alias(f"__depth{i}"), F.col("shard_bytes").alias(f"__total{i}"))
        rows = rows.withColumn(f"__cell{i}", _prefix("__hash", bits)).join(table, f"__cell{i}", "left")
        depth.append(F.col(f"__depth{i}"))
        total.append(F.col(f"__total{i}"))
    rows = rows.withColumn("__depth", F.coalesce(*depth)).withColumn("shard_bytes", F.coalesce(*total))
    bits = F.when(F.col("__depth") == 0, "").otherwise(F.expr("right(lpad(bin(__hash), 64, '0'), 64)").substr(F.lit(1), F.col("__depth")))
    rows = rows.withColumn("shard", F.concat(F.lit("b"), bits))
    if len(directory) * _STRIDE < 60:
        return rows.select(*kept, *_OWN)
    same = Window.partitionBy("__hash")
    each = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest(F.lit(1), F.max("n_bytes").over(same))))
    part = F.floor((F.row_number().over(same.orderBy("n_bytes")) - 1) / each)
    copies = rows.where("__depth = 64").withColumn("__part", part)
    copies = copies.withColumn("shard", F.concat_ws(".", "shard", F.col("__part"))).withColumn("shard_bytes", F.sum("n_bytes").over(Window.partitionBy("__hash", "__part")))
    return rows.where("__depth < 64").select(*kept, *_OWN).union(copies.select(*kept, *_OWN))


def write_shards(documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write every document to its shard's folder below ``path``; the rows as stored."""
    rows = assign_shards(documents, max_bytes)
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(rows.schema).parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents in shards of at most 64 MiB of text and report where each is."""
    rows = write_shards(read_table(spark, sf_dir, "documents"), new_location(spark, "shards"))
    return rows.select("doc_id", "n_bytes", "shard", "shard_bytes")
