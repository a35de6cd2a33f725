"""Landed files in other formats, and the table sink.

Feeds often deliver bars as CSV and search responses as JSON lines. These
readers bring them to the same shapes as the Parquet tables (all bar cells as
text, responses with their declared nested schema), so every downstream
operator works unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.bars import VALUE_COLS
from riskloom.sources.tables import SCHEMAS

#: Options under which text survives a round trip through CSV files, whatever it holds.
LOSSLESS_CSV = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_BAR_FIELDS = ("symbol", *VALUE_COLS, "batch_id", "landed_at")


def _bars_by_header(symbol_given: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts the cells of CSV rows in order, by the header of each file.

    Rows of one file follow each other, its header first, since a file with quoted line
    ends is read by one task.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, place = None, {}
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, files[1:] != files[:-1])).tolist()
            for low, high in zip(starts, [*starts[1:], len(files)]):
                if files[low] != file:
                    file, names = files[low], [str(c[low]).strip().lower() for c in batch.columns[:-2]]
                    place = {name: i for i, name in reversed(list(enumerate(names))) if i and name in _BAR_FIELDS}
                    needed = VALUE_COLS if symbol_given else ("symbol", *VALUE_COLS)
                    if missing := [name for name in needed if name not in place]:
                        raise ValueError(f"bars CSV {file} is missing columns: {missing}")
                    low += 1
                rows = batch.slice(low, high - low)
                cells = [rows.column(place[c]) if c in place else pa.nulls(len(rows), pa.string()) for c in _BAR_FIELDS]
                yield pa.RecordBatch.from_arrays([rows.column(0), *cells, rows.column("changed")], ["trade_date", *_BAR_FIELDS, "changed"])

    return pick


def bars_from_csv(spark: SparkSession, path: str, symbol: str | None = None, most_columns: int = 40) -> DataFrame:
    """OHLCV CSV files as landed bar rows (text cells).

    The first column is the trading date whatever its header; the others are found by
    name in each file's own header, in any order and ignoring case. Every cell stays text,
    so that junk is kept for the strict parsers. ``symbol`` is for files without such a
    column. Files may carry ``batch_id`` and ``landed_at``; without them, batch_id is NULL
    and landed_at is when the file was last changed. Columns after the first
    ``most_columns`` are not read. One task reads a file, since cells may hold line ends.
    """
    cells = ", ".join(f"c{i} string" for i in range(most_columns))
    raw = spark.read.schema(cells).options(**LOSSLESS_CSV).csv(path).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("changed"))
    text = ", ".join(f"{c} string" for c in ("trade_date", *_BAR_FIELDS))
    rows = raw.mapInArrow(_bars_by_header(symbol is not None), f"{text}, changed timestamp")
    return rows.select(
        F.coalesce("symbol", F.lit(symbol)).alias("symbol"), "trade_date", *VALUE_COLS,
        F.col("batch_id").try_cast("bigint").alias("batch_id"),
        F.coalesce(F.col("landed_at").try_cast("timestamp"), "changed").alias("landed_at"))


def responses_from_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines search responses with the declared schema; malformed lines
    become rows of NULLs (and fail the status check), never a job failure."""
    return spark.read.schema(SCHEMAS["news_responses"]).option("mode", "PERMISSIVE").json(path)


def read_processed(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """A processed table (features, signals ...); a missing path is an error."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "csv":
        reader = reader.options(header=True, **LOSSLESS_CSV)
        if schema is None:
            reader = reader.option("inferSchema", True)
    return reader.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a result table, replacing what was there (CSV with a header row)."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.options(header=True, **LOSSLESS_CSV)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
