"""Token ids as flat binary files that training jobs map into memory.

A stored corpus is a folder of parts. ``<part>.ids`` holds the little-endian ids of
its documents in a row, 16 bits each where the vocabulary allows, else 32.
``<part>.offsets`` holds 64-bit numbers: where each document starts in the part, and
the end. ``<part>.docs`` holds the 64-bit document ids. The table ``manifest`` lists
the parts in order, each with its base: the number of ids in all parts before it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.known_pieces import KnownPieces, Runs
from riskloom.llm.shared import read_table
from riskloom.llm.words import bounds_of
from riskloom.session import new_location, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
_PART = "part int, name string, n_docs bigint, n_ids bigint, width int"


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> tuple[KnownPieces, int]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> Runs:
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for own in ids for i in own], dtype=np.int32), bounds_of([len(own) for own in ids])

    return KnownPieces(encode), 2 if tokenizer.get_vocab_size() <= 2**16 else 4


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; every executor must reach it."""
    return fs.FileSystem.from_uri(path)


def write_token_files(documents: DataFrame, path: str, tokenizer_folder: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode (doc_id, text) in ascending ``doc_id`` order into files below ``path``.

    ``end_id`` follows the ids of every document, so null and empty texts keep a place.
    Documents of one id stand next to each other, ordered by text. Those without an id
    are left out, and the table ``left_out`` holds their number (n_docs). The tokenizer file
    comes from ``tokenizer_folder``, by default the one that TOKENIZER_DIR names; its
    split pattern must be that of byte-level BPE. Returns the manifest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = _tokenizer(definition.value)
        store, folder = _place(path)
        store.create_dir(folder, recursive=True)
        part = TaskContext.get().partitionId()
        # A repeated task writes under another name, and only one of them gets into the manifest.
        name = f"{part:05d}-{uuid.uuid4().hex[:8]}"
        sizes, docs = [], []
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    rows = batch.slice(at, 1000)
                    ids = known.encode_texts(rows.column("text"))
                    counts = ids.value_lengths().to_numpy()
                    ends = np.cumsum(counts)
                    out.write(np.insert(ids.flatten().to_numpy(), ends, end_id).astype(f"<u{width}").tobytes())
                    sizes.append(counts + 1)
                    docs.append(rows.column("doc_id").to_numpy(zero_copy_only=False))
        if not docs:
            store.delete_file(f"{folder}/{name}.ids")
            return
        offsets = bounds_of(np.concatenate(sizes))
        for kind, values in (("offsets", offsets.astype("<u8")), ("docs", np.concatenate(docs).astype("<i8"))):
            with store.open_output_stream(f"{folder}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": len(offsets) - 1, "n_ids": int(offsets[-1]), "width": width}], pa.schema([("part", pa.int32()), ("name", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32())]))

    ordered = documents.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    documents.where("doc_id is null").agg(F.count("*").alias("n_docs")).write.parquet(f"{path}/left_out")
    parts = f"{path}/parts"
    ordered.mapInArrow(write, _PART).write.parquet(parts)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_PART).parquet(parts).withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    manifest.write.parquet(f"{path}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")


def open_part(path: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets and token ids of a part; mapped into memory where the
    files are on a mounted disk."""
    store, folder = _place(path)

    def values(kind: str, dtype: str) -> np.ndarray:
        file = f"{folder}/{name}.{kind}"
        source = pa.memory_map(file) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(file)
        return np.frombuffer(source.read_buffer(), dtype=dtype)

    return values("docs", "<i8"), values("offsets", "<u8"), values("ids", f"<u{width}")


def token_digests(manifest: DataFrame, path: str) -> DataFrame:
    """Read a stored corpus back: for each document its first position among all ids,
    its number of ids, and the CRC-32 of the ids as 32-bit numbers."""
    import zlib

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            docs, offsets, ids = open_part(path, row["name"], row["width"])
            for at in range(0, len(docs), 1000):
                bounds = offsets[at : at + 1001].astype(np.int64)
                checks = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [docs[at : at + 1000], bounds[:-1] + row["base"], np.diff(bounds), np.array(checks, dtype=np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = max(1, manifest.count())
    return manifest.repartition(parts).mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files and check them from there."""
    path = new_location(spark, "tokens")
    return token_digests(write_token_files(read_table(spark, sf_dir, "documents"), path), path)
