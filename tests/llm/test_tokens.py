import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.byte_bpe import PATTERN, RANK_FILE, ByteBpe, decode_column, encode_column, load_ranks
from riskloom.llm.token_files import TOKENIZER_FILE, open_part, token_digests, write_token_files

PARTS = ["a", "b", "thing", " ", "  ", "\n", "\t", "é", "ß", "12", "٣", "'s", "'", "!", ",", "\x1c", "\x85", " ", " ", "​", "中", "😀", "<|endoftext|>", "\x00"]


def odd_texts(n=4000):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(16))) for _ in range(n)]
    return [*texts, "", "ab" * 3000 + "thing" * 900, "word, " * 30_000, *texts[:50]]


@pytest.fixture(scope="module")
def bpe():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return ByteBpe(file.read())


def test_ids_equal_the_public_encoder(bpe):
    texts = odd_texts()
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    ids = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == [public.encode_ordinary(t) for t in texts]
    assert bpe.decode(ids).to_pylist() == [t.encode() for t in texts]
    assert bpe.encode(pa.array([None, "x"])).to_pylist()[0] == []


def test_columns_round_trip(spark, corpus):
    texts = {i: t for i, t in enumerate(odd_texts(300))} | {9000: None}
    ranks = load_ranks(spark)
    rows = corpus(texts).withColumn("ids", encode_column("text", ranks)).select("doc_id", decode_column("ids", ranks).cast("string").alias("back")).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in texts.items()}
    assert corpus([]).select(encode_column("text", ranks)).count() == 0


def test_files_hold_every_document_in_order(spark, corpus, scratch):
    texts = {i * 3: t for i, t in enumerate(odd_texts(500))} | {-5: None, 10_000: ""}
    path = f"{scratch}/tokens"
    docs = corpus(texts).repartition(5).withColumn("ids", F.lit(1))
    manifest = write_token_files(docs, path)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    expected, start = {}, 0
    for doc in sorted(texts):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        expected[doc] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4")))
        start += len(ids)
    assert {r[0]: tuple(r)[1:] for r in token_digests(manifest, path).collect()} == expected
    parts = [open_part(path, r.name, r.width) for r in manifest.orderBy("part").collect()]
    assert np.concatenate([p[0] for p in parts]).tolist() == sorted(texts)


def test_no_documents(spark, corpus, scratch):
    manifest = write_token_files(corpus([]), f"{scratch}/none")
    assert token_digests(manifest, f"{scratch}/none").count() == 0


def test_documents_without_an_id_are_counted(spark, scratch):
    docs = spark.createDataFrame([(1, "a"), (None, "b"), (None, None)], "doc_id bigint, text string")
    manifest = write_token_files(docs, f"{scratch}/some")
    assert manifest.selectExpr("sum(n_docs)").first()[0] == 1
    assert spark.read.parquet(f"{scratch}/some/left_out").first().n_docs == 2
