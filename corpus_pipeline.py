"""Clean a document corpus for language-model training, stage by stage.

Each stage takes every document that the one before it kept. Its result is written to
the shared work folder and read from there by the next.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.byte_bpe import encode_column, load_ranks
from riskloom.llm.contamination import remove_contamination
from riskloom.llm.near_duplicates import near_duplicate_groups
from riskloom.llm.quality import ACCEPTED, train_quality
from riskloom.llm.repeats import remove_repeats
from riskloom.llm.shared import parted, read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier rejects."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.column("text") >= ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 0.8 of their five-word shingles, keep the one with the
    smallest id.

    Rows are told apart by a number of their own, so repeated and missing ids count too.
    Different texts under one id all stay; of empty texts, each id keeps one.
    """
    taken = {name.lower() for name in docs.columns}
    number = next(name for name in ("row" + "_" * i for i in count()) if name not in taken)
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col(number).alias("doc_id"), "text"), n=5, similarity=0.8)
    known = rows.select(F.col(number).alias("row"), "doc_id")
    members = stored(groups.withColumnRenamed("doc_id", "row").join(known, "row"), "group-members")
    empty_id = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    group = F.when(empty_id.isNull(), F.col("component_id"))
    first = members.groupBy(empty_id, group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    others = stored(members.select("row").join(first, "row", "left_anti").withColumnRenamed("row", number), "surplus-rows")
    doubtful, kept = parted(rows, others, number)
    return kept.unionByName(doubtful.join(others, number, "left_anti")).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that stand in several places."""
    return remove_repeats(docs).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut every passage of ten words that a benchmark item also has."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left for training: the token ids of every document."""
    ids = encode_column("text", load_ranks(spark))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).select("*", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
