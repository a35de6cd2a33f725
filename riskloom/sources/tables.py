"""Explicit schemas of the landed source tables and a reader that applies them.

Reading with a declared schema keeps a job independent of what a file happens
to contain and lets Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.session import plan_unions_safely

ARTICLE = T.StructType([
    T.StructField("source", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "instruments": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]),
    "bars_raw": T.StructType([
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("open", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("low", T.StringType()),
        T.StructField("close", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]),
    "news_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("from_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("total_results", T.IntegerType()),
        T.StructField("articles", T.ArrayType(ARTICLE)),
    ]),
    "search_queries": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("query_text", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]),
    "polarity_terms": T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("polarity", T.StringType()),
    ]),
    "crisis_windows": T.StructType([
        T.StructField("window_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "risk_history": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("predicted_class", T.IntegerType()),
        T.StructField("p_low", T.DoubleType()),
        T.StructField("p_medium", T.DoubleType()),
        T.StructField("p_high", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``base_dir`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    plan_unions_safely(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
