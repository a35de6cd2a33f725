"""Text quality from compression.

Two zstandard dictionaries are built, from good and from bad labelled text. A text
that resembles the bad examples compresses better with their dictionary. The
normalised difference of the two compressed sizes, and how repetitive the text is,
become a probability through logistic calibration on other labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table
from riskloom.llm.words import text_buffers
from riskloom.session import ship_package

#: Texts are compressed in blocks of this many bytes, so that the dictionary matters throughout.
BLOCK = 512
DICTIONARY_BYTES = 1 << 16
#: Labelled rows to learn from at most; half build dictionaries, half calibrate.
SAMPLE_ROWS = 16_000
#: The whole texts of the rows that build dictionaries have at most this many bytes together.
EXAMPLE_BYTES = 1 << 25
ACCEPTED = 0.3


def _dictionary(blocks: list[bytes]) -> bytes:
    """A trained dictionary, or the examples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(3, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False)


def _compressed_sizes(texts: pa.Array, good: bytes, bad: bytes) -> np.ndarray:
    """Four figures a text: normalised size difference, compressed share, and the
    least of both over its blocks."""
    data, offsets = text_buffers(texts)
    view, by_good, by_bad = memoryview(data), _compressor(good).compress, _compressor(bad).compress
    out = np.zeros((len(texts), 4))
    for row, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        sizes = np.array([(len(by_bad(b)), len(by_good(b)), len(b)) for b in (view[i : min(i + BLOCK, high)] for i in range(low, high, BLOCK))])
        if len(sizes):
            bad_size, good_size, raw = sizes.T
            whole = sizes[: max(1, (high - low) // BLOCK)]
            difference = (bad_size - good_size) / (bad_size + good_size)
            total = sizes.sum(0)
            out[row] = (
                (total[0] - total[1]) / (total[0] + total[1]),
                total[1] / (total[2] + 20),
                min(1, (whole[:, :2].min(1) / (whole[:, 2] + 20)).min()),
                min(0, difference[: len(whole)].min()),
            )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; ``weights`` belong to the scaled figures, their
    squares and a constant."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def _inputs(self, figures: np.ndarray) -> np.ndarray:
        scaled = (figures - self.centre) / self.spread
        return np.column_stack([np.ones(len(scaled)), scaled, scaled**2])

    def scores(self, texts: pa.Array) -> pa.Array:
        """The probability that each text is good; null counts as empty."""
        margin = self._inputs(_compressed_sizes(texts, self.good, self.bad)) @ self.weights
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    def column(self, text: str | Column) -> Column:
        """The score as an expression over a text column."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return self.scores(texts)

        return quality(text)


def _calibrated(good: bytes, bad: bytes, figures: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Ridge-penalised logistic regression by Newton steps."""
    spread = figures.std(0)
    model = QualityModel(good, bad, figures.mean(0), np.where(spread > 0, spread, 1), np.zeros(9))
    inputs, penalty = model._inputs(figures), 1e-3 * np.r_[0, np.ones(8)]
    weights = np.zeros(9)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - labels) / len(labels) + penalty * weights
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs / len(labels) + np.diag(penalty + 1e-6)
        weights = weights - np.linalg.solve(curve, slope)
    return QualityModel(good, bad, model.centre, model.spread, weights)


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality: 1 good, 0 bad) and their documents.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id, so
    training costs the same for any corpus. Of those that build dictionaries, only as many
    are taken as fit ``EXAMPLE_BYTES`` with their whole texts, and none that alone has more
    than a sixteenth of it. Rows without a label are left out, as are
    labels without a document. With one class only, or none, every text scores that
    class's share (half, if there are no labels).
    """
    ship_package(documents.sparkSession)
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumn("calibrates", F.xxhash64(F.lit(1), "doc_id") % 2 == 0)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    sizes = rows.where("not calibrates").groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))  # over the chosen rows only
    fitting = sizes.where(F.col("size") <= EXAMPLE_BYTES // 16).withColumn("so_far", so_far).where(F.col("so_far") <= EXAMPLE_BYTES)
    examples = rows.where("not calibrates and octet_length(text) > 0").join(F.broadcast(fitting.select("doc_id")), "doc_id")
    places = F.expr(f"sequence(0, (octet_length(text) - 1) div {BLOCK})")
    blocks = examples.select("doc_id", "quality", F.encode("text", "utf-8").alias("bytes"), F.explode(places).alias("n"))
    blocks = blocks.select("doc_id", "quality", "n", F.expr(f"substring(bytes, n * {BLOCK} + 1, {BLOCK})").alias("block"))
    examples = sorted(map(tuple, blocks.collect()))
    good, bad = (_dictionary([bytes(x[3]) for x in examples if x[1] == label]) for label in (1, 0))

    @F.arrow_udf("array<double>")
    def figures(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compressed_sizes(texts, good, bad)))

    seen = sorted(map(tuple, rows.where("calibrates").select("doc_id", "quality", figures("text")).collect()))
    if len({x[1] for x in seen}) < 2:
        share = float(np.mean([x[1] for x in seen])) if seen else 0.5
        margin = np.log((share + 1e-3) / (1 - share + 1e-3))
        return QualityModel(good, bad, np.zeros(4), np.ones(4), np.r_[margin, np.zeros(8)])
    return _calibrated(good, bad, np.array([x[2] for x in seen]), np.array([x[1] for x in seen], dtype=float))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled rows, marked ``held_out``, is kept
    out of training to measure accuracy on."""
    documents = read_table(spark, sf_dir, "documents")
    model = train_quality(documents, read_table(spark, sf_dir, "labels").where(~_held_out()))
    scored = documents.select("doc_id", _held_out().alias("held_out"), model.column("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
