"""Licence notices in documents, misspelt ones included.

A notice with at most e typing errors still holds one of any e + 1 pieces of its
phrase unchanged. Those pieces are searched as plain bytes; only where one occurs does
the regex library look for the whole phrase with its errors and report the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.shared import read_table
from riskloom.llm.words import BY_LETTER, Words, find_words, pieces
from riskloom.session import ship_package


@dataclass(frozen=True)
class Notice:
    """A phrase in lower case, its label, and how many single-letter errors it may have."""

    phrase: str
    label: str
    errors: int = 0


#: Phrases that name a licence or reserve rights.
BASE_NOTICES = [
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl", 2),
    Notice("all rights reserved", "reserved", 2),
]
#: Openings and names of other common licences.
MORE_NOTICES = [
    Notice("licensed under the apache license", "apache", 3),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("released into the public domain", "public-domain", 3),
]
_FOUND = "array<struct<phrase: string, label: string, first_word: bigint, last_word: bigint, errors: int>>"


def _joined(words: Words) -> tuple[bytes, np.ndarray]:
    """All words with one blank after each, a line end after a document's last one;
    also where each word starts."""
    sizes = words.ends - words.starts
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    out = np.full(starts[-1], 0x20, dtype=np.uint8)
    index = np.arange(sizes.sum())
    shift = np.repeat(words.starts - np.cumsum(sizes) + sizes, sizes)
    out[index + np.repeat(np.arange(len(sizes)), sizes)] = words.data[index + shift]
    last = words.first[1:][words.counts > 0]
    out[starts[last] - 1] = 0x0A
    return out.tobytes(), starts


def _places(text: bytes, seed: bytes) -> Iterator[int]:
    at = text.find(seed)
    while at >= 0:
        yield at
        at = text.find(seed, at + 1)


class _Search:
    """The seeds and the error-tolerant pattern of one notice."""

    def __init__(self, notice: Notice):
        self.notice, self.phrase = notice, notice.phrase.encode()
        cuts = [round(i * len(self.phrase) / (notice.errors + 1)) for i in range(notice.errors + 2)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        self.pattern = regex.compile(rf"(?b)(?<!\S)(?:{regex.escape(notice.phrase, literal_spaces=True)}){{e<={notice.errors}}}(?!\S)")

    def spans(self, text: bytes, starts: np.ndarray, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, errors) of every place of the notice."""
        size, found = len(self.phrase), set()
        for offset, seed in self.seeds:
            for at in _places(text, seed):
                low = at - offset
                if low >= 0 and text.startswith(self.phrase, low):
                    if (low == 0 or text[low - 1] in b" \n") and text[low + size] in b" \n":
                        first = int(np.searchsorted(starts, low))
                        found.add((first, first + self.phrase.count(b" "), 0))
                        continue
                if not self.notice.errors:
                    continue
                # The words around the seed that a misspelt phrase could cover; a wrong letter has up to four bytes.
                extra = 4 * self.notice.errors
                word = int(np.searchsorted(starts, at, side="right")) - 1
                own = int(np.searchsorted(words.first, word, side="right")) - 1
                first = max(int(words.first[own]), int(np.searchsorted(starts, low - extra, side="left")))
                stop = min(int(words.first[own + 1]), int(np.searchsorted(starts, low + size + extra + 1, side="right")))
                near = text[starts[first] : starts[stop] - 1].decode()
                if hit := self.pattern.search(near):
                    begin = first + near.count(" ", 0, hit.start())
                    found.add((begin, begin + hit[0].count(" "), sum(hit.fuzzy_counts)))
        exact = {first for first, _, errors in found if not errors}
        for first, last, errors in sorted(found):
            # An exact place also matches with errors from a word before or after it.
            if not errors or not exact.intersection(range(first - 2, last + 1)):
                yield first, last, errors


def find_notices(documents: DataFrame, notices: list[Notice]) -> DataFrame:
    """Every place of the notices: (doc_id, n_words, notices), the last an array of
    phrase, label, first and last word (from 0) and errors.

    Words are runs of ASCII digits and letters (case ignored) and non-ASCII characters,
    so punctuation and line breaks inside a notice do not matter. Null and empty texts
    have no words and no notices. Other columns are not read.
    """
    ship_package(documents.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [_Search(n) for n in notices]
        for piece in pieces(batches):
            words = find_words(piece.column("text"), BY_LETTER, lower=True)
            text, starts = _joined(words)
            found: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for search in searches:
                for first, last, errors in search.spans(text, starts, words):
                    own = int(np.searchsorted(words.first, first, side="right")) - 1
                    base = int(words.first[own])
                    found[own].append({"phrase": search.notice.phrase, "label": search.notice.label, "first_word": first - base, "last_word": last - base, "errors": errors})
            kind = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())]))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "notices"])

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id bigint, n_words bigint, notices {_FOUND}")


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences each document mentions. The base columns count exact places of the
    base phrases; ``labels`` adds misspelt and further notices, and ``score`` is 1 for an
    exact notice and less for each error in the best one."""
    found = find_notices(read_table(spark, sf_dir, "documents"), BASE_NOTICES + MORE_NOTICES)
    base = F.filter("notices", lambda n: n["phrase"].isin([n.phrase for n in BASE_NOTICES]) & (n["errors"] == 0))
    first = F.transform(base, lambda n: n["first_word"])
    score = F.array_max(F.transform("notices", lambda n: 1 / (1 + n["errors"])))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        _labels(base).alias("base_labels"), _labels(F.col("notices")).alias("labels"), F.coalesce(score, F.lit(0.0)).alias("score"),
    )
