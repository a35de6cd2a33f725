"""Text helpers for headlines: word tokens and the three-class polarity score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters (the polarity scorer's tokens).
LETTER_RUN = r"\p{L}+"
# Maximal runs of Unicode letters or digits (query-matching words).
WORD_RUN = r"[\p{L}\p{Nd}]+"


def letter_tokens(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(LETTER_RUN), 0)


def word_tokens(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_RUN), 0)


def polarity_from_logits(neg: Column, neutral: Column, pos: Column) -> Column:
    """Softmax over (negative, neutral, positive) logits; P(positive) - P(negative).

    The largest logit is subtracted first so long texts with many hits cannot
    overflow ``exp``.
    """
    m = F.greatest(neg, neutral, pos)
    en, eu, ep = F.exp(neg - m), F.exp(neutral - m), F.exp(pos - m)
    return (ep - en) / (en + eu + ep)
