"""riskloom: daily market-risk analytics on Spark DataFrames.

From landed exchange bars and stored news-search responses the package derives
technical indicators, daily news-sentiment signals, Low/Medium/High risk
labels, a boosted-tree classifier of next-day risk, its attributions and a
record of daily predictions. Every operator is a ``DataFrame -> DataFrame``
function; jobs in :mod:`riskloom.plans` chain them, and
:mod:`riskloom.streaming` keeps the same tables current as data lands.
"""

__all__ = ["session"]
