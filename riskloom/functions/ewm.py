"""Adjusted exponential means as ordinary window aggregates, exact and O(rows).

The adjusted exponential mean of a series x_0..x_t with decay b = 1 - 2/(span+1)

    y_t = sum_i b^i x_(t-i) / sum_i b^i,   i = 0..t

has no built-in window function, and a running sum of b^-j x_j overflows a
double after a few hundred to a few thousand rows. The rows of each series are
therefore cut into blocks of E rows, E chosen so that b^E <= 1e-17:

* inside block k (offsets o = 0..E-1) a running sum A_t of b^-o x is kept; its
  scale factors stay within [1, 1e17], so nothing overflows;
* the block before contributes C_k = sum of b^(E-1-o) x over its rows, read
  with a RANGE frame over the block number that only changes once per block;
* blocks further back weigh at most b^E <= 1e-17 and are dropped.

Then S_t = b^o A_t + b^(o+1) C_k and y_t = S_t (1-b) / (1-b^(t+1)). Both
windows cost O(rows) per series and run in generated code; no Python and no
collect of the series into an array. The input must not contain NULLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NEGLIGIBLE = 1e-17


def decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def block_length(spans: Sequence[float]) -> int:
    """Rows per block such that every decay raised to it is negligible."""
    return max(8, max(math.ceil(math.log(_NEGLIGIBLE) / math.log(decay(s))) for s in spans))


def _compatible_groups(specs):
    """Split specs into groups that can share one block length without overflow."""
    groups: list[list] = []
    for spec in sorted(specs, key=lambda x: -x[1]):
        for g in groups:
            e = block_length([s for _, s, _ in g] + [spec[1]])
            if all(decay(s) ** -(e - 1) <= 1e250 for s in [x[1] for x in g] + [spec[1]]):
                g.append(spec)
                break
        else:
            groups.append([spec])
    return groups


def with_adjusted_ewms(df: DataFrame, specs: Sequence[tuple[str, float, str]],
                       partition_cols: Sequence[str], order_col: str) -> DataFrame:
    """Add one adjusted exponential mean column per ``(value_col, span, out_col)``.

    Means are taken per ``partition_cols`` group in ``order_col`` order, counting
    rows (not time), from each group's first row. Spans whose decays differ too
    much to share a block length are computed in separate block layouts.
    """
    out = df
    for i, group in enumerate(_compatible_groups(specs)):
        out = _with_ewm_group(out, group, partition_cols, order_col, f"__ewm{i}")
    return out


def _with_ewm_group(df: DataFrame, specs, partition_cols, order_col: str, tag: str) -> DataFrame:
    e = block_length([s for _, s, _ in specs])
    parts = list(partition_cols)
    t, k, o = f"{tag}_t", f"{tag}_k", f"{tag}_o"
    ordered = Window.partitionBy(*parts).orderBy(order_col)
    out = df.withColumn(t, F.row_number().over(ordered) - 1)
    out = out.withColumns({k: F.floor(F.col(t) / e), o: F.col(t) - F.floor(F.col(t) / e) * e})
    in_block = Window.partitionBy(*parts, k).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prev_block = Window.partitionBy(*parts).orderBy(k).rangeBetween(-1, -1)
    sums, results, temps = {}, {}, [t, k, o]
    for value_col, span, out_col in specs:
        b = decay(span)
        a_col, c_col = f"{tag}_a_{out_col}", f"{tag}_c_{out_col}"
        x = F.col(value_col).cast("double")
        sums[a_col] = F.sum(x * F.pow(F.lit(1.0 / b), F.col(o))).over(in_block)
        sums[c_col] = F.sum(x * F.pow(F.lit(b), F.lit(e - 1) - F.col(o))).over(prev_block)
        s_t = (F.pow(F.lit(b), F.col(o)) * F.col(a_col)
               + F.pow(F.lit(b), F.col(o) + 1) * F.coalesce(F.col(c_col), F.lit(0.0)))
        results[out_col] = s_t * (1.0 - b) / (1.0 - F.pow(F.lit(b), F.col(t) + 1))
        temps += [a_col, c_col]
    return out.withColumns(sums).withColumns(results).drop(*temps)
