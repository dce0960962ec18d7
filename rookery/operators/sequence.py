"""Ordered scans over long per-key histories that stay parallel under skew.

A player's games in time order are a sequence: numbering, running totals,
previous values and trailing windows are all scans over it.  The plain
``Window.partitionBy(player)`` form sends one player's whole history to one
task, and a single very active account (or the NULL player) can hold a large
share of all rows.  Here each sequence is cut into chunks by a coarse key
that follows the order (``chunk``, e.g. the UTC day), the scan runs inside
each ``(key, chunk)`` window, and a small per-chunk summary carries counts,
totals, maxima and the last few values across chunk borders.

Shuffles: one hash exchange of the rows on ``(key, chunk)``; the summary has
one row per chunk and its window is over chunks, so its size is the number of
chunks, not rows; the join back to the rows reuses the rows' partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEY = "_seq_key"
_CHUNK = "_seq_chunk"
_LRN = "_seq_lrn"
_LCNT = "_seq_lcnt"


def sequence_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    chunk: Column,
    *,
    seq: str | None = "seq",
    sums: dict[str, tuple[Column, bool]] | None = None,
    maxes: dict[str, tuple[Column, bool]] | None = None,
    lags: dict[str, tuple[Column, int]] | None = None,
) -> DataFrame:
    """Add scan columns to ``df`` for each sequence identified by ``keys``.

    ``order`` must be a total order within a key, and ``chunk`` must never
    decrease along it.  NULL key values form ordinary sequences.

    * ``seq``: 1-based position in the sequence.
    * ``sums``: ``{name: (col, inclusive)}`` running sum, NULL counted as 0;
      exclusive sums stop before the current row.
    * ``maxes``: ``{name: (col, inclusive)}`` running maximum ignoring NULLs.
    * ``lags``: ``{name: (col, k)}`` value of ``col`` k rows earlier.
    """
    sums = sums or {}
    maxes = maxes or {}
    lags = lags or {}
    depth = max([k for _, k in lags.values()], default=0)
    lag_sources = {f"_lagsrc_{name}": c for name, (c, _) in lags.items()}

    d = df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(_CHUNK, chunk)
    for name, c in lag_sources.items():
        d = d.withColumn(name, c)
    w = Window.partitionBy(_KEY, _CHUNK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    local_cols = [F.row_number().over(w).alias(_LRN)]
    if depth:
        local_cols.append(F.count(F.lit(1)).over(whole).alias(_LCNT))
    for name, (c, inclusive) in sums.items():
        local_cols.append(F.sum(F.coalesce(c, F.lit(0))).over(upto if inclusive else before)
                          .alias(f"_ls_{name}"))
        local_cols.append(c.alias(f"_lv_{name}"))
    for name, (c, inclusive) in maxes.items():
        local_cols.append(F.max(c).over(upto if inclusive else before).alias(f"_lm_{name}"))
        local_cols.append(c.alias(f"_mv_{name}"))
    for name, (c, k) in lags.items():
        local_cols.append(F.lag(F.col(f"_lagsrc_{name}"), k).over(w).alias(f"_ll_{name}"))
    local = d.select("*", *local_cols)

    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for name in sums:
        aggs.append(F.sum(F.coalesce(F.col(f"_lv_{name}"), F.lit(0))).alias(f"_s_{name}"))
    for name in maxes:
        aggs.append(F.max(F.col(f"_mv_{name}")).alias(f"_m_{name}"))
    if depth:
        tail_row = F.struct(F.col(_LRN).alias("pos"),
                            *[F.col(src).alias(src) for src in lag_sources])
        aggs.append(F.array_sort(F.collect_list(
            F.when(F.col(_LRN) > F.col(_LCNT) - depth, tail_row))).alias("_tail"))
    summary = local.groupBy(_KEY, _CHUNK).agg(*aggs)

    wc = Window.partitionBy(_KEY).orderBy(_CHUNK)
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum("_cnt").over(earlier).alias("_c_cnt")]
    for name in sums:
        carry_cols.append(F.sum(f"_s_{name}").over(earlier).alias(f"_c_s_{name}"))
    for name in maxes:
        carry_cols.append(F.max(f"_m_{name}").over(earlier).alias(f"_c_m_{name}"))
    if depth:
        recent = F.flatten(F.collect_list("_tail").over(wc.rowsBetween(-depth, -1)))
        carry_cols.append(
            F.slice(recent, F.greatest(F.size(recent) - depth + 1, F.lit(1)), depth)
            .alias("_c_tail"))
    carry = summary.select(_KEY, _CHUNK, *carry_cols)

    carry = carry.withColumnsRenamed({_KEY: "_c_key", _CHUNK: "_c_chunk"})
    out = local.join(carry, F.col(_KEY).eqNullSafe(F.col("_c_key"))
                     & F.col(_CHUNK).eqNullSafe(F.col("_c_chunk")), "inner")
    lrn = F.col(_LRN)
    result_cols = []
    if seq:
        result_cols.append((F.coalesce(F.col("_c_cnt"), F.lit(0)) + lrn).alias(seq))
    for name, (_, inclusive) in sums.items():
        result_cols.append((F.coalesce(F.col(f"_c_s_{name}"), F.lit(0))
                            + F.coalesce(F.col(f"_ls_{name}"), F.lit(0))).alias(name))
    for name in maxes:
        result_cols.append(F.greatest(F.col(f"_c_m_{name}"), F.col(f"_lm_{name}")).alias(name))
    for name, (_, k) in lags.items():
        carried = F.try_element_at(F.col("_c_tail"), -(F.lit(k) - lrn + 1))
        result_cols.append(F.when(lrn > k, F.col(f"_ll_{name}"))
                           .otherwise(carried.getField(f"_lagsrc_{name}")).alias(name))
    return out.select(*[F.col(c) for c in df.columns], *result_cols)


def runs(df: DataFrame, keys: Sequence[str], order: Sequence[Column], chunk: Column,
         label: Column, *, prefix: str = "run") -> DataFrame:
    """Label maximal runs of equal ``label`` values along each sequence.

    Adds ``seq``, ``{prefix}_start`` (seq of the run's first row),
    ``{prefix}_pos`` (1-based position in the run), and ``prev_label`` and
    ``prev_{prefix}_pos`` of the row before (NULL for the first).

    One scan: each chunk is summed up by its length, first and last label and
    the start of its last run, from which a run that crosses chunks is joined.
    """
    w = Window.partitionBy(_KEY, _CHUNK).orderBy(*order)
    lrn = F.col(_LRN)
    local = (df.withColumn(_KEY, F.struct(*[F.col(k) for k in keys])).withColumn(_CHUNK, chunk)
             .withColumn("_label", label)
             .select("*", F.row_number().over(w).alias(_LRN), F.lag("_label").over(w).alias("_before")))
    new_run = F.when((lrn > 1) & ~F.col("_label").eqNullSafe(F.col("_before")), lrn)
    local = local.withColumn("_break", F.max(new_run).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "_break_before", F.lag("_break").over(w))

    summary = local.groupBy(_KEY, _CHUNK).agg(
        F.count(F.lit(1)).alias("_cnt"), F.max("_break").alias("_last_break"),
        F.min_by("_label", _LRN).alias("_first"), F.max_by("_label", _LRN).alias("_last"))
    wc = Window.partitionBy(_KEY).orderBy(_CHUNK)
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("*", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_c_cnt"),
                           F.lag("_last").over(wc).alias("_c_label"))
    opens = F.when((F.col("_c_cnt") == 0) | ~F.col("_first").eqNullSafe(F.col("_c_label")), F.col("_c_cnt") + 1)
    carry = carry.withColumn("_c_start", F.max(F.coalesce(
        F.col("_c_cnt") + F.col("_last_break"), opens)).over(earlier))
    carry = carry.select(F.col(_KEY).alias("_c_key"), F.col(_CHUNK).alias("_c_chunk"), "_c_cnt", "_c_label",
                         "_c_start", F.coalesce(opens, F.col("_c_start")).alias("_c_lead"))

    out = local.join(carry, F.col(_KEY).eqNullSafe(F.col("_c_key"))
                     & F.col(_CHUNK).eqNullSafe(F.col("_c_chunk")), "inner")
    seq = F.col("_c_cnt") + lrn
    start = F.coalesce(F.col("_c_cnt") + F.col("_break"), F.col("_c_lead"))
    start_before = F.when(lrn == 1, F.col("_c_start")).otherwise(
        F.coalesce(F.col("_c_cnt") + F.col("_break_before"), F.col("_c_lead")))
    return out.select(
        *[F.col(c) for c in df.columns], seq.alias("seq"), start.alias(f"{prefix}_start"),
        (seq - start + 1).alias(f"{prefix}_pos"),
        F.when(lrn == 1, F.col("_c_label")).otherwise(F.col("_before")).alias("prev_label"),
        (seq - start_before).alias(f"prev_{prefix}_pos"))
