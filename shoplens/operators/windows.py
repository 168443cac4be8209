"""Distinct devices in sliding event-time windows (size a multiple of the slide).

A window is [start, start + size) in epoch ms with ``start`` a multiple of the
slide; one launch lies in ``n = size / slide`` windows (360 for an hour by 10 s).
Copying launches into every window multiplies the data by ``n``.  Both forms here
work on slide-sized panes instead:

* exact: each device is reduced to its distinct panes.  A pane p adds the device to
  the window starts ``[max(p - n + 1, previous pane + 1), p]``; these ranges never
  overlap for one device, so a window's count is a prefix sum of +1/-1 marks.  The
  prefix sum runs per day-sized block of positions, with block offsets from a
  running sum over blocks, so no task holds more than one block.
* approximate: one HLL sketch per pane; a window is the union of a suffix union of
  one block of n panes and a prefix union of the next (the van Herk/Gil-Werman
  split), so each window costs two sketch unions whatever n is.

Work per device is bounded by its distinct panes, not by its launches, so a hot
device costs no more than a busy one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SIZE_MS = 3_600_000
SLIDE_MS = 10_000
PREFIX_BLOCK_SLIDES = 8_640  # positions per prefix-sum block: one day of 10 s slides
DEFAULT_LG_K = 14  # 2^14 registers: about 0.8% relative error, so 5% is some 6 standard errors


def _n(size_ms: int, slide_ms: int) -> int:
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    return size_ms // slide_ms


def device_panes(launches: DataFrame, slide_ms: int) -> DataFrame:
    """Distinct (mid, pane); pane = floor(ts / slide).  Partial aggregation
    collapses repeated launches of a device in a pane before the shuffle."""
    return launches.select("mid", F.floor(F.col("ts") / F.lit(slide_ms)).alias("pane")).distinct()


def _prefix_sum(marks: DataFrame, block: int) -> DataFrame:
    """(pos, total) with total = running sum of ``delta`` up to pos, plus ``next``,
    the following position (or the end of its block).  Computed per block with
    offsets from the preceding blocks."""
    b = F.floor(F.col("pos") / F.lit(block))
    per_pos = marks.groupBy("pos").agg(F.sum("delta").alias("delta")).withColumn("blk", b)
    # A zero mark at each active block's first position carries the running count
    # across block borders; blocks without marks have count 0 (ranges are shorter
    # than a block).
    starts = per_pos.select((F.col("blk") * F.lit(block)).alias("pos"), F.lit(0).cast("bigint").alias("delta"),
                            "blk").distinct()
    per_pos = per_pos.unionByName(starts).groupBy("pos", "blk").agg(F.sum("delta").alias("delta"))
    totals = per_pos.groupBy("blk").agg(F.sum("delta").alias("blk_sum"))
    # One row per active block: a running sum over blocks (few rows) gives offsets.
    offsets = totals.select("blk", (F.sum("blk_sum").over(Window.orderBy("blk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("blk_sum")).alias("offset"))
    in_blk = Window.partitionBy("blk").orderBy("pos")
    running = per_pos.join(offsets, "blk").select(
        "pos",
        (F.col("offset") + F.sum("delta").over(in_blk.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("total"),
        F.coalesce(F.lead("pos").over(in_blk), (F.col("blk") + 1) * F.lit(block)).alias("next"))
    return running


def rolling_unique_devices(launches: DataFrame, size_ms: int = SIZE_MS,
                           slide_ms: int = SLIDE_MS) -> DataFrame:
    """Exact distinct devices per window holding at least one launch:
    (window_start, window_end, cnt), bounds in epoch ms."""
    n = _n(size_ms, slide_ms)
    panes = device_panes(launches, slide_ms)
    prev = F.lag("pane").over(Window.partitionBy("mid").orderBy("pane"))
    lo = F.greatest(F.col("pane") - F.lit(n - 1), F.coalesce(prev + 1, F.col("pane") - F.lit(n - 1)))
    ranges = panes.select(lo.alias("lo"), F.col("pane").alias("hi"))
    marks = ranges.select(F.explode(F.array(
        F.struct(F.col("lo").alias("pos"), F.lit(1).cast("bigint").alias("delta")),
        F.struct((F.col("hi") + 1).alias("pos"), F.lit(-1).cast("bigint").alias("delta")))).alias("m")
    ).select("m.pos", "m.delta")
    block = max(PREFIX_BLOCK_SLIDES, 2 * n)
    counts = _prefix_sum(marks, block).where(F.col("total") > 0)
    starts = counts.select(F.explode(F.sequence("pos", F.col("next") - 1)).alias("s"), "total")
    start_ms = F.col("s") * F.lit(slide_ms)
    return starts.select(start_ms.cast("bigint").alias("window_start"),
                         (start_ms + F.lit(size_ms)).cast("bigint").alias("window_end"),
                         F.col("total").cast("bigint").alias("cnt"))


def with_report_line(windows: DataFrame, count_col: str = "cnt") -> DataFrame:
    """``windows`` with the printable ``line`` of each: ``window [S,E] is triggered. cnt: N``."""
    return windows.withColumn("line", F.format_string(
        "window [%d,%d] is triggered. cnt: %d", F.col("window_start"), F.col("window_end"), F.col(count_col)))


def window_report(windows: DataFrame, count_col: str = "cnt") -> DataFrame:
    """One printable line per window."""
    return with_report_line(windows, count_col).select("window_start", "line")


def _union(col: str):
    return F.hll_union_agg(F.col(col), True)


def approx_unique_devices(launches: DataFrame, size_ms: int = SIZE_MS, slide_ms: int = SLIDE_MS,
                          lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct devices per window holding at least one launch, from
    mergeable HLL sketches: (window_start, window_end, cnt_est)."""
    panes = (launches.select("mid", F.floor(F.col("ts") / F.lit(slide_ms)).alias("pane"))
             .groupBy("pane").agg(F.hll_sketch_agg("mid", lg_k).alias("sk")))
    start_ms = F.col("s") * F.lit(slide_ms)
    return window_sketches(panes, _n(size_ms, slide_ms)).select(
        start_ms.cast("bigint").alias("window_start"), (start_ms + F.lit(size_ms)).cast("bigint").alias("window_end"),
        F.hll_sketch_estimate("sk").cast("double").alias("cnt_est"))


def merged(a: Column, b: Column) -> Column:
    """The union of two sketches, either of which may be null."""
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b, True))


def window_sketches(panes: DataFrame, n: int) -> DataFrame:
    """(s, sk): the union of the sketches of ``panes`` (pane, sk), one row for each pane, over every window
    of panes s to s + n - 1 that holds one of them."""
    panes = panes.withColumn("blk", F.floor(F.col("pane") / F.lit(n)))
    blk_order = Window.partitionBy("blk").orderBy("pane")
    grow = blk_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # From the block's end backwards: a frame that grows by one pane for each row.
    grow_back = Window.partitionBy("blk").orderBy(F.desc("pane")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blk_start = F.col("blk") * F.lit(n)
    parts = panes.select(
        "pane", "blk",
        _union("sk").over(grow).alias("prefix"),
        _union("sk").over(grow_back).alias("suffix"),
        F.lag("pane").over(blk_order).alias("prev"),
        F.lead("pane").over(blk_order).alias("next"))
    # Window s = [s, s + n - 1] in panes, block b = s div n.  Its suffix part is the
    # suffix union at the first non-empty pane >= s in block b: pane p serves the
    # starts (prev, p].  Its prefix part (only when s is not block-aligned) is the
    # prefix union at the last non-empty pane <= s + n - 1 in block b + 1: pane p
    # serves the ends [p, next - 1], excluding the block's last position.
    suffix_rows = parts.select(
        F.explode(F.sequence(F.coalesce(F.col("prev") + 1, blk_start), F.col("pane"))).alias("s"),
        F.col("suffix").alias("a"))
    last_end = F.least(F.coalesce(F.col("next") - 1, blk_start + F.lit(n - 1)), blk_start + F.lit(n - 2))
    prefix_rows = parts.where(F.col("pane") <= blk_start + F.lit(n - 2)).select(
        F.explode(F.sequence(F.col("pane"), last_end)).alias("e"), F.col("prefix").alias("b")
    ).select((F.col("e") - F.lit(n - 1)).alias("s"), "b")
    return suffix_rows.join(prefix_rows, "s", "full_outer").select("s", merged(F.col("a"), F.col("b")).alias("sk"))


def daily_sketches(launches: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One mergeable HLL sketch of devices per UTC day (log_date, sketch)."""
    return launches.groupBy("log_date").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def approx_daily_devices(launches: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated active devices per UTC day from the day sketches."""
    return daily_sketches(launches, lg_k).select(
        "log_date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_est"))
