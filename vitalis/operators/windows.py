"""Time-window operators that stay skew-safe for people with very many readings.

A shared account can hold a large share of all readings, so no window here runs
over raw readings.  They are first summed up to one row per person and time,
which is bounded by the clock and combined before the shuffle, and windows run
over a person's blocks of a few hours or a day of these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def forward_max_by_time(
    readings: DataFrame, keys: Sequence[str], time: str, value: str, out: str, horizon_minutes: int = 120
) -> DataFrame:
    """For every key and time with rows, the max of ``value`` over the key's rows timed in ``[t, t + horizon]`` (both ends).

    Time is cut into blocks as long as the horizon.  The rows ahead of a row are
    then the rest of its own block and the next block up to the same offset, so two
    running maxima give the result and no row looks at a frame of its own.  With one
    row a minute a window partition has at most twice ``horizon_minutes`` rows.
    """
    size = horizon_minutes * 60 * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    times = readings.groupBy(*keys, time).agg(F.max(value).alias("_v"))
    block = F.floor(micros / size)
    placed = times.select(
        *keys, time, F.pmod(micros, F.lit(size)).alias("_at"), "_v", F.posexplode(F.array(block, block - 1)).alias("_next", "_block")
    )
    ahead = Window.partitionBy(*keys, "_block").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*keys, "_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, following = F.when(F.col("_next") == 0, F.col("_v")), F.when(F.col("_next") == 1, F.col("_v"))
    peak = F.greatest(F.max(own).over(ahead), F.max(following).over(after))
    return placed.withColumn(out, peak).filter(F.col("_next") == 0).select(*keys, time, out)


def forward_max(
    readings: DataFrame, keys: Sequence[str], time: str, value: str, out: str, horizon_minutes: int = 120
) -> DataFrame:
    """Each row with the max of :func:`forward_max_by_time` at its time."""
    return readings.join(forward_max_by_time(readings, keys, time, value, out, horizon_minutes), [*keys, time], "left").select(*readings.columns, out)


def carry_forward(df: DataFrame, keys: Sequence[str], value: str, anchor: Column) -> DataFrame:
    """Rows that are not anchors take the latest earlier anchor's value, replacing their own.

    Before the first anchor a row keeps its own value.  The window runs over a
    key's daily rows, which are bounded by its calendar.
    """
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = F.last(F.when(anchor, F.col(value)), ignorenulls=True).over(w)
    return df.withColumn(value, F.when(anchor, F.col(value)).otherwise(F.coalesce(carried, F.col(value))))


def asof_nearest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_order: str,
    payload: Sequence[str],
) -> DataFrame:
    """Each left row with the same key's right row nearest in time, with no distance limit.

    At equal distance the earlier right row wins; among right rows at the
    chosen earlier time the greatest ``right_order``, at a later time the
    smallest.  Left rows with no right row for their key get NULL payload.

    Work is partitioned by key and day: matches inside a left row's own day come
    from ordered windows over that day; matches on other days come from a
    per-day summary (first and last right row of each day) carried over the
    key's days, which is one row per key and day however dense the readings.
    """
    row = F.struct(F.col(right_time).alias("t"), F.col(right_order).alias("o"), *[F.col(p) for p in payload])
    # Of the rows at one time only two can match: the last one from behind, the first one from ahead.
    r = right.groupBy(*keys, right_time).agg(F.max_by(row, right_order).alias("_last"), F.min_by(row, right_order).alias("_first"))
    r = r.select(*keys, F.to_date(right_time).alias("_d"), F.col(right_time).alias("_t"), "_last", "_first", F.lit(False).alias("_is_left"))
    left_cols = list(left.columns)
    lt = left.withColumn("_d", F.to_date(left_time)).withColumn("_is_left", F.lit(True))

    # Same-day candidates: union of left and right rows ordered by time.
    ll = lt.select(*keys, "_d", F.col(left_time).alias("_t"), "_is_left", F.struct(*[F.col(c) for c in left_cols]).alias("_l"))
    both = ll.unionByName(r, allowMissingColumns=True)
    part = [*keys, "_d"]
    # Right rows at the left row's own time sort before it in both directions.
    wb = Window.partitionBy(*part).orderBy(F.col("_t").asc(), F.col("_is_left").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wf = Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_is_left").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = (
        both.withColumn("_back", F.last("_last", ignorenulls=True).over(wb))
        .withColumn("_fwd", F.last("_first", ignorenulls=True).over(wf))
        .filter(F.col("_is_left"))
    )

    # Cross-day candidates from a per-day summary of the right side.
    day_sum = r.groupBy(*keys, "_d").agg(
        F.max_by("_last", "_t").alias("_day_last"),
        F.min_by("_first", "_t").alias("_day_first"),
    )
    left_days = lt.select(*keys, "_d").distinct()
    days = left_days.join(day_sum, [*keys, "_d"], "full")
    w_prev = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(*keys).orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = days.select(
        *keys, "_d",
        F.last("_day_last", ignorenulls=True).over(w_prev).alias("_prev_last"),
        F.last("_day_first", ignorenulls=True).over(w_next).alias("_next_first"),
    )
    joined = cand.join(carry, [*keys, "_d"], "left")
    back = F.coalesce(F.col("_back"), F.col("_prev_last"))
    fwd = F.coalesce(F.col("_fwd"), F.col("_next_first"))
    t = F.col("_l").getField(left_time)
    dist_b = F.timestamp_diff("MICROSECOND", back.getField("t"), t)
    dist_f = F.timestamp_diff("MICROSECOND", t, fwd.getField("t"))
    pick = F.when(fwd.isNull(), back).when(back.isNull(), fwd).when(dist_b <= dist_f, back).otherwise(fwd)
    return joined.select(
        *[F.col("_l").getField(c).alias(c) for c in left_cols],
        pick.getField("t").alias(right_time + "_matched"),
        *[pick.getField(p).alias(p) for p in payload],
    )
