"""Reports: scorecards and their digest, target status, overview cards and weekly trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.bands import band, target_status
from ..functions.formatting import fixed, or_nan, signed_fixed
from ..rules import (
    CARD_FLAT_PCT,
    CARD_LAG_ROWS,
    CARD_MIN_ROWS,
    EARLIER_DAYS,
    HEADLINE_METRICS,
    LOWER_IS_BETTER,
    OVERVIEW_DAYS,
    RECENT_DAYS,
    SCORECARD,
    SCORECARD_NAMES,
    TARGETS,
    WEEK_ROWS,
)
from .common import SNAPSHOT_AS_OF
from .integrated import headline_metrics, integrated_daily_job

K = "subject_id"


def _stack(df: DataFrame, keep: list[str], rows: list[Column]) -> DataFrame:
    return df.select(*keep, F.explode(F.array(*rows)).alias("_s")).select(*keep, "_s.*")


def exact_mean(c: Column) -> Column:
    """Mean of doubles summed as decimals, so the result does not depend on summation order.

    Each value enters as its shortest decimal form; a difference of two equal
    means is exactly 0, and a band edge at 0 is decided by the data, not by
    the order rows met in the shuffle.
    """
    return F.avg(c.cast("decimal(30,8)")).cast("double")


def scorecard_wide(integrated: DataFrame, metrics: list[str]) -> DataFrame:
    """Per person: recent and earlier means of each metric around the person's last date.

    recent covers ``[last - 14, last]``; earlier ``[last - 44, last - 14)``;
    NULLs are skipped.  The integrated table has one row per person and day,
    so the per-person window is bounded by the calendar.
    """
    last = F.max("date").over(Window.partitionBy(K))
    dated = integrated.select(K, "date", *metrics, last.alias("_last"))
    recent = F.col("date") >= F.date_sub(F.col("_last"), RECENT_DAYS)
    earlier = (F.col("date") >= F.date_sub(F.col("_last"), EARLIER_DAYS)) & (F.col("date") < F.date_sub(F.col("_last"), RECENT_DAYS))
    aggs = []
    for m in metrics:
        aggs += [exact_mean(F.when(recent, F.col(m))).alias(f"{m}__recent"),
                 exact_mean(F.when(earlier, F.col(m))).alias(f"{m}__earlier")]
    return dated.groupBy(K).agg(*aggs)


def scorecard(integrated: DataFrame, block: str | None = None) -> DataFrame:
    """One row per person and scorecard metric: recent mean, change and colour bands."""
    rules = [r for r in SCORECARD if block is None or r[1] == block]
    wide = scorecard_wide(integrated, [r[0] for r in rules])
    rows = []
    for metric, _, vbands, vother, cbands, cother in rules:
        recent = F.col(f"{metric}__recent")
        change = recent - F.col(f"{metric}__earlier")
        rows.append(F.struct(
            F.lit(metric).alias("metric"), recent.alias("recent"), change.alias("change"),
            band(recent, vbands, vother).alias("value_status"), band(change, cbands, cother).alias("change_status"),
        ))
    return _stack(wide, [K], rows)


def scorecard_digest(integrated: DataFrame) -> DataFrame:
    """One text per person, a ``NAME: VALUE (TREND)`` line per scorecard metric in fixed order.

    Weight has one decimal and no sign; the others have none, with ``+`` on
    positive trends; NULL prints as ``nan``.
    """
    wide = scorecard_wide(integrated, [m for m, _ in SCORECARD_NAMES])
    lines = []
    for metric, name in SCORECARD_NAMES:
        value = F.col(f"{metric}__recent")
        trend = value - F.col(f"{metric}__earlier")
        if metric == "weight":
            v, t = fixed(value, 1), fixed(trend, 1)
        else:
            v, t = fixed(value, 0), signed_fixed(trend, 0)
        lines.append(F.concat(F.lit(f"{name}: "), or_nan(v, value), F.lit(" ("), or_nan(t, trend), F.lit(")\n")))
    return wide.select(K, F.concat(*lines).alias("digest"))


def target_statuses(dash: DataFrame) -> DataFrame:
    """Status of each headline metric per person and day against its success and warning limits."""
    rows = []
    for metric, higher, success, warning in TARGETS:
        value = F.col(metric)
        compared = value / 60.0 if metric == "predicted_marathon" else value
        rows.append(F.struct(
            F.lit(metric).alias("metric"), value.cast("double").alias("value"),
            target_status(compared, higher, success, warning).alias("status"),
        ))
    return _stack(dash, [K, "date"], rows)


def last_rows(dash: DataFrame, days: int = OVERVIEW_DAYS, n: int = OVERVIEW_DAYS) -> DataFrame:
    """Rows dated on or after each person's last date minus ``days``, then the latest ``n``,
    numbered ``_rn`` from the newest and ``_pos`` from the oldest."""
    last = F.max("date").over(Window.partitionBy(K))
    recent = dash.withColumn("_last", last).filter(F.col("date") >= F.date_sub(F.col("_last"), days))
    newest = Window.partitionBy(K).orderBy(F.col("date").desc())
    kept = recent.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
    count = F.count(F.lit(1)).over(Window.partitionBy(K))
    return kept.withColumn("_n", count).withColumn("_pos", F.col("_n") - F.col("_rn") + 1)


def metric_label(metric: str, value: Column) -> Column:
    """Display text of a headline value: ``N/A`` for NULL or 0, marathon as ``3h05``, body fat ``17.2%``."""
    if metric == "predicted_marathon":
        minutes = value / 60.0
        text = F.concat(F.floor(minutes / 60).cast("long").cast("string"), F.lit("h"),
                        F.lpad(F.floor(minutes % 60).cast("long").cast("string"), 2, "0"))
    elif metric == "body_fat":
        text = F.concat(fixed(value, 1), F.lit("%"))
    elif metric in ("CTL", "TSB"):
        text = fixed(value, 1)
    else:
        text = fixed(value, 0)
    return F.when(value.isNull() | (value == 0), F.lit("N/A")).otherwise(text)


def overview_cards(dash: DataFrame) -> DataFrame:
    """Per person and headline metric: last value against the value seven rows earlier."""
    rows = last_rows(dash)
    aggs = [F.max("_n").alias("_n")]
    for m in HEADLINE_METRICS:
        aggs.append(F.max_by(F.col(m), F.when(F.col("_rn") == 1, F.lit(1))).alias(f"{m}__v"))
        aggs.append(F.max_by(F.col(m), F.when(F.col("_rn") == CARD_LAG_ROWS + 1, F.lit(1))).alias(f"{m}__p"))
    per = rows.groupBy(K).agg(*aggs)
    enough = F.col("_n") >= CARD_MIN_ROWS
    out = []
    for m in HEADLINE_METRICS:
        v = F.col(f"{m}__v").cast("double")
        p = F.when(enough, F.col(f"{m}__p")).cast("double")
        ok = enough & v.isNotNull() & p.isNotNull() & (p != 0)
        pct = F.when(ok, (v - p) / F.abs(p) * 100.0).otherwise(F.lit(0.0))
        direction = F.when(pct > CARD_FLAT_PCT, "up").when(pct < -CARD_FLAT_PCT, "down").otherwise("flat")
        out.append(F.struct(
            F.lit(m).alias("metric"), v.alias("value"), p.alias("previous"), pct.alias("change_pct"),
            direction.alias("direction"), metric_label(m, v).alias("label"),
        ))
    return _stack(per, [K], out)


def overview_weekly_trends(dash: DataFrame) -> DataFrame:
    """Seven-row bucket means of the headline metrics over the latest rows, with change and improvement."""
    rows = last_rows(dash).withColumn("bucket", F.floor((F.col("_pos") - 1) / WEEK_ROWS).cast("int"))
    long = _stack(rows, [K, "date", "bucket"], [
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in HEADLINE_METRICS
    ])
    buckets = long.groupBy(K, "metric", "bucket").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), exact_mean(F.col("v")).alias("mean_value")
    )
    w = Window.partitionBy(K, "metric").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("mean_value", ignorenulls=True).over(w)
    change = F.col("mean_value") - prev
    lower = F.col("metric").isin(*LOWER_IS_BETTER)
    improved = F.when(change.isNull(), F.lit(None).cast("boolean")).when(lower, change < 0).otherwise(change > 0)
    return buckets.select(K, "metric", "bucket", "first_date", "last_date", "mean_value",
                          change.alias("change"), improved.alias("improved"))


def _decimals(value: Column, places: int) -> Column:
    """Text of a number with fixed decimals, rounded half to even on its first six."""
    return F.bround(value.cast("decimal(24,6)"), places).cast(f"decimal(24,{places})").cast("string")


def overview_labels(trends: DataFrame) -> DataFrame:
    """Value, signed change and unit of every weekly average as the overview page shows them."""
    metric, value, change = F.col("metric"), F.col("mean_value").cast("decimal(24,6)"), F.col("change").cast("decimal(24,6)")
    marathon, fat = metric == "predicted_marathon", metric == "body_fat"
    minutes = F.floor(value / 60)
    value_text = (
        F.when(value.isNull() | (value == 0), "N/A")
        .when(marathon, F.concat(F.floor(minutes / 60).cast("string"), F.lit("h"), F.lpad((minutes % 60).cast("string"), 2, "0")))
        .when(fat, F.concat(_decimals(value, 1), F.lit("%")))
        .when(metric == "CTL", _decimals(value, 1))
        .otherwise(_decimals(value, 0))
    )
    size = F.abs(change)
    amount = (
        F.when(marathon & (change == 0), "N/A")
        .when(marathon, F.concat(_decimals(size / 60, 0), F.lit("min")))
        .when(fat, F.concat(_decimals(size, 1), F.lit("%")))
        .otherwise(_decimals(size, 1))
    )
    sign = F.when((change > 0) | ((change == 0) & (marathon | fat)), "+").otherwise("-")
    shown = trends.withColumn("value_text", value_text)
    change_text = F.when(change.isNull() | (F.col("value_text") == "N/A"), "").otherwise(F.concat(sign, amount))
    units = F.when(metric == "wake_up_glucose", "mg/dL").when(fat, "%").otherwise("")
    return shown.select(K, "metric", "bucket", "value_text", change_text.alias("change_text"), units.alias("units"))


# Entry points over landed tables.

def scorecard_block_job(block: str):
    def job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
        metrics = [metric for metric, of, *_ in SCORECARD if of == block]
        return scorecard(integrated_daily_job(spark, root, as_of, metrics), block)
    job.__name__ = f"scorecard_{block}_job"
    job.__doc__ = f"Scorecard block '{block}' over the integrated table."
    return job


scorecard_training_job = scorecard_block_job("training")
scorecard_recovery_job = scorecard_block_job("recovery")
scorecard_nutrition_job = scorecard_block_job("nutrition")


def scorecard_digest_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return scorecard_digest(integrated_daily_job(spark, root, as_of, [metric for metric, _ in SCORECARD_NAMES]))


def target_status_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return target_statuses(headline_metrics(spark, root, as_of))


def overview_cards_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return overview_cards(headline_metrics(spark, root, as_of))


def overview_weekly_trends_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return overview_weekly_trends(headline_metrics(spark, root, as_of))


def overview_labels_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    return overview_labels(overview_weekly_trends_job(spark, root, as_of))
