"""Missing dates of daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def missing_dates(dates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dates strictly between each key's first and last date that have no row.

    ``gap_index`` numbers a key's missing dates from 1 in date order.
    """
    present = dates.select(*keys, "date").filter(F.col("date").isNotNull()).distinct()
    by_date = Window.partitionBy(*keys).orderBy("date")
    gaps = present.withColumn("_n", F.datediff(F.lead("date").over(by_date), "date") - 1)
    gaps = gaps.withColumn("_before", F.coalesce(F.sum("_n").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # Only dates before a gap are expanded, and only by the dates that are missing.
    missing = F.posexplode(F.sequence(F.date_add("date", 1), F.date_add("date", F.col("_n").cast("int")))).alias("_k", "date")
    return gaps.filter(F.col("_n") > 0).select(*keys, "_before", missing).select(
        *keys, "date", (F.col("_before") + F.col("_k") + 1).cast("int").alias("gap_index")
    )
