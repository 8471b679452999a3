"""Nightly refresh: bring every source table up to date from newly landed files, then rebuild the
daily, integrated and reporting tables.

A run first notes, per landed table, the latest landing time (``_watermarks``), and reads nothing
landed later; files that arrive during the run wait for the next one.  With a ``previous`` run it
reads only what landed since that run's watermark and merges it into the stored source tables by
document: workout, sleep, recovery's sleep, and person and date for wellness pulls and diaries.
Daily tables are then derived from the merged tables, so the result equals a full rebuild whatever
the landing order (a recovery score may land nights after its sleep).  Glucose exports, journal
answers, form rows and scale pulls carry no landing time and are read in full.

Each step writes its table under the run's folder and is skipped when a finished copy (a
``_SUCCESS`` marker) is there, so a run stopped part-way resumes where it stopped; later steps read
the written tables back, which also cuts their lineage.  The summary (``_summary``) comes last and
marks the run as finished.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.refresh import upsert
from ..rules import DATA_START
from ..session import file_system, is_finished, materialize, shared_dir
from ..sources.activity import activity_records
from ..sources.body import body_daily
from ..sources.diary import food_entries, latest_diary, shape_nutrition
from ..sources.landed import Landed
from ..sources.sleep import recovery_scores, sleep_sessions
from ..sources.wellness import wellness_stats
from .common import SNAPSHOT_AS_OF
from .glucose import first_wakes, glucose_after_waking, readings_of, rejected_lines
from .integrated import dashboard, integrate
from .journal import build_journal
from .sleep import sleep_recovery_from_tables
from .training import TrainingLoadError, audit_training_load, has_errors, training_load_from_records
from .training_refresh import changed_workout_dates, refresh_training_load
from .wellness import totals_from_records, wellness_from_tables

# Landed tables with a landing time, whose watermark bounds the reads.
WATERMARKED = ["activity_docs", "sleep_docs", "recovery_docs", "wellness_docs", "diary_days"]
DAILY = ("training", "sleep", "nutrition", "glucose", "wellness", "journal", "body")


def _step(spark: SparkSession, out: str, name: str, build, sort_by=("subject_id", "date")) -> DataFrame:
    path = os.path.join(out, name)
    if not is_finished(spark, path):
        df = build()
        cols = [c for c in sort_by if c in df.columns]
        (df.sortWithinPartitions(*cols) if cols else df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _watermarks(land: Landed) -> DataFrame:
    """Latest landing time of each watermarked table, in microseconds; null for an empty table."""
    parts = [land.table(t).agg(F.unix_micros(F.max("landed_at")).alias("landed_through"))
             .select(F.lit(t).alias("table_name"), "landed_through") for t in WATERMARKED]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _marks(watermarks: DataFrame) -> dict[str, int | None]:
    return {r.table_name: r.landed_through for r in watermarks.collect()}  # one row per landed table


def _landed_between(docs: DataFrame, after: int | None, through: int | None) -> DataFrame:
    """Rows landed from ``after`` through ``through``, both included.

    Rows of the very instant of the last watermark are read again, since more of
    them may have landed after it was taken; merging them twice changes nothing.
    """
    if through is None:
        return docs.filter(F.lit(False))
    new = docs.filter(F.col("landed_at") <= F.timestamp_micros(F.lit(through)))
    return new if after is None else new.filter(F.col("landed_at") >= F.timestamp_micros(F.lit(after)))


def nightly_refresh(
    spark: SparkSession,
    root: str,
    out: str,
    as_of: dt.date = SNAPSHOT_AS_OF,
    previous: str | None = None,
) -> DataFrame:
    """Build or refresh every table under ``out``; return one row per table with its path and row count.

    Raises ``TrainingLoadError`` when the training load has negative values; the
    findings are then kept in ``out/_failed``.
    """
    land = Landed(spark, root)
    t: dict[str, DataFrame] = {}

    def step(name, build):
        t[name] = _step(spark, out, name, build)

    through = _marks(_step(spark, out, "_watermarks", lambda: _watermarks(land), sort_by=()))
    after = _marks(spark.read.parquet(os.path.join(previous, "_watermarks"))) if previous else {}
    docs = {name: _landed_between(land.table(name), after.get(name), through[name]) for name in WATERMARKED}

    def merged(name, incoming, keys):
        step(name, lambda: upsert(spark.read.parquet(os.path.join(previous, name)), incoming, keys) if previous else incoming)

    # Source tables, one row per document.
    merged("activities", activity_records(docs["activity_docs"]), ["activityId"])
    merged("sleep_sessions", sleep_sessions(docs["sleep_docs"]), ["id"])
    merged("recovery_scores", recovery_scores(docs["recovery_docs"]), ["sleep_id"])
    merged("wellness_stats", wellness_stats(docs["wellness_docs"]), ["subject_id", "date"])
    diary = latest_diary(docs["diary_days"])
    if not all(is_finished(spark, os.path.join(out, name)) for name in ("diary_totals", "food_entries")):
        diary = materialize(diary, "latest_diary")  # both need the long meals, which are shuffled once
    merged("diary_totals", shape_nutrition(diary), ["subject_id", "date"])

    def foods():
        if not previous:
            return food_entries(diary)
        stored = spark.read.parquet(os.path.join(previous, "food_entries"))
        relanded = docs["diary_days"].select("subject_id", "date").distinct()
        return stored.join(relanded, ["subject_id", "date"], "left_anti").unionByName(food_entries(diary))

    step("food_entries", foods)
    step("glucose_readings", lambda: readings_of(spark, root))
    step("glucose_rejected_lines", lambda: rejected_lines(land.glucose_export))

    # Daily tables, from the source tables.
    def training_load():
        if not previous:
            return training_load_from_records(t["activities"], as_of)
        load, stored = (spark.read.parquet(os.path.join(previous, name)) for name in ("training", "activities"))
        changes = changed_workout_dates(stored, activity_records(docs["activity_docs"]))
        return refresh_training_load(load, t["activities"], changes, as_of).drop("recomputed")

    step("training", training_load)
    step("training_findings", lambda: audit_training_load(t["training"]))
    if has_errors(t["training_findings"]):
        _step(spark, out, "_failed", lambda: t["training_findings"])
        raise TrainingLoadError(f"training load has negative TSS, CTL or ATL; see {out}/_failed")
    step("sleep", lambda: sleep_recovery_from_tables(t["sleep_sessions"], t["recovery_scores"]))
    step("nutrition", lambda: t["diary_totals"].filter((F.col("date") >= F.lit(DATA_START)) & (F.col("date") < F.lit(as_of))))
    step("glucose", lambda: glucose_after_waking(t["glucose_readings"], first_wakes(t["sleep_sessions"])))
    step("journal", lambda: build_journal(land.journal_answers, land.form_rows))
    step("body", lambda: body_daily(land.body_pulls))
    step("wellness", lambda: wellness_from_tables(t["wellness_stats"], totals_from_records(t["activities"])))
    step("integrated_daily", lambda: integrate({k: t[k] for k in DAILY}))
    step("dashboard_daily", lambda: dashboard(t["integrated_daily"]))

    def summary():
        rows = None
        for name, df in t.items():
            row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit(os.path.join(out, name)).alias("path"), "n_rows"
            )
            rows = row if rows is None else rows.unionByName(row)
        return rows

    return _step(spark, out, "_summary", summary, sort_by=())


def next_run(spark: SparkSession, state: str, as_of: dt.date) -> tuple[str, str | None]:
    """(Folder of the run to do, folder of the last finished run) among the runs in ``state``.

    An unfinished last run for the same date is taken up again; one that failed
    its audit is left as it is and a new run starts from the last finished one.
    """
    fs, handle = file_system(spark, state)
    runs = sorted(x.getPath().getName() for x in fs.listStatus(handle)) if fs.exists(handle) else []
    paths = [os.path.join(state, name) for name in runs]
    finished = [p for p in paths if is_finished(spark, os.path.join(p, "_summary"))]
    previous = finished[-1] if finished else None
    if paths and paths[-1] != previous and runs[-1].endswith(as_of.isoformat()) and not is_finished(spark, os.path.join(paths[-1], "_failed")):
        return paths[-1], previous
    return os.path.join(state, f"run-{len(runs):06d}-{as_of.isoformat()}"), previous


def nightly_refresh_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """The next nightly run over ``root``: continues from the last finished run kept in the shared folder.

    Runs of one root must not overlap.  Old runs are kept; remove them once
    nobody reads them, all but the last finished one.
    """
    key = hashlib.sha1((root if "://" in root else os.path.abspath(root)).encode()).hexdigest()[:16]
    out, previous = next_run(spark, os.path.join(shared_dir(spark), "vitalis", "nightly", key), as_of)
    return nightly_refresh(spark, root, out, as_of, previous)
