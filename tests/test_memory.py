"""What a task sorts: partitions of a shuffle, whose size is bounded, never all that it reads from a file."""

import datetime as dt

from vitalis.operators.dedup import latest_by
from vitalis.plans.glucose import glucose_after_waking
from vitalis.plans.integrated import integrate
from vitalis.plans.sleep import sleep_recovery_from_tables
from vitalis.plans.wellness import TOTAL_COLUMNS, wellness_from_tables
from vitalis.schemas import LANDED
from vitalis.sources.body import body_daily
from vitalis.sources.diary import nutrition_daily
from vitalis.sources.journal import device_journal_days
from vitalis.sources.landed import Landed
from vitalis.sources.sleep import shape_recovery, shape_sleep
from vitalis.sources.wellness import shape_wellness, wellness_stats

DAY = dt.date(2025, 1, 2)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _before_shuffle(df):
    return _plan(df).split("Exchange", 1)[1]


def test_latest_rows_are_not_sorted_before_the_shuffle(spark):
    rows = latest_by(spark.createDataFrame([(1, "a", 1), (1, "b", 2), (None, "c", 1)], "id long, text string, landed long"), ["id"], ["landed"])
    assert "Sort" not in _before_shuffle(rows)
    assert sorted(rows.collect(), key=str) == [(1, "b", 2), (None, "c", 1)]


def test_readings_are_not_sorted(spark):
    """The first reading is the earliest by parts of a second, then by the smallest number; one without a number comes first."""
    at = dt.datetime(2025, 1, 2, 7, 30)
    later = at + dt.timedelta(microseconds=1)
    rows = [(1, DAY, later, -5, 80.0), (1, DAY, at, 2**63 - 1, 90.0), (1, DAY, at, 7, 100.0), (1, DAY, at - dt.timedelta(hours=1), 1, 50.0)]
    rows += [(2, DAY, at, -(2**63), 80.0), (2, DAY, at, None, 70.0)]
    readings = spark.createDataFrame(rows, "subject_id long, date date, datetime timestamp_ntz, seq long, glucose double")
    wakes = spark.createDataFrame([(1, DAY, at), (2, DAY, at)], "subject_id long, date date, wake timestamp_ntz")
    daily = glucose_after_waking(readings, wakes)
    assert "Sort" not in _plan(daily)
    assert {r.subject_id: (r.wake_up_glucose, r.mean_glucose) for r in daily.collect()} == {1: (100.0, 90.0), 2: (70.0, 75.0)}


def test_daily_tables_are_not_sorted_before_they_meet(spark):
    """A value that two tables have comes from the first one that knows it."""
    sleep = spark.createDataFrame([(1, DAY, "23:10", None), (2, DAY, "22:00", 1.0)], "subject_id long, date date, sleep_time string, weight double")
    body = spark.createDataFrame([(1, DAY, 80.0), (2, DAY, 70.0), (3, DAY, 60.0)], "subject_id long, date date, weight double")
    days = integrate({"sleep": sleep, "body": body})
    assert "Sort" not in _before_shuffle(days)
    assert sorted(map(tuple, days.collect())) == [(1, DAY, "23:10", 80.0), (2, DAY, "22:00", 1.0), (3, DAY, None, 60.0)]


def test_documents_are_flattened_before_the_shuffle(spark):
    """The latest version is found among rows of numbers; nested meals and predictions stay where they are read."""
    def meals(calories):
        food = {"name": "soup", "nutrition_information": {"calories": calories}}
        return [{"name": "Breakfast", "entries": [food, food]}]

    landed = [dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)]
    diary = [{"subject_id": 1, "date": DAY, "goals": {"calories": 50.0}, "meals": meals(c), "exercises": [], "landed_at": at} for c, at in zip([40.0, 30.0], landed[::-1])]
    daily = nutrition_daily(spark.createDataFrame(diary, LANDED["diary_days"]), DAY, DAY + dt.timedelta(days=1))
    pulls = [{"subject_id": 1, "date": DAY, "race_predictions": [{"time5K": t}], "max_metrics": [], "landed_at": at} for t, at in zip([1500.0, 1400.0], landed)]
    stats = wellness_stats(spark.createDataFrame(pulls, LANDED["wellness_docs"]))
    for rows, nested in ((daily, "meals"), (stats, "race_predictions")):
        assert nested not in _plan(rows).split("Exchange", 1)[0]
    assert [(r.calories_consumed, r.calories_net) for r in daily.collect()] == [(80.0, 30.0)]
    assert [r.predicted_5k for r in stats.collect()] == [1400.0]


def test_body_series_are_not_sorted_before_the_shuffle(spark):
    """The latest pull wins, also with text that is no number; a day with fat alone gives no row."""
    def points(*values):
        return [{"dateTime": f"2025-01-0{day}", "value": value} for day, value in values]

    pulls = [
        {"pull_id": 1, "subject_id": 1, "fetched_at": dt.datetime(2025, 1, 9), "body_weight": points((2, "80"), (3, "81")), "body_fat": points((2, "20"), (4, "21"))},
        {"pull_id": 2, "subject_id": 1, "fetched_at": dt.datetime(2025, 1, 9), "body_weight": points((3, "82"), (3, "--")), "body_fat": points((3, "22"))},
    ]
    days = body_daily(spark.createDataFrame(pulls, LANDED["body_pulls"]))
    assert "Sort" not in _before_shuffle(days)
    assert sorted(map(tuple, days.collect())) == [(1, DAY, 80.0, 20.0), (1, dt.date(2025, 1, 3), None, 22.0)]


def test_larger_tables_are_shared_by_more_tasks(spark, tmp_path):
    land = Landed(spark, str(tmp_path))
    spark.range(10_000).write.parquet(land.path("sleep_docs"))
    few, many = land.tasks(["sleep_docs"]), land.tasks(["sleep_docs"], task_bytes=100)
    assert few == 1 and many > 64
    rows = spark.createDataFrame([(1, DAY, 80.0), (1, DAY, 80.0)], "subject_id long, date date, weight double")
    assert f", {many})" in _plan(integrate({"body": rows}, tasks=many))
    assert integrate({"body": rows}, tasks=many).count() == 1


def test_answers_are_gathered_after_the_shuffle(spark):
    """Answers to one question follow each other by number, whatever the order of the rows."""
    rows = [(1, "2025-01-02 08:00:00", "Take magnesium?", True, 3), (1, "2025-01-02 08:00:00", "Have any alcoholic drinks?", True, 2)]
    rows += [(1, "2025-01-02 08:00:00", "Have any alcoholic drinks?", False, 1)]
    days = device_journal_days(spark.createDataFrame(rows, LANDED["journal_answers"]))
    assert "Aggregate" not in _before_shuffle(days)
    assert [r.alcohol for r in days.collect()] == ["NoYes"]


def test_daily_tables_are_never_sent_whole_to_every_task(spark, tmp_path):
    """Their files are small beside their rows, so Spark would take either side of these joins for a small table."""
    land = Landed(spark, str(tmp_path))
    for name in ("sleep_docs", "recovery_docs", "wellness_docs"):
        spark.createDataFrame([], LANDED[name]).write.parquet(land.path(name))
    totals = spark.range(1).selectExpr("id AS subject_id", "date'2025-01-02' AS date", *[f"1D AS {c}" for c in TOTAL_COLUMNS])
    assert "Broadcast" not in _plan(wellness_from_tables(shape_wellness(land.wellness_docs), totals))
    assert "Broadcast" not in _plan(sleep_recovery_from_tables(shape_sleep(land.sleep_docs), shape_recovery(land.recovery_docs)))
