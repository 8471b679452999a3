"""Small edge cases with hand-worked expected values.

All rows here are made up for the tests; every case runs with a second subject present.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalis.operators.recurrence import ewma
from vitalis.operators.regression import fit_groups, group_moments
from vitalis.operators.windows import asof_nearest, carry_forward, forward_max
from vitalis.plans.detail import glucose_trace
from vitalis.plans.glucose import build_glucose_daily
from vitalis.plans.reports import overview_cards, overview_weekly_trends, scorecard_wide
from vitalis.plans.training import categorize, stress_score, trail_flag
from vitalis.rules import HEADLINE_METRICS
from vitalis.schemas import FORM_ROWS, JOURNAL_ANSWERS, SLEEP_DOCS
from vitalis.sources.journal import cutover_union, device_journal_days, form_answers

D0 = dt.date(2024, 5, 1)


def d(n):
    return D0 + dt.timedelta(days=n)


def test_stress_score_and_categories(spark):
    rows = [(["running"], 100.0, 3600.0, 3.0, 0.0, 150.0), (["trail_running"], 100.0, 3600.0, 3.0, 0.0, 150.0),
            (["strength_training"], 40.0, 2700.0, 1.0, 1.5, 0.0), (["yoga"], 10.0, 1800.0, 1.0, 0.0, 0.0),
            (["running"], 100.0, 0.0, 3.0, 0.0, 150.0), (["strength_training", "running"], 0.0, 0.0, 0.0, 0.0, 0.0),
            (["treadmill_running"], 0.0, 0.0, 0.0, 0.0, 0.0), ([], 0.0, 0.0, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "types array<string>, training_load double, duration double, aerobic_te double, anaerobic_te double, avg_hr double")
    cat = categorize(F.col("types"))
    values = {c: F.col(c) for c in ("training_load", "duration", "aerobic_te", "anaerobic_te", "avg_hr")}
    values["is_trail"] = trail_flag(F.col("types"))
    got = df.select(cat.alias("c"), F.round(stress_score(cat, values), 1).alias("s")).collect()
    assert [r.s for r in got[:5]] == [38.4, 44.2, 33.4, 0.0, 0.0]
    assert [r.c for r in got[5:]] == ["running", "other", "other"]


def test_loads_fold(spark):
    df = spark.createDataFrame([(1, d(0), 100.0), (1, d(1), 0.0), (1, d(2), 50.0), (2, d(0), 10.0)], "subject_id long, date date, TSS double")
    out = {(r.subject_id, r.date): r for r in ewma(df, ["subject_id"], "TSS", {"CTL": 42, "ATL": 7}).collect()}
    assert [round(out[(1, d(i))].CTL, 1) for i in range(3)] == [100.0, 97.6, 96.5]
    assert [round(out[(1, d(i))].ATL, 1) for i in range(3)] == [100.0, 86.7, 81.8]
    assert [round(out[(1, d(i))].CTL - out[(1, d(i))].ATL, 1) for i in range(3)] == [0.0, 11.0, 14.7]


def test_vo2max_carry(spark):
    rows = [(1, d(i), dist, v) for i, (dist, v) in enumerate([(0.0, 48.0), (5.0, 50.0), (0.0, 51.0), (5.0, None), (5.0, 52.0)])]
    rows.append((2, d(0), 0.0, 40.0))
    df = spark.createDataFrame(rows, "subject_id long, date date, distance double, vo2max double")
    out = carry_forward(df, ["subject_id"], "vo2max", (F.col("distance") > 0) & F.col("vo2max").isNotNull())
    got = [r.vo2max for r in out.filter("subject_id = 1").orderBy("date").collect()]
    assert got == [48.0, 50.0, 50.0, 50.0, 52.0]


def test_glucose_trace_has_every_minute(spark):
    def at(hour, minute, second=0):
        return dt.datetime(2024, 5, 1, hour, minute, second)

    rows = [(1, 1, at(9, 5, 40), 130.0), (2, 1, at(9, 5, 10), 90.0), (3, 1, at(8, 0), 100.0), (4, 1, at(23, 59, 59), 130.0), (5, 2, at(8, 0), 80.0)]
    df = spark.createDataFrame(rows, "seq long, subject_id long, datetime timestamp, glucose double")
    traces = glucose_trace(df).withColumn("glucose_trace", F.transform("glucose_trace", lambda x: x.withField("minute", F.date_format(x["minute"], "HH:mm"))))
    got = {r.subject_id: r for r in traces.withColumn("peak_time", F.date_format("peak_time", "HH:mm:ss")).collect()}
    assert [tuple(x) for x in got[1].glucose_trace] == [("08:00", 100.0, 100.0, 1), ("09:05", 90.0, 130.0, 2), ("23:59", 130.0, 130.0, 1)]
    assert (got[1].n_readings, got[1].peak_glucose, got[1].peak_time) == (4, 130.0, "09:05:40")
    assert [tuple(x) for x in got[2].glucose_trace] == [("08:00", 80.0, 80.0, 1)]


def test_two_hour_peak_and_nearest_reading(spark):
    t = dt.datetime(2024, 5, 1)
    readings = spark.createDataFrame(
        [(1, 1, t.replace(hour=8), 100.0), (2, 1, t.replace(hour=10), 150.0), (3, 1, t.replace(hour=10, minute=1), 180.0),
         (4, 2, t.replace(hour=8), 90.0)],
        "seq long, subject_id long, datetime timestamp_ntz, glucose double")
    peaks = {r.seq: r.peak_2h for r in forward_max(readings, ["subject_id"], "datetime", "glucose", "peak_2h").collect()}
    assert [peaks[i] for i in (1, 2, 3)] == [150.0, 180.0, 180.0]
    near = spark.createDataFrame(
        [(5, 1, t.replace(hour=11, minute=55), 1.0), (6, 1, t.replace(hour=12, minute=5), 2.0), (7, 2, t, 3.0)],
        "seq long, subject_id long, datetime timestamp_ntz, glucose double")
    meals = spark.createDataFrame([(1, t.replace(hour=12))], "subject_id long, meal_time timestamp_ntz")
    got = asof_nearest(meals, near, ["subject_id"], "meal_time", "datetime", "seq", ["glucose"]).collect()
    assert [(r.datetime_matched, r.glucose) for r in got] == [(t.replace(hour=11, minute=55), 1.0)]


def _sleep(subject, end):
    return (f"s{subject}-{end}", subject, "2024-05-01T23:00:00.000Z", end, "Z", False, "SCORED", None,
            dt.datetime(2024, 5, 3, tzinfo=dt.timezone.utc))


def test_wake_up_glucose(spark):
    docs = spark.createDataFrame([_sleep(1, "2024-05-02T07:00:00.000Z"), _sleep(2, "2024-05-02T06:00:00.000Z")], SLEEP_DOCS)
    t = dt.datetime(2024, 5, 2)
    readings = spark.createDataFrame(
        [(1, 1, t.date(), t.replace(hour=6, minute=45), 80.0), (1, 2, t.date(), t.replace(hour=7), 90.0),
         (1, 3, t.date(), t.replace(hour=8), 110.0), (1, 4, (t + dt.timedelta(days=1)).date(), t + dt.timedelta(days=1, hours=9), 99.0),
         (2, 5, t.date(), t.replace(hour=9), 120.0)],
        "subject_id long, seq long, date date, datetime timestamp_ntz, glucose double")
    out = {r.subject_id: r for r in build_glucose_daily(readings, docs).collect()}
    assert set(out) == {1, 2}
    r = out[1]
    assert (r.wake_up_glucose, r.mean_glucose, r.max_glucose, round(r.std_glucose, 3)) == (90.0, 100.0, 110.0, 14.142)
    assert out[2].std_glucose is None


def test_journal_answers_concatenate_and_cutover(spark):
    answers = spark.createDataFrame(
        [(1, "2024-05-02 08:00:00", "Have any alcoholic drinks?", True, 1), (1, "2024-05-02 08:00:00", "Have any alcoholic drinks?", False, 2),
         (1, "2024-05-02 08:00:00", "Take magnesium?", True, 3), (1, "2024-05-04 13:00:00", "Spend time stretching?", None, 4),
         (2, "2024-05-02 12:00:00", "Spend time stretching?", True, 5)], JOURNAL_ANSWERS)
    days = {(r.subject_id, r.date): r for r in device_journal_days(answers).collect()}
    assert days[(1, dt.date(2024, 5, 1))].alcohol == "YesNo"
    assert (1, dt.date(2024, 5, 4)) not in days and (2, dt.date(2024, 5, 2)) in days
    header = ["Timestamp", "Day logging (if empty, yesterday)", "Stretch?"]
    rows = spark.createDataFrame(
        [(1, 0, header), (1, 1, ["5/2/2024 10:00:00", "", "Yes"]), (1, 2, ["5/2/2024 11:00:00", "junk"]),
         (1, 3, ["5/4/2024 10:00:00", "2024-05-03", "no"]), (2, 0, header), (2, 1, ["5/9/2024 10:00:00", "", "TRUE"])], FORM_ROWS)
    form = {(r.subject_id, r.date): r for r in form_answers(rows).collect()}
    assert form[(1, dt.date(2024, 5, 1))].stretch == "" and form[(1, dt.date(2024, 5, 1))].submitted.hour == 11
    device = spark.createDataFrame([(1, d(0)), (1, d(2))], "subject_id long, date date").withColumn("stretch", F.lit("Yes"))
    for c in ["avoid_processed_foods", "bed_full", "sick_or_ill", "injury", "alcohol", "read_bed", "screen_bed"]:
        device = device.withColumn(c, F.lit(None).cast("string"))
    formdays = spark.createDataFrame([(1, d(1)), (1, d(2)), (1, d(3)), (3, d(5))], "subject_id long, date date")
    formdays = formdays.withColumn("submitted", F.lit(None).cast("timestamp_ntz"))
    for c in ["avoid_processed_foods", "bed_full", "sick_or_ill", "alcohol", "read_bed", "stretch", "screen_bed"]:
        formdays = formdays.withColumn(c, F.lit("x"))
    union = sorted((r.subject_id, r.date, r.stretch) for r in cutover_union(device, formdays).collect())
    assert union == [(1, d(0), "Yes"), (1, d(2), "Yes"), (1, d(3), "x"), (3, d(5), "x")]


def test_scorecard_periods(spark):
    last = d(60)
    rows = [(1, last - dt.timedelta(days=k), float(v)) for k, v in [(0, 10), (14, 20), (15, 40), (44, 60), (45, 1000)]]
    rows.append((2, last, 5.0))
    df = spark.createDataFrame(rows, "subject_id long, date date, CTL double")
    r = {x.subject_id: x for x in scorecard_wide(df, ["CTL"]).collect()}[1]
    assert (r.CTL__recent, r.CTL__earlier) == (15.0, 50.0)


def _dash(spark, values_by_subject):
    rows = []
    for s, vals in values_by_subject.items():
        for i, v in enumerate(vals):
            rows.append((s, d(i)) + tuple(v.get(m) for m in HEADLINE_METRICS))
    schema = "subject_id long, date date, " + ", ".join(f"{m} double" for m in HEADLINE_METRICS)
    return spark.createDataFrame(rows, schema)


def test_cards_need_nine_rows(spark):
    eight = [{"recovery_score": 100.0}] * 8
    nine = [{"recovery_score": 90.0}, {"recovery_score": 100.0}] + [{"recovery_score": 95.0}] * 6 + [{"recovery_score": 103.0}]
    cards = {(r.subject_id, r.metric): r for r in overview_cards(_dash(spark, {1: eight, 2: nine})).collect()}
    assert cards[(1, "recovery_score")].direction == "flat" and cards[(1, "recovery_score")].previous is None
    assert cards[(2, "recovery_score")].direction == "up" and cards[(2, "recovery_score")].previous == 100.0
    marathon = [{"predicted_marathon": 11100.0}] * 3 + [{"predicted_marathon": 0.0}]
    labels = {(r.subject_id, r.metric): r.label for r in overview_cards(_dash(spark, {1: marathon[:3], 2: marathon})).collect()}
    assert labels[(1, "predicted_marathon")] == "3h05" and labels[(2, "predicted_marathon")] == "N/A"


def test_weekly_trend_improvement(spark):
    fat = [20.0] * 7 + [None] * 7 + [19.0] * 7 + [19.0] * 7
    trends = overview_weekly_trends(_dash(spark, {1: [{"body_fat": v} for v in fat], 2: [{"body_fat": 1.0}]}))
    got = [(r.bucket, r.change, r.improved) for r in trends.filter("subject_id = 1 AND metric = 'body_fat'").orderBy("bucket").collect()]
    assert got == [(0, None, None), (1, None, None), (2, -1.0, True), (3, 0.0, False)]


def test_linear_fit_with_constant_flag_and_tiny_group(spark):
    rows = [(1, float(x), 0.0, 2.0 + 3.0 * x) for x in range(5)] + [(2, 1.0, 0.0, 1.0)]
    df = spark.createDataFrame(rows, "g long, x double, flag double, y double")
    moments = group_moments(df, ["g"], ["x", "flag"], "y").filter(F.col("_n") >= 2)
    fits = fit_groups(moments, ["g"], ["x", "flag"]).collect()
    assert len(fits) == 1
    f = fits[0]
    assert f.intercept == pytest.approx(2.0) and list(f.coef) == pytest.approx([3.0, 0.0]) and f.r2 == pytest.approx(1.0)


def test_stale_export_changes_nothing(spark):
    from vitalis.plans.glucose import refresh_whole_day

    stored = spark.createDataFrame([(1, d(0), 100.0, None, 100.0, 1)], "subject_id long, date date, mean_glucose double, std_glucose double, max_glucose double, n_readings long")
    readings = spark.createDataFrame([(1, d(0), 90.0), (1, d(1), 80.0)], "subject_id long, date date, glucose double")
    stale = refresh_whole_day(stored, readings, export_date=d(0), as_of=d(2))
    assert [tuple(r) for r in stale.collect()] == [tuple(r) for r in stored.collect()]
    fresh = sorted((r.date, r.mean_glucose) for r in refresh_whole_day(stored, readings, export_date=d(2), as_of=d(2)).collect())
    assert fresh == [(d(0), 90.0), (d(1), 80.0)]
