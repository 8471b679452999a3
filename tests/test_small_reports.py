"""Hand-worked rows of the short report tables; all values are made up for the tests."""

import os

import pytest

from vitalis.catalog import JOBS
from vitalis.plans.glucose import time_in_range
from vitalis.plans.models import estimate_accuracy, term_ranks
from vitalis.plans.reports import overview_labels


def test_time_in_range_edges(spark):
    values = [69.999, 70.0, 100.0, 100.0, 140.0, 140.001, 200.0, 40.0]
    rows = [(1, "2024-05-01", v) for v in values] + [(1, "2024-05-02", 141.0)]
    readings = spark.createDataFrame(rows, "subject_id long, date string, glucose double")
    found = {r.date: tuple(r)[2:] for r in time_in_range(readings).collect()}
    assert found == {"2024-05-01": (25.0, 50.0, 25.0, 8), "2024-05-02": (0.0, 0.0, 100.0, 1)}


LABELS = [
    # metric, mean, change, value text, change text, unit
    ("predicted_marathon", 11100.0, -240.0, "3h05", "-4min", ""),
    ("predicted_marathon", 14399.9, 30.0, "3h59", "+0min", ""),
    ("predicted_marathon", 10800.0, 90.0, "3h00", "+2min", ""),
    ("predicted_marathon", 10800.0, 0.0, "3h00", "+N/A", ""),
    ("body_fat", 17.25, -0.35, "17.2%", "-0.4%", "%"),
    ("body_fat", 17.15, 0.0, "17.2%", "+0.0%", "%"),
    ("wake_up_glucose", 92.5, 1.25, "92", "+1.2", "mg/dL"),
    ("wake_up_glucose", 93.5, 0.0, "94", "-0.0", "mg/dL"),
    ("CTL", 54.449999999999996, None, "54.4", "", ""),
    ("recovery_score", 0.0, -3.0, "N/A", "", ""),
    ("sleep_score_performance", None, None, "N/A", "", ""),
]


def test_overview_texts(spark):
    rows = [(1, metric, k, mean, change) for k, (metric, mean, change, *_) in enumerate(LABELS)]
    trends = spark.createDataFrame(rows, "subject_id long, metric string, bucket int, mean_value double, change double")
    found = {r.bucket: (r.value_text, r.change_text, r.units) for r in overview_labels(trends).collect()}
    assert found == {k: tuple(texts) for k, (_, _, _, *texts) in enumerate(LABELS)}


def test_strongest_terms_first(spark):
    meal = [(1, "intercept", 90.0), (1, "sugar", 0.5), (1, "fat", -2.0), (1, "fiber", 0.5000000001), (1, "protein", 0.0)]
    run = [(1, "distance", -3.0), (1, "calories", 0.1), (2, "averageHR", 1.0)]
    found = term_ranks(
        spark.createDataFrame(meal, "subject_id long, term string, coefficient double"),
        spark.createDataFrame(run, "subject_id long, feature string, estimate double"),
    ).orderBy("subject_id", "model", "rank").collect()
    assert [(r.subject_id, r.model, r.term, r.rank) for r in found] == [
        (1, "meal", "fat", 1), (1, "meal", "fiber", 2), (1, "meal", "sugar", 3), (1, "meal", "protein", 4),
        (1, "run", "calories", 1), (1, "run", "distance", 2), (2, "run", "averageHR", 1),
    ]
    assert found[0].coefficient == -2.0


def test_estimate_errors(spark):
    load = spark.createDataFrame([(1, d, tss) for d, tss in enumerate([50.0, 60.0, 0.0, 10.0])], "subject_id long, date int, TSS double")
    labels = spark.createDataFrame([(1, 0, 47.0), (1, 1, 64.0), (1, 2, 0.0), (1, 3, None), (1, 9, 5.0)], "subject_id long, date int, tp_tss double")
    kinds = spark.createDataFrame([(1, 0, "running"), (1, 1, "running"), (1, 3, "other")], "subject_id long, date int, category string")
    found = {r.category: tuple(r)[2:] for r in estimate_accuracy(load, kinds, labels).collect()}
    assert found == {"running": (2, -0.5, 3.5, pytest.approx(12.5**0.5)), "rest": (1, 0.0, 0.0, 0.0)}


@pytest.mark.parametrize("name", ["glucose_time_in_range", "overview_labels", "model_term_ranks", "tss_estimate_accuracy"])
def test_landed_tables(spark, data_dir, name):
    assert JOBS[name](spark, os.path.join(data_dir, "odd")).count() > 0
