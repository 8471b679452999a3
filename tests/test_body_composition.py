"""Weights in kilograms from scales of unknown unit; all weight series are made up for the test."""

import datetime as dt
import os
from itertools import accumulate

import pytest

from vitalis.plans.body import body_composition, body_composition_job

FIRST = dt.date(2024, 3, 1)
POUND = 0.45359237


def _series(start_kg, days, change=0.02):
    return list(accumulate([change] * (days - 1), initial=start_kg))


PEOPLE = {
    # person: (true kilograms, the unit of each day, whether the unit is beyond doubt)
    1: (_series(70.0, 40), ["kg"] * 40, True),
    2: (_series(88.0, 40), ["lb"] * 40, True),
    3: (_series(57.6, 40), ["lb"] * 40, False),  # 127 pounds, or a heavy person
    4: (_series(81.0, 40), ["kg"] * 15 + ["lb"] * 25, True),
    5: (_series(130.0, 30), ["lb"] * 29 + ["kg"], True),  # 130 kg, known by the last day only
    6: (_series(64.0, 30), ["kg", "lb"] * 15, True),  # two scales at home
    7: (_series(45.0, 1), ["kg"], True),
    8: (_series(60.0, 200, 0.15), ["kg"] * 200, True),  # gains 30 kg and never changes unit
}


def _body(spark, extra=()):
    rows = [
        (person, FIRST + dt.timedelta(days=2 * k), kg / (POUND if unit == "lb" else 1), 20.0 if k % 2 else None)
        for person, (weights, units, _) in PEOPLE.items()
        for k, (kg, unit) in enumerate(zip(weights, units, strict=True))
    ]
    return spark.createDataFrame([*rows, *extra], "subject_id long, date date, weight double, body_fat double").repartition(4)


def test_kilograms_for_everyone(spark):
    found = {(r.subject_id, r.date): r for r in body_composition(_body(spark), height_m=2.0).collect()}
    assert len(found) == sum(len(weights) for weights, *_ in PEOPLE.values())
    for person, (weights, units, sure) in PEOPLE.items():
        for k, (kg, unit) in enumerate(zip(weights, units, strict=True)):
            row = found[person, FIRST + dt.timedelta(days=2 * k)]
            assert (row.unit, row.unit_sure) == (unit, sure), (person, k)
            assert row.weight_kg == pytest.approx(kg) and row.bmi == pytest.approx(kg / 4)
            assert row.fat_kg == (pytest.approx(kg / 5) if k % 2 else None)


def test_slipped_decimals_and_missing_weights(spark):
    """A weight of 7.1 between weights of 71 fits no unit; the days around it keep theirs."""
    days = [(9, FIRST + dt.timedelta(days=k), w, 18.0) for k, w in enumerate([71.0, 71.2, 7.1, 71.1, None, 0.0, 710.0, 71.3])]
    found = {r.date.day: r for r in body_composition(_body(spark, days)).filter("subject_id = 9").collect()}
    assert {day: r.unit for day, r in found.items()} == {1: "kg", 2: "kg", 3: None, 4: "kg", 7: None, 8: "kg"}
    assert found[3].weight_kg is None and found[3].unit_sure is None and found[8].weight_kg == pytest.approx(71.3)


def test_landed_scales(spark, data_dir):
    for sample in ("sf0.01", "odd"):
        rows = body_composition_job(spark, os.path.join(data_dir, sample)).collect()
        assert rows and all(30 < r.weight_kg < 125 for r in rows) and {"kg", "lb"} == {r.unit for r in rows}
    assert body_composition(_body(spark).filter("false")).count() == 0
