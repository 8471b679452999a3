"""Driver analysis and food ranking against plain Python; all days are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from vitalis.catalog import JOBS
from vitalis.plans.drivers import driver_analysis, food_glucose_ranking

FIRST = dt.date(2024, 3, 10)  # the first six days lie before the data's start
PAIRS = [
    ("sleep", "bed_full", "sleep_score_performance"), ("sleep", "read_bed", "sleep_score_performance"),
    ("sleep", "screen_bed", "sleep_score_performance"), ("recovery", "alcohol", "recovery_score"), ("recovery", "stretch", "recovery_score"),
    ("glucose", "sugar", "wake_up_glucose"), ("glucose", "carbs", "wake_up_glucose"), ("body_composition", "calories_net", "body_fat"),
    ("body_composition", "fat", "body_fat"), ("body_composition", "avoid_processed_foods", "body_fat"),
    ("training", "strength_minutes", "training_load"), ("training", "duration", "training_load"), ("training", "protein", "training_load"),
]
TABLES = {
    "sleep": ["sleep_score_performance", "recovery_score"],
    "journal": ["bed_full", "read_bed", "screen_bed", "alcohol", "stretch", "avoid_processed_foods"],
    "glucose": ["wake_up_glucose"], "nutrition": ["sugar", "carbs", "calories_net", "fat", "protein"],
    "body": ["body_fat"], "wellness": ["training_load", "strength_minutes", "duration"],
}
ANSWERS = {"Yes": 1, "yes, 2": 1, "TRUE": 1, "no": 0, "None": 0, "False": 0, " yes": None, "maybe": None, "": None, None: None, "truest": None}


def test_every_pair_equals_numpy(spark):
    pick = random.Random(2)
    known, tables = {}, {}
    for table, columns in TABLES.items():
        rows = []
        for person in range(5):
            for day in range(40):
                if pick.random() < 0.3:
                    continue
                date = FIRST + dt.timedelta(days=day)
                row = []
                for column in columns:
                    value = pick.choice(list(ANSWERS)) if table == "journal" else pick.choice([None, 0.1, pick.gauss(50, 9)])
                    if person == 3 and table != "journal":
                        value = 0.1  # constant for this person
                    row.append(value)
                    known[person, column, date] = ANSWERS[value] if table == "journal" else value
                rows.append((person, date, *row))
        kind = "string" if table == "journal" else "double"
        tables[table] = spark.createDataFrame(rows, f"subject_id long, date date, {', '.join(f'{c} {kind}' for c in columns)}").repartition(3)
    found = {(r.subject_id, r.pillar, r.driver, r.metric): r for r in driver_analysis(tables).collect()}
    checked = 0
    for person in range(5):
        for pillar, driver, metric in PAIRS:
            dates = [FIRST + dt.timedelta(days=day) for day in range(6, 40)]
            pairs = [(known.get((person, driver, d)), known.get((person, metric, d))) for d in dates]
            x, y = np.array([p for p in pairs if None not in p], float).reshape(-1, 2).T
            row = found.pop((person, pillar, driver, metric), None)
            assert (row.n if row else 0) == len(x)
            if not row:
                continue
            checked += 1
            moves = len(set(x)) > 1
            assert row.effect == (pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-9) if moves else None)
            assert row.correlation == (pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if moves and len(set(y)) > 1 else None)
    assert not found and checked > 50


def test_habit_effect_is_the_difference_of_means(spark):
    days = [(1, dt.date(2024, 5, k), 60.0 + 10 * (k % 2) + k // 4, "Yes" if k % 2 else "No") for k in range(1, 9)]
    both = spark.createDataFrame(days, "subject_id long, date date, recovery_score double, alcohol string")
    empty = {t: spark.createDataFrame([], f"subject_id long, date date, {', '.join(f'{c} string' for c in cs)}") for t, cs in TABLES.items()}
    journal = both.selectExpr("subject_id", "date", "alcohol", *[f"null {c}" for c in TABLES["journal"] if c != "alcohol"])
    sleep = both.selectExpr("subject_id", "date", "recovery_score", "null sleep_score_performance")
    (row,) = driver_analysis(empty | {"journal": journal, "sleep": sleep}).collect()
    yes, no = ([d[2] for d in days if d[3] == answer] for answer in ("Yes", "No"))
    assert (row.driver, row.n) == ("alcohol", 8) and row.effect == pytest.approx(sum(yes) / 4 - sum(no) / 4)


def _ranked(days, peaks):
    """Days with and without each food, compared one by one."""
    out = {}
    by_person = defaultdict(dict)
    for (person, date), foods in days.items():
        if (person, date) in peaks and foods:
            by_person[person][date] = {f for f in foods if f}
    for person, own in by_person.items():
        rows = []
        for food in set().union(*own.values()):
            having, other = ([peaks[person, d] for d in own if (food in own[d]) == side] for side in (True, False))
            rise = np.mean(having) - np.mean(other) if other else None
            rows.append((food, len(having), np.mean(having), np.mean(other) if other else None, rise))
        rows.sort(key=lambda r: (r[4] is None, -round(r[4] or 0, 6), r[0]))
        out |= {(person, r[0]): (*r[1:], k) for k, r in enumerate(rows, 1)}
    return out


def test_foods_equal_brute_force(spark):
    pick = random.Random(6)
    names = {"Acme - Greek YOGURT, 150 g": "greek yogurt", " greek yogurt ": "greek yogurt", "Bread": "bread", "Jalapeño!": "jalapeño", "123": "", None: None,
             "Rice, cooked": "rice", "Zebra tea": "zebra tea", "Apple": "apple"}
    rows, days, peaks = [], {}, {}
    for person in range(4):
        for day in range(30):
            date = FIRST + dt.timedelta(days=day)
            foods = pick.choices(list(names), k=pick.randint(0, 5)) + ["Bread"] * (person == 1)  # eaten every day
            cut = pick.randint(0, len(foods))
            rows.append((person, date, [{"entries": [{"name": f} for f in part]} for part in (foods[:cut], foods[cut:])] if day else None))
            days[person, date] = [names[f] or "" for f in foods] if day else []
            if pick.random() < 0.8:
                peaks[person, date] = float(pick.randint(12, 16) * 10)  # few values, so that foods tie
    diary = spark.createDataFrame(rows, "subject_id long, date date, meals array<struct<entries: array<struct<name: string>>>>")
    glucose = spark.createDataFrame([(*k, v) for k, v in peaks.items()], "subject_id long, date date, max_glucose double")
    found = {(r.subject_id, r.food): tuple(r)[2:] for r in food_glucose_ranking(diary.repartition(3), glucose).collect()}
    expected = _ranked(days, peaks)
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == tuple(None if x is None else pytest.approx(x) for x in row), key


@pytest.mark.parametrize("name", ["driver_analysis", "food_glucose_ranking"])
def test_landed_tables(spark, data_dir, name):
    df = JOBS[name](spark, os.path.join(data_dir, "odd"))
    key = ["subject_id", "food"] if "food" in df.columns else ["subject_id", "pillar", "driver"]
    assert df.count() == df.dropDuplicates(key).count() > 0
