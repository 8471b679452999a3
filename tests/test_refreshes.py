"""Look-back refreshes take every landing once; the workouts are made up for the test."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from vitalis.plans.refreshes import activities_refresh_job, last_version, take_landings

SCHEMA = "id long, subject_id long, date date, landed_at timestamp"


def _landed(*days):
    """A workout in May for each (id, day, day it landed)."""
    return [(k, 1, dt.date(2024, 5, day), dt.datetime(2024, 5, landed)) for k, day, landed in days]


def test_second_run_changes_nothing(spark):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    first = _landed((1, 1, 2), (2, 10, 11), (3, 14, 15), (4, 20, 21))
    # The late workout ends before the last stored one, so the table's last date moves from the 20th to the 15th.
    both = first + _landed((5, 15, 25))

    def run(rows):
        docs = spark.createDataFrame(rows, SCHEMA)
        found = take_landings(docs, state, lambda d: d.select("id", "subject_id", "date"), ["id"])
        return sorted(r.id for r in found.collect())

    assert run(first) == [1, 2, 3, 4] == run(first)
    assert run(both) == [1, 2, 5]
    version = last_version(spark, state)
    assert run(both) == [1, 2, 5] and last_version(spark, state) == version
    assert run(both + _landed((6, 16, 26))) == [1, 6]


def test_unfinished_version_does_not_count(spark):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    docs = spark.createDataFrame(_landed((1, 1, 2)), SCHEMA)
    assert take_landings(docs.where("false"), state, lambda d: d.drop("landed_at"), ["id"]).count() == 0
    os.makedirs(f"{state}/version-000001/table")
    assert last_version(spark, state).endswith("version-000000")
    assert take_landings(docs, state, lambda d: d.drop("landed_at"), ["id"]).count() == 1


def test_landed_workouts(spark, data_dir):
    found = activities_refresh_job(spark, os.path.join(data_dir, "odd"))
    keys = ["subject_id", "date", "type", "duration"]
    assert found.count() == found.dropDuplicates(keys).count() > 0
    assert found.agg(F.max("date")).first()[0] > dt.date(2025, 1, 1)
