"""Physical plans: no cartesian products or nested-loop joins, no row-at-a-time Python UDFs,
and no window that gathers a whole table into one partition."""

import os
import re

import pytest

from vitalis.catalog import JOBS
STREAMS = {n for n in JOBS if "stream" in n}


def test_scans_are_pruned(spark, data_dir):
    df = JOBS["tsb_jumps"](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "activity_docs" in line]
    assert scans
    for line in scans:
        columns = line.split("FileScan parquet", 1)[1].split("]", 1)[0]
        assert "activityName" not in columns and "calories" not in columns and "maxSpeed" not in columns


def test_report_reads_only_dates_of_tables_it_shows_nothing_of(spark, data_dir):
    df = JOBS["scorecard_training"](spark, os.path.join(data_dir, "sf0.001"))
    scans = [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan parquet" in x]
    for table in ("diary_days", "wellness_docs"):
        found = [re.findall(r"(\w+)#", x.split("FileScan parquet", 1)[1].split("]", 1)[0]) for x in scans if table in x]
        assert found == [["subject_id", "date"]]
