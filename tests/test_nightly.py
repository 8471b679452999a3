"""Nightly refresh: many nights, with late documents and files that land during a run, equal one full rebuild."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from compare import compare

from vitalis.plans import nightly
from vitalis.plans.training import TrainingLoadError

AS_OF = dt.date(2025, 3, 1)
NIGHTS = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (6, 8, 10, 12)] + [dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)]
KEYLESS = {"_watermarks", "_summary"}


def land(source, target, until):
    """Landed tables as they stood at ``until``; recovery documents are made to land 40 days late for the test."""
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table not in nightly.WATERMARKED:
            if not os.path.exists(os.path.join(target, name)):
                shutil.copy(os.path.join(source, name), os.path.join(target, name))
            continue
        data = pq.read_table(os.path.join(source, name))
        if table == "recovery_docs":
            late = pc.add(data["landed_at"], pa.scalar(dt.timedelta(days=40)))
            data = data.set_column(data.schema.get_field_index("landed_at"), "landed_at", late.cast(data["landed_at"].type))
        pq.write_table(data.filter(pc.less(data["landed_at"], pa.scalar(until))), os.path.join(target, name))


@pytest.fixture(scope="module")
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_nights_equal_a_rebuild(spark, data_dir, work, monkeypatch):
    source = os.path.join(data_dir, "sf0.001")
    landed, state = os.path.join(work, "landed"), os.path.join(work, "state")
    readings_of = nightly.readings_of
    for night, until in enumerate(NIGHTS):
        land(source, landed, until)

        def more_files(*args, later=NIGHTS[min(night + 1, len(NIGHTS) - 1)] - dt.timedelta(days=20)):
            land(source, landed, later)  # lands while the run is under way
            return readings_of(*args)

        monkeypatch.setattr(nightly, "readings_of", more_files)
        out, previous = nightly.next_run(spark, state, AS_OF)
        assert (previous is None) == (night == 0)
        nightly.nightly_refresh(spark, landed, out, AS_OF, previous)
    monkeypatch.setattr(nightly, "readings_of", readings_of)

    land(source, landed, NIGHTS[-1])
    full = os.path.join(work, "full")
    nightly.nightly_refresh(spark, landed, full, AS_OF)
    for table in sorted(set(os.listdir(full)) - KEYLESS):
        got, ref = (spark.read.parquet(os.path.join(run, table)).toPandas() for run in (out, full))
        assert len(ref) or table == "training_findings", table
        assert not compare(got, ref, rel=1e-9), table


def test_stopped_run_resumes(spark, data_dir, work, monkeypatch):
    root, state = os.path.join(data_dir, "sf0.001"), os.path.join(work, "stopped")
    out, previous = nightly.next_run(spark, state, AS_OF)
    with monkeypatch.context() as patch:
        patch.setattr(nightly, "sleep_recovery_from_tables", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.nightly_refresh(spark, root, out, AS_OF, previous)
    stamp = os.path.getmtime(os.path.join(out, "activities", "_SUCCESS"))
    assert nightly.next_run(spark, state, AS_OF) == (out, None)
    assert nightly.nightly_refresh(spark, root, out, AS_OF).count() == 18
    assert os.path.getmtime(os.path.join(out, "activities", "_SUCCESS")) == stamp
    assert nightly.next_run(spark, state, AS_OF)[1] == out


def test_negative_load_fails_the_run(spark, data_dir, work, monkeypatch):
    root, state = os.path.join(data_dir, "sf0.001"), os.path.join(work, "negative")
    # Loads made up for the test.
    bad = spark.sql("select 1L subject_id, date'2024-05-01' date, -1D TSS, 2D CTL, 3D ATL, -1D TSB")
    monkeypatch.setattr(nightly, "training_load_from_records", lambda *_: bad)
    out, _ = nightly.next_run(spark, state, AS_OF)
    with pytest.raises(TrainingLoadError):
        nightly.nightly_refresh(spark, root, out, AS_OF)
    assert nightly.next_run(spark, state, AS_OF)[0] != out


def test_latest_diaries_are_found_once(spark, data_dir, monkeypatch):
    class Reached(Exception):
        pass

    def foods(days):
        assert "Exchange" not in days._jdf.queryExecution().executedPlan().toString()
        raise Reached

    monkeypatch.setattr(nightly, "food_entries", foods)
    with pytest.raises(Reached):
        nightly.nightly_refresh(spark, os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
