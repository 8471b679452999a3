"""Old export files are found by their date; the files are made up for the test."""

import datetime as dt
import os
import tempfile

from vitalis.plans.export_files import stale_exports

AS_OF = dt.date(2024, 5, 10)


def _file(path, *date):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write("not read")
    at = dt.datetime(*date, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (at, at))


def _stale(spark, root, as_of=AS_OF):
    return {(r.table_name, os.path.relpath(r.file.removeprefix("file:"), root), r.age_days) for r in stale_exports(spark, root, as_of).collect()}


def test_old_exports_are_listed_with_their_age(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _file(f"{root}/journal_answers.parquet", 2024, 5, 9, 23, 59)
    _file(f"{root}/glucose_export.parquet/old.parquet", 2024, 4, 10)
    _file(f"{root}/glucose_export.parquet/more/older.parquet", 2023, 5, 10, 12)
    _file(f"{root}/glucose_export.parquet/midnight.parquet", 2024, 5, 10)
    _file(f"{root}/glucose_export.parquet/new.parquet", 2024, 6, 1)
    expected = {
        ("journal_answers", "journal_answers.parquet", 1),
        ("glucose_export", "glucose_export.parquet/old.parquet", 30),
        ("glucose_export", "glucose_export.parquet/more/older.parquet", 366),
    }
    assert _stale(spark, root) == expected
    assert _stale(spark, root, dt.date(2023, 1, 1)) == set()


def test_folders_without_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/glucose_export.parquet")
    os.makedirs(f"{root}/journal_answers.parquet/empty")
    assert _stale(spark, root) == set()
