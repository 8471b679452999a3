"""Tables come back from CSV as they were, whatever their texts hold; the texts are made up to be hard to store."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from compare import compare
from pyspark.sql import functions as F

from vitalis.plans import exports
from vitalis.sources import csv_files

HARD = [
    None, "", " ", "  outer spaces ", "\t", "a,b;c", '"', '""', 'say "hi"', "\\", '\\"', '"\\', "ends in \\", "\n", "\r", "\r\n",
    "two\nlines", "two\r\nlines\r", '",\n"', "NA", "null", "NaN", "\\N", "#comment", "'", "=1+1", "\x00", "\x00a", "\x0b\x0c", "\x85",
    "\u2028", "\ufeffa", "\u00e9", "e\u0301", "\U0001f34e", "x" * 200_000,
]
SCHEMA = "`a text` string, k int, n long, x double, yes boolean, day date, at timestamp_ntz, text string"


@pytest.fixture
def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")


def _rows():
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    numbers = [0.1, -0.0, 1e300, 5e-324, float("inf"), 1 / 3, None]
    return [(t, k, k << 40, numbers[k % 7], k % 2 == 0, at.date(), at, HARD[-k]) for k, t in enumerate(HARD)] + [(None,) * 8]


def test_every_value_comes_back(spark, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    table = spark.createDataFrame(_rows(), SCHEMA).coalesce(1)
    csv_files.write_csv(table, folder)
    assert len(glob.glob(f"{folder}/*.csv")) == 4  # files stay small enough for one task each
    expected = [tuple(None if x == "" else x for x in row) for row in _rows()]
    found = csv_files.read_csv(spark, folder, table.schema)
    assert found.schema == table.schema and sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_order_empty_table_and_wrong_types(spark, folder):
    table = spark.range(200).select("id", F.expr("date_sub(date'2024-05-01', int(id))").alias("date")).repartition(5)
    csv_files.write_csv(table, folder, ["date"])
    lines = [line for path in sorted(glob.glob(f"{folder}/*.csv")) for line in open(path).read().split("\n")[1:-1]]
    assert [int(line.split('"')[1]) for line in lines] == list(range(199, -1, -1))
    with pytest.raises(Exception, match="header|MALFORMED|CSV"):
        csv_files.read_csv(spark, folder, spark.range(1).withColumn("other", F.lit(1)).schema).collect()
    csv_files.write_csv(table.where("false"), f"{folder}-none")
    assert csv_files.read_csv(spark, f"{folder}-none", table.schema).count() == 0


def test_all_tables_are_exported(spark, data_dir, monkeypatch):
    exported = {}
    export = exports.export_tables

    def kept(spark, tables, out):
        exported.update(export(spark, tables, out), tables=tables)
        return exported

    monkeypatch.setattr(exports, "export_tables", kept)
    foods = exports.csv_tables_job(spark, os.path.join(data_dir, "odd"))
    tables = exported.pop("tables")
    assert foods is exported["food_entries"] and len(exported) == 12
    for name, table in exported.items():
        stored = spark.read.parquet(os.path.join(tables, name)).replace("", None)
        assert stored.count() and table.schema == stored.schema, name
        assert not compare(table.toPandas(), stored.toPandas(), rel=0), name
