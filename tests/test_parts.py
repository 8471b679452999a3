"""Tables stored in parts: what a change touches, what readers see, and what a stop leaves; all rows are made up."""

import os
import tempfile

import pytest

from vitalis.operators import parts
from vitalis.operators.parts import PartedTable

SCHEMA = "subject_id long, id long, at int, value string"


@pytest.fixture
def table(spark):
    schema = spark.createDataFrame([], SCHEMA).schema
    return PartedTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table"), schema, ["id"], parts=8)


def _rows(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def _stored(table):
    return sorted(map(tuple, table.read().collect()))


def test_one_row_per_key_whatever_the_order(spark, table):
    assert _stored(table) == [] and table.read().schema == table.schema
    table.merge(_rows(spark, (1, 10, 5, "new"), (1, 11, 1, "a"), (2, 20, 1, "b"), (2, 20, 2, "c")), ["at"])
    late = _rows(spark, (1, 10, 3, "late and old"), (2, 20, 2, "same age, newer batch"), (3, 30, 1, None))
    table.merge(late, ["at"])
    expected = [(1, 10, 5, "new"), (1, 11, 1, "a"), (2, 20, 2, "same age, newer batch"), (3, 30, 1, None)]
    assert _stored(table) == expected
    table.merge(late, ["at"])  # a batch that comes again after a restart
    assert _stored(table) == expected and table.merge(_rows(spark).limit(0)) == []


def test_untouched_parts_are_kept(spark, table):
    table.merge(_rows(spark, *[(person, person, 1, "x") for person in range(40)]))
    before = table.folders()
    touched = table.merge(_rows(spark, (7, 7, 2, "y")))
    after = table.folders()
    assert len(before) == 8 and len(touched) == 1 and {k for k in before if before[k] != after[k]} == set(touched)
    assert len(_stored(table)) == 40
    table.replace(touched, table.read(touched).where("false"))
    assert set(table.folders()) == set(before) - set(touched)


def test_stop_between_write_and_switch_loses_nothing(spark, table, monkeypatch):
    table.merge(_rows(spark, (1, 1, 1, "old")))
    with monkeypatch.context() as patch:
        patch.setattr(parts, "file_system", lambda *_: 1 / 0)  # after the rows are written, before the list is
        patch.setattr(PartedTable, "read", lambda self, _: spark.createDataFrame([(1, 1, 1, "old")], SCHEMA))
        with pytest.raises(ZeroDivisionError):
            table.merge(_rows(spark, (1, 1, 2, "new")))
    assert _stored(table) == [(1, 1, 1, "old")]
    os.makedirs(f"{table.path}/lists/000000002")  # a list that was begun and not finished
    assert _stored(table) == [(1, 1, 1, "old")]
    table.merge(_rows(spark, (1, 1, 2, "new")))
    assert _stored(table) == [(1, 1, 2, "new")]


def test_superseded_folders_go_but_not_those_of_other_runs(spark, table):
    table.merge(_rows(spark, (1, 1, 0, "x")))
    again = PartedTable(spark, table.path, table.schema, table.keys, parts=8)
    reader = again.read()
    for k in range(1, 6):
        again.merge(_rows(spark, (1, 1, k, "x")))
        if k == 1:
            assert reader.count() == 1  # still reads the version it began with
    left = set(os.listdir(f"{table.path}/data"))
    assert os.path.basename(next(iter(table._written))) in left and len(left) <= 2 + parts.KEPT_VERSIONS
    assert _stored(again) == [(1, 1, 5, "x")]
