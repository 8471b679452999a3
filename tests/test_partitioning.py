"""Results do not depend on how the landed tables are split into files or ordered within them."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import compare
from vitalis.catalog import JOBS
from vitalis.schemas import LANDED


@pytest.fixture(scope="module")
def roots(data_dir):
    src = os.path.join(data_dir, "sf0.001")
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LANDED:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        n = table.num_rows
        order = list(range(n))[::-1]
        table = table.take(order)
        folder = os.path.join(split, f"{name}.parquet")
        os.makedirs(folder)
        parts = 5
        step = max(1, (n + parts - 1) // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return src, split


@pytest.fixture(scope="module")
def without_one(data_dir):
    import pyarrow.compute as pc

    src = os.path.join(data_dir, "sf0.001")
    people = pq.read_table(os.path.join(src, "activity_docs.parquet")).column("subject_id").unique().to_pylist()
    dropped = sorted(people)[0]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in LANDED:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        pq.write_table(table.filter(pc.not_equal(table["subject_id"], dropped)), os.path.join(out, f"{name}.parquet"))
    return src, out, dropped


@pytest.mark.parametrize("name", ["training_load_daily", "glucose_two_hour_peaks", "dashboard_daily",
                                  "tss_model_by_category", "meal_response_fit", "overview_cards"])
def test_other_people_unchanged(spark, without_one, name):
    src, out, dropped = without_one
    full = JOBS[name](spark, src).toPandas()
    rest = JOBS[name](spark, out).toPandas()
    full = full[full.subject_id != dropped].reset_index(drop=True)
    problems = compare(rest, full, rel=1e-9)
    assert not problems, "\n".join(problems[:5])
