"""Operators against brute-force Python versions on small made-up tables with ties and gaps."""

import datetime as dt
import io
import math
import random
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalis.operators.calendar import missing_dates
from vitalis.operators.dedup import latest_by
from vitalis.operators.recurrence import decay, ewma
from vitalis.operators.regression import fit_groups, group_moments, predict, t_quantile, t_two_sided_p
from vitalis.operators.windows import asof_nearest, carry_forward, forward_max, forward_max_by_time


def test_ewma_matches_loop_and_fills_calendar(spark):
    rnd = random.Random(1)
    rows = []
    for s in (1, 2):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=s)
        for _ in range(40):
            d += dt.timedelta(days=rnd.choice([1, 1, 2, 3]))
            rows.append((s, d, round(rnd.uniform(0, 150), 1)))
    through = dt.date(2024, 4, 1)
    df = spark.createDataFrame(rows, "subject_id long, date date, TSS double")
    got = {(r.subject_id, r.date): (r.TSS, r.CTL, r.ATL) for r in
           ewma(df, ["subject_id"], "TSS", {"CTL": 42, "ATL": 7}, through=through, fill=0.0).collect()}
    kc, ka = decay(42), decay(7)
    for s in (1, 2):
        vals = {d: v for sid, d, v in rows if sid == s}
        d, end = min(vals), through
        ctl = atl = None
        while d <= end:
            x = vals.get(d, 0.0)
            ctl = x if ctl is None else ctl * kc + x * (1 - kc)
            atl = x if atl is None else atl * ka + x * (1 - ka)
            assert got[(s, d)] == (x, ctl, atl)
            d += dt.timedelta(days=1)
    assert all(d <= through for _, d in got)


def test_ewma_first_date_after_through_gives_nothing(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 5, 1), 10.0)], "subject_id long, date date, TSS double")
    assert ewma(df, ["subject_id"], "TSS", {"CTL": 42}, through=dt.date(2024, 4, 1), fill=0.0).count() == 0


def test_ewma_carries_state_over_batches(spark):
    """A history longer than an Arrow batch gives the same loads as a loop."""
    days = spark.sql("select 1L subject_id, date_add(date'1950-01-01', cast(id as int)) date, double(id % 97) TSS from range(25000)")
    got = [r.CTL for r in ewma(days, ["subject_id"], "TSS", {"CTL": 42}).orderBy("date").collect()]
    k, want = decay(42), [0.0]
    for i in range(1, 25000):
        want.append(want[-1] * k + (i % 97) * (1 - k))
    assert got == want


def _readings(seed=3, n=300):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 3, 1, 21, 0)
    for i in range(n):
        s = rnd.choice([1, 2, 3])
        t = base + dt.timedelta(minutes=rnd.choice([0, 30, 60, 119, 120, 121]) * rnd.randint(0, 12) + rnd.randint(0, 5) * 15)
        rows.append((i, s, t, float(rnd.randint(60, 200))))
    return rows


@pytest.mark.parametrize("dense", [False, True])
def test_forward_max_matches_brute_force(spark, dense):
    """Also with many readings at the same minute, at odd seconds and before 1970."""
    rows = _readings()
    if dense:
        times = [dt.datetime(1969, 12, 31, 22, 30) + dt.timedelta(seconds=30 * (k % 700)) for k in range(900)]
        rows = [(k, k % 2, t, float(k * 7919 % 331)) for k, t in enumerate(times)]
    df = spark.createDataFrame(rows, "seq long, subject_id long, datetime timestamp_ntz, glucose double")
    got = {r.seq: r.peak_2h for r in forward_max(df, ["subject_id"], "datetime", "glucose", "peak_2h", 120).collect()}
    assert len(got) == len(rows)
    for seq, s, t, g in rows:
        want = max(g2 for _, s2, t2, g2 in rows if s2 == s and t <= t2 <= t + dt.timedelta(hours=2))
        assert got[seq] == want


def test_windows_are_bounded_by_the_clock(spark):
    """However many readings an account has in a minute, a window gets one row for it, and raw rows are never sorted."""
    rows = spark.range(200_000).selectExpr(
        "id seq", "id div 1000000 subject_id",
        "timestamp_ntz'2024-05-01 00:00:00' + make_dt_interval(0, 0, int(id % 1440)) datetime", "double(id % 997) glucose"
    )
    text = io.StringIO()
    with redirect_stdout(text):
        forward_max(rows, ["subject_id"], "datetime", "glucose", "peak", 120).explain("extended")
    plan = text.getvalue().split("== Physical Plan ==")[1]
    window = plan.index("Window [")
    assert "HashAggregate(keys=[subject_id" in plan[window:] and forward_max_by_time(rows, ["subject_id"], "datetime", "glucose", "p").count() == 1440


def test_asof_nearest_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    right = []
    seq = 0
    for s in (1, 2):
        for _ in range(40):
            t = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=15 * rnd.randint(0, 400))
            for _ in range(rnd.choice([1, 1, 2])):
                seq += 1
                right.append((s, t, seq, float(seq)))
    left = []
    for s in (1, 2, 3):
        for _ in range(30):
            t = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=rnd.choice([0, 7, 15]) * rnd.randint(0, 800))
            left.append((s, t, float(len(left))))
    left.append(left[0])
    ldf = spark.createDataFrame(left, "subject_id long, meal_time timestamp_ntz, carbs double")
    rdf = spark.createDataFrame(right, "subject_id long, datetime timestamp_ntz, seq long, glucose double")
    got = sorted(
        (r.subject_id, r.meal_time, r.carbs, r.datetime_matched, r.glucose)
        for r in asof_nearest(ldf, rdf, ["subject_id"], "meal_time", "datetime", "seq", ["glucose"]).collect()
    )

    def best(s, t):
        cands = [(abs((rt - t).total_seconds()), rt, -sq if rt <= t else sq, g) for rs, rt, sq, g in right if rs == s]
        if not cands:
            return None, None
        c = min(cands)
        return c[1], c[3]

    want = sorted((s, t, c) + best(s, t) for s, t, c in left)
    assert got == want


def test_carry_forward(spark):
    rows = [(1, dt.date(2024, 1, d), v, dist) for d, v, dist in
            [(1, 40.0, 0.0), (2, 41.0, 5.0), (3, 45.0, 0.0), (4, None, 3.0), (5, 47.0, 2.0), (6, None, None)]]
    rows.append((2, dt.date(2024, 1, 1), 30.0, 0.0))
    df = spark.createDataFrame(rows, "subject_id long, date date, v double, dist double")
    anchor = (F.col("dist") > 0) & F.col("v").isNotNull()
    got = {(r.subject_id, r.date.day): r.v for r in carry_forward(df, ["subject_id"], "v", anchor).collect()}
    assert got == {(1, 1): 40.0, (1, 2): 41.0, (1, 3): 41.0, (1, 4): 41.0, (1, 5): 47.0, (1, 6): 47.0, (2, 1): 30.0}


def test_latest_by_and_missing_dates(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z")], "k long, o long, v string")
    assert sorted((r.k, r.v) for r in latest_by(df, ["k"], ["o"]).collect()) == [(1, "c"), (2, "z")]
    dates = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 1, 4)), (1, dt.date(2024, 1, 4)), (1, dt.date(2024, 1, 6)),
         (2, dt.date(2024, 1, 1))], "subject_id long, date date")
    got = sorted((r.subject_id, r.date.day, r.gap_index) for r in missing_dates(dates, ["subject_id"]).collect())
    assert got == [(1, 2, 1), (1, 3, 2), (1, 5, 3)]


def day(n):
    return dt.date(2024, 1, n)


def _fit_rows(seed=11):
    rnd = np.random.default_rng(seed)
    rows = []
    for g in range(4):
        n = [3, 8, 30, 2][g]
        for _ in range(n):
            x = rnd.normal(size=3) * [100, 1, 10]
            const = 1.0 if g == 2 else float(rnd.integers(0, 2))
            y = 5 + x @ [0.3, -2, 0.5] + 4 * const + rnd.normal()
            rows.append((g, float(x[0]), float(x[1]), float(x[2]), const, float(y)))
    rows.append((1, None, 1.0, 1.0, 0.0, 3.0))
    return rows


def test_least_squares_with_intercept_matches_numpy(spark):
    rows = _fit_rows()
    df = spark.createDataFrame(rows, "g long, a double, b double, c double, k double, y double")
    feats = ["a", "b", "c", "k"]
    fits = {r.g: r for r in fit_groups(group_moments(df, ["g"], feats, "y"), ["g"], feats).collect()}
    for g, fit in fits.items():
        data = np.array([r[1:] for r in rows if r[0] == g and None not in r], dtype=float)
        X, y = data[:, :4], data[:, 4]
        Xc, yc = X - X.mean(0), y - y.mean()
        beta = np.linalg.pinv(Xc) @ yc
        assert np.allclose(fit.coef, beta, rtol=1e-6, atol=1e-6)
        assert math.isclose(fit.intercept, y.mean() - X.mean(0) @ beta, rel_tol=1e-6, abs_tol=1e-6)
        sst = ((y - y.mean()) ** 2).sum()
        r2 = 1 - ((y - (fit.intercept + X @ beta)) ** 2).sum() / sst
        assert fit.n == len(y) and math.isclose(fit.r2, r2, rel_tol=1e-6, abs_tol=1e-9)
    scored = predict(df.filter(F.col("a").isNotNull()), fit_groups(group_moments(df, ["g"], feats, "y"), ["g"], feats), ["g"], feats)
    assert scored.filter(F.col("prediction").isNull()).count() == 0


def test_least_squares_without_intercept_matches_numpy(spark):
    rows = _fit_rows()
    df = spark.createDataFrame(rows, "g long, a double, b double, c double, k double, y double")
    feats = ["a", "b", "c"]
    fits = {r.g: r for r in fit_groups(group_moments(df, ["g"], feats, "y", intercept=False), ["g"], feats, intercept=False).collect()}
    for g, fit in fits.items():
        data = np.array([r[1:] for r in rows if r[0] == g and None not in r], dtype=float)
        X, y = data[:, :3], data[:, 4]
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        assert np.allclose(fit.coef, beta, rtol=1e-6, atol=1e-6)
        r2 = 1 - ((y - X @ beta) ** 2).sum() / (y ** 2).sum()
        assert math.isclose(fit.r2, r2, rel_tol=1e-6, abs_tol=1e-9)
        if len(y) >= 3:
            assert np.allclose(fit.xtx_inv_diag, np.diag(np.linalg.inv(X.T @ X)), rtol=1e-6)


def test_student_t():
    assert math.isclose(t_two_sided_p(2.0, 10), 0.07338803, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(-1.0, 3), 0.39100222, rel_tol=1e-6)
    assert math.isclose(t_quantile(0.975, 10), 2.228138852, rel_tol=1e-7)
    assert math.isclose(t_quantile(0.975, 1), 12.70620474, rel_tol=1e-7)


def test_table_operators(spark):
    from vitalis.operators.tables import between_dates, coerce_numeric, conform, drop_empty_rows, round_columns

    df = spark.createDataFrame(
        [(1, day(1), "1.25", 2.675, None, ""), (1, day(2), "NaN", float("nan"), None, None), (1, day(3), "--", 1.0, None, None)],
        "subject_id long, date date, a string, b double, c double, j string",
    )
    assert [r.date.day for r in between_dates(df, day(2), day(3), exclude=[day(3)]).collect()] == [2]
    got = coerce_numeric(df, ["a", "b"], "zero").orderBy("date").collect()
    assert [(r.a, r.b) for r in got] == [(1.25, 2.675), (0.0, 0.0), (0.0, 1.0)]
    assert coerce_numeric(df, ["a"], "drop").count() == 1
    assert [tuple(r) for r in conform(df, ["x", "date"], {"x": "b"}).orderBy("date").collect()][0] == (2.675, day(1))
    assert [r.b for r in round_columns(df, {2: ["b", "missing"]}).orderBy("date").collect()][0] == 2.68
    kept = drop_empty_rows(df.select("subject_id", "date", "c", "j"), ["subject_id", "date"]).collect()
    assert [r.date.day for r in kept] == [1]
