"""Report jobs against pandas versions computed from their Spark inputs."""

import datetime as dt
import math
from decimal import Decimal
import os

import numpy as np
import pandas as pd
import pytest

from compare import compare
from vitalis.catalog import JOBS
from vitalis.rules import HEADLINE_METRICS, SCORECARD, SCORECARD_NAMES, TARGETS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def integrated(spark, root):
    return JOBS["integrated_daily"](spark, root).toPandas()


@pytest.fixture(scope="module")
def dash(spark, root):
    return JOBS["dashboard_daily"](spark, root).toPandas()


def _band(v, bands, other):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    for low, high, label in bands:
        if (low is None or v >= low) and v < high:
            return label
    return other


def _exact_mean(series):
    vals = [Decimal(repr(float(v))) for v in series if not pd.isna(v)]
    if not vals:
        return float("nan")
    return float((sum(vals) / len(vals)).quantize(Decimal("1e-12")))


def _means(df, metrics):
    out = {}
    for s, g in df.groupby("subject_id"):
        last = g["date"].max()
        recent = g[g["date"] >= last - dt.timedelta(days=14)]
        earlier = g[(g["date"] >= last - dt.timedelta(days=44)) & (g["date"] < last - dt.timedelta(days=14))]
        out[s] = {m: (_exact_mean(recent[m]), _exact_mean(earlier[m])) for m in metrics}
    return out


@pytest.mark.parametrize("block", ["training", "recovery", "nutrition"])
def test_scorecard_blocks(spark, root, integrated, block):
    rules = [r for r in SCORECARD if r[1] == block]
    means = _means(integrated, [r[0] for r in rules])
    rows = []
    for s, m in means.items():
        for metric, _, vb, vo, cb, co in rules:
            rec, ear = m[metric]
            ch = rec - ear
            rows.append((s, metric, rec, ch, _band(rec, vb, vo), _band(ch, cb, co)))
    want = pd.DataFrame(rows, columns=["subject_id", "metric", "recent", "change", "value_status", "change_status"])
    got = JOBS[f"scorecard_{block}"](spark, root).toPandas()
    assert not compare(got, want, rel=1e-9)


def test_scorecard_digest(spark, root, integrated):
    means = _means(integrated, [m for m, _ in SCORECARD_NAMES])
    rows = []
    for s, m in means.items():
        text = ""
        for metric, name in SCORECARD_NAMES:
            v, e = m[metric]
            t = v - e
            if metric == "weight":
                vs, ts = f"{v:.1f}", f"{t:.1f}"
            else:
                vs, ts = f"{v:.0f}", (f"+{t:.0f}" if t > 0 else f"{t:.0f}")
            text += f"{name}: {vs} ({ts})\n"
        rows.append((s, text))
    want = pd.DataFrame(rows, columns=["subject_id", "digest"])
    got = JOBS["scorecard_digest"](spark, root).toPandas()
    assert not compare(got, want)


def test_target_status(spark, root, dash):
    rows = []
    for r in dash.itertuples(index=False):
        for metric, higher, ok, warn in TARGETS:
            v = getattr(r, metric)
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            x = None if v is None else (v / 60 if metric == "predicted_marathon" else v)
            if x is None:
                st = None
            elif higher:
                st = "success" if x >= ok else "warning" if x >= warn else "danger"
            else:
                st = "success" if x <= ok else "warning" if x <= warn else "danger"
            rows.append((r.subject_id, r.date, metric, v, st))
    want = pd.DataFrame(rows, columns=["subject_id", "date", "metric", "value", "status"])
    assert not compare(JOBS["target_status"](spark, root).toPandas(), want)


def _last42(dash):
    out = {}
    for s, g in dash.sort_values("date").groupby("subject_id"):
        last = g["date"].max()
        g = g[g["date"] >= last - dt.timedelta(days=42)].tail(42)
        out[s] = g.reset_index(drop=True)
    return out


def _label(m, v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v == 0:
        return "N/A"
    if m == "predicted_marathon":
        mins = v / 60
        return f"{int(mins // 60)}h{int(mins % 60):02d}"
    if m == "body_fat":
        return f"{v:.1f}%"
    if m in ("CTL", "TSB"):
        return f"{v:.1f}"
    return f"{v:.0f}"


def test_overview_cards(spark, root, dash):
    rows = []
    for s, g in _last42(dash).items():
        n = len(g)
        for m in HEADLINE_METRICS:
            v = g[m].iloc[-1]
            v = None if pd.isna(v) else float(v)
            p = None
            if n >= 9:
                p = g[m].iloc[-8]
                p = None if pd.isna(p) else float(p)
            if n >= 9 and v is not None and p is not None and p != 0:
                pct = (v - p) / abs(p) * 100
            else:
                pct = 0.0
            d = "up" if pct > 2 else "down" if pct < -2 else "flat"
            rows.append((s, m, v, p, pct, d, _label(m, v)))
    want = pd.DataFrame(rows, columns=["subject_id", "metric", "value", "previous", "change_pct", "direction", "label"])
    assert not compare(JOBS["overview_cards"](spark, root).toPandas(), want, rel=1e-9)


def test_overview_weekly_trends(spark, root, dash):
    rows = []
    lower = {"body_fat", "wake_up_glucose", "predicted_marathon"}
    for s, g in _last42(dash).items():
        g = g.assign(bucket=np.arange(len(g)) // 7)
        for m in HEADLINE_METRICS:
            prev = None
            for b, gb in g.groupby("bucket"):
                mean = _exact_mean(gb[m])
                mean = None if pd.isna(mean) else float(mean)
                change = None if mean is None or prev is None else mean - prev
                improved = None if change is None else (change < 0 if m in lower else change > 0)
                rows.append((s, m, int(b), gb["date"].min(), gb["date"].max(), mean, change, improved))
                if mean is not None:
                    prev = mean
    want = pd.DataFrame(rows, columns=["subject_id", "metric", "bucket", "first_date", "last_date", "mean_value", "change", "improved"])
    assert not compare(JOBS["overview_weekly_trends"](spark, root).toPandas(), want, rel=1e-9)


def test_training_load_audit(spark, root):
    load = JOBS["training_load_daily"](spark, root).toPandas().sort_values(["subject_id", "date"])
    rows = []
    for s, g in load.groupby("subject_id"):
        jumps = (g.TSB.diff().abs() > 30).sum()
        missing = (g.date.max() - g.date.min()).days + 1 - g.date.nunique()
        counts = {"negative_tss": (g.TSS < 0).sum(), "negative_ctl": (g.CTL < 0).sum(), "negative_atl": (g.ATL < 0).sum(),
                  "high_tss": (g.TSS > 400).sum(), "high_ctl": (g.CTL > 150).sum(), "high_atl": (g.ATL > 200).sum(),
                  "tsb_jump": jumps, "missing_date": missing}
        passed = counts["negative_tss"] + counts["negative_ctl"] + counts["negative_atl"] == 0
        for c, n in counts.items():
            if n > 0:
                rows.append((s, c, "error" if c.startswith("negative") else "warning", int(n), bool(passed)))
    want = pd.DataFrame(rows, columns=["subject_id", "check", "severity", "n", "passed"])
    assert not compare(JOBS["training_load_audit"](spark, root).toPandas(), want)


def test_sleep_intervals(spark, root):
    daily = JOBS["sleep_recovery_daily"](spark, root).toPandas()
    rows = []
    for r in daily.itertuples(index=False):
        if r.sleep_time is None or pd.isna(r.sleep_duration):
            continue
        start = dt.datetime.combine(r.date, dt.time.fromisoformat(r.sleep_time))
        if r.sleep_time > "20:00:00":
            start -= dt.timedelta(days=1)
        end = start + dt.timedelta(microseconds=round(r.sleep_duration * 3_600_000_000))
        mid = start + (end - start) // 2
        h = int(r.sleep_duration)
        rows.append((r.subject_id, r.date, start, end, mid, f"{h}h {int((r.sleep_duration - h) * 60)}m"))
    want = pd.DataFrame(rows, columns=["subject_id", "date", "sleep_start", "sleep_end", "midpoint", "label"])
    assert not compare(JOBS["sleep_intervals"](spark, root).toPandas(), want)


def test_dashboard_from_integrated(integrated, dash):
    from vitalis.rules import DASHBOARD_ALIASES, DASHBOARD_ALWAYS_NULL, DASHBOARD_COLUMNS, DASHBOARD_ONE_DECIMAL, JOURNAL_COLUMNS

    m = integrated.set_index(["subject_id", "date"])
    d = dash.set_index(["subject_id", "date"])
    assert list(dash.columns) == ["subject_id"] + DASHBOARD_COLUMNS
    assert d.index.equals(m.index)
    w = m["weight"].astype(float)
    assert np.allclose(d["bmi"].astype(float), np.round(w / 1.73 ** 2, 1), equal_nan=True)
    assert np.allclose(d["fat_weight"].astype(float), np.round(w * m["body_fat"].astype(float) / 100, 1), equal_nan=True)
    for c in DASHBOARD_COLUMNS:
        if c in ("date", "bmi", "fat_weight") or c in DASHBOARD_ALWAYS_NULL:
            continue
        src = m[DASHBOARD_ALIASES.get(c, c)]
        if c in JOURNAL_COLUMNS or c == "sleep_start_time":
            assert d[c].equals(src.rename(c))
            continue
        dec = 2 if c == "sleep_duration" else 1 if c in DASHBOARD_ONE_DECIMAL else 0
        assert np.allclose(d[c].astype(float), np.round(src.astype(float), dec), equal_nan=True), c
    assert d[DASHBOARD_ALWAYS_NULL].isna().all().all()
