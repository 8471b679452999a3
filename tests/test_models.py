"""Model jobs against per-group NumPy fits of the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from vitalis.catalog import JOBS
from vitalis.operators.regression import t_quantile, t_two_sided_p
from vitalis.rules import MODEL_FEATURES

RUN_FEATURES = ["distance", "elevationGain", "averageSpeed", "maxSpeed", "calories", "averageHR"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _ols(X, y):
    xm, ym = X.mean(0), y.mean()
    beta = np.linalg.pinv(X - xm) @ (y - ym)
    icpt = ym - xm @ beta
    pred = icpt + X @ beta
    sst = ((y - ym) ** 2).sum()
    r2 = 1 - ((y - pred) ** 2).sum() / sst if sst > 0 else None
    return icpt, beta, r2, pred


def test_category_models_scores_and_attributions(spark, root):
    days = JOBS["labeled_training_days"](spark, root).toPandas()
    models = JOBS["tss_model_by_category"](spark, root).toPandas().set_index(["subject_id", "category"])
    scores = JOBS["tss_model_scores"](spark, root).toPandas().set_index(["subject_id", "date"])
    attr = JOBS["tss_row_attributions"](spark, root).toPandas()
    imp = JOBS["tss_feature_importance"](spark, root).toPandas().set_index(["subject_id", "category", "feature"])
    fitted = 0
    for (s, cat), g in days.groupby(["subject_id", "category"]):
        feats = MODEL_FEATURES[cat]
        if len(g) < 2:
            assert (s, cat) not in models.index
            continue
        X, y = g[feats].to_numpy(float), g["tp_tss"].to_numpy(float)
        icpt, beta, r2, pred = _ols(X, y)
        m = models.loc[(s, cat)]
        assert m.n_samples == len(g)
        assert math.isclose(m.intercept, icpt, rel_tol=1e-6, abs_tol=1e-6)
        assert (r2 is None and pd.isna(m.r2)) or math.isclose(m.r2, r2, rel_tol=1e-6, abs_tol=1e-9)
        terms = "".join(f" + ({b:.4f} × {f})" for b, f in zip(beta, feats))
        assert m.formula.split(" + ")[0] == f"TSS = {icpt:.2f}" or abs(float(m.formula.split(" + ")[0][6:]) - icpt) < 0.011
        assert len(m.formula.split(" + (")) == len(feats) + 1 and terms.count("×") == len(feats)
        for (d, p), yy in zip(zip(g["date"], pred), y):
            assert math.isclose(scores.loc[(s, d)].prediction, p, rel_tol=1e-6, abs_tol=1e-6)
            assert math.isclose(scores.loc[(s, d)].residual, yy - p, rel_tol=1e-6, abs_tol=1e-6)
        a = attr[(attr.subject_id == s) & (attr.category == cat)]
        assert len(a) == len(g) * len(feats)
        total = a.groupby("date").attribution.sum()
        for d, p in zip(g["date"], pred):
            assert math.isclose(total[d] + pred.mean(), p, rel_tol=1e-6, abs_tol=1e-6)
        shap = np.abs((X - X.mean(0)) * beta).mean(0)
        order = [f for _, f in sorted(zip(-shap, feats))]
        for f in feats:
            row = imp.loc[(s, cat, f)]
            v = shap[feats.index(f)]
            assert math.isclose(row.shap_importance, v, rel_tol=1e-6, abs_tol=1e-9)
            near_tie = any(o != f and math.isclose(shap[feats.index(o)], v, rel_tol=1e-7, abs_tol=1e-9) for o in feats)
            if not near_tie:
                assert row["rank"] == order.index(f) + 1
        fitted += 1
    assert fitted > 0


def test_run_holdout_coefficients_and_errors(spark, root):
    from vitalis.plans.models import run_rows_job

    rows = run_rows_job(spark, root).toPandas()
    report = JOBS["run_tss_holdout_fit"](spark, root).toPandas().set_index("subject_id")
    coefs = JOBS["run_tss_coefficients"](spark, root).toPandas().set_index(["subject_id", "feature"])
    errors = JOBS["run_tss_large_errors"](spark, root).toPandas().set_index("activityId")
    complete = rows.dropna(subset=RUN_FEATURES + ["tp_tss"]).sort_values(["subject_id", "startTimeLocal", "activityId"])
    checked = 0
    for s, g in complete.groupby("subject_id"):
        n_train = int(math.floor(0.8 * len(g)))
        if n_train < 1:
            assert s not in report.index
            continue
        tr, te = g.iloc[:n_train], g.iloc[n_train:]
        X, y = tr[RUN_FEATURES].to_numpy(float), tr["tp_tss"].to_numpy(float)
        beta = np.linalg.lstsq(X, y, rcond=None)[0]
        r = report.loc[s]
        assert r.n_train == n_train and r.n_test == len(te)
        assert math.isclose(r.r2, 1 - ((y - X @ beta) ** 2).sum() / (y ** 2).sum(), rel_tol=1e-5, abs_tol=1e-6)
        if len(te):
            mse = ((te["tp_tss"].to_numpy(float) - te[RUN_FEATURES].to_numpy(float) @ beta) ** 2).mean()
            assert math.isclose(r.test_mse, mse, rel_tol=1e-5)
        if np.linalg.matrix_rank(X) == 6 and n_train > 6:
            dof = n_train - 6
            s2 = ((y - X @ beta) ** 2).sum() / dof
            se = np.sqrt(s2 * np.diag(np.linalg.inv(X.T @ X)))
            q = t_quantile(0.975, dof)
            for i, f in enumerate(RUN_FEATURES):
                c = coefs.loc[(s, f)]
                assert math.isclose(c.estimate, beta[i], rel_tol=1e-5, abs_tol=1e-9)
                assert math.isclose(c.std_error, se[i], rel_tol=1e-5)
                assert math.isclose(c.p, t_two_sided_p(beta[i] / se[i], dof), rel_tol=1e-4, abs_tol=1e-9)
                assert math.isclose(c.ci_high - c.ci_low, 2 * q * se[i], rel_tol=1e-5)
        subject_rows = rows[rows.subject_id == s]
        large = 0
        for row in subject_rows.itertuples(index=False):
            x = np.array([getattr(row, f) for f in RUN_FEATURES], dtype=float)
            e = errors.loc[row.activityId]
            if np.isnan(x).any():
                assert pd.isna(e.predicted)
            else:
                assert math.isclose(e.predicted, x @ beta, rel_tol=1e-5, abs_tol=1e-6)
            large += bool(e.large)
        assert math.isclose(errors[errors.subject_id == s].share_large.iloc[0], large / len(subject_rows))
        checked += 1
    assert checked > 0


def test_meal_fit_and_outliers(spark, root):
    from vitalis.plans.models import meal_response_rows_job

    rows = meal_response_rows_job(spark, root).toPandas()
    terms = JOBS["meal_response_fit"](spark, root).toPandas()
    out = JOBS["meal_response_outliers"](spark, root).toPandas()
    feats = ["sugar", "fiber", "fat", "protein", "other_carbs"]
    for s, g in rows.groupby("subject_id"):
        t = terms[terms.subject_id == s].set_index("term")
        if len(g) < 2:
            assert t.empty
            continue
        X, y = g[feats].to_numpy(float), g["peak_2h"].to_numpy(float)
        icpt, beta, r2, pred = _ols(X, y)
        assert math.isclose(t.loc["intercept", "coefficient"], icpt, rel_tol=1e-6, abs_tol=1e-6)
        for f, b in zip(feats, beta):
            assert math.isclose(t.loc[f, "coefficient"], b, rel_tol=1e-6, abs_tol=1e-7)
        res = np.abs(y - pred)
        o = out[out.subject_id == s].sort_values("rank")
        assert list(o["rank"]) == list(range(1, min(5, len(g)) + 1))
        assert np.allclose(o.abs_residual.to_numpy(), np.sort(res)[::-1][: len(o)], rtol=1e-6)
