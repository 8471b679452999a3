"""Linear models: stress-score formulas per activity category, run hold-out fits, meal responses."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.formatting import linear_formula
from ..functions.numeric import round_half_even
from ..operators.regression import fit_groups, group_moments, predict, t_quantile, t_two_sided_p
from ..rules import MODEL_FEATURES
from ..sources.activity import run_features
from ..session import materialize
from ..sources.landed import Landed
from .common import SNAPSHOT_AS_OF
from .glucose import meal_glucose_response, meals_of, readings_of
from .training import build_training_load, daily_training_features

K = "subject_id"
LABEL = "tp_tss"
RUN_FEATURES = ["distance", "elevationGain", "averageSpeed", "maxSpeed", "calories", "averageHR"]
MEAL_FEATURES = ["sugar", "fiber", "fat", "protein", "other_carbs"]
TRAIN_SHARE = 0.8
LARGE_ERROR = 0.1
CONFIDENCE = 0.95


def labeled_days(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Daily workout features joined to the external stress label (NULL labels dropped first)."""
    lab = labels.filter(F.col(LABEL).isNotNull()).select(K, "date", LABEL)
    return features.drop("types").join(lab, [K, "date"], "inner")


def category_fits(days: DataFrame) -> DataFrame:
    """One least-squares fit with intercept per person and category on that category's features.

    Groups under two rows are skipped.  ``coef`` follows the category's
    feature order; ``features`` names it.
    """
    fits = []
    for cat, feats in MODEL_FEATURES.items():
        rows = days.filter(F.col("category") == cat)
        moments = group_moments(rows, [K, "category"], feats, LABEL, intercept=True).filter(F.col("_n") >= 2)
        fit = fit_groups(moments, [K, "category"], feats, intercept=True)
        fits.append(fit.withColumn("features", F.array(*[F.lit(f) for f in feats])))
    out = fits[0]
    for f in fits[1:]:
        out = out.unionByName(f)
    return out


def model_summary(fits: DataFrame) -> DataFrame:
    """Size, fit quality, intercept and display formula of each category model."""
    formula = linear_formula(F.col("intercept"), F.col("coef"), F.col("features"))
    return fits.select(K, "category", F.col("n").alias("n_samples"), "r2", "intercept", formula.alias("formula"))


def _feature_rows(days: DataFrame, fits: DataFrame) -> DataFrame:
    """Each labelled day of a fitted group, one row per model feature with its value and fit terms."""
    joined = days.join(fits.select(K, "category", "coef", "mean_x", "features", "intercept"), [K, "category"], "inner")
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                       for f in sorted({f for fs in MODEL_FEATURES.values() for f in fs})])
    exploded = joined.select(K, "date", "category", "coef", "mean_x", "features", F.explode(values).alias("fv"))
    pos = F.array_position(F.col("features"), F.col("fv.feature")).cast("int")
    return exploded.filter(pos > 0).select(
        K, "date", "category", F.col("fv.feature").alias("feature"), F.col("fv.value").alias("value"),
        F.element_at(F.col("coef"), pos).alias("coefficient"), F.element_at(F.col("mean_x"), pos).alias("mean"),
    )


def row_attributions(days: DataFrame, fits: DataFrame) -> DataFrame:
    """Additive attribution ``coefficient * (value - mean)`` of every model feature on every training row."""
    rows = _feature_rows(days, fits)
    return rows.select(K, "date", "category", "feature", "value",
                       (F.col("coefficient") * (F.col("value") - F.col("mean"))).alias("attribution"))


def feature_importance(days: DataFrame, fits: DataFrame) -> DataFrame:
    """Per model feature: its coefficient, mean absolute attribution, and rank by that importance."""
    rows = _feature_rows(days, fits)
    imp = rows.groupBy(K, "category", "feature").agg(
        F.first("coefficient").alias("coefficient"),
        F.avg(F.abs(F.col("coefficient") * (F.col("value") - F.col("mean")))).alias("shap_importance"),
    )
    w = Window.partitionBy(K, "category").orderBy(F.col("shap_importance").desc(), F.col("feature").asc())
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def score_days(days: DataFrame, fits: DataFrame) -> DataFrame:
    """Prediction, residual and absolute residual of each labelled day with a fitted model."""
    parts = []
    for cat, feats in MODEL_FEATURES.items():
        rows = days.filter(F.col("category") == cat)
        parts.append(predict(rows, fits.filter(F.col("category") == cat), [K, "category"], feats)
                     .select(K, "date", "category", LABEL, "prediction"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    res = F.col(LABEL) - F.col("prediction")
    return out.select(K, "date", "category", LABEL, "prediction", res.alias("residual"), F.abs(res).alias("abs_residual"))


def single_workout_days(log: DataFrame) -> DataFrame:
    """Days on which the coaching log has exactly one workout."""
    return (
        log.groupBy(K, F.col("workout_day").alias("date")).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == 1).select(K, "date")
    )


def run_rows(runs: DataFrame, labels: DataFrame, log: DataFrame) -> DataFrame:
    """Runs with their day's label, kept only on single-workout days (NULLs not yet dropped)."""
    lab = labels.select(K, "date", LABEL)
    return runs.join(lab, [K, "date"], "inner").join(single_workout_days(log), [K, "date"], "left_semi")


def split_train_test(rows: DataFrame) -> DataFrame:
    """Complete rows numbered per person by start time then id; the first ``floor(0.8 n)`` train."""
    complete = rows.dropna(subset=RUN_FEATURES + [LABEL])
    w = Window.partitionBy(K).orderBy("startTimeLocal", "activityId")
    n = F.count(F.lit(1)).over(Window.partitionBy(K))
    numbered = complete.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    return numbered.withColumn("_train", F.col("_rn") <= F.floor(F.col("_n") * TRAIN_SHARE))


def run_fits(split: DataFrame) -> DataFrame:
    """No-intercept least squares per person on its training rows."""
    moments = group_moments(split.filter(F.col("_train")), [K], RUN_FEATURES, LABEL, intercept=False)
    return fit_groups(moments, [K], RUN_FEATURES, intercept=False)


def holdout_report(split: DataFrame, fits: DataFrame) -> DataFrame:
    """Per person: training and test sizes, uncentred training R² and test mean squared error."""
    test = predict(split.filter(~F.col("_train")), fits, [K], RUN_FEATURES)
    mse = test.groupBy(K).agg(F.avg((F.col(LABEL) - F.col("prediction")) ** 2).alias("test_mse"),
                              F.count(F.lit(1)).alias("n_test"))
    return (
        fits.select(K, F.col("n").alias("n_train"), "r2").filter(F.col("n_train") >= 1)
        .join(mse, K, "left")
        .select(K, "n_train", F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"), "r2", "test_mse")
    )


def coefficient_table(fits: DataFrame) -> DataFrame:
    """Estimate, standard error, t, two-sided p and 95% interval per feature of full-rank fits with n > 6."""
    p = len(RUN_FEATURES)
    ok = fits.filter((F.col("rank") == p) & (F.col("n") > p))

    def rows(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                dof = rec.n - p
                s2 = rec.sse / dof
                q = t_quantile(0.5 + CONFIDENCE / 2.0, dof)
                for i, feat in enumerate(RUN_FEATURES):
                    est = float(rec.coef[i])
                    se = math.sqrt(max(s2 * float(rec.xtx_inv_diag[i]), 0.0))
                    t = est / se if se > 0 else float("nan")
                    out.append((rec.subject_id, feat, est, se, t, t_two_sided_p(t, dof), est - q * se, est + q * se))
            if out:
                yield pd.DataFrame(out, columns=["subject_id", "feature", "estimate", "std_error", "t", "p", "ci_low", "ci_high"])

    schema = "subject_id long, feature string, estimate double, std_error double, t double, p double, ci_low double, ci_high double"
    return ok.select(K, "n", "sse", "coef", "xtx_inv_diag").mapInPandas(rows, schema=schema)


def large_errors(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Runs whose prediction misses the label by more than 10%, with each person's share of such runs."""
    scored = predict(rows, fits.filter(F.col("n") >= 1), [K], RUN_FEATURES, "predicted")
    err = F.abs(F.col(LABEL) - F.col("predicted"))
    large = F.coalesce(err > F.lit(LARGE_ERROR) * F.col(LABEL), F.lit(False))
    share = F.avg(F.col("large").cast("double")).over(Window.partitionBy(K))
    return (
        scored.select("activityId", K, "date", LABEL, "predicted", err.alias("abs_error"), large.alias("large"))
        .withColumn("share_large", share)
    )


def meal_rows(response: DataFrame) -> DataFrame:
    """Complete meal-response rows with the derived ``other_carbs`` feature."""
    need = ["carbs", "sugar", "fiber", "fat", "protein", "peak_2h"]
    return response.dropna(subset=need).withColumn("other_carbs", F.col("carbs") - F.col("sugar") - F.col("fiber"))


def meal_fits(rows: DataFrame) -> DataFrame:
    moments = group_moments(rows, [K], MEAL_FEATURES, "peak_2h", intercept=True).filter(F.col("_n") >= 2)
    return fit_groups(moments, [K], MEAL_FEATURES, intercept=True)


def meal_fit_terms(fits: DataFrame) -> DataFrame:
    """One row per person and term (intercept and each feature)."""
    terms = [F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"))]
    terms += [F.struct(F.lit(f).alias("term"), F.col("coef")[i].alias("coefficient")) for i, f in enumerate(MEAL_FEATURES)]
    return fits.select(K, "n", "r2", F.explode(F.array(*terms)).alias("t")).select(
        K, "t.term", "t.coefficient", "n", "r2"
    )


def meal_outliers(rows: DataFrame, fits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` meals per person with the largest absolute residual (ties: earlier meal first).

    A row-number limit per person lets Spark keep only each partition's
    local top ``k`` before the shuffle.
    """
    scored = predict(rows, fits, [K], MEAL_FEATURES, "predicted")
    res = F.col("peak_2h") - F.col("predicted")
    s = scored.select(K, "meal_time", "peak_2h", "predicted", res.alias("residual"), F.abs(res).alias("abs_residual"))
    w = Window.partitionBy(K).orderBy(F.col("abs_residual").desc(), F.col("meal_time").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        K, "rank", "meal_time", "peak_2h", "predicted", "residual", "abs_residual"
    )


def term_ranks(meal_terms: DataFrame, run_terms: DataFrame) -> DataFrame:
    """Terms of each person's two models from the strongest on.

    A nutrient is strong in either direction, so meal terms go by absolute
    coefficient.  Run measures go by signed coefficient: those that raise the score
    first, those that lower it last.  Coefficients equal to 6 decimals go by term.
    """
    meal = meal_terms.filter(F.col("term") != "intercept").select(K, F.lit("meal").alias("model"), "term", "coefficient")
    run = run_terms.select(K, F.lit("run").alias("model"), F.col("feature").alias("term"), F.col("estimate").alias("coefficient"))
    strength = F.when(F.col("model") == "meal", F.abs("coefficient")).otherwise(F.col("coefficient"))
    order = Window.partitionBy(K, "model").orderBy(round_half_even(strength, 6).desc(), "term")
    return meal.unionByName(run).withColumn("rank", F.row_number().over(order))


def estimate_accuracy(load: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """How far the computed stress score is from the external one, per person and kind of day (``rest`` without a workout)."""
    known = labels.filter(F.col(LABEL).isNotNull()).select(K, "date", LABEL)
    days = load.select(K, "date", "TSS").join(known, [K, "date"]).join(features.select(K, "date", "category"), [K, "date"], "left")
    error = F.col("TSS") - F.col(LABEL)
    return days.groupBy(K, F.coalesce("category", F.lit("rest")).alias("category")).agg(
        F.count("*").alias("n"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


# Entry points over landed tables.

def labeled_training_days_job(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return labeled_days(daily_training_features(land.activity_docs), land.stress_labels)


def _model_days(spark: SparkSession, root: str) -> DataFrame:
    """Labelled days computed once: they feed every category fit and then the per-row outputs."""
    return materialize(labeled_training_days_job(spark, root))


def tss_model_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return model_summary(category_fits(_model_days(spark, root)))


def tss_feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    days = _model_days(spark, root)
    return feature_importance(days, category_fits(days))


def tss_row_attributions_job(spark: SparkSession, root: str) -> DataFrame:
    days = _model_days(spark, root)
    return row_attributions(days, category_fits(days))


def tss_model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    days = _model_days(spark, root)
    return score_days(days, category_fits(days))


def single_workout_days_job(spark: SparkSession, root: str) -> DataFrame:
    return single_workout_days(Landed(spark, root).workout_log)


def run_rows_job(spark: SparkSession, root: str) -> DataFrame:
    land = Landed(spark, root)
    return run_rows(run_features(land.activity_docs), land.stress_labels, land.workout_log)


def run_tss_holdout_fit_job(spark: SparkSession, root: str) -> DataFrame:
    split = materialize(split_train_test(run_rows_job(spark, root)))
    return holdout_report(split, run_fits(split))


def run_tss_coefficients_job(spark: SparkSession, root: str) -> DataFrame:
    return coefficient_table(run_fits(split_train_test(run_rows_job(spark, root))))


def run_tss_large_errors_job(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(run_rows_job(spark, root))
    return large_errors(rows, run_fits(split_train_test(rows)))


def meal_response_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_rows(meal_glucose_response(meals_of(spark, root), readings_of(spark, root)))


def meal_response_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return meal_fit_terms(meal_fits(meal_response_rows_job(spark, root)))


def meal_response_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    rows = materialize(meal_response_rows_job(spark, root))
    return meal_outliers(rows, meal_fits(rows))


def model_term_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    return term_ranks(meal_response_fit_job(spark, root), run_tss_coefficients_job(spark, root))


def tss_estimate_accuracy_job(spark: SparkSession, root: str, as_of: dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    land = Landed(spark, root)
    return estimate_accuracy(build_training_load(land.activity_docs, as_of), daily_training_features(land.activity_docs), land.stress_labels)
