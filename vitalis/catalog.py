"""Named jobs of the library, each a function ``(spark, root) -> DataFrame`` over landed tables."""

from __future__ import annotations

from .plans import audits, body, detail, drivers, export_files, exports, glucose, integrated, journal, models, nightly, nutrition, refreshes, reports, sleep, training, training_refresh, wellness
from .streaming import jobs as streams

JOBS = {
    "daily_training_features": training.daily_training_features_job,
    "training_load_daily": training.training_load_daily_job,
    "training_load_refresh": training_refresh.training_load_refresh_job,
    "training_load_audit": training.training_load_audit_job,
    "tsb_jumps": training.tsb_jumps_job,
    "activity_records": training.activity_records_job,
    "run_features": training.run_features_job,
    "driver_analysis": drivers.driver_analysis_job,
    "food_glucose_ranking": drivers.food_glucose_ranking_job,
    "body_composition": body.body_composition_job,
    "stale_exports": export_files.stale_exports,
    "glucose_time_in_range": glucose.glucose_time_in_range_job,
    "overview_labels": reports.overview_labels_job,
    "model_term_ranks": models.model_term_ranks_job,
    "tss_estimate_accuracy": models.tss_estimate_accuracy_job,
    "activities_refresh": refreshes.activities_refresh_job,
    "wellness_refresh": refreshes.wellness_refresh_job,
    "csv_tables": exports.csv_tables_job,
    "daily_gaps": audits.daily_gaps_job,
    "table_coverage": audits.table_coverage_job,
    "high_water_marks": audits.high_water_marks_job,
    "truncate_from_cutoffs": audits.truncate_from_cutoffs_job,
    "glucose_readings": glucose.glucose_readings_job,
    "glucose_rejected_lines": glucose.glucose_rejected_lines_job,
    "glucose_two_hour_peaks": glucose.glucose_two_hour_peaks_job,
    "glucose_daily": glucose.glucose_daily_job,
    "glucose_daily_whole_day": glucose.glucose_daily_whole_day_job,
    "glucose_day_flags": glucose.glucose_day_flags_job,
    "glucose_days_status": glucose.glucose_days_status_job,
    "reading_zones": glucose.reading_zones_job,
    "meal_glucose_response": glucose.meal_glucose_response_job,
    "meal_timeline": glucose.meal_timeline_job,
    "sleep_sessions": sleep.sleep_sessions_job,
    "recovery_scores": sleep.recovery_scores_job,
    "sleep_recovery_daily": sleep.sleep_recovery_daily_job,
    "sleep_intervals": sleep.sleep_intervals_job,
    "wellness_stats": wellness.wellness_stats_job,
    "wellness_daily": wellness.wellness_daily_job,
    "food_entries": nutrition.food_entries_job,
    "nutrition_daily": nutrition.nutrition_daily_job,
    "meal_totals": nutrition.meal_totals_job,
    "meal_food_names": nutrition.meal_food_names_job,
    "device_journal_days": journal.device_journal_days_job,
    "form_answers": journal.form_answers_job,
    "journal_daily": journal.journal_daily_job,
    "body_daily": journal.body_daily_job,
    "integrated_daily": integrated.integrated_daily_job,
    "dashboard_daily": integrated.dashboard_daily_job,
    "daily_zones": integrated.daily_zones_job,
    "scorecard_training": reports.scorecard_training_job,
    "scorecard_recovery": reports.scorecard_recovery_job,
    "scorecard_nutrition": reports.scorecard_nutrition_job,
    "scorecard_digest": reports.scorecard_digest_job,
    "target_status": reports.target_status_job,
    "overview_cards": reports.overview_cards_job,
    "overview_weekly_trends": reports.overview_weekly_trends_job,
    "day_detail": detail.day_detail_job,
    "labeled_training_days": models.labeled_training_days_job,
    "tss_model_by_category": models.tss_model_by_category_job,
    "tss_feature_importance": models.tss_feature_importance_job,
    "tss_row_attributions": models.tss_row_attributions_job,
    "tss_model_scores": models.tss_model_scores_job,
    "single_workout_days": models.single_workout_days_job,
    "run_tss_holdout_fit": models.run_tss_holdout_fit_job,
    "run_tss_coefficients": models.run_tss_coefficients_job,
    "run_tss_large_errors": models.run_tss_large_errors_job,
    "meal_response_fit": models.meal_response_fit_job,
    "meal_response_outliers": models.meal_response_outliers_job,
    "nightly_refresh": nightly.nightly_refresh_job,
    "glucose_stream_daily_stats": streams.glucose_stream_daily_stats_job,
    "high_glucose_stream": streams.high_glucose_stream_job,
    "sleep_stream_upsert": streams.sleep_stream_upsert_job,
    "activity_stream_daily_totals": streams.activity_stream_daily_totals_job,
    "journal_stream_days": streams.journal_stream_days_job,
    "diary_stream_nutrition": streams.diary_stream_nutrition_job,
}
