"""Coefficients, bands, targets, zones, rounding rules and default settings.

These are the fixed numbers the jobs are defined by.  They are kept together
here, in the order a reader would look them up, so that a change of rule is a
change of data rather than of code.
"""

from __future__ import annotations

import datetime as _dt

# Default first date of the daily tables and of glucose readings.
DATA_START = _dt.date(2024, 3, 16)
GLUCOSE_START = _dt.date(2024, 3, 23)

# Height in metres used for BMI when none is given per person.
HEIGHT_M = 1.73

# Time constants (days) of the chronic and acute training-load averages.
CTL_DAYS = 42
ATL_DAYS = 7

# Training stress score per activity category: intercept, then (feature, coefficient)
# terms added left to right.  The feature lists double as the model features.
STRESS_FORMULAS = {
    "running": (
        -15.4521,
        [("training_load", 0.7234), ("duration", 0.0012), ("aerobic_te", -18.3421), ("avg_hr", 0.2145), ("is_trail", 5.8932)],
    ),
    "strength": (
        12.8932,
        [("training_load", 0.4567), ("duration", 0.0008), ("aerobic_te", -12.4532), ("anaerobic_te", 8.3421)],
    ),
    "other": (
        8.2341,
        [("training_load", 0.8605), ("duration", 0.0007), ("aerobic_te", -24.0555)],
    ),
}

MODEL_FEATURES = {cat: [f for f, _ in terms] for cat, (_, terms) in STRESS_FORMULAS.items()}

# Activity-type keys behind the day categories.
RUNNING_TYPES = ("running", "trail_running")
STRENGTH_TYPE = "strength_training"
TRAIL_TYPE = "trail_running"
RUN_FEATURE_TYPES = ("running", "trail_running", "treadmill_running")

# Training-load audit limits.
AUDIT_HIGH_TSS = 400.0
AUDIT_HIGH_CTL = 150.0
AUDIT_HIGH_ATL = 200.0
TSB_JUMP = 30.0

# Scorecard bands: (metric, block, value bands, change bands).  A band list is
# [(upper_edge_exclusive, label), ...] followed by the label for everything else;
# an edge of None means "no lower limit" for the first band.  Value bands that
# start at 0 list their lower edge explicitly as (low, high, label).
SCORECARD = [
    ("CTL", "training",
     [(0, 30, "red"), (30, 50, "yellow")], "green",
     [(None, -5, "red"), (-5, 0, "yellow")], "green"),
    ("TSB", "training",
     [(None, -20, "red"), (-20, -5, "green"), (-5, 10, "yellow")], "red",
     [(None, 0, "green"), (0, 5, "yellow")], "red"),
    ("ATL", "training",
     [(0, 40, "red"), (40, 70, "yellow"), (70, 100, "green")], "red",
     [(None, -5, "red"), (-5, 0, "yellow"), (0, 5, "green")], "red"),
    ("recovery_score", "recovery",
     [(0, 33, "red"), (33, 66, "yellow")], "green",
     [(None, -5, "red"), (-5, 0, "yellow")], "green"),
    ("sleep_score_performance", "recovery",
     [(0, 50, "red"), (50, 75, "yellow")], "green",
     [(None, -5, "red"), (-5, 0, "yellow")], "green"),
    ("averageStressLevel", "recovery",
     [(0, 30, "green"), (30, 50, "yellow")], "red",
     [(None, 0, "green"), (0, 5, "yellow")], "red"),
    ("weight", "nutrition",
     [(0, 67, "green"), (67, 69, "yellow")], "red",
     [(None, 0, "green"), (0, 0.5, "yellow")], "red"),
    ("calories_net", "nutrition",
     [(None, 0, "green"), (0, 150, "yellow")], "red",
     [(None, 0, "green"), (0, 50, "yellow")], "red"),
    ("mean_glucose", "nutrition",
     [(0, 95, "green"), (95, 100, "yellow")], "red",
     [(None, 0, "green"), (0, 5, "yellow")], "red"),
]

# Display names of the scorecard metrics in digest order.
SCORECARD_NAMES = [
    ("CTL", "CTL"),
    ("TSB", "TSB"),
    ("ATL", "ATL"),
    ("recovery_score", "Recovery score"),
    ("sleep_score_performance", "Sleep score"),
    ("averageStressLevel", "Stress"),
    ("weight", "Weight"),
    ("calories_net", "Net calories"),
    ("mean_glucose", "Mean glucose"),
]

# Scorecard periods: recent = [last - 14, last]; earlier = [last - 44, last - 14).
RECENT_DAYS = 14
EARLIER_DAYS = 44

# Headline targets: metric, higher_is_better, success limit, warning limit.
# The marathon limits are in minutes and are compared with seconds / 60.
TARGETS = [
    ("sleep_score_performance", True, 80.0, 60.0),
    ("recovery_score", True, 70.0, 50.0),
    ("CTL", True, 80.0, 60.0),
    ("wake_up_glucose", False, 90.0, 100.0),
    ("body_fat", False, 15.0, 20.0),
    ("predicted_marathon", False, 210.0, 240.0),
]

# Headline metrics of the overview page, in display order, and those where lower is better.
HEADLINE_METRICS = [m for m, *_ in TARGETS]
LOWER_IS_BETTER = ("body_fat", "wake_up_glucose", "predicted_marathon")
OVERVIEW_DAYS = 42
CARD_LAG_ROWS = 7
CARD_MIN_ROWS = 9
CARD_FLAT_PCT = 2.0
WEEK_ROWS = 7

# Day-view zones.
RECOVERY_ZONE = (66.0, 33.0)        # green above first, yellow above second, else red
CALORIES_ZONE = (0.0, 150.0)        # green below first, yellow at or below second, else red
MEAN_GLUCOSE_ZONE = (90.0, 100.0)   # green below first, yellow at or below second, else red
READING_HIGH = 140.0                # red above
TARGET_RANGE = (70.0, 140.0)         # mg/dL, both ends in range
READING_LOW = 100.0                 # green below

# Glucose-day flags: green at or below, yellow above.
GLUCOSE_FLAG_MEAN = 100.0
GLUCOSE_FLAG_STD = 14.0
GLUCOSE_FLAG_WAKE = 99.0

# Meal-response horizon.
PEAK_HORIZON_MINUTES = 120

# Device journal questions and their columns.
DEVICE_QUESTIONS = [
    ("Avoid consuming processed foods?", "avoid_processed_foods"),
    ("Eat any food close to bedtime?", "bed_full"),
    ("Feeling sick or ill?", "sick_or_ill"),
    ("Have an injury or wound", "injury"),
    ("Have any alcoholic drinks?", "alcohol"),
    ("Read (non-screened device) while in bed?", "read_bed"),
    ("Spend time stretching?", "stretch"),
    ("Viewed a screen device in bed?", "screen_bed"),
]

# Habit-form questions and their columns (the form has no injury question).
FORM_QUESTIONS = [
    ("Avoid processed foods?", "avoid_processed_foods"),
    ("Eat close to bedtime?", "bed_full"),
    ("Feeling sick or ill?", "sick_or_ill"),
    ("Consume alcohol?", "alcohol"),
    ("Read non-screen in bed?", "read_bed"),
    ("Stretch?", "stretch"),
    ("Screen in bed?", "screen_bed"),
]
FORM_TIMESTAMP_HEADER = "Timestamp"
FORM_DAY_HEADER = "Day logging (if empty, yesterday)"

JOURNAL_COLUMNS = [c for _, c in DEVICE_QUESTIONS]

# Meal types of the day view, matched case-insensitively.
MEAL_TYPES = ["breakfast", "lunch", "dinner", "snacks"]

# Decimal places of the integrated daily table (half-even).
INTEGRATED_ROUNDING = {
    2: ["sleep_duration", "sleep_rem", "sleep_deep", "sleep_light", "sleep_awake", "intensity"],
    0: ["sleep_score_performance", "sleep_score_consistency", "sleep_score_efficiency",
        "recovery_score", "resting_hr", "hrv", "training_load", "duration", "strength_minutes",
        "calories", "protein", "carbs", "fat", "sodium", "sugar", "calories_consumed",
        "calories_goal", "calories_net", "calories_consumed_breakfast", "calories_consumed_lunch",
        "calories_consumed_dinner", "calories_consumed_snacks",
        "mean_glucose", "std_glucose", "max_glucose", "wake_up_glucose",
        "bodyBatteryHighestValue", "bodyBatteryLowestValue", "bodyBatteryDuringSleep"],
    1: ["spo2", "skin_temp", "weight", "bmi", "body_fat",
        "time_in_range", "time_above_range", "time_below_range",
        "restStressPercentage", "lowStressPercentage", "mediumStressPercentage", "highStressPercentage",
        "TSS", "CTL", "ATL", "TSB"],
}

# The 44 reporting columns in their fixed order.
DASHBOARD_COLUMNS = [
    "date", "sleep_score_performance", "sleep_duration", "sleep_score_efficiency",
    "bodyBatteryHighestValue", "bed_full", "read_bed", "sleep_start_time", "recovery_score",
    "resting_hr", "hrv", "TSB", "alcohol", "stretch", "averageStressLevel", "wake_up_glucose",
    "mean_glucose", "max_glucose", "std_glucose", "sugar", "carbs", "snacks", "muscle_mass",
    "bench_1rm", "pullups_num", "squat_1rm", "jefit_entries", "strength_minutes", "protein",
    "body_fat", "weight", "fat_weight", "bmi", "calories_net", "avoid_processed_foods", "fat",
    "predicted_marathon", "vo2max", "predicted_5k", "predicted_10k", "predicted_half",
    "distance", "elevationGain", "CTL",
]
DASHBOARD_ALIASES = {
    "sleep_start_time": "sleep_time",
    "snacks": "calories_consumed_snacks",
    "elevationGain": "elevation_gain",
}
DASHBOARD_ALWAYS_NULL = ["muscle_mass", "bench_1rm", "pullups_num", "squat_1rm", "jefit_entries"]
DASHBOARD_TWO_DECIMALS = ["sleep_duration"]
DASHBOARD_ONE_DECIMAL = ["TSB", "CTL", "weight", "body_fat", "bmi", "fat_weight", "vo2max"]

# Look-back of the incremental refresh of workouts, wellness and sleep.
LOOKBACK_DAYS = 7
