"""vitalis: multi-person wearable, nutrition and glucose analytics on Spark.

Landed device exports (sleep, recovery, workouts, daily wellness, scale pulls,
food diaries, glucose-sensor exports and habit journals) are turned into clean
per-person daily tables, refreshed incrementally, joined into one record per
person per day, and summarised into training load, glucose statistics,
scorecards, weekly trends and per-person linear models.

Every job is a lazy ``DataFrame -> DataFrame`` plan keyed by ``subject_id``.
"""

__version__ = "0.1.0"
