-- Days with exactly one coaching-log workout.
SELECT subject_id, workout_day AS date FROM workout_log GROUP BY subject_id, workout_day HAVING count(*) = 1
