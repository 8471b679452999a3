-- Daily workout totals per person, each workout counted once (latest landing).
WITH w AS (
    SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
)
SELECT subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date, count(*) AS n_workouts,
       sum(activityTrainingLoad) AS training_load, sum(trainingStressScore) AS tss, sum(duration) AS duration,
       sum(distance) AS distance, sum(elevationGain) AS elevation_gain,
       coalesce(sum(CASE WHEN coalesce(activityType.typeKey, 'unknown') = 'strength_training' THEN duration END), 0) / 60.0 AS strength_minutes
FROM w GROUP BY ALL
