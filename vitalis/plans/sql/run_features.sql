-- Per-run feature rows (running, trail and treadmill runs; latest landing), values as given.
WITH latest AS (
    SELECT * FROM activity_docs
    QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
)
SELECT activityId, subject_id, activityName, try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS startTimeLocal,
       CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
       distance, elevationGain, averageSpeed, maxSpeed, calories, averageHR
FROM latest
WHERE activityType.typeKey IN ('running', 'trail_running', 'treadmill_running')
