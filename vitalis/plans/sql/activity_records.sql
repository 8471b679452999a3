-- One clean row per workout (latest landing), measures defaulting to 0.
WITH latest AS (
    SELECT * FROM activity_docs
    QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
)
SELECT activityId, subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
       coalesce(activityType.typeKey, 'unknown') AS type,
       coalesce(duration, 0) AS duration, coalesce(activityTrainingLoad, 0) AS training_load,
       coalesce(aerobicTrainingEffect, 0) AS aerobic_te, coalesce(anaerobicTrainingEffect, 0) AS anaerobic_te,
       coalesce(averageHR, 0) AS avg_hr, coalesce(maxHR, 0) AS max_hr, coalesce(avgPower, 0) AS avg_power,
       coalesce(normPower, 0) AS norm_power, coalesce(intensityFactor, 0) AS intensity_factor,
       coalesce(trainingStressScore, 0) AS tss, coalesce(distance, 0) AS distance,
       coalesce(elevationGain, 0) AS elevation_gain
FROM latest
