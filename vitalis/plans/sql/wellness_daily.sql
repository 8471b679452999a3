-- Daily wellness with workout totals, carried VO2max and zero fill.
WITH latest AS (
    SELECT * FROM wellness_docs WHERE date >= DATE '2024-03-16'
    QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY landed_at DESC) = 1
), stats AS (
    SELECT subject_id, date, stats.stressQualifier AS stressQualifier, stats.averageStressLevel AS averageStressLevel,
           stats.restStressPercentage AS restStressPercentage, stats.lowStressPercentage AS lowStressPercentage,
           stats.mediumStressPercentage AS mediumStressPercentage, stats.highStressPercentage AS highStressPercentage,
           stats.bodyBatteryHighestValue AS bodyBatteryHighestValue, stats.bodyBatteryLowestValue AS bodyBatteryLowestValue,
           stats.bodyBatteryDuringSleep AS bodyBatteryDuringSleep,
           race_predictions[1].time5K AS predicted_5k, race_predictions[1].time10K AS predicted_10k,
           race_predictions[1].timeHalfMarathon AS predicted_half, race_predictions[1].timeMarathon AS predicted_marathon,
           nullif(max_metrics[1].generic.vo2MaxValue, 0) AS vo2max
    FROM latest
), workouts AS (
    SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
), totals AS (
    SELECT subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           sum(activityTrainingLoad) AS training_load, sum(trainingStressScore) AS tss, sum(duration) AS duration,
           sum(distance) AS distance, sum(elevationGain) AS elevation_gain,
           coalesce(sum(CASE WHEN coalesce(activityType.typeKey, 'unknown') = 'strength_training' THEN duration END), 0) / 60.0 AS strength_minutes
    FROM workouts GROUP BY ALL
), j AS (
    SELECT s.*, t.training_load, t.tss, t.duration, t.distance, t.elevation_gain, t.strength_minutes,
           (t.distance > 0 AND s.vo2max IS NOT NULL) AS anchor
    FROM stats s LEFT JOIN totals t USING (subject_id, date)
), c AS (
    SELECT *, CASE WHEN anchor THEN vo2max ELSE coalesce(
              last_value(CASE WHEN anchor THEN vo2max END IGNORE NULLS) OVER (PARTITION BY subject_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
              vo2max) END AS vo2_carried
    FROM j
)
SELECT subject_id, date, stressQualifier,
       coalesce(averageStressLevel, 0) AS averageStressLevel, coalesce(restStressPercentage, 0) AS restStressPercentage,
       coalesce(lowStressPercentage, 0) AS lowStressPercentage, coalesce(mediumStressPercentage, 0) AS mediumStressPercentage,
       coalesce(highStressPercentage, 0) AS highStressPercentage, coalesce(bodyBatteryHighestValue, 0) AS bodyBatteryHighestValue,
       coalesce(bodyBatteryLowestValue, 0) AS bodyBatteryLowestValue, coalesce(bodyBatteryDuringSleep, 0) AS bodyBatteryDuringSleep,
       coalesce(predicted_5k, 0) AS predicted_5k, coalesce(predicted_10k, 0) AS predicted_10k,
       coalesce(predicted_half, 0) AS predicted_half, coalesce(predicted_marathon, 0) AS predicted_marathon,
       coalesce(vo2_carried, 0) AS vo2max, coalesce(training_load, 0) AS training_load, coalesce(tss, 0) AS tss,
       coalesce(duration, 0) AS duration, coalesce(distance, 0) AS distance, coalesce(elevation_gain, 0) AS elevation_gain,
       coalesce(strength_minutes, 0) AS strength_minutes
FROM c
