-- Daily workout features: sorted types, category, trail flag, summed loads and heart rate.
WITH w AS (
    SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
), d AS (
    SELECT subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
           list_sort(list(coalesce(activityType.typeKey, 'unknown'))) AS types,
           coalesce(sum(trainingStressScore), 0) AS tss, coalesce(sum(activityTrainingLoad), 0) AS training_load,
           coalesce(sum(duration), 0) AS duration, coalesce(sum(aerobicTrainingEffect), 0) AS aerobic_te,
           coalesce(sum(anaerobicTrainingEffect), 0) AS anaerobic_te, coalesce(avg(averageHR), 0) AS avg_hr,
           coalesce(max(maxHR), 0) AS max_hr
    FROM w GROUP BY ALL
)
SELECT subject_id, date, types,
       CASE WHEN list_has_any(types, ['running', 'trail_running']) THEN 'running'
            WHEN list_contains(types, 'strength_training') THEN 'strength' ELSE 'other' END AS category,
       CAST(CASE WHEN len(list_filter(types, lambda t: contains(t, 'trail_running'))) > 0 THEN 1 ELSE 0 END AS INT) AS is_trail,
       tss, training_load, duration, aerobic_te, anaerobic_te, avg_hr, max_hr
FROM d
