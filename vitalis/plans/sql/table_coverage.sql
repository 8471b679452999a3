-- Coverage of each daily table: date range, row count and non-null count of every column.
WITH t_training_load_daily AS (
    WITH RECURSIVE w AS (
        SELECT * FROM activity_docs QUALIFY row_number() OVER (PARTITION BY activityId ORDER BY landed_at DESC) = 1
    ), r AS (
        SELECT subject_id, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date,
               coalesce(activityType.typeKey, 'unknown') AS type, coalesce(activityTrainingLoad, 0) AS training_load,
               coalesce(duration, 0) AS duration, coalesce(aerobicTrainingEffect, 0) AS aerobic_te,
               coalesce(anaerobicTrainingEffect, 0) AS anaerobic_te, coalesce(averageHR, 0) AS avg_hr
        FROM w
    ), d AS (
        SELECT subject_id, date, list(type) AS types, sum(training_load) AS training_load, sum(duration) AS duration,
               sum(aerobic_te) AS aerobic_te, sum(anaerobic_te) AS anaerobic_te, avg(avg_hr) AS avg_hr
        FROM r WHERE date >= DATE '2024-03-16' AND date <= DATE '2025-03-01' GROUP BY ALL
    ), c AS (
        SELECT subject_id, CAST(unnest(generate_series(min(date), DATE '2025-03-01', INTERVAL 1 DAY)) AS DATE) AS date
        FROM d GROUP BY subject_id
    ), f AS (
        SELECT c.subject_id, c.date, coalesce(d.types, []) AS types, coalesce(d.training_load, 0) AS training_load,
               coalesce(d.duration, 0) AS duration, coalesce(d.aerobic_te, 0) AS aerobic_te,
               coalesce(d.anaerobic_te, 0) AS anaerobic_te, coalesce(d.avg_hr, 0) AS avg_hr
        FROM c LEFT JOIN d USING (subject_id, date)
    ), k AS (
        SELECT *,
               CASE WHEN list_has_any(types, ['running', 'trail_running']) THEN 'running'
                    WHEN list_contains(types, 'strength_training') THEN 'strength' ELSE 'other' END AS category,
               CASE WHEN len(list_filter(types, lambda t: contains(t, 'trail_running'))) > 0 THEN 1 ELSE 0 END AS is_trail
        FROM f
    ), s AS (
        SELECT subject_id, date,
               round_even(greatest(CASE WHEN duration = 0 THEN 0.0
                    WHEN category = 'running' THEN -15.4521 + 0.7234 * training_load + 0.0012 * duration + -18.3421 * aerobic_te + 0.2145 * avg_hr + 5.8932 * is_trail
                    WHEN category = 'strength' THEN 12.8932 + 0.4567 * training_load + 0.0008 * duration + -12.4532 * aerobic_te + 8.3421 * anaerobic_te
                    ELSE 8.2341 + 0.8605 * training_load + 0.0007 * duration + -24.0555 * aerobic_te END, 0.0) * 10, 0) / 10 AS TSS,
               row_number() OVER (PARTITION BY subject_id ORDER BY date) AS n
        FROM k
    ), rec AS (
        SELECT subject_id, n, date, TSS, TSS AS ctl, TSS AS atl FROM s WHERE n = 1
        UNION ALL
        SELECT s.subject_id, s.n, s.date, s.TSS, rec.ctl * 0.9764716866522433 + s.TSS * 0.023528313347756735, rec.atl * 0.8668778997501816 + s.TSS * 0.1331221002498184
        FROM rec JOIN s ON s.subject_id = rec.subject_id AND s.n = rec.n + 1
    ), load AS (
        SELECT subject_id, date, TSS, round_even(ctl * 10, 0) / 10 AS CTL, round_even(atl * 10, 0) / 10 AS ATL,
               round_even((ctl - atl) * 10, 0) / 10 AS TSB
        FROM rec
    )
    SELECT subject_id, date, TSS, CTL, ATL, TSB FROM load
),
t_sleep_recovery_daily AS (
    WITH latest AS (
        SELECT * FROM sleep_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
    ), t AS (
        SELECT *,
               CASE WHEN upper(timezone_offset) = 'Z' THEN 0
                    ELSE (CASE WHEN left(timezone_offset, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(timezone_offset, 2, 2) AS INT) * 60 + CAST(substr(timezone_offset, 5, 2) AS INT)) END AS off_min
        FROM latest WHERE NOT nap AND score_state = 'SCORED'
    ), l AS (
        SELECT *, strptime(left(start, 19), '%Y-%m-%dT%H:%M:%S') + to_minutes(off_min) AS local_start FROM t
    ), d AS (
        SELECT *, CAST(local_start AS DATE) + CASE WHEN CAST(local_start AS TIME) > TIME '20:00:00' THEN 1 ELSE 0 END AS date
        FROM l
    ), nightly AS (
        SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY local_start DESC, id DESC) = 1
    ), rec AS (
        SELECT * FROM recovery_docs QUALIFY row_number() OVER (PARTITION BY sleep_id ORDER BY landed_at DESC) = 1
    )
    SELECT n.subject_id, n.date, strftime(n.local_start, '%H:%M:%S') AS sleep_time, n.id AS sleep_id,
           n.score.sleep_performance_percentage AS sleep_score_performance,
           n.score.sleep_consistency_percentage AS sleep_score_consistency,
           n.score.sleep_efficiency_percentage AS sleep_score_efficiency,
           n.score.stage_summary.total_in_bed_time_milli / 3600000.0 AS sleep_duration,
           n.score.stage_summary.total_rem_sleep_time_milli / 3600000.0 AS sleep_rem,
           n.score.stage_summary.total_slow_wave_sleep_time_milli / 3600000.0 AS sleep_deep,
           n.score.stage_summary.total_light_sleep_time_milli / 3600000.0 AS sleep_light,
           n.score.stage_summary.total_awake_time_milli / 3600000.0 AS sleep_awake,
           r.score.recovery_score AS recovery_score, r.score.resting_heart_rate AS resting_hr,
           r.score.hrv_rmssd_milli AS hrv, r.score.spo2_percentage AS spo2, r.score.skin_temp_celsius AS skin_temp
    FROM nightly n LEFT JOIN rec r ON r.sleep_id = n.id
),
t_nutrition_daily AS (
    WITH latest AS (
        SELECT * FROM diary_days WHERE date >= DATE '2024-03-16' AND date < DATE '2025-03-01'
        QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY landed_at DESC) = 1
    ), x AS (
        SELECT *, flatten(list_transform(coalesce(meals, []), lambda m: coalesce(m.entries, []))) AS es FROM latest
    )
    SELECT subject_id, date,
           coalesce(list_sum(list_transform(coalesce(exercises[1].entries, []), lambda e: coalesce(e.nutrition_information['calories burned'], 0.0))), 0.0) AS calories_burned,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.carbohydrates, 0.0))), 0.0) AS carbs,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.fat, 0.0))), 0.0) AS fat,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.protein, 0.0))), 0.0) AS protein,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.sodium, 0.0))), 0.0) AS sodium,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.sugar, 0.0))), 0.0) AS sugar,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) AS calories_consumed,
           goals.calories AS calories_goal,
           coalesce(list_sum(list_transform(es, lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) - goals.calories AS calories_net,
           coalesce(list_sum(list_transform(coalesce(meals[1].entries, []), lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) AS calories_consumed_breakfast,
           coalesce(list_sum(list_transform(coalesce(meals[2].entries, []), lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) AS calories_consumed_lunch,
           coalesce(list_sum(list_transform(coalesce(meals[3].entries, []), lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) AS calories_consumed_dinner,
           coalesce(list_sum(list_transform(coalesce(meals[4].entries, []), lambda e: coalesce(e.nutrition_information.calories, 0.0))), 0.0) AS calories_consumed_snacks
    FROM x
),
t_glucose_daily AS (
    WITH parsed AS (
        SELECT subject_id, seq,
               CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                    THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                    WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                    THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
               coalesce(historic_glucose, scan_glucose) AS glucose
        FROM glucose_export
    ), r AS (
        SELECT subject_id, seq, CAST(datetime AS DATE) AS date, datetime, glucose FROM parsed
        WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
    ), latest AS (
        SELECT * FROM sleep_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC) = 1
    ), t AS (
        SELECT subject_id, "end",
               CASE WHEN upper(timezone_offset) = 'Z' THEN 0
                    ELSE (CASE WHEN left(timezone_offset, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(timezone_offset, 2, 2) AS INT) * 60 + CAST(substr(timezone_offset, 5, 2) AS INT)) END AS off_min
        FROM latest WHERE NOT nap
    ), wake AS (
        SELECT subject_id, CAST(le AS DATE) AS date, min(le) AS wake
        FROM (SELECT subject_id, strptime(left("end", 19), '%Y-%m-%dT%H:%M:%S') + to_minutes(off_min) AS le FROM t) GROUP BY ALL
    ), gd AS (
        SELECT r.subject_id, r.date, avg(glucose) AS mean_glucose, stddev_samp(glucose) AS std_glucose,
               max(glucose) AS max_glucose, arg_min(glucose, struct_pack(d := datetime, s := seq)) AS wake_up_glucose
        FROM r JOIN wake w ON w.subject_id = r.subject_id AND w.date = r.date AND r.datetime >= w.wake
        GROUP BY r.subject_id, r.date
    )
    SELECT subject_id, date, mean_glucose, std_glucose, max_glucose, wake_up_glucose FROM gd
),
t_wellness_daily AS (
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
),
t_journal_daily AS (
    WITH hdr AS (
        SELECT subject_id, cells AS header FROM form_rows WHERE sheet_row = 0
    ), d AS (
        SELECT f.subject_id, f.sheet_row, f.cells, h.header FROM form_rows f JOIN hdr h USING (subject_id) WHERE f.sheet_row > 0
    ), c AS (
        SELECT subject_id, sheet_row,
               CASE WHEN list_position(header, 'Timestamp') > 0 THEN coalesce(cells[list_position(header, 'Timestamp')], '') END AS ts_cell,
               CASE WHEN list_position(header, 'Day logging (if empty, yesterday)') > 0 THEN coalesce(cells[list_position(header, 'Day logging (if empty, yesterday)')], '') END AS day_cell,
               CASE WHEN list_position(header, 'Avoid processed foods?') > 0 THEN coalesce(cells[list_position(header, 'Avoid processed foods?')], '') END AS avoid_processed_foods,
               CASE WHEN list_position(header, 'Eat close to bedtime?') > 0 THEN coalesce(cells[list_position(header, 'Eat close to bedtime?')], '') END AS bed_full,
               CASE WHEN list_position(header, 'Feeling sick or ill?') > 0 THEN coalesce(cells[list_position(header, 'Feeling sick or ill?')], '') END AS sick_or_ill,
               CASE WHEN list_position(header, 'Consume alcohol?') > 0 THEN coalesce(cells[list_position(header, 'Consume alcohol?')], '') END AS alcohol,
               CASE WHEN list_position(header, 'Read non-screen in bed?') > 0 THEN coalesce(cells[list_position(header, 'Read non-screen in bed?')], '') END AS read_bed,
               CASE WHEN list_position(header, 'Stretch?') > 0 THEN coalesce(cells[list_position(header, 'Stretch?')], '') END AS stretch,
               CASE WHEN list_position(header, 'Screen in bed?') > 0 THEN coalesce(cells[list_position(header, 'Screen in bed?')], '') END AS screen_bed
        FROM d
    ), p AS (
        SELECT *,
               CASE WHEN regexp_matches(ts_cell, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$') THEN try_strptime(ts_cell, '%m/%d/%Y %H:%M:%S') END AS submitted,
               CASE WHEN regexp_matches(day_cell, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(day_cell AS DATE) END AS stated
        FROM c
    ), form AS (
        SELECT subject_id, coalesce(stated, CAST(submitted AS DATE) - 1) AS date, submitted,
               avoid_processed_foods, bed_full, sick_or_ill, alcohol, read_bed, stretch, screen_bed
        FROM p WHERE coalesce(stated, CAST(submitted AS DATE) - 1) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY subject_id, coalesce(stated, CAST(submitted AS DATE) - 1) ORDER BY submitted DESC NULLS LAST, sheet_row DESC) = 1
    ), a AS (
        SELECT subject_id, seq,
               CAST(try_strptime(cycle_start, '%Y-%m-%d %H:%M:%S') - INTERVAL 12 HOUR AS DATE) AS date,
               CASE question_text
                    WHEN 'Avoid consuming processed foods?' THEN 'avoid_processed_foods'
                    WHEN 'Eat any food close to bedtime?' THEN 'bed_full'
                    WHEN 'Feeling sick or ill?' THEN 'sick_or_ill'
                    WHEN 'Have an injury or wound' THEN 'injury'
                    WHEN 'Have any alcoholic drinks?' THEN 'alcohol'
                    WHEN 'Read (non-screened device) while in bed?' THEN 'read_bed'
                    WHEN 'Spend time stretching?' THEN 'stretch'
                    WHEN 'Viewed a screen device in bed?' THEN 'screen_bed' END AS col,
               CASE WHEN answered_yes THEN 'Yes' WHEN NOT answered_yes THEN 'No' END AS answer
        FROM journal_answers
    ), t AS (SELECT * FROM a WHERE col IS NOT NULL AND answer IS NOT NULL AND date IS NOT NULL)
    , dev AS (SELECT subject_id, date,
           nullif(string_agg(CASE WHEN col = 'avoid_processed_foods' THEN answer END, '' ORDER BY seq), '') AS avoid_processed_foods,
           nullif(string_agg(CASE WHEN col = 'bed_full' THEN answer END, '' ORDER BY seq), '') AS bed_full,
           nullif(string_agg(CASE WHEN col = 'sick_or_ill' THEN answer END, '' ORDER BY seq), '') AS sick_or_ill,
           nullif(string_agg(CASE WHEN col = 'injury' THEN answer END, '' ORDER BY seq), '') AS injury,
           nullif(string_agg(CASE WHEN col = 'alcohol' THEN answer END, '' ORDER BY seq), '') AS alcohol,
           nullif(string_agg(CASE WHEN col = 'read_bed' THEN answer END, '' ORDER BY seq), '') AS read_bed,
           nullif(string_agg(CASE WHEN col = 'stretch' THEN answer END, '' ORDER BY seq), '') AS stretch,
           nullif(string_agg(CASE WHEN col = 'screen_bed' THEN answer END, '' ORDER BY seq), '') AS screen_bed
    FROM t GROUP BY subject_id, date)
    , last AS (SELECT subject_id, max(date) AS last_date FROM dev GROUP BY subject_id)
    SELECT * FROM dev
    UNION ALL
    SELECT f.subject_id, f.date, f.avoid_processed_foods, f.bed_full, f.sick_or_ill, NULL AS injury, f.alcohol, f.read_bed, f.stretch, f.screen_bed
    FROM form f LEFT JOIN last l USING (subject_id)
    WHERE l.last_date IS NULL OR f.date > l.last_date
),
t_body_daily AS (
    WITH w AS (
        SELECT subject_id, pull_id, fetched_at, i, body_weight[i] AS pt
        FROM body_pulls, LATERAL (SELECT unnest(generate_series(1, len(body_weight))) AS i)
    ), f AS (
        SELECT subject_id, pull_id, fetched_at, i, body_fat[i] AS pt
        FROM body_pulls, LATERAL (SELECT unnest(generate_series(1, len(body_fat))) AS i)
    ), wd AS (
        SELECT subject_id, CASE WHEN regexp_matches(pt.dateTime, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(pt.dateTime AS DATE) END AS date,
               pt.value AS value, fetched_at, pull_id, i FROM w
    ), fd AS (
        SELECT subject_id, CASE WHEN regexp_matches(pt.dateTime, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(pt.dateTime AS DATE) END AS date,
               pt.value AS value, fetched_at, pull_id, i FROM f
    ), wl AS (
        SELECT subject_id, date, value FROM wd WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC, pull_id DESC, i DESC) = 1
    ), fl AS (
        SELECT subject_id, date, value FROM fd WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY subject_id, date ORDER BY fetched_at DESC, pull_id DESC, i DESC) = 1
    )
    SELECT wl.subject_id, wl.date,
           CASE WHEN isnan(try_cast(wl.value AS DOUBLE)) THEN NULL ELSE try_cast(wl.value AS DOUBLE) END AS weight,
           CASE WHEN isnan(try_cast(fl.value AS DOUBLE)) THEN NULL ELSE try_cast(fl.value AS DOUBLE) END AS body_fat
    FROM wl LEFT JOIN fl USING (subject_id, date)
)
    SELECT 'training_load_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'training_load_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'training_load_daily' AS table_name, 'TSS' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("TSS") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'training_load_daily' AS table_name, 'CTL' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("CTL") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'training_load_daily' AS table_name, 'ATL' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("ATL") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'training_load_daily' AS table_name, 'TSB' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("TSB") AS non_null FROM t_training_load_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_time' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_time") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_id") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_score_performance' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_score_performance") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_score_consistency' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_score_consistency") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_score_efficiency' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_score_efficiency") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_duration' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_duration") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_rem' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_rem") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_deep' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_deep") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_light' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_light") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'sleep_awake' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sleep_awake") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'recovery_score' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("recovery_score") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'resting_hr' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("resting_hr") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'hrv' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("hrv") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'spo2' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("spo2") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'sleep_recovery_daily' AS table_name, 'skin_temp' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("skin_temp") AS non_null FROM t_sleep_recovery_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_burned' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_burned") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'carbs' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("carbs") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'fat' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("fat") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'protein' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("protein") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'sodium' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sodium") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'sugar' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sugar") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_consumed' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_consumed") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_goal' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_goal") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_net' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_net") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_consumed_breakfast' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_consumed_breakfast") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_consumed_lunch' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_consumed_lunch") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_consumed_dinner' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_consumed_dinner") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'nutrition_daily' AS table_name, 'calories_consumed_snacks' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("calories_consumed_snacks") AS non_null FROM t_nutrition_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'mean_glucose' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("mean_glucose") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'std_glucose' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("std_glucose") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'max_glucose' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("max_glucose") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'glucose_daily' AS table_name, 'wake_up_glucose' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("wake_up_glucose") AS non_null FROM t_glucose_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'stressQualifier' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("stressQualifier") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'averageStressLevel' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("averageStressLevel") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'restStressPercentage' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("restStressPercentage") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'lowStressPercentage' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("lowStressPercentage") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'mediumStressPercentage' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("mediumStressPercentage") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'highStressPercentage' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("highStressPercentage") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'bodyBatteryHighestValue' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("bodyBatteryHighestValue") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'bodyBatteryLowestValue' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("bodyBatteryLowestValue") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'bodyBatteryDuringSleep' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("bodyBatteryDuringSleep") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'predicted_5k' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("predicted_5k") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'predicted_10k' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("predicted_10k") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'predicted_half' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("predicted_half") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'predicted_marathon' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("predicted_marathon") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'vo2max' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("vo2max") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'training_load' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("training_load") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'tss' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("tss") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'duration' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("duration") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'distance' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("distance") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'elevation_gain' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("elevation_gain") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'wellness_daily' AS table_name, 'strength_minutes' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("strength_minutes") AS non_null FROM t_wellness_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'avoid_processed_foods' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("avoid_processed_foods") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'bed_full' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("bed_full") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'sick_or_ill' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("sick_or_ill") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'injury' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("injury") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'alcohol' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("alcohol") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'read_bed' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("read_bed") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'stretch' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("stretch") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'journal_daily' AS table_name, 'screen_bed' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("screen_bed") AS non_null FROM t_journal_daily
UNION ALL
    SELECT 'body_daily' AS table_name, 'subject_id' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("subject_id") AS non_null FROM t_body_daily
UNION ALL
    SELECT 'body_daily' AS table_name, 'date' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("date") AS non_null FROM t_body_daily
UNION ALL
    SELECT 'body_daily' AS table_name, 'weight' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("weight") AS non_null FROM t_body_daily
UNION ALL
    SELECT 'body_daily' AS table_name, 'body_fat' AS column_name, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, count("body_fat") AS non_null FROM t_body_daily
