-- Missing days per person and source strictly between the source's first and last day.
WITH sleep_t AS (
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
), glucose_t AS (
    WITH parsed AS (
        SELECT subject_id, seq,
               CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                    THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                    WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                    THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
               coalesce(historic_glucose, scan_glucose) AS glucose
        FROM glucose_export
    )
    SELECT subject_id, seq, CAST(datetime AS DATE) AS date, strftime(datetime, '%H:%M:%S') AS time, glucose, datetime
    FROM parsed
    WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
), journal_t AS (
    WITH a AS (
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
    SELECT subject_id, date,
           nullif(string_agg(CASE WHEN col = 'avoid_processed_foods' THEN answer END, '' ORDER BY seq), '') AS avoid_processed_foods,
           nullif(string_agg(CASE WHEN col = 'bed_full' THEN answer END, '' ORDER BY seq), '') AS bed_full,
           nullif(string_agg(CASE WHEN col = 'sick_or_ill' THEN answer END, '' ORDER BY seq), '') AS sick_or_ill,
           nullif(string_agg(CASE WHEN col = 'injury' THEN answer END, '' ORDER BY seq), '') AS injury,
           nullif(string_agg(CASE WHEN col = 'alcohol' THEN answer END, '' ORDER BY seq), '') AS alcohol,
           nullif(string_agg(CASE WHEN col = 'read_bed' THEN answer END, '' ORDER BY seq), '') AS read_bed,
           nullif(string_agg(CASE WHEN col = 'stretch' THEN answer END, '' ORDER BY seq), '') AS stretch,
           nullif(string_agg(CASE WHEN col = 'screen_bed' THEN answer END, '' ORDER BY seq), '') AS screen_bed
    FROM t GROUP BY subject_id, date
), body_t AS (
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
), dates AS (
    SELECT DISTINCT subject_id, 'activities' AS source, CAST(try_strptime(startTimeLocal, '%Y-%m-%d %H:%M:%S') AS DATE) AS date FROM activity_docs
    UNION SELECT DISTINCT subject_id, 'wellness', date FROM wellness_docs
    UNION SELECT DISTINCT subject_id, 'nutrition', date FROM diary_days
    UNION SELECT DISTINCT subject_id, 'sleep', date FROM sleep_t
    UNION SELECT DISTINCT subject_id, 'glucose', date FROM glucose_t
    UNION SELECT DISTINCT subject_id, 'journal', date FROM journal_t
    UNION SELECT DISTINCT subject_id, 'body', date FROM body_t
), present AS (SELECT * FROM dates WHERE date IS NOT NULL
), span AS (SELECT subject_id, source, min(date) AS d0, max(date) AS d1 FROM present GROUP BY subject_id, source
), cal AS (
    SELECT subject_id, source, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date FROM span
), missing AS (
    SELECT c.* FROM cal c LEFT JOIN present p USING (subject_id, source, date) WHERE p.date IS NULL
)
SELECT subject_id, source, date, CAST(row_number() OVER (PARTITION BY subject_id, source ORDER BY date) AS INT) AS gap_index
FROM missing
