-- Night intervals rebuilt from date, start clock and hours, with midpoint and an 'Hh Mm' label.
WITH daily AS (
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
), s AS (
    SELECT subject_id, date, sleep_duration,
           (date + CAST(sleep_time AS TIME)) - CASE WHEN sleep_time > '20:00:00' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS sleep_start
    FROM daily WHERE sleep_time IS NOT NULL AND sleep_duration IS NOT NULL
), e AS (
    SELECT *, sleep_start + to_microseconds(CAST(round_even(sleep_duration * 3600000000.0, 0) AS BIGINT)) AS sleep_end FROM s
)
SELECT subject_id, date, sleep_start, sleep_end,
       sleep_start + to_microseconds(CAST(floor(epoch_us(sleep_end) - epoch_us(sleep_start)) // 2 AS BIGINT)) AS midpoint,
       CAST(CAST(floor(sleep_duration) AS BIGINT) AS VARCHAR) || 'h ' || CAST(CAST(floor((sleep_duration - floor(sleep_duration)) * 60) AS BIGINT) AS VARCHAR) || 'm' AS label
FROM e
