-- Glucose statistics after waking and the wake-up reading, per person and date.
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
