-- Whole-day glucose statistics per person and local date.
WITH parsed AS (
    SELECT subject_id,
           CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
           coalesce(historic_glucose, scan_glucose) AS glucose
    FROM glucose_export
), r AS (
    SELECT subject_id, CAST(datetime AS DATE) AS date, glucose FROM parsed
    WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
)
SELECT subject_id, date, avg(glucose) AS mean_glucose, stddev_samp(glucose) AS std_glucose,
       max(glucose) AS max_glucose, count(*) AS n_readings
FROM r GROUP BY subject_id, date
