-- Highest reading of the same person from each reading's time to two hours later, both ends included.
WITH parsed AS (
    SELECT subject_id, seq,
           CASE WHEN regexp_matches(device_timestamp, '^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d-%m-%Y %H:%M')
                WHEN regexp_matches(device_timestamp, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$')
                THEN try_strptime(device_timestamp, '%d/%m/%Y %H:%M') END AS datetime,
           coalesce(historic_glucose, scan_glucose) AS glucose
    FROM glucose_export
), r AS (
    SELECT * FROM parsed
    WHERE datetime IS NOT NULL AND glucose IS NOT NULL AND datetime >= TIMESTAMP '2024-03-23 00:00:00'
)
SELECT seq, subject_id, datetime, glucose,
       max(glucose) OVER (PARTITION BY subject_id ORDER BY datetime
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 2 HOURS FOLLOWING) AS peak_2h
FROM r
